"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns, regardless of name, and keep `n_chars` in sync with
the text. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from touchline.llm import language_id, line_dedup, packing, quality, queries, simhash
from touchline.llm.columns import unused_prefix
from touchline.storage.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that score below `MIN_LANGUAGE_SCORE` for every labelled language.

    Null texts and texts without letters are dropped. A null `lang` only excludes the row from
    training. If there are no training rows, there is no model to filter with, so every text that
    contains a letter is kept. Duplicate rows are kept or dropped together.
    """
    model = language_id.train_language_model(docs.where(~queries.held_out()))
    if not model.languages:
        return docs.where(language_id.has_letter("text"))
    prefix = unused_prefix(docs)
    scored_df = language_id.identify_languages(docs, model, prefix=prefix)
    return _drop_prefixed_columns(
        scored_df.where(col(f"{prefix}score") >= MIN_LANGUAGE_SCORE), prefix
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or boilerplate-heavy documents.

    Null and empty texts are dropped. Rows with a null source are treated as one source. Duplicate
    rows count as one document and are kept or dropped together.
    """
    prefix = unused_prefix(docs)
    filtered_df = quality.evaluate_quality(docs, prefix=prefix).where(
        col(f"{prefix}kept")
    )
    return _drop_prefixed_columns(
        _replace_text(filtered_df, f"{prefix}clean_text"), prefix
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents. Duplicate rows count as one document.

    No rows are dropped; a text that is null or has all its lines removed becomes an empty string.
    """
    prefix = unused_prefix(docs)
    deduplicated_df = line_dedup.drop_repeated_lines(docs, prefix=prefix)
    return _drop_prefixed_columns(
        _replace_text(deduplicated_df, f"{prefix}kept_text"), prefix
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group, ordering null IDs last.

    Exact duplicate rows are also removed, and all null and empty texts form a single group.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's tokens into chunks and pack them into sequences, one output row per chunk.

    Chunks carry their token `ids`, which `packing.assemble_sequences` concatenates into sequences.
    A null or empty text yields only the end-of-document token; a long text yields several chunks.
    """
    return packing.pack_chunks(
        queries.build_training_chunks(docs), capacity=queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _replace_text(docs: DataFrame, column: str) -> DataFrame:
    updates = {"text": col(column), "n_chars": length(column).cast("long")}
    return docs.withColumns(
        {name: expr for name, expr in updates.items() if name in docs.columns}
    )


def _drop_prefixed_columns(docs: DataFrame, prefix: str) -> DataFrame:
    return docs.drop(*[name for name in docs.columns if name.startswith(prefix)])
