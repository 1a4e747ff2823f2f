"""Queries that run each corpus operator on a full table with production settings.

The data directory contains `documents.parquet`, `pages.parquet` and `embeddings.parquet`. Where an
operator returns text or token ids, these queries report checksums so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    when,
)

from touchline.llm import (
    bpe,
    graph_search,
    language_id,
    line_dedup,
    main_text,
    nn_descent,
    packing,
    quality,
    simhash,
    token_counts,
    url_filter,
)
from touchline.llm.vocabulary import TOKEN_ID_DTYPE, tokenizer_path
from touchline.operators.frames import create_values_df

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
LONG_DOCUMENT_TOKENS = 512
SITE_RULES = (
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    weights = main_text.learn_weights(main_text.label_by_markup(pages))
    return main_text.extract_main_text(pages, weights).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, source boilerplate line count and pass/fail flags."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *quality.QUALITY_METRICS,
        "base_failed",
        "kept",
        "n_boilerplate_lines",
        "depleted",
    )


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks that fit a training sequence, with token ids and a checksum."""
    chunks = packing.chunk_documents(
        docs,
        tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        capacity=SEQUENCE_TOKENS,
        end_id=END_OF_DOCUMENT,
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk to a training sequence and offset."""
    chunks = build_training_chunks(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return packing.pack_chunks(chunks.drop("ids"), capacity=SEQUENCE_TOKENS)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those over `LONG_DOCUMENT_TOKENS`."""
    docs = read_table(spark, data_dir, "documents")
    with_counts = token_counts.count_tokens(
        docs, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    over_limit = (col("n_tokens") > LONG_DOCUMENT_TOKENS).alias("over_limit")
    return with_counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return line counts and a hash of the kept text."""
    return line_dedup.drop_repeated_lines(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def held_out() -> Column:
    """Flag the 25% of documents held out from training. Rows with a null id are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out set."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.train_language_model(docs.where(~held_out()))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    grouped = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site `rule`, falling back to a `pattern`."""
    sites = create_values_df(spark, "site", [list(site) for site in SITE_RULES]).select(
        *[
            col("site")[idx].alias(name)
            for idx, name in enumerate(("host", "path", "action"))
        ]
    )
    patterns = create_values_df(spark, "pattern", url_filter.BLOCKED_PATTERNS)
    rules = url_filter.build_site_rules(sites).union(
        url_filter.build_pattern_rules(
            patterns.withColumn("action", lit(url_filter.BLOCK))
        )
    )
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        when(col("priority") > 0, col("rule")).alias("rule"),
        "verdict",
        when(col("priority") == 0, col("rule")).alias("pattern"),
    )


def bpe_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir)).select(
        "doc_id",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest embeddings in the full table for each id that is a multiple of 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    graph = nn_descent.build_graph(embeddings)
    neighbours = graph_search.nearest_neighbours(
        graph, embeddings.where(col("vec_id") % 50 == 0), 5
    )
    return neighbours.select(
        col("query_id").cast("long"),
        "rank",
        col("id").cast("long").alias("vec_id"),
        "score",
    )
