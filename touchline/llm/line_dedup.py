"""Line-level deduplication: remove lines that appear in many documents of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, collect_set, lit, size

from touchline.llm.columns import (
    join_lookup,
    row_key,
    text_or_empty,
    unused_prefix,
    with_prefixed_columns,
)
from touchline.llm.lines import (
    count_documents,
    explode_line_hashes,
    split_lines,
    remove_lines,
)
from touchline.operators.joins import join_skewed
from touchline.storage.scratch import Scratch, materialize


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_documents: int = 10,
    min_chars: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    prefix: str = "",
) -> DataFrame:
    """Add `n_lines`, `n_dropped` and `kept_text`, the text with frequently repeated lines removed.

    A line is removed from every document if it has at least `min_chars` characters and appears in
    at least `min_documents` documents, ignoring surrounding whitespace and ASCII case. Lines are
    counted by hash, and each text is shuffled once, in the join with the positions to drop.

    Null or empty text counts as one empty line. A document with all lines removed is kept with
    empty text. Rows sharing an id count as one document, and null-id rows as one per distinct
    text, but every row gets its own result. Empty input gives empty output. Other columns pass
    through unless their name collides with a result column (including `prefix`).
    """
    text = text_or_empty(text_column)
    join_key = row_key(id_column, text)
    with Scratch(docs.sparkSession, "line-hashes") as scratch:
        texts = docs.select(join_key.alias("row"), text.alias("text"))
        lines = scratch.materialize(
            explode_line_hashes(texts, min_chars).drop("n_chars")
        )
        doc_counts = count_documents(lines, ["line_hash"], "documents")
        repeated_hashes = scratch.materialize(
            doc_counts.where(col("documents") >= min_documents)
        )
        dropped_lines = join_skewed(lines, repeated_hashes, "line_hash", "left_semi")
        positions_by_row = dropped_lines.groupBy("row").agg(
            collect_set("position").alias("positions")
        )
        positions_by_row = materialize(positions_by_row, "repeated-lines")
    positions_column = f"{unused_prefix(docs)}positions"
    results = {
        "n_lines": size(split_lines(text)).cast("long"),
        "n_dropped": coalesce(array_size(positions_column), lit(0)).cast("long"),
        "kept_text": remove_lines(text, col(positions_column)),
    }
    return with_prefixed_columns(
        join_lookup(docs, join_key, positions_by_row, positions_column), prefix, results
    ).drop(positions_column)
