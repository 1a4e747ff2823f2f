"""Helpers to count lines across documents by hash and remove lines by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    count,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
)

from touchline.llm.columns import WHITE_SPACE, ascii_lower, let


def split_lines(text: Column) -> Column:
    """Split text into lines. An empty string gives one empty line."""
    return split(text, "\n")


def explode_line_hashes(texts: DataFrame, min_chars: int = 1) -> DataFrame:
    """Replace `text` with one row per line: `position`, `n_chars` and a 128-bit `line_hash`.

    Lines are trimmed and ASCII-lowercased. Lines shorter than `min_chars` are dropped.
    """
    other_columns = texts.drop("text").columns
    exploded_lines = posexplode(split_lines(col("text"))).alias("position", "line")
    lines = texts.select(*other_columns, exploded_lines)
    trimmed = lines.withColumn("line", btrim("line", lit(WHITE_SPACE)))
    return trimmed.where(length("line") >= min_chars).select(
        *other_columns,
        "position",
        length("line").alias("n_chars"),
        unhex(md5(ascii_lower(col("line")))).alias("line_hash"),
    )


def count_documents(lines: DataFrame, keys: list[str], count_column: str) -> DataFrame:
    """Count distinct documents per key. `lines` must include the `row` key column.

    Documents are identified by id, or by content if the id is null. The first shuffle is by key
    and document and the second carries partial counts, which avoids skew from hot keys.
    """
    fallback_key = when(col("row.id").isNull(), col("row.content"))
    documents = lines.select(*keys, "row.id", fallback_key.alias("nameless")).distinct()
    return documents.groupBy(*keys).agg(count("*").alias(count_column))


def remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at `positions`, or return the text unchanged if `positions` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return when(positions.isNull(), text).otherwise(
        let(split_lines(text), join_remaining_lines)
    )
