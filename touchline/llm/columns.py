"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    row_number,
    transform,
    translate,
    when,
    xxhash64,
)

from touchline.operators.joins import join_skewed

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster `lower` when the text is pure ASCII."""
    return when(length(text) == octet_length(text), lower(text)).otherwise(
        translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, regardless of how often `body` references it.

    An expression that is written, or inlined by the optimizer, inside the lambda of an array
    function is re-evaluated for every element. Binding it to a lambda argument avoids this.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def row_key(id_column: str, *content: Column) -> Column:
    """Build a join key from the id and a content hash to distinguish duplicate or null ids."""
    return F.struct(col(id_column).alias("id"), xxhash64(*content).alias("content"))


def unused_prefix(df: DataFrame) -> str:
    """Return a prefix that no existing column name starts with, ignoring case."""
    prefix = "own_"
    while any(name.lower().startswith(prefix) for name in df.columns):
        prefix += "_"
    return prefix


def with_prefixed_columns(
    df: DataFrame, prefix: str, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns with prefixed names, replacing any existing columns of the same name."""
    return df.withColumns({prefix + name: value for name, value in columns.items()})


def with_struct_fields(df: DataFrame, prefix: str, struct: Column) -> DataFrame:
    """Add each field of a struct as a prefixed top-level column."""
    temp_col = unused_prefix(df) + "fields"
    df = df.withColumn(temp_col, struct)
    names = df.schema[temp_col].dataType.names
    return with_prefixed_columns(
        df, prefix, {name: col(temp_col)[name] for name in names}
    ).drop(temp_col)


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join a (key, value) lookup table with unique keys, adding the value as `output_col`.

    Unmatched rows get null. The lookup table grows with the input, so it is never broadcast. A
    shuffle hash join avoids sorting the input rows along with their text.
    """
    key_col = f"{unused_prefix(df)}key"
    keyed_df = df.withColumn(key_col, key)
    values_df = lookup_df.toDF(key_col, output_col).hint("shuffle_hash")
    return join_skewed(keyed_df, values_df, key_col, "left").drop(key_col)


def top_n_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    n: int = 1,
    rank_fn: Callable[[], Column] = row_number,
) -> DataFrame:
    """Return the rows ranked in the top `n` per group. Spark also applies the limit pre-shuffle."""
    rank_col = f"{unused_prefix(df)}place"
    ranked_df = df.withColumn(
        rank_col, rank_fn().over(Window.partitionBy(group_col).orderBy(*order_by))
    )
    return ranked_df.where(col(rank_col) <= n).drop(rank_col)
