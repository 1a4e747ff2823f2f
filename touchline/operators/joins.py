"""Joins for skewed data, where one key may account for a large share of one side's rows.

None of these joins uses a broadcast hint. Spark broadcasts a side that is below its size threshold
and shuffles otherwise, which is when skew handling matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from touchline.operators.skew import find_hot_groups

_SEPARATE_SHUFFLE_COLUMN = "_own_shuffle"


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Perform an equi-join whose skewed partitions adaptive query execution can always split.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle and no
    downstream operator relies on the join's partitioning. An adjacent aggregate, window or join on
    the same key silently disables this. Adding a redundant hash of the join keys to the condition
    gives the join its own partitioning without changing the result. The hash is the first key
    because sorting by an integer is also cheaper than sorting by a long string.

    Inner joins can be split on either side; left, semi and anti joins only on the left. If one
    side's rows may all be identical, deduplicate it with `count_copies` first.

    If a `condition` on the non-key columns is given, rows with equal keys must also satisfy it, and
    the result keeps the left side's keys. An equality in `condition` acts as an extra join key that
    is computed from the rows rather than shuffled with them; in this case, so is the hash.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*keys)
    if condition is not None:
        right_key_names = {key: f"_right_{key}" for key in keys}
        key_conditions = [
            col(key) == col(name) for key, name in right_key_names.items()
        ]
        join_conditions = [
            key_hash == F.hash(*right_key_names.values()),
            *key_conditions,
            condition,
        ]
        return left.join(
            right.withColumnsRenamed(right_key_names), join_conditions, how
        ).drop(*right_key_names.values())
    left = left.withColumn(_SEPARATE_SHUFFLE_COLUMN, key_hash)
    right = right.withColumn(_SEPARATE_SHUFFLE_COLUMN, key_hash)
    return left.join(right, [_SEPARATE_SHUFFLE_COLUMN, *keys], how).drop(
        _SEPARATE_SHUFFLE_COLUMN
    )


def count_copies(rows: DataFrame, name: str) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as column `name`.

    Spark detects skew by shuffle size in bytes. Identical rows compress extremely well, so a large
    number of duplicates could otherwise reach a single task undetected.
    """
    return rows.groupBy(*rows.columns).agg(count("*").alias(name))


def left_join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Perform a one-to-many left join where one parent may have a large share of the children.

    Spark cannot split the right side of a left join. If sampling detects skew, this uses an inner
    join instead and unions the result with the unmatched parents.
    """
    if find_hot_groups(children, [key]).isEmpty():
        return join_skewed(parents, children, key, "left")
    unmatched_parents = parents.join(children.select(key).distinct(), key, "left_anti")
    return join_skewed(parents, children, key).unionByName(
        unmatched_parents, allowMissingColumns=True
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's size is within the session's broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(size_bytes)) <= threshold


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose non-null key is in `keys_df`. A small key set requires no shuffle."""
    keys = keys_df.select(key)
    # Spark cannot split the right side of a semi-join, so deduplicate the keys unless broadcasting.
    return join_skewed(
        rows, keys if fits_broadcast(keys) else keys.distinct(), key, "left_semi"
    )


def null_safe_semi_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is in `other_df`, using null-safe equality."""
    return _null_safe_join(rows, other_df, keys, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in `other_df`, using null-safe equality."""
    return _null_safe_join(rows, other_df, keys, "left_anti")


def _null_safe_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_conditions = [
        col(f"row.{key}").eqNullSafe(col(f"other.{key}")) for key in keys
    ]
    return rows.alias("row").join(other_df.alias("other"), join_conditions, how)
