"""Exact quantiles per group, without sorting a group or holding it in memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from touchline.operators.joins import join_skewed
from touchline.storage.scratch import materialize

_BUCKET_BITS = 12


def compute_exact_summary(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute `count`, `mean` and the named quantiles of a non-null integer column per group.

    Quantile q is the value at rank ceil(q * count) in ascending order. The first pass builds a
    histogram with buckets of width 4096 to find the bucket containing each rank; the second counts
    individual values in those buckets only. The work per task therefore depends on the value range
    rather than on the number of rows in a group.
    """
    bucketed_values = df.select(
        struct(*keys).alias("group"),
        shiftright(value_column, _BUCKET_BITS).alias("bucket"),
        col(value_column).alias("value"),
    )
    # Materialize so Spark knows how small this side is before deciding whether to shuffle the values.
    target_buckets = materialize(
        _locate_positions(bucketed_values, quantiles), "quantile-buckets"
    )
    value_counts = (
        join_skewed(bucketed_values, target_buckets, ["group", "bucket"])
        .groupBy("group", "quantile", "value")
        .agg(
            count("*").alias("size"),
            *[F.max(name).alias(name) for name in ("count", "mean", "position")],
        )
    )
    value_window = Window.partitionBy("group", "quantile").orderBy("value")
    at_or_above_rank = value_counts.withColumn(
        "seen", F.sum("size").over(value_window)
    ).where("seen >= position")
    quantile_aggs = [
        F.min(when(col("quantile") == q, col("value"))).alias(q) for q in quantiles
    ]
    return (
        at_or_above_rank.groupBy("group")
        .agg(F.max("count").alias("count"), F.max("mean").alias("mean"), *quantile_aggs)
        .select("group.*", "count", "mean", *quantiles)
    )


def _locate_positions(
    bucketed_values: DataFrame, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Find each quantile's bucket and its position within that bucket, per group."""
    group_window = Window.partitionBy("group")
    histogram = (
        bucketed_values.groupBy("group", "bucket")
        .agg(
            count("*").alias("size"), F.sum(col("value").cast("double")).alias("total")
        )
        .withColumns(
            {
                "count": F.sum("size").over(group_window),
                "mean": F.sum("total").over(group_window)
                / F.sum("size").over(group_window),
                "below": F.sum("size").over(group_window.orderBy("bucket"))
                - col("size"),
            }
        )
    )
    positions = [
        struct(
            lit(name).alias("quantile"),
            (_quantile_rank(q) - col("below")).alias("position"),
        )
        for name, q in quantiles.items()
    ]
    return (
        histogram.select("*", inline(array(*positions)))
        .where(col("position").between(1, col("size")))
        .select("group", "bucket", "quantile", "position", "count", "mean")
    )


def _quantile_rank(quantile: Fraction) -> Column:
    if not 0 < quantile <= 1:
        raise ValueError(f"a quantile must be above 0 and at most 1, not {quantile}")
    ceil_numerator = col("count") * quantile.numerator + (quantile.denominator - 1)
    return call_function("div", ceil_numerator, lit(quantile.denominator))
