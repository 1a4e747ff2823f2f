"""Ratios of counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nullif, try_divide


def percent(numerator: str, denominator: str, precision: int = 10) -> Column:
    """Return 100 * numerator / denominator, rounded half up to two decimal places.

    Uses decimal arithmetic because binary floating point misrounds ties such as 29/20000.
    Returns null if either input is null, the denominator is 0, or the result overflows `precision`.
    """
    scaled_numerator = col(numerator).cast("decimal(19,0)") * 100
    return try_divide(scaled_numerator, col(denominator)).try_cast(
        f"decimal({precision},2)"
    )


def null_if_zero(count: Column | str) -> Column:
    return nullif(count, lit(0))


def zero_if_null(count: Column | str) -> Column:
    return coalesce(count, lit(0))
