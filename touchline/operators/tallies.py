"""Aggregation helpers for report counts and running totals."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    when,
)

from touchline.clock import ReportWindow
from touchline.functions.ratios import percent
from touchline.functions.times import timestamp_literal, is_in_window


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def weighted_sum_columns(names: Iterable[str], weight_column: str) -> list[Column]:
    """Like `sum_columns`, but weight each row by `weight_column`."""
    return [F.sum(col(name) * col(weight_column)).alias(name) for name in names]


def sum_where(condition: Column, value_column: str) -> Column:
    """Sum `value_column` over rows that match `condition`, returning 0 if none match."""
    return F.sum(when(condition, col(value_column)).otherwise(0))


@dataclass(frozen=True)
class Kpi:
    """An event metric with three columns: cumulative count, new in the window, and percent new."""

    subject: str

    @property
    def cumulative(self) -> str:
        return f"cumulative_{self.subject}"

    @property
    def new(self) -> str:
        return f"new_{self.subject}_today"

    @property
    def share(self) -> str:
        return f"percent_new_{self.subject}"

    def counts(self, event_time: Column, window: ReportWindow) -> list[Column]:
        """Return cumulative and new count aggregates, ignoring null times and those after `window`."""
        return [
            count_if(event_time <= timestamp_literal(window.end)).alias(
                self.cumulative
            ),
            count_if(is_in_window(event_time, window)).alias(self.new),
        ]

    def totals(self) -> list[Column]:
        """Return aggregates that roll `counts` up to a coarser grouping."""
        return sum_columns(self.cumulative, self.new)

    def columns(self) -> list[Column]:
        """Return the three report columns, deriving the percentage from the two counts."""
        percent_new = percent(self.new, self.cumulative).alias(self.share)
        return [col(self.cumulative), col(self.new), percent_new]


def compute_daily_running_totals(
    deltas: DataFrame,
    keys: Sequence[str],
    date_column: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Compute running totals of `deltas` per key for every date in an inclusive range.

    All columns other than `keys` and `date_column` are summed. Deltas before the range count toward
    `start_date`, and each key's rows begin at its first delta. Deltas are pre-aggregated by day, so
    a window partition has at most one row per date, even for a hot key.
    """
    if end_date < start_date:
        raise ValueError(f"the date range {start_date} to {end_date} is empty")
    value_columns = [
        name for name in deltas.columns if name not in (*keys, date_column)
    ]
    daily_deltas = (
        deltas.where(col(date_column) <= lit(end_date))
        .groupBy(*keys, greatest(date_column, lit(start_date)).alias(date_column))
        .agg(*sum_columns(*value_columns))
    )
    date_window = Window.partitionBy(*keys).orderBy(date_column)
    valid_through = coalesce(
        date_sub(lead(date_column).over(date_window), 1), lit(end_date)
    )
    running_totals = daily_deltas.select(
        *keys,
        sequence(date_column, valid_through).alias(date_column),
        *[F.sum(name).over(date_window).alias(name) for name in value_columns],
    )
    return running_totals.withColumn(date_column, explode(date_column))
