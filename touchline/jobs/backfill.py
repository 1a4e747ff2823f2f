"""Backfill activity counts for past report dates."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.clock import DEFAULT_CLOCK, Clock
from touchline.entities.events import METRICS
from touchline.operators.frames import create_empty_df
from touchline.parallel import in_parallel
from touchline.plans.activity.trends import compute_volume_history
from touchline.sources.schemas import COUNT, DATE, ID, TIME, build_schema
from touchline.sources.tables import Tables
from touchline.storage import files
from touchline.storage.partitions import overwrite_partitions
from touchline.storage.scratch import make_unique_path, store

HISTORY_SCHEMA = build_schema(
    report_date=DATE,
    season_id=ID,
    window_start=TIME,
    window_end=TIME,
    **{
        f"{count_type}_{metric}": COUNT
        for metric in METRICS
        for count_type in ("cumulative", "new")
    },
)

_COMPLETION_MARKER = "_COMPLETE"


def daily_volume_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_date: date = date(2025, 11, 1),
    clock: Clock = DEFAULT_CLOCK,
    redo: Collection[date] = (),
) -> DataFrame:
    """Write and return per-season counts for every report date from `first_date` onward.

    Each date is a partition whose completion marker is written last. A run computes only unmarked
    dates and those in `redo`, in a single scan, so rerunning an interrupted backfill resumes it.
    """
    output_dir = output_dir or make_unique_path(spark, "backfill")
    num_days = (clock.report_date - first_date).days + 1
    if num_days < 1:
        raise ValueError(f"the date range {first_date} to {clock.report_date} is empty")
    requested_dates = {
        first_date + timedelta(days=offset) for offset in range(num_days)
    }
    pending_dates = sorted(
        (requested_dates - list_completed_dates(spark, output_dir)).union(redo)
    )
    if pending_dates:
        _write_date_partitions(
            compute_volume_history(Tables(spark, data_dir), pending_dates),
            pending_dates,
            output_dir,
        )
    in_range = col("report_date").between(first_date, clock.report_date)
    return read_history(spark, output_dir).where(in_range)


def list_completed_dates(spark: SparkSession, output_dir: str) -> set[date]:
    """Return the report dates whose partitions have a completion marker."""
    partition_names = files.list_marked_folders(
        spark, _table(output_dir), _COMPLETION_MARKER
    )
    return {
        date.fromisoformat(name.removeprefix("report_date="))
        for name in partition_names
    }


def read_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the counts from all completed partitions, skipping any that are still being written."""
    partition_paths = [
        _partition_path(output_dir, day)
        for day in list_completed_dates(spark, output_dir)
    ]
    if not partition_paths:
        return create_empty_df(spark, HISTORY_SCHEMA)
    reader = spark.read.schema(HISTORY_SCHEMA).option("basePath", _table(output_dir))
    return reader.parquet(*partition_paths).select(*HISTORY_SCHEMA.names)


def _write_date_partitions(
    df: DataFrame, report_dates: Collection[date], output_dir: str
) -> None:
    spark = df.sparkSession
    overwrite_partitions(df, _table(output_dir), "report_date")
    # Overwriting a partition removes its marker. Any still marked had no new rows, so clear them.
    for day in list_completed_dates(spark, output_dir).intersection(report_dates):
        store(
            create_empty_df(spark, HISTORY_SCHEMA).drop("report_date"),
            _partition_path(output_dir, day),
        )
    marker_paths = [
        f"{_partition_path(output_dir, day)}/{_COMPLETION_MARKER}"
        for day in report_dates
    ]
    in_parallel(spark, lambda path: files.write_text(spark, path), marker_paths)


def _table(output_dir: str) -> str:
    return f"{output_dir}/daily_volume_history"


def _partition_path(output_dir: str, report_date: date) -> str:
    return f"{_table(output_dir)}/report_date={report_date.isoformat()}"
