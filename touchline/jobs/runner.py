"""Single entry point for schedulers to run reports and log every run."""

from __future__ import annotations

import json
import uuid
from contextlib import suppress
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from touchline.clock import Clock
from touchline.errors import summarize
from touchline.jobs.export import export_report
from touchline.jobs.reports import DAILY_VOLUME, find_report
from touchline.sources.schemas import COUNT, TEXT, build_schema
from touchline.sources.tables import Tables
from touchline.storage import files
from touchline.storage.scratch import cleaning_up

RUN_LOG_SCHEMA = build_schema(
    run_id=TEXT,
    report_name=TEXT,
    status=TEXT,
    output_name=TEXT,
    row_count=COUNT,
    fingerprint=TEXT,
    error=TEXT,
)


@dataclass(frozen=True)
class ReportRun:
    """Result of a report run. Run IDs sort by start time."""

    run_id: str
    report_name: str
    status: str
    output_name: str | None = None
    row_count: int | None = None
    fingerprint: str | None = None
    error: str | None = None


class ReportFailed(RuntimeError):
    """Raised when a run fails to produce output. `run` is its log record; the cause is chained."""

    def __init__(self, run: ReportRun):
        super().__init__(f"report {run.report_name} failed: {run.error}")
        self.run = run


def run_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    name: str = DAILY_VOLUME.name,
    report_date: date | str | None = None,
    prefix: str | None = None,
    now: datetime | None = None,
    file_format: str = "csv",
) -> ReportRun:
    """Export a report, by default yesterday's activity report, and log the result.

    `name` is a report name or the path to a .sql file. Any failure is logged and then raised as
    ReportFailed.
    """
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    try:
        clock = Clock.at(now, report_date)
        report = find_report(spark, name)
        if report_date is not None:
            report = replace(report, dated=True)
        with cleaning_up(spark):
            tables = Tables(spark, data_dir)
            export = export_report(
                report, tables, clock, output_dir, prefix, file_format
            )
    except Exception as error:
        failed_run = ReportRun(run_id, name, "failure", error=summarize(error))
        # The run log is in the output directory, so this also fails if that is not writable.
        with suppress(Py4JJavaError):
            _write_run_log(spark, output_dir, failed_run)
        raise ReportFailed(failed_run) from error
    run = ReportRun(
        run_id, name, "success", export.name, export.row_count, export.fingerprint
    )
    _write_run_log(spark, output_dir, run)
    return run


def run_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the log of all successful and failed runs for an output directory."""
    return spark.read.schema(RUN_LOG_SCHEMA).json(f"{output_dir}/run_log")


def _write_run_log(spark: SparkSession, output_dir: str, run: ReportRun) -> None:
    path = f"{output_dir}/run_log/{run.run_id}.json"
    files.write_text(spark, path, json.dumps(asdict(run)) + "\n")
