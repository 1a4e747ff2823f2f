"""Read source tables from a directory with one `<name>.parquet` file or subdirectory per table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from touchline.clock import ReportWindow
from touchline.functions.times import is_in_window
from touchline.sources.footers import find_schema_problems
from touchline.sources.schemas import DATE, SCHEMAS

_MAIL_DAY_COLUMN = "_utc_day"


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of the source table `name` under `folder`."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def cluster_by_day(email_logs: DataFrame) -> DataFrame:
    """Cluster the email log by day before writing, to enable data skipping on date ranges.

    Spark can skip Parquet pages using statistics on a date column, but not on a TIMESTAMP_NTZ
    column. This adds a date column and sorts by it within each partition, which needs no shuffle.
    """
    day = col("date_created").cast("date")
    return email_logs.withColumn(_MAIL_DAY_COLUMN, day).sortWithinPartitions(
        _MAIL_DAY_COLUMN
    )


class Tables:
    """Expose the source tables as attributes, such as `tables.registrations`.

    Each table is loaded lazily with its declared schema, which avoids a schema inference job.
    """

    def __init__(self, spark: SparkSession, folder: str, **overrides: DataFrame):
        self.spark = spark
        self.folder = folder
        self._replaced = overrides
        self._frames = dict(overrides)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"there is no source table named {name!r}")
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read(name, SCHEMAS[name])
        return self._frames[name]

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden, typically by filtered versions."""
        return Tables(self.spark, self.folder, **{**self._replaced, **overrides})

    def email_logs_within(self, window: ReportWindow) -> DataFrame:
        """Return email logs in `window`, with data skipping if written using `cluster_by_day`."""
        logs = self._replaced.get("email_logs")
        if logs is None:
            schema = StructType(list(SCHEMAS["email_logs"])).add(_MAIL_DAY_COLUMN, DATE)
            day = col(_MAIL_DAY_COLUMN)
            day_filter = day.isNull() | day.between(
                window.start.date(), window.end.date()
            )
            logs = (
                self._read("email_logs", schema)
                .where(day_filter)
                .drop(_MAIL_DAY_COLUMN)
            )
        return logs.where(is_in_window("date_created", window))

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Return a streaming DataFrame over a table's existing and newly arriving files."""
        # By default Spark ignores files more than a week older than the newest one, which could
        # drop restored or copied files.
        reader = self.spark.readStream.options(
            maxFileAge="36500d", maxFilesPerTrigger=files_per_batch
        )
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        return reader.schema(SCHEMAS[name]).parquet(
            table_path(self.folder, f"{{{name}}}")
        )

    def verify(self, names: Iterable[str] = SCHEMAS) -> None:
        """Validate every file of the given tables against its declared schema.

        Columns missing from a Parquet file are read as nulls, which would otherwise produce a
        plausible but incorrect report.
        """
        files_by_table = {name: sorted(self[name].inputFiles()) for name in names}
        if problems := find_schema_problems(self.spark, files_by_table):
            raise SchemaMismatch("; ".join(problems))

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(table_path(self.folder, name))
