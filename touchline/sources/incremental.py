"""Incrementally loaded copies of the two largest source tables."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, map_from_arrays
from pyspark.sql.types import StructType

from touchline.clock import DEFAULT_CLOCK, Clock
from touchline.functions.times import timestamp_literal
from touchline.operators.frames import create_empty_df, union_all
from touchline.parallel import in_parallel
from touchline.sources.schemas import INT, SCHEMAS, TIME
from touchline.sources.tables import Tables
from touchline.storage import files
from touchline.storage.keyed_table import KeyedTable
from touchline.storage.publishing import publishing

# A source takes a table, its timestamp column, a start (None if unbounded) and an end. It returns
# the rows in that inclusive range, plus rows with a null timestamp.
Source = Callable[[str, str, datetime | None, datetime], DataFrame]


def refresh_copies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    overlap_days: int = 30,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Refresh the email log and registration copies up to `clock.now` and return row counts."""
    source = make_folder_source(Tables(spark, data_dir))
    return refresh(
        spark, source, f"{output_dir}/copies", clock.now, timedelta(days=overlap_days)
    )


def refresh(
    spark: SparkSession,
    source: Source,
    folder: str,
    cutoff: datetime,
    overlap: timedelta,
) -> DataFrame:
    """Refresh both copies in `folder` and return their `IncrementalCopy.refresh` summaries."""
    copies = [MailCopy(spark, folder), RegistrationCopy(spark, folder)]
    return union_all(
        in_parallel(spark, lambda copy: copy.refresh(source, cutoff, overlap), copies)
    )


def make_folder_source(tables: Tables) -> Source:
    """Create a `Source` backed by the input Parquet tables."""

    def fetch(
        table: str, time_column: str, start: datetime | None, end: datetime
    ) -> DataFrame:
        tables.verify([table])
        in_range = col(time_column) <= timestamp_literal(end)
        if start is not None:
            in_range &= col(time_column) >= timestamp_literal(start)
        return tables[table].where(col(time_column).isNull() | in_range)

    return fetch


class IncrementalCopy(ABC):
    """A stored copy of one source table. Each run commits by writing its manifest last.

    Concurrent writers are not supported.
    """

    table: str
    time: str

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = f"{folder}/{self.table}"
        self._schema = SCHEMAS[self.table]

    def refresh(
        self, source: Source, cutoff: datetime, overlap: timedelta
    ) -> DataFrame:
        """Load rows from `overlap` before the last committed cutoff up to `cutoff`.

        The overlap captures late-arriving rows. The first run is a full load. Returns one row with
        `table_name`, `span_start`, `fetched_rows`, and the copy's `stored_rows` and
        `newest_stored` timestamp after this run.
        """
        last_run_id, manifest = self._last_record()
        start = None
        if manifest:
            last_cutoff = datetime.fromisoformat(manifest["cutoff"])
            if cutoff < last_cutoff or overlap < timedelta():
                raise ValueError(
                    f"{self.table} is copied up to {last_cutoff} and cannot go back"
                )
            start = last_cutoff - overlap
        fetch_metrics = Observation()
        df = source(self.table, self.time, start, cutoff).select(*self._schema.names)
        max_time = F.max(self.time).cast("string")
        df = df.observe(
            fetch_metrics, count("*").alias("rows"), max_time.alias("newest")
        )
        new_manifest = self._store(
            df, last_run_id + 1, manifest, start, cutoff - overlap
        )
        new_manifest["cutoff"] = cutoff.isoformat()
        with publishing(
            self._spark, f"{self._folder}/runs/{last_run_id + 1:010d}.json"
        ) as staging_path:
            files.write_text(self._spark, staging_path, json.dumps(new_manifest))
        return self._totals(fetch_metrics.get["newest"]).select(
            lit(self.table).alias("table_name"),
            (timestamp_literal(start) if start else lit(None).cast(TIME)).alias(
                "span_start"
            ),
            lit(fetch_metrics.get["rows"]).cast("bigint").alias("fetched_rows"),
            "stored_rows",
            "newest_stored",
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the copy as of the last committed run."""

    @abstractmethod
    def _store(
        self,
        df: DataFrame,
        run_id: int,
        manifest: dict,
        start: datetime | None,
        next_start: datetime,
    ) -> dict:
        """Write the fetched rows idempotently and return the fields for the new manifest."""

    @abstractmethod
    def _totals(self, max_fetched_time: str | None) -> DataFrame:
        """Return the copy's `stored_rows` and `newest_stored` immediately after a run."""

    def _totals_of(self, df: DataFrame) -> DataFrame:
        return df.agg(
            count("*").alias("stored_rows"), F.max(self.time).alias("newest_stored")
        )

    def _last_record(self) -> tuple[int, dict]:
        filenames = files.list_children(self._spark, f"{self._folder}/runs")
        latest_file = max(
            (name for name in filenames if name.endswith(".json")), default=None
        )
        if latest_file is None:
            return 0, {}
        manifest_json = files.read_text(
            self._spark, f"{self._folder}/runs/{latest_file}"
        )
        return int(latest_file.removesuffix(".json")), json.loads(manifest_json)


class RegistrationCopy(IncrementalCopy):
    """Incremental copy of registrations, upserted by `registration_id`."""

    table, time = "registrations", "last_modified_date"

    def read(self, *columns: str) -> DataFrame:
        """Read the copy as of the last committed run, optionally only the ID and `columns`."""
        return self._rows(*columns).read()

    def _store(self, df, run_id, manifest, start, next_start):
        self._rows().commit(self._rows().last_commit() + 1, df)
        return {}

    def _totals(self, max_fetched_time):
        # Project explicitly: changes are merged as whole rows, which prevents column pruning.
        return self._totals_of(self.read(self.time))

    def _rows(self, *columns: str) -> KeyedTable:
        keys, schema = ["registration_id"], self._schema
        if columns:
            schema = StructType(
                [field for field in schema if field.name in (*keys, *columns)]
            )
        return KeyedTable(self._spark, f"{self._folder}/rows", schema, keys)


class MailCopy(IncrementalCopy):
    """Incremental copy of the email log, which has no primary key.

    Each run replaces all stored rows in its time range and all rows with a null timestamp.
    Existing files are never rewritten: rows that the next run will refetch go in a separate
    partition, and the manifest records the timestamp up to which each earlier run is still valid.
    Directories no longer listed in the manifest can be deleted.
    """

    table, time = "email_logs", "date_created"

    def read(self, spark: SparkSession | None = None) -> DataFrame:
        """Read the copy as of the last committed run, filtering only truncated partitions."""
        spark = spark or self._spark
        parts = self._last_record()[1].get("parts")
        if not parts:
            return create_empty_df(spark, self._schema)
        dfs = []
        if complete_parts := [part for part in parts if not part["until"]]:
            dfs.append(self._read_parts(spark, complete_parts))
        if truncated_parts := [part for part in parts if part["until"]]:
            bounds = {part["run"]: part["until"] for part in truncated_parts}
            valid_until = map_from_arrays(lit(list(bounds)), lit(list(bounds.values())))
            is_current = col(self.time) < valid_until[col("run")].cast(TIME)
            dfs.append(self._read_parts(spark, truncated_parts).where(is_current))
        return union_all(dfs).drop("run")

    def _read_parts(self, spark: SparkSession, parts: list[dict]) -> DataFrame:
        reader = spark.read.schema(StructType(list(self._schema)).add("run", INT))
        return reader.parquet(*[f"{self._folder}/{part['folder']}" for part in parts])

    def _totals(self, max_fetched_time):
        if max_fetched_time is None:
            return self._totals_of(self.read())
        # Rows retained from earlier runs predate the fetched range, so its maximum is the latest.
        return self._spark.range(1, numPartitions=1).select(
            lit(self._count()).cast("bigint").alias("stored_rows"),
            lit(max_fetched_time).cast(TIME).alias("newest_stored"),
        )

    def _count(self) -> int:
        """Count stored emails. Spark reads only the Parquet footers unless a filter is needed."""
        # Use a separate session so these settings do not affect concurrent reads of other tables.
        session = self._spark.newSession()
        session.conf.set("spark.sql.sources.useV1SourceList", "")
        session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        return self.read(session).count()

    def _store(self, df, run_id, manifest, start, next_start):
        folder = f"rows/{run_id:010d}"
        is_finalized = (col(self.time) < timestamp_literal(next_start)).eqNullSafe(True)
        with publishing(self._spark, f"{self._folder}/{folder}") as staging_path:
            output_df = df.withColumns({"run": lit(run_id), "settled": is_finalized})
            output_df.write.partitionBy("settled").parquet(staging_path)
        replaced_from = (start or datetime.min).isoformat()
        retained_parts = [
            _truncate_part(part, replaced_from)
            for part in manifest.get("parts", [])
            if part["from"] < replaced_from
        ]
        time_ranges = {
            "settled=true": {"from": replaced_from, "before": next_start.isoformat()},
            "settled=false": {"from": next_start.isoformat()},
        }
        new_parts = [
            {
                "folder": f"{folder}/{name}",
                "run": run_id,
                **time_ranges[name],
                "until": None,
            }
            for name in files.list_children(self._spark, f"{self._folder}/{folder}")
            if name in time_ranges
        ]
        return {"parts": retained_parts + new_parts}


def _truncate_part(part: dict, cutoff: str) -> dict:
    """Cap a partition's manifest entry at `cutoff`, unless its whole range is before it."""
    if "before" in part and part["before"] <= cutoff:
        return part
    return {**part, "until": min(part["until"] or cutoff, cutoff)}
