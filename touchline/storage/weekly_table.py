"""An append-only table, partitioned by week for efficient lookups of recent history."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, explode, lit, when
from pyspark.sql.types import StructType

from touchline.functions.times import week_start
from touchline.operators.frames import create_empty_df
from touchline.operators.joins import null_safe_semi_join, null_safe_anti_join
from touchline.storage import files
from touchline.storage.partitions import overwrite_partitions
from touchline.storage.scratch import Scratch


class _Partition(NamedTuple):
    """A partition holding one week's rows from batches `first` through `last`."""

    week: str
    first: int
    last: int


class WeeklyTable:
    """A Parquet table partitioned by the week of a non-null timestamp and by batch range.

    Appends are idempotent: a replayed batch overwrites its own partitions. To limit the number of
    partitions, every `compaction_interval`-th batch compacts the last `compaction_interval` batches,
    including itself, and compacted partitions are in turn compacted in tiers by the same factor.
    This keeps write amplification logarithmic. Partitions superseded by compaction are no longer
    read and may be expired once a later batch has completed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        time_col: str,
        compaction_interval: int = 10,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._time = time_col
        self._merge_every = compaction_interval

    def read(self) -> DataFrame:
        return self._read(self._parts())

    def read_near(
        self, df: DataFrame, before_batch: int, margin: timedelta = timedelta()
    ) -> DataFrame:
        """Read earlier batches for the weeks within `margin` (at most a week) of any row in `df`."""
        weeks = []
        if files.exists(self._spark, self._folder):
            ts, offset = col(self._time), lit(margin)
            nearby_weeks = array(
                week_partition_date(ts - offset),
                week_partition_date(ts),
                week_partition_date(ts + offset),
            )
            weeks = [
                str(week)
                for (week,) in df.select(explode(nearby_weeks)).distinct().collect()
            ]
        return self._read(self._parts(weeks, before_batch) if weeks else [])

    def append(self, batch_id: int, df: DataFrame) -> None:
        batch_span = 1
        while (batch_id + 1) % (batch_span * self._merge_every) == 0:
            batch_span *= self._merge_every
        first_batch = lit(batch_id)
        df = df.select(*self._schema.names)
        if batch_span > 1:
            candidates = [
                part
                for part in self._parts(before=batch_id)
                if part.first > batch_id - batch_span
            ]
            weeks = [
                week
                for week, n in Counter(part.week for part in candidates).items()
                if n > 1
            ]
            df = df.union(
                self._read([part for part in candidates if part.week in weeks])
            )
            is_compacted = (
                week_partition_date(col(self._time)).cast("string").isin(weeks)
            )
            first_batch = when(is_compacted, batch_id + 1 - batch_span).otherwise(
                batch_id
            )
        batch_range = concat_ws("-", first_batch, lit(batch_id))
        partition_cols = {
            "week": week_partition_date(col(self._time)),
            "batches": batch_range,
        }
        overwrite_partitions(
            df.withColumns(partition_cols), self._folder, *partition_cols
        )

    def append_unseen(self, batch_id: int, df: DataFrame) -> None:
        """Append `df`, deduplicated within the batch and against all earlier batches."""
        columns = self._schema.names
        deduplicated = df.select(*columns).distinct()
        if not files.exists(self._spark, self._folder):
            self.append(batch_id, deduplicated)
            return
        with Scratch(self._spark, "unseen-rows") as scratch:
            deduplicated = scratch.materialize(deduplicated)
            # Semi-join first so stored weeks are only scanned; a direct anti-join would shuffle them.
            existing = null_safe_semi_join(
                self.read_near(deduplicated, batch_id), deduplicated, columns
            )
            self.append(
                batch_id,
                null_safe_anti_join(
                    deduplicated, scratch.materialize(existing), columns
                ),
            )

    def _parts(
        self, weeks: Sequence[str] = ("*",), before: float = float("inf")
    ) -> list[_Partition]:
        """List partitions with batch IDs below `before`, except those superseded by compaction."""
        partitions = []
        pattern = f"{self._folder}/week={{{','.join(weeks)}}}/batches=*"
        for path in files.glob_paths(self._spark, pattern):
            week, batch_range = (
                name.partition("=")[2] for name in path.split("/")[-2:]
            )
            partitions.append(_Partition(week, *map(int, batch_range.split("-"))))
        live_partitions, min_batch_by_week = [], {}
        for part in sorted(partitions, key=lambda part: -part.last):
            if part.last < min_batch_by_week.get(part.week, before):
                live_partitions.append(part)
                min_batch_by_week[part.week] = part.first
        return live_partitions

    def _read(self, partitions: Sequence[_Partition]) -> DataFrame:
        if not partitions:
            return create_empty_df(self._spark, self._schema)
        paths = [
            "{}/week={}/batches={}-{}".format(self._folder, *part)
            for part in partitions
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)


def week_partition_date(timestamp: Column) -> Column:
    """Return the week start date used as the partition value for `timestamp`."""
    return week_start(timestamp.cast("date"))
