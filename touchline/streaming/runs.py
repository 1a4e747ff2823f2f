"""Run streaming queries that write to stored tables.

No job uses a watermark, because source rows can arrive weeks late and none may be dropped. Spark
may replay a micro-batch after a restart, so every job uses the batch ID to make writes idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline.session import temporary_settings
from touchline.sources.tables import Tables
from touchline.storage.keyed_table import KeyedTable
from touchline.storage.scratch import make_unique_path

# For state with a few rows per day. Spark maintains and commits one state store per shuffle
# partition, and the session may be configured with thousands of them.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "8"}

# For state that grows with the source and must therefore stay off the JVM heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming job.

    By default the job processes all available files and stops, which suits scheduled runs. With an
    `interval` such as "5 minutes" it keeps running. Progress is checkpointed after every batch.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


class StreamRun:
    """One run of a streaming job. Runs with the same `output_dir` resume from its checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output_dir: str | None,
        trigger: TriggerConfig,
    ):
        self.tables = Tables(spark, data_dir)
        self.folder = f"{output_dir or make_unique_path(spark, 'streams')}/{name}"
        self._spark = spark
        self._pace = trigger

    def stream(self, table_name: str) -> DataFrame:
        return self.tables.stream(table_name, self._pace.files_per_batch)

    def streaming(self, table_name: str) -> Tables:
        """Return the source tables with `table_name` replaced by a streaming DataFrame."""
        return self.tables.replace(**{table_name: self.stream(table_name)})

    def keep_current(
        self,
        aggregate_df: DataFrame,
        table: KeyedTable,
        state_settings: Mapping[str, str],
    ) -> None:
        """Sync a streaming aggregate to `table` by upserting the groups updated in each batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > table.last_commit():
                table.commit(batch_id, batch_df)
            else:
                # Already committed before a restart, but must be evaluated to advance Spark's state.
                batch_df.write.format("noop").mode("append").save()

        self.drain(aggregate_df, process_batch, state_settings)

    def drain(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Run the query, passing each batch's new or updated rows and its ID to `process_batch`."""
        interval = self._pace.interval
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        # A query takes its own copy of the session's settings when it starts.
        with temporary_settings(self._spark, settings or {}):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
