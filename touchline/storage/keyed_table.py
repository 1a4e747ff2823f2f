"""A table with one row per key that supports upserts and deletes without a full rewrite."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from touchline.operators.frames import create_empty_df, union_all
from touchline.operators.joins import null_safe_anti_join
from touchline.storage import files

_COMMIT_MARKER = "_COMMITTED"
_WHOLE, _CHANGES = "whole", "changes"
_TOMBSTONE_COLUMN = "_removed"


class KeyedTable:
    """A merge-on-read table stored as numbered Parquet directories of snapshots and deltas.

    A directory becomes visible once its commit marker is written and is immutable afterwards, so a
    failed write leaves the last committed state readable. Concurrent writers are not supported.

    When more than `compaction_threshold` directories are live, the newest are compacted, starting
    from the oldest one that is no larger than all later ones combined. This avoids rewriting a
    large table for a few changes and keeps write amplification logarithmic. Directories superseded
    by compaction are no longer read and may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        compaction_threshold: int = 10,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._rewrite_every = compaction_threshold
        self.keys = list(keys)

    def last_commit(self) -> int:
        """Return the ID of the latest completed commit, or -1 if there is none."""
        live_dirs = self._live_folders()
        return _parse_folder_number(live_dirs[-1]) if live_dirs else -1

    def read(self) -> DataFrame:
        """Return the current rows. Only deltas are aggregated; the snapshot is just filtered."""
        layers = [self._read_folder(name) for name in self._live_folders()]
        if not layers:
            return create_empty_df(self._spark, self._schema)
        snapshot, *deltas = layers
        if deltas:
            updates = self._newest(deltas)
            snapshot = null_safe_anti_join(snapshot, updates, self.keys).unionByName(
                updates
            )
        return snapshot.where(~col(_TOMBSTONE_COLUMN)).select(*self._schema.names)

    def commit(
        self, commit_id: int, changes: DataFrame, delete_condition: Column | None = None
    ) -> None:
        """Upsert `changes`, which must have at most one row per key. Replaying a commit is a no-op.

        Rows matching `delete_condition` delete their key from the table instead.
        """
        if commit_id <= self.last_commit():
            return
        num_layers = len(self._live_folders())
        self._write_folder(
            commit_id, _CHANGES if num_layers else _WHOLE, changes, delete_condition
        )
        if num_layers >= self._rewrite_every:
            self._merge(commit_id)

    def _merge(self, commit_id: int) -> None:
        live_dirs = self._live_folders()
        sizes = [
            files.size(self._spark, f"{self._folder}/{name}") for name in live_dirs
        ]
        candidate_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        start_index = min([*candidate_indices, len(live_dirs) - 2])
        if start_index == 0:
            self._write_folder(commit_id, _WHOLE, self.read())
        else:
            compacted = self._newest(
                [self._read_folder(name) for name in live_dirs[start_index:]]
            )
            suffix = f"{_CHANGES}-after-{_parse_folder_number(live_dirs[start_index - 1]):010d}"
            self._write_folder(commit_id, suffix, compacted, col(_TOMBSTONE_COLUMN))

    def _write_folder(
        self,
        commit_id: int,
        suffix: str,
        df: DataFrame,
        delete_condition: Column | None = None,
    ) -> None:
        folder = f"{self._folder}/{commit_id:010d}-{suffix}"
        is_deleted = (
            lit(False)
            if delete_condition is None
            else delete_condition.eqNullSafe(True)
        )
        flagged = df.select(*self._schema.names, is_deleted.alias(_TOMBSTONE_COLUMN))
        flagged.write.mode("overwrite").parquet(folder)
        files.write_text(self._spark, f"{folder}/{_COMMIT_MARKER}")

    def _live_folders(self) -> list[str]:
        """List the latest committed snapshot and its live delta directories, oldest first."""
        live_dirs: list[str] = []
        for name in files.list_marked_folders(
            self._spark, self._folder, _COMMIT_MARKER
        ):
            if name.endswith(_WHOLE):
                live_dirs = []
            elif base_commit := name.partition("-after-")[2]:
                live_dirs = [
                    prev
                    for prev in live_dirs
                    if _parse_folder_number(prev) <= int(base_commit)
                ]
            live_dirs.append(name)
        return live_dirs

    def _read_folder(self, name: str) -> DataFrame:
        schema = StructType(list(self._schema)).add(_TOMBSTONE_COLUMN, "boolean")
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{name}")

    def _newest(self, layers: Sequence[DataFrame]) -> DataFrame:
        if len(layers) == 1:
            return layers[0]
        versioned = union_all(
            layer.withColumn("_layer", lit(i)) for i, layer in enumerate(layers)
        )
        latest_row = max_by(
            struct(*self._schema.names, _TOMBSTONE_COLUMN), "_layer"
        ).alias("row")
        return versioned.groupBy(*self.keys).agg(latest_row).select("row.*")


def _parse_folder_number(folder: str) -> int:
    return int(folder.partition("-")[0])
