"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from touchline.storage import files

_enclosing_folder: ContextVar[str | None] = ContextVar("enclosing_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()


def make_unique_path(
    spark: SparkSession, prefix: str, parent: str | None = None
) -> str:
    """Return a unique path, by default under the shared checkpoint directory."""
    parent = (
        parent or _enclosing_folder.get() or f"{get_checkpoint_folder(spark)}/touchline"
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def store(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path` as Parquet, overwriting existing data, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute `df` once, truncating its lineage and giving the optimizer accurate size statistics.

    Lazy results may still depend on the table, so it is kept until the `cleaning_up` block exits.
    """
    return store(df, make_unique_path(df.sparkSession, prefix))


class Scratch:
    """Context manager for intermediate tables that are deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        self._spark = spark
        self._folder = make_unique_path(spark, prefix, parent)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, scratch_dir = files.resolve_path(self._spark, self._folder)
        fs.delete(scratch_dir, True)

    def new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def materialize(self, df: DataFrame) -> DataFrame:
        return store(df, self.new_path())


@contextmanager
def cleaning_up(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables under one directory and delete it on exit.

    Results must be written or collected inside the block.
    """
    with Scratch(spark, "run") as scratch:
        token = _enclosing_folder.set(scratch.new_path())
        try:
            yield
        finally:
            _enclosing_folder.reset(token)
