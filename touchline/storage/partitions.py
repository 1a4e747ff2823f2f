"""Dynamic partition overwrite for Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite the partitions present in `df`, leaving all others unchanged.

    Spark stages the files and replaces partitions only after every task has finished, so a failed
    write is safe to retry. The rebalance hint writes a small partition as one file and splits a
    large one across as many tasks as needed.
    """
    writer = df.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
