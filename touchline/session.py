"""Spark session creation and configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Master, memory, shuffle partitions and spark.checkpoint.dir are configured per deployment.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer a shuffled hash join to sort-merge when all partitions of one side are below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    # Exporting rows costs far more than their shuffle size suggests, so keep parallelism high.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
    # Beyond 2000 partitions Spark averages shuffle block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Streaming and iterative jobs reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression costs more than planning a wide report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "touchline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings, overridden by `settings`."""
    options = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, changes: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
