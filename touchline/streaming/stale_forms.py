"""Detect forms that remain active after being superseded by a newer version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from touchline.entities.forms import (
    FORM_KEY,
    FORM_KINDS,
    filter_keyed_registrations,
    latest_version,
)
from touchline.sources.schemas import COUNT, ID, build_schema
from touchline.storage.keyed_table import KeyedTable
from touchline.streaming.runs import LARGE_STATE_SETTINGS, TriggerConfig, StreamRun

STALE_FORMS_SCHEMA = build_schema(
    member_id=ID,
    season_id=ID,
    latest_registration_id=ID,
    versions=COUNT,
    stale_reg=COUNT,
    stale_bgc=COUNT,
)


def stream_version_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain a table of members and seasons with a superseded form that is still active.

    The state per form is its latest version and three counts, regardless of the number of versions
    or their arrival order. A superseded version stays superseded, so anomalies are never retracted.
    """
    run = StreamRun(spark, "version_anomalies", data_dir, output_dir, trigger)
    table = KeyedTable(spark, f"{run.folder}/table", STALE_FORMS_SCHEMA, FORM_KEY)
    active_flags = {
        kind.name: when(kind.is_active(), 1).otherwise(0) for kind in FORM_KINDS
    }
    forms = (
        filter_keyed_registrations(run.stream("registrations"))
        .withColumns(active_flags)
        .groupBy(*FORM_KEY)
        .agg(
            latest_version(*active_flags).alias("latest"),
            count("*").alias("versions"),
            *[F.sum(kind).alias(kind) for kind in active_flags],
        )
    )
    anomalies = forms.select(
        *FORM_KEY,
        col("latest.registration_id").alias("latest_registration_id"),
        "versions",
        *[
            (col(kind) - col("latest")[kind]).alias(f"stale_{kind}")
            for kind in active_flags
        ],
    ).where((col("stale_reg") > 0) | (col("stale_bgc") > 0))
    run.keep_current(anomalies, table, LARGE_STATE_SETTINGS)
    return table.read()
