"""Tables derived from each form's version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from touchline.entities.forms import (
    BGC,
    FORM_KEY,
    FORM_KINDS,
    REG,
    VERSION_ORDER,
    filter_keyed_registrations,
    get_latest_forms,
)
from touchline.operators.joins import join_skewed
from touchline.operators.ordered import position, scan_groups, successor
from touchline.sources.tables import Tables
from touchline.storage.scratch import make_unique_path, store


def registration_history_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return `registration_history`, an SCD Type 2 table of form versions.

    `valid_from` is inclusive. `valid_to` is exclusive and is null for the current version.
    """
    registrations_df = filter_keyed_registrations(Tables(spark, data_dir).registrations)
    versions_df = scan_groups(
        registrations_df.select(*FORM_KEY, *VERSION_ORDER, REG.status, BGC.status),
        FORM_KEY,
        VERSION_ORDER,
        version_no=position(),
        next=successor("last_modified_date"),
    )
    history_df = versions_df.select(
        "registration_id",
        *FORM_KEY,
        "version_no",
        REG.status,
        BGC.status,
        col("last_modified_date").alias("valid_from"),
        col("next.last_modified_date").alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )
    return store(
        history_df,
        f"{output_dir or make_unique_path(spark, 'history')}/registration_history",
    )


def stale_active_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deactivate superseded forms in a copy of the registrations and return the change log.

    Writes `repair_log` and `registrations_repaired`; the source is never modified.
    """
    registrations_df = Tables(spark, data_dir).registrations
    return repair_stale_forms(
        registrations_df, output_dir or make_unique_path(spark, "repair")
    )


def repair_stale_forms(registrations_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the change log, apply it to a copy of the registrations, and return the log.

    The log is computed from only a few columns and stored before it is joined to the full rows.
    """
    latest_df = get_latest_forms(registrations_df).select(
        *FORM_KEY, col("registration_id").alias("superseded_by")
    )
    flag_columns = [
        column
        for kind in FORM_KINDS
        for column in (
            col(kind.flag).alias(f"old_{kind.flag}"),
            when(kind.is_active(), 0)
            .otherwise(col(kind.flag))
            .alias(f"new_{kind.flag}"),
        )
    ]
    changes_df = store(
        join_skewed(
            registrations_df.where(REG.is_active() | BGC.is_active()),
            latest_df,
            FORM_KEY,
        )
        .where(col("registration_id") != col("superseded_by"))
        .select("registration_id", "superseded_by", *flag_columns),
        f"{output_dir}/repair_log",
    )
    repaired_df = registrations_df.join(
        changes_df, "registration_id", "left"
    ).withColumns(
        {kind.flag: coalesce(f"new_{kind.flag}", kind.flag) for kind in FORM_KINDS}
    )
    store(
        repaired_df.select(*registrations_df.columns),
        f"{output_dir}/registrations_repaired",
    )
    return changes_df
