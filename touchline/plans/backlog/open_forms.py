"""Backlog metrics for all unsubmitted forms, regardless of age."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, stack, when

from touchline.clock import DEFAULT_CLOCK, Clock
from touchline.entities.forms import REG, active_forms, trackable_registrations
from touchline.entities.seasons import running_seasons
from touchline.functions.times import (
    DAY,
    ceil_to_local_date,
    timestamp_literal,
    periods_between,
)
from touchline.operators.tallies import compute_daily_running_totals, sum_columns
from touchline.sources.tables import Tables


def outstanding_aging(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Count each organization's outstanding forms by age band at the start of the report date."""
    tables = Tables(spark, data_dir)
    cutoff = timestamp_literal(clock.window.end)
    registrations = tables.registrations.where(col("created_date") <= cutoff)
    counts_by_age = (
        active_forms(registrations, "program_id", "created_date")
        .where("outstanding")
        .groupBy(
            "program_id",
            "form_kind",
            periods_between("created_date", cutoff, DAY).alias("age"),
        )
        .agg(count("*").alias("forms"))
    )
    age = col("age")
    age_band = (
        when(age < 7, "0-6")
        .when(age < 14, "7-13")
        .when(age < 28, "14-27")
        .otherwise("28+")
    )
    return (
        counts_by_age.join(tables.programs, "program_id")
        .groupBy("org_id", "form_kind", age_band.alias("age_band"))
        .agg(*sum_columns("forms"), F.max(age).alias("oldest_days"))
    )


def daily_open_backlog(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2025, 1, 1),
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Count open registration forms per organization at the start of each day.

    Each form contributes a +1 delta the day after creation and a -1 delta the day after
    submission, so the cost does not grow with the date range or with how long forms stay open.
    """
    tables = Tables(spark, data_dir)
    stacked_deltas = stack(lit(2), "created_date", lit(1), "submitted_date", lit(-1))
    deltas = (
        trackable_registrations(tables.registrations)
        .select("program_id", stacked_deltas.alias("at", "open_forms"))
        .where(col("at").isNotNull())
        .groupBy("program_id", ceil_to_local_date("at").alias("report_date"))
        .agg(*sum_columns("open_forms"))
    )
    programs = tables.programs.select("program_id", "org_id").dropna()
    seed_rows = programs.withColumns(
        {"report_date": lit(first_date), "open_forms": lit(0)}
    )
    org_deltas = (
        deltas.join(programs, "program_id").unionByName(seed_rows).drop("program_id")
    )
    return compute_daily_running_totals(
        org_deltas, ["org_id"], "report_date", first_date, clock.report_date
    )


def top_backlog_seasons(
    spark: SparkSession, data_dir: str, top: int = 3, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return each organization's running seasons with the most outstanding registrations."""
    tables = Tables(spark, data_dir)
    rank_window = Window.partitionBy("org_id").orderBy(desc("outstanding"), "season_id")
    rank = row_number().over(rank_window).alias("backlog_rank")
    return (
        tables.registrations.where(REG.is_outstanding())
        .groupBy("season_id")
        .agg(count("*").alias("outstanding"))
        .join(running_seasons(tables, clock.now), "season_id")
        .join(tables.programs, "program_id")
        .select("org_id", rank, "season_id", "outstanding")
        .where(col("backlog_rank") <= top)
    )
