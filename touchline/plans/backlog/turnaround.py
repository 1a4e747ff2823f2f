"""Turnaround time from form creation to submission."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    least,
    percentile_approx,
    product,
    trunc,
)

from touchline.clock import DEFAULT_CLOCK, Clock
from touchline.entities.forms import BGC, active_forms, trackable_registrations
from touchline.functions.times import (
    DAY,
    timestamp_literal,
    periods_between,
    seconds_between,
)
from touchline.operators.joins import join_skewed
from touchline.operators.quantiles import compute_exact_summary
from touchline.operators.tallies import sum_columns
from touchline.sources.tables import Tables

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def submission_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, median and 90th percentile turnaround per program and form kind."""
    forms = (
        active_forms(
            Tables(spark, data_dir).registrations, "program_id", "created_date"
        )
        .where(col("submitted_at") >= col("created_date"))
        .withColumn("seconds", seconds_between("created_date", "submitted_at"))
    )
    quantiles = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    summary = compute_exact_summary(
        forms, ["program_id", "form_kind"], "seconds", quantiles
    )
    return summary.withColumnsRenamed({"count": "forms", "mean": "mean_seconds"})


def approx_bgc_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate background-check turnaround quantiles per league and month in a single pass."""
    tables = Tables(spark, data_dir)
    submitted_at = col(BGC.submitted)
    bgc_forms = tables.registrations.where(
        BGC.is_active() & (submitted_at >= col("created_date"))
    )
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        seconds_between("created_date", submitted_at),
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        join_skewed(bgc_forms, tables.programs, "program_id")
        .groupBy(
            "league_id", trunc(submitted_at.cast("date"), "month").alias("month_start")
        )
        .agg(
            count("*").alias("forms"),
            *[estimates[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)],
        )
    )


def submission_survival_curve(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Estimate the share of forms still unsubmitted per organization and age in days.

    Uses the Kaplan-Meier estimator: open forms are right-censored at their current age, so recent
    forms do not inflate turnaround. Window functions run on counts by age, not individual forms.
    """
    tables = Tables(spark, data_dir)
    now = timestamp_literal(clock.now)
    age = periods_between("created_date", least("submitted_date", now), DAY)
    counts_by_age = (
        trackable_registrations(tables.registrations)
        .where(col("created_date") <= now)
        .groupBy("program_id", age.alias("age_days"))
        .agg(
            count("*").alias("forms"),
            count_if(col("submitted_date") <= now).alias("submitted"),
        )
        .join(tables.programs, "program_id")
        .groupBy("org_id", "age_days")
        .agg(*sum_columns("forms", "submitted"))
    )
    org_window = Window.partitionBy("org_id")
    at_risk = F.sum("forms").over(org_window.orderBy(desc("age_days")))
    survival_factor = 1 - col("submitted") / col("at_risk")
    return (
        counts_by_age.select(
            "org_id", "age_days", at_risk.alias("at_risk"), "submitted"
        )
        .where(col("submitted") > 0)
        .withColumn(
            "share_open", product(survival_factor).over(org_window.orderBy("age_days"))
        )
    )
