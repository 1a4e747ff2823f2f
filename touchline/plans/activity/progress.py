"""Cumulative form and training completion rates by season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from touchline.clock import DEFAULT_CLOCK, Clock
from touchline.entities.forms import active_forms
from touchline.entities.training import assigned_courses, is_completed
from touchline.functions.ratios import percent
from touchline.functions.times import timestamp_literal
from touchline.sources.tables import Tables


def forms_provided_rate(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return counts and rates of provided and outstanding forms per season and form kind."""
    created_by_cutoff = col("created_date") <= timestamp_literal(clock.window.end)
    forms = active_forms(
        Tables(spark, data_dir).registrations.where(created_by_cutoff), "season_id"
    )
    counts = forms.groupBy("season_id", "form_kind").agg(
        count("*").alias("forms_required"),
        count_if("done").alias("forms_provided"),
        count_if("outstanding").alias("forms_outstanding"),
    )
    return counts.select(
        "*",
        percent("forms_provided", "forms_required").alias("percent_provided"),
        percent("forms_outstanding", "forms_required").alias("percent_outstanding"),
    )


def course_progress(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Count assigned, completed and outstanding classes per season and core course.

    Retakes of a course count as one class, which is completed once any attempt is completed.
    """
    completed_by_cutoff = (
        col("overall_date_completed") <= timestamp_literal(clock.window.end)
    ) & is_completed()
    classes = assigned_courses(Tables(spark, data_dir), passed=completed_by_cutoff)
    counts = classes.groupBy("season_id", "course_id").agg(
        count("*").alias("assigned"),
        count_if("passed").alias("completed"),
        count_if(~col("passed")).alias("outstanding"),
    )
    return counts.select(
        "*",
        percent("completed", "assigned").alias("percent_completed"),
        percent("outstanding", "assigned").alias("percent_outstanding"),
    )
