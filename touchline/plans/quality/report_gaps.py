"""Diagnostics for duplicate rows, missing values and count discrepancies in the activity report."""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
)

from touchline.clock import DEFAULT_CLOCK, Clock
from touchline.entities.coaching import (
    coach_roles,
    division_seasons,
    count_member_roles,
)
from touchline.entities.seasons import with_season_program
from touchline.functions.text import format_code
from touchline.operators.joins import join_skewed
from touchline.plans.activity.directors import director_contacts
from touchline.plans.activity.form_kpis import FORM_FIGURES, form_counts
from touchline.plans.activity.spine import get_subscribed_seasons
from touchline.sources.tables import Tables


def report_row_multipliers(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return each season's row count in the activity report and its three fan-out factors.

    Divide a season's metrics by `report_rows` before summing them to avoid double counting.
    """
    tables = Tables(spark, data_dir)
    metric_columns = [
        name
        for form in FORM_FIGURES
        for name in (form.required, form.outstanding, form.submissions.cumulative)
    ]
    fanouts = [greatest(count_if(col(name) > 0), lit(1)) for name in metric_columns]
    forms = form_counts(tables.registrations, clock.window).groupBy("season_id")
    directors = director_contacts(tables).groupBy("org_id")
    factors = ("subscriptions", "director_rows", "form_combinations")
    return (
        get_subscribed_seasons(tables, clock.now)
        .groupBy("season_id", "org_id")
        .agg(count("*").alias("subscriptions"))
        .join(directors.agg(count("*").alias("director_rows")), "org_id", "left")
        .join(
            forms.agg(reduce(mul, fanouts).alias("form_combinations")),
            "season_id",
            "left",
        )
        .fillna(1, factors)
        .select(
            "season_id",
            "org_id",
            *factors,
            reduce(mul, map(col, factors)).alias("report_rows"),
        )
    )


def unreachable_organizations(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return organizations in the activity report that have no director with an email address.

    `has_phone` indicates whether any director has a phone number.
    """
    tables = Tables(spark, data_dir)
    directors = (
        director_contacts(tables)
        .groupBy("org_id")
        .agg(
            count_distinct("person_id").alias("directors"),
            bool_or(col("od_email_address").contains("@")).alias("has_address"),
            bool_or(col("od_contact_number").rlike("[0-9]")).alias("has_phone"),
        )
    )
    return (
        get_subscribed_seasons(tables, clock.now)
        .where(col("org_id").isNotNull())
        .groupBy("org_id")
        .agg(count_distinct("season_id").alias("running_seasons"))
        .join(directors, "org_id", "left")
        .fillna({"directors": 0, "has_address": False, "has_phone": False})
        .where(~col("has_address"))
        .drop("has_address")
    )


def duplicate_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate coach roles per person and division. The reports count every duplicate.

    `first_role_id` identifies the record to keep when deduplicating.
    """
    tables = Tables(spark, data_dir)
    duplicates = (
        coach_roles(tables)
        .where(col("person_id").isNotNull())
        .groupBy("division_id", "person_id", format_code("role_id").alias("role_id"))
        .agg(
            count("*").alias("roles"),
            F.min("person_object_role_id").alias("first_role_id"),
        )
        .where(col("roles") > 1)
    )
    duplicates_with_season = join_skewed(
        duplicates, division_seasons(tables), "division_id"
    )
    return duplicates_with_season.select("season_id", *duplicates.columns)


def cross_org_coaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count coaches per season whose membership belongs to a different organization.

    The activity report counts their roles but not their emails, because emails are attributed to
    the member's organization.
    """
    tables = Tables(spark, data_dir)
    members = tables.org_members.select(
        "member_id", col("org_id").alias("member_org_id")
    )
    return (
        join_skewed(count_member_roles(tables), members, "member_id")
        .transform(
            join_skewed, with_season_program(tables.divisions, tables), "division_id"
        )
        .where(col("member_org_id") != col("org_id"))
        .groupBy("season_id", "org_id")
        .agg(
            F.sum("roles").alias("associations"),
            count_distinct("member_id").alias("coaches"),
            count_distinct("member_org_id").alias("home_organizations"),
        )
    )
