"""Views of the forms report for troubleshooting specific issues."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from touchline.clock import DEFAULT_CLOCK, Clock
from touchline.entities.forms import (
    BGC,
    FORM_KEY,
    FORM_KINDS,
    REG,
    VERSION_ORDER,
    rank_versions,
)
from touchline.entities.seasons import is_real_season
from touchline.functions.text import normalize_text
from touchline.functions.times import DAY, timestamp_literal
from touchline.operators.joins import count_copies, join_skewed
from touchline.operators.tallies import sum_columns, weighted_sum_columns
from touchline.plans.forms.requirement import chosen_forms, forms_requirement
from touchline.sources.tables import Tables

# Default season IDs for `forms_for_listed_seasons`.
WATCHED_SEASONS = (
    1025,
    1046,
    1050,
    1051,
    1058,
    1062,
    1069,
    1078,
    1079,
    1083,
    1086,
    1095,
    1102,
    1110,
    1112,
    1116,
    1132,
    1136,
    1138,
    1142,
    1148,
)

_FORM_AND_COACH_COLUMNS = (
    "registration_id",
    "member_id",
    "season_id",
    "org_name",
    "program_name",
    "first_name",
    "last_name",
    "login_user_name",
)


def registration_version_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each registration with its version rank and whether each form should remain active."""
    registrations = Tables(spark, data_dir).registrations
    versions = rank_versions(
        registrations.select(*FORM_KEY, *VERSION_ORDER, REG.flag, BGC.flag)
    )
    labels = [kind.version_label() for kind in FORM_KINDS]
    return versions.select("registration_id", *FORM_KEY, "rn", *labels)


def forms_anomalies(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return superseded forms that are still active, with coach details for follow-up."""
    columns = (
        *_FORM_AND_COACH_COLUMNS,
        "rn",
        "reg_status_dup_indicator",
        "bgc_status_dup_indicator",
    )
    is_stale = (col("rn") > 1) & (REG.is_active() | BGC.is_active())
    return chosen_forms(Tables(spark, data_dir), clock, columns, keep=is_stale)


def forms_excess_versions(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return all but the latest two versions per member and season to flag repeated creation."""
    columns = (*_FORM_AND_COACH_COLUMNS, "registration_status", "created_date", "rn")
    return chosen_forms(Tables(spark, data_dir), clock, columns, keep=col("rn") > 2)


def forms_for_listed_seasons(
    spark: SparkSession,
    data_dir: str,
    season_ids: Collection[int] = WATCHED_SEASONS,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Return the status of every form in the given seasons."""
    tables = Tables(spark, data_dir)
    season_registrations = tables.registrations.where(
        col("season_id").isin(list(season_ids))
    )
    status_columns = ("season_activation_status", "registration_status", "bgc_status")
    columns = (*_FORM_AND_COACH_COLUMNS, *status_columns, "rn")
    return chosen_forms(
        tables.replace(registrations=season_registrations), clock, columns
    )


def forms_for_member(
    spark: SparkSession,
    data_dir: str,
    member_id: int,
    program_id: int | None = None,
    clock: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Return a member's full report rows for a support request, optionally filtered by program."""
    tables = Tables(spark, data_dir)
    member_filter = col("member_id") == member_id
    # Look up the person ID first so Parquet predicate pushdown can skip most of each large table.
    member = tables.org_members.where(member_filter).first()
    person_filter = col("person_id") == (member.person_id if member else None)
    member_tables = tables.replace(
        registrations=tables.registrations.where(member_filter),
        org_members=tables.org_members.where(member_filter),
        persons=tables.persons.where(person_filter),
        accounts=tables.accounts.where(person_filter),
    )
    if program_id is not None:
        member_tables = member_tables.replace(
            programs=tables.programs.where(col("program_id") == program_id)
        )
    return forms_requirement(member_tables, clock)


def forms_recent_bgc_inactive(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return forms modified in the last day whose background check is inactive."""
    tables = Tables(spark, data_dir)
    # A version's rank depends only on newer versions, so older ones can be skipped at scan time.
    recent_registrations = tables.registrations.where(
        col("last_modified_date") >= timestamp_literal(clock.now - DAY)
    )
    columns = (*_FORM_AND_COACH_COLUMNS, "bgc_status", "last_modified_eastern", "rn")
    is_bgc_inactive = col(BGC.flag) == 0
    return chosen_forms(
        tables.replace(registrations=recent_registrations),
        clock,
        columns,
        is_bgc_inactive,
    )


def forms_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count forms report rows by program, season and organization name.

    Avoids building the report by weighting each registration by its coach's account count.
    """
    tables = Tables(spark, data_dir)
    account_counts = tables.accounts.groupBy("person_id").count()
    person_weights = tables.persons.join(account_counts, "person_id", "left").select(
        "person_id", coalesce("count", lit(1)).alias("form_count")
    )
    member_weights = join_skewed(tables.org_members, person_weights, "person_id")
    name_columns = ("program_name", "season_short_name", "org_name")
    forms = tables.registrations.where(is_real_season()).select(*FORM_KEY, "program_id")
    return (
        join_skewed(count_copies(forms, "versions"), member_weights, "member_id")
        .groupBy("program_id", "season_id")
        .agg(*weighted_sum_columns(["form_count"], "versions"))
        .join(tables.programs, "program_id")
        .join(tables.seasons.drop("program_id"), "season_id")
        .groupBy(*[normalize_text(column).alias(column) for column in name_columns])
        .agg(*sum_columns("form_count"))
    )
