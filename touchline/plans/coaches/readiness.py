"""Season staffing gaps and coach completion of onboarding requirements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    when,
)

from touchline import codes
from touchline.clock import DEFAULT_CLOCK, Clock
from touchline.entities.coaching import coach_roles, member_associations
from touchline.entities.forms import (
    FORM_KEY,
    FORM_KINDS,
    REG,
    filter_keyed_registrations,
    get_latest_forms,
)
from touchline.entities.seasons import running_seasons, with_season_program
from touchline.entities.training import assigned_courses, is_completed
from touchline.functions.ratios import percent, zero_if_null
from touchline.functions.text import is_code
from touchline.operators.frames import union_all
from touchline.operators.joins import join_skewed
from touchline.sources.tables import Tables


def coach_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registration, background check and training readiness per coach and season.

    Only the latest version of each coach's form is used. Modules that the program has not enabled
    are treated as complete.
    """
    return _compute_readiness(Tables(spark, data_dir))


def season_readiness(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Count ready coaches and coaches missing each requirement per running season."""
    tables = Tables(spark, data_dir)
    modules = ("reg", "bgc", "training")
    return (
        _compute_readiness(tables.replace(seasons=running_seasons(tables, clock.now)))
        .groupBy("season_id")
        .agg(
            count("*").alias("coaches"),
            count_if("ready").alias("ready_coaches"),
            *[
                count_if(~col(f"{module}_ok")).alias(f"missing_{module}")
                for module in modules
            ],
        )
        .withColumn("percent_ready", percent("ready_coaches", "coaches"))
    )


def _compute_readiness(tables: Tables) -> DataFrame:
    forms = get_latest_forms(
        tables.registrations,
        *[
            (kind.is_active() & kind.is_done()).alias(f"{kind.name}_done")
            for kind in FORM_KINDS
        ],
    )
    # One flag per course: true if any assignment was passed, false if none, null if unassigned.
    course_id = col("course_id")
    passed = col("passed")
    passed_flags = [
        F.max(when(course_id == core_id, passed)) for core_id in codes.CORE_COURSES
    ]
    training = (
        assigned_courses(tables, passed=is_completed())
        .groupBy(*FORM_KEY)
        .agg(least(*passed_flags).alias("training_done"))
    )
    coaches = (
        member_associations(tables)
        .select(*FORM_KEY)
        .distinct()
        .join(forms, list(FORM_KEY), "left")
        .join(training, list(FORM_KEY), "left")
    )
    readiness = with_season_program(coaches, tables).select(
        *FORM_KEY,
        _is_module_satisfied("include_registration_module", "reg_done").alias("reg_ok"),
        _is_module_satisfied("include_bgc_module", "bgc_done").alias("bgc_ok"),
        _is_module_satisfied("include_training_module", "training_done").alias(
            "training_ok"
        ),
    )
    return readiness.withColumn(
        "ready", col("reg_ok") & col("bgc_ok") & col("training_ok")
    )


def _is_module_satisfied(module_flag: str, done_flag: str) -> Column:
    return ~col(module_flag).eqNullSafe(1) | col(done_flag).eqNullSafe(True)


def coach_form_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coaches with no active form and active forms with no coaching role, per season."""
    tables = Tables(spark, data_dir)
    active_registrations = filter_keyed_registrations(tables.registrations).where(
        REG.is_active()
    )
    counts = (
        union_all(
            [
                member_associations(tables),
                active_registrations.select(*FORM_KEY, lit(1).alias("form")),
            ]
        )
        .groupBy(*FORM_KEY)
        .agg(
            zero_if_null(F.sum("roles")).alias("role_count"),
            count("form").alias("form_count"),
        )
    )
    no_form = col("form_count") == 0
    no_role = col("role_count") == 0
    finding = when(no_form, "coach_without_form").otherwise("form_without_coach")
    return (
        counts.where(no_form | no_role)
        .transform(join_skewed, tables.seasons, "season_id", "left_semi")
        .select(*FORM_KEY, finding.alias("finding"), "role_count", "form_count")
    )


def division_staffing_gaps(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return divisions in running seasons that have no head coach, with their assistant counts."""
    tables = Tables(spark, data_dir)
    is_head_coach = is_code("role_id", codes.HEAD_COACH)
    staff = (
        coach_roles(tables)
        .groupBy("division_id")
        .agg(
            bool_or(is_head_coach).alias("has_head_coach"),
            count_distinct(when(~is_head_coach, col("person_id"))).alias("assistants"),
        )
    )
    divisions = join_skewed(
        tables.divisions, running_seasons(tables, clock.now), "season_id"
    )
    assistant_count = zero_if_null("assistants").alias("assistant_coaches")
    return (
        divisions.join(staff, "division_id", "left")
        .where(~col("has_head_coach").eqNullSafe(True))
        .select("division_id", "season_id", "program_id", assistant_count)
    )
