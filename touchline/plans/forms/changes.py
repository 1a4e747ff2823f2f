"""Form status transitions between versions and week-over-week changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from touchline.clock import DEFAULT_CLOCK, Clock, start_of_day
from touchline.entities.forms import (
    FORM_KEY,
    FORM_KINDS,
    VERSION_ORDER,
    filter_keyed_registrations,
)
from touchline.functions.text import format_code
from touchline.functions.times import WEEK, timestamp_literal
from touchline.operators.ordered import scan_groups, successor
from touchline.sources.tables import Tables


def registration_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions between consecutive versions of each coach's form."""
    status_columns = [kind.status for kind in FORM_KINDS]
    versions = filter_keyed_registrations(Tables(spark, data_dir).registrations).select(
        *FORM_KEY,
        *VERSION_ORDER,
        *[format_code(column).alias(column) for column in status_columns],
    )
    transitions = [
        struct(
            lit(kind.name).alias("form_kind"),
            col(kind.status).alias("from_status"),
            col("next")[kind.status].alias("to_status"),
        )
        for kind in FORM_KINDS
    ]
    return (
        scan_groups(versions, FORM_KEY, VERSION_ORDER, next=successor(*status_columns))
        .where(col("next").isNotNull())
        .select("member_id", inline(array(*transitions)))
        .groupBy("form_kind", "from_status", "to_status")
        .agg(
            count("*").alias("transitions"),
            count_distinct("member_id").alias("members"),
        )
    )


def forms_weekly_changes(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return forms added, replaced or submitted between the previous and current weekly reports.

    A member's form as of a cutoff is the latest one created by then. Modification timestamps are
    overwritten, so they cannot be used to reconstruct history.
    """
    previous_cutoff = timestamp_literal(start_of_day(clock.report_date - WEEK))
    cutoff = timestamp_literal(clock.window.end)
    created_at = col("created_date")
    reg_submitted, bgc_submitted = (
        (col(kind.submitted) > previous_cutoff) & (col(kind.submitted) <= cutoff)
        for kind in FORM_KINDS
    )
    form = struct(
        created_at,
        "registration_id",
        (reg_submitted | bgc_submitted).alias("submitted"),
    )
    snapshots = (
        filter_keyed_registrations(Tables(spark, data_dir).registrations)
        .where(created_at <= cutoff)
        .groupBy(*FORM_KEY)
        .agg(
            F.max(when(created_at <= previous_cutoff, form)).alias("old"),
            F.max(form).alias("new"),
        )
    )
    old_id = col("old.registration_id")
    new_id = col("new.registration_id")
    change_type = (
        when(old_id.isNull(), "added")
        .when(old_id != new_id, "replaced")
        .when(col("new.submitted"), "submitted")
    )
    return snapshots.select(
        *FORM_KEY,
        change_type.alias("change_type"),
        old_id.alias("old_registration_id"),
        new_id.alias("new_registration_id"),
    ).where(col("change_type").isNotNull())
