"""Reports on due reminders, submission timing and reminder conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    hour,
    isnotnull,
    least,
    lit,
    sequence,
    stack,
    weekday,
    when,
)

from touchline import codes
from touchline.clock import DEFAULT_CLOCK, Clock
from touchline.entities.forms import BGC, REG, active_forms, get_latest_forms
from touchline.entities.mail import (
    person_addresses,
    email_contacts,
    is_deliverable,
    mails,
)
from touchline.entities.seasons import running_seasons
from touchline.functions.ratios import percent
from touchline.functions.times import (
    WEEK,
    local_date,
    to_local_time,
    time_bucket,
    week_start,
)
from touchline.operators.joins import count_copies, join_skewed
from touchline.operators.tallies import sum_where, sum_columns
from touchline.sources.tables import Tables

# More slots per period would duplicate fewer submissions, but widen rows and coarsen join keys.
_SLOTS_PER_PERIOD = 4
_LAST_IN_SLOT_COLUMNS = [
    f"last_in_slot_{offset}" for offset in range(_SLOTS_PER_PERIOD)
]
_FIRST_IN_NEXT_SLOT_COLUMNS = [
    f"first_after_slot_{offset}" for offset in range(_SLOTS_PER_PERIOD)
]


def reminder_due_list(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return outstanding forms with reminders enabled whose coach got none in the report week.

    `send_to` is the recipient address, or null if the coach has no active primary address.
    """
    tables = Tables(spark, data_dir)
    seasons = running_seasons(tables, clock.now).select("season_id")
    reminder_programs = tables.programs.where(
        col("automated_registration_reminders") == 1
    )
    season_forms = join_skewed(tables.registrations, seasons, "season_id", "left_semi")
    latest = get_latest_forms(
        season_forms, "program_id", REG.is_outstanding().alias("outstanding")
    )
    due_forms = join_skewed(
        latest.where("outstanding"), reminder_programs, "program_id", "left_semi"
    )
    due_forms = join_skewed(
        due_forms, tables.org_members.dropna(subset="person_id"), "member_id"
    )

    reminded_addresses = (
        mails(tables, codes.REG_REMINDER, window=clock.window)
        .select("address", lit(True).alias("reminded"))
        .distinct()
    )
    is_usable = is_deliverable().alias("usable")
    contacts = (
        email_contacts(tables).select("person_id", "address", is_usable).distinct()
    )
    reminder_status = (
        join_skewed(contacts, reminded_addresses, "address", "left")
        .groupBy("person_id")
        .agg(
            F.max("reminded").alias("reminded"),
            F.min(when(col("usable"), col("address"))).alias("send_to"),
        )
    )
    return (
        join_skewed(due_forms, reminder_status, "person_id", "left")
        .where(col("reminded").isNull())
        .select("registration_id", "season_id", "person_id", "send_to")
    )


def submissions_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submissions by form kind, local weekday (Monday is 1) and local hour."""
    forms = active_forms(Tables(spark, data_dir).registrations).dropna(
        subset="submitted_at"
    )
    local_time = col("local")
    return (
        forms.select("form_kind", to_local_time("submitted_at").alias("local"))
        .groupBy(
            "form_kind",
            (weekday(local_time.cast("date")) + 1).alias("local_weekday"),
            hour(local_time).alias("local_hour"),
        )
        .agg(count("*").alias("submissions"))
    )


def reminder_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly share of reminders followed by a matching submission within 168 hours.

    To avoid joining reminders to individual submissions, time is bucketed into 168-hour slots. A
    reminder converts if and only if its address has a later submission in the same slot, or one
    within 168 hours in the next. This needs only two timestamps per address and slot. The slots of
    a period are pivoted into one row to avoid shuffling the address once per slot.
    """
    tables = Tables(spark, data_dir)
    sent_at = col("date_created")
    reminders = (
        mails(tables, codes.REG_REMINDER, codes.BGC_REMINDER)
        .where(sent_at.isNotNull())
        .select(
            "address",
            sent_at,
            (col("email_type") == codes.BGC_REMINDER).alias("is_bgc"),
        )
        .transform(count_copies, "reminders")
    )
    in_period = _slot_to_period(time_bucket(sent_at, WEEK)) == col("period")
    later_submissions = [
        when(col(name) > sent_at, col(name))
        for name in _LAST_IN_SLOT_COLUMNS + _FIRST_IN_NEXT_SLOT_COLUMNS
    ]
    is_converted = least(*later_submissions) <= sent_at + lit(WEEK)
    email_type = when(col("is_bgc"), codes.BGC_REMINDER).otherwise(codes.REG_REMINDER)
    return (
        join_skewed(
            reminders,
            _aggregate_submission_slots(tables),
            ["address", "is_bgc"],
            "left",
            in_period,
        )
        .groupBy(
            email_type.alias("email_type"),
            week_start(local_date(sent_at)).alias("week_start"),
        )
        .agg(
            *sum_columns("reminders"),
            sum_where(is_converted, "reminders").alias("converted"),
        )
        .withColumn("percent_converted", percent("converted", "reminders"))
    )


def _slot_to_period(slot: Column) -> Column:
    return floor(slot / _SLOTS_PER_PERIOD)


def _aggregate_submission_slots(tables: Tables) -> DataFrame:
    """Return each slot's last and the next slot's first submission by address, kind and period."""
    forms = stack(lit(2), lit(False), REG.submitted, lit(True), BGC.submitted)
    submitted = tables.registrations.where(
        isnotnull(REG.submitted) | isnotnull(BGC.submitted)
    )
    person_slots = (
        submitted.select("member_id", REG.submitted, BGC.submitted)
        .distinct()
        .transform(join_skewed, tables.org_members, "member_id")
        .select("person_id", forms.alias("is_bgc", "at"))
        .where(col("at").isNotNull())
        .groupBy("person_id", "is_bgc", time_bucket("at", WEEK).alias("slot"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )
    slot = col("slot")
    # Submissions in a period's first slot can also convert reminders from the previous period.
    periods = explode(sequence(_slot_to_period(slot - 1), _slot_to_period(slot)))

    def get_slot_time(offset: int, time_column: str) -> Column:
        return when(
            slot == col("period") * _SLOTS_PER_PERIOD + offset, col(time_column)
        )

    return (
        join_skewed(person_addresses(tables), person_slots, "person_id")
        .withColumn("period", periods)
        .groupBy("address", "is_bgc", "period")
        .agg(
            *[
                F.max(get_slot_time(i, "last")).alias(name)
                for i, name in enumerate(_LAST_IN_SLOT_COLUMNS)
            ],
            *[
                F.min(get_slot_time(i + 1, "first")).alias(name)
                for i, name in enumerate(_FIRST_IN_NEXT_SLOT_COLUMNS)
            ],
        )
    )
