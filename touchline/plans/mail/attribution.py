"""Last-touch attribution of form submissions to reminder emails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    struct,
    xxhash64,
)

from touchline import codes
from touchline.entities.forms import REG
from touchline.entities.mail import person_addresses, mails
from touchline.functions.times import seconds_between
from touchline.operators.joins import join_skewed
from touchline.operators.timelines import count_events_in_spans
from touchline.sources.tables import Tables
from touchline.storage.scratch import Scratch, materialize

# Logarithm base for bucketing addresses by volume: tier = floor(log(base, reminder count)).
_TIER_BASE = 8.0


def last_reminder_before_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reminder count and last reminder time for each submitted registration.

    Joining reminders to every person using an address would cause quadratic fan-out for shared
    inboxes. Instead, each person's addresses are tiered by reminder volume, and each tier gets a
    timeline of the timestamps not already in a higher tier. People with the same addresses in a
    tier and all higher tiers share its timeline, regardless of their lower-volume addresses. Each
    form is matched against all of its coach's timelines.
    """
    tables = Tables(spark, data_dir)
    sent_reminders = mails(tables, codes.REG_REMINDER).select(
        "address", col("date_created").alias("at")
    )
    with Scratch(spark, "reminded-addresses") as scratch:
        reminders = scratch.materialize(sent_reminders.dropna().distinct())
        tier = floor(log(_TIER_BASE, count("*"))).alias("tier")
        tiers = reminders.groupBy("address").agg(tier)
        tiered_addresses = scratch.materialize(
            join_skewed(person_addresses(tables), tiers, "address")
        )
        timelines = scratch.materialize(_build_timelines(tiered_addresses))
        reminder_times = materialize(
            _get_incremental_reminder_times(timelines, tiered_addresses, reminders),
            "reminder-times",
        )
        submission_spans = materialize(
            _build_submission_spans(tables, timelines), "form-waits"
        )
    return count_events_in_spans(submission_spans, reminder_times, ["timeline"]).select(
        col("span_id").alias("registration_id"),
        col("events").alias("reminders"),
        col("last_event").alias("last_reminder_at"),
        seconds_between("last_event", "end").alias("seconds_to_submit"),
    )


def _build_timelines(tiered_addresses: DataFrame) -> DataFrame:
    """Return the `timeline` ID and higher-tier timeline IDs (`busier`) per person and tier.

    A timeline ID is a 128-bit hash of the person's addresses in that tier and all higher tiers.
    """
    hash_parts = ("left", "right")
    tier_hashes = tiered_addresses.groupBy("person_id", "tier").agg(
        *[bit_xor(xxhash64(lit(part), "address")).alias(part) for part in hash_parts]
    )
    tier_window = Window.partitionBy("person_id").orderBy(desc("tier"))
    timeline_id = struct(
        *[bit_xor(part).over(tier_window).alias(part) for part in hash_parts]
    )
    higher_tier_timelines = collect_list("timeline").over(
        tier_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        tier_hashes.withColumn("timeline", timeline_id)
        .withColumn("busier", higher_tier_timelines)
        .drop(*hash_parts)
    )


def _get_incremental_reminder_times(
    timelines: DataFrame, tiered_addresses: DataFrame, reminders: DataFrame
) -> DataFrame:
    """Return each timeline's timestamps absent from higher tiers, using one person per timeline."""
    representative_id = F.min("person_id").alias("person_id")
    unique_timelines = timelines.groupBy("timeline", "tier", "busier").agg(
        representative_id
    )
    timeline_reminders = join_skewed(
        reminders,
        join_skewed(tiered_addresses, unique_timelines, ["person_id", "tier"]),
        "address",
    )
    candidate_times = timeline_reminders.select("timeline", "at", "busier").distinct()
    timeline_times = candidate_times.drop("busier")
    duplicate_times = candidate_times.withColumn("busier", explode("busier")).join(
        timeline_times.toDF("busier", "at"), ["busier", "at"], "left_semi"
    )
    return timeline_times.join(duplicate_times, ["timeline", "at"], "left_anti")


def _build_submission_spans(tables: Tables, timelines: DataFrame) -> DataFrame:
    """Build one creation-to-submission span per form and timeline (null if there is none)."""
    has_valid_dates = col("submitted_date") >= col("created_date")
    forms = tables.registrations.where(REG.is_active() & has_valid_dates)
    member_timelines = join_skewed(tables.org_members, timelines, "person_id")
    return join_skewed(forms, member_timelines, "member_id", "left").select(
        col("registration_id").alias("span_id"),
        col("created_date").alias("start"),
        col("submitted_date").alias("end"),
        "timeline",
    )
