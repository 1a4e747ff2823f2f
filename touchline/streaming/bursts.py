"""Detect addresses that are sent many verification codes in quick succession, a sign of abuse."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    explode,
    greatest,
    lit,
    sequence,
    unix_date,
    when,
)

from touchline import codes
from touchline.entities.mail import mails
from touchline.functions.times import WEEK, time_bucket
from touchline.operators.frames import union_all
from touchline.operators.tallies import sum_columns
from touchline.sources.schemas import COUNT, TEXT, TIME, build_schema
from touchline.storage.scratch import Scratch
from touchline.storage.weekly_table import WeeklyTable, week_partition_date
from touchline.streaming.runs import TriggerConfig, StreamRun

BURST_COLUMNS = ["address", "first_sent", "last_sent", "codes_sent"]
# A `change` of 1 inserts a burst and -1 retracts it. Both go to every week partition it spans.
CHANGELOG_SCHEMA = build_schema(
    address=TEXT,
    first_sent=TIME,
    last_sent=TIME,
    codes_sent=COUNT,
    change=COUNT,
    filed_at=TIME,
)

# A longer gap between consecutive codes ends a burst.
MAX_BURST_GAP = timedelta(minutes=10)


def stream_verification_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    min_codes: int = 5,
) -> DataFrame:
    """Sessionize verification emails by address and return bursts of at least `min_codes` codes.

    Smaller bursts are stored too, since a late email may extend one or merge two. Each batch reads
    only the affected weeks and appends only its changes. Emails are pre-aggregated into buckets of
    `MAX_BURST_GAP`, so even a hot address has at most 144 rows per day.
    """
    run = StreamRun(spark, "verification_bursts", data_dir, output_dir, trigger)
    changelog = WeeklyTable(spark, f"{run.folder}/table", CHANGELOG_SCHEMA, "filed_at")
    email_stream = mails(run.streaming("email_logs"), codes.VERIFICATION_CODE).dropna()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark, "new-codes") as scratch:
            slots = scratch.materialize(_aggregate_by_slot(batch_df))
            timestamps = slots.select(
                explode(array("first_sent", "last_sent")).alias("filed_at")
            )
            history = changelog.read_near(timestamps, batch_id, margin=MAX_BURST_GAP)
            existing_bursts = (
                _get_active_bursts(history.join(slots, "address", "left_semi"))
                .select(*BURST_COLUMNS)
                .distinct()
            )
            changelog.append(
                batch_id,
                _explode_by_week(_compute_burst_changes(existing_bursts, slots)),
            )

    run.drain(email_stream, process_batch)
    qualifying_entries = changelog.read().where(col("codes_sent") >= min_codes)
    return _get_active_bursts(qualifying_entries.where("filed_at = first_sent")).select(
        *BURST_COLUMNS
    )


def _aggregate_by_slot(emails: DataFrame) -> DataFrame:
    return emails.groupBy(
        "address", time_bucket("date_created", MAX_BURST_GAP).alias("slot")
    ).agg(
        F.min("date_created").alias("first_sent"),
        F.max("date_created").alias("last_sent"),
        count("*").alias("codes_sent"),
    )


def _get_active_bursts(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy(*BURST_COLUMNS, "filed_at")
        .agg(*sum_columns("change"))
        .where("change > 0")
    )


def _compute_burst_changes(existing_bursts: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the inserts and retractions that merge the new slots into the existing bursts."""
    window = Window.partitionBy("address").orderBy("first_sent")
    previous_end = F.max("last_sent").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_burst = col("first_sent") <= previous_end + lit(MAX_BURST_GAP)
    bursts = (
        union_all([existing_bursts, slots])
        .withColumn("opens", when(is_same_burst, None).otherwise(col("first_sent")))
        .withColumn("first_sent", F.max("opens").over(window))
        .groupBy("address", "first_sent")
        .agg(F.max("last_sent").alias("last_sent"), *sum_columns("codes_sent"))
    )
    entries = [
        bursts.withColumn("change", lit(1)),
        existing_bursts.withColumn("change", lit(-1)),
    ]
    return (
        union_all(entries)
        .groupBy(*BURST_COLUMNS)
        .agg(*sum_columns("change"))
        .where("change != 0")
    )


def _explode_by_week(entries: DataFrame) -> DataFrame:
    first_week, last_week = (
        unix_date(week_partition_date(col(name)))
        for name in ("first_sent", "last_sent")
    )
    weekly_entries = entries.withColumn(
        "day", explode(sequence(first_week, last_week, lit(WEEK.days)))
    )
    week_start_ts = date_from_unix_date("day").cast("timestamp_ntz")
    return weekly_entries.withColumn("filed_at", greatest("first_sent", week_start_ts))
