"""Running counts of emails and training completions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from touchline import codes
from touchline.entities.mail import count_address_credits, mails
from touchline.entities.training import completions
from touchline.functions.times import (
    explode_covering_report_dates,
    local_date,
    week_start,
)
from touchline.operators.frames import union_all
from touchline.operators.joins import count_copies, join_skewed
from touchline.operators.tallies import sum_columns, weighted_sum_columns
from touchline.sources.schemas import COUNT, DATE, ID, TEXT, TIME, build_schema
from touchline.storage.keyed_table import KeyedTable
from touchline.storage.scratch import Scratch
from touchline.streaming.runs import SMALL_STATE_SETTINGS, TriggerConfig, StreamRun

DAILY_MAIL_SCHEMA = build_schema(
    local_date=DATE, email_type=TEXT, mails=COUNT, last_sent=TIME
)
WEEKLY_MAIL_SCHEMA = build_schema(
    org_id=ID, season_id=ID, email_type=TEXT, week_start=DATE, mails=COUNT
)
WEEKLY_TRAINING_SCHEMA = build_schema(org_id=ID, report_date=DATE, completions=COUNT)


def stream_email_daily_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the email count and latest send time per local date and email type."""
    run = StreamRun(spark, "email_daily_counts", data_dir, output_dir, trigger)
    table = KeyedTable(
        spark, f"{run.folder}/table", DAILY_MAIL_SCHEMA, ["local_date", "email_type"]
    )
    counts = (
        mails(run.streaming("email_logs"))
        .where(col("date_created").isNotNull())
        .groupBy(local_date("date_created").alias("local_date"), "email_type")
        .agg(count("*").alias("mails"), F.max("date_created").alias("last_sent"))
    )
    run.keep_current(counts, table, SMALL_STATE_SETTINGS)
    return table.read()


def stream_email_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain weekly email counts, attributed to the recipient coaches' organizations and seasons.

    The address attribution lookup is computed once per run. Each batch is pre-aggregated by address
    before the join, which a direct stream-static join would not allow.
    """
    run = StreamRun(spark, "email_activity", data_dir, output_dir, trigger)
    table = KeyedTable(
        spark, f"{run.folder}/table", WEEKLY_MAIL_SCHEMA, WEEKLY_MAIL_SCHEMA.names[:-1]
    )
    email_stream = (
        mails(run.streaming("email_logs"), *codes.REPORTED_EMAIL_TYPES)
        .where(col("date_created").isNotNull())
        .select(
            "address",
            "email_type",
            week_start(local_date("date_created")).alias("week_start"),
        )
    )
    with Scratch(spark, "address-credits") as scratch:
        address_credits = scratch.materialize(count_address_credits(run.tables))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            _increment_totals(
                table, batch_id, _attribute_mail(batch_df, address_credits), "mails"
            )

        run.drain(email_stream, process_batch)
    return table.read()


def _attribute_mail(emails: DataFrame, address_credits: DataFrame) -> DataFrame:
    """Count emails per organization, season, week and email type.

    Email types are pivoted into columns so the join has only one input row per address and week.
    """
    email_types = list(codes.REPORTED_EMAIL_TYPES)
    address_counts = emails.groupBy("address", "week_start").agg(
        *[count_if(col("email_type") == name).alias(name) for name in email_types]
    )
    return (
        join_skewed(address_counts, address_credits, "address")
        .groupBy("org_id", "season_id", "week_start")
        .agg(*weighted_sum_columns(email_types, "credits"))
        .unpivot(
            ["org_id", "season_id", "week_start"], email_types, "email_type", "mails"
        )
        .where(col("mails") > 0)
    )


def stream_training_weekly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain rolling seven-day course completion counts per organization and report date."""
    run = StreamRun(spark, "training_weekly", data_dir, output_dir, trigger)
    table = KeyedTable(
        spark, f"{run.folder}/table", WEEKLY_TRAINING_SCHEMA, ["org_id", "report_date"]
    )
    completion_stream = completions(run.streaming("coach_classes")).select(
        "season_assign_id", local_date("overall_date_completed").alias("day")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = (
            count_copies(batch_df, "completions")
            .join(run.tables.season_assignments, "season_assign_id")
            .groupBy("season_id", "day")
            .agg(*sum_columns("completions"))
            .join(run.tables.seasons, "season_id")
            .join(run.tables.programs, "program_id")
            .withColumn("report_date", explode_covering_report_dates("day"))
        )
        _increment_totals(table, batch_id, increments, "completions")

    run.drain(completion_stream, process_batch)
    return table.read()


def _increment_totals(
    table: KeyedTable, batch_id: int, increments: DataFrame, value_col: str
) -> None:
    """Add `increments` to the stored totals, upserting only the affected keys."""
    updates = increments.select(*table.keys, value_col, lit(True).alias("changed"))
    totals = (
        union_all([table.read(), updates])
        .groupBy(*table.keys)
        .agg(*sum_columns(value_col), bool_or("changed").alias("changed"))
    )
    table.commit(batch_id, totals.where("changed"))
