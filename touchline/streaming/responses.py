"""Track background-check reminders that were followed by a submission within a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from touchline import codes
from touchline.entities.forms import BGC
from touchline.entities.mail import person_addresses, mails
from touchline.functions.times import DAY, time_bucket
from touchline.operators.frames import union_all
from touchline.operators.joins import join_skewed, filter_by_keys
from touchline.sources.schemas import ID, TEXT, TIME, build_schema
from touchline.sources.tables import Tables
from touchline.storage.scratch import Scratch
from touchline.storage.weekly_table import WeeklyTable
from touchline.streaming.runs import TriggerConfig, StreamRun

RESPONSES_SCHEMA = build_schema(
    registration_id=ID, reminder_at=TIME, member_id=ID, bgc_submitted_date=TIME
)

# Reminder and submission events keyed by address. Both ID columns are null for reminders.
_EVENTS_SCHEMA = build_schema(address=TEXT, at=TIME, registration_id=ID, member_id=ID)


def stream_reminder_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join each background-check reminder to the submissions that follow it within 24 hours.

    Either side may arrive arbitrarily late, so events can never be evicted. Both sides are stored
    in week partitions, and each batch is joined only to the weeks around its own events.
    """
    run = StreamRun(spark, "reminder_responses", data_dir, output_dir, trigger)
    events = WeeklyTable(spark, f"{run.folder}/events", _EVENTS_SCHEMA, "at")
    responses = WeeklyTable(
        spark, f"{run.folder}/table", RESPONSES_SCHEMA, "reminder_at"
    )
    reminders = mails(run.streaming("email_logs"), codes.BGC_REMINDER)
    submissions = run.stream("registrations").where(BGC.is_active())
    event_stream = union_all(
        [
            reminders.select("address", col("date_created").alias("at")),
            submissions.select(
                "registration_id", "member_id", col(BGC.submitted).alias("at")
            ),
        ]
    ).where(col("at").isNotNull())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark, "new-events") as scratch:
            new_events = scratch.materialize(
                _key_events_by_address(batch_df, run.tables, scratch)
            )
            history = events.read_near(new_events, batch_id, margin=DAY)
            matches = union_all(
                [
                    _join_reminders_to_submissions(
                        new_events, union_all([new_events, history])
                    ),
                    _join_reminders_to_submissions(history, new_events),
                ]
            )
            responses.append_unseen(batch_id, matches)
            events.append(batch_id, new_events)

    run.drain(event_stream, process_batch)
    return responses.read()


def _key_events_by_address(
    events: DataFrame, tables: Tables, scratch: Scratch
) -> DataFrame:
    """Return deduplicated reminders, plus one row per submission and address of its coach.

    Intermediate results are materialized so that a small batch can filter the member and contact
    tables at scan time.
    """
    events = scratch.materialize(events)
    submissions = join_skewed(tables.org_members, events.drop("address"), "member_id")
    submissions = scratch.materialize(submissions)
    contacts = filter_by_keys(tables.contact_methods, submissions, "person_id")
    addresses = person_addresses(tables.replace(contact_methods=contacts))
    submissions_by_address = join_skewed(submissions, addresses, "person_id")
    reminders = events.where(col("address").isNotNull()).distinct()
    return submissions_by_address.select(*_EVENTS_SCHEMA.names).unionByName(reminders)


def _join_reminders_to_submissions(
    reminder_source: DataFrame, submission_source: DataFrame
) -> DataFrame:
    """Join reminders to submissions for the same address within the following 24 hours.

    The join key includes a day bucket, limiting candidates to the reminder's day and the next.
    """
    is_reminder = col("registration_id").isNull()
    day = time_bucket("at", DAY)
    reminders = reminder_source.where(is_reminder).select(
        "address", day.alias("day"), col("at").alias("reminder_at")
    )
    submissions = submission_source.where(~is_reminder).withColumn(
        "day", explode(array(day, day - 1))
    )
    reminder_at = col("reminder_at")
    submitted_at = col("at")
    return (
        join_skewed(reminders, submissions, ["address", "day"])
        .where((submitted_at > reminder_at) & (submitted_at <= reminder_at + lit(DAY)))
        .select(
            "registration_id",
            reminder_at,
            "member_id",
            submitted_at.alias("bgc_submitted_date"),
        )
    )
