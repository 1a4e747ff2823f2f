"""Maintain a deduplicated copy of the email log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.entities.mail import mails
from touchline.sources.schemas import TEXT, TIME, build_schema
from touchline.storage.weekly_table import WeeklyTable
from touchline.streaming.runs import TriggerConfig, StreamRun

DISTINCT_MAIL_SCHEMA = build_schema(address=TEXT, email_type=TEXT, date_created=TIME)


def stream_email_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Store each logged email once, regardless of how late its duplicates arrive.

    Duplicates share a send time, so each batch is checked only against the matching week
    partitions. Stateful deduplication would have to keep every email ever sent in the state store.
    """
    run = StreamRun(spark, "distinct_mail", data_dir, output_dir, trigger)
    table = WeeklyTable(
        spark, f"{run.folder}/table", DISTINCT_MAIL_SCHEMA, "date_created"
    )
    email_stream = mails(run.streaming("email_logs")).dropna(
        subset=["address", "date_created"]
    )
    run.drain(
        email_stream, lambda batch_df, batch_id: table.append_unseen(batch_id, batch_df)
    )
    return table.read()
