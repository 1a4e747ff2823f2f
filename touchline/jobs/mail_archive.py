"""Date-partitioned archive of the email log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from touchline.clock import start_of_day
from touchline.functions.times import DAY, timestamp_literal, local_date
from touchline.sources.schemas import DATE, SCHEMAS
from touchline.sources.tables import Tables
from touchline.storage.partitions import overwrite_partitions

_EMAIL_LOG_SCHEMA = SCHEMAS["email_logs"]


def archive_mail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Load a date range of the email log into `mail_archive` and summarize every archived date."""
    tables = Tables(spark, data_dir)
    tables.verify(["email_logs"])
    archive = MailArchive(spark, f"{output_dir}/mail_archive")
    archive.load(tables.email_logs, first_date, last_date)
    return archive.summary()


class MailArchive:
    """Email log partitioned by local date, with a null partition for undated emails.

    The log has no primary key, so a reloaded row is indistinguishable from a second email. Loads
    therefore overwrite whole partitions, which makes overlapping and repeated loads idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def load(
        self,
        logs_df: DataFrame,
        first_date: date | None = None,
        last_date: date | None = None,
    ) -> None:
        """Overwrite only the partitions from `first_date` to `last_date` that have incoming rows.

        Undated emails are treated as newer than any date, so they load whenever `last_date` is None.
        """
        sent_at = col("date_created")
        if first_date is not None:
            logs_df = logs_df.where(
                sent_at.isNull()
                | (sent_at >= timestamp_literal(start_of_day(first_date)))
            )
        if last_date is not None:
            logs_df = logs_df.where(
                sent_at < timestamp_literal(start_of_day(last_date + DAY))
            )
        dated_df = logs_df.select(
            *_EMAIL_LOG_SCHEMA.names, local_date(sent_at).alias("local_date")
        )
        overwrite_partitions(dated_df, self._folder, "local_date")

    def read(self) -> DataFrame:
        schema = StructType(list(_EMAIL_LOG_SCHEMA)).add("local_date", DATE)
        return self._spark.read.schema(schema).parquet(self._folder)

    def read_days(self, first_date: date, last_date: date) -> DataFrame:
        """Read an inclusive range of local dates. Partition pruning skips all other files."""
        return self.read().where(col("local_date").between(first_date, last_date))

    def summary(self) -> DataFrame:
        """Return the email count and the first and last send times for each archived date."""
        return (
            self.read()
            .groupBy("local_date")
            .agg(
                count("*").alias("mails"),
                F.min("date_created").alias("first_sent"),
                F.max("date_created").alias("last_sent"),
            )
        )
