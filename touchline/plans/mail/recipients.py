"""Match rates between email recipients and known persons, and their effect on email counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from touchline import codes
from touchline.clock import DEFAULT_CLOCK, Clock
from touchline.entities.mail import (
    count_address_credits,
    email_contacts,
    is_deliverable,
    mails,
)
from touchline.functions.text import normalize_text
from touchline.operators.frames import union_all
from touchline.operators.joins import count_copies
from touchline.operators.tallies import sum_where, sum_columns
from touchline.sources.tables import Tables


def email_overcount_audit(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Compare the activity report's email counts with the logged email and recipient counts."""
    tables = Tables(spark, data_dir)
    sent_emails = mails(tables, *codes.REPORTED_EMAIL_TYPES, window=clock.window)
    return (
        count_address_credits(
            tables, count_copies(sent_emails.select("address"), "mails")
        )
        .groupBy("org_id", "season_id")
        .agg(
            F.sum(col("mails") * col("credits")).alias("reported_mails"),
            F.sum("mails").alias("logged_mails"),
            count("*").alias("recipients"),
        )
    )


def unmatched_email_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recipient addresses with no matching contact, whose emails the report omits.

    `is_login` flags addresses that match an account login, which can help identify the person.
    """
    tables = Tables(spark, data_dir)
    recipient_stats = (
        mails(tables)
        .where(col("address").isNotNull())
        .groupBy("address")
        .agg(
            count("*").alias("mails"),
            F.min("date_created").alias("first_sent"),
            F.max("date_created").alias("last_sent"),
        )
    )
    contact_addresses = email_contacts(tables).select("address").distinct()
    logins = tables.accounts.groupBy(
        normalize_text("login_user_name").alias("address")
    ).count()
    return (
        recipient_stats.join(contact_addresses, "address", "left_anti")
        .join(logins, "address", "left")
        .select(*recipient_stats.columns, col("count").isNotNull().alias("is_login"))
    )


def shared_email_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses shared by multiple persons. The report attributes their emails to each."""
    return (
        email_contacts(Tables(spark, data_dir))
        .where(col("person_id").isNotNull() & (col("address") != ""))
        .groupBy("address", "person_id")
        .agg(count("*").alias("rows"), bool_or(col("active_flag") == 1).alias("active"))
        .groupBy("address")
        .agg(
            count("*").alias("holders"),
            count_if("active").alias("active_holders"),
            F.sum("rows").alias("contact_rows"),
            F.min("person_id").alias("first_person_id"),
        )
        .where(col("holders") > 1)
    )


def account_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members per organization by account status and email reachability."""
    tables = Tables(spark, data_dir)
    flag_columns = ("with_account", "verified", "logged_in", "reachable")
    accounts = tables.accounts.select(
        "person_id",
        lit(True).alias("with_account"),
        (col("login_verified_flag") == 1).alias("verified"),
        col("last_login_date").isNotNull().alias("logged_in"),
    )
    deliverable = tables.contact_methods.where(is_deliverable())
    person_flags = (
        union_all(
            [accounts, deliverable.select("person_id", lit(True).alias("reachable"))]
        )
        .groupBy("person_id")
        .agg(*[bool_or(flag).alias(flag) for flag in flag_columns])
    )
    coverage_counts = [
        sum_where(col(flag), "members").alias(flag) for flag in flag_columns
    ]
    return (
        count_copies(tables.org_members.select("person_id", "org_id"), "members")
        .join(person_flags, "person_id", "left")
        .groupBy("org_id")
        .agg(*sum_columns("members"), *coverage_counts)
    )
