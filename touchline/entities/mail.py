"""Email logs and their recipients. The email address is the only join key between them."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rtrim

from touchline import codes
from touchline.clock import ReportWindow, start_of_day
from touchline.entities.coaching import (
    division_seasons,
    count_member_roles,
    memberships,
)
from touchline.functions.text import format_code, normalize_text, is_code
from touchline.functions.times import DAY, explode_date_range, local_date
from touchline.operators.frames import create_values_df
from touchline.operators.joins import count_copies, join_skewed
from touchline.operators.tallies import sum_columns, weighted_sum_columns
from touchline.sources.tables import Tables


def mails(
    tables: Tables, *email_types: str, window: ReportWindow | None = None
) -> DataFrame:
    """Return each email's normalized `email_type`, `address` and `date_created`, optionally filtered."""
    logs = tables.email_logs_within(window) if window else tables.email_logs
    if email_types:
        logs = logs.where(is_code("email_type", *email_types))
    return logs.select(
        format_code("email_type").alias("email_type"),
        normalize_text("to_email").alias("address"),
        "date_created",
    )


def email_contacts(tables: Tables) -> DataFrame:
    """Return email contact rows, including inactive ones, with a normalized `address` column."""
    is_email = is_code("contact_type_id", *codes.EMAIL_CONTACT_TYPES)
    contacts = tables.contact_methods.where(col("contact_value").isNotNull() & is_email)
    return contacts.withColumn("address", normalize_text("contact_value"))


def person_addresses(tables: Tables) -> DataFrame:
    """Return the distinct pairs of `person_id` and `address`."""
    contacts = email_contacts(tables).where(col("person_id").isNotNull())
    return contacts.select("person_id", "address").distinct()


def is_active_primary() -> Column:
    """Check whether a contact row is an active primary email address."""
    return (col("active_flag") == 1) & is_code("contact_type_id", codes.PRIMARY_EMAIL)


def is_deliverable() -> Column:
    """Check whether the service would email a contact: active, primary and not blank."""
    return is_active_primary() & (rtrim("contact_value") != "")


def count_address_credits(
    tables: Tables, addresses: DataFrame | None = None
) -> DataFrame:
    """Compute an email's attribution weight (`credits`) per `address`, `org_id` and `season_id`.

    An email counts once per matching contact row and per association of that row's person. The
    organization comes from the membership and may differ from the one that runs the season.

    `addresses` restricts the computation to the values in its `address` column, which must be
    unique; its other columns are passed through.
    """
    contact_counts = count_copies(
        email_contacts(tables).select("address", "person_id"), "contact_rows"
    )
    address_cols = ["address"]
    if addresses is not None:
        contact_counts = join_skewed(contact_counts, addresses, "address")
        address_cols = addresses.columns
    person_credits = (
        join_skewed(count_member_roles(tables), memberships(tables), "member_id")
        .transform(join_skewed, division_seasons(tables), "division_id")
        .groupBy("person_id", "org_id", "season_id")
        .agg(F.sum("roles").alias("credits"))
    )
    return (
        join_skewed(contact_counts, person_credits, "person_id")
        .groupBy(*address_cols, "org_id", "season_id")
        .agg(*weighted_sum_columns(["credits"], "contact_rows"))
    )


def daily_mail_volume(tables: Tables, start_date: date, end_date: date) -> DataFrame:
    """Count `mails` per reported `email_type` and `local_date`, filling missing dates with 0."""
    window = ReportWindow(
        start_of_day(start_date), start_of_day(end_date + DAY) - timedelta.resolution
    )
    emails = mails(tables, *codes.REPORTED_EMAIL_TYPES, window=window).select(
        "email_type",
        local_date("date_created").alias("local_date"),
        lit(1).alias("mails"),
    )
    date_spine = create_values_df(
        tables.spark, "email_type", codes.REPORTED_EMAIL_TYPES
    ).select(
        "email_type",
        explode_date_range(start_date, end_date).alias("local_date"),
        lit(0).alias("mails"),
    )
    return (
        emails.unionByName(date_spine)
        .groupBy("email_type", "local_date")
        .agg(*sum_columns("mails"))
    )
