"""Seasons and the programs that run them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from touchline import codes
from touchline.functions.times import timestamp_literal
from touchline.operators.joins import join_skewed
from touchline.sources.tables import Tables


def running_seasons(tables: Tables, now: datetime) -> DataFrame:
    """Return seasons that have not ended as of `now`. Rows with a null end date are excluded."""
    return tables.seasons.where(col("default_end_date") >= timestamp_literal(now))


def with_season_program(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the program columns for each row's season. Unmatched rows are dropped.

    The two tables are joined in turn: Spark knows that each is small, but would overestimate the
    size of their join and shuffle `df` instead of using a broadcast join.
    """
    with_program_id = join_skewed(
        df, tables.seasons.select("season_id", "program_id"), "season_id"
    )
    return join_skewed(with_program_id, tables.programs, "program_id")


def activation_status(now: datetime) -> Column:
    """Return the season status shown in the forms report. A null end date counts as active."""
    return when(col("default_end_date") < timestamp_literal(now), "EXPIRED").otherwise(
        "Active"
    )


def is_real_season() -> Column:
    return col("season_id") < codes.FIRST_TEST_SEASON


def active_subscriptions() -> Column:
    """Filter a program's subscriptions to active entries with a non-null level of service."""
    return F.filter(
        "subscriptions", lambda sub: (sub.is_active == 1) & sub.los_id.isNotNull()
    )
