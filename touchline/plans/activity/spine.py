"""The season spine: base rows to which the activity report's metrics are joined."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, inline, lit

from touchline.clock import DEFAULT_CLOCK, Clock
from touchline.entities.seasons import active_subscriptions, running_seasons
from touchline.sources.tables import Tables

# Spark session config key for the URL prefix of program sign-up links.
LINK_PREFIX = "spark.touchline.signUpLinkPrefix"
DEFAULT_LINK_PREFIX = "https://example.org/program/"


def season_spine(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return running seasons with program, organization, league, service level and sign-up link.

    The result has one row per season and active program subscription.
    """
    return get_subscribed_seasons(Tables(spark, data_dir), clock.now)


def get_subscribed_seasons(tables: Tables, now: datetime) -> DataFrame:
    """Return the seasons running at `now`, with one row per season and active subscription."""
    link_prefix = tables.spark.conf.get(LINK_PREFIX, DEFAULT_LINK_PREFIX)
    subscriptions = tables.programs.select("*", inline(active_subscriptions()))
    return subscriptions.join(running_seasons(tables, now), "program_id").select(
        "league_name",
        "org_id",
        "org_status",
        "org_name",
        "program_id",
        "default_onboarding_status",
        "include_bgc_module",
        "automated_bgc_reminders",
        "include_registration_module",
        "automated_registration_reminders",
        "include_training_module",
        "automated_training_reminders",
        "program_name",
        "los_name",
        "los_id",
        concat(lit(link_prefix), "url_friendly_name").alias("cee_link"),
        "season_id",
        "season_short_name",
    )
