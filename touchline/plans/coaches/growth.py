"""Coaching staff growth within a season and retention between seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lead,
    struct,
    unix_date,
)

from touchline.entities.coaching import (
    coach_roles,
    division_seasons,
    count_member_roles,
)
from touchline.entities.seasons import is_real_season
from touchline.functions.ratios import percent
from touchline.functions.times import WEEK, local_date
from touchline.operators.joins import join_skewed
from touchline.sources.tables import Tables


def season_cumulative_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, rolling 7-day and cumulative new coach counts per season and local date.

    A coach's start date is the date of their first association. Window functions run on daily
    counts, not individual coaches.
    """
    tables = Tables(spark, data_dir)
    start_dates = (
        coach_roles(tables)
        .where(col("person_id").isNotNull() & col("date_created").isNotNull())
        .groupBy("division_id", "person_id")
        .agg(F.min("date_created").alias("date_created"))
        .transform(join_skewed, division_seasons(tables), "division_id")
        .groupBy("season_id", "person_id")
        .agg(local_date(F.min("date_created")).alias("local_date"))
    )
    daily_counts = start_dates.groupBy("season_id", "local_date").agg(
        count("*").alias("new_coaches")
    )
    cumulative_window = Window.partitionBy("season_id").orderBy(unix_date("local_date"))
    rolling_week_window = cumulative_window.rangeBetween(
        1 - WEEK.days, Window.currentRow
    )
    return daily_counts.select(
        "*",
        F.sum("new_coaches").over(rolling_week_window).alias("coaches_last_7_days"),
        F.sum("new_coaches").over(cumulative_window).alias("cumulative_coaches"),
    )


def coach_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the coaches in each season who return for the program's next season.

    Each association is mapped to both its own season and the previous one, so a single
    aggregation identifies the coaches present in both.
    """
    tables = Tables(spark, data_dir)
    program_window = Window.partitionBy("program_id").orderBy(
        "default_start_date", "season_id"
    )
    pair = struct("season_id", "program_id", "next_season_id")
    season_pairs = (
        tables.seasons.where(is_real_season())
        .dropna(subset=["program_id", "default_start_date"])
        .withColumn("next_season_id", lead("season_id").over(program_window))
        .where(col("next_season_id").isNotNull())
        .select(pair.alias("pair"), explode(array("season_id", "next_season_id")))
        .toDF("pair", "season_id")
    )
    divisions = join_skewed(tables.divisions, season_pairs, "season_id")
    is_first_season = col("season_id") == col("pair.season_id")
    return (
        join_skewed(count_member_roles(tables), divisions, "division_id")
        .select("pair.*", "member_id", is_first_season.alias("in_first"))
        .groupBy("season_id", "program_id", "next_season_id", "member_id")
        .agg(
            bool_or("in_first").alias("coached"),
            (~bool_and("in_first")).alias("returned"),
        )
        .where("coached")
        .groupBy("season_id", "program_id", "next_season_id")
        .agg(
            count("*").alias("coaches"), count_if("returned").alias("returning_coaches")
        )
        .withColumn("percent_returning", percent("returning_coaches", "coaches"))
    )
