"""Season activity trends and rollups by program, organization and league."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    greatest,
    grouping,
    lit,
    stack,
    when,
)

from touchline.clock import DEFAULT_CLOCK, Clock, start_of_day
from touchline.entities.coaching import coach_roles
from touchline.entities.events import METRICS, count_events
from touchline.entities.seasons import with_season_program
from touchline.functions.ratios import percent
from touchline.functions.times import (
    DAY,
    SECOND,
    WEEK,
    ceil_to_local_date,
    timestamp_literal,
    local_date,
    to_utc_time,
    is_in_window,
)
from touchline.operators.joins import join_skewed
from touchline.operators.tallies import (
    compute_daily_running_totals,
    sum_where,
    sum_columns,
)
from touchline.sources.tables import Tables


def report_week_totals(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Count each season's associations, submissions and completions within the report week."""
    events = count_events(
        Tables(spark, data_dir),
        lambda event_time: is_in_window(event_time, clock.window),
    )
    return events.groupBy("season_id", "program_id").agg(
        *[
            sum_where(col("metric") == metric, "events").alias(metric)
            for metric in METRICS
        ]
    )


def day_over_day_change(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the change in each season's totals over the day before the report date."""
    cutoff = timestamp_literal(clock.window.end)
    previous_cutoff = timestamp_literal(start_of_day(clock.report_date - DAY))
    events = count_events(
        Tables(spark, data_dir),
        lambda event_time: event_time <= cutoff,
        earlier=col("at") <= previous_cutoff,
    )
    return (
        events.groupBy("season_id", "metric")
        .agg(
            F.sum("events").alias("current_total"),
            sum_where(col("earlier"), "events").alias("previous_total"),
        )
        .withColumn("day_change", col("current_total") - col("previous_total"))
        .withColumn(
            "percent_change", percent("day_change", "previous_total", precision=18)
        )
    )


def volume_rollup(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Count associations and distinct coaches by program, organization, league and grand total."""
    tables = Tables(spark, data_dir)
    rollup_keys = ("league_id", "org_id", "program_id")
    per_coach = (
        coach_roles(tables)
        .where(col("date_created") <= timestamp_literal(clock.window.end))
        .groupBy("division_id", "person_id")
        .agg(
            count("*").alias("associations"),
            count_if(is_in_window("date_created", clock.window)).alias(
                "new_associations"
            ),
        )
        .transform(
            join_skewed, with_season_program(tables.divisions, tables), "division_id"
        )
    )
    rollup_level = (
        when(grouping("league_id") == 1, "total")
        .when(grouping("org_id") == 1, "league")
        .when(grouping("program_id") == 1, "organization")
        .otherwise("program")
    )
    totals = per_coach.rollup(*rollup_keys).agg(
        rollup_level.alias("rollup_level"),
        *sum_columns("associations", "new_associations"),
        count_distinct("person_id").alias("coaches"),
    )
    return totals.select(
        "rollup_level", *rollup_keys, "associations", "new_associations", "coaches"
    )


def compute_volume_history(tables: Tables, report_dates: Sequence[date]) -> DataFrame:
    """Compute cumulative and weekly counts per season as of each report date.

    All dates are computed in one scan, as running totals of deltas. An event is added to both
    counts on the first report date at or after it, and subtracted from the weekly count once it
    falls outside the window.
    """
    first_date = min(report_dates)
    last_date = max(report_dates)
    event_time = col("at")
    window_exit_date = date_add(local_date(event_time + lit(SECOND)), WEEK.days + 1)
    events = count_events(
        tables,
        lambda timestamp: timestamp <= timestamp_literal(start_of_day(last_date)),
        enters=greatest(ceil_to_local_date(event_time), lit(first_date)),
        leaves=greatest(window_exit_date, lit(first_date)),
    )
    stacked_deltas = stack(
        lit(2),
        "enters",
        "events",
        "events",
        "leaves",
        lit(0).cast("bigint"),
        -col("events"),
    )
    count_columns = {
        f"{count_type}_{metric}": when(
            col("metric") == metric, col(count_type)
        ).otherwise(0)
        for metric in METRICS
        for count_type in ("cumulative", "new")
    }
    deltas = (
        events.select(
            "season_id",
            "metric",
            stacked_deltas.alias("report_date", "cumulative", "new"),
        )
        .withColumns(count_columns)
        .select("season_id", "report_date", *count_columns)
    )
    midnight = col("report_date").cast("timestamp_ntz")
    return (
        compute_daily_running_totals(
            deltas, ["season_id"], "report_date", first_date, last_date
        )
        .where(col("report_date").isin(list(report_dates)))
        .select(
            "report_date",
            "season_id",
            to_utc_time(midnight - lit(WEEK + SECOND)).alias("window_start"),
            to_utc_time(midnight).alias("window_end"),
            *count_columns,
        )
    )
