"""The four types of timestamped event that make up a season's activity."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from touchline.entities.coaching import coach_roles
from touchline.entities.forms import FORM_KINDS
from touchline.entities.training import completions
from touchline.operators.frames import union_all
from touchline.operators.joins import join_skewed
from touchline.operators.tallies import sum_columns
from touchline.sources.tables import Tables

METRICS = ("associations", "reg_submissions", "bgc_submissions", "training_completions")

TimeFilter = Callable[[Column], Column]


def count_events(
    tables: Tables, time_filter: TimeFilter, **group_exprs: Column
) -> DataFrame:
    """Count `events` per `season_id`, `metric` and `group_exprs`, with the season's `program_id`.

    `time_filter` builds a predicate on a timestamp column, which is pushed down to the table scans.
    `group_exprs` are expressions over the event timestamp column `at`. Events with no matching
    season are dropped.
    """

    def select_events(df: DataFrame, time_col: str, join_key: str) -> DataFrame:
        return df.where(time_filter(col(time_col))).select(
            join_key, col(time_col).alias("at")
        )

    def count_with_season(
        events: DataFrame, lookup_df: DataFrame, join_key: str, metric: str
    ) -> DataFrame:
        grouped = events.withColumns(group_exprs).groupBy(join_key, *group_exprs)
        counts = grouped.agg(count("*").alias("events"))
        joined = join_skewed(counts, lookup_df.select(join_key, "season_id"), join_key)
        return joined.select(
            "season_id", lit(metric).alias("metric"), *group_exprs, "events"
        )

    roles = select_events(coach_roles(tables), "date_created", "division_id")
    classes = select_events(
        completions(tables), "overall_date_completed", "season_assign_id"
    )
    submissions = _submissions(tables, time_filter).withColumns(
        {**group_exprs, "events": lit(1)}
    )
    events = union_all(
        [
            count_with_season(roles, tables.divisions, "division_id", "associations"),
            count_with_season(
                classes,
                tables.season_assignments,
                "season_assign_id",
                "training_completions",
            ),
            submissions.drop("at"),
        ]
    )
    counts = events.groupBy("season_id", "metric", *group_exprs).agg(
        *sum_columns("events")
    )
    return counts.join(tables.seasons.select("season_id", "program_id"), "season_id")


def _submissions(tables: Tables, time_filter: TimeFilter) -> DataFrame:
    reg_filter, bgc_filter = (
        kind.is_active() & time_filter(col(kind.submitted)) for kind in FORM_KINDS
    )
    event_structs = [
        struct(
            lit(f"{kind.name}_submissions").alias("metric"),
            kind.counted_submission().alias("at"),
        )
        for kind in FORM_KINDS
    ]
    exploded = tables.registrations.where(reg_filter | bgc_filter).select(
        "season_id", inline(array(*event_structs))
    )
    return exploded.where(time_filter(col("at")))
