"""Aggregate events over time intervals without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, when

from touchline.operators.frames import union_all
from touchline.operators.ordered import running_count, running_max, scan_groups

# Marker values break timestamp ties and provide the sign applied to each running count.
_OPENS, _EVENT, _CLOSES = -1, 0, 1


def count_events_in_spans(
    spans: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each span's event count (`events`), latest event time (`last_event`) and `end`.

    `events` contains the `keys` identifying a timeline and a timestamp `at`. `spans` contains the
    `keys`, a `span_id`, and inclusive `start` and `end` bounds. Rows sharing a `span_id` represent
    one span across several timelines, and their counts are summed. Both inputs are read more than
    once.

    Uses a sweep line: span boundaries are sorted together with the events, and each span's count
    is the difference between the running counts at its boundaries. The cost is linear even if
    every span covers every event.
    """
    boundaries = stack(lit(2), "start", lit(_OPENS), "end", lit(_CLOSES))
    markers = union_all(
        [
            spans.select(*keys, "span_id", boundaries.alias("at", "mark")),
            events.select(*keys, "at", lit(_EVENT).alias("mark")),
        ]
    )
    event_time = when(col("mark") == _EVENT, col("at"))
    running_stats = scan_groups(
        markers,
        keys,
        ["at", "mark", "span_id"],
        seen=running_count(event_time),
        latest=running_max(event_time),
    )
    totals = (
        running_stats.where(col("mark") != _EVENT)
        .groupBy("span_id")
        .agg(
            F.sum(col("mark") * col("seen")).alias("events"),
            F.max("latest").alias("latest"),
            F.max("at").alias("end"),
        )
    )
    last_event = when(col("events") > 0, col("latest")).alias("last_event")
    return totals.select("span_id", "events", last_event, "end")
