"""Spark session settings for tests."""

from touchline.operators.skew import HOT_GROUP_ROWS

# Force large-table plans on small inputs, in a time zone whose DST transitions differ from the reports'.
STRESS_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    HOT_GROUP_ROWS: "6",
}
