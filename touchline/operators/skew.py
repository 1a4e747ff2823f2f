"""Up-front detection of skewed groups that are too large for a single task.

Group sizes are estimated from a sample. They determine the execution strategy and never affect
results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

# Session config: approximate row count at which a group is split across multiple tasks.
HOT_GROUP_ROWS = "spark.touchline.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 200_000

# Expected number of sampled rows for a group at the threshold.
_SAMPLES_PER_HOT_GROUP = 100


def find_hot_groups(
    df: DataFrame, keys: Sequence[str], group_column: str = "group"
) -> DataFrame:
    """Return each hot group's keys as a struct in `group_column`, with its estimated `rows`."""
    threshold = int(
        df.sparkSession.conf.get(HOT_GROUP_ROWS, str(DEFAULT_HOT_GROUP_ROWS))
    )
    min_sample_count = min(threshold, _SAMPLES_PER_HOT_GROUP)
    sample_fraction = min_sample_count / threshold
    return (
        df.select(*keys)
        .sample(sample_fraction, seed=1)
        .groupBy(struct(*keys).alias(group_column))
        .count()
        .where(col("count") >= min_sample_count)
        .select(group_column, (col("count") / sample_fraction).alias("rows"))
    )
