"""Segment programs by their coaches' form submission patterns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, get, isnotnull, lit

from touchline.entities.forms import REG
from touchline.sources.tables import Tables
from touchline.storage.scratch import materialize

_SHARE_COLUMNS = ("reg_share", "bgc_share", "experienced_share")
_MAX_FIT_ATTEMPTS = 20


def program_segments(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster programs by their shares of submitted forms, submitted checks and returning coaches.

    Segments are numbered by ascending form submission rate, so segment 0 needs the most support.
    """
    tables = Tables(spark, data_dir)
    conditions = (
        isnotnull("submitted_date"),
        isnotnull("bgc_submitted_date"),
        col("coach_youth_org_before") == 1,
    )
    share_exprs = [
        (count_if(condition) / count("*")).alias(name)
        for name, condition in zip(_SHARE_COLUMNS, conditions)
    ]
    programs_df = materialize(
        tables.registrations.where(REG.is_active())
        .groupBy("program_id")
        .agg(*share_exprs)
        .join(tables.programs, "program_id", "left_semi"),
        "program-shares",
    )
    num_clusters = min(segments, programs_df.select(*_SHARE_COLUMNS).distinct().count())
    if num_clusters < 2:
        return programs_df.withColumn("segment", lit(0))

    features_df = programs_df.withColumn(
        "features", array_to_vector(array(*_SHARE_COLUMNS))
    )
    model = _fit(features_df, num_clusters)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = get(segment_ids, col("prediction")).alias("segment")
    return model.transform(features_df).select(*programs_df.columns, segment)


def _fit(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed in the rare case of an empty cluster."""
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(k=num_clusters, seed=seed, maxIter=300, tol=1e-3).fit(
            features_df
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(
        f"found no {num_clusters} non-empty segments in {_MAX_FIT_ATTEMPTS} attempts"
    )
