"""Identity resolution for person records linked by shared email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from touchline.entities.mail import person_addresses
from touchline.operators.graphs import connected_components, link_to_min_id
from touchline.operators.joins import join_skewed
from touchline.sources.tables import Tables


def person_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster persons linked directly or transitively by shared addresses.

    The cluster ID is its minimum `person_id`. A person with no links forms a singleton cluster.
    """
    tables = Tables(spark, data_dir)
    persons = tables.persons.select("person_id")
    addresses = person_addresses(tables).where(col("address") != "")
    matched_addresses = join_skewed(addresses, persons, "person_id", "left_semi")
    edges = link_to_min_id(
        matched_addresses.withColumnRenamed("person_id", "id"), ["address"]
    )
    components = connected_components(edges).withColumnRenamed("id", "person_id")
    clusters = components.groupBy("component").agg(
        F.min("person_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return persons.join(
        join_skewed(components, clusters, "component"), "person_id", "left"
    ).select(
        "person_id",
        coalesce("cluster_id", "person_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
