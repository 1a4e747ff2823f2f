"""Chain resolution and connected components in O(log n) iterations for a longest chain of n ids.

Each iteration is materialized to shared storage, which keeps query plans short and limits
recomputation after an executor failure to one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    stack,
    struct,
    when,
    xxhash64,
)

from touchline.operators.frames import union_all
from touchline.operators.joins import join_skewed
from touchline.storage.scratch import Scratch, materialize


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each id to the end of its chain using pointer jumping.

    `links` has a unique `id` and a non-null `next_id`. The result has `id`, `end_id` (the first id
    in the chain with no outgoing link) and `hops`; the last two are null if the chain leads into a
    cycle.

    Each iteration doubles the distance covered by an unresolved id. While any unresolved chain has
    an end, the id closest to that end is resolved, so no progress means that only cycles remain.
    """
    unresolved = links.select(
        "id",
        col("next_id").alias("end_id"),
        lit(1).cast("bigint").alias("hops"),
        lit(False).alias("finished"),
    )
    resolved_dfs: list[DataFrame] = []
    with Scratch(links.sparkSession, "chain-passes") as scratch:
        while True:
            metrics = Observation()
            pointers = scratch.materialize(
                _jump_pointers(
                    unresolved, union_all([unresolved, *resolved_dfs])
                ).observe(
                    metrics,
                    F.count("*").alias("ids"),
                    count_if("finished").alias("finished"),
                )
            )
            resolved_dfs.append(pointers.where("finished"))
            unresolved = pointers.where("not finished")
            if metrics.get["finished"] in (0, metrics.get["ids"]):
                break
        chain_ends = union_all([*resolved_dfs, unresolved.select("id")]).select(
            "id", "end_id", "hops"
        )
        return materialize(chain_ends.hint("rebalance"), "chain-ends")


def _jump_pointers(unresolved: DataFrame, pointers: DataFrame) -> DataFrame:
    """Advance each unresolved id's `end_id` to the `end_id` of its current target."""
    successors = pointers.select(
        col("id").alias("end_id"), struct("end_id", "hops", "finished").alias("ahead")
    )
    return join_skewed(unresolved, successors, "end_id", "left").select(
        "id",
        coalesce("ahead.end_id", "end_id").alias("end_id"),
        (col("hops") + coalesce("ahead.hops", lit(0))).alias("hops"),
        coalesce("ahead.finished", lit(True)).alias("finished"),
    )


def link_to_min_id(members: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Link each `id` to its group's minimum id as `other_id`, excluding self-links.

    This connects a group of n ids with n - 1 edges instead of one edge per pair.
    """
    min_ids = (
        members.groupBy(*group_keys)
        .agg(F.min("id").alias("other_id"), F.max("id").alias("last_id"))
        .where("other_id != last_id")
        .drop("last_id")
    )
    return join_skewed(members, min_ids, group_keys).where("id != other_id")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each id in an undirected graph with its connected component.

    `edges` has two different non-null ids per row, `id` and `other_id`. The result has `id` and
    `component`, which is one of the component's ids.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each iteration reseeds a hash and merges every id into a nearby id with a low
    hash value. The graph shrinks geometrically, so the first iteration dominates the cost. Looking
    two hops ahead instead of one also collapses the star graph of a hot key in a single iteration.
    """
    merge_mappings: list[DataFrame] = []
    with Scratch(edges.sparkSession, "component-passes") as scratch:
        edges = scratch.materialize(edges.select("id", "other_id"))
        for seed in count():
            merge_mappings.append(scratch.materialize(_find_merge_targets(edges, seed)))
            metrics = Observation()
            contracted = _contract_edges(edges, merge_mappings[-1]).observe(
                metrics, F.count("*").alias("edges")
            )
            edges = scratch.materialize(contracted)
            if metrics.get["edges"] == 0:
                break
        labels = merge_mappings.pop()
        while merge_mappings:
            labels = _relabel(merge_mappings.pop(), "component", labels)
        return materialize(labels, "components")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `id` to its lowest-hash neighbour or that neighbour's own, whichever hashes lower."""

    def hash_rank(column: str) -> Column:
        return xxhash64(lit(seed), column)

    adjacency = edges.select(
        stack(lit(2), "id", "other_id", "other_id", "id").alias("id", "near")
    )
    min_neighbours = adjacency.groupBy("id").agg(
        min_by("near", hash_rank("near")).alias("near")
    )
    target = when(hash_rank("near") < hash_rank("far"), col("near")).otherwise(
        col("far")
    )
    two_hop_paths = join_skewed(
        min_neighbours, min_neighbours.toDF("near", "far"), "near"
    )
    return two_hop_paths.select("id", target.alias("component"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = _relabel(_relabel(edges, "id", labels), "other_id", labels)
    return (
        relabelled.where("id != other_id")
        .select(least("id", "other_id"), greatest("id", "other_id"))
        .toDF("id", "other_id")
        .distinct()
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the ids in `column` with their labels, leaving unlabelled ids unchanged."""
    lookup = labels.select(col("id").alias(column), col("component").alias("label"))
    joined = join_skewed(df, lookup, column, "left")
    return joined.withColumn(column, coalesce("label", column)).select(df.columns)
