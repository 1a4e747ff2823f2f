"""Build an approximate k-nearest-neighbour graph with NN-descent.

A neighbour of a neighbour is likely to be a neighbour (Dong, Charikar and Li, "Efficient k-nearest
neighbor graph construction for generic similarity measures", 2011). Starting from random neighbour
lists, each pass self-joins the graph to compare every node's neighbours pairwise and keeps the top
candidates for each node. A pass shuffles a fixed number of rows per node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    inline,
    lit,
    mode,
    pmod,
    size,
    stack,
    struct,
    xxhash64,
)

from touchline.llm.batches import lengths_to_offsets
from touchline.llm.columns import top_n_per_group
from touchline.llm.vectors import (
    SHUFFLE_CLEANUP_SETTINGS,
    RANKED_SCHEMA,
    top_k_per_node,
    decode,
    deduplicate_codes,
    init_ranked_lists,
    score_threshold,
    split_batches,
    merge_candidates,
    build_ranked_batch,
    select_valid_vectors,
)
from touchline.operators.frames import union_all
from touchline.operators.joins import join_skewed
from touchline.session import temporary_settings
from touchline.storage.scratch import Scratch, materialize

_RANDOM_INIT_ROUNDS = 2
_INIT_GROUP_SIZE_FACTOR = 4
_CANDIDATES_PER_GROUP = 6
_LONG_RANGE_LINKS = 2


@dataclass(frozen=True)
class NeighbourGraph:
    """An index over vectors of a single `dimension`. Both tables are stored in the shared folder.

    `rows` holds the `id`, `node` and `vector` of every row. `neighbourhoods` holds each node as
    `hub` and its linked `members` with their codes, so a search step needs only one join.
    """

    dimension: int
    rows: DataFrame
    neighbourhoods: DataFrame


def build_graph(
    embeddings: DataFrame,
    *,
    degree: int = 32,
    max_passes: int = 10,
    min_gain: float = 0.1,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> NeighbourGraph:
    """Build a nearest-neighbour graph over all valid rows.

    Stops early once a pass contributes at most `min_gain` of the cumulative score improvement.

    Rows are skipped if their id is null, or if their vector is null, is zero, contains non-finite
    values or does not have the most common dimension. Duplicate vectors share one node. Empty
    input produces an empty graph, and other columns are ignored.
    """
    spark = embeddings.sparkSession
    valid_vectors = select_valid_vectors(embeddings, id_column, vector_column)
    dimension = valid_vectors.agg(mode(size("vector"), True)).first()[0] or 0
    rows = materialize(valid_vectors.where(size("vector") == dimension), "indexed-rows")
    with Scratch(spark, "descent") as scratch, temporary_settings(
        spark, SHUFFLE_CLEANUP_SETTINGS
    ):
        nodes = init_ranked_lists(scratch.materialize(deduplicate_codes(rows)))
        candidates = _local_join(_assign_random_groups(nodes, degree), degree, degree)
        graph = initial_graph = scratch.materialize(
            merge_candidates(nodes, candidates, degree)
        )
        initial_score = current_score = _total_score(initial_graph)
        for _ in range(max_passes):
            graph = scratch.materialize(_run_descent_pass(graph, degree))
            previous_score, current_score = current_score, _total_score(graph)
            if current_score - previous_score <= min_gain * (
                current_score - initial_score
            ):
                break
        # Keep a few links from the random initial graph so a search can move between clusters.
        long_range_node = explode(F.slice("neighbours", 1, _LONG_RANGE_LINKS)).alias(
            "node"
        )
        links = _build_hub_links(graph, degree).union(
            initial_graph.select(col("node").alias("hub"), long_range_node)
        )
        neighbourhoods = _collect_neighbourhoods(links, graph.select("node", "code"))
        return NeighbourGraph(
            dimension, rows, materialize(neighbourhoods, "neighbourhoods")
        )


def _run_descent_pass(graph: DataFrame, degree: int) -> DataFrame:
    neighbourhoods = _collect_neighbourhoods(
        _build_hub_links(graph, degree),
        graph.select("node", "code", score_threshold(degree)),
    )
    candidates = _local_join(neighbourhoods, _CANDIDATES_PER_GROUP, degree)
    return merge_candidates(graph, candidates, degree).drop("previous")


def _total_score(graph: DataFrame) -> float:
    return (
        graph.select(explode("scores").alias("score")).agg(F.sum("score")).first()[0]
        or 0.0
    )


def _assign_random_groups(nodes: DataFrame, degree: int) -> DataFrame:
    n_groups = max(1, math.ceil(nodes.count() / (_INIT_GROUP_SIZE_FACTOR * degree)))
    group_ids = [
        pmod(xxhash64(lit(round_idx), "node"), lit(n_groups)) + round_idx * n_groups
        for round_idx in range(_RANDOM_INIT_ROUNDS)
    ]
    hubs = explode(array(*group_ids)).alias("hub")
    return _group_by_hub(nodes.select(hubs, "node", "code", score_threshold(degree)))


def _build_hub_links(graph: DataFrame, degree: int) -> DataFrame:
    """Link each `hub` to itself and to its top `2 * degree` forward or reverse neighbours."""
    edges = graph.select("node", inline(arrays_zip("neighbours", "scores")))
    endpoints = stack(lit(2), "node", "neighbours", "neighbours", "node").alias(
        "hub", "node"
    )
    bidirectional = edges.select(endpoints, "scores")
    top_links = top_n_per_group(
        bidirectional, "hub", [desc("scores"), "node"], 2 * degree, dense_rank
    )
    self_links = graph.select(col("node").alias("hub"), "node")
    return union_all([top_links.select("hub", "node").distinct(), self_links])


def _collect_neighbourhoods(links: DataFrame, nodes: DataFrame) -> DataFrame:
    return _group_by_hub(join_skewed(links, nodes, "node"))


def _group_by_hub(members: DataFrame) -> DataFrame:
    # collect_list does not benefit from map-side aggregation, so repartition first.
    member = struct(*members.drop("hub").columns)
    return (
        members.repartition("hub")
        .groupBy("hub")
        .agg(collect_list(member).alias("members"))
    )


def _local_join(
    neighbourhoods: DataFrame, max_candidates: int, degree: int
) -> DataFrame:
    """Find each member's `max_candidates` nearest neighbours within its neighbourhood.

    Only candidates scoring above the member's `floor` are kept. Each node's candidates are merged
    per batch before the shuffle, so a node that is close to many others does not overload a task.
    """

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            members = batch["members"].flatten()
            nodes, thresholds = (
                members.field(name).to_numpy() for name in ("node", "floor")
            )
            matrix, norms = decode(members.field("code"))
            nearest = np.zeros((len(nodes), max_candidates), np.int64)
            scores = np.full((len(nodes), max_candidates), -np.inf, np.float32)
            for start, end in pairwise(
                lengths_to_offsets(batch["members"].value_lengths().to_numpy())
            ):
                member_idx = start + np.argsort(nodes[start:end])
                codes = matrix[member_idx]
                k = min(max_candidates, end - start)
                similarities = (
                    codes @ codes.T / np.outer(norms[member_idx], norms[member_idx])
                )
                np.fill_diagonal(similarities, -np.inf)
                top_k_idx = np.argpartition(similarities, -k, axis=1)[:, -k:]
                nearest[member_idx, :k] = nodes[member_idx][top_k_idx]
                scores[member_idx, :k] = np.take_along_axis(
                    similarities, top_k_idx, axis=1
                )
            is_candidate = scores > thresholds[:, None]
            candidates = build_ranked_batch(
                nodes,
                is_candidate.sum(axis=1),
                nearest[is_candidate],
                scores[is_candidate],
            )
            yield top_k_per_node(candidates.filter(is_candidate.any(axis=1)), degree)

    return neighbourhoods.select("members").mapInArrow(
        generate_candidates, RANKED_SCHEMA
    )
