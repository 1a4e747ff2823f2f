"""Batch approximate nearest neighbour search using greedy beam search over a neighbour graph.

Each query keeps a beam of its best nodes so far. Each iteration joins the frontier (nodes newly
added to a beam) to their neighbourhoods and merges in higher-scoring members. A beam's score
threshold never decreases, so evicted nodes cannot re-enter and no visited set is needed.

The required beam width grows with the table, so it is increased until a query sample reaches the
target recall against brute-force search. Brute force is also the fallback for queries whose
nearest nodes are too similar to rank by their quantized codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    array,
    array_except,
    avg,
    col,
    count,
    dense_rank,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from touchline.llm.batches import map_slices, run_indices_and_positions
from touchline.llm.columns import top_n_per_group
from touchline.llm.nn_descent import NeighbourGraph
from touchline.llm.vectors import (
    SHUFFLE_CLEANUP_SETTINGS,
    RANKED_SCHEMA,
    cosine_similarity,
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

ENTRY_NODES = 256
SAMPLED_QUERIES = 512
BLOCK_ROWS = 2_048
# Quantization error in the difference of two angles has a standard deviation of about 0.6 steps.
_QUANTIZATION_MARGIN_STEPS = 4


def nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    *,
    beam: int = 192,
    patience: int = 32,
    min_recall: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the approximate top `k` by cosine per `query_id`, as `rank`, `id` and exact `score`.

    A search starts from an entry node and from the query's own node, if any. It stops when an
    iteration adds no new node to the top `patience` of its `beam`. Rows with the query's id are
    excluded, and ties are broken by ascending id.

    `beam` and `patience` are initial values. While recall on a query sample is below `min_recall`,
    all queries are retried with double the beam width, running until the whole beam converges.
    Once a retry would visit as many nodes as the graph has, brute-force search is used instead.

    The top `patience` nodes are reranked by exact score, along with any within quantization error
    of the `k`-th. If that error covers all of the top `patience`, as in a cluster of near
    duplicates, the query falls back to brute force. Each such query costs a full table scan.

    Queries that `build_graph` would not index return no results. Duplicate rows count once, and
    an id with several vectors takes its highest score. The result is empty if there are no
    queries or the graph is empty. Other columns are ignored.
    """
    if not 0 <= min_recall <= 1:
        raise ValueError(f"min_recall must be between 0 and 1, not {min_recall}")
    min_candidates = patience = max(patience, 2 * (k + 1))
    with Scratch(queries.sparkSession, "search") as scratch:
        valid_queries = scratch.materialize(
            _filter_valid_queries(graph, queries, id_column, vector_column)
        )
        corpus = scratch.materialize(_eligible_rows(graph, k))
        for beam_width, beam_patience in _beam_schedule(
            graph, max(beam, patience), patience
        ):
            beams = _beam_search(
                graph,
                deduplicate_codes(valid_queries),
                beam_width,
                beam_patience,
                k,
                scratch,
            )
            is_ambiguous = col("contenders") >= beam_patience
            resolved_queries = join_skewed(
                valid_queries, beams.where(~is_ambiguous), "node", "left_semi"
            )
            top_nodes = F.slice(
                "neighbours", 1, greatest("contenders", lit(min_candidates))
            )
            node_pairs = beams.where(~is_ambiguous).select("node", explode(top_nodes))
            candidates = join_skewed(
                node_pairs.toDF("query_node", "node"), corpus, "node"
            )
            shuffled = resolved_queries.orderBy(xxhash64("id", lit(beam_width)), "node")
            sample = scratch.materialize(shuffled.limit(SAMPLED_QUERIES))
            sample_results = _rerank_candidates(sample, candidates, k)
            if (
                _compute_recall(sample, corpus, sample_results, k, BLOCK_ROWS)
                >= min_recall
            ):
                if not beams.where(is_ambiguous).isEmpty():
                    ambiguous_queries = join_skewed(
                        valid_queries, beams.where(is_ambiguous), "node", "left_semi"
                    )
                    candidates = candidates.unionByName(
                        _brute_force_search(ambiguous_queries, corpus, k)
                    )
                break
        else:
            candidates = _brute_force_search(valid_queries, corpus, k)
        return materialize(
            _rerank_candidates(valid_queries, candidates, k), "neighbours"
        )


def _beam_schedule(
    graph: NeighbourGraph, beam: int, patience: int
) -> Iterator[tuple[int, int]]:
    """Yield (beam, patience) per attempt, doubling until a search would visit the whole graph."""
    yield beam, patience
    n_nodes, avg_degree = graph.neighbourhoods.agg(
        count("*"), avg(size("members"))
    ).first()
    while (beam := 2 * beam) * avg_degree < n_nodes:
        yield beam, beam


def _filter_valid_queries(
    graph: NeighbourGraph, queries: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    valid_vectors = select_valid_vectors(queries, id_column, vector_column)
    return valid_vectors.where(size("vector") == graph.dimension).distinct()


def _eligible_rows(graph: NeighbourGraph, k: int) -> DataFrame:
    """Return the rows that can appear in results: the `k` + 1 smallest ids per distinct vector."""
    return top_n_per_group(graph.rows, "node", ["id"], k + 1, dense_rank).distinct()


def _rerank_candidates(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` candidates by exact cosine, joining on `query_node`."""
    queries = queries.select("id", "node", "vector").toDF(
        "query_id", "query_node", "query_vector"
    )
    pairs = join_skewed(queries, candidates, "query_node")
    scored = pairs.withColumn(
        "score", cosine_similarity(col("query_vector"), col("vector"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return (
        scored.where("id != query_id")
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
        .select("query_id", rank.alias("rank"), "id", "score")
        .where(col("rank") <= k)
    )


def _beam_search(
    graph: NeighbourGraph,
    codes: DataFrame,
    beam: int,
    patience: int,
    k: int,
    output_scratch: Scratch,
) -> DataFrame:
    """Search from each `node` and return its `neighbours` and rerank count (`contenders`)."""
    spark = codes.sparkSession
    top_nodes = F.slice("neighbours", 1, patience)
    new_nodes = array_except("neighbours", "previous")
    has_improved = size(array_except(top_nodes, "previous")) > 0
    active = init_ranked_lists(codes).withColumn(
        "frontier", array("node", _entry_node(graph))
    )
    converged: list[DataFrame] = []
    with Scratch(spark, "beams") as scratch, temporary_settings(
        spark, SHUFFLE_CLEANUP_SETTINGS
    ):
        while not converged or not active.isEmpty():
            hubs = explode("frontier").alias("hub")
            visits = active.select("node", "code", score_threshold(beam), hubs)
            candidates = _expand_candidates(
                join_skewed(visits, graph.neighbourhoods, "hub")
            )
            beams = scratch.materialize(merge_candidates(active, candidates, beam))
            converged.append(beams.where(~has_improved))
            active = beams.where(has_improved).withColumn("frontier", new_nodes)
        final_beams = union_all(converged).withColumn("step", _quantization_step())
        return output_scratch.materialize(
            final_beams.select("node", "neighbours", _count_rerank_candidates(k))
        )


def _quantization_step() -> Column:
    """Return the angle by which a `code` rotates when one component changes by one."""

    def compute_steps(codes: pa.Array) -> pa.Array:
        return pa.array(1 / decode(codes)[1])

    return map_slices(col("code"), lambda: compute_steps, "float")


def _count_rerank_candidates(k: int) -> Column:
    """Count the nodes in a beam that could rank in its top `k` + 1 after exact scoring."""

    def to_angle(score: Column) -> Column:
        return acos(least(greatest(score, lit(-1.0)), lit(1.0)))

    max_angle = to_angle(get("scores", k)) + _QUANTIZATION_MARGIN_STEPS * col("step")
    return size(F.filter("scores", lambda score: to_angle(score) <= max_angle)).alias(
        "contenders"
    )


def _entry_node(graph: NeighbourGraph) -> Column:
    """Hash each query to one of a few arbitrary entry nodes to spread the load across tasks."""
    hubs = graph.neighbourhoods.select("hub").orderBy("hub").take(ENTRY_NODES)
    entry_nodes = lit([row.hub for row in hubs]).cast("array<long>")
    return get(entry_nodes, pmod(F.hash("node"), lit(len(hubs) or 1)))


def _expand_candidates(visits: DataFrame) -> DataFrame:
    """Return the members of each visited neighbourhood that score above the query's `floor`."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            members = batch["members"].flatten()
            visit_idx, _ = run_indices_and_positions(
                batch["members"].value_lengths().to_numpy()
            )
            query_vectors, query_norms = decode(batch["code"])
            member_vectors, member_norms = decode(members.field("code"))
            scores = np.einsum("ij,ij->i", query_vectors[visit_idx], member_vectors) / (
                query_norms[visit_idx] * member_norms
            )
            above_threshold = scores > batch["floor"].to_numpy()[visit_idx]
            counts = np.bincount(visit_idx[above_threshold], minlength=len(batch))
            nodes = members.field("node").to_numpy()[above_threshold]
            yield build_ranked_batch(
                batch["node"], counts, nodes, scores[above_threshold]
            ).filter(counts > 0)

    return visits.select("node", "code", "floor", "members").mapInArrow(
        score_batches, RANKED_SCHEMA
    )


def measure_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    *,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> float:
    """Return recall@k of `results`, or 1 if the queries have no true neighbours.

    Ground truth comes from a blockwise brute-force search. Its cost is the number of queries times
    the number of rows, so pass a sample of the queries for a large index.
    """
    valid_queries = _filter_valid_queries(graph, queries, id_column, vector_column)
    return _compute_recall(
        valid_queries, _eligible_rows(graph, k), results, k, block_rows
    )


def _compute_recall(
    queries: DataFrame, corpus: DataFrame, results: DataFrame, k: int, block_rows: int
) -> float:
    ground_truth = _rerank_candidates(
        queries, _brute_force_search(queries, corpus, k, block_rows), k
    )
    hits = ground_truth.drop("rank").join(results, ["query_id", "id"], "left")
    n_true, n_found = hits.agg(count("*"), count("rank")).first()
    return n_found / n_true if n_true else 1.0


def _brute_force_search(
    queries: DataFrame, corpus: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return rows for the exact top `k` + 1 ids per `query_node`, as one may be a self-match."""
    n_query_blocks, n_row_blocks = (
        df.count() // block_rows + 1 for df in (queries, corpus)
    )

    def group_by_block_pair(
        df: DataFrame,
        key: str,
        block_column: str,
        n_blocks: int,
        other_column: str,
        n_other_blocks: int,
    ):
        blocked = df.withColumn(block_column, pmod(F.hash(key), lit(n_blocks)))
        blocked = blocked.withColumn(
            other_column, explode(sequence(lit(0), lit(n_other_blocks - 1)))
        )
        return blocked.groupBy("query_block", "row_block")

    def normalize_vectors(vectors: pa.Array) -> np.ndarray:
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def score_block_pair(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        names = ["query_node", "id", "score"]
        if not len(query_block) or not len(row_block):
            return pa.table(
                [query_block["node"][:0], row_block["id"][:0], np.empty(0)], names
            )
        row_block = row_block.sort_by("id")
        unit_vectors = normalize_vectors(row_block["vector"].combine_chunks())
        id_offsets = np.unique(row_block["id"].to_numpy(), return_index=True)[1]
        parts = []
        for batch in split_batches(query_block.to_batches()):
            cosines = np.maximum.reduceat(
                normalize_vectors(batch["vector"]) @ unit_vectors.T, id_offsets, axis=1
            )
            # Round so that duplicate vectors tie regardless of floating-point summation order.
            cosines = cosines.round(12)
            top_indices = np.argsort(-cosines, axis=1, kind="stable")[:, : k + 1]
            nodes = batch["node"].to_numpy().repeat(top_indices.shape[1])
            scores = np.take_along_axis(cosines, top_indices, axis=1).ravel()
            parts.append(
                pa.table(
                    [
                        nodes,
                        row_block["id"].take(id_offsets[top_indices].ravel()),
                        scores,
                    ],
                    names,
                )
            )
        return pa.concat_tables(parts)

    id_type = corpus.schema["id"].dataType.simpleString()
    query_vectors = queries.select("node", "vector").distinct()
    scored = (
        group_by_block_pair(
            query_vectors,
            "node",
            "query_block",
            n_query_blocks,
            "row_block",
            n_row_blocks,
        )
        .cogroup(
            group_by_block_pair(
                corpus, "id", "row_block", n_row_blocks, "query_block", n_query_blocks
            )
        )
        .applyInArrow(score_block_pair, f"query_node long, id {id_type}, score double")
    )
    nearest = top_n_per_group(scored, "query_node", [desc("score"), "id"], k + 1)
    return join_skewed(nearest.drop("score"), corpus, "id")
