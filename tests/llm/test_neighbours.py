from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from touchline.llm.graph_search import measure_recall, nearest_neighbours
from touchline.llm.nn_descent import build_graph
from touchline.llm.vectors import RANKED_SCHEMA, merge_candidates
from touchline.session import temporary_settings

SCHEMA = "vec_id long, embedding array<float>"


@pytest.fixture(scope="module")
def vectors():
    """Random vectors; a sixth are duplicates of one and a sixth are near duplicates of another."""
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(2_400, 16))
    embeddings[:400] = embeddings[0]
    embeddings[400:800] = embeddings[400] + 0.1 * embeddings[400:800]
    return embeddings.astype(np.float32).astype(float)


@pytest.fixture(scope="module")
def graph(spark, vectors):
    return build_graph(
        spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA), degree=10
    )


def compute_recall(result_df, embeddings, query_ids):
    normalized = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    rankings = {
        n: np.argsort(-(normalized @ normalized[n]).round(13), kind="stable")
        for n in query_ids
    }
    expected = {
        (n, vec_id)
        for n, ranking in rankings.items()
        for vec_id in ranking[ranking != n][:5]
    }
    return len(
        expected & {(row.query_id, row.id) for row in result_df.collect()}
    ) / len(expected)


def test_each_distinct_vector_is_a_node_with_bounded_degree(graph):
    sizes = [row[0] for row in graph.neighbourhoods.select(size("members")).collect()]
    assert len(sizes) == 2_001
    assert 10 < min(sizes) <= max(sizes) <= 23


def test_recall_is_high_for_indexed_and_unseen_queries(spark, graph, vectors):
    query_vectors = {vec_id: vectors[vec_id] for vec_id in range(0, len(vectors), 50)}
    query_vectors |= dict(
        enumerate(np.random.default_rng(2).normal(size=(30, 16)).round(), 10_000)
    )
    queries_df = spark.createDataFrame(
        [(n, vec.tolist()) for n, vec in query_vectors.items()], SCHEMA
    )
    result_df = nearest_neighbours(graph, queries_df, 5, beam=40, patience=16)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = {
        n: (normalized @ vec / np.linalg.norm(vec)).round(13)
        for n, vec in query_vectors.items()
    }
    expected = {
        n: [vec_id for vec_id in np.argsort(-scores, kind="stable") if vec_id != n][:5]
        for n, scores in similarities.items()
    }
    rows = sorted(result_df.collect())
    assert [row.rank for row in rows] == [1, 2, 3, 4, 5] * len(query_vectors)
    assert all(
        abs(row.score - similarities[row.query_id][row.id]) < 1e-12 for row in rows
    )
    assert [row.id for row in rows[:10]] == [1, 2, 3, 4, 5, 0, 1, 2, 3, 4]
    hits = [row.id in expected[row.query_id] for row in rows]
    assert min(np.mean(hits[:-150]), np.mean(hits[-150:])) >= 0.9
    assert measure_recall(
        graph, queries_df, result_df, 5, block_rows=500
    ) == pytest.approx(np.mean(hits))


def test_widens_beam_when_too_narrow(spark, graph, vectors):
    query_ids = range(800, len(vectors), 2)
    queries_df = spark.createDataFrame(
        [(n, vectors[n].tolist()) for n in query_ids], SCHEMA
    )
    sampled_members = F.filter(
        "members", lambda member: F.hash("hub", member["node"]) % 2 == 0
    )
    sparse_graph = replace(
        graph,
        neighbourhoods=graph.neighbourhoods.withColumn("members", sampled_members),
    )
    result_df = nearest_neighbours(sparse_graph, queries_df, 5, beam=6, patience=6)
    assert compute_recall(result_df, vectors, query_ids) >= 0.93


def test_finds_neighbours_in_disconnected_graph(spark, graph, vectors):
    query_ids = range(0, len(vectors), 50)
    queries_df = spark.createDataFrame(
        [(n, vectors[n].tolist()) for n in query_ids], SCHEMA
    )
    self_loops = F.filter("members", lambda member: member["node"] == col("hub"))
    disconnected_graph = replace(
        graph, neighbourhoods=graph.neighbourhoods.withColumn("members", self_loops)
    )
    assert (
        compute_recall(
            nearest_neighbours(disconnected_graph, queries_df, 5), vectors, query_ids
        )
        == 1
    )


def test_ranks_near_duplicates_within_one_quantization_step(spark):
    embeddings = np.random.default_rng(3).normal(size=(900, 16))
    embeddings[:600] = embeddings[0] + 0.002 * embeddings[:600]
    embeddings = embeddings.astype(np.float32).astype(float)
    vectors_df = spark.createDataFrame(list(enumerate(embeddings.tolist())), SCHEMA)
    # So few queries are near duplicates that overall recall would hide misses on them.
    queries_df = vectors_df.where("vec_id < 3 or vec_id >= 600")
    result_df = nearest_neighbours(build_graph(vectors_df, degree=16), queries_df, 5)
    assert compute_recall(result_df, embeddings, range(3)) == 1


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [0.0, 2.0]),
        (2, [0.0, -1.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"node": lit(1), "id": lit(2)}
    )
    result_df = nearest_neighbours(
        build_graph(vectors_df), vectors_df.where("vec_id = 1 or vec_id >= 10"), 5
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, 0.0),
        (1, 3, 4, -1.0),
    ]


def test_merge_considers_all_candidates_for_skewed_node(spark):
    current_rows = [(1, [7], [0.25], b"a"), (2, [], [], b"b"), (3, [8], [0.0], b"c")]
    candidates = [
        *[(1, [9], [1.0])] * 500,
        (1, [6, 4], [0.5, 0.125]),
        (1, [5], [0.5]),
        (3, [1], [0.5]),
    ]
    current_df = spark.createDataFrame(current_rows, f"{RANKED_SCHEMA}, code binary")
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        merged = merge_candidates(
            current_df, spark.createDataFrame(candidates, RANKED_SCHEMA), 4
        ).collect()
    assert sorted(merged) == [
        (1, [9, 5, 6, 7], [1.0, 0.5, 0.5, 0.25], b"a", [7]),
        (2, [], [], b"b", []),
        (3, [1, 8], [0.5, 0.0], b"c", [8]),
    ]
