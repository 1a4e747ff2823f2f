"""Vector validation, quantization and ranked lists for nearest-neighbour graphs.

A node is a distinct vector, identified by its hash. Its `code` is its direction quantized to one
signed byte per component; graph construction and search shuffle these codes. A ranked list is two
parallel arrays, `neighbours` and `scores`, sorted by descending score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    exists,
    forall,
    get,
    greatest,
    lit,
    lpad,
    rint,
    sqrt,
    transform,
    try_divide,
    unhex,
    xxhash64,
    zip_with,
)

from touchline.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    run_indices_and_positions,
)
from touchline.llm.columns import let

RANKED_SCHEMA = "node long, neighbours array<long>, scores array<float>"
NO_SCORE_THRESHOLD = -2.0
# Each step is materialized to shared storage, so its shuffle files can be deleted once it finishes.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MAX_BATCH_ROWS = 128


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return `id`, `node` and `vector` for rows with a non-null id and a finite, non-zero vector."""
    vector = col(vector_column).cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col(id_column).isNotNull()
        & is_finite
        & exists(vector, lambda value: value != 0)
    )
    return df.where(is_valid).select(
        col(id_column).alias("id"),
        xxhash64(vector).alias("node"),
        vector.alias("vector"),
    )


def _scale_by_max_abs(vector: Column) -> Column:
    """Divide a vector by its maximum absolute value to avoid overflow or underflow when squaring."""
    max_abs = greatest(array_max(vector), -array_min(vector))
    return let(max_abs, lambda scale: transform(vector, lambda value: value / scale))


def deduplicate_codes(vectors: DataFrame) -> DataFrame:
    """Return one row per `node` with its quantized `code`."""
    hex_bytes = transform(
        _scale_by_max_abs(col("vector")),
        lambda value: lpad(
            F.hex(rint(value * 127).cast("int").bitwiseAND(0xFF)), 2, "0"
        ),
    )
    return vectors.select(
        "node", unhex(array_join(hex_bytes, "")).alias("code")
    ).distinct()


def cosine_similarity(left: Column, right: Column) -> Column:
    """Compute the cosine similarity of two vectors in double precision."""

    def dot(a: Column, b: Column) -> Column:
        return aggregate(
            zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
        )

    return try_divide(dot(left, right), sqrt(dot(left, left)) * sqrt(dot(right, right)))


def score_threshold(k: int) -> Column:
    """Return the score that a candidate must exceed to enter the top `k` of a ranked list."""
    return coalesce(get("scores", k - 1), lit(NO_SCORE_THRESHOLD).cast("float")).alias(
        "floor"
    )


def decode(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one decoded code per row, and the L2 norm of each row.

    The entries are small integers, so a pair's score is the same wherever it is computed.
    """
    matrix = (
        flatten_bytes(codes)[0].view(np.int8).reshape(len(codes), -1).astype(np.float32)
    )
    return matrix, np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into small slices to limit memory use when their rows are decoded."""
    for batch in batches:
        for start in range(0, len(batch), _MAX_BATCH_ROWS):
            yield batch.slice(start, _MAX_BATCH_ROWS)
        pa.default_memory_pool().release_unused()


def build_ranked_batch(
    nodes: np.ndarray, lengths: np.ndarray, neighbours: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    """Build a `RANKED_SCHEMA` batch from flat arrays and the length of each node's list."""
    list_arrays = [
        pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)
        for values in (neighbours, scores)
    ]
    return pa.record_batch([nodes, *list_arrays], ["node", "neighbours", "scores"])


def top_k_per_node(batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Merge each node's ranked lists into one row with its top `k` distinct neighbours.

    Ties prefer the lower neighbour id. Columns outside `RANKED_SCHEMA` come from the node's first
    row.
    """
    nodes, first_rows, node_indices = np.unique(
        batch["node"], return_index=True, return_inverse=True
    )
    node_indices = np.repeat(node_indices, batch["scores"].value_lengths().to_numpy())
    neighbours, scores = (
        batch[name].flatten().to_numpy() for name in ("neighbours", "scores")
    )
    neighbour_indices = np.unique(neighbours, return_inverse=True)[1]
    unique_indices = np.unique(
        node_indices * len(neighbour_indices) + neighbour_indices, return_index=True
    )[1]
    sorted_indices = unique_indices[
        np.lexsort((-scores[unique_indices], node_indices[unique_indices]))
    ]
    lengths = np.bincount(node_indices[sorted_indices], minlength=len(nodes))
    top_indices = sorted_indices[run_indices_and_positions(lengths)[1] < k]
    merged = build_ranked_batch(
        nodes, np.minimum(lengths, k), neighbours[top_indices], scores[top_indices]
    )
    for name in batch.drop_columns(merged.column_names).column_names:
        merged = merged.append_column(name, batch[name].take(first_rows))
    return merged


def merge_candidates(current: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Merge candidates into the current ranked lists, keeping the top `k` distinct neighbours.

    `current` has `node`, `code` and a ranked list; the result adds the `previous` neighbours.
    Candidates are merged incrementally, batch by batch, so a node can have any number of them.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_row = None
        for batch in batches:
            ranked_lists = batch.append_column("previous", batch["neighbours"])
            if pending_row is not None:
                ranked_lists = pa.concat_batches(
                    [pending_row, ranked_lists.cast(pending_row.schema)]
                )
            merged = top_k_per_node(ranked_lists, k)
            yield merged[:-1]
            pending_row = merged[-1:]
            pa.default_memory_pool().release_unused()
        if pending_row is not None:
            yield pending_row

    ranked_lists = current.select("node", "neighbours", "scores", "code").unionByName(
        candidates, True
    )
    sorted_lists = ranked_lists.repartition("node").sortWithinPartitions(
        "node", col("code").isNull()
    )
    return sorted_lists.mapInArrow(
        merge_partition, f"{RANKED_SCHEMA}, code binary, previous array<long>"
    )


def init_ranked_lists(codes: DataFrame) -> DataFrame:
    """Add an empty ranked list to each node."""
    return codes.withColumns(
        {
            "neighbours": array().cast("array<long>"),
            "scores": array().cast("array<float>"),
        }
    )
