"""Find exact connected components of 64-bit fingerprints under a Hamming distance threshold.

Each fingerprint's distance to a set of reference fingerprints (pivots) is precomputed. By the
triangle inequality, the difference between two fingerprints' distances to any pivot is a lower
bound on the distance between them. Pairs whose bound exceeds the threshold are pruned, and the
remaining candidates are verified.

Pivot distances prune pairs but provide no partition key, so rows are bucketed by blocks of bits. If
d bits differ, at most d blocks differ, so every matching pair shares one of a few buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from touchline.operators.frames import create_empty_df, union_all
from touchline.operators.graphs import connected_components
from touchline.operators.joins import join_skewed
from touchline.storage.scratch import Scratch

FINGERPRINT_BITS = 64
# Above this size, comparing pivot distances costs more than replicating rows to more buckets.
_TARGET_BUCKET_ROWS = 64


def hamming_components(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    pivots: int = 16,
    cell_rows: int = 1_024,
) -> DataFrame:
    """Label each `fingerprint` with its connected `component`, linking pairs within `max_distance`.

    Fingerprints with no match are omitted. No task compares more than about `2 * cell_rows`
    fingerprints with one another, and tasks emit a spanning forest rather than all pairs.

    Buckets larger than `cell_rows`, caused by large groups of near duplicates, are first salted
    and searched as separate cells. This connects most of the bucket, so only the remaining rows
    need to be compared against every cell.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    with Scratch(fingerprints.sparkSession, "pivot-search") as scratch:
        unique_fingerprints = scratch.materialize(
            fingerprints.select("fingerprint").distinct()
        )
        members = _assign_buckets(
            unique_fingerprints, block_masks(unique_fingerprints.count(), max_distance)
        )
        bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("rows"))
        oversized_buckets = scratch.materialize(
            bucket_sizes.where(col("rows") > cell_rows)
        )

        salt = _bucket_salt(coalesce("rows", lit(1)), cell_rows)
        cells = join_skewed(members, oversized_buckets, "bucket", "left").select(
            *_cell_columns(salt)
        )
        labels = _label_components(
            scratch.materialize(_find_links_in_cells(cells, max_distance, pivots))
        )
        if oversized_buckets.isEmpty():
            return labels
        cells = _build_residual_cells(
            join_skewed(members, oversized_buckets, "bucket"), labels, cell_rows
        )
        known_links = labels.where("fingerprint != component").toDF("id", "other_id")
        links = union_all(
            [known_links, _find_links_in_cells(cells, max_distance, pivots)]
        )
        return _label_components(scratch.materialize(links))


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks wide enough to keep buckets small.

    Any two fingerprints within `max_distance` are equal under at least one mask.
    """
    for n_blocks in range(max_distance + 1, FINGERPRINT_BITS + 1):
        key_bits = FINGERPRINT_BITS * (n_blocks - max_distance) / n_blocks
        if n_fingerprints <= _TARGET_BUCKET_ROWS * 2**key_bits:
            break
    blocks = [
        sum(1 << bit for bit in range(first_bit, FINGERPRINT_BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = [
        sum(key_blocks) for key_blocks in combinations(blocks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_buckets(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    with_masks = fingerprints.withColumn(
        "mask", explode(lit(masks).cast("array<long>"))
    )
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    return with_masks.select(bucket.alias("bucket"), "fingerprint")


def _bucket_salt(row_count: Column, cell_rows: int) -> Column:
    return pmod(xxhash64("fingerprint", "bucket"), ceil(row_count / cell_rows))


def _cell_columns(*salts: Column | str) -> list[Column]:
    return [xxhash64("bucket", *salts).alias("cell"), col("fingerprint")]


def _build_residual_cells(
    members: DataFrame, labels: DataFrame, cell_rows: int
) -> DataFrame:
    """Build cells that pair every row in a bucket with the rows outside its largest component."""
    labelled = join_skewed(members, labels, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    bucket_stats = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            (F.sum("count") - F.max("count")).alias("strays"),
        )
    )
    unresolved = join_skewed(labelled, bucket_stats.where("strays > 0"), "bucket")

    def explode_salts(count_column: str) -> Column:
        return explode(sequence(lit(0), ceil(col(count_column) / cell_rows) - 1))

    residual_rows = unresolved.where("component != largest").withColumn(
        "other", explode_salts("rows")
    )
    all_rows = unresolved.withColumn("other", explode_salts("strays"))
    return residual_rows.select(
        *_cell_columns(_bucket_salt(col("strays"), cell_rows), "other")
    ).union(
        all_rows.select(*_cell_columns("other", _bucket_salt(col("rows"), cell_rows)))
    )


def _label_components(links: DataFrame) -> DataFrame:
    if links.isEmpty():
        return create_empty_df(
            links.sparkSession, links.toDF("fingerprint", "component").schema
        )
    return connected_components(links).toDF("fingerprint", "component")


def _find_links_in_cells(
    cells: DataFrame, max_distance: int, n_pivots: int
) -> DataFrame:
    """Return (`id`, `other_id`) links that connect the matching fingerprints in each cell."""
    pivots = np.random.default_rng(0).integers(
        0, 1 << FINGERPRINT_BITS, n_pivots, np.uint64
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell_ids, fingerprints in _rebatch_by_cell(batches):
            links = spanning_links(
                cell_ids, fingerprints.view(np.uint64), pivots, max_distance
            )
            yield pa.record_batch(list(links.view(np.int64)), ["id", "other_id"])

    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell")
    return sorted_cells.mapInArrow(search_partition, "id long, other_id long")


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup batches sorted by cell into (cell, fingerprint) arrays that never split a cell."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if last_cell_start := buffer.shape[1] and np.searchsorted(
            buffer[0], buffer[0, -1]
        ):
            yield buffer[:, :last_cell_start]
            buffer = buffer[:, last_cell_start:]
    if buffer.size:
        yield buffer


def spanning_links(
    cell_ids: np.ndarray,
    fingerprints: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return a spanning forest of the matches within cells, as a (2, n) array of fingerprints.

    Rows are sorted by their distance to the first pivot, so each is compared only with later rows
    whose distance is at most `max_distance` greater. Pairs that are already connected are skipped.
    """
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    order = np.lexsort((pivot_distances[:, 0], cell_ids))
    cell_ids = cell_ids[order]
    fingerprints = fingerprints[order]
    pivot_distances = pivot_distances[order]
    unique_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(unique_fingerprints))
    active = np.arange(len(cell_ids))
    for shift in count(1):
        active = active[active + shift < len(cell_ids)]
        in_range = (
            pivot_distances[active + shift, 0] - pivot_distances[active, 0]
            <= max_distance
        )
        active = active[in_range & (cell_ids[active + shift] == cell_ids[active])]
        if not len(active):
            break
        unconnected = active[roots[node_ids[active]] != roots[node_ids[active + shift]]]
        lower_bounds = np.abs(
            pivot_distances[unconnected] - pivot_distances[unconnected + shift]
        ).max(axis=1)
        candidates = unconnected[lower_bounds <= max_distance]
        distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + shift]
        )
        matches = candidates[distances <= max_distance]
        _union_sets(roots, node_ids[matches], node_ids[matches + shift])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return unique_fingerprints[np.stack([non_roots, roots[non_roots]])]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge disjoint sets in place, with full path compression.

    On entry and on return, every node points directly to the smallest node in its set.
    """
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
