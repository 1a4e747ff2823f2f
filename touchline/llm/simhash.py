"""Detect near-duplicate documents using SimHash fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from xxhash import xxh64_intdigest

from touchline.llm.batches import map_slices
from touchline.llm.columns import top_n_per_group, row_key, text_or_empty, unused_prefix
from touchline.llm.pivot_search import FINGERPRINT_BITS, hamming_components
from touchline.operators.joins import join_skewed
from touchline.storage.scratch import materialize

SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, `fingerprint` and `component_id` (the lowest id in its group).

    Fingerprints are linked if their Hamming distance is at most `max_distance`, and each connected
    component forms a group. Fingerprints are deduplicated before the search.

    Text is never truncated. Text that is null or has no words gets fingerprint 0 and is matched
    like any other. Duplicate rows are preserved, and rows that share an id are each grouped by
    their own text. `component_id` is null only if every id in the group is null. Empty input
    produces empty output, and other columns are ignored.
    """
    grouped = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return grouped.select(
        col("row.id").alias(id_column),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `group_near_duplicates`.

    The row with the lowest id is kept, with null ids ordered last. Ties are broken by a hash of
    the text and then by the remaining columns.
    """
    grouped = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    key_column = f"{unused_prefix(docs)}row"
    canonical_keys = (
        grouped.where("row = first").select(col("row").alias(key_column)).distinct()
    )
    # Cast to the stored key's exact type so the join can reuse the deduplication shuffle.
    join_key = row_key(id_column, text_or_empty(text_column)).cast(
        canonical_keys.schema[key_column].dataType
    )
    keyed_docs = docs.withColumn(key_column, join_key)
    tiebreaker = struct(docs.drop(text_column)["*"]).cast("string")
    return (
        top_n_per_group(keyed_docs, key_column, [tiebreaker])
        .join(canonical_keys, key_column, "left_semi")
        .drop(key_column)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes. Words are split on ASCII
    whitespace, and only A-Z is lowercased. Every occurrence of a shingle counts, and a text with
    fewer than `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED))
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bits = np.unpackbits(hash_batch.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            hash_batch
        )
    return np.packbits(votes > 0).view(np.int64).item()


def _compute_fingerprints(text: Column, shingle_words: int) -> Column:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [fingerprint(text_bytes, shingle_words) for text_bytes in encoded],
            pa.int64(),
        )

    return map_slices(text, lambda: fingerprint_batch, "long")


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's key (`row`), its `fingerprint` and its group's canonical key (`first`)."""
    text = text_or_empty(text_column)
    fingerprints = docs.select(
        row_key(id_column, text).alias("row"),
        _compute_fingerprints(text, shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    labelled = join_skewed(
        fingerprints,
        hamming_components(fingerprints, max_distance),
        "fingerprint",
        "left",
    )
    labelled = labelled.withColumn("component", coalesce("component", "fingerprint"))
    min_key = F.min(struct(col("row.id").isNull(), "row"))["row"]
    canonical_keys = labelled.groupBy("component").agg(min_key.alias("first"))
    return join_skewed(labelled, canonical_keys, "component")
