"""Pack tokenized documents into as few training sequences as possible.

`chunk_documents` tokenizes and splits documents, `pack_chunks` assigns the chunks to sequences,
and `assemble_sequences` concatenates their token ids.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from touchline.llm.batches import (
    to_binary_array,
    map_slices,
    lengths_to_offsets,
    run_indices_and_positions,
)
from touchline.llm.bin_packing import best_fit_decreasing, lower_bound
from touchline.llm.bpe import build_text_encoder
from touchline.llm.columns import (
    join_lookup,
    text_or_empty,
    unused_prefix,
    with_struct_fields,
)
from touchline.llm.vocabulary import broadcast_tokenizer, unpack_ids
from touchline.operators.frames import union_all
from touchline.storage.scratch import Scratch, materialize

_PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long, room long, gap long"
)


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per chunk, with the document id, `piece`, `start`, `length` and packed `ids`.

    Each document is tokenized and terminated with `end_id`. It is split only if it exceeds
    `capacity`, in which case every chunk except the first is full. Null or empty text produces
    just `end_id`. Each row is treated as a document, even if its id is null or duplicated. Empty
    input produces no chunks, and other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def build_chunker():
        encoder = build_text_encoder(tokenizer_broadcast.value)
        return lambda texts: _chunk_token_ids(encoder(texts), capacity, end_id)

    chunk_schema = "struct<piece: int, start: long, length: long, ids: binary>"
    chunks = map_slices(
        text_or_empty(text_column), build_chunker, f"array<{chunk_schema}>"
    )
    return docs.select(id_column, inline_outer(chunks))


def _chunk_token_ids(packed_ids: pa.Array, capacity: int, end_id: int) -> pa.Array:
    ids, offsets = unpack_ids(packed_ids)
    doc_lengths = np.diff(offsets) + 1
    chunk_counts = -(-doc_lengths // capacity)
    doc_idx, chunk_idx = run_indices_and_positions(chunk_counts)
    ends = doc_lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
    starts = np.maximum(ends - capacity, 0)
    fields = {
        "piece": chunk_idx.astype(np.int32),
        "start": starts,
        "length": ends - starts,
        "ids": to_binary_array(
            np.insert(ids, offsets[1:], end_id), lengths_to_offsets(ends - starts)
        ),
    }
    return pa.ListArray.from_arrays(
        lengths_to_offsets(chunk_counts), pa.record_batch(fields).to_struct_array()
    )


def pack_chunks(
    chunks: DataFrame,
    *,
    capacity: int,
    partition_pieces: int = 16_384,
    exchanges: int = 4,
    length_column: str = "length",
    prefix: str = "",
) -> DataFrame:
    """Add each chunk's `sequence_id`, its `offset` in that sequence, and its partition's `gap`.

    Chunks are hashed into partitions of about `partition_pieces` rows and packed with best-fit
    decreasing. A partition's gap is its sequence count minus the lower bound, so a gap of zero
    proves its packing optimal. Partially filled sequences from partitions with a positive gap are
    reshuffled and repacked up to `exchanges` times, stopping once the sequence count no longer
    decreases. Only numeric metadata is shuffled during these rounds.

    Every row is a separate chunk, so duplicate rows are placed and distributed like any others.
    Chunks of equal length are placed in read order. Rows whose length is null or outside the range
    1 to `capacity` get null results, and empty input produces empty output. Other columns pass
    through unless their name collides with a result column (after applying `prefix`).
    """
    item_column, placement_column = (
        unused_prefix(chunks) + name for name in ("item", "place")
    )
    indexed_chunks = materialize(
        chunks.withColumn(item_column, monotonically_increasing_id()), "pieces"
    )
    length = col(length_column).cast("long")
    initial_placements = indexed_chunks.where(length.between(1, capacity)).select(
        col(item_column).alias("item"),
        length.alias("length"),
        col(item_column).alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
        (capacity - length).alias("room"),
        lit(0).cast("long").alias("gap"),
    )
    finalized = [initial_placements.where("room = 0")]
    pending = initial_placements.where("room > 0")
    with Scratch(chunks.sparkSession, "packings") as scratch:
        for round_idx in range(exchanges + 1):
            n_chunks, n_sequences = _count_chunks_and_sequences(pending)
            if n_chunks == 0:
                break
            n_partitions = math.ceil(n_chunks / partition_pieces)
            packed = scratch.materialize(
                _repack(pending, capacity, n_partitions, round_idx)
            )
            finalized.append(packed.where("gap = 0 or room = 0"))
            pending = packed.where("gap > 0 and room > 0")
            if (
                n_partitions == 1
                or _count_chunks_and_sequences(packed)[1] == n_sequences
            ):
                break
        placements = union_all([*finalized, pending]).select(
            "item", struct("sequence_id", "offset", "gap").alias("place")
        )
        placements = materialize(placements, "places")
    joined = join_lookup(indexed_chunks, col(item_column), placements, placement_column)
    return with_struct_fields(joined, prefix, col(placement_column)).drop(
        item_column, placement_column
    )


def _count_chunks_and_sequences(placements: DataFrame) -> tuple[int, int]:
    """Return the chunk count and the sequence count."""
    return placements.agg(count("*"), count_if(col("offset") == 0)).first()


def _repack(
    placements: DataFrame, capacity: int, n_partitions: int, round_idx: int
) -> DataFrame:
    """Hash-partition by sequence and repack each partition, unless that needs more sequences."""

    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("item", "ascending")])
        items = table["item"].to_numpy()
        lengths = table["length"].to_numpy()
        current_bins = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)[
            1
        ]
        bins = min(best_fit_decreasing(lengths, capacity), current_bins, key=np.max)
        order = np.argsort(bins, kind="stable")
        items = items[order]
        lengths = lengths[order]
        bins = bins[order]
        bin_offsets = lengths_to_offsets(np.bincount(bins))
        token_offsets = lengths_to_offsets(lengths)
        return pa.table(
            {
                "item": items,
                "length": lengths,
                "sequence_id": items[bin_offsets[bins]],
                "offset": token_offsets[:-1] - token_offsets[bin_offsets[bins]],
                "room": capacity - np.diff(token_offsets[bin_offsets])[bins],
                "gap": np.full(
                    len(items), bins[-1] + 1 - lower_bound(lengths, capacity)
                ),
            }
        )

    partition_id = pmod(xxhash64(lit(round_idx), "sequence_id"), lit(n_partitions))
    partitioned = placements.select(
        "item", "length", "sequence_id", partition_id.alias("partition")
    )
    return partitioned.groupBy("partition").applyInArrow(
        pack_partition, _PLACEMENT_SCHEMA
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate chunks into one row per sequence: `sequence_id`, `length` and packed `ids`."""
    return (
        packed_chunks.where(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            expr("listagg(ids) within group (order by offset)").alias("ids"),
        )
    )
