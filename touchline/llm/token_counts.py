"""Exact token counts, with large documents split into overlapping chunks and encoded in parallel.

Tokenization is incorrect near a chunk's edges, where a word may be split. Each chunk therefore
overlaps the next and is encoded with offsets, and adjacent chunks are spliced at a stable token
boundary that they share (see `vocabulary.STABLE_BOUNDARY`). Between two such boundaries, a chunk's
tokens match those of the full text. A shared boundary is not enough unless it is also stable: two
chunks can agree in the middle of a long word and both be wrong.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    inline,
    lag,
    lead,
    length,
    lit,
    map_keys,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from touchline.llm.batches import map_slices
from touchline.llm.bpe import build_text_encoder
from touchline.llm.columns import let, row_key, text_or_empty
from touchline.llm.vocabulary import (
    STABLE_BOUNDARY,
    TOKEN_ID_DTYPE,
    load_tokenizer,
    broadcast_tokenizer,
)
from touchline.operators.frames import union_all
from touchline.operators.joins import count_copies, join_skewed
from touchline.storage.scratch import Scratch, materialize

OVERLAP_GROWTH_FACTOR = 8
_MAX_OVERLAP = 1 << 30
_BOUNDARIES_TYPE = pa.map_(pa.int32(), pa.int64())


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `n_bytes`, `n_tokens` and `n_chunks` for each input row.

    Texts of up to `chunk_chars` characters are counted without a shuffle. If chunks of a longer
    text cannot be spliced, the span between the nearest splice points is retried with more overlap.

    Null and empty texts have zero tokens, and each special token in a text counts as one. Ids may
    be null or duplicated, empty input returns an empty result, and other columns are ignored.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be between 1 and chunk_chars")
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    text = text_or_empty(text_column)
    needs_chunking = length(text) > chunk_chars
    short_doc_counts = docs.where(~needs_chunking).select(
        id_column,
        octet_length(text).cast("long").alias("n_bytes"),
        _token_count(text, tokenizer_bc).alias("n_tokens"),
        lit(1).cast("long").alias("n_chunks"),
    )
    long_texts = docs.where(needs_chunking).select(
        row_key(id_column, text).alias("row"), text.alias("text")
    )
    return short_doc_counts.union(
        _count_in_chunks(long_texts, tokenizer_bc, chunk_chars, overlap_chars)
    )


def _count_in_chunks(
    texts: DataFrame, tokenizer_bc: Broadcast[str], chunk_size: int, overlap: int
) -> DataFrame:
    """Count tokens by chunk, retrying unaligned spans until none remain. `span` is a start offset."""
    spans = texts.withColumn("span", lit(0).cast("long"))
    attempts = []
    with Scratch(texts.sparkSession, "unaligned-spans") as scratch:
        while True:
            chunks = _encode_chunks(spans, tokenizer_bc, chunk_size, overlap)
            attempts.append(
                materialize(_splice_chunks(chunks, chunk_size), "token-counts")
            )
            unaligned = attempts[-1].where(col("n_tokens").isNull())
            if unaligned.isEmpty():
                break
            spans = scratch.materialize(_extract_subspans(spans, unaligned))
            overlap = min(overlap * OVERLAP_GROWTH_FACTOR, _MAX_OVERLAP)
            chunk_size = max(chunk_size, overlap)
    totals = (
        union_all(attempts)
        .groupBy("row", "copies")
        .agg(F.max("n_bytes"), F.sum("n_tokens"), count("n_tokens"))
    )
    with_duplicates = totals.withColumn("copies", explode(sequence(lit(1), "copies")))
    return with_duplicates.withColumn("row", col("row.id")).drop("copies")


def _token_count(text: Column, tokenizer_bc: Broadcast[str]) -> Column:
    def build_counter():
        encoder = build_text_encoder(tokenizer_bc.value)
        return lambda texts: pc.divide(
            pc.binary_length(encoder(texts)), TOKEN_ID_DTYPE.itemsize
        )

    return map_slices(text, build_counter, "long")


def _split_into_chunks(text: Column, chunk_size: int, overlap: int) -> Column:
    """Split text into chunks of `chunk_size` characters, each extended `overlap` into the next."""

    def add_overlap(parts: Column) -> Column:
        chunks = transform(
            parts,
            lambda part, index: concat_ws(
                "", part, substring(get(parts, index + 1), 1, overlap)
            ),
        )
        return F.filter(
            chunks, lambda chunk, index: (index == 0) | (length(chunk) > overlap)
        )

    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{chunk_size}}}+"), 0), add_overlap
    )


def _encode_chunks(
    texts: DataFrame, tokenizer_bc: Broadcast[str], chunk_size: int, overlap: int
) -> DataFrame:
    """Return each chunk's `n_tokens` and the stable boundaries in its `head` and `tail` overlaps."""
    sized_texts = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    exploded_chunks = posexplode(
        _split_into_chunks(col("text"), chunk_size, overlap)
    ).alias("place", "text")
    chunks = count_copies(
        sized_texts.select("row", "span", "n_bytes", exploded_chunks), "copies"
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or load_tokenizer(tokenizer_bc.value)
            token_counts = []
            head_boundaries = []
            tail_boundaries = []
            for value in batch["text"]:
                text = value.as_py()
                token_offsets = tokenizer.encode(text, add_special_tokens=False).offsets
                token_counts.append(len(token_offsets))
                head_boundaries.append(
                    _find_stable_boundaries(text, token_offsets, 0, overlap)
                )
                tail_boundaries.append(
                    _find_stable_boundaries(
                        text, token_offsets, chunk_size, chunk_size + overlap
                    )
                )
            yield (
                batch.drop_columns("text")
                .append_column("n_tokens", pa.array(token_counts, pa.int64()))
                .append_column("head", pa.array(head_boundaries, _BOUNDARIES_TYPE))
                .append_column("tail", pa.array(tail_boundaries, _BOUNDARIES_TYPE))
            )

    added_fields = "n_tokens long, head map<int, long>, tail map<int, long>"
    return chunks.mapInArrow(
        encode_batches, f"{chunks.drop('text').schema.toDDL()}, {added_fields}"
    )


def _find_stable_boundaries(
    text: str, token_offsets: list[tuple[int, int]], start: int, end: int
) -> list[tuple[int, int]]:
    """Return (offset from `start`, preceding token count) for each stable boundary in the range."""
    boundaries = []
    for match in STABLE_BOUNDARY.finditer(text, start + 1, end):
        tokens_before = bisect_left(token_offsets, match.start(), key=itemgetter(0))
        if tokens_before == 0 or token_offsets[tokens_before - 1][1] <= match.start():
            boundaries.append((match.start() - start, tokens_before))
    return boundaries


def _splice_chunks(chunks: DataFrame, chunk_size: int) -> DataFrame:
    """Return the ranges between splice points, with `start` and `end` relative to the span.

    `n_tokens` is set for a range within one chunk, and null if the range crosses a chunk boundary
    that could not be spliced.
    """
    chunk_window = Window.partitionBy("row", "span").orderBy("place")
    prev_tail = lag("tail").over(chunk_window)
    next_head = lead("head").over(chunk_window)

    def first_common_boundary(column: str, adjacent_boundaries: Column) -> Column:
        return array_min(
            array_intersect(map_keys(column), map_keys(adjacent_boundaries))
        )

    head_splice = first_common_boundary("head", prev_tail)
    tail_splice = first_common_boundary("tail", next_head)
    start_token = when(prev_tail.isNull(), 0).otherwise(col("head")[head_splice])
    end_token = when(next_head.isNull(), col("n_tokens")).otherwise(
        col("tail")[tail_splice]
    )
    chunk_offset = col("place").cast("long") * chunk_size
    range_columns = {
        "start": when(prev_tail.isNull(), 0).otherwise(chunk_offset + head_splice),
        # Byte length is an upper bound on character length, so this covers the rest of the text.
        "end": when(next_head.isNull(), col("n_bytes")).otherwise(
            chunk_offset + chunk_size + tail_splice
        ),
        "between": end_token - start_token,
    }
    return (
        chunks.withColumns(range_columns)
        .withColumn("start", F.max("start").over(chunk_window))
        .groupBy("row", "span", "start", "n_bytes", "copies")
        .agg(F.max("end").alias("end"), F.max("between").alias("n_tokens"))
    )


def _extract_subspans(spans: DataFrame, ranges: DataFrame) -> DataFrame:
    """Extract each range as a new span. This is safe because both ends are stable boundaries."""
    ranges_by_span = ranges.groupBy("row", "span").agg(
        collect_list(struct("start", "end")).alias("stretches")
    )
    start, end = col("start"), col("end")
    return (
        join_skewed(spans, ranges_by_span, ["row", "span"])
        .select("row", "span", "text", inline("stretches"))
        .select("row", substring("text", start + 1, end - start), col("span") + start)
        .toDF("row", "text", "span")
    )
