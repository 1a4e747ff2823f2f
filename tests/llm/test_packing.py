import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import (
    BYTE_FILE,
    documents,
    reference_token_ids,
    edge_case_rows,
    packed,
    generate_text,
)
from touchline.llm.bin_packing import best_fit_decreasing, lower_bound
from touchline.llm.packing import assemble_sequences, chunk_documents, pack_chunks


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    next_states = {
        tuple(sorted((*loads[:i], load + lengths[0], *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
        if load + lengths[0] <= capacity
    }
    return min(optimal_bin_count(lengths[1:], capacity, state) for state in next_states)


def reference_best_fit(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        if feasible_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(feasible_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def collect_validated_sequences(chunks, capacity):
    """Group chunks by sequence in offset order, asserting they are contiguous and fit `capacity`."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequence = sequences[chunk.sequence_id]
        assert (
            chunk.offset
            == sum(prev.length for prev in sequence)
            <= capacity - chunk.length
        )
        sequence.append(chunk)
    return sequences


@settings(max_examples=200, deadline=None)
@given(st.data(), st.integers(1, 24))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=7))
    loads = np.bincount(best_fit_decreasing(np.array(lengths), capacity), lengths)
    assert sorted(loads) == reference_best_fit(lengths, capacity)
    bound = lower_bound(np.array(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= bound
        <= optimal_bin_count(lengths, capacity)
        <= len(loads)
    )


def test_dual_feasible_bound_is_tighter_than_volume_bound():
    assert lower_bound(np.full(10, 34), 100) == 5
    assert lower_bound(np.array([70] * 4 + [31] * 3), 100) == 5


def test_chunks_packs_and_assembles_edge_case_documents(spark):
    rows = [
        *edge_case_rows(),
        (50, " a" * 15),
        (51, " a" * 16),
        (52, " a" * 31),
        (53, generate_text(3, 5_000)),
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*reference_token_ids(BYTE_FILE, text), 2]
        ends = range(len(ids) % 16 or 16, len(ids) + 1, 16)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, chunk_index, start, end - start, packed(ids[start:end]))
            )
    docs = documents(spark, rows).withColumn("length", lit("mine"))
    packed_df = pack_chunks(
        chunk_documents(docs, BYTE_FILE, capacity=16, end_id=2), capacity=16
    )
    chunks = packed_df.collect()
    assert Counter(chunk[:5] for chunk in chunks) == Counter(expected)
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(chunk.ids for chunk in sequence)
        for sequence_id, sequence in collect_validated_sequences(chunks, 16).items()
    }


def test_exchanges_between_partitions_with_gaps_reduce_sequence_count(spark):
    rng = random.Random(5)
    chunks_df = spark.createDataFrame(
        [(rng.randint(15, 60),) for _ in range(3_000)], "length long"
    )
    baseline, exchanged = (
        pack_chunks(
            chunks_df, capacity=100, partition_pieces=60, exchanges=n_rounds
        ).collect()
        for n_rounds in (0, 3)
    )
    assert sorted(row.length for row in baseline) == sorted(
        row.length for row in exchanged
    )
    assert min(row.gap for row in baseline) == 0 < max(row.gap for row in baseline)
    assert len(collect_validated_sequences(exchanged, 100)) < len(
        collect_validated_sequences(baseline, 100)
    )


def test_packs_duplicate_rows_and_leaves_invalid_lengths_unassigned(spark):
    lengths = [5] * 40 + [None, 0, 11]
    chunks_df = spark.createDataFrame(
        [(n, 7, 7) for n in lengths], "length int, item int, offset int"
    )
    actual = pack_chunks(chunks_df, capacity=10).collect()
    assert {row.length for row in actual if row.sequence_id is None} == {None, 0, 11}
    assert (
        len(collect_validated_sequences([row for row in actual if row.length == 5], 10))
        == 20
    )
    assert {row.item for row in actual} == {7}
