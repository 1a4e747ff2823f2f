import json
import random
import string
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import (
    BYTE_FILE,
    WORD_FILE,
    documents,
    library,
    reference_token_ids,
    edge_case_rows,
    packed,
    generate_text,
)
from touchline.llm import bpe, vocabulary

BOTH_TOKENIZERS = pytest.mark.parametrize(
    "path", [BYTE_FILE, WORD_FILE], ids=["byte", "word"]
)
TEXT_FRAGMENTS = [
    *" \n\t.,!'\"/+<|>aAsStTé\u0301İЖ1½日\u00a0\x85\x1c\u3000",
    "<|endoftext|>",
    "'ll",
    "  ",
]


@cache
def encoder(path):
    return bpe.build_text_encoder(Path(path).read_text(encoding="utf-8"))


def assert_matches_reference(path, texts):
    expected = [packed(reference_token_ids(path, text)) for text in texts]
    assert encoder(path)(pa.array(texts, pa.string())).to_pylist() == expected


@BOTH_TOKENIZERS
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=6
    )
)
def test_encoding_matches_reference_for_arbitrary_texts(path, texts):
    assert_matches_reference(path, texts)


@BOTH_TOKENIZERS
def test_encoding_matches_reference_for_common_alphabets(path):
    characters = [*map(chr, range(0x530)), *map(chr, range(0x2000, 0x2070))]
    assert_matches_reference(path, [f"{c} {c}a a{c}. {c}{c}  {c}" for c in characters])


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(vocabulary, "CACHE_BYTES", 100)
    for seed in range(3):
        assert_matches_reference(BYTE_FILE, [generate_text(seed, 200, "bb")])


def test_overlapping_pairs_merge_left_to_right():
    table = bpe.MergeTable(np.array([[0, 0, 1], [1, 1, 2]]))
    symbols, word_ids = table.apply(
        np.zeros(8, np.int64), np.array([0, 0, 0, 1, 1, 1, 1, 1])
    )
    assert (symbols.tolist(), word_ids.tolist()) == ([1, 0, 2, 0], [0, 0, 1, 1])


@BOTH_TOKENIZERS
def test_encoding_matches_reference_for_very_long_words(path):
    rng = random.Random(1)
    runs = [
        "".join(
            rng.choice(alphabet) * rng.choice([1, 1, 2, 3, 50, 301, 700])
            for _ in range(500)
        )
        for alphabet in ("aeotlh", "-=*._#")
    ]
    assert_matches_reference(
        path, [*runs, "".join(rng.choices(string.ascii_lowercase, k=50_000))]
    )


def test_merge_rounds_grow_sublinearly_with_word_length(monkeypatch):
    calls, original_fn = [], bpe._due_pairs
    monkeypatch.setattr(
        bpe, "_due_pairs", lambda *arrays: calls.append(1) or original_fn(*arrays)
    )

    def count_merge_rounds(length):
        calls.clear()
        word = "".join(random.Random(length).choices(string.ascii_lowercase, k=length))
        encoder(BYTE_FILE)(pa.array([word]))
        return len(calls)

    assert count_merge_rounds(100_000) < 1.5 * count_merge_rounds(5_000)


@settings(max_examples=300, deadline=None)
@given(st.data(), st.lists(st.integers(0, 2), min_size=1, max_size=80))
def test_merge_table_matches_sequential_merging(data, word):
    merges, expected = {}, list(word)
    for _ in range(6):
        pair = data.draw(st.tuples(*[st.integers(0, 2 + len(merges))] * 2))
        merges.setdefault(pair, 3 + len(merges))
    for pair, merged in merges.items():
        for i in range(len(expected)):
            if tuple(expected[i : i + 2]) == pair:
                expected[i : i + 2] = [merged]
    table = bpe.MergeTable(
        np.array([(*pair, merged) for pair, merged in merges.items()])
    )
    assert (
        table.apply(np.array(word), np.zeros(len(word), np.int64))[0].tolist()
        == expected
    )


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="later merge"):
        bpe.MergeTable(np.array([[1, 1, 2], [0, 0, 1]]))


def test_rejects_unsupported_pre_tokenizer(spark, tmp_path):
    config = json.loads(Path(BYTE_FILE).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="neither"):
        bpe.encode(documents(spark, ["text"]), str(tmp_path / "other.json"))


@BOTH_TOKENIZERS
def test_round_trip_matches_reference_for_edge_cases_and_long_texts(spark, path):
    rows = [*edge_case_rows(), (99, generate_text(1, 40_000, "bb"))]
    docs = documents(spark, rows).withColumns(
        {"ids": lit(1), "own_fields": lit("mine")}
    )
    actual = (
        bpe.round_trip(docs, path)
        .select("doc_id", "ids", "decoded", "own_fields")
        .collect()
    )
    expected = [
        (
            doc_id,
            packed(ids),
            library(path).decode(ids, skip_special_tokens=False),
            "mine",
        )
        for doc_id, ids in (
            (doc_id, reference_token_ids(path, text)) for doc_id, text in rows
        )
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_byte_level_decoding_restores_original_text(spark):
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, edge_case_rows()), BYTE_FILE), BYTE_FILE
    )
    assert all(row.decoded == (row.text or "") for row in decoded_df.collect())


@BOTH_TOKENIZERS
def test_decoding_matches_reference_for_unknown_ids_and_partial_utf8(path):
    id_lists = [[], [65, 999_999, 66], [172, 253], [127, 65]]
    decoder = bpe.Decoder(Path(path).read_text(encoding="utf-8"))
    decoded = decoder(pa.array([*map(packed, id_lists), None], pa.binary())).to_pylist()
    assert decoded == [*(library(path).decode(ids, False) for ids in id_lists), ""]
