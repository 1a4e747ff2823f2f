from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    BYTE_FILE,
    WORD_FILE,
    documents,
    reference_token_ids,
    edge_case_rows,
    generate_text,
)
from touchline.llm.token_counts import count_tokens
from touchline.llm.vocabulary import STABLE_BOUNDARY


def assert_exact_token_counts(actual, rows, path):
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(path, text)))
        for doc_id, text in rows
    ]
    assert Counter(row[:3] for row in actual) == Counter(expected)


@pytest.mark.parametrize("path", [BYTE_FILE, WORD_FILE], ids=["byte", "word"])
def test_token_counts_are_exact_regardless_of_chunk_boundaries(spark, path):
    edge_case_text = " ".join(
        text for _, text in edge_case_rows() if text and len(text) < 100
    )
    rows = [
        *edge_case_rows(),
        *((100 + shift, "x" * shift + edge_case_text) for shift in range(64)),
    ]
    rows += [(7, edge_case_text), (7, edge_case_text), (None, edge_case_text)]
    docs = documents(spark, rows).withColumns({"row": lit(1), "n_tokens": lit(2)})
    counts = count_tokens(docs, path, chunk_chars=64, overlap_chars=48).collect()
    assert_exact_token_counts(counts, rows, path)
    assert max(row.n_chunks for row in counts) > 10


@pytest.mark.parametrize("path", [BYTE_FILE, WORD_FILE], ids=["byte", "word"])
@pytest.mark.parametrize("after", ["?!", "  x"])
def test_stable_boundary_preserves_tokenization_after_every_bmp_character(path, after):
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x10000)])
    suffix_ids = reference_token_ids(path, after)
    mismatches = [
        char
        for char in characters
        if STABLE_BOUNDARY.match(char + after, 1)
        and reference_token_ids(path, char) + suffix_ids
        != reference_token_ids(path, char + after)
    ]
    assert mismatches == []


def test_overlap_widens_only_around_long_words(spark):
    base_text = generate_text(1, 3_000)
    rows = [(1, base_text), (2, f"{base_text[:950]}{'ab' * 100}{base_text[1150:]}")]
    counts = count_tokens(
        documents(spark, rows), BYTE_FILE, chunk_chars=100, overlap_chars=40
    )
    baseline, with_long_word = counts = sorted(counts.collect())
    assert_exact_token_counts(counts, rows, BYTE_FILE)
    assert baseline.n_chunks - 4 < with_long_word.n_chunks < baseline.n_chunks


def test_chunks_very_long_texts_by_default(spark):
    rows = [(1, generate_text(2, 60_000, "cc")), (2, "😀a " * 20_000)]
    counts = count_tokens(documents(spark, rows), BYTE_FILE).collect()
    assert_exact_token_counts(counts, rows, BYTE_FILE)
    assert all(row.n_chunks > 1 for row in counts)


def test_rejects_overlap_larger_than_chunk_size(spark):
    with pytest.raises(ValueError, match="overlap_chars"):
        count_tokens(documents(spark, []), BYTE_FILE, chunk_chars=10, overlap_chars=11)
