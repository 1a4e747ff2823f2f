import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from touchline.llm.pivot_search import block_masks, hamming_components, spanning_links
from touchline.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from touchline.session import temporary_settings


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    majority_bits = [
        2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)
    ]
    return to_signed_int64(
        sum(is_set << bit for bit, is_set in enumerate(majority_bits))
    )


def to_groups(pairs):
    groups = {}
    for pair in pairs:
        merged = frozenset().union(*(groups.get(node, {node}) for node in pair))
        groups.update(dict.fromkeys(merged, merged))
    return set(groups.values())


def close_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def generate_clustered_fingerprints(seed, cluster_sizes):
    """Generate clusters of fingerprints, each within Hamming distance 5 of a random centre."""
    rng = random.Random(seed)
    return [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for size in cluster_sizes
        for centre in [rng.getrandbits(64)] * size
    ]


def test_fingerprint_matches_reference_for_edge_cases_and_long_texts():
    for text in [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        "five words make a tie",
        generate_text(1, 40_000),
    ]:
        assert fingerprint(text.encode(), 4) == reference_fingerprint(text)


@pytest.mark.parametrize("n_fingerprints", [10, 10**7, 10**9, 10**11])
def test_close_fingerprints_share_a_bucket_at_any_scale(n_fingerprints):
    masks = block_masks(n_fingerprints, 4)
    rng = random.Random(1)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)
    assert n_fingerprints / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 200


def test_pivot_search_returns_spanning_forest_of_all_close_pairs():
    fingerprints = generate_clustered_fingerprints(2, [150, 20, 3, 1])
    pivots = np.random.default_rng(3).integers(0, 2**64, 16, np.uint64)
    edges = spanning_links(
        np.zeros(len(fingerprints)), np.array(fingerprints, np.uint64), pivots, 4
    )
    expected = to_groups(close_pairs(fingerprints))
    assert to_groups(edges.T.tolist()) == expected
    assert edges.shape[1] == sum(len(group) - 1 for group in expected)


def test_splitting_skewed_buckets_preserves_connected_components(strained):
    fingerprints = [
        to_signed_int64(value)
        for value in generate_clustered_fingerprints(4, [400, 30, 5, 2, 1, 1])
    ]
    fingerprints_df = strained.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    components = defaultdict(set)
    with temporary_settings(
        strained, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        for value, component_id in hamming_components(
            fingerprints_df, 4, cell_rows=25
        ).collect():
            components[component_id].add(value)
    assert set(map(frozenset, components.values())) == to_groups(
        close_pairs(fingerprints)
    )


@pytest.fixture(scope="module")
def copies(spark):
    text = generate_text(5, 3_000)
    other_text = generate_text(6, 100)
    rows = [
        (9, text),
        (4, f"{text} more"),
        (None, text.upper()),
        (7, other_text),
        (7, other_text, "bb"),
    ]
    rows += [
        (7, "another text under one id"),
        (2, None),
        (3, " "),
        (None, "nameless and alone"),
    ]
    return documents(spark, rows).withColumns({"row": lit(1), "fingerprint": lit(2)})


def test_component_id_is_min_doc_id_in_group(copies):
    actual = group_near_duplicates(copies).collect()
    assert Counter((row.doc_id, row.component_id) for row in actual) == Counter(
        [(9, 4), (4, 4), (None, 4), *[(7, 7)] * 3, (2, 2), (3, 2), (None, None)]
    )


def test_deduplication_keeps_exactly_one_row_per_group(copies):
    deduplicated_df = drop_near_duplicates(copies)
    assert deduplicated_df.columns == copies.columns
    assert Counter(
        (row.doc_id, row.lang) for row in deduplicated_df.collect()
    ) == Counter((doc_id, "aa") for doc_id in (4, 7, 7, 2, None))
