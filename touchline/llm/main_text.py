"""Extract a page's main text as the maximum-scoring subsequence of its tokens.

Words score positive and tags negative, so the best contiguous region has high text density
(Pasternack and Roth, "Extracting article text from the web with maximum subsequence
segmentation", 2009). A token's weight is the log-odds that a token of its kind and zone (see
`layout`) is content, estimated from labelled pages. Labels can be derived from semantic markup.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from touchline.llm.batches import map_slices
from touchline.llm.columns import text_or_empty, with_prefixed_columns
from touchline.llm.layout import (
    INLINE_TAG,
    INSIDE,
    LIKELY,
    LINK_WORDS,
    OUTSIDE,
    UNDECLARED,
    WORDS,
    extract_text_blocks,
    tokenize_html,
)

MAX_FEATURES = 2_000
_MIN_WEIGHT = 0.001
_PRIOR_COUNT = 20
_STORY_PRIOR_COUNT = 2
_PROSE_TAGS = frozenset(
    [
        INLINE_TAG,
        *(
            f"<{name}>"
            for name in "p br h1 h2 h3 h4 b i em strong blockquote pre".split()
        ),
    ]
)

Feature = tuple[str, str]


@dataclass(frozen=True)
class TokenWeights:
    """Content and non-content token counts per (kind, zone), learned from labelled pages."""

    counts: Mapping[Feature, tuple[int, int]] = field(default_factory=dict)

    def weight(self, kind: str, zone: str) -> float:
        """Return smoothed content log-odds, clamped positive for words and negative for tags."""
        is_prose = (
            zone == INSIDE or zone != OUTSIDE and (kind == WORDS or kind in _PROSE_TAGS)
        )
        negative_prior = _STORY_PRIOR_COUNT if zone == LIKELY else _PRIOR_COUNT
        prior_in, prior_out = (_PRIOR_COUNT, 1) if is_prose else (1, negative_prior)
        n_in, n_out = self.counts.get((kind, zone), (0, 0))
        log_odds = math.log((n_in + prior_in) / (n_out + prior_out))
        if kind in (WORDS, LINK_WORDS):
            return max(log_odds, _MIN_WEIGHT)
        return min(log_odds, -_MIN_WEIGHT)


def extract_main_text(
    pages: DataFrame,
    weights: TokenWeights,
    *,
    html_column: str = "html",
    prefix: str = "",
) -> DataFrame:
    """Add `text`: each page's top-scoring region, one block per line, with boilerplate removed.

    Null or empty HTML, or a page with no content words, gives an empty string. Pages are never
    truncated, and ties go to the first region. Duplicate rows are preserved and empty input gives
    empty output. Other columns pass through unless their name collides with the result column
    (including `prefix`).
    """
    text = _map_pages(
        text_or_empty(html_column), lambda html: extract_page_text(html, weights)
    )
    return with_prefixed_columns(pages, prefix, {"text": text})


def extract_page_text(html: str, weights: TokenWeights) -> str:
    """Extract the main text of one page, expanding the best region to block boundaries."""
    tokens = tokenize_html(html)
    feature_weights = {
        feature: weights.weight(*feature) for feature in {token[:2] for token in tokens}
    }
    scores = (
        0.0 if token.furniture else token.size * feature_weights[token[:2]]
        for token in tokens
    )
    selected_blocks = {token.block for token in tokens[find_best_region(scores)]}
    return "\n".join(
        text
        for block, text in extract_text_blocks(tokens).items()
        if block in selected_blocks
    )


def find_best_region(scores: Iterable[float]) -> slice:
    """Find the first maximum-sum subarray (Kadane's algorithm); empty if no score is positive."""
    best_region, best_sum = slice(0, 0), 0.0
    start, running_sum = 0, 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_region = slice(start, end)
            best_sum = running_sum
        elif running_sum <= 0:
            start, running_sum = end, 0.0
    return best_region


def label_by_markup(
    pages: DataFrame, *, max_pages: int = 2_000, html_column: str = "html"
) -> DataFrame:
    """Sample up to `max_pages` pages with content markup, as `html` and its content `label`.

    Pages are sampled by a hash of their HTML, so the result is independent of row order. They are
    deduplicated so that a heavily duplicated page cannot fill the whole sample.
    """
    html = text_or_empty(html_column)
    marked_up_pages = pages.where(html.rlike(r"(?i)<(?:article|main)[\s>]")).select(
        html.alias("html")
    )
    # Downsample first so that each task does not emit its own `max_pages` rows.
    downsample_factor = max(1, marked_up_pages.count() // (2 * max_pages))
    downsampled = marked_up_pages.where(
        pmod(F.hash("html"), lit(downsample_factor)) == 0
    )
    sample = downsampled.distinct().orderBy(xxhash64("html")).limit(max_pages)

    def extract_declared_text(html: str) -> str:
        content_tokens = [
            token for token in tokenize_html(html) if token.zone == INSIDE
        ]
        return "\n".join(extract_text_blocks(content_tokens).values())

    return sample.withColumn("label", _map_pages(col("html"), extract_declared_text))


def learn_weights(
    labelled: DataFrame, *, html_column: str = "html", label_column: str = "label"
) -> TokenWeights:
    """Count content and non-content tokens in pages labelled with their main text.

    Labels have one block per line. Pages whose label is null, empty or not found in the page are
    ignored. Only the `MAX_FEATURES` most frequent features get counts; the rest use their prior.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[tuple[str, str, bool]] = Counter()
            for html, label in zip(*batch.columns):
                counts.update(_count_labelled_tokens(html.as_py(), label.as_py()))
            if counts:
                columns = [*zip(*counts), counts.values()]
                yield pa.record_batch(
                    list(map(list, columns)), ["kind", "zone", "content", "n"]
                )

    top_features = (
        labelled.select(
            text_or_empty(html_column).alias("html"),
            text_or_empty(label_column).alias("label"),
        )
        .mapInArrow(count_tokens, "kind string, zone string, content boolean, n long")
        .groupBy("kind", "zone")
        .agg(F.sum(col("n") * col("content").cast("long")), F.sum("n").alias("total"))
        .orderBy(desc("total"), "kind", "zone")
        .take(MAX_FEATURES)
    )
    return TokenWeights(
        {(kind, zone): (n_in, total - n_in) for kind, zone, n_in, total in top_features}
    )


def _count_labelled_tokens(html: str, label: str) -> Counter[tuple[str, str, bool]]:
    """Count tokens by kind, zone and whether they lie between the label's first and last block.

    Each token also counts as `UNDECLARED`, so marked-up pages train the weights for unmarked ones.
    """
    tokens = tokenize_html(html)
    label_lines = {" ".join(line.split()) for line in label.split("\n")}
    labelled_blocks = [
        block
        for block, text in extract_text_blocks(tokens).items()
        if text in label_lines
    ]
    counts: Counter[tuple[str, str, bool]] = Counter()
    for token in tokens if labelled_blocks else []:
        is_content = (
            labelled_blocks[0] <= token.block <= labelled_blocks[-1]
            and not token.furniture
        )
        for zone in {token.zone, UNDECLARED}:
            counts[token.kind, zone, is_content] += token.size
    return counts


def _map_pages(html: Column, function: Callable[[str], str]) -> Column:
    def map_batch(pages: pa.Array) -> pa.Array:
        decoded = (
            page.decode(errors="replace")
            for page in pages.cast(pa.binary()).to_pylist()
        )
        return pa.array(map(function, decoded), pa.string())

    return map_slices(html, lambda: map_batch, "string")
