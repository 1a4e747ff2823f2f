"""Document quality rules based on word statistics and per-host boilerplate detection.

This module uses only built-in Spark functions, so everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from touchline.llm.columns import (
    WORD_PATTERN,
    let,
    join_lookup,
    row_key,
    text_or_empty,
    unused_prefix,
    with_prefixed_columns,
)
from touchline.llm.lines import (
    count_documents,
    explode_line_hashes,
    split_lines,
    remove_lines,
)
from touchline.operators.joins import join_skewed
from touchline.storage.scratch import Scratch, materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_POSITION_BITS = 30


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate for a host if it appears in more than `max_line_documents` of the host's
    documents and in more than `max_line_share` of them. The count threshold avoids false positives
    on small hosts, where every line has a large share. The share threshold avoids them on large
    hosts, where common phrases recur. A line in more than `max_spared_documents` documents is
    boilerplate regardless of its share or the size of the host.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.005
    max_boilerplate_percent: int = 50
    max_spared_documents: int = 100


def evaluate_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    prefix: str = "",
) -> DataFrame:
    """Add `QUALITY_METRICS` for each original text, boilerplate results and pass/fail flags.

    `base_failed` flags text that is too short or too repetitive. `clean_text` is the text with its
    `n_boilerplate_lines` removed, `depleted` flags text that is mostly boilerplate, and `kept` is
    true if neither flag is set.

    Null or empty text has no words and is rejected. Rows with a null host are treated as one host.
    Rows that share an id count as one document, and rows with a null id count once per distinct
    text, but every row gets its own result. Empty input produces empty output. Other columns pass
    through unless their name collides with a result column (after applying `prefix`). Processing
    a text of n words takes O(n log n) time.
    """
    text = text_or_empty(text_column)
    host = struct(col(host_column).cast("string").alias("name"))
    join_key = row_key(id_column, text, host)
    texts = docs.select(join_key.alias("row"), host.alias("host"), text.alias("text"))
    metrics_column, boilerplate_column = (
        unused_prefix(docs) + name for name in ("measures", "lost")
    )
    # Use explode so a downstream filter does not recompute the metrics for each field it tests.
    with_metrics = docs.withColumn(
        metrics_column, explode(array(_compute_text_metrics(text)))
    )
    joined = join_lookup(
        with_metrics,
        join_key,
        _find_boilerplate_lines(texts, thresholds),
        boilerplate_column,
    )

    metrics = col(metrics_column)
    boilerplate = col(boilerplate_column)
    base_failed = (metrics["n_words"] < thresholds.min_words) | (
        100 * metrics["n_repeat_words"]
        > thresholds.max_repeat_percent * metrics["n_words"]
    )
    boilerplate_chars = coalesce(boilerplate["n_chars"], lit(0))
    boilerplate_failed = (
        100 * boilerplate_chars
        > thresholds.max_boilerplate_percent * metrics["n_chars"]
    )
    results = {
        **{name: metrics[name] for name in QUALITY_METRICS},
        "base_failed": base_failed,
        "n_boilerplate_lines": coalesce(
            array_size(boilerplate["positions"]), lit(0)
        ).cast("long"),
        "depleted": boilerplate_failed,
        "kept": ~base_failed & ~boilerplate_failed,
        "clean_text": remove_lines(text, boilerplate["positions"]),
    }
    return with_prefixed_columns(joined, prefix, results).drop(
        metrics_column, boilerplate_column
    )


def _find_boilerplate_lines(
    texts: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the positions and total length of boilerplate lines for each `row` that has any."""
    with Scratch(texts.sparkSession, "host-lines") as scratch:
        lines = scratch.materialize(explode_line_hashes(texts))
        docs_per_line = count_documents(lines, ["host", "line_hash"], "documents")
        frequent_lines = docs_per_line.where(
            col("documents") > thresholds.max_line_documents
        )
        docs_per_host = count_documents(lines, ["host"], "host_documents")
        share_cutoff = thresholds.max_line_share * col("host_documents")
        boilerplate = scratch.materialize(
            join_skewed(frequent_lines, docs_per_host, "host")
            .where(
                col("documents")
                > least(share_cutoff, lit(thresholds.max_spared_documents))
            )
            .select("host", "line_hash")
        )
        matched_lines = join_skewed(
            lines, boilerplate, ["host", "line_hash"], "left_semi"
        )
        line = struct("position", "n_chars")
        lines_by_row = matched_lines.groupBy("row").agg(collect_set(line).alias("all"))
        n_chars = aggregate("all.n_chars", lit(0).cast("long"), lambda acc, n: acc + n)
        summary = struct(
            col("all.position").alias("positions"), n_chars.alias("n_chars")
        )
        return materialize(
            lines_by_row.select("row", summary.alias("loss")), "boilerplate"
        )


def _compute_text_metrics(text: Column) -> Column:
    lines_with_words = F.filter(
        split_lines(text), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_chars": length(text),
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": length(text)
            - length(regexp_replace(text, f"{SYMBOL_PATTERN}+", "")),
            "n_dup_lines": let(
                lines_with_words,
                lambda lines: size(lines) - size(array_distinct(lines)),
            ),
            "n_repeat_words": let(_repeated_windows(words), _count_covered_words),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in metrics.items()]
        )

    return let(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_metrics)


def _repeated_windows(words: Column) -> Column:
    """Return the sorted start positions of word windows (n-grams) that occur more than once.

    Sorting integers is much cheaper than sorting strings, so each window is first encoded as a hash
    with its start position in the low bits. Only windows with matching hashes are then sorted and
    compared by their text.
    """
    start_mask = (1 << _POSITION_BITS) - 1

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def build_window_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        )

    hashed_windows = transform(
        sequence(lit(0), size(words) - WINDOW_WORDS),
        lambda start: shiftleft(xxhash64(*get_window(start)), _POSITION_BITS) + start,
    )
    candidate_starts = transform(
        _filter_duplicate_entries(
            hashed_windows, lambda entry: shiftright(entry, _POSITION_BITS)
        ),
        lambda entry: entry.bitwiseAND(start_mask).cast("int"),
    )
    candidate_windows = transform(candidate_starts, build_window_struct)
    starts = _filter_duplicate_entries(candidate_windows, lambda entry: entry["words"])[
        "start"
    ]
    return when(size(words) > WINDOW_WORDS, sort_array(starts)).otherwise(array())


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return all entries with a duplicated key. Assumes sorting makes equal keys adjacent."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, idx: (key(entry) == key(get(sorted_entries, idx - 1)))
            | (key(entry) == key(get(sorted_entries, idx + 1))),
        )

    return let(sort_array(entries), keep_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows, excluding each one's overlap with the previous."""
    new_word_counts = transform(
        starts,
        lambda start, idx: least(lit(WINDOW_WORDS), start - get(starts, idx - 1)),
    )
    return aggregate(new_word_counts, lit(0), lambda acc, n: acc + n)
