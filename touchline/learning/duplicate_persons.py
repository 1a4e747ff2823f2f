"""Detect duplicate person records using probabilistic record linkage."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_union,
    bool_or,
    coalesce,
    col,
    concat,
    exp,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    log,
    log1p,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from touchline.learning.person_clues import (
    ADDRESS,
    FUZZY_MATCH_COLUMNS,
    ORGANIZATION,
    PHONE,
    deletion_variant_hashes,
    person_identifiers,
    person_names,
)
from touchline.operators.frames import union_all
from touchline.operators.graphs import link_to_min_id
from touchline.operators.joins import join_skewed
from touchline.sources.tables import Tables
from touchline.storage.scratch import Scratch, materialize

# There are no labelled duplicates to train on, so these rates are assumptions.
DUPLICATE_RATE = 0.001
# An identifier unique to a pair of records multiplies their match odds by (1 + strength).
IDENTIFIER_STRENGTHS = {ADDRESS: 50, PHONE: 20, ORGANIZATION: 1}
SIMILAR_ADDRESS_STRENGTH = 25
# Probabilities that a true duplicate has a typo in a name, or an entirely different name.
SLIP_RATE, OTHER_NAME_RATE = 0.1, 0.01
# Probability that distinct people sharing an email or phone are relatives with the same last name.
RELATIVES_FACTOR = 0.5

_PAIR_KEY = ["id", "other_id"]


def duplicate_person_matching(
    spark: SparkSession, data_dir: str, min_score: float = 0.5
) -> DataFrame:
    """Score each person record against the earlier records it is likely to duplicate.

    Candidate pairs are generated by blocking on a shared identifier and name variant. Each pair is
    scored by summing log-odds: a prior based on the smallest group containing both records, a
    weight for each shared email address, login, phone number and organization, and a weight for
    the edit distance of each name. Rare names and identifiers carry the most weight. `min_score`
    only filters the scored pairs and does not affect candidate generation.
    """
    if not 0 <= min_score < 1:
        raise ValueError(f"min_score must be at least 0 and below 1, not {min_score}")
    tables = Tables(spark, data_dir)
    with Scratch(spark, "person-features") as scratch:
        names_df = scratch.materialize(person_names(tables))
        identifiers_df = scratch.materialize(person_identifiers(tables))
        blocks_df = scratch.materialize(_assign_blocks(names_df, identifiers_df))
        pairs_df = scratch.materialize(_generate_candidate_pairs(blocks_df))
        weighted_df = pairs_df.join(
            _aggregate_identifier_weights(
                _find_shared_identifiers(pairs_df, identifiers_df)
            ),
            _PAIR_KEY,
            "left",
        )
        scored_df = materialize(_score_pairs(weighted_df, names_df), "person-pairs")
    return scored_df.where(col("match_score") >= min_score)


def _is_contact() -> Column:
    return col("kind") != ORGANIZATION


def _generate_candidate_pairs(blocks_df: DataFrame) -> DataFrame:
    """Pair each record with the lowest ID in each block, and with all lower IDs if it `may_match`.

    This keeps the pair count linear in blocks whose identifier and name are too common to match.
    """
    members_df = blocks_df.select("id", "block")
    eligible_df = blocks_df.where("may_match").select("id", "block")
    block_pairs_df = join_skewed(
        eligible_df, members_df.toDF("other_id", "block"), "block"
    )
    candidate_dfs = [
        link_to_min_id(members_df, ["block"]),
        block_pairs_df.where("other_id < id"),
    ]
    return union_all(df.select(*_PAIR_KEY) for df in candidate_dfs).distinct()


def _assign_blocks(names_df: DataFrame, identifiers_df: DataFrame) -> DataFrame:
    """Assign blocking keys to each `id`, flagging whether it `may_match` within each `block`.

    Records with the same name are blocked by organization, by email domain and by email addresses
    within one edit. Records sharing an email address or phone number are also blocked together if
    their names are within one edit or have one part in common.
    """
    person_count = max(1, names_df.count())
    first_name = col("first.letters")
    last_name = col("last.letters")
    name_parts = array_remove(array(first_name, last_name), "")
    exact_name_key = xxhash64("kind", "rest", sort_array(name_parts))
    name_block_keys = transform(
        deletion_variant_hashes(col("letters")),
        lambda variant: xxhash64(exact_name_key, variant),
    )
    name_variants = concat(
        deletion_variant_hashes(array_join(name_parts, " ")),
        transform(name_parts, lambda part: xxhash64(part)),
    )
    contact_block_keys = transform(
        name_variants, lambda variant: xxhash64(*FUZZY_MATCH_COLUMNS, variant)
    )
    block_keys = when(
        _is_contact() & (col("others") > 0),
        array_union(name_block_keys, contact_block_keys),
    )

    group_size = greatest("others", lit(1))
    totals_df = identifiers_df.groupBy("id").agg(
        F.sum(_exact_match_strength()).alias("strength"),
        F.sum(log1p(_exact_match_strength() / group_size)).alias("weight"),
    )
    features_df = join_skewed(
        join_skewed(identifiers_df, names_df, "id"), totals_df, "id"
    )
    identifier_blocks_df = features_df.select(
        "id",
        _may_match(group_size, person_count),
        explode(block_keys.otherwise(name_block_keys)).alias("block"),
    )
    addresses_df = features_df.where(col("kind") == ADDRESS)
    return identifier_blocks_df.union(
        addresses_df.select(
            "id", _may_match(lit(person_count), person_count), exact_name_key
        )
    )


def _may_match(group_size: Column, person_count: int) -> Column:
    """Check whether a record could score at least 0.5, given the smallest shared group's size.

    The upper bound assumes the other record has the same name and identifiers, and that none of
    those identifiers has a group smaller than `group_size`.
    """
    name_weights = [
        when(name["letters"] != "", log(person_count / name["bearers"])).otherwise(0.0)
        for name in (col("first"), col("last"))
    ]
    identifier_weight = least("weight", col("strength") / group_size)
    log_odds = log(DUPLICATE_RATE / group_size) + identifier_weight + sum(name_weights)
    return (log_odds >= 0).alias("may_match")


def _exact_match_strength() -> Column:
    """Return the strength of an exact match for the row's identifier type."""
    return coalesce(
        *[
            when(col("kind") == kind, strength)
            for kind, strength in IDENTIFIER_STRENGTHS.items()
        ]
    )


def _find_shared_identifiers(
    pairs_df: DataFrame, identifiers_df: DataFrame
) -> DataFrame:
    """Return the identifiers each pair shares, either `exactly` or as a fuzzy email match."""
    paired_ids_df = pairs_df.select(explode(array(*_PAIR_KEY)).alias("id")).distinct()
    variants_df = join_skewed(identifiers_df, paired_ids_df, "id").withColumn(
        "spelling", explode(deletion_variant_hashes(col("letters")))
    )
    join_keys = ["other_id", "kind", "rest", "spelling"]
    other_variants_df = variants_df.select("id", *join_keys[1:], "clue", "others").toDF(
        *join_keys, "theirs", "their_others"
    )
    return (
        join_skewed(
            join_skewed(pairs_df, variants_df, "id"), other_variants_df, join_keys
        )
        .groupBy(*_PAIR_KEY, *FUZZY_MATCH_COLUMNS)
        .agg(
            bool_or(col("clue") == col("theirs")).alias("exactly"),
            F.max(greatest("others", "their_others", lit(1))).alias("others"),
        )
    )


def _aggregate_identifier_weights(shared_identifiers_df: DataFrame) -> DataFrame:
    strength = when(~col("exactly"), SIMILAR_ADDRESS_STRENGTH).otherwise(
        _exact_match_strength()
    )
    return shared_identifiers_df.groupBy(*_PAIR_KEY).agg(
        F.sum(log1p(strength / col("others"))).alias("clue_weight"),
        F.min("others").alias("circle"),
        bool_or(_is_contact()).alias("in_contact"),
        *[
            bool_or(col("exactly") & (col("kind") == kind)).alias(f"shared_{kind}")
            for kind in IDENTIFIER_STRENGTHS
        ],
        bool_or(~col("exactly")).alias("similar_address"),
    )


def _score_pairs(pairs_df: DataFrame, names_df: DataFrame) -> DataFrame:
    person_count = max(1, names_df.count())
    flag_columns = [
        *(f"shared_{kind}" for kind in IDENTIFIER_STRENGTHS),
        "similar_address",
    ]
    pairs_df = pairs_df.fillna(False).fillna(
        {"clue_weight": 0.0, "circle": person_count}
    )
    pairs_df = join_skewed(pairs_df, names_df, "id")
    pairs_df = join_skewed(
        pairs_df, names_df.toDF("other_id", "other_first", "other_last"), "other_id"
    )

    def compare_names(other_first_col: str, other_last_col: str) -> Column:
        name_pairs = [
            (col("first"), col(other_first_col)),
            (col("last"), col(other_last_col)),
        ]
        min_probabilities = [lit(0.0), when(col("in_contact"), RELATIVES_FACTOR)]
        weights = [
            _name_match_weight(*pair, person_count, min_probability)
            for pair, min_probability in zip(name_pairs, min_probabilities)
        ]
        distances = [
            _edit_distance(left["letters"], right["letters"])
            for left, right in name_pairs
        ]
        return struct(sum(weights).alias("weight"), sum(distances).alias("distance"))

    name_comparisons = compare_names("other_first", "other_last"), compare_names(
        "other_last", "other_first"
    )
    prior = log(DUPLICATE_RATE / col("circle"))
    log_odds = prior + col("clue_weight") + col("names.weight")
    return pairs_df.withColumn("names", greatest(*name_comparisons)).select(
        col("id").alias("person_id"),
        col("other_id").alias("duplicate_of"),
        F.round(1 / (1 + exp(-log_odds)), 12).alias("match_score"),
        (col("names.distance") == 0).alias("same_name"),
        col("names.distance").alias("name_distance"),
        *flag_columns,
    )


def _name_match_weight(
    left: Column, right: Column, person_count: int, min_probability: Column
) -> Column:
    """Return the log-likelihood ratio of two names belonging to one person versus two.

    A missing name has zero weight. The more often the rarer of two similar spellings occurs, the
    more likely it is to be a distinct name rather than a typo.
    """
    name_frequency = greatest(left["bearers"], right["bearers"]) / person_count
    # The same typo rate applies to relatives' names.
    typo_ratio = SLIP_RATE / greatest(name_frequency, min_probability * SLIP_RATE)
    typo_ratio /= least(left["bearers"], right["bearers"])
    distance = _edit_distance(left["letters"], right["letters"])
    return (
        when((left["letters"] == "") | (right["letters"] == ""), 0.0)
        .when(distance == 0, -log(greatest(name_frequency, min_probability)))
        .when(distance == 1, log(greatest(typo_ratio, lit(OTHER_NAME_RATE))))
        .otherwise(math.log(OTHER_NAME_RATE))
    )


def _edit_distance(left: Column, right: Column) -> Column:
    """Return the Levenshtein distance, counting a lone transposition as one edit."""
    distance = levenshtein(left, right)
    is_anagram = sort_array(split(left, "")) == sort_array(split(right, ""))
    return when((distance == 2) & is_anagram, 1).otherwise(distance)
