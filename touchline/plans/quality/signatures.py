"""Detect forms whose signature does not match the coach's name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    levenshtein,
    lit,
    lower,
    trim,
    when,
)

from touchline.operators.joins import join_skewed
from touchline.sources.tables import Tables

# Maximum Levenshtein distance at which a signature mismatch is treated as a typo.
MAX_NEAR_EDIT_DISTANCE = 2


def signature_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted registration forms whose signature differs from the coach's name.

    The finding is `incomplete`, `swapped`, `near` or `different`, whichever applies first.
    """
    tables = Tables(spark, data_dir)
    forms = tables.registrations.where(col("acknowledgement_accepted") == 1).select(
        "registration_id",
        "member_id",
        _normalize_name("signed_first_name"),
        _normalize_name("signed_last_name"),
    )
    persons = tables.persons.select(
        "person_id", _normalize_name("first_name"), _normalize_name("last_name")
    )
    coaches = join_skewed(tables.org_members, persons, "person_id")

    signed_first = col("signed_first_name")
    signed_last = col("signed_last_name")
    first = col("first_name")
    last = col("last_name")
    signature = concat_ws(" ", signed_first, signed_last)
    full_name = concat_ws(" ", first, last)
    finding = (
        when((signed_first == "") | (signed_last == ""), "incomplete")
        .when((signed_first == last) & (signed_last == first), "swapped")
        .when(col("edit_distance") <= MAX_NEAR_EDIT_DISTANCE, "near")
        .otherwise("different")
    )
    return (
        join_skewed(forms, coaches, "member_id")
        .where(signature != full_name)
        .withColumn("edit_distance", levenshtein(signature, full_name))
        .select(
            "registration_id", "person_id", "edit_distance", finding.alias("finding")
        )
    )


def _normalize_name(column: str) -> Column:
    return lower(trim(coalesce(column, lit("")))).alias(column)
