"""Trace the lineage of carried-over forms back to their original submissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from touchline import codes
from touchline.entities.forms import BGC
from touchline.functions.text import is_code
from touchline.operators.graphs import resolve_chains
from touchline.operators.joins import join_skewed
from touchline.sources.tables import Tables


def registration_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each carried-over registration to its originally submitted form.

    The outcome is `resolved`, `broken` if the chain references a missing registration, or
    `cycle`. A self-referencing registration is treated as an original.
    """
    registrations = Tables(spark, data_dir).registrations
    registration_id = col("registration_id")
    source_id = col("originally_submitted_registration_id")
    chain_ends = _resolve_carryover_chains(
        registrations.where(source_id != registration_id), source_id
    ).unionByName(
        _build_zero_hop_chains(registrations.where(source_id == registration_id))
    )
    roots = registrations.select(
        registration_id.alias("end_id"), registration_id.alias("root_registration_id")
    )
    is_resolved = col("root_registration_id").isNotNull()
    outcome = (
        when(is_resolved, "resolved")
        .when(isnull("end_id"), "cycle")
        .otherwise("broken")
    )
    return join_skewed(chain_ends, roots, "end_id", "left").select(
        "registration_id",
        outcome.alias("outcome"),
        "root_registration_id",
        when(is_resolved, col("hops")).alias("hops"),
    )


def bgc_carryover_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the source submission for each background check marked as previously completed.

    A null source means the coach is treated as checked although no check is on record.
    """
    registrations = Tables(spark, data_dir).registrations
    source_id = col("originally_submitted_bgc_form_id")
    is_submitted = col(BGC.submitted).isNotNull()
    carried_over = registrations.where(
        BGC.is_active() & is_code(BGC.status, codes.COMPLETED_PREVIOUSLY)
    )
    chain_ends = _resolve_carryover_chains(
        registrations.where(~is_submitted & source_id.isNotNull()), source_id
    ).unionByName(_build_zero_hop_chains(carried_over.where(is_submitted)))
    submissions = registrations.where(is_submitted).select(
        col("registration_id").alias("end_id"),
        col(BGC.submitted).alias("source_submitted_date"),
        col("member_id").alias("source_member_id"),
    )
    lineage = carried_over.select("registration_id", "member_id").join(
        chain_ends, "registration_id", "left"
    )
    has_source = col("source_submitted_date").isNotNull()
    is_same_member = coalesce(col("member_id") == col("source_member_id"), lit(False))
    return join_skewed(lineage, submissions, "end_id", "left").select(
        "registration_id",
        when(has_source, col("end_id")).alias("source_registration_id"),
        "source_submitted_date",
        when(has_source, col("hops")).alias("hops"),
        when(has_source, is_same_member).alias("same_member"),
    )


def _resolve_carryover_chains(carried_over: DataFrame, source_id: Column) -> DataFrame:
    edges = carried_over.select(
        col("registration_id").alias("id"), source_id.alias("next_id")
    )
    return resolve_chains(edges).withColumnRenamed("id", "registration_id")


def _build_zero_hop_chains(registrations: DataFrame) -> DataFrame:
    registration_id = col("registration_id")
    return registrations.select(
        registration_id,
        registration_id.alias("end_id"),
        lit(0).cast("bigint").alias("hops"),
    )
