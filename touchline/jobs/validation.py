"""Quarantine registrations that the reports would silently drop or miscount."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnotnull,
    isnull,
    size,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from touchline.entities.forms import FORM_KINDS
from touchline.sources.schemas import SCHEMAS, TEXT
from touchline.sources.tables import Tables
from touchline.storage.scratch import make_unique_path


def registration_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split registrations into accepted and quarantined, and return one row per rule violation.

    Both outputs are partitions of a single write, so the source is scanned once and each
    registration lands in exactly one. Read them with `read_accepted_registrations` and
    `read_quarantined_registrations`.
    """
    output_dir = output_dir or make_unique_path(spark, "validation")
    violations = [
        when(condition, rule) for rule, condition in _validation_rules().items()
    ]
    verdict = when(size("broken_rules") == 0, "accepted").otherwise("quarantined")
    validated_df = (
        Tables(spark, data_dir)
        .registrations.withColumn("broken_rules", array_compact(array(*violations)))
        .withColumn("verdict", verdict)
    )
    writer = validated_df.write.partitionBy("verdict").option(
        "partitionOverwriteMode", "static"
    )
    writer.mode("overwrite").parquet(_table(output_dir))
    return read_quarantined_registrations(spark, output_dir).select(
        "registration_id", explode("broken_rules").alias("broken_rule")
    )


def read_accepted_registrations(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the unmodified registrations that passed every validation rule."""
    return _read_by_verdict(spark, output_dir, "accepted").drop("broken_rules")


def read_quarantined_registrations(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read one row per rejected registration, with its original values and its `broken_rules`."""
    return _read_by_verdict(spark, output_dir, "quarantined")


def _validation_rules() -> dict[str, Column]:
    """Map each rule name to a condition that is true when a registration violates it."""
    rules = {
        "missing_key": [
            isnull(key) for key in ("member_id", "season_id", "program_id")
        ],
        "missing_time": [
            isnull(column) for column in ("created_date", "last_modified_date")
        ],
        "bad_flag": [
            isnull(kind.flag) | ~col(kind.flag).isin(0, 1) for kind in FORM_KINDS
        ],
        "missing_status": [
            kind.is_active() & isnull(kind.status) for kind in FORM_KINDS
        ],
        "submitted_but_open": [
            isnotnull(kind.submitted) & ~kind.is_done() for kind in FORM_KINDS
        ],
    }
    return {rule: reduce(or_, conditions) for rule, conditions in rules.items()}


def _read_by_verdict(spark: SparkSession, output_dir: str, verdict: str) -> DataFrame:
    schema = StructType(list(SCHEMAS["registrations"]))
    schema = schema.add("broken_rules", ArrayType(TEXT)).add("verdict", TEXT)
    validated_df = spark.read.schema(schema).parquet(_table(output_dir))
    return validated_df.where(col("verdict") == verdict).drop("verdict")


def _table(output_dir: str) -> str:
    return f"{output_dir}/registrations_checked"
