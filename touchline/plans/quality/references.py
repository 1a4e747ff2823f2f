"""Referential integrity checks for null, orphaned and inconsistent foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from touchline.entities.coaching import is_coach_role
from touchline.operators.frames import create_values_df, union_all
from touchline.operators.tallies import sum_where
from touchline.sources.schemas import SCHEMAS
from touchline.sources.tables import Tables

# Foreign keys used in report joins, as {child table: {foreign key column: parent table}}.
FOREIGN_KEYS = {
    "registrations": {
        "member_id": "org_members",
        "season_id": "seasons",
        "program_id": "programs",
    },
    "seasons": {"program_id": "programs"},
    "divisions": {"season_id": "seasons"},
    "org_members": {"person_id": "persons"},
    "season_assignments": {"season_id": "seasons"},
    "coach_classes": {"season_assign_id": "season_assignments"},
    "person_object_roles": {"mapped_object_id": "divisions"},
}


def broken_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each report join drops because of null or orphaned foreign keys.

    Child and parent IDs are unioned before grouping, so all foreign keys share one shuffle and
    hot keys are partially aggregated before it.
    """
    tables = Tables(spark, data_dir)
    # Only coach roles refer to divisions.
    tables = tables.replace(
        person_object_roles=tables.person_object_roles.where(is_coach_role())
    )
    id_dfs = [_select_child_ids(tables, child) for child in FOREIGN_KEYS]
    id_dfs += [
        _select_parent_ids(tables, parent, f"{child}.{column}")
        for child, foreign_keys in FOREIGN_KEYS.items()
        for column, parent in foreign_keys.items()
    ]
    link_names = [
        f"{child}.{column}"
        for child, foreign_keys in FOREIGN_KEYS.items()
        for column in foreign_keys
    ]
    id_counts = (
        union_all([*id_dfs, create_values_df(spark, "link_name", link_names)])
        .groupBy("link_name", "id")
        .agg(count("in_child").alias("rows"), count("in_parent").alias("parents"))
    )
    is_orphan = col("id").isNotNull() & (col("parents") == 0)
    return id_counts.groupBy("link_name").agg(
        F.sum("rows").alias("child_rows"),
        sum_where(isnull("id"), "rows").alias("null_rows"),
        sum_where(is_orphan, "rows").alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_ids"),
    )


def season_program_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seasons whose forms reference a different program, which fans out report rows."""
    tables = Tables(spark, data_dir)
    grouped = tables.registrations.groupBy(
        "season_id", col("program_id").alias("named_program")
    )
    is_mismatched = ~col("named_program").eqNullSafe(col("program_id"))
    return (
        grouped.agg(count("*").alias("rows"))
        .join(tables.seasons, "season_id")
        .groupBy("season_id", "program_id")
        .agg(
            F.sum("rows").alias("forms"),
            sum_where(is_mismatched, "rows").alias("mismatched_forms"),
            count("*").alias("programs_named"),
        )
        .where(col("mismatched_forms") > 0)
    )


def _select_child_ids(tables: Tables, child: str) -> DataFrame:
    references = [
        struct(lit(f"{child}.{column}").alias("link_name"), col(column).alias("id"))
        for column in FOREIGN_KEYS[child]
    ]
    return tables[child].select(inline(array(*references)), lit(True).alias("in_child"))


def _select_parent_ids(tables: Tables, parent: str, link_name: str) -> DataFrame:
    key = SCHEMAS[parent].names[0]
    return tables[parent].select(
        lit(link_name).alias("link_name"),
        col(key).alias("id"),
        lit(True).alias("in_parent"),
    )
