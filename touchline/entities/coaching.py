"""Coaches and their associations: coach roles in a division of an existing season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from touchline import codes
from touchline.functions.text import is_code
from touchline.operators.joins import count_copies, join_skewed
from touchline.sources.tables import Tables


def memberships(tables: Tables) -> DataFrame:
    """Return members with a non-null `org_id`."""
    return tables.org_members.where(col("org_id").isNotNull())


def undeleted_roles(tables: Tables) -> DataFrame:
    """Return roles that are not soft-deleted. Rows with a null `deleted_flag` are excluded."""
    return tables.person_object_roles.where(col("deleted_flag") == 0)


def is_coach_role() -> Column:
    return is_code("role_id", *codes.COACH_ROLES)


def coach_roles(tables: Tables) -> DataFrame:
    """Return non-deleted head and assistant coach roles.

    `mapped_object_id` is a polymorphic foreign key. For coach roles it is the `division_id`.
    """
    roles = undeleted_roles(tables).where(is_coach_role())
    return roles.withColumnRenamed("mapped_object_id", "division_id")


def division_seasons(tables: Tables) -> DataFrame:
    """Return `division_id` and `season_id` for divisions whose season exists."""
    return join_skewed(tables.divisions, tables.seasons, "season_id", "left_semi")


def count_member_roles(tables: Tables) -> DataFrame:
    """Count coach `roles` per `member_id` and `division_id`."""
    return count_copies(
        coach_roles(tables).select("member_id", "division_id").dropna(), "roles"
    )


def member_associations(tables: Tables) -> DataFrame:
    """Return `count_member_roles` for divisions of an existing season, with the `season_id`."""
    return join_skewed(
        count_member_roles(tables), division_seasons(tables), "division_id"
    )
