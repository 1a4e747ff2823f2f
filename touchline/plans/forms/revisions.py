"""Detect forms signed under an outdated revision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchline.clock import DEFAULT_CLOCK, Clock
from touchline.entities.forms import (
    FORM_KEY,
    FORM_KINDS,
    active_forms,
    get_latest_forms,
)
from touchline.entities.seasons import running_seasons
from touchline.operators.joins import join_skewed
from touchline.sources.tables import Tables
from touchline.storage.scratch import materialize


def outdated_form_revisions(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> DataFrame:
    """Return current, provided forms in running seasons that use an outdated revision.

    These coaches need to sign again. The latest revision is the highest among the program's
    active forms of the same kind.
    """
    tables = Tables(spark, data_dir)
    join_keys = ["program_id", "form_kind"]
    latest_revisions = (
        active_forms(tables.registrations, "program_id")
        .groupBy(*join_keys)
        .agg(F.max("revision").alias("newest_revision"))
    )
    seasons = running_seasons(tables, clock.now)
    latest_forms = get_latest_forms(
        join_skewed(tables.registrations, seasons, "season_id", "left_semi"),
        "program_id",
        *[column for kind in FORM_KINDS for column in kind.columns],
    )
    provided_forms = active_forms(
        latest_forms, "registration_id", *FORM_KEY, "program_id"
    ).where("done")
    return (
        join_skewed(
            provided_forms, materialize(latest_revisions, "newest-revisions"), join_keys
        )
        .where(col("revision") < col("newest_revision"))
        .select("registration_id", *FORM_KEY, *join_keys, "revision", "newest_revision")
    )
