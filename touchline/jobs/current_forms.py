"""Incrementally maintain a table of each member's current form per season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from touchline.entities.forms import FORM_KEY, VERSION_ORDER, get_latest_forms
from touchline.sources.schemas import SCHEMAS
from touchline.sources.tables import Tables
from touchline.storage.keyed_table import KeyedTable

_STATE_COLUMNS = (
    "program_id",
    "registration_status",
    "active",
    "bgc_status",
    "bgc_active",
)
_COLUMNS = (*FORM_KEY, "registration_id", *_STATE_COLUMNS, "last_modified_date")


def merge_current_forms(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Upsert a batch of registrations into `current_forms` and return the updated table."""
    source_tables = Tables(spark, data_dir)
    source_tables.verify(["registrations"])
    target_table = CurrentFormsTable(spark, f"{output_dir}/current_forms")
    target_table.merge(source_tables.registrations)
    return target_table.read()


class CurrentFormsTable:
    """Keyed table holding the latest version of each form.

    A row is only replaced by a newer version, so late-arriving and replayed batches are safe.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = StructType([SCHEMAS["registrations"][name] for name in _COLUMNS])
        self._table = KeyedTable(spark, folder, schema, FORM_KEY)

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch of registrations, writing only new or updated forms."""
        join_keys = list(FORM_KEY)
        version = struct(*VERSION_ORDER)
        # Semi-join on the batch keys first so a small batch does not shuffle the whole table.
        existing_df = self.read().join(
            batch_df.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        upserts_df = (
            get_latest_forms(batch_df, *_STATE_COLUMNS)
            .join(
                existing_df.select(*join_keys, version.alias("stored")),
                join_keys,
                "left",
            )
            .where(col("stored").isNull() | (version > col("stored")))
        )
        self._table.commit(self._table.last_commit() + 1, upserts_df)
