from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.support.tables import append_rows, make_email_log
from touchline.plans.mail.reminders import reminder_due_list
from touchline.sources.tables import SchemaMismatch, Tables

DAY = date(2026, 1, 12)


@pytest.mark.parametrize("only_spark_reads_it", [False, True])
def test_schema_mismatch_reports_each_invalid_file(
    spark, tmp_path, only_spark_reads_it
):
    data_dir = tmp_path / "delivery"
    part_files = sorted(
        append_rows(data_dir, "email_logs", [make_email_log(None)]) for _ in range(6)
    )
    pq.write_table(pq.read_table(part_files[2]).drop_columns("to_email"), part_files[2])
    pq.write_table(
        pq.read_table(part_files[5]).set_column(0, "email_type", [[7]]), part_files[5]
    )
    if only_spark_reads_it:
        mount_key = "fs.viewfs.mounttable.deliveries.link./today"
        spark._jsc.hadoopConfiguration().set(mount_key, data_dir.as_uri())
        data_dir = "viewfs://deliveries/today"
    with pytest.raises(SchemaMismatch) as exc_info:
        Tables(spark, data_dir).verify(["email_logs"])
    type_error, missing_error = str(exc_info.value).split("; ")
    assert (
        type_error.startswith("email_logs.email_type is bigint")
        and part_files[5].name in type_error
    )
    assert (
        missing_error.startswith("email_logs.to_email is missing")
        and part_files[2].name in missing_error
    )
