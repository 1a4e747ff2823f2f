"""Validate every Parquet file's footer against its table's declared schema.

Spark infers the schema from one footer per table, or merges them all, and reads a file's missing
columns as nulls. To validate each file, footers are read with Arrow on the executors instead.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.functions import greatest, length, lit, substr
from pyspark.sql.pandas.types import from_arrow_type

from touchline.operators.frames import union_all
from touchline.sources.schemas import SCHEMAS

MAX_PROBLEMS = 100
_MAX_FOOTER_BYTES = 8 << 20
_FILES_SCHEMA = "table string, path string, tail binary"


def find_schema_problems(
    spark: SparkSession, files: Mapping[str, Sequence[str]]
) -> list[str]:
    """Return one message per missing or mistyped column in each file, up to MAX_PROBLEMS in total.

    Each table's first file is read on the driver to test whether Arrow can access its filesystem.
    If it cannot, Spark reads the files and passes their trailing bytes to Arrow.
    """
    check_file = _make_schema_checker()
    problems = []
    pending_dfs = []
    for table, paths in files.items():
        try:
            problems += [
                problem
                for path in paths[:1]
                for problem in check_file(table, path, None)
            ]
        except (OSError, pa.ArrowException):
            binary_df = spark.read.format("binaryFile").load(list(map(unquote, paths)))
            tail = substr(
                "content", greatest(length("content") - _MAX_FOOTER_BYTES, lit(1))
            )
            pending_dfs.append(
                binary_df.select(lit(table).alias("table"), "path", tail.alias("tail"))
            )
        else:
            if remaining_files := [(table, path, None) for path in paths[1:]]:
                pending_dfs.append(
                    spark.createDataFrame(remaining_files, _FILES_SCHEMA)
                )

    def check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            messages = [
                problem for file in batch.to_pylist() for problem in check_file(**file)
            ]
            yield pa.record_batch({"problem": pa.array(messages, pa.string())})

    if pending_dfs:
        problems_df = union_all(pending_dfs).mapInArrow(check_batches, "problem string")
        problems += [
            row.problem for row in problems_df.orderBy("problem").take(MAX_PROBLEMS)
        ]
    return problems[:MAX_PROBLEMS]


def _make_schema_checker() -> Callable[[str, str, bytes | None], list[str]]:
    """Build a per-file schema checker as a closure, so executors do not need this package."""
    expected_types = {
        table: {field.name: field.dataType.simpleString() for field in schema}
        for table, schema in SCHEMAS.items()
    }

    def check_file(table: str, path: str, tail: bytes | None) -> list[str]:
        if tail is None:
            filesystem, fs_path = pyarrow.fs.FileSystem.from_uri(
                re.sub("^s3a:", "s3:", path)
            )
            schema = pq.read_metadata(fs_path, filesystem=filesystem).schema
        else:
            schema = pq.read_metadata(pa.BufferReader(tail)).schema
        actual_types = {
            field.name: from_arrow_type(
                field.type, prefer_timestamp_ntz=True
            ).simpleString()
            for field in schema.to_arrow_schema()
            if field.name in expected_types[table]
        }
        actual_types |= {
            column.path: "timestamp"
            for column in schema
            if column.physical_type == "INT96"
        }
        mismatches = {
            name: (
                f"{actual_types[name]}, not {expected_type},"
                if name in actual_types
                else "missing"
            )
            for name, expected_type in expected_types[table].items()
            if actual_types.get(name) != expected_type
        }
        return [
            f"{table}.{name} is {mismatch} in {path}"
            for name, mismatch in mismatches.items()
        ]

    return check_file
