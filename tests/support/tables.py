"""Helpers for building source tables from row dictionaries. Omitted columns are null."""

from __future__ import annotations

import uuid
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.sources.schemas import SCHEMAS

FAR_FUTURE = datetime(2099, 12, 31)


def write_tables(folder, **tables):
    for name in SCHEMAS:
        append_rows(folder, name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def append_rows(folder, name, rows):
    """Add a file to a table atomically, as a running stream requires, and return its path."""
    unknown_columns = {column for row in rows for column in row} - set(
        SCHEMAS[name].names
    )
    assert not unknown_columns, f"unknown columns of {name}: {unknown_columns}"
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))
    pq.write_table(arrow_table, table_dir / "_unfinished")
    return (table_dir / "_unfinished").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def rewrite_table(folder, name, transform):
    """Rewrite each of a table's files by applying `transform` to it as an Arrow table."""
    for part_file in Path(folder, f"{name}.parquet").iterdir():
        pq.write_table(transform(pq.read_table(part_file)), part_file)


def numbered(key, rows, **defaults):
    """Assign sequential ids from 1 and apply `defaults`. A row's own values take precedence."""
    return [
        {key: row_id, **defaults, **row} for row_id, row in enumerate(rows, start=1)
    ]


def forms(*rows):
    """Build active registrations for the coach in `make_single_org_tables`."""
    defaults = {
        "member_id": 1,
        "season_id": 1,
        "program_id": 1,
        "active": 1,
        "bgc_active": 1,
    }
    return numbered("registration_id", rows, **defaults)


def make_email_log(sent_at, email_type="REG_REMINDER", to="coach@example.org"):
    return {"email_type": email_type, "to_email": to, "date_created": sent_at}


def make_contact(person_id, value, contact_type="PEML", active=1):
    return {
        "person_id": person_id,
        "contact_type_id": contact_type,
        "contact_value": value,
        "active_flag": active,
    }


def make_single_org_tables(**overrides):
    """Build an organization with one program, active season, division and head coach, all id 1.

    The names and the email address are synthetic.
    """
    subscription = {"los_id": 1, "los_name": "Standard", "is_active": 1}
    program = {"program_name": "Soccer", "org_id": 1, "org_name": "Club"}
    role = {"person_id": 1, "member_id": 1, "role_id": "HC", "mapped_object_id": 1}
    return {
        "programs": [{"program_id": 1, **program, "subscriptions": [subscription]}],
        "seasons": [{"season_id": 1, "program_id": 1, "default_end_date": FAR_FUTURE}],
        "divisions": [{"division_id": 1, "season_id": 1}],
        "persons": [{"person_id": 1, "first_name": "Robin", "last_name": "Example"}],
        "contact_methods": [make_contact(1, "coach@example.org")],
        "org_members": [{"member_id": 1, "person_id": 1, "org_id": 1}],
        "person_object_roles": numbered(
            "person_object_role_id", [role], deleted_flag=0
        ),
        **overrides,
    }
