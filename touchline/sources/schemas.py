"""Declared schemas of the source tables. Timestamps are in UTC; flags are 1, 0 or null."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
INT = IntegerType()
FLAG = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS: dict[str, StructType] = {
    "programs": build_schema(
        program_id=ID,
        program_name=TEXT,
        url_friendly_name=TEXT,
        org_id=ID,
        org_name=TEXT,
        org_status=TEXT,
        league_id=ID,
        league_name=TEXT,
        default_onboarding_status=INT,
        include_registration_module=FLAG,
        automated_registration_reminders=FLAG,
        include_bgc_module=FLAG,
        automated_bgc_reminders=FLAG,
        include_training_module=FLAG,
        automated_training_reminders=FLAG,
        subscriptions=ArrayType(build_schema(los_id=ID, los_name=TEXT, is_active=FLAG)),
    ),
    "seasons": build_schema(
        season_id=ID,
        program_id=ID,
        season_short_name=TEXT,
        activation_date=TIME,
        default_start_date=TIME,
        default_end_date=TIME,
    ),
    "divisions": build_schema(division_id=ID, season_id=ID),
    "persons": build_schema(person_id=ID, first_name=TEXT, last_name=TEXT),
    "accounts": build_schema(
        person_id=ID,
        login_user_name=TEXT,
        login_verified_flag=FLAG,
        last_login_date=TIME,
    ),
    "contact_methods": build_schema(
        person_id=ID, contact_type_id=TEXT, contact_value=TEXT, active_flag=FLAG
    ),
    "org_members": build_schema(member_id=ID, person_id=ID, org_id=ID),
    "person_object_roles": build_schema(
        person_object_role_id=ID,
        person_id=ID,
        member_id=ID,
        role_id=TEXT,
        mapped_object_id=ID,
        deleted_flag=FLAG,
        date_created=TIME,
    ),
    "registrations": build_schema(
        registration_id=ID,
        member_id=ID,
        season_id=ID,
        program_id=ID,
        registration_status=TEXT,
        active=FLAG,
        submitted_date=TIME,
        bgc_status=TEXT,
        bgc_active=FLAG,
        bgc_submitted_date=TIME,
        created_date=TIME,
        last_modified_date=TIME,
        coach_youth_org_before=FLAG,
        acknowledgement_accepted=FLAG,
        signed_first_name=TEXT,
        signed_last_name=TEXT,
        hard_copy_provided=FLAG,
        bgc_ack_accepted=FLAG,
        bgc_ack_first_name=TEXT,
        bgc_ack_last_name=TEXT,
        migration_status=TEXT,
        originally_submitted_registration_id=ID,
        originally_submitted_bgc_form_id=ID,
        org_standard_program_revision_version=INT,
        org_standard_bgc_program_revision_version=INT,
    ),
    "season_assignments": build_schema(season_assign_id=ID, season_id=ID, member_id=ID),
    "coach_classes": build_schema(
        season_assign_id=ID,
        course_id=ID,
        overall_status_id=TEXT,
        overall_date_completed=TIME,
    ),
    "email_logs": build_schema(email_type=TEXT, to_email=TEXT, date_created=TIME),
}
