"""Detect forms that conflict with their program's module settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from touchline import codes
from touchline.entities.forms import BGC, FORM_KEY, REG, FormKind, get_latest_forms
from touchline.entities.seasons import is_real_season
from touchline.functions.text import is_code
from touchline.operators.joins import join_skewed
from touchline.sources.tables import Tables

_MODULE_FLAG_COLUMNS = {REG: "include_registration_module", BGC: "include_bgc_module"}


def form_module_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current forms waived in an enabled module, active in a disabled one, or with no status.

    The first case lets a coach start without a check; the second triggers unnecessary reminders.
    Test seasons are excluded. If the module flag is null, only the missing-status check applies.
    """
    tables = Tables(spark, data_dir)
    state_columns = [
        column for kind in _MODULE_FLAG_COLUMNS for column in (kind.flag, kind.status)
    ]
    latest_forms = get_latest_forms(
        tables.registrations.where(is_real_season()), "program_id", *state_columns
    )
    findings = [
        when(
            condition,
            struct(lit(kind.name).alias("form_kind"), lit(name).alias("finding")),
        )
        for kind in _MODULE_FLAG_COLUMNS
        for name, condition in _build_conflict_conditions(kind).items()
    ]
    return join_skewed(latest_forms, tables.programs, "program_id").select(
        "registration_id",
        inline(array_compact(array(*findings))),
        *FORM_KEY,
        "program_id",
    )


def _build_conflict_conditions(kind: FormKind) -> dict[str, Column]:
    module_flag = col(_MODULE_FLAG_COLUMNS[kind])
    active_flag = col(kind.flag)
    is_waived = ~active_flag.eqNullSafe(1) | is_code(kind.status, codes.NOT_REQUIRED)
    return {
        "should_be_required": (module_flag == 1) & is_waived,
        "should_be_inactive": (module_flag == 0) & ~active_flag.eqNullSafe(0),
        "status_missing": col(kind.status).isNull(),
    }
