"""Registrations, the two forms stored in each row, and form versioning."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, struct, when

from touchline import codes
from touchline.functions.text import is_code
from touchline.operators.ordered import position, scan_groups

# Registrations with the same FORM_KEY are versions of one form; VERSION_ORDER sorts oldest first.
FORM_KEY = ("member_id", "season_id")
VERSION_ORDER = ("last_modified_date", "registration_id")


@dataclass(frozen=True)
class FormKind:
    """Column mapping for one of the two forms in a registration row."""

    name: str
    flag: str
    status: str
    submitted: str
    revision: str

    @property
    def columns(self) -> tuple[str, ...]:
        return self.flag, self.status, self.submitted, self.revision

    def is_active(self) -> Column:
        return col(self.flag) == 1

    def is_done(self) -> Column:
        """Check for a done status. A null status yields null: neither done nor outstanding."""
        return is_code(self.status, *codes.DONE_STATUSES)

    def is_outstanding(self) -> Column:
        return self.is_active() & col(self.submitted).isNull() & ~self.is_done()

    def counted_submission(self) -> Column:
        """Return the submission timestamp, or null if the form is inactive."""
        return when(self.is_active(), col(self.submitted))

    def version_label(self) -> Column:
        """Label a version by whether its active flag is consistent with its row number `rn`."""
        is_latest = col("rn") == 1
        active_label = when(is_latest, "LATEST_ACTIVE").otherwise("OLD_ACTIVE_ANOMALY")
        return (
            when(self.is_active(), active_label)
            .when(is_latest & (col(self.flag) == 0), "LATEST_INACTIVE")
            .otherwise("HISTORICAL")
            .alias(f"{self.name}_status_dup_indicator")
        )


REG = FormKind(
    name="reg",
    flag="active",
    status="registration_status",
    submitted="submitted_date",
    revision="org_standard_program_revision_version",
)
BGC = FormKind(
    name="bgc",
    flag="bgc_active",
    status="bgc_status",
    submitted="bgc_submitted_date",
    revision="org_standard_bgc_program_revision_version",
)
FORM_KINDS = (REG, BGC)


def active_forms(registrations: DataFrame, *columns: str) -> DataFrame:
    """Unpivot registrations to one row per active form, reading both kinds in a single scan.

    Adds `form_kind`, `submitted_at`, `revision`, `done` and `outstanding` to the selected columns.
    """
    form_structs = [
        struct(
            lit(kind.name).alias("form_kind"),
            kind.is_active().alias("form_active"),
            col(kind.submitted).alias("submitted_at"),
            col(kind.revision).alias("revision"),
            kind.is_done().alias("done"),
            kind.is_outstanding().alias("outstanding"),
        )
        for kind in FORM_KINDS
    ]
    active_df = registrations.where(REG.is_active() | BGC.is_active())
    return (
        active_df.select(*columns, inline(array(*form_structs)))
        .where("form_active")
        .drop("form_active")
    )


def trackable_registrations(registrations: DataFrame) -> DataFrame:
    """Return active registration forms whose waiting time can be computed.

    A form must be outstanding or have a submission timestamp at or after its creation. Completed
    forms without a submission date are excluded because their waiting time is unknown.
    """
    is_submitted = REG.is_active() & (col("submitted_date") >= col("created_date"))
    with_created_date = registrations.where(col("created_date").isNotNull())
    return with_created_date.where(is_submitted | REG.is_outstanding())


def filter_keyed_registrations(registrations: DataFrame) -> DataFrame:
    """Return registrations with a complete form key: non-null `member_id` and `season_id`."""
    return registrations.where(
        col("member_id").isNotNull() & col("season_id").isNotNull()
    )


def latest_version(*columns: Column | str) -> Column:
    """Aggregate a group to a struct of VERSION_ORDER and `columns` from its latest row."""
    return F.max(struct(*VERSION_ORDER, *columns))


def get_latest_forms(registrations: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest form version for each member and season.

    Uses an aggregate instead of a window so that partial aggregation reduces the rows before the
    shuffle, regardless of how many versions a form has.
    """
    grouped = filter_keyed_registrations(registrations).groupBy(*FORM_KEY)
    return grouped.agg(latest_version(*columns).alias("latest")).select(
        *FORM_KEY, "latest.*"
    )


def rank_versions(registrations: DataFrame) -> DataFrame:
    """Add row number `rn`, where 1 is a form's latest version. Null timestamps rank as oldest."""
    newest_first = [desc(name) for name in VERSION_ORDER]
    return scan_groups(registrations, FORM_KEY, newest_first, rn=position())
