"""Time parameters shared by all reports: the current time and the report date."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

REPORT_ZONE = "America/New_York"


def parse_date(value: date | str) -> date:
    """Parse a YYYY-MM-DD date. Invalid input raises ValueError instead of defaulting to today."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if not isinstance(value, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", value):
        raise ValueError(f"invalid date {value!r}: expected YYYY-MM-DD")
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise ValueError(f"invalid date {value!r}: {error}") from None


def as_utc(timestamp: datetime) -> datetime:
    """Convert to a naive UTC datetime, matching how the source tables store timestamps."""
    if timestamp.tzinfo is None:
        return timestamp
    return timestamp.astimezone(timezone.utc).replace(tzinfo=None)


def start_of_day(day: date, zone: str = REPORT_ZONE) -> datetime:
    """Return the UTC time at which a local calendar day begins."""
    return as_utc(datetime.combine(day, time(), ZoneInfo(zone)))


@dataclass(frozen=True)
class ReportWindow:
    """A UTC time range with inclusive bounds."""

    start: datetime
    end: datetime

    @classmethod
    def before(
        cls, report_date: date, days: int = 7, zone: str = REPORT_ZONE
    ) -> ReportWindow:
        """Return the window of `days` local days before a date, plus the preceding second.

        The window is computed in local time, so it is an hour longer or shorter when it spans a
        DST transition.
        """
        end = datetime.combine(report_date, time(), ZoneInfo(zone))
        return cls(as_utc(end - timedelta(days=days, seconds=1)), as_utc(end))

    @property
    def label(self) -> str:
        return f"Report for (UTC): {self.start:%m/%d/%Y %H:%M:%S} to {self.end:%m/%d/%Y %H:%M:%S}"


@dataclass(frozen=True)
class Clock:
    """The execution time and report date of a run.

    `now` (UTC) determines which seasons are still running; `report_date` determines which activity
    is counted. Queries never read the system clock, so runs are reproducible.
    """

    now: datetime
    report_date: date

    @classmethod
    def at(
        cls, now: datetime | None = None, report_date: date | str | None = None
    ) -> Clock:
        """Create a clock, defaulting to the current time and the UTC day before `now`."""
        now = as_utc(now or datetime.now(timezone.utc))
        if report_date is None:
            return cls(now, now.date() - timedelta(days=1))
        return cls(now, parse_date(report_date))

    @property
    def window(self) -> ReportWindow:
        return ReportWindow.before(self.report_date)


# Queries called without a clock use this fixed default, so that their results are deterministic
# for the same input. Scheduled runs pass Clock.at().
DEFAULT_CLOCK = Clock.at(datetime(2026, 1, 12, 6))
