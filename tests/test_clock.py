from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from touchline.clock import Clock, ReportWindow, parse_date


@pytest.mark.parametrize(
    ("report_date", "start", "end"),
    [
        ("2026-01-11", "2026-01-04 04:59:59", "2026-01-11 05:00:00"),
        ("2026-07-01", "2026-06-24 03:59:59", "2026-07-01 04:00:00"),
        ("2026-03-11", "2026-03-04 04:59:59", "2026-03-11 04:00:00"),
        ("2026-11-04", "2026-10-28 03:59:59", "2026-11-04 05:00:00"),
    ],
    ids=["winter", "summer", "clocks go forward", "clocks go back"],
)
def test_window_spans_seven_local_days_plus_one_second(report_date, start, end):
    window = ReportWindow.before(parse_date(report_date))
    assert (str(window.start), str(window.end)) == (start, end)


def test_window_label_shows_bounds_in_utc():
    label = ReportWindow.before(date(2026, 1, 11)).label
    assert label == "Report for (UTC): 01/04/2026 04:59:59 to 01/11/2026 05:00:00"


@pytest.mark.parametrize(
    "text",
    [
        "2026-02-30",
        "01/11/2026",
        "20260111",
        "2026-1-1",
        "",
        "2026-01-11'; --",
        20260111,
    ],
)
def test_rejects_invalid_date(text):
    with pytest.raises(ValueError, match="invalid date"):
        Clock.at(report_date=text)


def test_report_date_defaults_to_yesterday_in_utc():
    evening = datetime(2026, 2, 28, 22, tzinfo=timezone(timedelta(hours=-5)))
    assert Clock.at(evening) == Clock(datetime(2026, 3, 1, 3), date(2026, 2, 28))


def test_clock_defaults_to_current_time():
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    assert abs(Clock.at().now - now) < timedelta(minutes=1)
