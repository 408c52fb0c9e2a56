"""Deadline windows compare text, both ends inclusive, never parsed."""

from noticeflow.operators.alerts import alert_bounds, deadline_window
from datetime import datetime


def test_alert_bounds():
    assert alert_bounds(datetime(2026, 4, 6, 12, 0, 0, 500), 7) == ("2026-04-06T12:00:00", "2026-04-13T12:00:00")


def test_window_cases(spark):
    values = {
        "2026-04-06T12:00:00": True, "2026-04-13T12:00:00": True, "2026-04-13": True,
        "2026-04-10garbage": True, "2026-04-13T12:00:00Z": False, "2026-04-13T12:00:00.000": False,
        "2026-04-06": False, "2026-04-06 18:00:00": False, None: False,
    }
    df = spark.createDataFrame([(v,) for v in values], "data_encerramento_proposta string")
    got = {r[0] for r in deadline_window(df, "2026-04-06T12:00:00", "2026-04-13T12:00:00").collect()}
    assert got == {v for v, inside in values.items() if inside}


def test_date_bounds_use_one_clock_and_a_day_zone():
    from noticeflow.functions.dates import date_bounds
    from datetime import timezone
    b = date_bounds(datetime(2026, 4, 6, 1, 0, tzinfo=timezone.utc), 7, "America/Sao_Paulo")
    assert (b.today, b.yesterday) == ("2026-04-05", "2026-04-04")
    assert (b.alert_from, b.alert_to) == ("2026-04-06T01:00:00", "2026-04-13T01:00:00")
    assert (b.period_start, b.period_end) == ("20260404", "20260405")
    u = date_bounds(datetime(2026, 4, 24, 12, 0), 7)
    assert (u.today, u.period_start, u.period_end) == ("2026-04-24", "20260423", "20260424")
