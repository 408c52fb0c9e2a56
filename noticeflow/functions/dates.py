"""Report dates from one clock.

Every report of a run takes its bounds from one `as_of` instant: the alert
window (as_of and as_of + N days, whole seconds, ISO text compared against
deadline text), and the comparison days and default ingest range (today and
yesterday on the calendar of a chosen time zone). These are constants of the
plan, computed once on the Spark driver and folded into the query as literals.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO = "%Y-%m-%dT%H:%M:%S"


@dataclass(frozen=True)
class DateBounds:
    alert_from: str
    alert_to: str
    today: str
    yesterday: str
    period_start: str
    period_end: str


def date_bounds(as_of: datetime, days: int = 7, day_zone: str = "UTC") -> DateBounds:
    """Bounds for one run. A naive as_of is taken as UTC; the alert window is
    written in UTC, the calendar days in `day_zone`."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    utc = as_of.astimezone(timezone.utc).replace(microsecond=0)
    local_day = as_of.astimezone(ZoneInfo(day_zone)).date()
    before = local_day - timedelta(days=1)
    return DateBounds(
        alert_from=utc.strftime(ISO),
        alert_to=(utc + timedelta(days=days)).strftime(ISO),
        today=local_day.isoformat(),
        yesterday=before.isoformat(),
        period_start=before.strftime("%Y%m%d"),
        period_end=local_day.strftime("%Y%m%d"),
    )


def utc_date(moment: str) -> Column:
    """Date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int"))
