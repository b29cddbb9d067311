"""Dates, periods and time buckets.

Periods are whole days and half-open: ``[start 00:00, end + 1 day 00:00)``,
so the last day counts in full, fractions of its last second included.
Bounds are zone-less timestamps, compared with zone-less columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str


def to_date(value: DateLike, name: str = "date") -> dt.date:
    """A date argument as ``datetime.date``; raises ``ValueError`` when unreadable."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        try:
            return dt.date.fromisoformat(value.strip())
        except ValueError as exc:
            raise ValueError(f"{name}: cannot read {value!r} as a date") from exc
    raise ValueError(f"{name}: expected a date, got {type(value).__name__}")


def check_period(start: DateLike, end: DateLike, allow_reversed: bool = False) -> tuple[dt.date, dt.date]:
    """Read a period's bounds; a start after the end raises unless allowed."""
    s, e = to_date(start, "start"), to_date(end, "end")
    if s > e and not allow_reversed:
        raise ValueError(f"start {s} is after end {e}")
    return s, e


def midnight(day: dt.date) -> Column:
    """Zone-less timestamp literal for 00:00 of ``day``.

    Built from a date, so it does not depend on the session or Python time
    zone (a Python ``datetime`` literal would become a zoned timestamp).
    """
    return F.lit(dt.date(day.year, day.month, day.day)).cast("timestamp_ntz")


def in_period(ts: Column | str, start: DateLike, end: DateLike) -> Column:
    """``ts`` within whole days ``start`` to ``end``; a reversed period matches nothing."""
    s, e = to_date(start, "start"), to_date(end, "end")
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= midnight(s)) & (ts < midnight(e + dt.timedelta(days=1)))


def since(ts: Column | str, day: dt.date) -> Column:
    """``ts`` at or after 00:00 of ``day``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts >= midnight(day)


def day_of(ts: Column | str) -> Column:
    """Calendar day of a zone-less timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts.cast("date")


def month_of(ts: Column | str) -> Column:
    """First day of the calendar month of a zone-less timestamp."""
    return F.trunc(day_of(ts), "month")


def week_index(ts: Column | str, start: DateLike) -> Column:
    """7-day bucket of ``ts`` counted from ``start`` (0 is the first week).

    Weeks run from the period's start, not from Monday.
    """
    s = to_date(start, "start")
    return F.floor(F.datediff(day_of(ts), F.lit(s)) / 7).cast("int")


def week_start(week: Column | str, start: DateLike) -> Column:
    """First day of 7-day bucket ``week``."""
    s = to_date(start, "start")
    week = F.col(week) if isinstance(week, str) else week
    return F.date_add(F.lit(s), week * 7)


_MICROS_PER_DAY = 86_400_000_000


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, as BIGINT.

    Computed from the calendar fields, so no time zone (and no daylight
    saving gap) is involved.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.date_part(F.lit("SECOND"), ts) * 1_000_000
    return (
        F.unix_date(ts.cast("date")).cast("long") * _MICROS_PER_DAY
        + F.hour(ts).cast("long") * 3_600_000_000
        + F.minute(ts).cast("long") * 60_000_000
        + seconds.cast("long")
    )


def from_epoch_micros(micros: Column) -> Column:
    """The zone-less timestamp ``micros`` microseconds after 1970-01-01 00:00."""
    day = F.date_from_unix_date(F.floor(micros / _MICROS_PER_DAY).cast("int"))
    within = micros - F.floor(micros / _MICROS_PER_DAY).cast("long") * _MICROS_PER_DAY
    seconds = (within % 60_000_000).cast("decimal(16,6)") / 1_000_000
    return F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        (within / 3_600_000_000).cast("int"),
        ((within % 3_600_000_000) / 60_000_000).cast("int"),
        seconds.cast("decimal(8,6)"),
    )


def hours_between(earlier: Column, later: Column) -> Column:
    """``later - earlier`` in hours, as a double; negative when reversed."""
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(3_600_000_000.0)


def repair_date(text: Column | str) -> Column:
    """Parse ``Y-M-D`` text, moving an impossible day to its month's last day.

    Months and days may be written without padding. A valid year and month
    with day 0 or a day past the month's end give that month's last day (leap
    years respected); an invalid month or unreadable text gives NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    pattern = r"^\s*(\d{1,4})-(\d{1,2})-(\d{1,2})\s*$"
    year = F.regexp_extract(text, pattern, 1)
    month = F.regexp_extract(text, pattern, 2)
    day = F.regexp_extract(text, pattern, 3)
    ok = year != ""

    def parse(y: Column, m: Column, d: Column) -> Column:
        text = F.concat_ws("-", F.lpad(y, 4, "0"), F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
        return F.try_to_date(text, "yyyy-MM-dd")

    exact = parse(year, month, day)
    first = parse(year, month, F.lit("1"))
    return F.when(ok, F.coalesce(exact, F.last_day(first)))
