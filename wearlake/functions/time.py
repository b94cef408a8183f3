"""Time column expressions.

Every day boundary in the library is a UTC day. These expressions work on the
instant a timestamp holds, so they give the same answer whatever the session
time zone is.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
UTC = dt.timezone.utc


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(value: Column, by: int) -> Column:
    """Whole division that rounds down, also below zero (times before 1970)."""
    return F.call_function("div", value - F.pmod(value, F.lit(by)), F.lit(by))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int"))


def zone_names(spark: SparkSession) -> list[str]:
    """Names such as Europe/Berlin from the time zone database that Spark converts with."""
    names = spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()
    # SystemV names are not in the public database; some Java versions add them.
    return sorted(n for n in names if "/" in n and not n.startswith("SystemV/"))


def local_date(ts: Column | str, zone: Column) -> Column:
    """Calendar day of a timestamp in a named zone, daylight saving included."""
    return utc_date(F.from_utc_timestamp(_col(ts), zone))


def utc_midnight(day: Column | str) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY))


def week_start(day: Column | str) -> Column:
    """Monday on or before a date."""
    return F.trunc(_col(day), "week")


def nanos_to_timestamp(nanos: Column | str) -> Column:
    """Epoch nanoseconds as decimal text to a timestamp, rounded to the nearest
    microsecond with halves up. Unparseable text gives NULL."""
    n = _col(nanos).try_cast("long")
    return F.timestamp_micros(_floor_div(n + F.lit(500), 1000))


def timestamp_to_nanos(ts: Column | str) -> Column:
    """Epoch nanoseconds of a timestamp, as a long."""
    return F.unix_micros(_col(ts)) * F.lit(1000)


def range_id(start_ns: Column, end_ns: Column) -> Column:
    """Dataset range id: start and end epoch nanoseconds joined by a hyphen."""
    return F.concat(start_ns.cast("string"), F.lit("-"), end_ns.cast("string"))


def range_bounds(dataset_id: Column | str) -> tuple[Column, Column]:
    """Start and end (excluded) of a dataset range id, in epoch nanoseconds; NULL if it is malformed."""
    def part(i: int) -> Column:
        return F.regexp_extract(_col(dataset_id), r"^(-?\d+)-(-?\d+)$", i).try_cast("long")
    return part(1), part(2)


def day_number(nanos: Column) -> Column:
    """Days from 1970 to the UTC day that holds a moment in epoch nanoseconds."""
    return _floor_div(nanos, MICROS_PER_DAY * 1000)


def as_utc(value: dt.datetime | dt.date | str) -> dt.datetime:
    """A Python datetime in UTC. Naive values and ISO strings are read as UTC;
    a bare date means its midnight."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


class Window(NamedTuple):
    """Half-open UTC time range [start, end)."""

    start: dt.datetime
    end: dt.datetime

    @classmethod
    def of(cls, start, end) -> "Window":
        return cls(as_utc(start), as_utc(end))

    @classmethod
    def trailing(cls, as_of, days: int) -> "Window":
        """The trailing `days` days ending at `as_of`, [as_of - days, as_of)."""
        end = as_utc(as_of)
        return cls(end - dt.timedelta(days=days), end)

    @property
    def empty(self) -> bool:
        return self.end <= self.start

    def contains(self, ts: Column | str) -> Column:
        """start <= ts < end; a window with end <= start holds nothing."""
        c = _col(ts)
        return (c >= F.lit(self.start)) & (c < F.lit(self.end))

    def days(self) -> list[dt.date]:
        """UTC days the window touches, in order (none when empty)."""
        if self.empty:
            return []
        first = self.start.date()
        last = (self.end - dt.timedelta(microseconds=1)).date()
        return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]

    def weeks(self) -> list[dt.date]:
        """Monday week starts the window touches."""
        return sorted({d - dt.timedelta(days=d.weekday()) for d in self.days()})

    def whole_days(self) -> "Window":
        """The window widened to whole UTC days."""
        d = self.days()
        if not d:
            return self
        return Window.of(d[0], d[-1] + dt.timedelta(days=1))


def iso_day_start(text: Column | str) -> Column:
    """An ISO day ("2026-03-01") as the timestamp of its UTC midnight."""
    return utc_midnight(F.to_date(_col(text), "yyyy-MM-dd"))
