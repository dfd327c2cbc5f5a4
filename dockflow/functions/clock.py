"""UTC clocks: epoch seconds, folder parts, hour and day buckets.

Buckets are computed from epoch seconds, so they are UTC whatever the session
zone. Formatting folder text uses the session zone, which jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 86400


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds to a timestamp; 0 gives 1970-01-01 00:00 UTC."""
    return F.timestamp_seconds(_c(c))


def _floor_to(ts: Column, seconds: int) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def floor_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to its UTC hour."""
    return _floor_to(_c(ts), HOUR)


def floor_day(ts: Column | str) -> Column:
    """Truncate a timestamp to UTC midnight, as a timestamp."""
    return _floor_to(_c(ts), DAY)


def day_of(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, as a date."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / DAY).cast("int"))


def hour_of_day(ts: Column | str) -> Column:
    """The UTC hour of the day, 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(_c(ts)) / HOUR), F.lit(24)).cast("int")


def folder_day(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The date named by ``year=/month=/day=`` folder text."""
    return F.make_date(F.col(year).cast("int"), F.col(month).cast("int"), F.col(day).cast("int"))


def folder_midnight(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """Midnight UTC of the folder day, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(folder_day(year, month, day)).cast("long") * DAY)


def folder_hour(
    year: str = "year", month: str = "month", day: str = "day", hour: str = "hour"
) -> Column:
    """Start of the folder hour, as a UTC timestamp."""
    return F.timestamp_seconds(
        F.unix_date(folder_day(year, month, day)).cast("long") * DAY
        + F.col(hour).cast("long") * HOUR
    )


def parts_of(ts: Column | str) -> dict[str, Column]:
    """Zero-padded ``year``, ``month``, ``day``, ``hour`` folder text of a timestamp."""
    t = _c(ts)
    return {
        "year": F.date_format(t, "yyyy"),
        "month": F.date_format(t, "MM"),
        "day": F.date_format(t, "dd"),
        "hour": F.date_format(t, "HH"),
    }


def lagged_hour(run_ts: Column | str, lag_minutes: int = 5) -> Column:
    """The hour a run refers to: its start minus a short lag, truncated to the hour."""
    return floor_hour(_c(run_ts) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(lag_minutes)))


def utc_epoch(ts) -> int:
    """Epoch seconds of a datetime; a naive datetime is read as UTC."""
    import datetime as _dt

    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    return int(ts.timestamp())


def utc_literal(ts) -> Column:
    """A timestamp literal for a datetime, independent of the Python process's zone."""
    return F.timestamp_seconds(F.lit(utc_epoch(ts)))
