"""UTC date and time arithmetic, computed on epoch values so the session time zone has no effect."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    convert_timezone,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400
MICROS_PER_S = 1_000_000


def period_index(ts: Column | str, period_s: int) -> Column:
    """Return the index, from the Unix epoch, of the ``period_s``-second period holding ``ts``."""
    return floor(unix_seconds(ts) / period_s)


def period_start(ts: Column | str, period_s: int) -> Column:
    """Truncate the timestamp to a multiple of ``period_s`` seconds."""
    return timestamp_seconds(period_index(ts, period_s) * period_s)


def utc_date(ts: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(period_index(ts, DAY_S).cast("int"))


def second_of_day(ts: Column | str) -> Column:
    """Return the number of whole seconds since UTC midnight."""
    return pmod(unix_seconds(ts), lit(DAY_S))


def utc_hour(ts: Column | str) -> Column:
    """Return the timestamp's UTC hour, from 0 to 23."""
    return floor(second_of_day(ts) / HOUR_S).cast("int")


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return timestamp_seconds(unix_date(day).cast("long") * DAY_S)


def plus_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add whole seconds to the timestamp, returning null if either input is null."""
    return timestamp_micros(unix_micros(ts) + lit(seconds).cast("long") * MICROS_PER_S)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole seconds."""
    return unix_seconds(end) - unix_seconds(start)


def within_seconds(start: Column | str, end: Column | str, seconds: int) -> Column:
    """Return whether two timestamps are at most ``seconds`` apart, in either direction."""
    return F.abs(unix_micros(end) - unix_micros(start)) <= seconds * MICROS_PER_S


def in_time_range(ts: Column, start_us: int, end_us: int) -> Column:
    """Build an inclusive range predicate from epoch microseconds. Supports Parquet pushdown."""
    return ts.between(timestamp_micros(lit(start_us)), timestamp_micros(lit(end_us)))


def on_dates(ts: Column, dates: Sequence[str]) -> Column:
    """Match timestamps on the given UTC dates, using ranges to allow predicate pushdown."""
    epoch_days = sorted(
        {(date.fromisoformat(day) - date(1970, 1, 1)).days for day in dates}
    )

    def build_predicate(days: Sequence[int]) -> Column:
        if days[-1] - days[0] >= len(days):
            return build_predicate(days[: len(days) // 2]) | build_predicate(
                days[len(days) // 2 :]
            )
        day_us = DAY_S * MICROS_PER_S
        return in_time_range(ts, days[0] * day_us, (days[-1] + 1) * day_us - 1)

    return build_predicate(epoch_days) if epoch_days else lit(False)


def _to_local_time(ts: Column | str, zone: str) -> Column:
    since_epoch = unix_seconds(ts).cast("interval second")
    utc_ntz = lit("1970-01-01").cast("timestamp_ntz") + since_epoch
    return convert_timezone(lit("UTC"), lit(zone), utc_ntz)


def format_local_time(ts: Column | str, zone: str) -> Column:
    """Format the timestamp as local time in ``zone``, using ``yyyy-MM-dd HH:mm:ss``."""
    return _to_local_time(ts, zone).cast("string")


def utc_offset_s(ts: Column | str, zone: str) -> Column:
    """Return the UTC offset of ``zone`` at the timestamp, in seconds."""
    return (_to_local_time(ts, zone) - _to_local_time(ts, "UTC")).cast("int")
