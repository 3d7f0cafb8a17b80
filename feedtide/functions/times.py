"""Epoch-based time arithmetic, so results are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
HOUR = 3_600
DAY = 86_400
WINDOW_SECONDS = 500


def epoch_seconds(day: date) -> int:
    """Return midnight UTC on ``day`` in epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY


def timestamp_literal(epoch_second: int) -> Column:
    """Create a timestamp literal from epoch seconds."""
    return F.timestamp_seconds(F.lit(epoch_second))


def window_start(time: Column | str, seconds: int = WINDOW_SECONDS) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``time``."""
    epoch = F.unix_seconds(time)
    return F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(seconds)))


def shift(time: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds, which may be negative, to ``time``."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("bigint") * MICROS
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of ``time``, from 0 to 23."""
    return F.floor(F.pmod(F.unix_seconds(time), F.lit(DAY)) / HOUR).cast("int")


def midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on ``day``."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * DAY)


def is_valid_creation_time(column: str) -> Column:
    """Check whether a creation time is positive and finite. The feed sends zero or less for missing values."""
    return (F.col(column) > 0) & (F.col(column) < float("inf"))


def creation_time(column: str) -> Column:
    """Return the creation timestamp truncated to seconds, or null if it is outside the 32-bit epoch range."""
    seconds = F.col(column)
    return F.timestamp_seconds(
        F.floor(F.when((seconds > 0) & (seconds < 2**32), seconds))
    )
