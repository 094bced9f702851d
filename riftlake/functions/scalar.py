"""Scalar functions over lake columns, all built from Spark's own expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _utc_wall_time(seconds: Column) -> Column:
    """Epoch seconds as a timestamp without time zone holding the UTC wall-clock time.

    Built by adding seconds to the epoch, so the session time zone plays no part."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", seconds, epoch)


def epoch_ms_to_text(column: str | Column) -> Column:
    """Epoch milliseconds as `yyyy-MM-dd HH:mm:ss` in UTC, whatever the session time zone.

    The milliseconds are divided by 1000 and truncated toward zero, so -1 gives
    `1970-01-01 00:00:00`; null stays null.
    """
    seconds = (_col(column) / F.lit(1000)).cast("long")
    # A cast, unlike date_format, does not go through the session time zone and its clock changes.
    return _utc_wall_time(seconds).cast("string")


def epoch_ms_to_date(column: str | Column) -> Column:
    """UTC calendar day of epoch milliseconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(_col(column) / F.lit(86_400_000)).cast("int"))


def seconds_to_minutes(column: str | Column) -> Column:
    """Seconds to minutes as an unrounded double: 1830 gives 30.5."""
    return _col(column).cast("double") / F.lit(60.0)


def games_played(wins: str | Column = "wins", losses: str | Column = "losses") -> Column:
    """Wins plus losses; null when either is null."""
    return _col(wins) + _col(losses)


def stamp_time(now: dt.datetime | str | None = None) -> Column:
    """The audit time of a run: a fixed instant when given, else the query's start time.

    A string or a naive datetime is read as UTC, whatever the session time zone.
    """
    if now is None:
        return F.current_timestamp()
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    micros = (now - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def game_patch(version: str | Column) -> Column:
    """The patch of a game version: its text before the second dot (`16.1.705.1604` is `16.1`)."""
    return F.substring_index(_col(version), ".", 2)
