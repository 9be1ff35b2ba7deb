"""Instants, half-hour schedule points and epoch-aligned buckets.

Instants are handled as epoch microseconds on the driver so that no Python
time zone conversion is involved; columns use ``unix_micros`` and
``timestamp_micros``, which are exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE_US = 60 * MICROS_PER_SECOND
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

# The analysis schedule: sessions of six hours, analysed every 30 minutes,
# gated on ticks of the last 30 minutes, spikes bucketed by 5 minutes.
SESSION_US = 6 * HOUR_US
SCHEDULE_US = 30 * MINUTE_US
FRESHNESS_US = 30 * MINUTE_US
BUCKET_US = 5 * MINUTE_US

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def to_micros(value: int | str | dt.datetime) -> int:
    """Epoch microseconds of an instant given as micros, ISO text or datetime.

    Naive datetimes and zone-less text are read as UTC.
    """
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        text = value.strip().replace(" UTC", "+00:00")
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        value = dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def micros_to_date(micros: int) -> dt.date:
    """UTC calendar date of an instant in epoch microseconds."""
    return dt.date(1970, 1, 1) + dt.timedelta(days=micros // DAY_US)


def instant(micros: int) -> Column:
    """A timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(int(micros)))


def floor_to(ts: Column, step_us: int) -> Column:
    """Start of the epoch-aligned interval of ``step_us`` holding ``ts``, in micros."""
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(int(step_us)))


def bucket_start(ts: Column, step_us: int) -> Column:
    """Start of the epoch-aligned bucket holding ``ts`` as a timestamp."""
    return F.timestamp_micros(floor_to(ts, step_us))


def in_window(ts: Column, start_us: int, end_us: int) -> Column:
    """``start <= ts < end``; NULL instants never qualify."""
    return (ts >= instant(start_us)) & (ts < instant(end_us))


def latest_close(raw: DataFrame, ts_col: str = "ingestion_timestamp",
                 step_us: int = SCHEDULE_US) -> int | None:
    """The schedule point that closes the newest tick, in epoch microseconds.

    This is the instant a scheduled run right after the latest poll would
    use as "now".  One scalar aggregate; None for an empty table.  On a table
    partitioned by ``ingestion_date`` (the UTC date of the time column) the
    newest tick lies in the newest date partition, so only that partition is
    read for it.
    """
    if ts_col == "ingestion_timestamp" and "ingestion_date" in raw.columns:
        top = raw.agg(F.max("ingestion_date").alias("d")).first()["d"]
        if top is not None:
            raw = raw.where(F.col("ingestion_date") == F.lit(top))
    row = raw.agg(F.max(F.unix_micros(F.col(ts_col))).alias("m")).first()
    if row is None or row["m"] is None:
        return None
    newest = int(row["m"])
    return newest - newest % step_us + step_us
