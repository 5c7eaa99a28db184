"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
HOUR = 3600
DAY = 24 * HOUR


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)
