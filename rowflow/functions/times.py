"""Differences of timestamps without zone, the same in every session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds(count: int) -> Column:
    """An interval to compare the difference of two timestamps with."""
    return F.make_dt_interval(secs=F.lit(count))


def seconds_between(start: str, end: str) -> Column:
    """Whole seconds from one column to another, negative if ``end`` comes first."""
    return (F.col(end) - F.col(start)).cast("interval second").cast("bigint")
