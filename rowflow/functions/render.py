"""Text renderings of values and records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_prefix(prefix: str, value: Column) -> Column:
    """``prefix`` followed by the value's text form (Spark's cast to string)."""
    return F.concat(F.lit(prefix), value.cast("string"))


def count_line(word: Column, n: Column) -> Column:
    """``word: n`` with n in plain decimal."""
    return F.concat(word, F.lit(": "), n.cast("string"))
