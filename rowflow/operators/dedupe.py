"""Removing repeated deliveries.

Both operators are hash aggregations with a map-side partial step, so copies
are collapsed before the shuffle and a hot key costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame) -> DataFrame:
    """One row per record, for tables whose repeated deliveries are identical
    rows (rows sharing an id are copies of one record).

    Grouping on whole rows keeps the grouping keys in the hash map, so Spark
    uses hash aggregation; de-duplicating on the id alone would carry the other
    columns in aggregation buffers and fall back to sort-based aggregation.
    """
    return df.distinct()


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` group: the row smallest in ``order`` (lexicographic,
    e.g. earliest arrival, then smallest id), with all its columns unchanged.
    When no column of the kept row is used downstream, Spark prunes the
    aggregate to a plain (hash) de-duplication of the keys."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` group: the row greatest in ``order``."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])
