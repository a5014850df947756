"""Top-k and fixed-size samples, globally and per group.

Global variants plan as ``TakeOrderedAndProject``: every task keeps only its
best k rows and one task merges those, so k must stay small. Per-group
variants filter ``row_number() <= k``, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle, so a hot group sends at most k rows
per input partition across the network.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column] | str | Column) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str | None = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (give a total order for a stable result),
    with their 1-based ``rank``."""
    best = df.orderBy(*order).limit(k)
    if rank is None:
        return best
    # The window runs over at most k rows.
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str] | str,
    order: Sequence[Column],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with 1-based ``rank``."""
    w = Window.partitionBy(*_cols(group)).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def _priority(ids: Sequence[str], seed: int) -> Column:
    """Pseudo-random priority from a unique row id: stable under repartitioning."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in ids])


def _seed(seed: int | None) -> int:
    return random.SystemRandom().randrange(1 << 31) if seed is None else seed


def sample_fixed(df: DataFrame, k: int, ids: Sequence[str], seed: int | None = None) -> DataFrame:
    """Exactly ``min(k, n)`` different rows drawn uniformly without replacement.

    Rows are ranked by a seeded hash of their unique id (never of their value,
    so equal values are drawn independently). ``seed=None`` draws a new seed.
    """
    s = _seed(seed)
    order = [_priority(ids, s)] + [F.col(c) for c in ids]
    return df.orderBy(*order).limit(k)


def sample_per_group(
    df: DataFrame, group: Sequence[str] | str, k: int, ids: Sequence[str], seed: int | None = None
) -> DataFrame:
    """Exactly ``min(k, n)`` rows of every group, uniform within the group."""
    s = _seed(seed)
    order = [_priority(ids, s)] + [F.col(c) for c in ids]
    return top_k_per_group(df, group, order, k, rank="_draw").drop("_draw")
