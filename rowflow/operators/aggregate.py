"""Global and per-key aggregates with the empty-input rules spelled out.

On empty input a count is 0 and a sum is 0, while a mean or a minimum is
null. Null keys form one group. All of these run as partial (map-side)
aggregation followed by one shuffle of the partial results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_all(df: DataFrame, name: str = "n") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def count_per_key(df: DataFrame, keys: Sequence[str] | str, name: str = "n") -> DataFrame:
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_per_element(df: DataFrame, name: str = "n") -> DataFrame:
    """Frequency table over whole rows."""
    return count_per_key(df, df.columns, name)


def sum_all(df: DataFrame, col: str, name: str = "total") -> DataFrame:
    """Sum of non-null values; 0 when there are none."""
    return df.agg(F.coalesce(F.sum(col), F.lit(0)).alias(name))


def sum_per_key(df: DataFrame, keys: Sequence[str] | str, col: str, name: str = "total") -> DataFrame:
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.coalesce(F.sum(col), F.lit(0)).alias(name))


def mean_all(df: DataFrame, col: str, name: str = "mean") -> DataFrame:
    return df.agg(F.avg(col).cast("double").alias(name))


def min_all(df: DataFrame, col: str, name: str = "min") -> DataFrame:
    return df.agg(F.min(col).alias(name))
