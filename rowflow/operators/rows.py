"""Row-wise operators: maps, filters and flattening."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowflow.functions.text import is_space


def keep_even(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose integer column is even (negative numbers included)."""
    return df.filter(F.col(col) % 2 == 0)


def multiply(df: DataFrame, col: str, factor: int | float, out: str | None = None) -> DataFrame:
    """Multiply a numeric column by a constant, in place or into ``out``."""
    return df.withColumn(out or col, F.col(col) * F.lit(factor))


def keep_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Keep rows whose column equals a parameter exactly; null never matches."""
    return df.filter(F.col(col) == F.lit(value))


def drop_empty(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose text is the empty string; white space counts as text."""
    return df.filter(F.col(col) != "")


def drop_space_only(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose text is non-empty and made only of white space."""
    return df.filter(~is_space(F.col(col)))


def wrap_record(df: DataFrame, col: str, into: str, field: str = "value") -> DataFrame:
    """Carry a column inside a one-field record ``into.field``."""
    return df.withColumn(into, F.struct(F.col(col).alias(field))).drop(col)


def with_key(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    """Attach a derived key to every row, without grouping."""
    return df.withColumn(name, key)


def flatten(df: DataFrame, col: str, out: str, position: str | None = None) -> DataFrame:
    """One row per element of an array column; an empty or null array gives none."""
    others = [c for c in df.columns if c != col]
    if position is None:
        return df.select(*others, F.explode(col).alias(out))
    return df.select(*others, F.posexplode(col).alias(position, out))
