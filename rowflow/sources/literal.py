"""Small in-memory inputs: literal tables and integer ranges."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def literal_table(spark: SparkSession, rows: Iterable, schema: T.StructType | str) -> DataFrame:
    """A DataFrame of literal rows with an explicit schema.

    A bare scalar per row becomes a one-column row, so ``["a", "b"]`` with
    schema ``"value string"`` works.
    """
    prepared = [r if isinstance(r, (tuple, list, dict)) else (r,) for r in rows]
    return spark.createDataFrame(prepared, schema)


def int_range(spark: SparkSession, start: int, end: int, *, inclusive: bool = False) -> DataFrame:
    """Integers from ``start`` to ``end`` as column ``value``; ``end`` is
    excluded unless ``inclusive``."""
    return spark.range(start, end + 1 if inclusive else end).withColumnRenamed("id", "value")
