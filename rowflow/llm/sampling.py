"""Bounded training samples and held-out rows, both fixed by the row's id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept from training: the CRC-32 of its id's text leaves 2 when divided by 4.

    False for a null id.
    """
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def sample_per_class(rows: DataFrame, label: str, key: str, size: int, seed: int) -> DataFrame:
    """At most ``size`` rows of each label, those with the smallest hashes of their key."""
    order = Window.partitionBy(label).orderBy(F.xxhash64(F.lit(seed), key), key)
    return rows.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= size).drop("_rank")
