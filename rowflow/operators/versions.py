"""Versions of keyed records over time: how long each one held, and which one
held at a given moment.

Both operators work in two steps. Rows are sorted within one slice of time
(a day by default) of one key; what crosses into another slice is one row per
key and slice, taken from a small summary. So a key that holds a large part of
all rows is spread over as many tasks as it has slices, and no row is compared
with more than its neighbour.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_spans(
    versions: DataFrame, keys: Sequence[str], begins: str, ends: str = "valid_to", slice_of: Callable[[Column], Column] = F.to_date
) -> DataFrame:
    """Add ``ends``, the time at which the next version of the same keys begins.

    It is null for the last version of its keys. A null ``begins`` stands for
    "from the start" and comes before every other time. Of versions that begin
    at the same time all but one get an empty span. ``slice_of`` maps a time to
    its slice; later times must never map to earlier slices.
    """
    sliced = versions.withColumn("_slice", slice_of(F.col(begins)))
    across = Window.partitionBy(*keys).orderBy("_slice")
    # The first version of the next slice closes the last one of this slice.
    closing = sliced.groupBy(*keys, "_slice").agg(F.min(begins).alias("_first")).select(
        *keys, "_slice", F.lead("_first").over(across).alias(begins), F.lit(True).alias("_closing")
    )
    both = sliced.withColumn("_closing", F.lit(False)).unionByName(closing.where(F.col(begins).isNotNull()), allowMissingColumns=True)
    within = Window.partitionBy(*keys, "_slice").orderBy(begins)
    return both.withColumn(ends, F.lead(begins).over(within)).where(~F.col("_closing")).drop("_slice", "_closing")


def as_of_join(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, begins: str,
    into: str = "version", slice_of: Callable[[Column], Column] = F.to_date,
) -> DataFrame:
    """Add to each row the version of its keys that held at its time, as the struct ``into``.

    That is the version that began last, at or before ``at``; a version whose
    ``begins`` is null held from the start. Of versions that begin together the
    one that is greatest by its columns counts. ``into`` is null for rows
    without such a version and for rows whose time or key is null. No row is
    dropped or repeated.
    """
    keys = list(keys)
    known = versions.dropna(subset=keys).select(
        *keys, slice_of(F.col(begins)).alias("_slice"), F.col(begins).alias("_at"), F.struct(*versions.columns).alias("_version")
    )
    asked = rows.select(*keys, slice_of(F.col(at)).alias("_slice"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))

    # Every slice that rows ask about opens with the version that earlier slices left behind.
    last = known.groupBy(*keys, "_slice").agg(F.max(F.struct("_at", "_version")).alias("_last"))
    wanted = asked.where(F.col("_slice").isNotNull()).groupBy(*keys, "_slice").agg(F.lit(True).alias("_asked"))
    slices = last.unionByName(wanted, allowMissingColumns=True).groupBy(*keys, "_slice").agg(
        F.max("_last").alias("_last"), F.max("_asked").alias("_asked")
    )
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    opening = slices.withColumn("_last", F.last("_last", ignorenulls=True).over(before)).where("_asked AND _last IS NOT NULL")
    opening = opening.select(*keys, "_slice", F.col("_last._version").alias("_version"))

    sequence = known.where(F.col("_slice").isNotNull()).unionByName(opening, allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "_slice").orderBy("_at", F.col("_row").isNotNull(), "_version").rowsBetween(Window.unboundedPreceding, 0)
    found = sequence.withColumn("_version", F.last("_version", ignorenulls=True).over(so_far)).where(F.col("_row").isNotNull())
    return found.select("_row.*", F.col("_version").alias(into))
