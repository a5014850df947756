"""Bounded-error estimates that aggregate in one pass with mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, col: str, rsd: float = 0.01, name: str = "estimate") -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct non-null values.

    ``rsd`` is the relative standard deviation; repeats never change it.
    """
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias(name))


def distinct_sketch(col: str) -> Column:
    """Aggregate to a sketch of the distinct non-null values of a column, at most 32 kB.

    Repeats never change it, and sketches can be stored and merged.
    """
    return F.hll_sketch_agg(col, 15)


def merged_distinct(sketch: str) -> Column:
    """Aggregate sketches to the number of distinct values in all of them, with a standard error of about 0.6 %."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch)).cast("double")


def frequent_items(
    df: DataFrame, col: str, k: int, max_items_tracked: int = 65536, item: str = "item", count: str = "n_est"
) -> DataFrame:
    """Estimated ``k`` most frequent values with estimated counts.

    Every task fills a frequent-items sketch. These are merged in groups first
    and then once more, so the last task reads few of them. The count error is
    at most about ``3.5 / max_items_tracked`` of the row count. Where fewer than
    ``k`` values stand out from that error, others fill the list with a count of 1.
    """
    values = df.select(F.col(col).alias(item)).where(F.col(item).isNotNull())
    groups = values.withColumn("_group", F.spark_partition_id() % 32).groupBy("_group")
    merged = groups.agg(F.expr(f"approx_top_k_accumulate({item}, {int(max_items_tracked)})").alias("_sketch"))
    top = merged.agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(_sketch, {int(max_items_tracked)}), {int(k)})").alias("_top"))
    top = top.select(F.explode("_top").alias("_t")).select(F.col("_t.item").alias(item), F.col("_t.count").cast("bigint").alias(count))
    found = top.collect()  # k rows at most
    listed = df.sparkSession.createDataFrame(found, top.schema)
    if len(found) == k:
        return listed
    others = values.join(listed, item, "left_anti").distinct().limit(k - len(found))
    return listed.unionByName(others.withColumn(count, F.lit(1).cast("bigint")))


def quantile_estimates(
    df: DataFrame, col: str, qs: Sequence[float], accuracy: int = 10000, q: str = "q", value: str = "value"
) -> DataFrame:
    """Approximate quantiles: each result is an input value whose rank is within
    ``1 / accuracy`` of the requested fraction."""
    qs = list(qs)
    est = df.agg(F.percentile_approx(col, qs, accuracy).alias("_v"))
    return est.select(
        F.posexplode(F.col("_v")).alias("_i", value)
    ).select(F.element_at(F.array(*[F.lit(float(x)) for x in qs]), F.col("_i") + 1).alias(q), F.col(value))
