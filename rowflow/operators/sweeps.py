"""Results that depend on the order of all rows: ranks and peaks.

Neither sorts a whole table in one task. Rows are first reduced to one row per
distinct value or moment; running totals are then taken within ranges of these,
on top of the totals of the ranges before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowflow.session import fresh_dir
from rowflow.sources.tables import saved

_EARLIER = (Window.unboundedPreceding, -1)


def _total_before(col: str, order: Column, by: Sequence[str] = ()) -> Column:
    return F.coalesce(F.sum(col).over(Window.partitionBy(*by).orderBy(order).rowsBetween(*_EARLIER)), F.lit(0))


def with_rank(rows: DataFrame, by: str, rank: str = "rank") -> DataFrame:
    """Add 1 plus the number of rows with a greater ``by``, over the whole table.

    Equal values share a rank and the ranks after them are skipped. Rows
    without a value are dropped and do not count. ``rows`` is read twice, so
    give a stored table if it is costly.
    """
    counts = rows.where(F.col(by).isNotNull()).groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    # Ranges of values, numbered by the task that wrote them. Stored, because another run may draw other limits.
    ranges = saved(counts.repartitionByRange(F.col(by)).withColumn("_range", F.spark_partition_id()), fresh_dir(rows.sparkSession, "ranges"))
    above = ranges.groupBy("_range").agg(F.sum("_n").alias("_n"), F.max(by).alias("_top"))
    above = above.select("_range", _total_before("_n", F.col("_top").desc()).alias("_above"))
    place = F.lit(1) + F.col("_above") + _total_before("_n", F.col(by).desc(), ["_range"])
    ranks = ranges.join(above, "_range").select(by, place.cast("bigint").alias(rank))
    return rows.join(ranks, by).select(*rows.columns, rank)


def peak_overlap(spans: DataFrame, keys: Sequence[str], begins: str, ends: str) -> DataFrame:
    """The most spans under way at one moment, for each of ``keys`` and each day
    on which one of their spans begins: ``*keys, day, peak, peak_at``.

    A span holds from ``begins``, inclusive, to ``ends``, exclusive. Spans that
    do not end after they begin, or lack either time, do not count. Spans of
    earlier days count while they last. ``peak_at`` is the first moment of the
    day with the peak, which can be midnight.
    """
    keys = list(keys)
    turns = F.inline(F.array(
        F.struct(F.col(begins).alias("at"), F.lit(1).alias("change"), F.lit(1).alias("begun")),
        F.struct(F.col(ends).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("begun")),
    ))
    moments = spans.where(F.col(ends) > F.col(begins)).select(*keys, turns).groupBy(*keys, "at")
    moments = moments.agg(F.sum("change").alias("change"), F.sum("begun").alias("begun")).withColumn("day", F.to_date("at"))
    moments = saved(moments, fresh_dir(spans.sparkSession, "moments"))

    days = moments.groupBy(*keys, "day").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
    # What is under way at midnight joins the changes of the day as its first one.
    midnight = days.withColumn("change", _total_before("change", F.col("day"), keys)).where("begun > 0").select(
        *keys, "day", F.col("day").cast("timestamp_ntz").alias("at"), "change", F.lit(True).alias("wanted")
    )
    under_way = F.sum("change").over(Window.partitionBy(*keys, "day").orderBy("at"))
    sequence = moments.select(*keys, "day", "at", "change", F.lit(False).alias("wanted")).unionByName(midnight)
    best = sequence.withColumn("less", -under_way).groupBy(*keys, "day").agg(F.min(F.struct("less", "at")).alias("best"), F.bool_or("wanted").alias("wanted"))
    return best.where("wanted").select(*keys, "day", (-F.col("best.less")).cast("bigint").alias("peak"), F.col("best.at").alias("peak_at"))
