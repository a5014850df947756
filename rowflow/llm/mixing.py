"""Mixing the sources of a corpus to target weights by Pareto order sampling.

A source whose target exceeds its size is first taken whole as often as it
fits. What is missing is drawn without replacement: every document gets random
odds, divided by the odds of its inclusion probability, and the documents with
the lowest ratios are taken until the target is met. Long documents are likelier
to be drawn than short ones of the same source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from rowflow.llm.quality_rules import WORD
from rowflow.llm.storage import stored

WEIGHTS = (3, 1, 2)


def _pull(typical: int) -> Column:
    """How strongly its length speaks for a document: 0 for an empty one, a half at ``typical`` words, 1 at most."""
    return F.col("size") / (F.col("size") + F.lit(float(typical)))


def inclusion_probability() -> Column:
    """The chance that a document is drawn, from ``part`` and ``pull`` of its own and ``usual_pull`` of its source.

    Weighted by size, the chances of a source average ``part``, so the words
    drawn meet the target. None is below ``part ** 2`` or above
    ``1 - (1 - part) ** 2``, so all are true probabilities.
    """
    return F.col("part") * (1 + (1 - F.col("part")) * (F.col("pull") - F.col("usual_pull")))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per source: ``source, source_size, target``.

    The sources, by code point with null last, weigh ``weights`` in turn and
    share ``share`` times all sizes. A target stops at ``most`` times its
    source, and the excess goes to the others by weight until none is above.
    That ends where every target is the smaller of its cap and a common rate
    times its weight. The rate follows from running sums over the sources in
    the order in which they reach their caps.
    """
    by_name = W.Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = W.Window.orderBy("cap_rate", F.col("source").asc_nulls_last())
    rows = by_cap.rowsBetween(W.Window.unboundedPreceding, -1)
    everything = W.Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("cap_rate", F.col("cap") / F.col("weight"))
        .withColumn("capped_before", F.coalesce(F.sum("cap").over(rows), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(rows), F.lit(0.0)))
        .withColumn("rate", (share * F.sum("source_size").over(everything) - F.col("capped_before")) / F.col("weight_left"))
    )
    # The first source that does not reach its cap sets the rate of all that follow.
    rate = F.min(F.when(F.col("rate") <= F.col("cap_rate"), F.struct("cap_rate", "rate"))).over(everything)["rate"]
    return sources.withColumn("common", rate).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    bins: int = 2048,
    typical: int = 300,
) -> DataFrame:
    """Decide how often the mix takes each document.

    Takes ``doc_id, text, source`` and returns ``doc_id, source, size,
    source_size, target, copies, taken``, a row per input row. Sizes are word
    counts (0 for a null text); a null source is a source of its own. Random
    numbers are hashes of the id, so reruns agree; repeated rows share theirs
    and are told apart by their order only. ``typical`` is the length in words
    around which a document's chance to be drawn rises with its size.

    No source is sorted as a whole: the sizes are summed in ``bins`` steps of
    the ranking, and only the documents of the step in which a source meets
    its target are ranked one by one.
    """
    sizes = docs.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ((F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5) / float(1 << 52)).alias("chance"),
    )
    sizes = stored(sizes.withColumn("pull", _pull(typical)), "document-sizes")
    pulled = F.sum(F.round(F.col("size") * F.col("pull") * 1000).cast("long"))  # whole numbers, so that reruns agree
    pulls = sizes.groupBy(F.col("source").alias("_of")).agg((pulled / 1000 / F.greatest(F.sum("size"), F.lit(1))).alias("usual_pull"))
    targets = (
        source_targets(sizes, weights, share, most)
        .join(pulls, F.col("source").eqNullSafe(F.col("_of")))
        .drop("_of")
        .withColumn("ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
        .withColumn("whole", F.floor("ratio"))
        .withColumn("part", F.col("ratio") - F.col("whole"))
        .withColumn("missing", F.col("part") * F.col("source_size"))
        .withColumnRenamed("source", "_source")
    )
    targets = stored(targets, "source-targets")
    odds = F.col("chance") / (1 - F.col("chance"))
    drawn = inclusion_probability()
    rank = F.when(F.col("part") > 0, odds * (1 - drawn) / drawn)
    ranked = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("rank", rank)
        .withColumn("step", F.floor(F.col("rank") / (1 + F.col("rank")) * bins))
    )
    up_to = W.Window.partitionBy("source").orderBy("step").rowsBetween(W.Window.unboundedPreceding, 0)
    last = (
        ranked.filter("part > 0")
        .groupBy("source", "step", "missing")
        .agg(F.sum("size").alias("in_step"))
        .withColumn("reached", F.sum("in_step").over(up_to))
        .filter(F.col("reached") >= F.col("missing"))
        .groupBy("source")
        .agg(F.min(F.struct("step", (F.col("reached") - F.col("in_step")).alias("before"))).alias("last"))
        .select(F.col("source").alias("_source"), F.col("last.step").alias("last_step"), F.col("last.before").alias("before"))
    )
    placed = ranked.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    in_order = W.Window.partitionBy("source").orderBy("rank", "doc_id", "size").rowsBetween(W.Window.unboundedPreceding, -1)
    edge = (
        placed.filter(F.col("step") == F.col("last_step"))
        .withColumn("so_far", F.col("before") + F.coalesce(F.sum("size").over(in_order), F.lit(0)))
        .withColumn("drawn", (F.col("so_far") + F.col("size") / 2 <= F.col("missing")).cast("long"))
        .drop("so_far")
    )
    rest = placed.filter(~F.coalesce(F.col("step") == F.col("last_step"), F.lit(False))).withColumn(
        "drawn", F.coalesce(F.col("step") < F.coalesce("last_step", F.lit(bins + 1)), F.lit(False)).cast("long")
    )
    copies = F.col("whole") + F.col("drawn")
    return rest.unionByName(edge).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
