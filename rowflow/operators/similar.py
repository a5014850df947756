"""Finding words that one edit separates, without comparing all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to this many characters a word is found by what is left without one of them.
_SHORT = 32


def _meeting_points(word: Column) -> Column:
    """Hashes of which two words have one in common if a single edit turns one into the other.

    Short words meet in a word that lacks one of their characters, or in the
    shorter word itself. For long ones that would be too much text; of these,
    one half stays as it is, where halves are those of the shorter word.
    """
    size = F.length(word)
    without = F.transform(F.sequence(F.lit(1), size), lambda i: F.xxhash64(F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, size))))
    short = F.when(size <= _SHORT + 1, F.concat(F.array(F.xxhash64(word)), without)).otherwise(F.array().cast("array<bigint>"))

    def halves(shorter: Column) -> Column:
        half = F.floor(shorter / 2).cast("int")
        return F.array(
            F.xxhash64(shorter, F.lit("start"), F.substring(word, F.lit(1), half)),
            F.xxhash64(shorter, F.lit("end"), F.substring(word, size - (shorter - half) + 1, shorter - half)),
        )

    none = F.array().cast("array<bigint>")
    as_shorter, as_longer = F.when(size > _SHORT, halves(size)).otherwise(none), F.when(size > _SHORT + 1, halves(size - 1)).otherwise(none)
    return F.array_distinct(F.concat(short, as_shorter, as_longer))


def frequent_neighbours(counts: DataFrame, ratio: int = 100) -> DataFrame:
    """For rare words, the most frequent word that is one edit away: ``word, n, suggestion, suggestion_n``.

    ``counts`` has a row ``word, n`` per word. An edit adds, drops or replaces
    one character. A suggestion is at least ``ratio`` times as frequent as the
    word; ties go to the smaller word. Words without one have no row.
    """
    points = F.explode(_meeting_points(F.col("word"))).alias("point")
    common = counts.where(F.col("n") >= ratio).select(F.col("word").alias("suggestion"), F.col("n").alias("suggestion_n"), points)
    close = (F.col("suggestion_n") >= ratio * F.col("n")) & (F.levenshtein("word", "suggestion", 1) == 1)
    pairs = counts.select("word", "n", points).join(common, "point").where(close)
    best = pairs.groupBy("word", "n").agg(F.min(F.struct((-F.col("suggestion_n")).alias("less"), "suggestion")).alias("best"))
    return best.select("word", "n", "best.suggestion", (-F.col("best.less")).alias("suggestion_n"))
