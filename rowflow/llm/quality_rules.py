"""Line-first cleaning of documents, in built-in Spark expressions only.

Each line of a text is judged on its own (punctuation, navigation, shouting,
boilerplate); failing lines are removed, and a document that loses too much of
its text that way is rejected. Some statistics of the whole text reject
documents that are too short or repeat themselves before any line counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: What ends or divides sentences in any script: Unicode's "other punctuation" without quotes and signs such as % or /.
SENTENCE_MARK = r"[\p{Po}&&[^\"'#%&*/@\\]]"

#: Phrases of licence notes, cookie banners and site furniture.
BOILERPLATE = (
    r"(?i)all rights reserved|terms of (use|service)|privacy policy|cookie|javascript|"
    r"subscribe to|click here|sign up|log ?in to|share this|lorem ipsum|released under the|"
    r"licen[sc]ed under|copyright \S* ?\d{4}"
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that occurs more than once.

    Each window becomes one long: its hash in the high bits, its position in
    as many low bits as the text needs. Sorting puts equal windows side by
    side, so the count takes n log n steps even for very long texts.
    """

    def count(w: Column) -> Column:
        bits = F.length(F.bin(F.size(w)))
        windows = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.call_function("shiftleft", F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)), bits)
            .bitwiseOR(i.cast("long")),
        )

        def key(x: Column) -> Column:
            return F.call_function("shiftright", x, bits)

        def position(x: Column) -> Column:
            return x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)

        twice = _let(
            F.sort_array(windows),
            lambda s: F.filter(
                s,
                lambda x, j: F.coalesce(key(x) == key(F.get(s, j - 1)), F.lit(False))
                | F.coalesce(key(x) == key(F.get(s, j + 1)), F.lit(False)),
            ),
        )
        start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(
            F.sort_array(F.transform(twice, position)),
            start,
            lambda a, p: F.struct((p + 3).alias("end"), (a["n"] + p + 3 - F.greatest(p, a["end"])).alias("n")),
            lambda a: a["n"],
        )

    return F.when(F.size(words) >= 4, _let(words, count)).otherwise(F.lit(0).cast("long"))


def line_passes(line: Column) -> Column:
    """Whether a line reads like running text.

    It fails if it is a list of links (many ``|``), if symbols make up a large
    part of it, if it is all capitals with words ending in exclamation marks,
    or if it holds a boilerplate phrase. Lines of six words and more must also
    contain some sentence punctuation, of whatever script.
    """
    words = F.regexp_count(line, F.lit(WORD))
    navigation = F.regexp_count(line, F.lit(r"\|")) * 4 >= F.greatest(words, F.lit(8))
    symbols = F.regexp_count(line, F.lit(SYMBOL)) * 5 > words
    shouting = (F.upper(line) == line) & (F.regexp_count(line, F.lit("!!")) * 3 > words)
    unpunctuated = (words >= 6) & ~line.rlike(SENTENCE_MARK)
    return ~(navigation | symbols | shouting | unpunctuated | line.rlike(BOILERPLATE))


def clean_lines(docs: DataFrame, text: str = "text", min_words: int = 50, min_kept: float = 0.5) -> DataFrame:
    """Add rule statistics, the cleaned text and the verdict to every document.

    ``min_words`` is the length below which a text fails outright, and
    ``min_kept`` the share of its word characters that must be left once the
    failing lines are gone. Columns of ``docs`` that carry the name of an
    added column are replaced. A null text counts as empty: all counts are 0,
    ``cleaned`` is empty, and the document is rejected.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, SPACES), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(WORD))

    measured = F.struct(
        _let(
            words,
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
                repeated_words(w).alias("n_repeat_words"),
            ),
        ).alias("words"),
        _let(
            lines,
            lambda x: F.struct(
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                F.array_join(F.filter(x, line_passes), "\n").alias("cleaned"),
            ),
        ).alias("lines"),
    )
    out = docs.withColumn("_rules", measured)
    n_words, repeats = F.col("_rules.words.n_words"), F.col("_rules.words.n_repeat_words")
    out = out.withColumns(
        {
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOL)).cast("long"),
            "n_words": n_words,
            "word_chars": F.col("_rules.words.word_chars"),
            "n_repeat_words": repeats,
            "n_dup_lines": F.col("_rules.lines.n_dup_lines"),
            "base_failed": (n_words < min_words) | (100 * repeats > 50 * n_words),
            "cleaned": F.col("_rules.lines.cleaned"),
        }
    ).drop("_rules")
    left = F.length(F.regexp_replace("cleaned", SPACES, ""))
    return out.withColumn("kept", ~F.col("base_failed") & (left >= min_kept * F.col("word_chars")))
