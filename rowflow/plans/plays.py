"""Who speaks how much in the plays of the text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowflow.functions.text import tokens, trim_space
from rowflow.operators.versions import as_of_join
from rowflow.plans.corpus import corpus_lines
from rowflow.sources.tables import read_table

#: A line that names who speaks next: capitals and a full stop, such as ``HAMLET.``
SPEAKER_LINE = r"\A(\p{Lu}{2,})\.\z"


def speeches(lines: DataFrame, stretch: int = 10_000) -> DataFrame:
    """Total the speeches of every speaker of every file: ``path, speaker, speeches, words``.

    A line belongs to the speaker named last before it in its file. Lines before
    the first name belong to nobody. Files are read in stretches of
    ``stretch`` lines, each of which learns who spoke at its start, so one long
    file is spread over many tasks.
    """
    read = corpus_lines(lines).select(
        "path",
        F.struct("line_no", "line_id").alias("place"),
        F.nullif(F.regexp_extract(trim_space("line"), SPEAKER_LINE, 1), F.lit("")).alias("speaker"),
        F.size(tokens("line")).alias("words"),
    )
    names = read.where("speaker IS NOT NULL").select("path", "place", "speaker")
    spoken = read.where("speaker IS NULL AND words > 0").select("path", "place", "words")
    told = as_of_join(spoken, names, ["path"], "place", "place", "last", lambda place: F.floor(place["line_no"] / stretch))
    heard = told.where("last IS NOT NULL").select("path", "last.speaker", F.lit(0).alias("speeches"), "words")
    every = heard.unionByName(names.select("path", "speaker", F.lit(1).alias("speeches"), F.lit(0).alias("words")))
    return every.groupBy("path", "speaker").agg(F.sum("speeches").alias("speeches"), F.sum("words").alias("words"))


def speaker_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speeches and spoken words of every speaker in each file of ``text_lines``."""
    return speeches(read_table(spark, tables_dir, "text_lines"))


SPEAKER_WORD_TOTALS_SQL = r"""
WITH lines AS (
  SELECT path, line_no, line_id, regexp_extract_all(regexp_replace(regexp_replace(value, '^\x{feff}', ''), '\r$', ''),
    '[^\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS ws
  FROM text_lines
), named AS (
  SELECT *, len(ws) = 1 AND regexp_full_match(ws[1], '\p{Lu}{2,}\.') AS is_name FROM lines
), told AS (
  SELECT *, last_value(CASE WHEN is_name THEN ws[1] END IGNORE NULLS) OVER (PARTITION BY path ORDER BY line_no, line_id) AS name FROM named
)
SELECT path, name[:-2] AS speaker, count(*) FILTER (is_name)::BIGINT AS speeches, coalesce(sum(len(ws)) FILTER (NOT is_name), 0)::BIGINT AS words
FROM told WHERE name IS NOT NULL GROUP BY ALL
"""
