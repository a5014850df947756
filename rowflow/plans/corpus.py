"""Jobs over the text corpus (``text_lines``: one row per line of a text file).

A corpus *line* is the stored value with one leading U+FEFF and one trailing
U+000D removed, and a *token* is a maximal run of non-white-space characters
(see :mod:`rowflow.functions.text`). Every job is one Spark plan; word counts
aggregate map-side before their single shuffle, so Zipf-heavy words cost one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowflow.functions.render import count_line, with_prefix
from rowflow.functions.text import WHITESPACE_CLASS, first_char, is_alnum, plain_word, split_literal, strip_line_marks, tokens
from rowflow.operators import aggregate, ranking, sketches
from rowflow.operators.rows import drop_empty, drop_space_only, wrap_record
from rowflow.operators.similar import frequent_neighbours
from rowflow.operators.udfs import user_generator
from rowflow.session import fresh_dir
from rowflow.sources.schemas import TEXT_LINES
from rowflow.sources.tables import read_table, saved, spread_small_input, table_path
from rowflow.sources.text import read_text, read_text_per_file, write_text, write_text_per_key

#: How many lines a task reads on average when it counts words per file.
LINES_PER_TASK = 500_000

# ---------------------------------------------------------------------------
# building blocks


def corpus_lines(lines: DataFrame) -> DataFrame:
    """``text_lines`` with ``value`` replaced by the cleaned ``line``."""
    return lines.withColumn("line", strip_line_marks(F.col("value"))).drop("value")


def corpus_tokens(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: the line's other columns, ``position``
    (0-based index in the line) and ``word``."""
    cleaned = corpus_lines(lines)
    others = [c for c in cleaned.columns if c != "line"]
    return cleaned.select(*others, F.posexplode(tokens(F.col("line"))).alias("position", "word"))


def count_words(words: DataFrame, word: str = "word") -> DataFrame:
    """Occurrences per distinct word: ``word, n``."""
    return words.groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("n"))


def tokenize_and_count(df: DataFrame, text: str) -> DataFrame:
    """Reusable step: clean each text, tokenize it and count tokens (``word, n``)."""
    cleaned = df.select(strip_line_marks(F.col(text)).alias("_text"))
    return count_words(cleaned.select(F.explode(tokens(F.col("_text"))).alias("word")))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_small_input(read_table(spark, tables_dir, "text_lines"))


# ---------------------------------------------------------------------------
# word counts


def word_count_job(spark: SparkSession, lines_path: str, output_dir: str) -> DataFrame:
    """Count every token of the corpus at ``lines_path`` and write one
    ``word: n`` line per distinct word to the text folder ``output_dir``.

    Returns the counts with their lines: ``word, n, line``.
    """
    lines = spread_small_input(spark.read.schema(TEXT_LINES).parquet(lines_path))
    return _written_counts(count_words(corpus_tokens(lines).select("word")), output_dir)


def _written_counts(counts: DataFrame, output_dir: str) -> DataFrame:
    """Write the lines and return the table they came from. Readers of text files
    drop a U+FEFF at the start of a file, so words that begin with one would not
    come back whole from the lines."""
    spark = counts.sparkSession
    table = saved(counts.withColumn("line", count_line(F.col("word"), F.col("n"))), fresh_dir(spark, "word_counts"))
    write_text(table.select("line"), output_dir)
    return table


def word_count_files(spark: SparkSession, text_paths: str | list[str], output_dir: str) -> DataFrame:
    """``word_count_job`` over text files (a path, folder, glob or list)."""
    return _written_counts(tokenize_and_count(read_text(spark, text_paths), "value"), output_dir)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count of ``text_lines`` written to a fresh text folder."""
    return word_count_job(spark, table_path(tables_dir, "text_lines"), fresh_dir(spark, "word_count"))


WORD_COUNT_SQL = r"""
WITH lines AS (
  SELECT regexp_replace(regexp_replace(value, '^\x{feff}', ''), '\r$', '') AS line FROM text_lines
), toks AS (
  SELECT unnest(regexp_extract_all(line,
    '[^\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS word
  FROM lines
)
SELECT word, count(*)::BIGINT AS n, word || ': ' || count(*)::VARCHAR AS line FROM toks GROUP BY word
"""


def word_count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count over the full text of ``documents`` (line breaks separate words)."""
    docs = spread_small_input(read_table(spark, tables_dir, "documents").select("text"))
    counts = count_words(docs.select(F.explode(tokens(F.col("text"))).alias("word")))
    return counts.withColumn("line", count_line(F.col("word"), F.col("n")))


WORD_COUNT_DOCUMENTS_SQL = r"""
WITH toks AS (
  SELECT unnest(regexp_extract_all(text,
    '[^\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS word
  FROM documents
)
SELECT word, count(*)::BIGINT AS n, word || ': ' || count(*)::VARCHAR AS line FROM toks GROUP BY word
"""


def _lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus lines in tasks of a bounded size.

    A task holds a count for every word of every file it reads, and one split of
    a large, well compressed table has millions of lines. Neighbouring lines of
    a file stay together, so that their words are counted before they travel.
    """
    lines = read_table(spark, tables_dir, "text_lines")
    tasks = -(-lines.count() // LINES_PER_TASK)
    if tasks <= max(lines.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism):
        return spread_small_input(lines)
    return lines.repartition(tasks, "path", F.floor(F.col("line_no") / 10_000))


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per (path, word)."""
    toks = corpus_tokens(_lines_by_file(spark, tables_dir)).select("path", "word")
    return aggregate.count_per_key(toks, ["path", "word"])


_TOKENS_CTE = r"""
WITH lines AS (
  SELECT line_id, path, line_no,
         regexp_replace(regexp_replace(value, '^\x{feff}', ''), '\r$', '') AS line
  FROM text_lines
), arr AS (
  SELECT line_id, path, line_no, regexp_extract_all(line,
    '[^\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS ws
  FROM lines
), toks AS (
  SELECT line_id, path, line_no, (i - 1)::INTEGER AS position, ws[i] AS word
  FROM arr, range(1, len(ws) + 1) r(i)
)
"""

WORD_COUNT_PER_FILE_SQL = _TOKENS_CTE + "SELECT path, word, count(*)::BIGINT AS n FROM toks GROUP BY path, word"


def top_words_per_file(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each file, ties by word; ``rank`` 1..k."""
    counts = word_count_per_file(spark, tables_dir)
    best = ranking.top_k_per_group(counts, "path", [F.col("n").desc(), F.col("word")], k)
    return best.select("path", F.col("rank").cast("int"), "word", "n")


TOP_WORDS_PER_FILE_SQL = _TOKENS_CTE + """
, c AS (SELECT path, word, count(*)::BIGINT AS n FROM toks GROUP BY path, word)
SELECT path, rank::INTEGER AS rank, word, n FROM (
  SELECT path, word, n, row_number() OVER (PARTITION BY path ORDER BY n DESC, word) AS rank FROM c
) WHERE rank <= 10
"""


def plain_words(lines: DataFrame) -> DataFrame:
    """One row per word occurrence as ``plain_word`` reads it, next to the line's other columns."""
    found = corpus_tokens(lines).drop("position").withColumn("word", plain_word("word"))
    return found.where("word != ''")


def file_keywords_job(spark: SparkSession, text_dir: str, output_dir: str, k: int = 10, *, keyed: bool = False) -> DataFrame:
    """Write the ``k`` most characteristic words of every text file of a folder: ``path, rank, word, n, score``.

    A word scores high in a file that uses it much (``n`` of all the file's
    words) while few files have it: ``n / all words * ln(files / files with the
    word)``, rounded to 9 decimals; ties go by word. ``path`` is the location of
    the file, or with ``keyed`` the key under which ``write_text_per_key`` wrote
    it. The counts per file are stored in ``output_dir/counts``, the result in
    ``output_dir/keywords``.
    """
    words = plain_words(spread_small_input(read_text_per_file(spark, text_dir, keyed=keyed)))
    counts = saved(aggregate.count_per_key(words, ["path", "word"]), f"{output_dir}/counts")
    sizes = counts.groupBy("path").agg(F.sum("n").alias("size"))
    shared = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    all_files = sizes.agg(F.count(F.lit(1))).scalar()
    score = F.round(F.col("n") / F.col("size") * F.ln(all_files / F.col("files")), 9)
    scored = counts.join(sizes, "path").join(shared, "word").withColumn("score", score)
    best = ranking.top_k_per_group(scored, "path", [F.col("score").desc(), F.col("word")], k)
    return saved(best.select("path", F.col("rank").cast("int"), "word", "n", "score"), f"{output_dir}/keywords")


FILE_KEYWORDS_SQL = _TOKENS_CTE + r"""
, w AS (SELECT path, lower(regexp_replace(word, '^[^\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+$', '', 'g')) AS word FROM toks)
, c AS (SELECT path, word, count(*)::BIGINT AS n FROM w WHERE word <> '' GROUP BY path, word)
, s AS (
  SELECT path, word, n, round(n / sum(n) OVER (PARTITION BY path)
         * ln((SELECT count(DISTINCT path) FROM c) / count(*) OVER (PARTITION BY word)), 9) AS score
  FROM c
)
SELECT path, rank::INTEGER AS rank, word, n, score FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS rank FROM s
) WHERE rank <= 10
"""


def corpus_spelling_suggestions(spark: SparkSession, tables_dir: str, ratio: int = 100) -> DataFrame:
    """Rare words of the corpus with the far more frequent word they may be a misspelling of."""
    words = plain_words(_lines(spark, tables_dir).select("value")).select("word")
    return frequent_neighbours(saved(count_words(words), fresh_dir(spark, "plain_words")), ratio)


def composite_tokenize_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same tokenize-and-count step over corpus lines and conversation
    turns, each result labelled with its source."""
    lines = _lines(spark, tables_dir).transform(tokenize_and_count, "value")
    turns = spread_small_input(read_table(spark, tables_dir, "conversations")).transform(tokenize_and_count, "text")
    return lines.select(F.lit("text_lines").alias("source"), "word", "n").unionByName(
        turns.select(F.lit("conversations").alias("source"), "word", "n")
    )


COMPOSITE_TOKENIZE_COUNT_SQL = r"""
WITH src AS (
  SELECT 'text_lines' AS source, value AS t FROM text_lines
  UNION ALL SELECT 'conversations', text FROM conversations
), toks AS (
  SELECT source, unnest(regexp_extract_all(
    regexp_replace(regexp_replace(t, '^\x{feff}', ''), '\r$', ''),
    '[^\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS word
  FROM src
)
SELECT source, word, count(*)::BIGINT AS n FROM toks GROUP BY source, word
"""


def word_bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each pair of adjacent tokens within a line."""
    arr = corpus_lines(_lines(spark, tables_dir)).select(tokens(F.col("line")).alias("ws"))
    pairs = arr.select("ws", F.posexplode("ws").alias("i", "first")).select(
        "first", F.get(F.col("ws"), F.col("i") + 1).alias("second")
    ).where(F.col("second").isNotNull())
    return aggregate.count_per_key(pairs, ["first", "second"])


WORD_BIGRAM_COUNTS_SQL = _TOKENS_CTE + """
, pairs AS (
  SELECT word AS first, lead(word) OVER (PARTITION BY line_id ORDER BY position) AS second FROM toks
)
SELECT first, second, count(*)::BIGINT AS n FROM pairs WHERE second IS NOT NULL GROUP BY first, second
"""


def distinct_words_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct tokens and of token occurrences."""
    counts = count_words(corpus_tokens(_lines(spark, tables_dir)).select("word"))
    return counts.agg(F.count(F.lit(1)).alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"))


DISTINCT_WORDS_EXACT_SQL = _TOKENS_CTE + """
SELECT count(DISTINCT word)::BIGINT AS words, count(*)::BIGINT AS tokens FROM toks
"""


def distinct_words_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the number of distinct tokens."""
    toks = corpus_tokens(_lines(spark, tables_dir)).select("word")
    return sketches.distinct_estimate(toks, "word", rsd, name="words")


def vocabulary_summaries_job(spark: SparkSession, lines: DataFrame, output_dir: str) -> DataFrame:
    """Write one summary per file to a table: ``path, tokens, sketch``.

    The sketch stands for the file's distinct words. Sketches of several files
    merge into that of all of them, so totals of any group of files, also of
    tables written at different times, need no second look at the text.
    """
    # A line without words keeps its file in the table.
    words = corpus_lines(lines).select("path", F.explode_outer(tokens("line")).alias("word"))
    counts = words.groupBy("path", "word").agg(F.count("word").alias("n"))
    return saved(counts.groupBy("path").agg(F.sum("n").alias("tokens"), sketches.distinct_sketch("word").alias("sketch")), output_dir)


def vocabulary_rollup(summaries: DataFrame) -> DataFrame:
    """Distinct words (estimated) and tokens per file, folder and in all, from stored summaries.

    Returns ``level, name, words, tokens``; a folder is named by the path before
    its last ``/``, and the whole corpus by an empty text.
    """
    folder = F.regexp_extract("path", r"(?s)\A(.*)/", 1)
    levels = F.array(*[F.struct(F.lit(level).alias("level"), name.alias("name")) for level, name in
                       (("file", F.col("path")), ("folder", folder), ("corpus", F.lit("")))])
    return summaries.select(F.inline(levels), "tokens", "sketch").groupBy("level", "name").agg(
        sketches.merged_distinct("sketch").alias("words"), F.sum("tokens").alias("tokens")
    )


def corpus_vocabulary_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vocabulary_rollup(vocabulary_summaries_job(spark, _lines(spark, tables_dir), fresh_dir(spark, "vocabulary")))


def top_words_approx(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Estimated ``k`` most frequent tokens from a mergeable frequent-items
    sketch; count error at most about 3.5/65536 of all tokens."""
    toks = corpus_tokens(_lines(spark, tables_dir)).select("word")
    return sketches.frequent_items(toks, "word", k, item="word", count="n_est")


def word_classes_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: what stands between single spaces, and how much of it is letters and digits only.

    Pieces that are empty or hold only white space (tabs, no-break spaces) do not count.
    """
    pieces = corpus_lines(_lines(spark, tables_dir)).select("path", F.explode(split_literal(F.col("line"), " ")).alias("piece"))
    pieces = drop_space_only(drop_empty(pieces, "piece"), "piece")
    return pieces.groupBy("path").agg(F.count(F.lit(1)).alias("pieces"), F.count_if(is_alnum("piece")).alias("alphanumeric"))


WORD_CLASSES_PER_FILE_SQL = rf"""
WITH p AS (
  SELECT path, unnest(string_split(regexp_replace(regexp_replace(value, '^\x{{feff}}', ''), '\r$', ''), ' ')) AS piece
  FROM text_lines
)
SELECT path, count(*)::BIGINT AS pieces, count(*) FILTER (WHERE regexp_full_match(piece, '[\p{{L}}\p{{N}}]+'))::BIGINT AS alphanumeric
FROM p WHERE piece <> '' AND NOT regexp_full_match(piece, '[{WHITESPACE_CLASS}]+') GROUP BY path
"""


# ---------------------------------------------------------------------------
# per-occurrence outputs


def word_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence with its length in code points, carried through
    a one-field wrapper record."""
    toks = corpus_tokens(_lines(spark, tables_dir)).select("line_id", "position", "word")
    wrapped = wrap_record(toks, "word", into="rec")
    return wrapped.select(
        "line_id",
        F.col("position").cast("int"),
        F.col("rec.value").alias("word"),
        F.length(F.col("rec.value")).alias("length"),
    )


WORD_LENGTHS_SQL = _TOKENS_CTE + """
SELECT line_id, position, word, length(word)::INTEGER AS length FROM toks
"""


def words_keyed_by_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence keyed by its first code point; nothing grouped."""
    toks = corpus_tokens(_lines(spark, tables_dir))
    return toks.select("line_id", F.col("position").cast("int"), first_char(F.col("word")).alias("key"), "word")


WORDS_KEYED_BY_INITIAL_SQL = _TOKENS_CTE + """
SELECT line_id, position, substring(word, 1, 1) AS key, word FROM toks
"""


def inverted_index_job(spark: SparkSession, lines: DataFrame, output_dir: str) -> DataFrame:
    """For each (word, path), the ascending distinct line numbers holding the
    word; written as a Parquet table at ``output_dir`` and read back."""
    toks = corpus_tokens(lines).select("word", "path", "line_no")
    index = toks.groupBy("word", "path").agg(F.array_sort(F.collect_set("line_no")).alias("line_nos"))
    index.write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inverted_index_job(spark, _lines(spark, tables_dir), fresh_dir(spark, "inverted_index"))


INVERTED_INDEX_SQL = _TOKENS_CTE + """
SELECT word, path, list_sort(list(DISTINCT line_no)) AS line_nos FROM toks GROUP BY word, path
"""


# ---------------------------------------------------------------------------
# line-level jobs


def copy_non_empty_lines_job(spark: SparkSession, lines_path: str, output_dir: str) -> DataFrame:
    """Copy every non-empty corpus line to the text folder ``output_dir``.

    White-space-only lines are kept as they are. Returns ``line_id, line``.
    """
    lines = spark.read.schema(TEXT_LINES).parquet(lines_path)
    kept = drop_empty(corpus_lines(lines).select("line_id", "line"), "line")
    write_text(kept.select("line"), output_dir)
    return kept


def copy_non_empty_line_files(spark: SparkSession, text_paths: str | list[str], output_dir: str) -> None:
    """Copy the non-empty lines of text files to the text folder ``output_dir``."""
    write_text(drop_empty(read_text(spark, text_paths), "value"), output_dir)


def copy_non_empty_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copy_non_empty_lines_job(
        spark, table_path(tables_dir, "text_lines"), fresh_dir(spark, "copy_non_empty_lines")
    )


COPY_NON_EMPTY_LINES_SQL = r"""
SELECT line_id, line FROM (
  SELECT line_id, regexp_replace(regexp_replace(value, '^\x{feff}', ''), '\r$', '') AS line FROM text_lines
) WHERE line <> ''
"""


def text_line_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact line texts that occur in at least two rows, with their counts."""
    lines = corpus_lines(_lines(spark, tables_dir)).select("line")
    return aggregate.count_per_key(lines, "line").where(F.col("n") >= 2)


TEXT_LINE_FREQUENCY_SQL = r"""
SELECT line, count(*)::BIGINT AS n FROM (
  SELECT regexp_replace(regexp_replace(value, '^\x{feff}', ''), '\r$', '') AS line FROM text_lines
) GROUP BY line HAVING count(*) >= 2
"""


def line_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: line count, empty lines, longest and mean line length."""
    lines = corpus_lines(_lines(spark, tables_dir)).select("path", F.length("line").alias("len"))
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("len") == 0, True)).alias("empty_lines"),
        F.max("len").alias("max_length"),
        F.avg("len").alias("mean_length"),
    )


LINE_LENGTH_STATS_SQL = r"""
SELECT path, count(*)::BIGINT AS lines, count(*) FILTER (WHERE len = 0)::BIGINT AS empty_lines,
       max(len)::INTEGER AS max_length, avg(len)::DOUBLE AS mean_length
FROM (SELECT path, length(regexp_replace(regexp_replace(value, '^\x{feff}', ''), '\r$', '')) AS len
      FROM text_lines)
GROUP BY path
"""


def text_line_quarantine_job(
    spark: SparkSession, lines: DataFrame, output_dir: str, max_length: int = 10_000
) -> DataFrame:
    """Split corpus rows into a clean table and a quarantine table in one pass.

    They are the folders ``rejected=false`` and ``rejected=true`` of ``output_dir``.

    A line with U+FFFD is rejected as ``replacement_char``; otherwise a line
    longer than ``max_length`` code points as ``too_long``. Returns the
    quarantine table (``line_id, path, line_no, reason``).
    """
    checked = corpus_lines(lines).withColumn(
        "reason",
        F.when(F.col("line").contains("�"), F.lit("replacement_char")).when(
            F.length("line") > max_length, F.lit("too_long")
        ),
    )
    checked = checked.withColumn("rejected", F.col("reason").isNotNull())
    checked.write.partitionBy("rejected").parquet(output_dir)
    written = spark.read.schema(checked.schema).parquet(output_dir)
    return written.where("rejected").select("line_id", "path", "line_no", "reason")


def text_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_line_quarantine_job(spark, _lines(spark, tables_dir), fresh_dir(spark, "text_line_quarantine"))


TEXT_LINE_QUARANTINE_SQL = r"""
SELECT line_id, path, line_no,
       CASE WHEN contains(line, chr(65533)) THEN 'replacement_char' ELSE 'too_long' END AS reason
FROM (SELECT line_id, path, line_no,
             regexp_replace(regexp_replace(value, '^\x{feff}', ''), '\r$', '') AS line FROM text_lines)
WHERE contains(line, chr(65533)) OR length(line) > 10000
"""


def text_file_roundtrip_job(spark: SparkSession, lines: DataFrame, output_dir: str) -> DataFrame:
    """Write one text file per corpus path (lines in ``line_no`` order, one
    trailing U+000D removed) and read the files back as ``path, line``."""
    prepared = lines.select("path", "line_no", strip_line_marks(F.col("value"), bom=False).alias("line"))
    write_text_per_key(prepared, output_dir, key="path", line="line", order="line_no")
    return read_text_per_file(spark, output_dir, keyed=True).select("path", F.col("value").alias("line"))


def text_file_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_file_roundtrip_job(spark, _lines(spark, tables_dir), fresh_dir(spark, "text_file_roundtrip"))


TEXT_FILE_ROUNDTRIP_SQL = r"""
SELECT path, regexp_replace(value, '\r$', '') AS line FROM text_lines
"""


# ---------------------------------------------------------------------------
# samples and top-k with logs


def _write_log(df: DataFrame, text, log_dir: str) -> None:
    write_text(df.select(text.alias("line")), log_dir)


def sample_text_lines(spark: SparkSession, tables_dir: str, k: int = 10, seed: int | None = None) -> DataFrame:
    """Uniform sample of ``k`` non-empty corpus rows, logged with a prefix.

    The sample is stored once and both the log and the result read it.
    """
    base = fresh_dir(spark, "sample_text_lines")
    kept = drop_empty(corpus_lines(_lines(spark, tables_dir)).select("line_id", "line"), "line")
    ranking.sample_fixed(kept, k, ["line_id"], seed).write.parquet(f"{base}/sample")
    sample = spark.read.parquet(f"{base}/sample")
    _write_log(sample, with_prefix("Fixed first 10 lines: ", F.col("line")), f"{base}/log")
    return sample


def sample_text_words(spark: SparkSession, tables_dir: str, k: int = 10, seed: int | None = None) -> DataFrame:
    """Uniform sample of ``k`` token occurrences (line_id, position), logged."""
    base = fresh_dir(spark, "sample_text_words")
    toks = corpus_tokens(_lines(spark, tables_dir)).select("line_id", F.col("position").cast("int"), "word")
    ranking.sample_fixed(toks, k, ["line_id", "position"], seed).write.parquet(f"{base}/sample")
    sample = spark.read.parquet(f"{base}/sample")
    _write_log(sample, with_prefix("Word: ", F.col("word")), f"{base}/log")
    return sample


def top_words_space_split(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Split lines at every single space (empty pieces kept), count pieces and
    keep the ``k`` most frequent, ties by word; each row is logged."""
    base = fresh_dir(spark, "top_words_space_split")
    lines = corpus_lines(_lines(spark, tables_dir)).select("line")
    pieces = lines.select(F.explode(split_literal(F.col("line"), " ")).alias("word"))
    best = ranking.top_k(count_words(pieces), [F.col("n").desc(), F.col("word")], k)
    best.select(F.col("rank").cast("int"), "word", "n").write.parquet(f"{base}/top")
    top = spark.read.parquet(f"{base}/top")
    _write_log(top, with_prefix("PCollection word count: ", count_line(F.col("word"), F.col("n"))), f"{base}/log")
    return top


TOP_WORDS_SPACE_SPLIT_SQL = r"""
WITH pieces AS (
  SELECT unnest(string_split(regexp_replace(regexp_replace(value, '^\x{feff}', ''), '\r$', ''), ' ')) AS word
  FROM text_lines
), c AS (SELECT word, count(*)::BIGINT AS n FROM pieces GROUP BY word)
SELECT rank::INTEGER AS rank, word, n FROM (
  SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank FROM c
) WHERE rank <= 100
"""


# ---------------------------------------------------------------------------
# user-written generator


def split_on_delimiter(line: str, delimiter: str):
    """User generator: the pieces of ``line`` split on a literal delimiter,
    left to right without overlap, empty pieces kept, with their positions."""
    if not delimiter:
        raise ValueError("delimiter must be a non-empty string")
    for position, piece in enumerate(line.split(delimiter)):
        yield position, piece


def user_table_function_split(spark: SparkSession, tables_dir: str, delimiter: str = ", ") -> DataFrame:
    """Run the user generator ``split_on_delimiter`` over every corpus line."""
    if not delimiter:
        raise ValueError("delimiter must be a non-empty string")
    lines = corpus_lines(_lines(spark, tables_dir)).select("line_id", "line")
    return user_generator(
        lines, split_on_delimiter, "line", ["line_id"],
        [("position", T.IntegerType()), ("piece", T.StringType())], delimiter,
    )


USER_TABLE_FUNCTION_SPLIT_SQL = r"""
WITH l AS (
  SELECT line_id, string_split(regexp_replace(regexp_replace(value, '^\x{feff}', ''), '\r$', ''), ', ') AS ps
  FROM text_lines
)
SELECT line_id, (i - 1)::INTEGER AS position, ps[i] AS piece FROM l, range(1, len(ps) + 1) r(i)
"""
