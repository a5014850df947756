"""Corpus jobs against DuckDB oracles and properties of the tokenizer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowflow.functions.text import TOKEN_PATTERN
from rowflow.plans import corpus
from tests.conftest import assert_same, rows_of, sql_rows

ORACLE_JOBS = [
    (corpus.word_count, corpus.WORD_COUNT_SQL),
    (corpus.word_count_documents, corpus.WORD_COUNT_DOCUMENTS_SQL),
    (corpus.word_count_per_file, corpus.WORD_COUNT_PER_FILE_SQL),
    (corpus.top_words_per_file, corpus.TOP_WORDS_PER_FILE_SQL),
    (corpus.composite_tokenize_count, corpus.COMPOSITE_TOKENIZE_COUNT_SQL),
    (corpus.word_bigram_counts, corpus.WORD_BIGRAM_COUNTS_SQL),
    (corpus.distinct_words_exact, corpus.DISTINCT_WORDS_EXACT_SQL),
    (corpus.word_classes_per_file, corpus.WORD_CLASSES_PER_FILE_SQL),
    (corpus.word_lengths, corpus.WORD_LENGTHS_SQL),
    (corpus.words_keyed_by_initial, corpus.WORDS_KEYED_BY_INITIAL_SQL),
    (corpus.inverted_index, corpus.INVERTED_INDEX_SQL),
    (corpus.copy_non_empty_lines, corpus.COPY_NON_EMPTY_LINES_SQL),
    (corpus.text_line_frequency, corpus.TEXT_LINE_FREQUENCY_SQL),
    (corpus.line_length_stats, corpus.LINE_LENGTH_STATS_SQL),
    (corpus.text_line_quarantine, corpus.TEXT_LINE_QUARANTINE_SQL),
    (corpus.text_file_roundtrip, corpus.TEXT_FILE_ROUNDTRIP_SQL),
    (corpus.top_words_space_split, corpus.TOP_WORDS_SPACE_SPLIT_SQL),
    (corpus.user_table_function_split, corpus.USER_TABLE_FUNCTION_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_JOBS, ids=[j.__name__ for j, _ in ORACLE_JOBS])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_oracle(spark, job, sql, which, request):
    tables = request.getfixturevalue("sf001" if which == "sf0.01" else "odd")
    assert_same(job(spark, tables), tables, sql)


def test_distinct_words_approx_within_bound(spark, sf001):
    est = corpus.distinct_words_approx(spark, sf001).collect()[0]["words"]
    exact = sql_rows(sf001, corpus.DISTINCT_WORDS_EXACT_SQL)[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_top_words_approx_within_bound(spark, sf001):
    got = {r["word"]: r["n_est"] for r in corpus.top_words_approx(spark, sf001).collect()}
    exact = dict((w, n) for w, n, _ in sql_rows(sf001, corpus.WORD_COUNT_SQL))
    total = sum(exact.values())
    assert len(got) == min(100, len(exact))
    for w, n in got.items():
        assert abs(n - exact[w]) <= 0.001 * total
    for w, n in exact.items():
        if n > 0.005 * total:
            assert w in got
    worst_listed = min(exact[w] for w in got)
    best_unlisted = max((n for w, n in exact.items() if w not in got), default=0)
    assert worst_listed >= best_unlisted - 0.002 * total


def test_equally_frequent_words_fill_the_list(spark):
    from rowflow.operators.sketches import frequent_items

    words = spark.range(300_000).select(F.col("id").cast("string").alias("w"))
    got = frequent_items(words, "w", 100).collect()
    assert len({r[0] for r in got}) == 100 and all(r[1] <= 300 for r in got)


def test_jobs_start_from_text_files(spark, tmp_path):
    source, counted, copied = tmp_path / "in.txt", str(tmp_path / "counted"), str(tmp_path / "copied")
    source.write_bytes("oak elm oak\r\n\n  \nelm".encode())
    assert rows_of(corpus.word_count_files(spark, str(source), counted)) == [("elm", 2, "elm: 2"), ("oak", 2, "oak: 2")]
    corpus.copy_non_empty_line_files(spark, str(source), copied)
    assert sorted(r[0] for r in spark.read.text(copied).collect()) == ["  ", "elm", "oak elm oak"]


def test_sampled_words_are_logged(spark, sf001):
    from glob import glob

    words = corpus.sample_text_words(spark, sf001)
    (path,) = {r[0].removeprefix("file:").rpartition("/sample/")[0] for r in words.select(F.input_file_name()).collect()}
    logged = spark.read.text(f"/{path.lstrip('/')}/log")
    assert glob(f"/{path.lstrip('/')}/log/part-*")
    assert sorted(r[0] for r in logged.collect()) == sorted(f"Word: {r['word']}" for r in words.collect())


def test_samples_are_whole_rows_of_the_input(spark, sf001):
    lines = corpus.sample_text_lines(spark, sf001, seed=7)
    got = rows_of(lines)
    assert len(got) == 10 and len({r[0] for r in got}) == 10
    source = set(sql_rows(sf001, corpus.COPY_NON_EMPTY_LINES_SQL))
    assert set(got) <= source
    words = rows_of(corpus.sample_text_words(spark, sf001, seed=7))
    assert len(words) == 10 and len({(r[0], r[1]) for r in words}) == 10
    occurrences = set(sql_rows(sf001, corpus._TOKENS_CTE + "SELECT line_id, position, word FROM toks"))
    assert set(words) <= occurrences


def test_tokens_match_python_split(spark):
    # Made-up lines covering every separator character and odd spacing.
    texts = ["", " ", " a  b ", "a b\u001cc　d", "x\ty\r\nz", "The the the,", " e f"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.regexp_extract_all("t", F.lit(TOKEN_PATTERN), 0)).collect()]
    assert got == [t.split() for t in texts]


def test_split_literal_keeps_empty_pieces(spark):
    from rowflow.functions.text import split_literal

    df = spark.createDataFrame([(" a  b ",), ("",), ("a.b",)], "t string")
    got = [r[0] for r in df.select(split_literal(F.col("t"), " ")).collect()]
    assert got[0] == ["", "a", "", "b", ""] and got[1] == [""]
    assert df.select(split_literal(F.col("t"), ".")).collect()[2][0] == ["a", "b"]
    with pytest.raises(ValueError):
        split_literal(F.col("t"), "")


def test_words_per_file_are_counted_in_tasks_of_a_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus, "LINES_PER_TASK", 100)
    made = spark.range(3_000).selectExpr(
        "id AS line_id", "concat('f', id % 3) AS path", "id AS line_no", "concat('oak w', id % 7) AS value"
    )
    made.coalesce(1).write.parquet(str(tmp_path / "text_lines.parquet"))
    counted = corpus.word_count_per_file(spark, str(tmp_path))
    assert "REPARTITION_BY_NUM" in counted._jdf.queryExecution().executedPlan().toString()
    found = {(r["path"], r["rank"]): (r["word"], r["n"]) for r in corpus.top_words_per_file(spark, str(tmp_path)).collect()}
    assert len(found) == 3 * 8 and found["f0", 1] == ("oak", 1_000) and found["f0", 2] == ("w0", 143)
