"""Operators on small built inputs: golden cases, edge cases of each rule,
properties against plain Python, and the shape of the physical plans."""

from __future__ import annotations

import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowflow.functions.text import split_literal, tokens
from rowflow.operators import aggregate, ranking, rows, udfs
from rowflow.operators.records import records_equal, render_record
from rowflow.plans.corpus import corpus_tokens, count_words, word_count_job
from rowflow.sources.literal import int_range, literal_table
from rowflow.sources.text import read_text, write_text
from tests.conftest import rows_of

PLANT_SCHEMA = "icon string, name string, duration string"
PLANTS = [
    ("🫛", "Snap Pea", "annual"),
    ("🧅", "Shallot", "biennial"),
    ("🫒", "Olive", "perennial"),
    ("🍇", "Muscat", "perennial"),
]
BASKET = ["🫛", "🫛", "🍇", "🧅", "🫛", "🍇"]
NOTE = "on wet days the hens stay in and on dry days the hens go out and out they stay"


def _names(df):
    return sorted(r["name"] for r in df.collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# ---------------------------------------------------------------------------
# golden cases


def _text_lines(spark, texts):
    return spark.createDataFrame(
        [(i, "f.txt", i + 1, t) for i, t in enumerate(texts)], "line_id long, path string, line_no long, value string"
    )


def test_word_count_file_to_file(spark, tmp_path):
    src = str(tmp_path / "lines")
    _text_lines(spark, ["hello world hello"]).write.parquet(src)
    out = str(tmp_path / "out")
    got = rows_of(word_count_job(spark, src, out))
    assert got == [("hello", 2, "hello: 2"), ("world", 1, "world: 1")]
    written = sorted(r[0] for r in read_text(spark, out).collect())
    assert written == ["hello: 2", "world: 1"]


def test_word_count_of_several_lines(spark):
    lines = ["rain and wind", "", "wind  and more wind", "sun"]
    got = {r["word"]: r["n"] for r in count_words(corpus_tokens(_text_lines(spark, lines))).collect()}
    assert got == {"rain": 1, "and": 2, "wind": 3, "more": 1, "sun": 1}


def test_space_split_top_words(spark):
    df = spark.createDataFrame([(NOTE,)], "line string")
    pieces = df.select(F.explode(split_literal(F.col("line"), " ")).alias("word"))
    assert pieces.count() == len(NOTE.split(" "))
    top = ranking.top_k(count_words(pieces), [F.col("n").desc(), F.col("word")], 3).collect()
    assert [(r["word"], r["n"]) for r in top] == [("and", 2), ("days", 2), ("hens", 2)]


def test_word_lengths_and_keys(spark):
    tools = literal_table(spark, ["rake", "hoe", "spade", "shears"], "value string")
    wrapped = rows.wrap_record(tools, "value", into="rec")
    assert [r[0] for r in wrapped.select(F.length("rec.value")).collect()] == [4, 3, 5, 6]
    keyed = rows.with_key(tools, F.substring("value", 1, 1))
    assert [r["key"] for r in keyed.collect()] == ["r", "h", "s", "s"]


def test_evens_doubled_and_times_three(spark):
    evens = rows.keep_even(int_range(spark, 11, 17, inclusive=True), "value")
    assert [r[0] for r in rows.multiply(evens, "value", 2).collect()] == [24, 28, 32]
    assert [r[0] for r in rows.multiply(int_range(spark, -1, 3), "value", 3).collect()] == [-3, 0, 3, 6]


def test_global_combiners(spark):
    nums = literal_table(spark, [8, -2, 15], "value long")
    assert aggregate.sum_all(nums, "value").first()[0] == 21
    assert aggregate.mean_all(nums, "value").first()[0] == 7.0
    assert aggregate.min_all(nums, "value").first()[0] == -2


def test_basket_counts(spark):
    basket = literal_table(spark, BASKET, "value string")
    assert aggregate.count_all(basket).first()[0] == 6
    assert dict(rows_of(aggregate.count_per_element(basket))) == {"🫛": 3, "🍇": 2, "🧅": 1}
    beds = literal_table(spark, [("north", 4), ("south", 1), ("north", 6), ("south", 7), ("east", 0)], "key string, value long")
    assert dict(rows_of(aggregate.count_per_key(beds, "key"))) == {"north": 2, "south": 2, "east": 1}
    assert dict(rows_of(aggregate.sum_per_key(beds, "key", "value"))) == {"north": 10, "south": 8, "east": 0}


def test_record_compare_and_render(spark):
    pairs = spark.createDataFrame(
        [("🍇", "Muscat", "perennial", "🍇", "Muscat", "perennial"),
         ("🍇", "Muscat", "perennial", "🧅", "Shallot", "biennial"),
         ("🍇", None, "perennial", "🍇", None, "perennial"),
         ("🍇", None, "perennial", "🍇", "", "perennial")],
        "a string, b string, c string, x string, y string, z string",
    )
    same = [r[0] for r in pairs.select(records_equal([F.col("a"), F.col("b"), F.col("c")],
                                                      [F.col("x"), F.col("y"), F.col("z")])).collect()]
    assert same == [True, False, True, False]
    rendered = pairs.select(render_record(["a", "b"])).first()[0]
    assert rendered == '{"a":"🍇","b":"Muscat"}'


# ---------------------------------------------------------------------------
# edge cases


def test_tokenizer_edges(spark):
    df = spark.createDataFrame([(" a  b ",), ("",), ("a b\u001cc",), (None,)], "t string")
    got = [r[0] for r in df.select(tokens(F.col("t"))).collect()]
    assert got == [["a", "b"], [], ["a", "b", "c"], None]
    assert df.select(F.explode(tokens(F.col("t")))).count() == 5


def test_empty_and_space_lines(spark):
    df = spark.createDataFrame([("",), (" ",), ("be,",)], "t string")
    assert sorted(r[0] for r in rows.drop_empty(df, "t").collect()) == [" ", "be,"]
    assert sorted(r[0] for r in rows.drop_space_only(df, "t").collect()) == ["", "be,"]


def test_empty_input_aggregates(spark):
    empty = spark.createDataFrame([], "k string, v long")
    assert aggregate.count_all(empty).first()[0] == 0
    assert aggregate.sum_all(empty, "v").first()[0] == 0
    assert aggregate.mean_all(empty, "v").first()[0] is None
    assert aggregate.min_all(empty, "v").first()[0] is None
    assert aggregate.count_per_key(empty, "k").count() == 0


def test_null_keys_group_together(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",)], "k string")
    assert rows_of(aggregate.count_per_key(df, "k")) == [("a", 1), (None, 2)]


def test_top_k_breaks_ties(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1)], "w string, n long")
    assert [tuple(r[:2]) for r in ranking.top_k(df, [F.col("n").desc(), F.col("w")], 1).collect()] == [("a", 2)]


@pytest.mark.parametrize("n", [0, 3, 100])
def test_sample_sizes(spark, n):
    df = spark.range(n).withColumnRenamed("id", "row_id")
    got = [r[0] for r in ranking.sample_fixed(df, 10, ["row_id"]).collect()]
    assert len(got) == min(10, n) and len(set(got)) == len(got) and set(got) <= set(range(n))


def test_sample_is_stable_under_repartition(spark):
    df = spark.range(1000).withColumnRenamed("id", "row_id")
    a = rows_of(ranking.sample_fixed(df, 10, ["row_id"], seed=5))
    b = rows_of(ranking.sample_fixed(df.repartition(7), 10, ["row_id"], seed=5))
    assert a == b


def test_samples_are_uniform(spark):
    # 2,000 groups of 20 rows, 5 drawn from each: every place is drawn about 500 times.
    df = spark.range(40_000).selectExpr("id DIV 20 AS g", "id % 20 AS place", "id AS row_id")
    drawn = ranking.sample_per_group(df, "g", 5, ["row_id"], seed=3).groupBy("place").count().collect()
    assert len(drawn) == 20 and all(abs(r["count"] - 500) < 100 for r in drawn)
    rows_ = spark.range(1_000).withColumnRenamed("id", "row_id").coalesce(1).cache()
    seen = [r[0] for seed in range(40) for r in ranking.sample_fixed(rows_, 10, ["row_id"], seed=seed).collect()]
    assert 430 < sum(seen) / len(seen) < 570 and len(set(seen)) > 280


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_time_differences_ignore_the_session_zone(spark, zone):
    from rowflow.functions.times import seconds, seconds_between

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # New York skips the hour from 2:00 on this day.
        df = spark.sql("SELECT timestamp_ntz'2026-03-08 01:30:00' AS a, timestamp_ntz'2026-03-08 03:30:00' AS b")
        got = df.select(seconds_between("a", "b"), seconds_between("b", "a"), F.col("b") - F.col("a") > seconds(7_199)).first()
        assert tuple(got) == (7_200, -7_200, True)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_text_reader_line_ends(spark):
    d = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(d, "part.txt"), "wb") as fh:
        fh.write(b"a\r\nb\n\nc")
    assert [r[0] for r in read_text(spark, d).collect()] == ["a", "b", "", "c"]


def test_text_writer_refuses_existing_folder(spark, tmp_path):
    df = spark.createDataFrame([("x",), (None,)], "v string")
    out = str(tmp_path / "t")
    write_text(df, out)
    assert sorted(r[0] for r in read_text(spark, out).collect()) == ["", "x"]
    with pytest.raises(Exception):
        write_text(df, out)


def test_user_generator_and_combiner(spark):
    df = spark.createDataFrame([(1, "a,b"), (2, ""), (3, None)], "id long, t string")

    def pieces(text, sep):
        for i, p in enumerate(text.split(sep)):
            yield i, p

    got = rows_of(udfs.user_generator(df, pieces, "t", ["id"], [("i", T.IntegerType()), ("p", T.StringType())], ","))
    assert got == [(1, 0, "a"), (1, 1, "b"), (2, 0, "")]
    vals = spark.createDataFrame([("x", 2**40), ("x", 3), ("y", None), ("x", None)], "k string, v long").repartition(3)
    total = rows_of(udfs.combine_per_key(vals, "k", "v", lambda a, b: a + b, T.LongType(), empty=0))
    assert total == [("x", 2**40 + 3), ("y", 0)]


# ---------------------------------------------------------------------------
# properties

TEXT = st.text(alphabet=st.sampled_from(list("ab ,.\t 　 x\u001c")), max_size=30)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_tokens_equal_python_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(tokens(F.col("t"))).collect()] == [t.split() for t in texts]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=8), st.sampled_from([" ", ",", ". ", "a.", "\t"]))
def test_literal_split_equals_python_split(spark, texts, sep):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(split_literal(F.col("t"), sep)).collect()] == [t.split(sep) for t in texts]


def test_word_counts_do_not_depend_on_partitioning(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    a = rows_of(count_words(corpus_tokens(lines).select("word")))
    b = rows_of(count_words(corpus_tokens(lines.repartition(13)).select("word")))
    assert a == b


# ---------------------------------------------------------------------------
# plan shape


def test_plans_use_the_intended_operators(spark, sf001):
    from rowflow.plans import corpus, garden, rides

    counts = spark.createDataFrame([("a", 1)], "w string, n long")
    assert "TakeOrderedAndProject" in _plan(ranking.top_k(counts, [F.col("n").desc()], 5, rank=None))
    assert "TakeOrderedAndProject" in _plan(ranking.sample_fixed(counts, 5, ["w"]))
    assert "WindowGroupLimit" in _plan(corpus.top_words_per_file(spark, sf001))
    assert "WindowGroupLimit" in _plan(rides.sample_rides_per_zone(spark, sf001))
    assert "BroadcastHashJoin" in _plan(garden.plants_filter_membership(spark, sf001))
    assert "BroadcastHashJoin" in _plan(garden.plants_filter_lookup_default(spark, sf001))
    for df in (corpus.word_count_per_file(spark, sf001), rides.ride_revenue_per_zone(spark, sf001),
               garden.harvest_per_duration(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "partial_" in plan


def test_character_class_tests(spark):
    from rowflow.functions.text import is_alnum, is_space

    values = ["", " ", "\t　", "abc1", "ab c", "é9", "be,"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [(r[0], r[1]) for r in df.select(is_space("t"), is_alnum("t")).collect()]
    assert got == [(v.isspace(), v.isalnum()) for v in values]
