"""Ranks, peaks and mergeable summaries against plain versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from rowflow.operators.sweeps import peak_overlap, with_rank
from rowflow.plans import corpus, rides
from tests.conftest import assert_same, sql_rows

DAY = dt.datetime(2026, 3, 1)


@pytest.mark.parametrize("job,sql", [
    (rides.ride_zone_peak_overlap, rides.RIDE_ZONE_PEAK_OVERLAP_SQL), (rides.ride_cost_rank, rides.RIDE_COST_RANK_SQL),
], ids=["peak", "rank"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, job, sql, which, request):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def test_rank_counts_the_greater_values(spark):
    rng = random.Random(1)
    values = [(i, rng.choice([None, *range(-20, 20)])) for i in range(400)]
    got = with_rank(spark.createDataFrame(values, "id int, v int").repartition(7), "v")
    known = [v for _, v in values if v is not None]
    assert {r.id: r["rank"] for r in got.collect()} == {i: 1 + sum(o > v for o in known) for i, v in values if v is not None}


def test_peak_equals_a_look_at_every_minute(spark):
    rng = random.Random(2)
    spans = []
    for _ in range(150):
        a = DAY + dt.timedelta(minutes=10 * rng.randrange(600))
        spans.append((rng.choice([1, 1, 2, None]), a, rng.choice([None, a + dt.timedelta(minutes=10 * rng.randrange(-5, 400))])))
    spans.append((3, DAY, DAY + dt.timedelta(days=2)))
    spans.append((3, DAY + dt.timedelta(days=1, hours=5), DAY + dt.timedelta(days=1, hours=5)))
    got = {(r.zone, r.day): (r.peak, r.peak_at) for r in peak_overlap(spark.createDataFrame(spans, "zone int, a timestamp_ntz, b timestamp_ntz"), ["zone"], "a", "b").collect()}
    real = [s for s in spans if s[2] and s[2] > s[1]]
    expected = {}
    for zone, day in {(z, a.date()) for z, a, _ in real}:
        minutes = [dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=10 * i) for i in range(144)]
        counts = [sum(z == zone and a <= t < b for z, a, b in real) for t in minutes]
        expected[zone, day] = (max(counts), minutes[counts.index(max(counts))])
    assert got == expected


def test_vocabulary_estimates_lie_near_the_exact_numbers(spark, sf001):
    got = {(r.level, r.name): (r.words, r.tokens) for r in corpus.corpus_vocabulary_rollup(spark, sf001).collect()}
    words = "SELECT {name}, count(DISTINCT word)::BIGINT, count(word)::BIGINT FROM (SELECT DISTINCT path FROM text_lines) LEFT JOIN toks USING (path) GROUP BY 1"
    for level, name in (("file", "path"), ("folder", "regexp_extract(path, '^(.*)/', 1)"), ("corpus", "''")):
        exact = sql_rows(sf001, corpus._TOKENS_CTE + words.format(name=name))
        assert {n for lvl, n in got if lvl == level} == {n for n, _, _ in exact}
        for name, distinct, total in exact:
            assert got[level, name][1] == total and abs(got[level, name][0] - distinct) <= 0.04 * distinct


def test_summaries_written_apart_merge_and_empty_files_stay(spark, tmp_path):
    schema = "line_id long, path string, line_no long, value string"
    first = corpus.vocabulary_summaries_job(spark, spark.createDataFrame([(1, "a/x", 1, "one two one"), (2, "top", 1, " ")], schema), str(tmp_path / "1"))
    second = corpus.vocabulary_summaries_job(spark, spark.createDataFrame([(3, "a/y", 1, "two three")], schema), str(tmp_path / "2"))
    got = {(r.level, r.name): (round(r.words), r.tokens) for r in corpus.vocabulary_rollup(first.unionByName(second)).collect()}
    assert got == {
        ("file", "a/x"): (2, 3), ("file", "a/y"): (2, 2), ("file", "top"): (0, 0),
        ("folder", "a"): (3, 5), ("folder", ""): (0, 0), ("corpus", ""): (3, 5),
    }
