"""Suggestions for rare words against a comparison of all pairs, and sessions that late rides join."""

from __future__ import annotations

import datetime as dt
import random

from rowflow.operators.similar import frequent_neighbours
from rowflow.plans import corpus
from rowflow.streaming import jobs


def _one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def test_suggestions_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 5))) for _ in range(150)} | {"x"}
    for size in (31, 32, 33, 34, 35, 70, 1_000):  # around the length from which words meet in halves
        base = "".join(rng.choices("abcdé", k=size))
        words.add(base)
        for at in (0, 1, size // 2 - 1, size // 2, size - 1):
            words |= {base[:at] + base[at + 1 :], base[:at] + "ö" + base[at:], base[:at] + "ö" + base[at + 1 :], base[: at] + "öö" + base[at:]}
    counts = [(w, rng.choice([1, 2, 3, 100, 200, 200, 1000])) for w in sorted(words)]
    expected = set()
    for w, n in counts:
        close = [(-m, v) for v, m in counts if m >= 100 * n and _one_edit(w, v)]
        if close:
            expected.add((w, n, min(close)[1], -min(close)[0]))
    assert {tuple(r) for r in frequent_neighbours(spark.createDataFrame(counts, "word string, n long")).collect()} == expected
    assert len({len(e[0]) for e in expected}) > 12


def test_suggestions_of_the_corpus_are_frequent(spark, sf001):
    found = corpus.corpus_spelling_suggestions(spark, sf001).collect()
    assert found and all(r.suggestion_n >= 100 * r.n and _one_edit(r.word, r.suggestion) for r in found)


def test_a_late_ride_joins_two_sessions(spark, tmp_path):
    schema = "line_id long, file string, line_no long, arrived_at timestamp_ntz, value string"

    def land(number: int, *times: str) -> set:
        day = dt.datetime(2026, 3, 1)
        line = "1,{0},{0},1,1.00,1,N,7,8,1,1.00,0.00,0.00,0.00,0.00,0.00,1.00,0.00"
        rows = [(number * 100 + i, "f", int(t[-5:].replace(":", "")), day, line.format(f"2026-03-{t}:00")) for i, t in enumerate(times)]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(str(tmp_path / "landing"))
        jobs.start_ride_zone_sessions(spark, str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "checkpoint")).awaitTermination()
        got = jobs.read_ride_zone_sessions(spark, str(tmp_path / "table")).collect()
        return {(f"{r.session_start:%d %H:%M}", f"{r.session_end:%d %H:%M}", r.rides) for r in got}

    assert land(1, "01 10:00", "01 10:20", "01 11:00") == {("01 10:00", "01 10:20", 2), ("01 11:00", "01 11:00", 1)}
    assert land(2, "01 10:40", "01 10:10", "01 23:50", "01 10:00") == {("01 10:00", "01 11:00", 5), ("01 23:50", "01 23:50", 1)}
    assert land(3, "02 00:10", "01 12:00") == {("01 10:00", "01 11:00", 5), ("01 12:00", "01 12:00", 1), ("01 23:50", "02 00:10", 2)}
