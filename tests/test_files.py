"""Jobs that start from text files on disk, and what text files must keep."""

from __future__ import annotations

import math
import re
import shutil
import unicodedata
from collections import Counter

import pytest

from rowflow.plans import corpus, merges, rides
from rowflow.sources.text import BOM, read_text_per_file
from rowflow.streaming import jobs

LINES = "path string, line_no long, value string"


def _write(folder, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(folder)


def test_words_that_start_with_a_byte_order_mark_are_counted_whole(spark, tmp_path):
    lines = spark.createDataFrame([(1, "p", 1, f"x {BOM}word {BOM}word")], "line_id long, path string, line_no long, value string")
    lines.write.parquet(str(tmp_path / "lines"))
    got = corpus.word_count_job(spark, str(tmp_path / "lines"), str(tmp_path / "out"))
    assert sorted(map(tuple, got.collect())) == [("x", 1, "x: 1"), (f"{BOM}word", 2, f"{BOM}word: 2")]
    written = b"".join(p.read_bytes() for p in (tmp_path / "out").glob("part-*")).decode()
    assert sorted(written.splitlines()) == ["x: 1", f"{BOM}word: 2"]


def test_roundtrip_keeps_inner_returns_and_numeric_paths(spark, tmp_path):
    rows = [("007", 1, f"{BOM}one\rtwo"), ("007", 2, ""), ("007", 3, "end\r\r"), ("1e3", 1, " \t"), ("a/b=c%d.txt", 1, "x")]
    lines = spark.createDataFrame(rows, LINES)
    got = corpus.text_file_roundtrip_job(spark, lines, str(tmp_path / "files"))
    assert sorted(map(tuple, got.collect())) == sorted((p, re.sub(r"\r\Z", "", v)) for p, _, v in rows)


def test_plain_files_are_named_by_their_location(spark, tmp_path):
    folder = _write(tmp_path, {"a.txt": b"one\r\n\ntwo", "deep/b.txt": b"\xef\xbb\xbfthree\n"})
    got = sorted((r.path.rsplit("/", 1)[1], r.value) for r in read_text_per_file(spark, folder).collect())
    assert got == [("a.txt", ""), ("a.txt", "one\r"), ("a.txt", "two"), ("b.txt", "three")]


def test_keywords_equal_a_plain_version(spark, tmp_path):
    texts = {
        "a.txt": "The cat, the CAT! -- saw (one) dog.\r\nDon't; don't stop\n",
        "b.txt": "the dog the dog 42 42 ...\n\n",
        "c.txt": " é é é! the\n",
        "none.txt": "--- !!!\n",
    }
    got = corpus.file_keywords_job(spark, _write(tmp_path / "in", {n: t.encode() for n, t in texts.items()}), str(tmp_path / "out"), k=3)
    outer = lambda c: unicodedata.category(c)[0] not in "LMN"

    def trim(token):
        kept = [i for i, c in enumerate(token) if not outer(c)]
        return token[kept[0] : kept[-1] + 1].lower() if kept else ""

    counts = {name: Counter(w for t in text.split() if (w := trim(t))) for name, text in texts.items()}
    counts = {name: c for name, c in counts.items() if c}
    expected = []
    for name, found in counts.items():
        score = lambda w: round(found[w] / found.total() * math.log(len(counts) / sum(w in c for c in counts.values())), 9)
        best = sorted(found, key=lambda w: (-score(w), w))[:3]
        expected += [(name, i + 1, w, found[w], score(w)) for i, w in enumerate(best)]
    rows = sorted((r.path.rsplit("/", 1)[1], r.rank, r.word, r.n, r.score) for r in got.collect())
    assert [r[:4] for r in rows] == [e[:4] for e in sorted(expected)]
    assert [r[4] for r in rows] == pytest.approx([e[4] for e in sorted(expected)], abs=2e-9)


def test_cost_totals_of_csv_files(spark, tmp_path):
    line = lambda cost: ",".join(["x"] * 16 + [cost, "end"])
    folder = _write(tmp_path / "in", {
        "lf.csv": "\n".join([line("total_cost"), line(" 2.50 "), line("-1"), "short,line", "", line("n/a")]).encode() + b"\n",
        "crlf.csv": "\r\n".join([line("2.5"), line(""), ",".join(["y"] * 16 + ["7"])]).encode() + b"\r\n",
    })
    got = rides.ride_cost_totals_job(spark, folder, str(tmp_path / "out"))
    rows = {r.file.rsplit("/", 1)[1]: tuple(r)[1:] for r in got.collect()}
    assert rows == {"lf.csv": (6, 2, 2, 1.5), "crlf.csv": (3, 0, 1, 9.5)}
    costs = "".join(p.read_text() for p in (tmp_path / "out" / "costs").glob("part-*")).split("\n")
    assert sorted(costs) == sorted(["total_cost", " 2.50 ", "-1", "0.0", "0.0", "n/a", "2.5", "", "7", ""])


def test_two_streams_into_one_folder_keep_their_rows(spark, tmp_path):
    schema = "line_id long, file string, line_no long, arrived_at timestamp_ntz, value string"
    for i in (1, 2):
        row = spark.createDataFrame([(i, "f", i, None, f"line {i}")], schema)
        row.write.parquet(str(tmp_path / f"landing{i}"))
        query = jobs.start_ride_dedupe(
            spark, str(tmp_path / f"landing{i}"), str(tmp_path / "out"), str(tmp_path / f"checkpoint{i}"), trigger={"availableNow": True}
        )
        query.awaitTermination()
    assert {r.line_id for r in jobs.read_ride_dedupe(spark, str(tmp_path / "out")).collect()} == {1, 2}


def test_a_catalog_that_was_started_half_way_is_completed(spark, tmp_path):
    plants = spark.createDataFrame([(i, None, f"plant {i}", None) for i in range(40)], "plant_id long, icon string, name string, duration string")
    table = str(tmp_path / "catalog")
    merges.create_catalog(spark, table, plants, buckets=4)
    # What a start leaves behind that stops while its files are put in place.
    broken = tmp_path / "broken" / "data" / "bucket=1"
    broken.parent.mkdir(parents=True)
    shutil.copytree(tmp_path / "catalog" / "data" / "bucket=1", broken)
    landed = spark.createDataFrame([(1, 3, "delete", None, None, None, None)], "change_id long, plant_id long, op string, icon string, name string, duration string, changed_at timestamp_ntz")
    landed.write.mode("append").parquet(str(tmp_path / "landing"))
    query = jobs.start_plant_catalog_upsert(
        spark, plants, str(tmp_path / "landing"), str(tmp_path / "broken"), str(tmp_path / "checkpoint"), trigger={"availableNow": True}, buckets=4
    )
    query.awaitTermination()
    assert {r.plant_id for r in jobs.read_plant_catalog(spark, str(tmp_path / "broken")).collect()} == set(range(40)) - {3}
