"""Comparison of sources: against SQL over whole tables, and on odd rows."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest

from rowflow.llm import source_divergence
from rowflow.llm.source_divergence import AUDIT_SOURCES_SQL, audit_sources, split_terms
from rowflow.sources.tables import read_table
from tests.conftest import assert_same

SCHEMA = "text string, lang string, source string, vector int, rank string"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, which, request):
    tables = request.getfixturevalue(which)
    assert_same(audit_sources(read_table(spark, tables, "documents")), tables, AUDIT_SOURCES_SQL)


def test_shares_and_differences_of_a_small_table(spark):
    rows = [("A a É, b-1", "x", "s", 0, ""), ("a c", "x", "t", 0, ""), ("b", "x", "s", 0, ""), (None, "x", None, 0, ""), ("a", None, "s", 0, "")]
    got = {tuple(r)[:5]: r["rank"] for r in audit_sources(spark.createDataFrame(rows, SCHEMA), min_docs=2).collect()}
    # In x, two documents hold a and two hold b. The counts are (2, 2) in s, (1, 0) in t and none in the third source.
    share = lambda n, total: 1 + 10**9 * (n + 5) // (total + 10)
    s, t, none, whole = ([share(a, a + b), share(b, a + b)] for a, b in [(2, 2), (1, 0), (0, 0), (3, 2)])
    apart = lambda p, q: sum(abs(i - j) for i, j in zip(p, q))
    pairs = {("s", "t"): apart(s, t), ("s", ""): apart(s, none), ("t", ""): apart(t, none)}
    expected = {("x", a, "pair", b, v) for (a, b), v in pairs.items()} | {("x", b, "pair", a, v) for (a, b), v in pairs.items()}
    expected |= {("x", "s", "term", "b", s[1] - whole[1]), ("x", "t", "term", "a", t[0] - whole[0])}
    assert set(got) == expected
    assert got["x", "", "pair", "t", pairs["t", ""]] == 1 and got["x", "", "pair", "s", pairs["s", ""]] == 2


def test_many_sources_are_compared_across_tiles(spark, monkeypatch):
    monkeypatch.setattr("rowflow.llm.source_divergence._SOURCES_PER_TILE", 2)
    rows = [(f"{'a ' * i} b", "x", f"s{i}", 0, "") for i in range(7)]
    tiled = audit_sources(spark.createDataFrame(rows, SCHEMA), min_docs=2).collect()
    monkeypatch.undo()
    assert sorted(tiled) == sorted(audit_sources(spark.createDataFrame(rows, SCHEMA), min_docs=2).collect())
    assert sum(r.part == "pair" for r in tiled) == 42


def test_without_kept_terms_or_rows(spark):
    rows = [("one", "x", "s", 0, ""), ("two", "x", "t", 0, ""), ("", "y", "s", 0, "")]
    got = audit_sources(spark.createDataFrame(rows, SCHEMA), min_docs=2).collect()
    assert sorted(map(tuple, got)) == [("x", "s", "pair", "t", 0, 1), ("x", "t", "pair", "s", 0, 1)]
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_terms_end_with_their_text():
    texts = ["A a É, b-1", None, "", "xY", "Zz\0q\n", "日本 [k]", "42"]
    expected = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) for t in texts]
    assert split_terms(pa.array(texts)).to_pylist() == expected
    assert split_terms(pa.array(texts)[3:5]).to_pylist() == expected[3:5]
    assert split_terms(pa.array([], pa.string())).to_pylist() == []


@pytest.mark.parametrize("entries, rows", [(2_000_000, 4), (1, 6)])
def test_vectors_are_added_up_before_they_travel(monkeypatch, entries, rows):
    monkeypatch.setattr(source_divergence, "_ENTRIES_PER_SUM", entries)
    docs = [("x", "s", {0: 2, 5_000: 1}), ("x", "t", {1: 1}), ("y", "s", {}), ("x", "s", {0: 3, 7: 1, 5_000: 1}), ("y", "t", {4_096: 9})]
    vectors = [{"lang": a, "source": b, "vector": {"indices": list(v), "values": [float(n) for n in v.values()]}} for a, b, v in docs]
    vector = pa.struct({"indices": pa.list_(pa.int32()), "values": pa.list_(pa.float64())})
    schema = pa.schema({"lang": pa.string(), "source": pa.string(), "vector": vector})
    batches = [pa.RecordBatch.from_pylist(part, schema) for part in (vectors[:3], vectors[3:])]
    sums = [row for batch in source_divergence._partial_sums(iter(batches)) for row in batch.to_pylist()]
    assert len(sums) == rows
    found = {}
    for row in sums:
        for index, n in zip(row["indices"], row["counts"], strict=True):
            assert index // 4_096 == row["block"]
            found[row["lang"], row["source"], index] = found.get((row["lang"], row["source"], index), 0) + n
    assert found == {("x", "s", 0): 5, ("x", "s", 7): 1, ("x", "s", 5_000): 2, ("x", "t", 1): 1, ("y", "t", 4_096): 9}


def test_vectorizer_is_fitted_to_kept_terms_only(spark, monkeypatch):
    fitted, fit = [], source_divergence.CountVectorizer.fit
    monkeypatch.setattr(source_divergence.CountVectorizer, "fit", lambda self, words: fitted.extend(words.collect()) or fit(self, words))
    rows = [("a a b", "x", "s", 0, ""), ("A c", "x", "t", 0, ""), ("b", "y", "s", 0, ""), ("b b", "y", "s", 0, ""), ("", "y", "s", 0, "")]
    _, vocabulary = source_divergence.document_vectors(spark.createDataFrame(rows, SCHEMA), min_docs=2)
    assert sorted(r.words for r in fitted) == [["x\0a"], ["y\0b"]]
    assert sorted((r.lang, r.term) for r in vocabulary.collect()) == [("x", "a"), ("y", "b")]
