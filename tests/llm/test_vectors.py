"""Nearest neighbours against brute force, and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from rowflow.llm.components import connected_components
from rowflow.llm.neighbour_graph import build_graph, nearest_neighbours, search_graph


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = [(i, (centres[i % 12] + rng.normal(size=16) * 0.4).astype(np.float32).tolist()) for i in range(2500)]
    vectors += [(i, vectors[0][1]) for i in range(2500, 2540)]  # copies
    odd = [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [None] * 16), (5400, [1.0]), (None, [1.0] * 16), vectors[7]]
    table = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<float>")
    got: dict = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    ids, matrix = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors], np.float64)
    assert sorted(got) == [i for i in ids.tolist() if i % 100 == 0]
    hits = 0
    for q, found in got.items():
        distances = np.sqrt(((matrix - matrix[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distances)) if i != q][:10]
        assert found == sorted(found) and np.allclose([s for s, _ in found], distances[[i for _, i in found]])
        hits += len({i for _, i in found} & set(order))
    assert hits >= 9 * len(got)
    assert [i for _, i in got[0]] == list(range(2500, 2510))
    assert nearest_neighbours(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_members_of_a_dense_group_find_each_other(spark):
    rng = np.random.default_rng(8)
    matrix = np.concatenate([rng.normal(size=(4000, 12)), 9 + 0.01 * rng.normal(size=(8000, 12))]).astype(np.float32)
    points = spark.createDataFrame([(i, v) for i, v in enumerate(matrix.tolist())], "node long, embedding array<float>").cache()
    near = {r["node"]: [n["id"] for n in r["near"]] for r in build_graph(points, trees=2).filter("node % 40 = 0").collect()}
    hits = 0
    for node in range(4000, 12000, 40):
        distances = ((matrix.astype(np.float64) - matrix[node]) ** 2).sum(axis=1)
        assert len(set(near[node])) == 16 and node not in near[node]
        hits += len(set(near[node]) & set(np.argsort(distances)[1:11].tolist()))
    assert hits >= 0.95 * 10 * 200


def test_search_walks_to_the_end_of_a_chain(spark):
    points = spark.range(40).select(F.col("id").alias("node"), F.array(F.col("id").cast("float")).alias("embedding"))
    graph = points.select("node", F.expr("array(struct(1f as distance, least(node + 1, 39) as id))").alias("near"))
    queries = points.filter("node = 0").withColumn("query_id", F.col("node"))
    assert search_graph(graph, points, queries, beam=40).count() == 40


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(100, 101), (102, 101), (7, 7), (200, 200)], "a long, b long")
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in (100, 101, 102)}
