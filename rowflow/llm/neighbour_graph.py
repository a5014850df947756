"""Nearest neighbours by search in a neighbour graph.

The graph is built by NN-descent: whoever is near my neighbour is probably near
me. It starts from exact neighbours within the leaves of random trees. A tree
halves the vectors by a plane through their middle, then each half by a plane
of its own, so that dense groups are divided as finely as any others. Each round
brings the neighbours of every vector together, compares them with each other,
and keeps the nearest that each has seen, until hardly any list changes. A query
walks the graph: it looks at the neighbours of the nearest vectors found so far
until these bring nothing nearer.

Equal vectors are one node, so thousands of copies neither crowd a list nor a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowflow.llm.storage import stored

_NEAR = "array<struct<distance:float,id:long>>"
#: The most vectors of a leaf.
_LEAF = 1024
#: The most vectors, about, that one task divides into leaves, and how many of them are drawn to place the planes above.
_CELL = 16 * _LEAF
_DRAWN = 64


@F.arrow_udf(T.DoubleType())
def euclidean(a: pa.Array, b: pa.Array) -> pa.Array:
    """The Euclidean distances of the vectors of two columns in double precision."""
    a, b = (v.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(v), -1) for v in (a, b))
    return pa.array(np.sqrt(((a - b) ** 2).sum(axis=1)))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the rows that can be compared.

    Left out are null and zero vectors, those with null or non-finite
    components, rows without an id, and vectors of another length than most.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "embedding").dropna().filter(finite & F.exists("embedding", lambda x: x != 0))
    usual = rows.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").limit(1).collect()
    return rows.filter(F.size("embedding") == (usual[0]["dims"] if usual else 0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(lists), -1)


def _nearest(ids: np.ndarray, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For every vector, the distances and ids of the ``count`` nearest others.

    Two vectors get the same distance in whatever company they are compared.
    """
    centred = vectors - vectors.mean(axis=0)  # keeps the digits that tell near vectors apart
    norms = (centred * centred).sum(axis=1)
    squares = norms[:, None] + norms - 2 * centred @ centred.T
    np.fill_diagonal(squares, np.inf)
    count = min(count, len(ids) - 1)
    near = np.argpartition(squares, count - 1, axis=1)[:, :count] if count else np.empty((len(ids), 0), np.int64)
    return np.sqrt(((vectors[:, None] - vectors[near]) ** 2).sum(axis=2)), ids[near]


def _halves(vectors: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """A direction between two of the vectors, and the place of each vector along it."""
    a, b = vectors[rng.choice(len(vectors), 2, replace=False)].astype(np.float64)
    return a - b, vectors @ (a - b)


def _planes(drawn: np.ndarray, levels: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The upper levels of a tree: directions and cuts, those below plane ``i`` at ``2 i + 1`` and ``2 i + 2``."""
    directions, cuts = np.zeros(((1 << levels) - 1, drawn.shape[1])), np.zeros((1 << levels) - 1)
    parts = [drawn]
    for i in range(len(cuts)):
        if len(parts[i]) > 1:
            directions[i], places = _halves(parts[i], rng)
            cuts[i] = np.median(places)
            parts += [parts[i][places <= cuts[i]], parts[i][places > cuts[i]]]
        else:
            parts += [parts[i], parts[i][:0]]
        parts[i] = drawn[:0]
    return directions, cuts


def _leaves(vectors: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    """The positions of the vectors in every leaf of the lower levels of a tree."""
    leaves, parts = [], [np.arange(len(vectors))]
    while parts:
        part = parts.pop()
        if len(part) <= _LEAF:
            leaves.append(part)
        else:
            order = np.argpartition(_halves(vectors[part], rng)[1], len(part) // 2)
            parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    return leaves


def _lists(nodes: list[np.ndarray], distances: list[np.ndarray], ids: list[np.ndarray]) -> pa.Table:
    """Rows of ``node, near`` from matrices with a line per node."""
    widths = [np.full(len(n), d.shape[1], np.int64) for n, d in zip(nodes, distances)]
    offsets = np.concatenate([[0], *widths]).cumsum().astype(np.int32)
    flat = [np.concatenate([np.empty(0, t), *[p.reshape(-1) for p in part]]).astype(t) for part, t in ((distances, np.float32), (ids, np.int64))]
    near = pa.StructArray.from_arrays([pa.array(flat[0]), pa.array(flat[1])], ["distance", "id"])
    return pa.table({"node": np.concatenate([np.empty(0, np.int64), *nodes]), "near": pa.ListArray.from_arrays(pa.array(offsets), near)})


def _merged(lists: DataFrame, degree: int, shards: int) -> DataFrame:
    """The ``degree`` nearest of all that a node's lists hold; ``fresh`` are those in no list that is ``known``."""

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        near = table.column("near").combine_chunks()
        widths = near.value_lengths().to_numpy()
        node, known = (np.repeat(table.column(c).to_numpy(), widths) for c in ("node", "known"))
        distance, other = (near.flatten().field(k).to_numpy() for k in (0, 1))
        order = np.lexsort((~known, other, distance, node))
        node, known, distance, other = node[order], known[order], distance[order], other[order]
        first = np.ones(len(node), bool)
        first[1:] = (node[1:] != node[:-1]) | (other[1:] != other[:-1])
        node, known, distance, other = node[first], known[first], distance[first], other[first]
        nodes, starts, counts = np.unique(node, return_index=True, return_counts=True)
        kept = np.arange(len(node)) - np.repeat(starts, counts) < degree
        offsets = np.concatenate([[0], np.minimum(counts, degree)]).cumsum().astype(np.int32)
        fields = [pa.array(distance[kept]), pa.array(other[kept]), pa.array(~known[kept])]
        return pa.table({"node": nodes, "near": pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["distance", "id", "fresh"]))})

    dealt = lists.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(merge, "node long, near array<struct<distance:float,id:long,fresh:boolean>>")


def build_graph(points: DataFrame, degree: int = 16, trees: int = 8, least_change: float = 0.001, seed: int = 1) -> DataFrame:
    """``node, near`` for the distinct vectors ``node, embedding``: each one's ``degree`` nearest found.

    ``fresh`` in ``near`` marks what the last round added. The rounds end when at most the share ``least_change`` of all neighbours is new.
    """
    count = points.count()
    # Small tables are divided further, so that there is work for many tasks.
    cells = max(min(count / _LEAF, 64), count / _CELL, 1)
    levels = int(np.ceil(np.log2(cells)))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "node"), F.lit(1 << 40)) < int((1 << 40) * min(1.0, _DRAWN * (1 << levels) / max(count, 1)))
    sample = _matrix(points.filter(drawn).orderBy("node").select("embedding").toArrow().column(0)) if levels else None
    forest = [_planes(sample, levels, np.random.default_rng([seed, tree])) for tree in range(trees)] if levels else []

    @F.arrow_udf("array<long>")
    def cells_of(vectors: pa.Array) -> pa.Array:
        matrix = _matrix(pa.chunked_array([vectors])).astype(np.float64)
        at = np.zeros((len(matrix), trees), np.int64)
        for tree, (directions, cuts) in enumerate(forest):
            for _ in range(levels):
                i = at[:, tree]
                at[:, tree] = 2 * i + 1 + (np.einsum("ij,ij->i", matrix, directions[i]) > cuts[i])
        return pa.array(list(at * trees + np.arange(trees)), pa.list_(pa.int64()))

    def compare_leaves(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        ids, vectors = table.column("node").to_numpy(), _matrix(table.column("embedding"))
        leaves = _leaves(vectors, np.random.default_rng([seed, key[0].as_py()]))
        found = [_nearest(ids[leaf], vectors[leaf], degree) for leaf in leaves]
        return _lists([ids[leaf] for leaf in leaves], [d for d, _ in found], [n for _, n in found])

    placed = points.withColumn("cell", F.explode(cells_of("embedding")))
    lists = placed.groupBy("cell").applyInArrow(compare_leaves, f"node long, near {_NEAR}")
    shards = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    graph = stored(_merged(lists.withColumn("known", F.lit(False)), degree, shards), "neighbours")

    def introduce(key: tuple, table: pa.Table) -> pa.Table:
        meeting, ids = table.column("meeting").to_numpy(), table.column("node").to_numpy()
        order = np.argsort(meeting, kind="stable")
        ids, vectors = ids[order], _matrix(table.column("embedding"))[order]
        cuts = np.flatnonzero(np.diff(meeting[order])) + 1
        found = [(i, *_nearest(i, v, degree // 2)) for i, v in zip(np.split(ids, cuts), np.split(vectors, cuts)) if len(i) > 1]
        return _lists(*([list(c) for c in zip(*found)] if found else ([], [], [])))

    # Within one leaf everybody has met.
    while count > _LEAF and graph.agg(F.sum(F.size(F.filter("near", lambda n: n["fresh"])))).first()[0] > least_change * degree * count:
        edges = graph.select("node", F.inline("near"))
        nearest_first = Window.partitionBy("meeting").orderBy("distance", "node")
        back = edges.select(F.col("id").alias("meeting"), "node", "fresh", "distance").withColumn("rank", F.row_number().over(nearest_first))
        guests = edges.select(F.col("node").alias("meeting"), F.col("id").alias("node"), "fresh").unionByName(
            back.filter(F.col("rank") <= degree).select("meeting", "node", "fresh")
        )
        # Guests who have all met here before have nothing to tell each other.
        meetings = guests.groupBy("meeting").agg(F.collect_set("node").alias("nodes"), F.max("fresh").alias("fresh")).filter("fresh")
        together = meetings.select("meeting", F.explode("nodes").alias("node")).join(points, "node")
        met = together.withColumn("shard", F.pmod(F.xxhash64("meeting"), F.lit(shards))).groupBy("shard")
        lists = met.applyInArrow(introduce, f"node long, near {_NEAR}").withColumn("known", F.lit(False))
        before = graph.select("node", F.transform("near", lambda n: F.struct(n["distance"], n["id"])).cast(_NEAR).alias("near"), F.lit(True).alias("known"))
        graph = stored(_merged(before.unionByName(lists), degree, shards), "neighbours")
    return graph


def search_graph(graph: DataFrame, points: DataFrame, queries: DataFrame, beam: int = 192) -> DataFrame:
    """Walk from the node of every query: ``query_id, node, distance`` of the ``beam`` nearest nodes found.

    ``queries`` holds ``query_id, node, embedding``. The walk ends when the
    neighbours of all nodes in the beam are known. Every step before that brings
    a nearer node into the beam, so it does end.
    """
    targets = queries.select("query_id", F.col("embedding").alias("target"))
    ranked = Window.partitionBy("query_id").orderBy("distance", "node")
    back = graph.select(F.explode("near.id").alias("node"), F.col("node").alias("other"))
    links = stored(graph.select("node", F.explode("near.id").alias("other")).unionByName(back).distinct(), "graph-links")
    found = stored(queries.select("query_id", "node", F.lit(0.0).alias("distance"), F.lit(False).alias("seen")), "found")
    while not (ahead := found.filter(~F.col("seen"))).isEmpty():
        new = ahead.join(links, "node").select("query_id", F.col("other").alias("node")).distinct().join(found, ["query_id", "node"], "left_anti")
        measured = new.join(points, "node").join(targets, "query_id").select("query_id", "node", euclidean("embedding", "target").alias("distance"))
        every = found.withColumn("seen", F.lit(True)).unionByName(measured.withColumn("seen", F.lit(False)))
        found = stored(every.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= beam).drop("rank"), "found")
    return found.drop("seen")


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 10) -> DataFrame:
    """The ``count`` nearest rows of every query among ``vec_id, embedding``: ``query_id, rank, vec_id, score``.

    ``is_query`` picks the queries, which are rows of the same table; a query
    does not find its own id. ``score`` is the exact distance, ties go to the
    smaller id, and rows with equal id and vector count once. Every usable row
    (see ``usable_vectors``) is in the index. Which rows are found is
    approximate.
    """
    rows = stored(usable_vectors(vectors).distinct().withColumn("same", F.min("vec_id").over(Window.partitionBy("embedding"))), "vectors")
    by_id = Window.partitionBy("same").orderBy("vec_id")
    members = rows.withColumn("nth", F.row_number().over(by_id)).filter(F.col("nth") <= count + 1)
    members = stored(members.select(F.col("same").alias("node"), "vec_id", "nth", "embedding"), "members")
    points = members.filter("nth = 1").select("node", "embedding")
    queries = stored(rows.filter(is_query).select(F.col("vec_id").alias("query_id"), F.col("same").alias("node"), "embedding"), "queries")
    found = search_graph(build_graph(points), points, queries)
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.join(members.select("node", "vec_id"), "node")
        .filter("vec_id != query_id")
        .withColumnRenamed("distance", "score")
        .withColumn("rank", F.row_number().over(nearest))
        .filter(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )
