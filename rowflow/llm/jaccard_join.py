"""Exact similarity join of documents on their word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at
least ``similarity``. The join is a T-occurrence search: a link needs at least T
common shingles, so documents with fewer shared shingles drop out early, and
for the others the partners are those that occur in at least T of their
inverted lists.

1. Shingles meet by hash, which shows which of them several documents share.
   Three eighths of all hashes meet first. A document with too many shingles of
   its own among them cannot link, so the rest of its shingles stay at home.
2. Documents with fewer than T shared shingles cannot link. The others are
   split into cells that cannot link across: in any link, the rarest shingles
   of both documents have one in common.
3. Each cell is searched with inverted lists. The short lists of a document are
   merged to find candidates; its long lists are only probed for these, by
   binary search (DivideSkip).

Documents with equal sets count as one all the way. Cells above ``block`` sets
are searched in blocks that share some members, and sets that did not join the
cell's largest group are then held against all of its blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowflow.llm.components import connected_components
from rowflow.llm.storage import stored
from rowflow.llm.word_hashes import hashed_runs, hashed_words

#: Similarity as a fraction, so that no rounding decides about a link.
SIMILARITY = (3, 4)
_BUFFERED = 250_000
#: How many shingles meet in one group, on average. A group holds several copies of them for a moment.
_GROUPED = 1_000_000
#: Sets that may link are marked in this many bits. Where two sets share a bit, some are looked at in vain.
_MARKS = 1 << 26


def shingle_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """``doc_id``, a digest of the set and the sorted shingle hashes of every row of ``doc_id, text``."""
    for batch in batches:
        hashes, starts = hashed_words(batch.column("text"), lower=True)
        for row, doc_id in enumerate(batch.column("doc_id").to_pylist()):
            shingles = np.unique(hashed_runs(hashes[starts[row] : starts[row + 1]], words))
            yield doc_id, xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63), shingles


def _tested(shingles: np.ndarray) -> np.ndarray:
    """Those of some sorted shingles that show first whether a set can link: three eighths of all hashes."""
    return shingles[: np.searchsorted(shingles, np.uint64(3 << 61))]


def _documents(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, n_tested, set_id``; the last is null for an empty set."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(d, len(s), len(_tested(s)), digest if len(s) else None) for d, digest, s in shingle_sets([batch], words)]
            if rows:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "n_shingles", "n_tested", "set_id"])

    return docs.mapInArrow(measure, "doc_id long, n_shingles long, n_tested long, set_id long")


def _distinct_sets(sets: Iterator[tuple[int, np.ndarray]]) -> Iterator[dict[int, np.ndarray]]:
    """The sets that are not empty by their digest, as many at a time as ``_BUFFERED`` shingles fill."""
    found: dict[int, np.ndarray] = {}
    held = 0
    for digest, shingles in sets:
        if len(shingles) and digest not in found:
            found[digest] = shingles
            held += len(shingles)
            if held >= _BUFFERED:
                yield found
                found, held = {}, 0
    if found:
        yield found


def _linkable(docs: DataFrame, measured: DataFrame, words: int, similarity: tuple[int, int]) -> tuple[np.ndarray, int]:
    """Marks of the sets that may link, a bit for each remainder of their ids by ``_MARKS``, and their number of shingles.

    In a link, at most a quarter of a set (by the default similarity) is
    missing from the other one. A set with more tested shingles that no other
    set holds has no link.
    """
    over, under = similarity
    tested, rows = measured.agg(F.sum("n_tested"), F.count("*")).first()
    parts, homes = (tested or 0) // _GROUPED + 1, rows // _GROUPED + 1

    def by_key(keys: np.ndarray, **values: np.ndarray) -> pa.Table:
        """A row per key, in whose order the values stand."""
        found, first = np.unique(keys, return_index=True)
        columns = {name: pa.array([v.tobytes() for v in np.split(column, first[1:])][: len(found)], pa.binary()) for name, column in values.items()}
        return pa.table({"part": pa.array(found.astype(np.int64))} | columns)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _distinct_sets((digest, _tested(s)) for _, digest, s in shingle_sets(batches, words)):
            shingles = np.concatenate(list(sets.values()))
            keys = (shingles % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.uint32)
            order = np.argsort(keys, kind="stable")
            ids = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(s) for s in sets.values()])[order]
            yield from by_key(keys[order], ids=ids, shingles=shingles[order]).to_batches()

    def count(key: tuple, table: pa.Table) -> pa.Table:
        ids, shingles = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("ids", np.int64), ("shingles", np.uint64)))
        order = np.argsort(shingles)
        equal = np.diff(shingles[order]) == 0
        again = order[np.concatenate([[False], equal]) | np.concatenate([equal, [False]])]
        pairs = pd.DataFrame({"shingle": shingles[again], "id": ids[again]}).drop_duplicates()  # equal sets of different tasks
        found, shared = np.unique(pairs["id"][pairs.duplicated("shingle", keep=False)], return_counts=True)
        home = found % homes
        order = np.argsort(home, kind="stable")
        return by_key(home[order], ids=found[order], shared=shared[order].astype(np.int32))

    def total(key: tuple, table: pa.Table) -> pa.Table:
        ids, shared = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("ids", np.int64), ("shared", np.int32)))
        found, at = np.unique(ids, return_inverse=True)
        return pa.table({"set_id": found, "shared": np.bincount(at, shared, len(found)).astype(np.int64)})

    met = docs.mapInArrow(split, "part long, ids binary, shingles binary").groupBy("part").applyInArrow(count, "part long, ids binary, shared binary")
    met = met.groupBy("part").applyInArrow(total, "set_id long, shared long")
    sets = measured.filter("set_id is not null").select("set_id", "n_shingles", "n_tested", F.lit(0).cast("long").alias("shared"))
    sets = sets.unionByName(met, allowMissingColumns=True).groupBy("set_id")
    sets = sets.agg(F.max("n_shingles").alias("n"), (F.max("n_tested") - F.sum("shared")).alias("own"))
    mark = F.pmod("set_id", F.lit(_MARKS)) + 1  # Spark numbers the bits of a bitmap from 1
    able = sets.filter(under * F.col("own") <= (under - over) * F.col("n")).select("n", mark.alias("mark"))
    bitmaps = able.groupBy(F.bitmap_bucket_number("mark").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits"), F.sum("n").alias("n")
    )
    marks, shingles = np.zeros((_MARKS >> 15, 1 << 12), np.uint8), 0
    for bucket, bits, n in bitmaps.collect():
        marks[bucket - 1] = np.frombuffer(bits, np.uint8)
        shingles += n
    return marks.reshape(-1), shingles


def _packed(keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray, values: list[np.ndarray]) -> Iterator[tuple]:
    """A row per key: the sets that have values there, their sizes, how many values each has, and the values.

    ``keys`` must be sorted, and the values of a set must stand together.
    """
    cuts = np.flatnonzero(np.diff(keys)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
        if end > start:
            first = np.flatnonzero(np.diff(ids[start:end], prepend=~ids[start : start + 1])) + start
            counts = np.diff(np.append(first, end)).astype(np.int32)
            yield int(keys[start]), ids[first].tobytes(), sizes[first].tobytes(), counts.tobytes(), *[v[start:end].tobytes() for v in values]


def _unpacked(table: pa.Table, **values: type) -> tuple[np.ndarray, ...]:
    """The set and its size for every value that ``_packed`` wrote to the rows of a table, and the values."""
    kinds = {"ids": np.int64, "sizes": np.int32, "counts": np.int32} | values
    ids, sizes, counts, *found = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in kinds.items())
    return np.repeat(ids, counts), np.repeat(sizes, counts), *found


def _shared_shingles(docs: DataFrame, words: int, similarity: tuple[int, int], parts: int, marks: np.ndarray) -> DataFrame:
    """The distinct sets with enough shared shingles for a link: ``set_id, n, shared``.

    ``shared`` has the shingles that other sets hold too, and how many sets
    hold each. Only sets with a bit in ``marks`` take part. Shingles meet in ``parts`` groups by their hashes and return to
    their set in as many groups by its id. Both ways they travel packed, many sets to a row.
    """
    over, under = similarity
    columns = "part long, ids binary, sizes binary, counts binary, shingles binary"

    def pack(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        shingles = np.concatenate(list(sets.values()))
        sizes = np.array([len(s) for s in sets.values()], np.int32)
        keys = (shingles % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.uint32)
        order = np.argsort(keys, kind="stable")
        ids = np.repeat(np.fromiter(sets, np.int64, len(sets)), sizes)[order]
        rows = _packed(keys[order], ids, np.repeat(sizes, sizes)[order], [shingles[order]])
        return pa.record_batch([pa.array(c) for c in zip(*rows)], ["part", "ids", "sizes", "counts", "shingles"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = ((digest, shingles) for _, digest, shingles in shingle_sets(batches, words) if marks[digest % _MARKS >> 3] >> (digest & 7) & 1)
        yield from map(pack, _distinct_sets(sets))

    def meet(key: tuple, table: pa.Table) -> pa.Table:
        ids, sizes, shingles = _unpacked(table, shingles=np.uint64)
        order = np.argsort(shingles)
        equal = np.diff(shingles[order]) == 0
        again = order[np.concatenate([[False], equal]) | np.concatenate([equal, [False]])]
        pairs = pd.DataFrame({"shingle": shingles[again], "id": ids[again], "n": sizes[again]})
        pairs = pairs.drop_duplicates(["shingle", "id"])  # equal sets of different tasks
        pairs["sets"] = pairs.groupby("shingle")["id"].transform("size").astype(np.int32)
        pairs["part"] = pairs["id"] % parts
        pairs = pairs[pairs["sets"] > 1].sort_values(["part", "id"])
        rows = _packed(*(pairs[c].to_numpy() for c in ("part", "id", "n")), [pairs["shingle"].to_numpy(), pairs["sets"].to_numpy()])
        names = ["part", "ids", "sizes", "counts", "shingles", "sets"]
        types = [pa.int64(), *[pa.binary()] * 5]
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 6, types)], names)

    def gather(key: tuple, table: pa.Table) -> pa.Table:
        ids, sizes, shingles, sets = _unpacked(table, shingles=np.int64, sets=np.int32)
        order = np.argsort(ids, kind="stable")
        ids, sizes = ids[order], sizes[order]
        first = np.flatnonzero(np.diff(ids, prepend=~ids[:1]))
        shared = pa.StructArray.from_arrays([pa.array(sets[order]), pa.array(shingles[order])], ["sets", "shingle"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)).astype(np.int32)), shared)
        found = pa.table({"set_id": pa.array(ids[first]), "n": pa.array(sizes[first]), "shared": lists})
        return found.filter(pa.array(under * np.diff(np.append(first, len(ids))) >= over * sizes[first]))

    met = docs.mapInArrow(split, columns).groupBy("part").applyInArrow(meet, columns + ", sets binary")
    return met.groupBy("part").applyInArrow(gather, "set_id long, n int, shared array<struct<sets:int,shingle:long>>")


def link_groups(sets: list[np.ndarray], sizes: np.ndarray, groups: np.ndarray | None = None, similarity: tuple[int, int] = SIMILARITY) -> np.ndarray:
    """A group number for every set, equal for sets that a chain of links connects.

    ``sets`` hold the shared shingles, ``sizes`` count all. ``groups`` may give
    groups that are already known. Pairs within a group are not looked at again.
    """
    over, under = similarity
    groups = np.arange(len(sets)) if groups is None else groups.copy()
    lists, held = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    postings = np.sort(held * np.int64(len(sets)) + owner)  # the lists one after the other, each in order
    ends = np.cumsum(np.bincount(held, minlength=len(lists)))
    starts = np.concatenate([[0], ends[:-1]])
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    for x in range(1, len(sets)):
        if (groups[:x] == groups[x]).all():
            continue
        mine = held[bounds[x] : bounds[x + 1]]
        least = -(-over * int(sizes[x]) // under)  # T: common shingles that any partner needs
        if len(mine) < least:
            continue
        mine = mine[np.argsort(ends[mine] - starts[mine], kind="stable")]
        short, long = mine[: len(mine) - least + 1], mine[len(mine) - least + 1 :]
        merged = np.concatenate([postings[starts[i] : ends[i]] for i in short]) % len(sets)
        merged = merged[(merged < x) & (groups[merged] != groups[x])]
        if not len(merged):
            continue
        found, common = np.unique(merged, return_counts=True)
        fits = (under * sizes[found] >= over * sizes[x]) & (under * sizes[x] >= over * sizes[found])
        found, common = found[fits], common[fits]
        probes = long[:, None] * np.int64(len(sets)) + found
        at = np.minimum(np.searchsorted(postings, probes), len(postings) - 1)
        common = common + (postings[at] == probes).sum(axis=0)
        for y in found[under * common >= over * (sizes[found] + sizes[x] - common)]:
            if groups[y] != groups[x]:
                groups[groups == groups[y]] = groups[x]
    return groups


def _search(members: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Links ``a, b`` that connect what belongs together in every block of ``block_id, set_id, known, n, shared``."""

    def search(key: tuple, table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        order = np.argsort(ids)
        ids = ids[order]
        shared = table.column("shared").combine_chunks().take(pa.array(order))
        shingles = shared.flatten().to_numpy()
        cuts = np.cumsum(shared.value_lengths().to_numpy())[:-1]
        known = np.unique(table.column("known").to_numpy()[order], return_inverse=True)[1]
        groups = link_groups(np.split(shingles, cuts), table.column("n").to_numpy()[order].astype(np.int64), known, similarity)
        first = ids[np.unique(groups, return_index=True)[1]]
        return pa.table({"a": ids, "b": first[np.unique(groups, return_inverse=True)[1]]})

    return members.groupBy("block_id").applyInArrow(search, "a long, b long")


def _linked_sets(shared: DataFrame, similarity: tuple[int, int], block: int) -> DataFrame:
    """``node, component`` for every set that links to another one."""
    over, under = similarity
    least = F.ceil(F.col("n") * over / F.lit(under))
    able = stored(shared, "linkable-sets")

    rarest = F.slice(F.array_sort("shared"), F.lit(1), (F.size("shared") - least + 1).cast("int"))
    listed = able.select("set_id", F.explode(rarest).alias("s")).select("set_id", F.col("s.shingle").alias("shingle"))
    heads = listed.groupBy("shingle").agg(F.min("set_id").alias("head"))
    cells = connected_components(listed.join(heads, "shingle").select(F.col("set_id").alias("a"), F.col("head").alias("b")))

    sizes = cells.groupBy("component").agg(F.count("*").alias("cell_size"))
    cells = stored(cells.join(sizes, "component").toDF("cell", "set_id", "cell_size"), "cells")
    blocks = F.ceil(F.col("cell_size") / block)
    # Small cells share blocks, which hold few sets or few long ones.
    shingles = able.agg(F.sum(F.size("shared"))).first()[0] or 0
    small = max(1, cells.filter(blocks == 1).count() // block, shingles // _GROUPED)
    home = F.when(blocks == 1, F.pmod(F.xxhash64("cell"), F.lit(small))).otherwise(F.xxhash64("cell", F.pmod(F.xxhash64("set_id"), blocks)))
    everywhere = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda i: F.xxhash64("cell", i))
    bridge = (blocks > 1) & (F.pmod(F.xxhash64("set_id", F.lit(1)), F.greatest(F.col("cell_size") / 64, F.lit(1)).cast("long")) == 0)
    members = able.withColumn("shared", F.col("shared.shingle")).join(cells, "set_id").withColumn("known", F.col("set_id"))
    placed = members.withColumn("block_id", F.explode(F.when(bridge, everywhere).otherwise(F.array(home))))
    links = stored(_search(placed, similarity).filter("a != b"), "set-links")
    if cells.filter(blocks > 1).isEmpty():
        return connected_components(links)

    groups = connected_components(links)
    large = (
        members.filter(blocks > 1)
        .drop("known")
        .join(groups.toDF("set_id", "known"), "set_id", "left")
        .withColumn("known", F.coalesce("known", "set_id"))
    )
    main = large.groupBy("cell", "known").count().groupBy("cell").agg(F.max_by("known", F.struct("count", "known")).alias("main"))
    large = stored(large.join(main, "cell"), "large-cells")
    guests = large.filter("known != main")
    visits = guests.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    chunks = guests.groupBy("cell").agg(F.ceil(F.count("*") / block).alias("chunks"))
    chunk = F.pmod(F.xxhash64("set_id", F.lit(2)), F.col("chunks"))
    visits = visits.join(chunks, "cell").withColumn("chunk", chunk).drop("chunks")
    hosts = (
        large.withColumn("part", F.pmod(F.xxhash64("set_id"), blocks))
        .join(chunks, "cell")
        .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
        .drop("chunks")
    )
    meetings = hosts.unionByName(visits).withColumn("block_id", F.xxhash64("cell", "part", "chunk"))
    more = _search(meetings.dropDuplicates(["block_id", "set_id"]), similarity).filter("a != b")
    return connected_components(groups.toDF("a", "b").unionByName(more))


def jaccard_components(docs: DataFrame, words: int = 5, similarity: tuple[int, int] = SIMILARITY, block: int = 1024) -> DataFrame:
    """Near-duplicate groups of ``doc_id, text``: ``doc_id, n_shingles, component_id`` per row.

    A document's set holds its distinct runs of ``words`` words, with A-Z taken
    as a-z; a shorter text is one run. ``component_id`` is the smallest
    ``doc_id`` that a chain of links reaches. Documents without words link with
    nothing and are their own component. Rows without an id can link others,
    but cannot name a component; alone, theirs is null.
    """
    docs = docs.select("doc_id", "text")
    measured = stored(_documents(docs, words), "shingle-counts")
    marks, shingles = _linkable(docs, measured, words, similarity)
    linked = _linked_sets(_shared_shingles(docs, words, similarity, shingles // _GROUPED + 1, marks), similarity, block)
    named = measured.join(linked.toDF("set_id", "linked"), "set_id", "left").withColumn("group", F.coalesce("linked", "set_id"))
    named = stored(named.select("doc_id", "n_shingles", "group"), "grouped-documents")
    first = named.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"))
    return named.join(first, "group", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))
