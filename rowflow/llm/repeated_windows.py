"""Finding passages that occur in several places, without comparing documents pairwise.

A passage is a run of ``window`` units (words or bytes). Each window contains
an anchor: the run of ``anchor`` units with the smallest hash in it. Equal
windows have equal anchors at equal places, so they meet by the hash of the
anchor. Only about two units in ``window - anchor`` start one.

The stretch of text around an anchor that its windows can reach is its context.
Where a whole context occurs again, so do all its windows. Where an anchor has
different contexts, these are fetched and compared by a method of the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowflow.llm.storage import stored
from rowflow.llm.word_hashes import mixed, powers

_PIECE = 1 << 18
#: How many units of text, about, one shard compares. Some 100 bytes of memory go to each.
_UNITS_PER_SHARD = 1 << 19
#: How many contexts a task holds before it hands them on.
_FETCHED = 10_000


@dataclass(frozen=True)
class Passages:
    """What counts as a passage: ``units`` gives the units of texts as numbers and where each text's units start.

    ``kind`` is the narrowest type that holds the numbers.
    """

    units: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    window: int
    anchor: int
    kind: type = np.uint64

    @property
    def reach(self) -> int:
        """How far a window can extend on either side of its anchor."""
        return self.window - self.anchor


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    rows = -(-len(values) // width)
    padded = np.full((rows, width), np.iinfo(values.dtype).max, values.dtype)
    padded.reshape(-1)[: len(values)] = values
    ahead = np.minimum.accumulate(padded, axis=1).reshape(-1)
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def anchors(units: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, hash and context hash of every anchor of one text."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    k, reach = passages.anchor, passages.reach
    for at in range(0, max(0, len(units) - passages.window + 1), _PIECE):
        begin, end = max(0, at - reach), min(len(units), at + _PIECE + 2 * passages.window)
        part = units[begin:end]
        up, down = powers(len(part))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * up[: len(part)])])
        runs = mixed((sums[k:] - sums[:-k]) * down[: len(part) - k + 1])
        low = np.uint64((1 << 20) - 1)
        ranked = (runs & ~low) | np.arange(len(runs), dtype=np.uint64)
        windows = ranked[at - begin : min(len(ranked), at - begin + _PIECE + reach)]
        position = np.unique(sliding_minimum(windows, reach + 1) & low).astype(np.int64)
        first, last = np.maximum(position - reach, 0), np.minimum(position + passages.window, len(part))
        context = (sums[last] - sums[first]) * down[first]
        shape = ((position - first) * (2 * passages.window) + last - first).astype(np.uint64)
        found.append((position + begin, runs[position], mixed(context + mixed(shape))))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    position, run, context = (np.concatenate(c) for c in zip(*found))
    position, index = np.unique(position, return_index=True)
    return position, run[index], context[index]


def _row_key() -> Column:
    """Tells rows apart; rows with equal id and text are treated alike and may share theirs."""
    return F.xxhash64("doc_id", "text")


def _occurrences(docs: DataFrame, passages: Passages) -> DataFrame:
    """``anchor, context, doc_id, row_key, position`` of every anchor of every text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1_000):
                part = batch.slice(start, 1_000)
                units, starts = passages.units(part.column("text"))
                each = [anchors(units[a:b], passages) for a, b in zip(starts[:-1], starts[1:])]
                rows = np.repeat(np.arange(len(each)), [len(e[0]) for e in each])
                position, run, context = (np.concatenate(c) for c in zip(*each))
                yield pa.record_batch(
                    [
                        pa.array(run.view(np.int64)),
                        pa.array(context.view(np.int64)),
                        part.column("doc_id").take(pa.array(rows)),
                        part.column("row_key").take(pa.array(rows)),
                        pa.array(position),
                    ],
                    ["anchor", "context", "doc_id", "row_key", "position"],
                )

    keyed = docs.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), "text", _row_key().alias("row_key"))
    return keyed.mapInArrow(find, "anchor long, context long, doc_id long, row_key long, position long")


def within_reach(table: pa.Table, passages: Passages) -> pa.Table:
    """Contexts cut to where a repeated window can lie; contexts without such a place are left out.

    A window extends from its anchor by half of the reach at least, to the left
    or to the right. If no other context has the same half, no window that
    covers this half is repeated.
    """
    units = np.frombuffer(b"".join(table.column("units").to_pylist()), passages.kind).astype(np.uint64)
    sizes = pc.binary_length(table.column("units")).to_numpy() // np.dtype(passages.kind).itemsize
    begins = np.cumsum(sizes) - sizes
    at, half = table.column("at").to_numpy(), (passages.reach + 1) // 2
    up, down = powers(len(units))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(units * up[: len(units)])])

    def repeated(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        inside = np.flatnonzero((first >= 0) & (last <= sizes))
        first, last = (first + begins)[inside], (last + begins)[inside]
        _, which, counts = np.unique((sums[last] - sums[first]) * down[first], return_inverse=True, return_counts=True)
        found = np.zeros(len(sizes), bool)
        found[inside] = counts[which] > 1
        return found

    left, right = repeated(at - half, at + passages.anchor), repeated(at, at + passages.anchor + half)
    first = np.where(left, 0, np.maximum(at - half, 0))
    last = np.where(right, sizes, np.minimum(at + passages.anchor + half, sizes))
    rows = np.flatnonzero(left | right)
    size = np.dtype(passages.kind).itemsize
    contents = table.column("units").to_pylist()
    cut = [contents[r][size * a : size * b] for r, a, b in zip(rows.tolist(), first[rows].tolist(), last[rows].tolist())]
    kept = table.take(pa.array(rows))
    kept = kept.set_column(kept.column_names.index("units"), "units", pa.array(cut, pa.binary()))
    return kept.set_column(kept.column_names.index("start"), "start", pa.array(kept.column("start").to_numpy() + first[rows]))


def repeated_stretches(
    docs: DataFrame, passages: Passages, compare: Callable[[pa.Table], pa.Table], earlier_only: bool
) -> DataFrame:
    """The stretches of every text that repeated windows cover: ``row_key, stretches``.

    A window counts as repeated if it occurs in a document with a smaller id
    (``earlier_only``) or at any other place. ``compare`` gets contexts whose
    anchors meet: ``doc_id, row_key, start`` (of the context in its text),
    ``again`` (whether the whole context occurs elsewhere) and ``units``. It
    returns ``row_key, first, last`` for stretches of them.
    """
    by_anchor, by_context = Window.partitionBy("anchor"), Window.partitionBy("anchor", "context")
    if earlier_only:
        met = (
            _occurrences(docs, passages)
            .withColumn("earliest", F.min("doc_id").over(by_context))
            .withColumn("others", F.min("context").over(by_anchor) != F.max("context").over(by_anchor))
            .withColumn("again", F.col("earliest") < F.col("doc_id"))
            .withColumn("fetched", F.col("others") & ~F.col("again"))
        )
    else:
        met = (
            _occurrences(docs, passages)
            .withColumn("place", F.row_number().over(by_context.orderBy("row_key", "position")))
            .withColumn("again", F.count("*").over(by_context) > 1)
            .withColumn("others", F.min("context").over(by_anchor) != F.max("context").over(by_anchor))
            .withColumn("fetched", F.col("others") & (F.col("place") == 1))
        )
    met = stored(met.filter("again or fetched").select("anchor", "doc_id", "row_key", "position", "again", "fetched"), "anchors")

    wanted = met.filter("fetched").groupBy("row_key", "doc_id").agg(F.collect_list(F.struct("position", "anchor", "again")).alias("places"))
    # More contexts make more shards, not larger ones; few still give every task some.
    parts, units = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), met.filter("fetched").count() * (passages.reach + passages.window)
    shards = max(parts * 4, units // _UNITS_PER_SHARD)

    columns = ["shard", "doc_id", "row_key", "start", "at", "again", "units"]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for start in range(0, len(batch), 1_000):
                part = batch.slice(start, 1_000)
                units, starts = passages.units(part.column("text"))
                for row, places in enumerate(part.column("places").to_pylist()):
                    text = units[starts[row] : starts[row + 1]]
                    owner = (part.column("doc_id")[row].as_py(), part.column("row_key")[row].as_py())
                    for p in places:
                        first = max(0, p["position"] - passages.reach)
                        content = text[first : p["position"] + passages.window]
                        at = p["position"] - first
                        rows.append((p["anchor"] % shards, *owner, first, at, p["again"], content.astype(passages.kind).tobytes()))
                        if len(rows) == _FETCHED:
                            yield pa.record_batch([pa.array(c) for c in zip(*rows)], columns)
                            rows = []
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], columns)

    texts = docs.select("text", _row_key().alias("row_key"))
    contexts = texts.join(wanted, "row_key").mapInArrow(
        fetch, "shard long, doc_id long, row_key long, start long, at long, again boolean, units binary"
    )

    def compare_shard(key: tuple, table: pa.Table) -> pa.Table:
        table = within_reach(table, passages)
        return compare(table) if len(table) else pa.table({c: pa.array([], pa.int64()) for c in ("row_key", "first", "last")})

    compared = contexts.groupBy("shard").applyInArrow(compare_shard, "row_key long, first long, last long")
    whole = met.filter("again").select(
        "row_key", F.greatest(F.col("position") - passages.reach, F.lit(0)).alias("first"), (F.col("position") + passages.window).alias("last")
    )
    return compared.unionByName(whole).groupBy("row_key").agg(F.collect_list(F.struct("first", "last")).alias("stretches"))


def marked(length: int, stretches: list[dict] | None) -> np.ndarray:
    """A flag for every unit of a text: whether one of the stretches covers it."""
    steps = np.zeros(length + 1, np.int32)
    for s in stretches or ():
        steps[s["first"]] += 1
        steps[min(s["last"], length)] -= 1
    return np.cumsum(steps[:-1]) > 0


def with_stretches(docs: DataFrame, stretches: DataFrame) -> DataFrame:
    """Every row of ``docs``, all columns kept, with the ``_stretches`` of its text (null if none)."""
    stretches = stretches.select(F.col("row_key").alias("_row_key"), F.col("stretches").alias("_stretches"))
    return docs.withColumn("_row_key", _row_key()).join(stretches, "_row_key", "left").drop("_row_key")
