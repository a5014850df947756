"""Removing byte strings that occur more than once in a corpus.

The contexts of shared anchors (see ``repeated_windows``) are dealt out in
shards, so that equal strings meet in one. Each shard gets a suffix array. Its
neighbours with long common prefixes are the repeated strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowflow.llm.repeated_windows import Passages, marked, repeated_stretches, with_stretches
from rowflow.llm.word_hashes import text_bytes


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes and the rank of each, by Larsson and Sadakane's refinement.

    Suffixes are grouped by as many first symbols as fit in a long. Each round
    sorts the members of every group by the group that follows them at the depth
    reached so far, which doubles the depth. Suffixes alone in their group are
    left alone.
    """
    n = len(symbols)
    base = int(symbols.max()) + 2
    depth = max(1, int(62 / np.log2(base)))
    padded = np.append(symbols + 1, np.zeros(depth, np.int64))  # 0 stands for the end
    start = np.zeros(n, np.int64)
    for i in range(depth):
        start = start * base + padded[i : i + n]
    order = np.argsort(start, kind="stable")
    heads = np.flatnonzero(np.diff(start[order], prepend=-1))
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(heads, np.diff(np.append(heads, n)))
    while True:
        ranks = rank[order]
        open_ = np.zeros(n, bool)
        same = ranks[1:] == ranks[:-1]
        open_[1:] |= same
        open_[:-1] |= same
        places = np.flatnonzero(open_)
        if not len(places):
            return order, rank
        members = order[places]
        follow = np.where(members + depth < n, rank[np.minimum(members + depth, n - 1)], -1)
        key = ranks[places] * np.int64(n + 1) + follow + 1
        sort = np.argsort(key, kind="stable")
        members, key = members[sort], key[sort]
        order[places] = members
        new = np.diff(key, prepend=key[0] - 1) != 0
        rank[members] = np.maximum.accumulate(np.where(new, places, 0))
        depth *= 2


def common_prefixes(symbols: np.ndarray, order: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """How long a prefix each suffix shares with the one before it in the order, by Kasai's method.

    Walking through the text, the common prefix shrinks by one symbol at most
    with each step, so no symbol is compared twice. The last symbol must occur
    only once, as it ends every comparison.
    """
    text, previous = symbols.tolist(), np.where(rank > 0, order[rank - 1], -1).tolist()
    shared, common = [], 0
    for i, j in enumerate(previous):
        if j < 0:
            common = 0
        else:
            while text[i + common] == text[j + common]:
                common += 1
        shared.append(common)
        if common:
            common -= 1
    return np.array(shared)[order]


def repeated_strings(table: pa.Table, threshold: int, earlier_only: bool = False) -> pa.Table:
    """The stretches of contexts whose strings of ``threshold`` bytes occur at another place (``earlier_only``: in a document with a smaller id)."""
    units = table.column("units").to_pylist()
    sizes = np.array([len(u) for u in units])
    ends = np.cumsum(sizes + 1) - 1
    symbols = np.empty(ends[-1] + 1, np.int64)
    is_end = np.zeros(len(symbols), bool)
    is_end[ends] = True
    symbols[~is_end], symbols[is_end] = np.frombuffer(b"".join(units), np.uint8), 256 + np.arange(len(ends))  # no string crosses an end
    order, rank = suffix_array(symbols)
    string = np.cumsum(common_prefixes(symbols, order, rank) < threshold)

    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    inside = np.arange(len(symbols)) - (ends - sizes)[owner]
    row_key, start, again = (table.column(c).to_numpy() for c in ("row_key", "start", "again"))
    starts = np.flatnonzero(inside[order] + threshold <= sizes[owner[order]])
    at, string = order[starts], string[starts]
    key, place = row_key[owner[at]], start[owner[at]] + inside[at]
    first = np.flatnonzero(np.diff(string, prepend=-1))
    group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(string))))
    if earlier_only:
        doc_id = table.column("doc_id").to_numpy()[owner[at]]
        repeated = doc_id > (np.minimum.reduceat(doc_id, first)[group] if len(first) else doc_id)
    else:
        # A string is repeated if two different places have it; contexts of one text may overlap.
        other = (key != key[first][group]) | (place != place[first][group])
        repeated = (np.bincount(group, other | again[owner[at]], len(first)) > 0)[group]
    covered = np.zeros(len(symbols) + 1, np.int8)
    covered[at[repeated]] = 1
    edges = np.diff(covered, prepend=0)
    begin, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    context = owner[begin]
    return pa.table(
        {"row_key": row_key[context], "first": start[context] + inside[begin], "last": start[context] + inside[last] + threshold}
    )


def remove_repeated_strings(docs: DataFrame, threshold: int = 200, earlier_only: bool = False, as_text: bool = False) -> DataFrame:
    """Remove every byte of ``doc_id, text`` that a repeated string of ``threshold`` bytes covers.

    A string is repeated if it starts anywhere else as well, in the same text
    or another; the input decides, not what is left of it. With
    ``earlier_only`` it must start in a document with a smaller id, so the first
    document that has a string keeps it (a null id counts as the largest). Adds ``n_bytes,
    n_removed, n_spans, kept`` to every row, replacing columns of those names.
    ``kept`` has the remaining UTF-8 bytes (null texts count as empty); with
    ``as_text`` it is a string, without characters that a cut splits. Equal
    rows remove each other's text, unless ``earlier_only`` is set.
    """
    passages = Passages(text_bytes, threshold, anchor=max(1, threshold // 4), kind=np.uint8)
    stretches = repeated_stretches(docs, passages, lambda table: repeated_strings(table, threshold, earlier_only), earlier_only)

    @F.arrow_udf(f"struct<n_bytes:long,n_removed:long,n_spans:long,kept:{'string' if as_text else 'binary'}>")
    def remove(texts: pa.Array, stretches: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts, stretches):
            data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and text.as_buffer().size else np.empty(0, np.uint8)
            gone = marked(len(data), spans.as_py())
            kept = data[~gone].tobytes()
            rows.append((len(data), int(gone.sum()), int(np.diff(gone, prepend=False)[gone].sum()), kept.decode("utf-8", "ignore") if as_text else kept))
        columns = zip(*rows) if rows else [[]] * 4
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string() if as_text else pa.binary()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["n_bytes", "n_removed", "n_spans", "kept"])

    once = remove.asNondeterministic()  # a filter on the result would otherwise run the function a second time
    found = with_stretches(docs, stretches).withColumn("_removed", once("text", "_stretches")).drop("_stretches")
    return found.withColumns({c: F.col(f"_removed.{c}") for c in ("n_bytes", "n_removed", "n_spans", "kept")}).drop("_removed")
