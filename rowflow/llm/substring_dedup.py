"""Removing passages of words that an earlier document already holds.

The contexts of shared anchors (see ``repeated_windows``) are dealt out in
shards. In each shard, documents pass in ascending order of their id. A suffix
automaton of the earlier ones gives the matching statistics of the next: the
length of the longest earlier passage that ends at each of its words. Where it
reaches the threshold, the words are removed.
"""

from __future__ import annotations

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowflow.llm.quality_rules import WORD
from rowflow.llm.repeated_windows import Passages, marked, repeated_stretches, with_stretches
from rowflow.llm.word_hashes import hashed_words


class SuffixAutomaton:
    """Recognises every run of symbols of the sequences added to it."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, symbol: int, target: int) -> int:
        """Give the shorter runs that end in ``target`` a state of their own."""
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def add(self, sequence: list[int]) -> None:
        last = 0
        for symbol in sequence:
            target = self.next[last].get(symbol)
            if target is not None:  # known from an earlier sequence
                last = target if self.length[target] == self.length[last] + 1 else self._split(last, symbol, target)
                continue
            state, new = last, self._state(self.length[last] + 1, {}, 0)
            while state >= 0 and symbol not in self.next[state]:
                self.next[state][symbol] = new
                state = self.link[state]
            if state >= 0:
                target = self.next[state][symbol]
                self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, symbol, target)
            last = new

    def matches(self, sequence: list[int]) -> list[int]:
        """For every position, the length of the longest known run that ends there."""
        state, length, found = 0, 0, []
        for symbol in sequence:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state, length = self.next[state][symbol], length + 1
            found.append(length)
        return found


def earlier_passages(table: pa.Table, threshold: int) -> pa.Table:
    """The stretches of contexts that match contexts of smaller ids over at least ``threshold`` words."""
    contexts = sorted(zip(*(table.column(c).to_pylist() for c in ("doc_id", "row_key", "start", "units"))))
    automaton, found = SuffixAutomaton(), []
    for _, rows in groupby(contexts, key=lambda c: c[0]):
        new = []
        for _, row_key, start, units in rows:
            words = np.frombuffer(units, np.int64).tolist()
            lengths = np.array(automaton.matches(words))
            ends = np.flatnonzero(lengths >= threshold) + start + 1
            for run in np.split(ends, np.flatnonzero(np.diff(ends) > 1) + 1):
                if len(run):
                    found.append((row_key, int(run[0]) - threshold, int(run[-1])))
            new.append(words)
        for words in new:
            automaton.add(words)
    return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))], ["row_key", "first", "last"])


def remove_earlier_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word of ``doc_id, text`` that a passage of an earlier document covers.

    A passage is ``window`` consecutive words that also start in a document
    with a smaller id; the input decides, not what is left of it. Adds
    ``n_words, n_removed, kept`` to every row, replacing columns of those names,
    with the kept words joined by one space (empty for null texts). Rows without
    an id count as the last ones; rows of the same id do not remove each other's
    words.
    """
    passages = Passages(hashed_words, window, anchor=max(1, window // 5))
    stretches = repeated_stretches(docs, passages, lambda table: earlier_passages(table, window), earlier_only=True)
    word = re.compile(WORD.encode())

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def remove(texts: pa.Array, stretches: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts, stretches):
            words = word.findall(text.as_buffer() if text.is_valid else b"")
            n_removed = 0
            if spans.is_valid:
                gone = marked(len(words), spans.as_py())
                n_removed = int(gone.sum())
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            rows.append((len(words) + n_removed, n_removed, b" ".join(words)))
        counts, removed, kept = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["n_words", "n_removed", "kept"],
        )

    found = with_stretches(docs, stretches).withColumn("_removed", remove("text", "_stretches")).drop("_stretches")
    return found.withColumns({c: F.col(f"_removed.{c}") for c in ("n_words", "n_removed", "kept")}).drop("_removed")
