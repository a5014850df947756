"""Packing documents into training sequences of a fixed length.

Documents are cut into pieces no longer than a sequence. Random groups of
pieces are packed side by side, each by first-fit decreasing: the longest piece
goes first, into the first sequence with room for it. A tournament tree over
the free room finds that sequence in logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowflow.llm.storage import stored
from rowflow.llm.tokens import encoded, tokenizer_file


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there, for bins of size ``room``."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = int((lengths == room).sum())
    bins[order[:full]] = np.arange(full)
    width = 1 << max(0, len(lengths) - full - 1).bit_length()
    most = [room] * (2 * width)  # node i holds the most room in any bin below it
    for item, length in zip(order[full:].tolist(), lengths[order[full:]].tolist()):
        node = 1
        while node < width:
            node *= 2
            if most[node] < length:
                node += 1
        bins[item], offsets[item] = full + node - width, room - most[node]
        most[node] -= length
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
    return bins, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    length: int = 1024,
    end_id: int = 0,
    group_size: int = 16_384,
    keep_ids: bool = False,
    seed: int = 11,
) -> DataFrame:
    """Place every piece of every document of ``doc_id, text`` in a sequence.

    Returns a row per piece: ``doc_id``, ``start`` (ids of the document before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence, and with ``keep_ids`` also the ``ids``
    (little-endian unsigned 32-bit). Each document ends with ``end_id``; a null
    text is just that id. Rows with the same id are packed as documents of
    their own. Groups hold about ``group_size`` pieces whatever the input's
    size, so no task grows with it.
    """
    path = tokenizer or tokenizer_file("byte_bpe_50k.json")
    fields = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64()}
    if keep_ids:
        fields["ids"] = pa.binary()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for doc_id, ids in encoded(batches, path, end_id):
            for at in range(0, len(ids), 4 * length):
                piece = ids[at : at + 4 * length]
                rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece)[: len(fields)])
            if len(rows) >= 10_000:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), fields.values())], list(fields))
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), fields.values())], list(fields))

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * keep_ids
    pieces = stored(docs.select("doc_id", "text").mapInArrow(cut, schema), "pieces")
    groups = max(1, round(pieces.count() / group_size))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start", "ids_crc32"], kind="stable")
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), length)
        return group.assign(sequence_id=group["pack_group"] * (1 << 32) + bins, offset=offsets).drop(columns="pack_group")

    group = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start"), F.lit(groups))
    return pieces.withColumn("pack_group", group).groupBy("pack_group").applyInPandas(pack, schema + ", sequence_id long, offset long")
