"""Files of token ids at the fewest bits per id, readable from any position.

A file holds blocks of packed ids and then an index: for every document its id
and the end of its ids, and for every block its offset in the file. The last 32
bytes give the sizes needed to find the index. Readers unpack only the blocks
that they need, a block at a time in numpy.

    block 0 | block 1 | ... | doc ids | ends | block offsets | documents, blocks, bits, ids per block
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowflow.llm.tokens import encoded, load_tokenizer, tokenizer_file

BLOCK = 1 << 16
#: Stands for a null document id in the index.
NULL_ID = -(1 << 63)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """The low ``bits`` bits of each id, one after the other, the highest bit first."""
    each = np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32)
    return np.packbits(each[:, 32 - bits :]).tobytes()


def unpack_ids(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids that ``pack_ids`` wrote to ``data``."""
    each = np.zeros((count, 32), np.uint8)
    each[:, 32 - bits :] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
    return np.packbits(each).view(">u4").astype(np.uint32)


class TokenFileWriter:
    """Writes documents to an open binary file, a block whenever one is full."""

    def __init__(self, file, bits: int):
        self.file, self.bits = file, bits
        self.doc_ids: list[int] = []
        self.ends: list[int] = []
        self.offsets: list[int] = [0]
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.n_ids += len(ids)
        self.doc_ids.append(NULL_ID if doc_id is None else doc_id)
        self.ends.append(self.n_ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK:
            ready = np.concatenate(self.waiting)
            whole = len(ready) // BLOCK * BLOCK
            for start in range(0, whole, BLOCK):
                self._write(ready[start : start + BLOCK])
            self.waiting, self.n_waiting = [ready[whole:]], len(ready) - whole

    def _write(self, ids: np.ndarray) -> None:
        data = pack_ids(ids, self.bits)
        self.file.write(data)
        self.offsets.append(self.offsets[-1] + len(data))

    def close(self) -> None:
        if self.n_waiting:
            self._write(np.concatenate(self.waiting))
        for part in (self.doc_ids, self.ends, self.offsets, [len(self.doc_ids), len(self.offsets) - 1, self.bits, BLOCK]):
            self.file.write(np.array(part, "<i8").tobytes())
        self.file.close()


class TokenFile:
    """Random access to a written file through any seekable binary file."""

    def __init__(self, file, size: int):
        self.file = file
        docs, blocks, self.bits, self.block = self._longs(size - 32, 4)
        start = size - 32 - 8 * (2 * docs + blocks + 1)
        self.doc_ids = self._longs(start, docs)
        self.ends = self._longs(start + 8 * docs, docs)
        self.offsets = self._longs(start + 16 * docs, blocks + 1)
        self.last: tuple[int, np.ndarray] = (-1, np.empty(0, np.uint32))

    def _longs(self, at: int, count: int) -> np.ndarray:
        self.file.seek(int(at))
        return np.frombuffer(self.file.read(int(8 * count)), "<i8")

    def _block(self, k: int) -> np.ndarray:
        if self.last[0] != k:
            self.file.seek(int(self.offsets[k]))
            data = self.file.read(int(self.offsets[k + 1] - self.offsets[k]))
            count = min(int(self.block), int(self.ends[-1]) - k * int(self.block))
            self.last = (k, unpack_ids(data, int(self.bits), count))
        return self.last[1]

    def ids(self, start: int, stop: int) -> Iterator[np.ndarray]:
        """The ids from ``start`` to ``stop`` of the file, in parts of at most a block."""
        while start < stop:
            k, at = divmod(start, int(self.block))
            part = self._block(k)[at : at + stop - start]
            yield part
            start += len(part)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Tokenize ``doc_id, text`` and write the ids to ``folder`` in ascending order of ``doc_id``, nulls first.

    Each task writes one file of a range of documents, under a name of its own
    that it changes to the final one at the end, so a task that is run again
    does no harm. ``folder`` must be reachable from every executor. Returns
    ``path, start`` per file, where ``start`` counts the ids of all files
    before. Null texts hold the end id only; rows with the same id keep a fixed
    order by text.
    """
    spark = docs.sparkSession
    path = tokenizer or tokenizer_file("word_bpe_49k.json")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, temporary = f"{root}/part-{part:06d}.ids", f"{root}/.part-{part:06d}-{uuid.uuid4().hex}"
        bits = max(1, (load_tokenizer(path).vocabulary - 1).bit_length(), end_id.bit_length())
        writer = TokenFileWriter(store.open_output_stream(temporary), bits)
        for doc_id, ids in encoded(batches, path, end_id):
            writer.add(doc_id, np.frombuffer(ids, "<u4"))
        writer.close()
        store.move(temporary, name)
        yield pa.record_batch([[part], [f"{folder.rstrip('/')}/part-{part:06d}.ids"], [writer.n_ids]], ["part", "path", "n_ids"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    files = sorted(ranges.mapInArrow(write, "part long, path string, n_ids long").collect())
    starts = np.cumsum([0] + [f["n_ids"] for f in files]).tolist()
    return spark.createDataFrame([(f["path"], s) for f, s in zip(files, starts)], "path string, start long").repartition(max(1, len(files)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Read the files of ``path, start`` back: ``doc_id, start, n_tokens, ids_crc32`` per document.

    ``ids_crc32`` is that of the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as opened:
                    file = TokenFile(opened, opened.size())
                    starts = np.concatenate([[0], file.ends]).astype(np.int64)[: len(file.ends)]
                    sums = []
                    for start, end in zip(starts.tolist(), file.ends.tolist()):
                        crc = 0
                        for ids in file.ids(start, end):
                            crc = zlib.crc32(ids.astype("<u4").tobytes(), crc)
                        sums.append(crc)
                    yield pa.record_batch(
                        [
                            pa.array(file.doc_ids, mask=file.doc_ids == NULL_ID),
                            pa.array(starts + base),
                            pa.array(file.ends - starts),
                            pa.array(sums, pa.int64()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
