"""Token ids of whole texts, computed once per distinct word.

A byte-pair tokenizer never joins characters across the start of a run of white
space, nor a letter or digit with a punctuation mark after it. So a text can be
cut there, each distinct piece encoded once per Python worker, and the ids put
together again. They equal those of the whole text.
Special tokens divide a text before its words do, so texts that quote one are
encoded as they are.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The characters with Unicode's White_Space property.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Latin letters and digits that stay such in lower case, unlike \u0130, whose dot becomes a character of its own.
ALNUM = "0-9A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"
PUNCTUATION = r"!-/:-@\[-`{-~"
_WHITE, _LETTER, _MARK = 1, 2, 3
#: What each character is, the last entry standing for all that follow.
_KINDS = np.zeros(0x3002, np.uint8)
for _kind, _characters in ((_WHITE, SPACE), (_LETTER, ALNUM), (_MARK, PUNCTUATION)):
    _KINDS[[ord(c) for c in re.findall(f"[{_characters}]", "".join(map(chr, range(0x3001))))]] = _kind
_PIECE = 1 << 20


def word_starts(text: str, bounds: np.ndarray) -> np.ndarray:
    """Where words start in ``text``, which holds several texts in a row with the given bounds.

    White space is apart from words, except that a single space, or the last one of a run, belongs to the word after it.
    """
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    kinds = _KINDS[np.minimum(points, len(_KINDS) - 1)]
    white = kinds == _WHITE
    last = white.copy()
    last[:-1] &= ~white[1:]
    last[bounds[bounds > 0] - 1] = False
    starts = last.copy()
    starts[1:] |= (white[1:] & ~white[:-1]) | (last[:-1] & (points[:-1] != ord(" "))) | ((kinds[1:] == _MARK) & (kinds[:-1] == _LETTER))
    starts[bounds[bounds < len(text)]] = True
    return np.flatnonzero(starts)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Encodes texts with a tokenizer of the ``tokenizers`` library, remembering the ids of ``remembered`` words at most."""

    def __init__(self, path: str, remembered: int = 250_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values() if t.special]
        self.special = re.compile("|".join(special) or "(?!)")
        keeps_spaces = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        # What stands between words that are encoded together, and the id that only it has.
        self.between = "\n" if keeps_spaces else " 0 "
        (self.between_id,) = self.tokenizer.encode(self.between.strip(" "), add_special_tokens=False).ids
        self.word_end = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    @property
    def vocabulary(self) -> int:
        return self.tokenizer.get_vocab_size(with_added_tokens=True)

    def _pieces(self, text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > _PIECE:
            cut = self.word_end.search(text, start + _PIECE)
            if cut is None:
                break
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:]

    def _ids(self, texts: list[str]) -> list[bytes]:
        """The ids of texts of a bounded size. Each of their words is looked up once, and new ones are encoded together."""
        whole = {i: self._whole(text) for i, text in enumerate(texts) if self.special.search(text)}
        texts = ["" if i in whole else text for i, text in enumerate(texts)]
        text, bounds = "".join(texts), np.cumsum([0, *map(len, texts)])
        starts, data = word_starts(text, bounds), text.encode()
        places = np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)[starts], len(data)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(data)).dictionary_encode()
        ids = pa.array(self._lookup(words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(np.searchsorted(starts, bounds).astype(np.int32), ids), pa.scalar(b"", ids.type))
        return [whole.get(i, found) for i, found in enumerate(joined.to_pylist())]

    def _lookup(self, words: list[str]) -> list[bytes]:
        """The ids of different words."""
        if new := [w for w in words if w not in self.known]:
            if len(self.known) + len(new) > self.remembered:
                # The words met first are the frequent ones.
                self.known = dict(islice(self.known.items(), self.remembered // 2))
                new = [w for w in words if w not in self.known]
            self._learn(new)
        return [self.known[w] for w in words]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many at a time, with a mark between them."""
        mark = self.between.strip(" ")
        alone, together = [], []
        for word in words:
            bare = word.strip()
            (together if bare and mark not in word and word.removeprefix(" ") == bare else alone).append(word)
        for word, found in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        lines = [together[i : i + 200] for i in range(0, len(together), 200)]
        joined = self.tokenizer.encode_batch_fast([self.between.join(line) for line in lines], add_special_tokens=False)
        for line, found in zip(lines, joined):
            ids = np.array(found.ids, "<u4")
            data, marks = ids.tobytes(), (4 * np.flatnonzero(ids == self.between_id)).tolist()
            self.known.update((w, data[a:b]) for w, a, b in zip(line, [0, *[m + 4 for m in marks]], [*marks, len(data)], strict=True))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, null counting as empty, as little-endian unsigned 32-bit integers."""
        return b"".join(self._ids([piece])[0] for piece in self._pieces(text or ""))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of every text, as ``encode`` gives them. Short texts are encoded together."""
        waiting: list[str] = []
        size = 0
        for text in texts:
            text = text or ""
            if size + len(text) > _PIECE:
                yield from self._ids(waiting)
                waiting, size = [], 0
            if len(text) > _PIECE:
                yield self.encode(text)
            else:
                waiting.append(text)
                size += len(text)
        yield from self._ids(waiting)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per Python worker."""
    return WordTokenizer(path)


def encoded(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[tuple[int | None, bytes]]:
    """``doc_id`` and ids, ``end_id`` appended, of every row of ``doc_id, text``.

    The words are forgotten at the end, as the worker goes on to other tasks.
    """
    tokenizer, end = load_tokenizer(path), end_id.to_bytes(4, "little")
    for batch in batches:
        texts = (text.as_py() for text in batch.column("text"))
        for doc_id, ids in zip(batch.column("doc_id"), tokenizer.encode_all(texts)):
            yield doc_id.as_py(), ids + end
    tokenizer.known.clear()
