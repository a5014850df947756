"""Language identification with a string kernel.

Two texts are as similar as the number of character n-grams (one to four bytes
of lower-cased text) that both contain: the blended spectrum kernel on gram
presence. Kernel ridge regression, one language against the rest, is trained
on similarities to landmark texts (the Nyström approximation), so its cost does
not grow with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowflow.llm.sampling import sample_per_class

GRAM_BITS = 14
LONGEST_GRAM = 4
UNDETERMINED = "und"
_PIECE = 1 << 20
#: Texts are scored in blocks of at most so many bytes. A longer one would hold nearly every hashed n-gram, whatever its language.
_BLOCK = 1 << 14

_LETTER = np.full(256, 32, np.uint8)
_LETTER[128:] = np.arange(128, 256)
_LETTER[97:123] = np.arange(97, 123)


def gram_presence(letters: list[np.ndarray]) -> np.ndarray:
    """For each text of ``letter_codes``, which hashed n-grams it contains (a row of 0 and 1)."""
    present = np.zeros((len(letters), 1 << GRAM_BITS), np.uint8)
    for row, codes in enumerate(letters):
        for start in range(0, len(codes), _PIECE):
            part = codes[start : start + _PIECE + LONGEST_GRAM - 1].astype(np.uint32)
            grams = np.zeros(len(part), np.uint32)
            for n in range(1, min(LONGEST_GRAM, len(part)) + 1):
                grams = (grams[: len(part) - n + 1] << np.uint32(8)) | part[n - 1 :]
                hashed = (grams + np.uint32(n)) * np.uint32(2654435761)
                present[row, hashed >> np.uint32(32 - GRAM_BITS)] = 1
    return present


def letter_codes(texts: pa.Array) -> list[np.ndarray]:
    """The bytes of each lower-cased text (none for null), with ASCII characters other than letters as spaces."""
    lowered = (text.as_buffer() if text.is_valid else None for text in pc.utf8_lower(texts))
    return [_LETTER[np.frombuffer(data, np.uint8)] if data is not None and data.size else np.empty(0, np.uint8) for data in lowered]


@dataclass(frozen=True)
class LanguageModel:
    """``weights[gram, language]``: the ridge coefficients of all landmarks, multiplied out over their grams."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """One-against-rest scores, about 1 for the language of a text and 0 for the others.

        A long text gets the mean of its blocks, which are equally long.
        """
        letters = letter_codes(texts)
        counts = np.array([max(1, -(-len(codes) // _BLOCK)) for codes in letters], np.int64)
        blocks = [block for codes, count in zip(letters, counts) for block in np.array_split(codes, count)]
        found = np.empty((len(blocks), len(self.languages)))
        for start in range(0, len(blocks), 256):
            present = gram_presence(blocks[start : start + 256]).astype(np.float32)
            norms = np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
            found[start : start + 256] = np.clip((present @ self.weights / norms + 1) / 2, 0, 1)
        return np.add.reduceat(found, np.cumsum(counts) - counts) / counts[:, None]


def fit_kernel_ridge(grams: np.ndarray, labels: list[str], landmarks: int = 256, ridge: float = 1e-2) -> LanguageModel:
    """Train on gram presence rows; the first ``landmarks`` rows (of shuffled input) are the landmarks."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((1 << GRAM_BITS, 0), np.float32))
    unit = grams.astype(np.float32)
    unit /= np.sqrt(np.maximum(unit.sum(axis=1, keepdims=True), 1))
    marks = unit[:landmarks]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    large = values > 1e-6 * values[-1]
    whiten = vectors[:, large] / np.sqrt(values[large])
    features = (unit @ marks.T) @ whiten
    targets = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    gram = features.T @ features + ridge * len(labels) * np.eye(features.shape[1]) / landmarks
    coefficients = whiten @ np.linalg.solve(gram, features.T @ targets)
    return LanguageModel(languages, (marks.T @ coefficients).astype(np.float32))


def train_language_model(docs: DataFrame, per_language: int = 400, landmarks: int = 256, seed: int = 5) -> LanguageModel:
    """Fit on at most ``per_language`` documents of each language of ``doc_id, text, lang``.

    Rows without text, language or id teach nothing. Only gram bits (2 kB a
    document) reach the driver.
    """
    usable = docs.select("doc_id", "text", "lang").dropna()
    sample = sample_per_class(usable, "lang", "doc_id", per_language, seed)

    @F.arrow_udf("binary")
    def packed_grams(texts: pa.Array) -> pa.Array:
        return pa.array([bits.tobytes() for bits in np.packbits(gram_presence(letter_codes(texts)), axis=1)], pa.binary())

    rows = sample.select("lang", packed_grams("text").alias("grams"), F.xxhash64("doc_id").alias("at")).collect()
    rows.sort(key=lambda r: (r["at"], r["lang"]))
    bits = np.frombuffer(b"".join(r["grams"] for r in rows), np.uint8).reshape(len(rows), (1 << GRAM_BITS) // 8)
    return fit_kernel_ridge(np.unpackbits(bits, axis=1), [r["lang"] for r in rows], landmarks)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1) to every row, replacing columns of those names.

    A text that is null or has no letter gets ``und`` and 0, as does every
    text if the model knows no language. Very long texts are scored whole, block
    by block.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        best, score = np.empty(len(texts), np.int64), np.empty(len(texts))
        for start in range(0, len(texts), 256):
            part = model.scores(texts[start : start + 256])
            best[start : start + 256] = part.argmax(axis=1)
            score[start : start + 256] = part.max(axis=1)
        return pa.StructArray.from_arrays([pa.array(model.languages, pa.string()).take(pa.array(best)), pa.array(score)], ["lang", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        found = nothing
    else:
        found = F.when(F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(nothing)
    return docs.withColumn("_found", found).withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")
