"""A quality classifier built on compression.

Two zstandard dictionaries are built, one from good and one from bad text. A
text that the good dictionary compresses better than the bad one reads like the
good examples. The difference of the two sizes, divided by the length of the
text, is turned into a probability by logistic regression.

Texts are compressed in blocks that each start afresh with the dictionary.
Otherwise a long text would soon be compressed by its own history, which serves
both sides alike, and only its beginning would count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowflow.llm.sampling import sample_per_class

#: Bytes of each dictionary, and characters that one document gives to it.
DICTIONARY_BYTES = 112_640
PASSAGE_CHARS = 2_000
#: Bytes of text that are compressed at a time.
BLOCK_BYTES = 4_096
LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def differences(self, texts: pa.Array) -> np.ndarray:
        """How many bytes per byte of text the good dictionary saves over the bad one (0 for empty texts)."""
        sizes = np.zeros((2, len(texts)))
        lengths = np.ones(len(texts))
        packers = [
            zstandard.ZstdCompressor(
                level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False
            )
            for d in (self.good, self.bad)
        ]
        for row, text in enumerate(texts):
            if text.is_valid and (data := text.as_buffer()).size:
                lengths[row] = data.size
                blocks = [data[start : start + BLOCK_BYTES] for start in range(0, data.size, BLOCK_BYTES)]
                sizes[:, row] = [sum(len(p.compress(block)) for block in blocks) for p in packers]
        return (sizes[1] - sizes[0]) / lengths

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.differences(texts) + self.intercept, -50, 50)))


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of a logistic regression on one feature, by Newton's method."""
    spread = float(x.std()) or 1.0
    design = np.stack([x / spread, np.ones_like(x)], axis=1)
    w = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -50, 50)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        w = w + np.linalg.solve(hessian, design.T @ (y - p) - ridge * w)
    return float(w[0] / spread), float(w[1])


def _dictionary(passages: list[bytes]) -> bytes:
    """A trained dictionary, or the passages themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, passages).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(passages)[:DICTIONARY_BYTES]


def train_compression_model(
    docs: DataFrame, labels: DataFrame, per_class: int = 1_000, calibration: int = 4_000, seed: int = 3
) -> CompressionModel | None:
    """Fit on the texts of ``doc_id, text`` that ``doc_id, label`` calls good (1) or bad (0); other labels are ignored.

    ``per_class`` documents of each label give one passage each to the
    dictionaries; ``calibration`` others, scored whole on the executors, fix
    the probabilities. Documents are drawn by id among the labels, so only
    texts that were drawn leave the scan; those without text teach nothing.
    None if one of the labels is missing.
    """
    texts = docs.select("doc_id", "text").filter("text != ''")
    known = labels.select("doc_id", "label").dropna().filter("label in (0, 1)")
    side = F.xxhash64(F.lit(seed + 1), "doc_id") % 2 == 0
    start = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.greatest(F.length("text") - PASSAGE_CHARS + 1, F.lit(1))).cast("int") + 1
    drawn = sample_per_class(known.filter(side), "label", "doc_id", per_class, seed)
    passages = (
        texts.join(F.broadcast(drawn), "doc_id")  # twice ``per_class`` ids
        .select("label", "doc_id", F.substring("text", start, F.lit(PASSAGE_CHARS)).alias("passage"))
        .collect()
    )
    passages.sort(key=lambda r: (r["doc_id"], r["passage"]))
    good, bad = ([r["passage"].encode() for r in passages if r["label"] == wanted] for wanted in (1, 0))
    if not good or not bad:
        return None
    model = CompressionModel(_dictionary(good), _dictionary(bad))

    @F.arrow_udf("double")
    def differences(texts: pa.Array) -> pa.Array:
        return pa.array(model.differences(texts))

    others = known.filter(~side).orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(calibration)
    rows = texts.join(F.broadcast(others), "doc_id").select("label", differences("text").alias("x")).collect()
    if len({r["label"] for r in rows}) < 2:
        return None
    slope, intercept = fit_logistic(np.array([r["x"] for r in rows]), np.array([float(r["label"]) for r in rows]))
    return CompressionModel(model.good, model.bad, slope, intercept)


def score_quality(docs: DataFrame, model: CompressionModel | None, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on), replacing columns of those names.

    Null and empty texts compress equally badly either way and get the score
    of a difference of 0. Without a model every score is 0.5.
    """
    if model is None:
        score = F.lit(0.5)
    else:

        @F.arrow_udf("double")
        def probabilities(texts: pa.Array) -> pa.Array:
            return pa.array(model.probabilities(texts))

        score = probabilities(text)
    return docs.withColumn("score", score).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
