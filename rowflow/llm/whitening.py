"""Whitening of embeddings: vectors turned to the main axes of their spread and
scaled to unit variance along each.

Vectors are first rounded to whole steps. That makes equal vectors equal and
sums exact. Sums and centred products are added up by Spark; only matrices with
one row per dimension come to the driver or go to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowflow.llm.storage import stored
from rowflow.llm.symmetric_eigen import leading_eigenvectors

#: A step is one part in ``STEPS`` of 1; ``OFFSET`` keeps usual entries positive.
STEPS, OFFSET = 64, 1_000_000
#: Entries beyond this size cannot be counted in steps and are treated as not finite.
LARGEST = 2.0**40
#: Variance, as a share of the first component's, that rounding alone can bring about.
NEGLIGIBLE = 1e-11


@dataclass(frozen=True)
class Whitening:
    """A fitted transform; ``components`` holds unit eigenvectors as columns."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def in_steps(vector: str) -> Column:
    """A vector in whole steps, or null if it is null, empty or holds a null or non-finite entry."""
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + OFFSET))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _scaled_deviations(steps: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * steps - sums``, exact."""
    if (int(np.abs(steps).max(initial=0)) + 1) * n < 1 << 62:
        return steps * n - np.array(sums)
    return steps.astype(object) * n - np.array(sums, object)


def _products(rows: DataFrame, centre: Whitening | None, n: int, sums: list[int]) -> np.ndarray:
    """The sum of the outer products of all centred rows, or of what ``centre`` makes of them."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                centred = (_scaled_deviations(_matrix(batch.column("steps")), n, sums) / n).astype(float)
                if centre is not None:
                    centred = centred @ centre.components / np.sqrt(centre.variances)
                total = total + centred.T @ centred
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_pydict({"i": i.astype("int32"), "j": j.astype("int32"), "total": total[i, j]})

    cells = rows.select("steps").mapInArrow(partial, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow()
    i, j, total = (cells[c].to_numpy() for c in ("i", "j", "total"))
    found = np.empty((i.max() + 1,) * 2)
    found[i, j] = found[j, i] = total
    return found


def fit_whitening(steps: DataFrame, components: int) -> Whitening | None:
    """Fit on distinct vectors ``steps`` of one length; None if there are none or all are equal.

    Axes along which the vectors do not vary have no unit variance to be scaled
    to and are left out, so there can be fewer than ``components``.
    """
    sums = steps.select(F.posexplode("steps")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("total"), F.count(F.lit(1)).alias("n"))
    found = sums.orderBy("pos").collect()  # one row per dimension
    if not found:
        return None
    n, totals = found[0].n, [int(r.total) for r in found]
    covariance = _products(steps, None, n, totals) / n
    trace = float(np.trace(covariance))
    if trace == 0:
        return None
    variances, axes = leading_eigenvectors(covariance, min(components, len(totals)))
    varied = variances > NEGLIGIBLE * variances[0]
    fitted = Whitening(n, totals, axes[:, varied], variances[varied], variances[varied] / trace, 0.0)
    error = np.abs(_products(steps, fitted, n, totals) / n - np.eye(int(varied.sum()))).max()
    return Whitening(n, totals, fitted.components, fitted.variances, fitted.explained, float(error))


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """Project every vector on the ``components`` main axes of all of them, scaled to unit variance.

    Returns ``key, component, n, deviation, whitened, explained,
    identity_error``, one row per vector and component, numbered from 1 by
    falling variance. The fit sees each distinct vector once; ``n`` is their
    number. ``deviation`` is the squared distance of the vector from their mean,
    in steps and times ``n`` squared, exact. ``explained`` is the component's
    share of the whole variance, and ``identity_error`` how far the covariance
    of the whitened vectors is from the identity, measured over the fit.

    Null and empty vectors, vectors with a null or non-finite entry (or one
    beyond 2**40), and vectors of another length than most distinct ones (ties:
    the longest) are left out. Repeated rows all return, also those without a
    key. If fewer than two distinct vectors are left, nothing varies and the
    result is empty. Other columns are ignored.
    """
    rows = vectors.select(F.col(key).alias("key"), in_steps(vector).alias("steps")).where("steps IS NOT NULL")
    distinct = stored(rows.select("steps").distinct(), "distinct-vectors")
    types = f"`{key}` {dict(vectors.dtypes)[key]}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    lengths = distinct.groupBy(F.size("steps").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.orderBy(F.col("n").desc(), F.col("length").desc()).first()
    model = usual and fit_whitening(distinct.where(F.size("steps") == usual.length), components)
    if not model:
        return vectors.sparkSession.createDataFrame([], types)
    count = len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            scaled = _scaled_deviations(_matrix(batch.column("steps")), model.n, model.sums)
            whitened = (scaled / model.n).astype(float) @ model.components / np.sqrt(model.variances)
            if float(np.abs(scaled).max()) ** 2 * scaled.shape[1] >= 2.0**62:
                scaled = scaled.astype(object)
            deviation = pa.array((scaled**2).sum(axis=1).tolist(), pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(batch.num_rows), count))
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(each), pa.array(np.tile(np.arange(1, count + 1, dtype="int32"), batch.num_rows)),
                pa.array(np.full(len(each), model.n)), deviation.take(each), pa.array(whitened.ravel()),
                pa.array(np.tile(model.explained, batch.num_rows)), pa.array(np.full(len(each), model.identity_error)),
            ], names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.where(F.size("steps") == usual.length).mapInArrow(project, types)
