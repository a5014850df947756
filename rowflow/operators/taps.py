"""Pass-through taps that report on rows mid-plan without changing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def tap(df: DataFrame, name: str, col: str | None = None) -> tuple[DataFrame, Observation]:
    """Attach metrics (row count, and min/max/sum of ``col``) to a plan step.

    The rows pass through unchanged; the metrics are filled in by the first
    action over the returned DataFrame and read with ``observation.get``.
    """
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")]
    if col is not None:
        metrics += [F.min(col).alias("min"), F.max(col).alias("max"), F.sum(col).alias("sum")]
    return df.observe(obs, *metrics), obs
