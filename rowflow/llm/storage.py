"""How operators hand texts to Python, and how they store what they reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowflow.session import fresh_dir


def in_small_batches(docs: DataFrame, rows: int = 1_000) -> DataFrame:
    """``docs``, in a session that gives Python at most ``rows`` rows at a time.

    Spark's own limit suits narrow rows. Ten thousand texts with what is made
    of them would fill hundreds of megabytes in every Python worker. A lower
    limit that the session already has stays.
    """
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= rows:
        conf.set(name, str(rows))
    return docs


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in a fresh folder under ``spark.checkpoint.dir``
    and return that table. It survives lost executors, and what reads it does
    not compute ``df`` again."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
