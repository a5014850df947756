"""Idempotent micro-batch sinks.

Structured Streaming re-runs a micro-batch with the same id and the same
input input after a failure, so a sink that keys everything it writes by the stream
and the batch id is exactly-once: a replay replaces (or skips) what the first
attempt wrote. A stream that starts with a new checkpoint is another stream,
whose batches count from 0 again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from rowflow.operators.merge import bucket_of, read_if_exists, upsert_rows


def batch_name(batch: DataFrame, batch_id: int) -> str:
    """A name for a micro-batch that no other stream's batch has."""
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{stream}-{batch_id}"


def upsert_sink(
    table_dir: str, keys: Sequence[str], partition_col: str = "bucket",
    partition_of: Callable[[DataFrame], Column] | None = None, buckets: int = 16,
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that upserts each batch's rows by key into the
    table at ``table_dir`` (see ``rowflow.operators.merge.upsert_rows``)."""
    keys = list(keys)
    if partition_of is None:
        def partition_of(df: DataFrame) -> Column:
            from pyspark.sql import functions as F
            return bucket_of(F.struct(*[F.col(k) for k in keys]), buckets)

    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch is used twice (emptiness, then the merge), so it is
        # computed once; batches that change nothing (such as the no-data
        # batches that only advance a watermark) skip the merge.
        batch.persist()
        try:
            if not batch.isEmpty():
                upsert_rows(batch.sparkSession, table_dir, batch, keys, batch_name(batch, batch_id), partition_col, partition_of)
        finally:
            batch.unpersist()

    return write


def read_upserted(spark: SparkSession, table_dir: str, columns: Sequence[str]) -> DataFrame | None:
    data = read_if_exists(spark, f"{table_dir}/data")
    return None if data is None else data.select(*columns)
