"""In-place merges into partitioned Parquet tables.

A merge recomputes only the partitions that a batch touches and swaps them in
with dynamic partition overwrite; untouched partitions are never rewritten.
The new content of the touched partitions is first written to a staging
folder named after the batch, so the table is never read and overwritten by
the same job, and a merge that stopped half-way is finished by re-running the
same batch: a complete staging folder is reused as it is. A batch is recorded
as applied only after its partitions are in place; applying it again is a
no-op. Its staging folder is then deleted, unless an earlier run left it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowflow.session import delete_folder, path_exists, touch


def bucket_of(key: Column, buckets: int) -> Column:
    """Stable bucket number of a key, for spreading a keyed table over
    ``buckets`` partitions."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    return spark.read.parquet(path) if path_exists(spark, path) else None


def _applied_marker(table_dir: str, batch_id: str) -> str:
    return f"{table_dir}/_applied/{batch_id}"


def is_applied(spark: SparkSession, table_dir: str, batch_id: str) -> bool:
    return path_exists(spark, _applied_marker(table_dir, batch_id))


def mark_applied(spark: SparkSession, table_dir: str, batch_id: str) -> None:
    """Record a batch as merged: an empty marker file named after it."""
    touch(spark, _applied_marker(table_dir, batch_id))


def one_file_per_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Hash rows by the output partition column over as many tasks as the
    cluster runs at once: each output partition is written by one task, as one
    file, and the partitions are written in parallel. Meant for tables that
    are small per partition, such as aggregates."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, partition_col)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def merge_partitions(
    spark: SparkSession,
    table_dir: str,
    batch_id: str,
    partition_col: str,
    compute: Callable[[DataFrame | None], DataFrame],
) -> bool:
    """Merge one batch into the table at ``{table_dir}/data``.

    ``compute(current)`` gets the current table (or None before the first
    batch) and returns the complete new rows of every partition the batch
    touches, partition column included. Returns False when the batch had been
    applied already.
    """
    if is_applied(spark, table_dir, batch_id):
        return False
    data = f"{table_dir}/data"
    staging = f"{table_dir}/_staging/batch_id={batch_id}"
    made_here = not path_exists(spark, f"{staging}/_SUCCESS")
    if made_here:
        compute(read_if_exists(spark, data)).write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    overwrite_partitions(one_file_per_partition(staged, partition_col), data, [partition_col])
    mark_applied(spark, table_dir, batch_id)
    if made_here:
        delete_folder(spark, staging)
    return True


def touched_partitions(current: DataFrame | None, delta: DataFrame, partition_col: str) -> DataFrame | None:
    """Rows of ``current`` in partitions that ``delta`` touches.

    The partition values of a batch are few, so the semi join broadcasts them
    and prunes the scan of ``current`` to those partitions.
    """
    if current is None:
        return None
    keys = delta.select(partition_col).distinct()
    return current.join(F.broadcast(keys), partition_col, "left_semi")


def upsert_rows(
    spark: SparkSession,
    table_dir: str,
    rows: DataFrame,
    keys: Sequence[str],
    batch_id: str,
    partition_col: str,
    partition_of: Callable[[DataFrame], Column],
) -> bool:
    """Insert or replace rows by key: a row of ``rows`` replaces the stored row
    with the same ``keys``. ``partition_of(df)`` gives the partition of a row
    (a function of its keys); only the partitions of ``rows`` are rewritten."""
    keys = list(keys)

    def compute(current: DataFrame | None) -> DataFrame:
        new = rows.withColumn(partition_col, partition_of(rows))
        old = touched_partitions(current, new, partition_col)
        if old is None:
            return new
        kept = old.select(*new.columns).join(new.select(*keys), keys, "left_anti")
        return new.unionByName(kept)

    return merge_partitions(spark, table_dir, batch_id, partition_col, compute)
