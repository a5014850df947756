"""Parquet table access by name, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowflow.sources.schemas import BY_NAME


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's declared schema.

    Column pruning and filter push-down reach the Parquet scan as usual; the
    schema only replaces inference.
    """
    reader = spark.read
    schema = BY_NAME.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return that table, so that
    what reads it several times does not compute ``df`` again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the cluster has
    task slots (one large file or row group, for instance) round-robin over
    all slots, so that CPU-heavy row work such as tokenizing runs everywhere.

    Inputs that already come in enough partitions are returned unchanged, so
    large tables pay no extra shuffle. Filters that Spark pushes into the scan
    still run before the spread.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
