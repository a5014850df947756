"""Plain-text folders: one row per line in, one newline-terminated line out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Byte-order mark written at the start of every file by ``write_text_per_key``.
BOM = "﻿"


def read_text(spark: SparkSession, paths: str | list[str], column: str = "value") -> DataFrame:
    """Read text files (a path, folder, glob or list) as one string column.

    Lines end at ``\\n``, ``\\r\\n`` or a lone ``\\r``; a UTF-8 byte-order mark
    at the start of a file is dropped; blank lines are kept; ``.gz`` files are
    decompressed. Partition folders (``key=value``) add their key columns.
    """
    schema = T.StructType([T.StructField(column, T.StringType(), True)])
    return spark.read.schema(schema).text(paths)


def read_text_per_file(spark: SparkSession, folder: str, name: str = "path", *, keyed: bool = False) -> DataFrame:
    """Read a folder of text files as ``name, value``: every line with the file it came from.

    A line ends at ``\\n`` alone, so that a ``\\r`` inside or at the end of it
    stays. ``name`` is the location of the file, or with ``keyed`` the key under
    which ``write_text_per_key`` wrote it, always as text. A UTF-8 byte-order
    mark at the start of a file is dropped.
    """
    reader = spark.read.option("lineSep", "\n")
    if keyed:
        return reader.schema(f"value string, `{name}` string").text(folder).select(name, "value")
    lines = reader.option("recursiveFileLookup", "true").schema("value string").text(folder)
    return lines.select(F.col("_metadata.file_path").alias(name), "value")


def write_text(df: DataFrame, path: str, column: str | None = None, *, overwrite: bool = False) -> None:
    """Write one string column as a text folder, one line per row.

    Null values are written as empty lines. The folder must not exist unless
    ``overwrite`` is set.
    """
    name = column or df.columns[0]
    out = df.select(F.col(name).cast("string").alias("value"))
    out.write.mode("overwrite" if overwrite else "errorifexists").text(path)


def write_text_per_key(
    df: DataFrame,
    path: str,
    key: str,
    line: str,
    order: str | Column,
) -> None:
    """Write one UTF-8 text file per ``key`` value, lines sorted by ``order``.

    Every file starts with a byte-order mark, so that a reader that drops a
    leading mark (as Spark's and most others do) gives back the first line
    exactly, even when the line itself starts with U+FEFF. Rows are shuffled
    once by key; each key's lines are written by one task, in order.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    w = Window.partitionBy(key).orderBy(order_col)
    marked = (
        df.repartition(F.col(key))
        .withColumn("_first", F.row_number().over(w) == 1)
        .select(
            F.col(key),
            order_col.alias("_order"),
            F.when(F.col("_first"), F.concat(F.lit(BOM), F.col(line)))
            .otherwise(F.col(line))
            .alias("value"),
        )
        .sortWithinPartitions(key, "_order")
        .drop("_order")
    )
    marked.write.mode("errorifexists").partitionBy(key).text(path)
