"""Running user-written Python functions over DataFrames.

Built-in column functions come first; these wrappers are for logic that no
built-in expresses. Values travel to Python in Arrow batches, never one row
at a time over pickled rows, and arrive as exact Python values (integers stay
integers, nulls are ``None``). User functions must be pure: Spark may call one
more than once for a row when it retries a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def user_map(
    df: DataFrame, fn: Callable, col: str, out: str, return_type: T.DataType | str, *args, **kwargs
) -> DataFrame:
    """Add ``out = fn(col, *args, **kwargs)``; a null input gives null."""
    def call(v):
        return None if v is None else fn(v, *args, **kwargs)

    return df.withColumn(out, F.udf(call, return_type, useArrow=True)(F.col(col)))


def user_filter(df: DataFrame, fn: Callable, col: str, *args, **kwargs) -> DataFrame:
    """Keep rows where ``fn(col, *args, **kwargs)`` is true; a null input is dropped."""

    def call(v):
        return False if v is None else bool(fn(v, *args, **kwargs))

    return df.filter(F.udf(call, T.BooleanType(), useArrow=True)(F.col(col)))


def user_generator(
    df: DataFrame,
    fn: Callable[..., Iterable],
    col: str,
    keep: Sequence[str],
    out_fields: Sequence[tuple[str, T.DataType]],
    *args,
    **kwargs,
) -> DataFrame:
    """Run a generator ``fn(value, *args, **kwargs)`` on every row; it yields zero
    or more tuples, each becoming an output row next to the ``keep`` columns.

    Runs per partition over Arrow batches (``mapInArrow``); a null value yields
    nothing and the input row is never modified.
    """
    keep = list(keep)
    in_types = {f.name: f.dataType for f in df.schema.fields}
    schema = T.StructType(
        [T.StructField(k, in_types[k], True) for k in keep]
        + [T.StructField(n, t, True) for n, t in out_fields]
    )
    names = [f.name for f in schema.fields]
    n_keep = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [batch.column(i).to_pylist() for i in range(n_keep)]
            values = batch.column(n_keep).to_pylist()
            cols: list[list] = [[] for _ in names]
            for i, value in enumerate(values):
                if value is None:
                    continue
                for produced in fn(value, *args, **kwargs):
                    row = [kc[i] for kc in kept] + list(produced)
                    for c, v in zip(cols, row):
                        c.append(v)
            yield pa.RecordBatch.from_pydict(dict(zip(names, cols)))

    arrow_schema = _arrow_schema(schema)

    def run_typed(batches):
        for b in run(batches):
            yield b.cast(arrow_schema) if b.num_rows else pa.RecordBatch.from_pylist([], schema=arrow_schema)

    return df.select(*keep, col).mapInArrow(run_typed, schema)


_ARROW_TYPES = {
    T.LongType: pa.int64(),
    T.IntegerType: pa.int32(),
    T.StringType: pa.string(),
    T.DoubleType: pa.float64(),
    T.BooleanType: pa.bool_(),
}


def _arrow_type(t: T.DataType) -> pa.DataType:
    for cls, at in _ARROW_TYPES.items():
        if isinstance(t, cls):
            return at
    raise TypeError(f"unsupported type for a user function: {t}")


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    return pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])


def combine_per_key(
    df: DataFrame,
    key: str,
    value: str,
    fn: Callable[[object, object], object],
    return_type: T.DataType,
    *,
    empty=None,
    out: str = "total",
    keys_held: int = 100_000,
) -> DataFrame:
    """Combine the non-null values of each key with an associative, commutative
    binary function ``fn``; keys whose values are all null get ``empty``.

    Every task first folds its own rows per key, holding ``keys_held`` keys at
    most, so a hot key never lands whole in one task. The partial results are
    shuffled and sorted by key and folded as they pass by.
    """
    key_type = {f.name: f.dataType for f in df.schema.fields}[key]
    partial_schema = T.StructType([T.StructField(key, key_type, True), T.StructField("_partial", return_type, True)])
    partial_arrow = _arrow_schema(partial_schema)
    out_schema = T.StructType([T.StructField(key, key_type, True), T.StructField(out, return_type, True)])
    out_arrow = _arrow_schema(out_schema)

    def table(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
        keys, values = zip(*rows) if rows else ((), ())
        return pa.record_batch([pa.array(keys, schema[0].type), pa.array(values, schema[1].type)], schema=schema)

    def joined(a, b):
        return b if a is None else a if b is None else fn(a, b)

    def fold_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for batch in batches:
            for k, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held[k] = joined(held.get(k), v)
            if len(held) >= keys_held:
                yield table(held.items(), partial_arrow)
                held = {}
        yield table(held.items(), partial_arrow)

    def fold_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list = []  # the key that is passing by and its total so far
        for batch in batches:
            done = []
            for k, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if last and last[0] == k:
                    last[1] = joined(last[1], v)
                else:
                    done += [last] if last else []
                    last = [k, v]
            yield finished(done)
        yield finished([last] if last else [])

    def finished(rows: list[list]) -> pa.RecordBatch:
        return table([(k, empty if total is None else total) for k, total in rows], out_arrow)

    partials = df.select(key, value).mapInArrow(fold_rows, partial_schema)
    return partials.repartition(key).sortWithinPartitions(key).mapInArrow(fold_sorted, out_schema)
