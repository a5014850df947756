"""Explicit schemas of the input tables; reading with them skips schema
inference and fixes column order and types."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RIDE_LINES = _schema(("line_id", _L), ("file", _S), ("line_no", _L), ("arrived_at", _TS), ("value", _S))
TEXT_LINES = _schema(("line_id", _L), ("path", _S), ("line_no", _L), ("value", _S))
PLANTS = _schema(("plant_id", _L), ("icon", _S), ("name", _S), ("duration", _S), ("listed_at", _TS))
PLANT_CHANGES = _schema(
    ("change_id", _L), ("plant_id", _L), ("op", _S), ("icon", _S), ("name", _S),
    ("duration", _S), ("changed_at", _TS),
)
HARVEST_LOG = _schema(
    ("harvest_id", _L), ("plant_id", _L), ("icon", _S), ("season", _S), ("qty", _L),
    ("harvested_at", _TS), ("recorded_at", _TS),
)
DURATION_RULES = _schema(("duration", _S), ("keep", _B))
ORDERS = _schema(
    ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _D),
    ("o_orderdate", _TS), ("o_orderpriority", _S),
)
DOCUMENTS = _schema(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L))
CONVERSATIONS = _schema(("conv_id", _L), ("turn", _L), ("role", _S), ("text", _S))

BY_NAME: dict[str, T.StructType] = {
    "ride_lines": RIDE_LINES,
    "text_lines": TEXT_LINES,
    "plants": PLANTS,
    "plant_changes": PLANT_CHANGES,
    "harvest_log": HARVEST_LOG,
    "duration_rules": DURATION_RULES,
    "orders": ORDERS,
    "documents": DOCUMENTS,
    "conversations": CONVERSATIONS,
}
