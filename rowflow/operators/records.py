"""Whole-record comparison and rendering."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def records_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when the two records agree field by field; a null equals only a
    null, and text compares exactly."""
    if len(left) != len(right):
        raise ValueError("records must have the same number of fields")
    return reduce(lambda a, b: a & b, [lc.eqNullSafe(rc) for lc, rc in zip(left, right)])


def render_record(names: Sequence[str]) -> Column:
    """The named columns as one JSON object (null members are left out)."""
    return F.to_json(F.struct(*[F.col(n) for n in names]))
