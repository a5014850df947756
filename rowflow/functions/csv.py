"""Positional CSV fields read as plain comma-split text (quotes mean nothing)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number in text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def field_or_default(line: Column, index: int, default: str) -> Column:
    """Zero-based field ``index`` of the comma-split line, or ``default`` when
    the line has fewer pieces. An empty piece is returned as is."""
    return F.coalesce(F.get(F.split(line, ",", -1), index), F.lit(default))


def decimal_or_null(text: Column) -> Column:
    """Read space-trimmed text as a double when it is a plain decimal number."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))
