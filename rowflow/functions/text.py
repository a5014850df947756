"""Text column helpers: line clean-up, whitespace tokenizing, literal splits.

All helpers return Spark ``Column`` expressions built from JVM-side functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000. This is
# the set that Python's str.split() treats as white space.
WHITESPACE_CLASS = (
    r"\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
# A token is a maximal run of characters outside that set.
TOKEN_PATTERN = f"[^{WHITESPACE_CLASS}]+"
# A string made only of white space (at least one character).
ALL_SPACE_PATTERN = rf"\A[{WHITESPACE_CLASS}]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line_marks(c: Column | str, *, bom: bool = True, cr: bool = True) -> Column:
    """Remove one leading U+FEFF and one trailing U+000D, as left by the file.

    Only those two marks go; no other trimming happens.
    """
    out = _col(c)
    if bom:
        out = F.regexp_replace(out, r"\A\x{feff}", "")
    if cr:
        out = F.regexp_replace(out, r"\r\z", "")
    return out


def tokens(c: Column | str) -> Column:
    """Array of whitespace-separated tokens; case and punctuation are kept.

    Runs of white space collapse and no token is empty; null text gives null,
    which explodes to no rows.
    """
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def plain_word(token: Column | str) -> Column:
    """A token in lower case without the outer characters that are neither
    letters, marks nor numbers; empty if nothing is left."""
    return F.lower(F.regexp_replace(_col(token), r"\A[^\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+\z", ""))


def quote_literal(delimiter: str) -> str:
    """Regular expression matching ``delimiter`` literally."""
    if not delimiter:
        raise ValueError("delimiter must be a non-empty string")
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in delimiter)


def split_literal(c: Column | str, delimiter: str) -> Column:
    """Split at every occurrence of a literal delimiter, keeping empty pieces."""
    return F.split(_col(c), quote_literal(delimiter), -1)


def is_space(c: Column | str) -> Column:
    """True for a non-empty string made only of white space (Python ``isspace``)."""
    return _col(c).rlike(ALL_SPACE_PATTERN)


def is_alnum(c: Column | str) -> Column:
    """True for a non-empty string of letters and digits only (Python ``isalnum``)."""
    return _col(c).rlike(r"\A[\p{L}\p{N}]+\z")


def first_char(c: Column | str) -> Column:
    """First code point of a string; empty in, empty out."""
    return F.substring(_col(c), 1, 1)


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (the token separator set)."""
    return F.regexp_replace(_col(c), rf"\A[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+\z", "")
