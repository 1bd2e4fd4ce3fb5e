"""Text helpers: whitespace tokenisation and substring search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.split() sees it: ASCII tab to carriage return,
# the separator controls U+001C to U+001F, space, NEL, no-break space, and the
# Unicode spaces U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0b\\f\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+"
)


def tokens(text) -> Column:
    """Array of the non-empty pieces between whitespace runs; NULL text gives NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(c, WHITESPACE_CLASS), lambda t: t != F.lit(""))


def contains_keyword(c, keyword: str | None) -> Column:
    """Case-sensitive substring test; an empty keyword keeps every row."""
    if not keyword:
        return F.lit(True)
    col = F.col(c) if isinstance(c, str) else c
    return col.contains(keyword)
