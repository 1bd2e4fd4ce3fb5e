"""Data Vault hash keys and hashdiffs.

A hash key identifies a business key made of one or more parts. Each part
is rendered as text (integers as digits, money already cast to
``decimal(15,2)``, dates as ``yyyy-MM-dd``), trimmed and upper-cased; a
NULL or empty part becomes ``^^``; the parts are joined by ``||`` and the
upper-case hex MD5 of that text is the key. A key whose parts are all
NULL is NULL, so it can be dropped before loading.

A hashdiff fingerprints a payload the same way, but keeps the case of the
values, orders the columns by name and is never NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARK = "^^"
SEPARATOR = "||"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def render_part(c, upper: bool = True) -> Column:
    """Text form of one part: trimmed, optionally upper-cased, empty as NULL."""
    text = F.trim(_col(c).cast("string"))
    if upper:
        text = F.upper(text)
    return F.nullif(text, F.lit(""))


def hash_key(*cols) -> Column:
    """Upper-case hex MD5 of the parts in the listed order; NULL if all parts are NULL."""
    parts = [render_part(c) for c in cols]
    joined = F.concat_ws(SEPARATOR, *[F.coalesce(p, F.lit(NULL_MARK)) for p in parts])
    all_null = reduce(lambda a, b: a & b, [p.isNull() for p in parts])
    return F.when(all_null, F.lit(None).cast("string")).otherwise(F.upper(F.md5(joined)))


def hashdiff(*cols: str) -> Column:
    """Fingerprint of a payload: columns sorted by name, case kept, never NULL."""
    ordered = sorted(cols)
    parts = [F.coalesce(render_part(c, upper=False), F.lit(NULL_MARK)) for c in ordered]
    return F.upper(F.md5(F.concat_ws(SEPARATOR, *parts)))
