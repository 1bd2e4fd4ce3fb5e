"""Data Vault loaders: staging, hubs, links, satellites and transactional links.

All loaders are insert-only. Each takes the new batch (one or more staged
DataFrames) and, optionally, the rows already stored, and returns only the
rows to append:

- hubs and links keep one row per hash key: the earliest load date, then
  the earliest source in the listed order, then the smallest remaining
  columns. Keys already stored are removed with an anti-join.
- satellites keep one row per key and load date (lowest hashdiff on a
  conflict), drop rows not later than the key's latest stored load date, and
  keep a row only when its hashdiff differs from the key's previous version.
- transactional links keep one row per key from the earliest load date.

Picking one row per key is an aggregate of ``min`` over a struct, so it is
combined map-side and a hot key does not pin one task. The only window, the
satellite's previous-version lookup, runs after the reduction to one row per
key and load date, so each window partition holds at most one row per load
date of that key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stockroom.functions.hashing import hash_key
from stockroom.operators.relational import pick_per_key

LOAD_DATE = "load_date"
RECORD_SOURCE = "record_source"
SOURCE_RANK = "__source_rank"


def stage(df: DataFrame, derived: Mapping[str, Column] | None = None,
          hashed: Mapping[str, Column] | None = None) -> DataFrame:
    """Keep the source columns, add derived columns, then hash columns that may use them."""
    out = df.withColumns(dict(derived)) if derived else df
    return out.withColumns(dict(hashed)) if hashed else out


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _not_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _first_per_key(rows: DataFrame, pk: str, order: Sequence[str]) -> DataFrame:
    return pick_per_key(rows, [pk], [F.col(c) for c in order])


def first_seen(sources: Sequence[tuple[str, DataFrame]], parts: Sequence[str]) -> DataFrame:
    """Earliest load date and source of each distinct tuple of business-key parts.

    Each source holds the part columns and ``load_date``; sources are ranked
    by their position in the list. The order (load date, then position) is
    packed into one long, so the reduction is a hash aggregate of ``min``
    that is combined map-side: a key seen on millions of rows costs one row
    per task before the shuffle. Hash keys are computed afterwards, on the
    reduced rows only.
    """
    coded = [df.select(*parts, (F.unix_date(F.col(LOAD_DATE)).cast("long") * len(sources) + i).alias("__o"))
             .filter(F.col("__o").isNotNull()) for i, (_, df) in enumerate(sources)]
    first = _union(coded).groupBy(*parts).agg(F.min("__o").alias("__o"))
    names = F.array(*[F.lit(name) for name, _ in sources])
    rank = F.pmod(F.col("__o"), F.lit(len(sources)))
    return first.select(*parts,
                        F.date_from_unix_date(F.floor((F.col("__o") - rank) / len(sources)).cast("int")).alias(LOAD_DATE),
                        rank.cast("int").alias(SOURCE_RANK),
                        F.element_at(names, (rank + 1).cast("int")).alias(RECORD_SOURCE))


def load_keyed(sources: Sequence[tuple[str, DataFrame]], parts: Sequence[str], pk: str,
               outputs: Mapping[str, Column], required: Sequence[str],
               existing: DataFrame | None = None) -> DataFrame:
    """New hub or link rows computed from business-key parts.

    ``outputs`` derives the stored columns (the hash key ``pk``, business keys
    or parent hash keys) from the parts; rows where a ``required`` output is
    NULL are skipped. One row per ``pk`` is kept (earliest load date, then
    source, then smallest values) and keys already stored are removed.
    Different integer parts never share a hash key, so only parts of other
    types, which are trimmed and upper-cased for it, are reduced again.
    """
    first = first_seen(sources, parts)
    rows = first.select(*[expr.alias(name) for name, expr in outputs.items()],
                        LOAD_DATE, RECORD_SOURCE, SOURCE_RANK).filter(_not_null(list(required)))
    exact = all(isinstance(first.schema[p].dataType, IntegralType) for p in parts)
    picked = rows if exact else _first_per_key(rows, pk, [LOAD_DATE, SOURCE_RANK])
    if existing is not None:
        picked = picked.join(existing.select(pk), pk, "left_anti")
    return picked.select(*outputs, LOAD_DATE, RECORD_SOURCE)


def load_satellite(batch: DataFrame, pk: str, hashdiff: str, payload: Sequence[str],
                   effective_from: str = "effective_from",
                   existing: DataFrame | None = None, parts: Sequence[str] = ()) -> DataFrame:
    """New satellite versions ``(pk, hashdiff, *payload, effective_from, load_date, record_source)``.

    With ``parts``, the integer business-key columns that ``pk`` is the hash
    of, rows are reduced and compared by these and hashed last. Rows that a
    join has just brought together by such a column then stay where they are.
    """
    keys = list(parts) or [pk]
    kept = [hashdiff, *payload, effective_from, LOAD_DATE, RECORD_SOURCE]
    rows = batch.select(*keys, *kept).filter(F.col(LOAD_DATE).isNotNull())
    # One row per key and load date; the lowest hashdiff wins a conflict.
    rows = pick_per_key(rows, [*keys, LOAD_DATE], [F.col(hashdiff)])
    if parts:
        rows = rows.withColumn(pk, hash_key(*parts))
    rows = rows.filter(F.col(pk).isNotNull())
    stored_hd = F.lit(None).cast("string")
    if existing is not None:
        latest = pick_per_key(existing.select(pk, LOAD_DATE, hashdiff), [pk], [F.col(LOAD_DATE)], latest=True)
        latest = latest.select(pk, F.col(LOAD_DATE).alias("__stored_ld"), F.col(hashdiff).alias("__stored_hd"))
        rows = rows.join(latest, pk, "left").filter(
            F.col("__stored_ld").isNull() | (F.col(LOAD_DATE) > F.col("__stored_ld")))
        stored_hd = F.col("__stored_hd")
        keys = [pk]
    previous = F.coalesce(F.lag(hashdiff).over(Window.partitionBy(*keys).orderBy(LOAD_DATE)), stored_hd)
    changed = previous.isNull() | (previous != F.col(hashdiff))
    return rows.withColumn("__keep", changed).filter("__keep").select(pk, *kept)


def load_t_link(batch: DataFrame, pk: str, columns: Sequence[str], tie_breakers: Sequence[str] = (),
                existing: DataFrame | None = None) -> DataFrame:
    """New transactional-link rows: one per key from its earliest load date; rows without a date come last."""
    cols = list(dict.fromkeys([pk, *columns, *tie_breakers, LOAD_DATE, RECORD_SOURCE]))
    rows = batch.select(*cols).filter(_not_null([pk]))
    picked = pick_per_key(rows, [pk], [F.col(LOAD_DATE).isNull(), *(F.col(c) for c in (LOAD_DATE, *tie_breakers))])
    if existing is not None:
        picked = picked.join(existing.select(pk), pk, "left_anti")
    return picked.select(pk, *[c for c in columns if c != pk], LOAD_DATE, RECORD_SOURCE)
