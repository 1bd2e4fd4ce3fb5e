"""Relational building blocks: projections, filters, joins, aggregates,
windows, sorts and unions.

Every operator returns a lazy DataFrame; Catalyst pushes the filters and
column selections into the scans. Joins are left to the planner and to
adaptive execution, which broadcasts a side that proves small at run time and
splits skewed partitions when a key is hot.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.text import contains_keyword

def _cols(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


# --- projections and filters -------------------------------------------------

def filter_in(df: DataFrame, col: str, values: Iterable | None) -> DataFrame:
    """Multi-select filter; an empty or missing list keeps every row."""
    vals = list(values or [])
    return df.filter(F.col(col).isin(vals)) if vals else df


def distinct_values(df: DataFrame, cols) -> DataFrame:
    return df.select(*_cols(cols)).distinct()


# --- joins --------------------------------------------------------------------

def join_outer_reduced(fact: DataFrame, dim: DataFrame, on) -> DataFrame:
    """Keep every dimension row with its matching fact rows.

    Equivalent to ``fact.join(dim, on, 'right')``, written so that a hot key
    on the fact side can be split: the matches come from an inner join (where
    adaptive execution may split a skewed partition on either side), and the
    dimension rows without facts come from an anti-join against the fact's
    distinct keys (a partially aggregated, skew-free list), with NULL fact
    columns. Facts whose key the dimension lacks never reach the output.
    """
    keys = _cols(on)
    matched = fact.join(dim, keys, "inner")
    fact_keys = fact.select(*keys).filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])) \
        .distinct()
    lonely = dim.join(fact_keys, keys, "left_anti")
    fact_only = [f for f in fact.schema.fields if f.name not in keys]
    lonely = lonely.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in fact_only])
    return matched.unionByName(lonely)


def join_semi(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right``; never repeats a left row."""
    return left.join(right.select(*_cols(keys)), _cols(keys), "left_semi")


# --- aggregates ---------------------------------------------------------------

def key_cardinality(df: DataFrame, cols) -> DataFrame:
    """Rows and exact distinct non-NULL values of candidate keys, plus the top value's share.

    One row per column. The top share needs a count per value; that is a
    partially aggregated shuffle, so a hot value costs one row per task.
    """
    out = []
    for c in _cols(cols):
        per_value = df.groupBy(F.col(c).alias("v")).agg(F.count(F.lit(1)).alias("cnt"))
        out.append(per_value.agg(
            F.lit(c).alias("column_name"),
            F.sum("cnt").cast("bigint").alias("n_rows"),
            F.count("v").cast("bigint").alias("n_distinct"),
            F.max(F.when(F.col("v").isNotNull(), F.col("cnt"))).alias("top_cnt"),
        ))
    res = reduce(DataFrame.unionByName, out)
    return res.select(
        "column_name",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "n_distinct",
        F.try_divide(F.col("top_cnt").cast("double"), F.col("n_rows").cast("double")).alias("top_share"),
    )


def column_extremes(df: DataFrame, col: str, dtype: str | None = None) -> DataFrame:
    c = F.col(col).cast(dtype) if dtype else F.col(col)
    return df.agg(F.max(c).alias(f"max_{col}"), F.min(c).alias(f"min_{col}"))


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """Sample Pearson correlation over pairs where both values are present.

    Computed as ``covar_samp / (stddev_samp(x) * stddev_samp(y))`` with a safe
    division, so a constant column or fewer than two pairs gives NULL instead
    of an error.
    """
    pairs = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")) \
        .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.covar_samp("x", "y").alias("cov"),
        F.stddev_samp("x").alias("sx"),
        F.stddev_samp("y").alias("sy"),
    )
    denom = F.col("sx") * F.col("sy")
    r = F.when((F.col("n_pairs") >= 2) & (denom > 0), F.try_divide(F.col("cov"), denom))
    # Rounding can push |r| a hair above 1; clamp, keeping NULL as NULL.
    clamped = F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
    return agg.select(F.col("n_pairs").cast("bigint").alias("n_pairs"), clamped.alias("pearson_r"))


# --- windows ------------------------------------------------------------------

def share_of_total(df: DataFrame, value: str, name: str = "pct", scale: float = 100.0) -> DataFrame:
    """Each row's value as a share of the column total.

    The total is a scalar subquery: one partially aggregated pass that
    yields a single value, instead of an unpartitioned window that would
    pull every row into one task.
    """
    total = df.agg(F.sum(value)).scalar()
    share = F.try_divide(F.lit(scale) * F.col(value).cast("double"), total.cast("double"))
    return df.withColumn(name, share)


def pick_per_key(df: DataFrame, keys, order: Sequence[Column], latest: bool = False) -> DataFrame:
    """One row per key: the first row in ``order`` (or the last with ``latest``).

    Implemented as an aggregate of ``min``/``max`` over a struct that leads
    with the ordering columns, so the work is partially aggregated before the
    shuffle and a key holding a third of the rows costs no more than others.
    Ties on the order columns fall to the remaining columns, so the result
    never depends on input order.
    """
    key_cols = _cols(keys)
    others = [c for c in df.columns if c not in key_cols]
    order_names = [f"__o{i}" for i in range(len(order))]
    packed = df.select(*key_cols, F.struct(*[o.alias(n) for o, n in zip(order, order_names)],
                                           *[F.col(c) for c in others]).alias("__row"))
    pick = F.max("__row") if latest else F.min("__row")
    return packed.groupBy(*key_cols).agg(pick.alias("__row")).select(
        *key_cols, *[F.col("__row")[c].alias(c) for c in others])


# --- sorting, limits, unions ----------------------------------------------------

def sort_rows(df: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """Sort by ``(column, ascending)`` pairs; NULLs last ascending, first descending."""
    return df.orderBy(*[F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_first()
                        for c, asc in keys])


def first_rows(df: DataFrame, n: int, order: Sequence[tuple[str, bool]]) -> DataFrame:
    """The first ``n`` rows in a stated order, so repeated runs agree."""
    return sort_rows(df, order).limit(n)
