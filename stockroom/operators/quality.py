"""Data-quality metrics, constraint checks and declared-schema tests.

Metrics are computed together: every metric that is a plain aggregate
goes into one ``agg`` (one scan of the data); metrics that need their own
grouping, such as uniqueness, run as a separate aggregate and join the
result as a scalar subquery. Results are small DataFrames:

- metrics: ``(entity, instance, name, value)``
- checks: ``(check, check_level, check_status, constraint, constraint_status, value)``

A constraint fails when its value is NULL (for example a ratio over empty
input). A check succeeds when all its constraints do and otherwise takes
its level (``Warning`` or ``Error``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


# --- metrics ----------------------------------------------------------------------

@dataclass(frozen=True)
class Metric:
    """A named measurement of a DataFrame.

    ``aggregate`` is an aggregate expression evaluated in the shared pass;
    ``frame`` instead returns a one-row, one-column DataFrame for metrics that
    need their own grouping.
    """

    entity: str
    instance: str
    name: str
    aggregate: Column | None = None
    frame: Callable[[DataFrame], DataFrame] | None = None


def size() -> Metric:
    return Metric("Dataset", "*", "Size", aggregate=F.count(F.lit(1)).cast("double"))


def completeness(col: str, blank_is_missing: bool = False) -> Metric:
    """Share of rows where ``col`` is present; blanks count as present unless asked otherwise."""
    present = F.col(col).isNotNull()
    if blank_is_missing:
        present = present & (F.trim(F.col(col).cast("string")) != "")
    return Metric("Column", col, "Completeness",
                  aggregate=_ratio(F.count_if(present), F.count(F.lit(1))))


def compliance(label: str, predicate: str | Column) -> Metric:
    """Share of all rows for which the predicate is true; NULL counts as not true."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return Metric("Column", label, "Compliance",
                  aggregate=_ratio(F.count_if(F.coalesce(pred, F.lit(False))), F.count(F.lit(1))))


def maximum(col: str) -> Metric:
    return Metric("Column", col, "Maximum", aggregate=F.max(F.col(col)).cast("double"))


def minimum(col: str) -> Metric:
    return Metric("Column", col, "Minimum", aggregate=F.min(F.col(col)).cast("double"))


def uniqueness(cols: Sequence[str]) -> Metric:
    """Share of rows with a non-NULL key whose key occurs exactly once.

    Grouping by the key is a partially aggregated shuffle; a key that holds
    many rows is one row per task after the map-side combine.
    """
    cols = list(cols)

    def frame(df: DataFrame) -> DataFrame:
        keyed = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        per_key = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("cnt"))
        return per_key.agg(_ratio(F.sum(F.when(F.col("cnt") == 1, F.lit(1)).otherwise(F.lit(0))), F.sum("cnt")))

    return Metric("Column", ",".join(cols), "Uniqueness", frame=frame)


def _metric_values(df: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """One row with a column ``m{i}`` per metric, from one shared aggregate pass."""
    aggs = [m.aggregate.alias(f"m{i}") for i, m in enumerate(metrics) if m.aggregate is not None]
    row = df.agg(*aggs) if aggs else df.sparkSession.range(1).drop("id")
    for i, m in enumerate(metrics):
        if m.frame is not None:
            row = row.withColumn(f"m{i}", m.frame(df).scalar().cast("double"))
    return row


def dq_analyze(df: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Compute many metrics in one pass, as rows ``(entity, instance, name, value)``."""
    row = _metric_values(df, metrics)
    structs = [F.struct(F.lit(m.entity).alias("entity"), F.lit(m.instance).alias("instance"),
                        F.lit(m.name).alias("name"), F.col(f"m{i}").cast("double").alias("value"))
               for i, m in enumerate(metrics)]
    return row.select(F.inline(F.array(*structs)))


# --- constraints and checks -------------------------------------------------------

@dataclass(frozen=True)
class Constraint:
    name: str
    metric: Metric
    assertion: Callable[[Column], Column]


@dataclass(frozen=True)
class Check:
    name: str
    level: str  # "Warning" or "Error"
    constraints: Sequence[Constraint] = field(default_factory=tuple)


def is_one(v: Column) -> Column:
    return v == F.lit(1.0)


def check_max(col: str, assertion: Callable[[Column], Column], name: str | None = None) -> Constraint:
    return Constraint(name or f"max {col}", maximum(col), assertion)


def check_non_negative(col: str, name: str | None = None) -> Constraint:
    """No negative value; NULL passes."""
    ok = (F.col(col) >= 0) | F.col(col).isNull()
    return Constraint(name or f"{col} non-negative", compliance(f"{col} non-negative", ok), is_one)


def check_complete(col: str, name: str | None = None) -> Constraint:
    return Constraint(name or f"{col} complete", completeness(col), is_one)


def check_contained_in(col: str, values: Sequence[str], name: str | None = None) -> Constraint:
    """Only the allowed values, compared exactly; NULL passes."""
    ok = F.col(col).isin(list(values)) | F.col(col).isNull()
    return Constraint(name or f"{col} contained in", compliance(f"{col} contained in", ok), is_one)


def check_size(assertion: Callable[[Column], Column], name: str = "size") -> Constraint:
    return Constraint(name, size(), assertion)


def check_unique(cols: Sequence[str] | str, name: str | None = None) -> Constraint:
    cols = [cols] if isinstance(cols, str) else list(cols)
    return Constraint(name or f"{','.join(cols)} unique", uniqueness(cols), is_one)


def dq_verify(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate named checks; one result row per constraint."""
    flat = [(chk, con) for chk in checks for con in chk.constraints]
    row = _metric_values(df, [con.metric for _, con in flat])
    status = {}
    for i, (_, con) in enumerate(flat):
        v = F.col(f"m{i}")
        status[i] = F.when(v.isNotNull() & F.coalesce(con.assertion(v), F.lit(False)), F.lit("Success")) \
            .otherwise(F.lit("Failure"))
    structs = []
    for chk in checks:
        idx = [i for i, (c, _) in enumerate(flat) if c is chk]
        all_ok = reduce(lambda a, b: a & b, [status[i] == "Success" for i in idx])
        chk_status = F.when(all_ok, F.lit("Success")).otherwise(F.lit(chk.level))
        for i in idx:
            structs.append(F.struct(
                F.lit(chk.name).alias("check"), F.lit(chk.level).alias("check_level"),
                chk_status.alias("check_status"), F.lit(flat[i][1].name).alias("constraint"),
                status[i].alias("constraint_status"), F.col(f"m{i}").cast("double").alias("value")))
    return row.select(F.inline(F.array(*structs)))


# --- declared-schema tests ----------------------------------------------------------

def check_primary_key(df: DataFrame, cols: Sequence[str], count_name: str = "n_rows") -> DataFrame:
    """Keys that occur in more than one row or have a NULL part, with their row counts."""
    cols = list(cols)
    per_key = df.groupBy(*cols).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return per_key.filter((F.col(count_name) > 1) | any_null)


def check_foreign_key(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Orphan child key values and the child rows holding each; a NULL child value passes.

    The child side is first reduced to one row per key value (a partially
    aggregated count), so the anti-join moves distinct keys, not rows, and a
    hot key costs nothing extra.
    """
    counts = child.filter(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("key_value")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    parent_keys = parent.select(F.col(parent_col).alias("key_value")).filter(F.col("key_value").isNotNull())
    return counts.join(parent_keys, "key_value", "left_anti")


@dataclass(frozen=True)
class ColumnRule:
    column: str
    not_null: bool = False
    max_length: int | None = None


def check_column_contract(df: DataFrame, key: Sequence[str], rules: Sequence[ColumnRule]) -> DataFrame:
    """Rows breaking NOT NULL or length rules, with the sorted list of reasons."""
    reasons = []
    for r in rules:
        if r.not_null:
            reasons.append(F.when(F.col(r.column).isNull(), F.lit(f"{r.column} is null")))
        if r.max_length is not None:
            reasons.append(F.when(F.length(F.col(r.column)) > r.max_length, F.lit(f"{r.column} too long")))
    listed = F.array_sort(F.array_compact(F.array(*reasons)))
    return df.select(*key, listed.alias("reasons")).filter(F.size("reasons") > 0)


def unique_failures(df: DataFrame, col: str) -> DataFrame:
    """Number of distinct non-NULL values occurring more than once (one row)."""
    per_value = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("cnt"))
    return per_value.agg(F.count_if(F.col("cnt") > 1).cast("bigint").alias("failures"))


def not_null_failures(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count_if(F.col(col).isNull()).cast("bigint").alias("failures"))


def model_tests(models: Sequence[tuple[str, DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Declared tests ``(table, frame, column, tests)``; one row per test with its failures.

    Test names are ``<test>_<table>_<column>``; status is ``pass`` when no
    row fails.
    """
    runners = {"unique": unique_failures, "not_null": not_null_failures}
    parts = []
    for table, frame, col, tests in models:
        for test in tests:
            res = runners[test](frame, col)
            parts.append(res.select(F.lit(f"{test}_{table}_{col}").alias("test_name"), "failures"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def predicate_test(df: DataFrame, test_name: str, bad_when: Column) -> DataFrame:
    """User-defined test: count rows matching ``bad_when``; passes when there are none."""
    res = df.agg(F.count_if(F.coalesce(bad_when, F.lit(False))).cast("bigint").alias("failures"))
    return res.select(F.lit(test_name).alias("test_name"), "failures",
                      F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))
