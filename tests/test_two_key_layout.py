"""A filter on either key opens little more than its share of the files, and no row is lost."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stockroom.operators.layout import files_needed, two_key_layout
from stockroom.plans.layout import purchases_two_key_layout
from stockroom.sources.tables import read_table


def _check(report, rows: int, files: int) -> None:
    for r in report:
        assert 1 <= r.files_needed <= files * (r.n_rows / rows + 1 / 3), r


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_purchases(spark, data_root, scratch, folder):
    source = read_table(spark, os.path.join(data_root, folder), "purchases")
    report = purchases_two_key_layout(spark, os.path.join(data_root, folder), path=f"{scratch}/out").collect()
    stored = spark.read.parquet(f"{scratch}/out")
    assert stored.exceptAll(source).isEmpty() and source.exceptAll(stored).isEmpty()
    sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) == 64 and max(sizes) < 2 * source.count() / 64
    _check(report, source.count(), 64)
    for column, values in (("store_id", source.select("store_id")), ("purchase_day", source.select(F.to_date("purchase_date")))):
        counts = {str(k): n for k, n in values.groupBy(values.columns[0]).count().collect()}
        assert {r.filter_value: r.n_rows for r in report if r.filter_column == column} == counts


def test_hot_and_missing_values(spark, scratch):
    """A third of the rows in one value of each key, a tenth without any."""
    df = spark.range(6000).select("id", F.expr("CASE WHEN id % 3 = 0 THEN 1 WHEN id % 10 > 0 THEN id % 501 END").alias("a"),
                                  F.expr("CASE WHEN id % 3 = 1 THEN 5 ELSE id % 97 END").alias("b"))
    for files in (40, 64):
        stored = two_key_layout(df, f"{scratch}/{files}", F.col("a"), F.col("b"), files)
        assert stored.select("id").distinct().count() == stored.count() == 6000
        _check(files_needed(stored, {"a": F.col("a"), "b": F.col("b")}).collect(), 6000, files)
