"""The incremental mart equals a full rebuild after every batch, in whatever order rows arrive."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from stockroom.plans import incremental
from stockroom.sources.tables import read_table
from tests.oracle import assert_matches, rows

SOURCES = ["purchases", "purchase_items", "change_records"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_equals_rebuild_and_a_second_run_changes_nothing(spark, data_root, scratch, folder):
    path = os.path.join(data_root, folder)
    for _ in range(2):
        assert_matches(incremental.gmv_mart_incremental(spark, path, scratch), incremental.GMV_MART_INCREMENTAL_SQL, path)


def test_every_batch_equals_a_rebuild_of_what_has_arrived(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr("stockroom.sources.storage.FOLDERS_AT_MOST", 2)
    tables = {t: read_table(spark, small_dir, t) for t in SOURCES}
    # Half of the products are unknown at the start; all sources arrive in pieces that don't belong together.
    products = read_table(spark, small_dir, "products").where("product_id % 2 = 0").cache()
    arrives = {"purchases": F.col("purchase_id") % 4, "purchase_items": F.xxhash64("purchase_id", "product_id") % 4,
               "change_records": F.floor(F.col("offset") / 40)}
    con = duckdb.connect()
    con.register("products", products.toPandas())
    for batch_id in range(4):
        last = batch_id == 3
        new = {t: df.where(arrives[t] >= 3 if last else F.abs(arrives[t]) == batch_id) for t, df in tables.items()}
        if last:
            new = {t: df.where(~F.abs(arrives[t]).isin(0, 1, 2)) for t, df in tables.items()}
        for _ in range(2):  # a batch that is repeated changes nothing
            incremental.apply_sales_batch(spark, scratch, batch_id, *[new[t] for t in SOURCES], products)
        for t, df in tables.items():
            so_far = df if last else df.where(F.abs(arrives[t]) <= batch_id)
            con.register(t, so_far.toArrow())
        want = con.execute(incremental.GMV_MART_INCREMENTAL_SQL).fetchall()
        assert want and rows(incremental.sales_mart(spark, scratch).collect()) == rows(want)
