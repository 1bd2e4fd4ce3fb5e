"""Physical plans: pruning, push-down, bucketed joins, broadcasts, no Python in hot paths."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from stockroom.plans import files, layout, retail, vault


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    import io
    from contextlib import redirect_stdout
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_partitioned_scan_prunes_directories(spark, small_dir):
    plan = _formatted(files.partitioned_scan(spark, small_dir))
    assert "PartitionFilters: [isnotnull(purchase_payment_type" in plan
    assert "(purchase_payment_type#" in plan and "= card)" in plan


def test_range_scan_reads_touched_ranges_and_default(spark, small_dir):
    plan = _formatted(layout.range_scan(spark, small_dir))
    assert "PartitionFilters" in plan and "isnull(part_start" in plan
    assert "PushedFilters" in plan and "purchase_date" in plan


def test_bucketed_join_moves_no_rows(spark, small_dir):
    # Small tables would be broadcast; turn that off to see the bucketed join itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = layout.join_colocated(spark, small_dir)
        df.collect()
        plan = _formatted(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert "Exchange" not in plan


def test_flagship_prunes_columns_and_has_no_python(spark, small_dir):
    plan = _formatted(retail.gmv_by_store_category(spark, small_dir))
    assert "ReadSchema: struct<product_id:bigint,category_id:bigint>" in plan
    assert "ReadSchema: struct<purchase_id:bigint,store_id:bigint>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_code_lists_are_broadcast(spark, small_dir):
    plan = _formatted(retail.sales_detail(spark, small_dir, categories=["Toys"], keyword="a"))
    assert plan.count("BroadcastExchange") >= 2
    assert "EqualTo(category_name,Toys)" in plan


def test_vault_batch_filter_reaches_the_scan(spark, small_dir):
    raw = vault.raw_orders_batch(spark, small_dir, dt.date(1996, 1, 1), dt.date(1997, 1, 1), with_lines=False)
    plan = _formatted(raw)
    assert "PushedFilters: [IsNotNull(o_orderdate), GreaterThanOrEqual(o_orderdate" in plan


def _vault_plan(spark, small_dir, table) -> str:
    """Plan of a full load with no side small enough to broadcast by itself."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return _plan(vault.new_rows(table, vault.Stages(spark, small_dir), None))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("table", ["sat_lineitem", "link_inventory_allocation"])
def test_line_tables_shuffle_only_for_the_join_with_orders(spark, small_dir, table):
    assert _vault_plan(spark, small_dir, table).count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("table, read", [
    ("hub_part", ["lineitem", "orders"]), ("hub_supplier", ["lineitem", "orders"]),
    ("sat_part", ["lineitem", "orders", "part"]), ("sat_supplier", ["lineitem", "orders", "supplier"]),
    ("sat_supplier_nation", ["lineitem", "nation", "orders", "supplier"]),
    ("link_supplier_nation", ["lineitem", "orders", "supplier"]),
    ("hub_nation", ["customer", "lineitem", "orders", "orders", "supplier"])])
def test_vault_tables_read_only_what_they_store(spark, small_dir, table, read):
    assert sorted(re.findall(r"/(\w+)\.parquet", _vault_plan(spark, small_dir, table))) == read


def test_hub_keys_are_reduced_before_hashing(spark, small_dir):
    stages = vault.Stages(spark, small_dir)
    tree = _plan(vault.new_rows("hub_part", stages, None)).splitlines()
    partial = [i for i, line in enumerate(tree) if "partial_min(__o" in line]
    assert partial and "HashAggregate" in tree[partial[0]]
    # Lines below the partial aggregate are closer to the scan: no hashing there.
    assert not any("md5" in line.lower() for line in tree[partial[0]:])
    assert any("md5" in line.lower() for line in tree[:partial[0]])
