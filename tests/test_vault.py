"""Vault loaders: batch splits, reruns and satellite versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockroom.operators import vault as v
from stockroom.plans import vault
from tests.oracle import rows


def _table(spark, root, name):
    return rows(spark.read.parquet(f"{root}/{name}").collect())


def test_batches_equal_one_load_and_rerun_adds_nothing(spark, small_dir, scratch):
    names = ["hub_customer", "hub_part", "link_nation_region", "sat_order", "sat_supplier", "t_link_transactions"]
    vault.load_batch(spark, small_dir, f"{scratch}/one", names)
    cut = dt.date(1998, 1, 1)
    vault.load_batch(spark, small_dir, f"{scratch}/two", names, None, cut, batch_id="a")
    vault.load_batch(spark, small_dir, f"{scratch}/two", names, cut, None, batch_id="b")
    vault.load_batch(spark, small_dir, f"{scratch}/two", names, cut, None, batch_id="b-again")
    for name in names:
        assert _table(spark, f"{scratch}/one", name) == _table(spark, f"{scratch}/two", name), name


def test_batches_hold_undated_orders(spark, odd_dir, scratch, monkeypatch):
    names = ["hub_order", "t_link_transactions"]
    monkeypatch.setattr(vault, "ENTITIES", names)
    assert spark.read.parquet(f"{odd_dir}/orders.parquet").filter("o_orderdate IS NULL").count() > 0
    vault.vault_load_batches(spark, odd_dir, f"{scratch}/batches")
    vault.load_batch(spark, odd_dir, f"{scratch}/one", names)
    for name in names:
        assert _table(spark, f"{scratch}/one", name) == _table(spark, f"{scratch}/batches", name), name


def test_every_link_key_is_in_its_hub(spark, small_dir, scratch):
    vault.load_batch(spark, small_dir, scratch, ["hub_order", "hub_lineitem", "link_order_lineitem"])
    link = spark.read.parquet(f"{scratch}/link_order_lineitem")
    for hub, key in (("hub_order", "order_pk"), ("hub_lineitem", "lineitem_pk")):
        missing = link.join(spark.read.parquet(f"{scratch}/{hub}"), key, "left_anti").count()
        assert missing == 0


def _sat_rows(spark, data):
    df = spark.createDataFrame(data, "pk string, hashdiff string, name string, load_date date")
    return df.withColumn("effective_from", F.col("load_date")).withColumn("record_source", F.lit("S"))


def test_satellite_versions_and_stored_rows(spark):
    d = [dt.date(2024, 1, i) for i in range(1, 6)]
    batch = _sat_rows(spark, [("k", "A", "a", d[0]), ("k", "A", "a", d[1]), ("k", "B", "b", d[2]),
                              ("k", "A", "a", d[3]), ("j", "C", "c", d[0]), ("j", "D", "d", d[0]),
                              (None, "X", "x", d[0])])
    out = v.load_satellite(batch, "pk", "hashdiff", ["name"]).collect()
    got = sorted((r["pk"], r["hashdiff"], r["load_date"]) for r in out)
    assert got == [("j", "C", d[0]), ("k", "A", d[0]), ("k", "A", d[3]), ("k", "B", d[2])]
    stored = spark.createDataFrame(out)
    later = _sat_rows(spark, [("k", "A", "a", d[4]), ("k", "B", "b", d[2]), ("j", "E", "e", d[4])])
    new = sorted((r["pk"], r["hashdiff"]) for r in v.load_satellite(later, "pk", "hashdiff", ["name"],
                                                                      existing=stored).collect())
    assert new == [("j", "E")]


def test_hub_prefers_earliest_date_then_first_source(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    schema = "key long, load_date date"
    orders = ("O", spark.createDataFrame([(1, d2), (2, d1)], schema))
    others = [(f"I{n}", spark.createDataFrame([(1, d2), (2, d2), (3, d1)], schema)) for n in range(9)]
    outputs = {"pk": F.col("key").cast("string"), "key": F.col("key")}
    got = v.load_keyed([orders, *others], ["key"], "pk", outputs, ["pk"]).collect()
    assert {r["pk"]: (r["record_source"], r["load_date"]) for r in got} == {"1": ("O", d2), "2": ("O", d1), "3": ("I0", d1)}
    stored = spark.createDataFrame([("3",)], "pk string")
    assert {r["pk"] for r in v.load_keyed([orders, *others], ["key"], "pk", outputs, ["pk"], stored).collect()} == {"1", "2"}


def _made_up_orders(spark, root, days, name):
    """One part and one supplier, ordered once a day; the part has the given name."""
    keys = [(n, 1 + n, day) for n, day in enumerate(days)]
    tables = {
        "orders": spark.createDataFrame([(k, 1, "O", 1.0, dt.datetime.combine(day, dt.time()), "1") for k, _, day in keys],
                                        "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, "
                                        "o_orderdate timestamp_ntz, o_orderpriority string"),
        "lineitem": spark.createDataFrame([(k, 7, 8, 1.0, 1.0) for k, _, _ in keys],
                                          "l_orderkey long, l_partkey long, l_suppkey long, l_quantity double, l_extendedprice double"),
        "part": spark.createDataFrame([(7, name, "b", "t", 1, 1.0)], "p_partkey long, p_name string, p_brand string, "
                                                                     "p_type string, p_size int, p_retailprice double"),
        "supplier": spark.createDataFrame([(8, "s", 1, 1.0)], "s_suppkey long, s_name string, s_nationkey int, s_acctbal double"),
        "nation": spark.createDataFrame([(1, "n", 1)], "n_nationkey int, n_name string, n_regionkey int"),
        "region": spark.createDataFrame([(1, "r")], "r_regionkey int, r_name string")}
    for table, rows_ in tables.items():
        rows_.write.parquet(f"{root}/{table}.parquet")
    return root


def test_parts_and_suppliers_are_staged_once_not_once_a_day(spark, scratch):
    days = [dt.date(2024, 1, n) for n in range(1, 6)]
    data = _made_up_orders(spark, f"{scratch}/data", days, "old name")
    stages = vault.Stages(spark, data)
    for kind in ("P", "S", "SNR"):
        assert [r["load_date"] for r in stages.get(kind).collect()] == days[:1], kind


def test_a_changed_part_gets_a_version_on_its_first_day_after_the_stored_one(spark, scratch):
    days = [dt.date(2024, 1, n) for n in range(1, 6)]
    before = _made_up_orders(spark, f"{scratch}/before", days[1:2], "old name")
    after = _made_up_orders(spark, f"{scratch}/after", days, "new name")
    for persist in (False, True):
        root = f"{scratch}/vault-{persist}"
        for data in (before, after, after):
            vault.load_batch(spark, data, root, ["sat_part", "sat_supplier"], persist_stages=persist)
        versions = sorted((r["load_date"], r["p_name"]) for r in spark.read.parquet(f"{root}/sat_part").collect())
        assert versions == [(days[1], "old name"), (days[2], "new name")]
        assert spark.read.parquet(f"{root}/sat_supplier").count() == 1


def test_every_order_has_a_transaction(spark, odd_dir):
    orders = spark.read.parquet(f"{odd_dir}/orders.parquet").count()
    assert vault.vault_raw_transactions(spark, odd_dir).count() == orders


def test_stages_have_all_hash_keys(spark, small_dir):
    for stage, keys in ((vault.vault_stage_orders, 15), (vault.vault_stage_inventory, 9)):
        columns = stage(spark, small_dir).columns
        assert len([c for c in columns if c.endswith("_pk")]) == keys
        assert len([c for c in columns if c.endswith("hashdiff")]) == 5


def test_transaction_numbers(spark, small_dir):
    tx = vault.vault_raw_transactions(spark, small_dir)
    r = tx.first()
    text = str(r["order_id"]) + ("" if r["customer_id"] is None else str(r["customer_id"])) \
        + r["order_date"].strftime("%Y%m%d")
    assert int(r["transaction_number"]) == int((text + "0" * 24)[:24])
    assert r["transaction_date"] == r["order_date"] + dt.timedelta(days=20)
    assert tx.filter(~F.col("type").isin("DR", "CR")).count() == 0


def test_party_versions_tell_missing_values_from_any_text(spark, scratch):
    """Made-up parties whose name turns from missing into a text that looks like the mark for it."""
    import datetime as dt

    from stockroom.plans.vault_marts import load_parties

    names = [None, "^^", "a||b", "a||b"]
    rows = [(1, "customer", dt.date(2024, 1, 1 + n), name, None, None, 3) for n, name in enumerate(names)]
    extracts = spark.createDataFrame(rows, "party_key long, party_role string, load_date date, party_name string, "
                                           "acctbal decimal(15,2), mktsegment string, nation_key int")
    load_parties(extracts, spark.createDataFrame([(3, 1)], "n_nationkey int, n_regionkey int"), scratch)
    assert spark.read.parquet(f"{scratch}/sat_party_details").count() == 3
