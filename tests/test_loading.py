"""Loading under declared rules: what is set aside and why, and loading twice."""

from __future__ import annotations

from stockroom.plans.loading import TableRules, load_validated, loaded_table, rejected_rows

RULES = [TableRules("shops", ["shop_id"], max_chars=5),
         TableRules("sales", ["sale_id"], {"shop_id": "shops"}, optional=["shop_id"])]


def test_rows_are_set_aside_with_all_reasons(spark, scratch):
    tables = {
        "shops": spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "too long"), (4, None)], "shop_id int, name string"),
        "sales": spark.createDataFrame([(1, 1, 5), (2, None, 5), (3, 2, 5), (4, 9, None), (None, 1, 5)], "sale_id int, shop_id int, n int"),
    }
    for _ in range(2):  # loading again changes nothing
        report = {r.table_name: tuple(r)[1:] for r in load_validated(spark, tables, scratch, RULES).collect()}
        assert report == {"shops": (6, 1, 1, 4), "sales": (5, 0, 2, 3)}
        assert [tuple(r) for r in loaded_table(spark, scratch, "shops").collect()] == [(1, "a")]
        assert sorted(r.sale_id for r in loaded_table(spark, scratch, "sales").collect()) == [1, 2]
        reasons = {r.sale_id: r.reasons for r in rejected_rows(spark, scratch, "sales").collect()}
        assert reasons == {3: ["shop_id is not among the accepted shops"], None: ["sale_id is missing"],
                           4: ["n is missing", "shop_id is not among the accepted shops"]}


def test_empty_tables_load(spark, scratch):
    tables = {"shops": spark.createDataFrame([], "shop_id int, name string"),
              "sales": spark.createDataFrame([], "sale_id int, shop_id int, n int")}
    assert {tuple(r) for r in load_validated(spark, tables, scratch, RULES).collect()} == {
        ("shops", 0, 0, 0, 0), ("sales", 0, 0, 0, 0)}
