"""Readers and writers on small files built here."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from stockroom.plans import files as file_jobs
from stockroom.sources import files, inserts


def test_csv_typed_load_fails_on_a_bad_line(spark, scratch):
    path = os.path.join(scratch, "wine.csv")
    with open(path, "w") as fh:
        fh.write("fixed acidity;quality\n7.4;5\n;6\nnot-a-number;7\n")
    schema = "fixed_acidity decimal(18,4), quality int"
    with pytest.raises(Exception):
        files.csv_typed_load(spark, path, schema, sep=";").collect()
    with open(path, "w") as fh:
        fh.write("fixed acidity;quality\n7.4;5\n;6\n")
    got = [tuple(r) for r in files.csv_typed_load(spark, path, schema, sep=";").collect()]
    assert got[1] == (None, 6) and str(got[0][0]) == "7.4000"


def test_tbl_load_drops_trailing_field(spark, scratch):
    path = os.path.join(scratch, "t.tbl")
    with open(path, "w") as fh:
        fh.write("1|abc|2.5|\n2||3|\n")
    got = [tuple(r) for r in files.tbl_load(spark, path, "k bigint, s string, x double").collect()]
    assert got == [(1, "abc", 2.5), (2, None, 3.0)]


def test_seed_load_trims_names_and_values(spark, scratch):
    path = os.path.join(scratch, "seed.csv")
    with open(path, "w") as fh:
        fh.write("id, name, code\n1, Moscow, MSK\n2, , X\n")
    got = files.seed_load(spark, path, "seed_cities_test", "id int, name string, code string")
    assert sorted(tuple(r) for r in got.collect()) == [(1, "Moscow", "MSK"), (2, None, "X")]


def test_read_as_schema_and_schema_drift(spark, scratch):
    spark.createDataFrame([("a", 1)], "name string, age int").write.parquet(f"{scratch}/v1")
    spark.createDataFrame([("b", 2, 7)], "name string, age int, favorite_number int").write.parquet(f"{scratch}/v2")
    got = files.read_as_schema(spark, [f"{scratch}/v1", f"{scratch}/v2"], "name string, age int")
    assert sorted(map(tuple, got.collect())) == [("a", 1), ("b", 2)]
    # Made-up drifted rows: age became text and one value no longer converts.
    drifted = spark.createDataFrame([("a", "1", "x"), ("b", "old", None), ("c", None, None)],
                                    "name string, age string, note string")
    res = {r["field"]: (r["status"], r["failed_rows"])
           for r in files.schema_drift(drifted, "name string, age int, city string").collect()}
    assert res == {"name": ("same", 0), "age": ("retyped", 1), "city": ("missing", 0), "note": ("added", 0)}


def test_group_count_report_is_one_file_and_replaces_the_one_before(spark, scratch):
    spark.createDataFrame([(" A ", 1), ("", 2), (None, 3), (" A ", 4)], "c string, i int").write.option("header", True) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/in")
    out = file_jobs.group_count_report(spark, f"{scratch}/in", f"{scratch}/report", "c")
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([(" A ", 2), (None, 2)], key=repr)
    [folder] = os.listdir(f"{scratch}/report")
    assert len([f for f in os.listdir(f"{scratch}/report/{folder}") if f.endswith(".csv")]) == 1
    spark.createDataFrame([("B", 1)], "c string, i int").write.option("header", True).csv(f"{scratch}/in2")
    file_jobs.group_count_report(spark, f"{scratch}/in2", f"{scratch}/report", "c")
    assert spark.table("group_count_report").collect() == [("B", 1)]


def test_partitioned_rows_read_back_as_they_were(spark, scratch):
    rows = [(1, "card"), (2, ""), (3, None), (4, " cash")]
    df = spark.createDataFrame(rows, "i int, kind string")
    files.partitioned_sink(df, f"{scratch}/p", ["kind"])
    assert sorted(map(tuple, files.partitioned_read(spark, f"{scratch}/p", df.schema, ["kind"]).collect())) == rows


def test_rebuilt_table_stays_in_place(spark, scratch):
    from stockroom.operators.materialize import materialize_table

    def created() -> str:
        return {r.col_name: r.data_type for r in spark.sql("DESCRIBE EXTENDED rebuilt_table").collect()}["Created Time"]

    materialize_table(spark.range(3), "rebuilt_table", f"{scratch}/t")
    first = created()
    time.sleep(1.1)
    assert materialize_table(spark.range(5), "rebuilt_table", f"{scratch}/t").count() == 5
    assert created() == first and spark.table("rebuilt_table").count() == 5
    assert materialize_table(spark.range(2).withColumn("more", F.lit("x")), "rebuilt_table", f"{scratch}/t").columns == ["id", "more"]


def test_insert_rows_continues_the_serial(spark, scratch):
    spark.createDataFrame([(5, "a", "x"), (9, "b", "y")], "id long, name string, phone string") \
        .write.parquet(f"{scratch}/t")
    new = spark.createDataFrame([("c",), ("d",), ("e",)], "name string").repartition(2)
    added = inserts.insert_rows(spark, f"{scratch}/t", new, "id", {"phone": "unknown"})
    assert sorted(r["id"] for r in added.collect()) == [10, 11, 12]
    assert spark.read.parquet(f"{scratch}/t").count() == 5
    assert {r["phone"] for r in added.collect()} == {"unknown"}


def test_format_footprint_lists_each_format(spark, small_dir, scratch):
    out = file_jobs.format_footprint(spark, small_dir).collect()
    kinds = {(r["format"], r["codec"]) for r in out}
    assert {("csv", "none"), ("json", "none"), ("parquet", "none"), ("parquet", "zstd")} <= kinds
    assert all(r["bytes"] > 0 and r["files"] >= 1 for r in out)
