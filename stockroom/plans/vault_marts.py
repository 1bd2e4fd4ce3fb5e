"""Marts and helper tables read from the Data Vault."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.hashing import hash_key, render_part
from stockroom.operators import vault as v
from stockroom.operators.relational import pick_per_key
from stockroom.plans.vault import load_batch
from stockroom.session import work_dir
from stockroom.sources.storage import append_rows, folders_of, next_version, read_folders, read_if_exists, write_version
from stockroom.sources.tables import read_table


def latest_versions(satellite: DataFrame) -> DataFrame:
    """The newest version of each key of a satellite."""
    return pick_per_key(satellite, ["pk"], [F.col(v.LOAD_DATE)], latest=True)


def vault_order_mart(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Orders, ordering customers and order value per region, nation and month.

    Every dated order counts once. Orders without a customer, or whose
    customer has no known nation, are grouped under a NULL region and nation.
    """
    root = root or work_dir(spark, "vault")
    names = ["sat_order", "link_customer_order", "sat_customer_nation", "sat_customer_region"]
    load_batch(spark, data_dir, root, names, persist_stages=True)
    orders, links, nations, regions = (spark.read.parquet(f"{root}/{name}") for name in names)
    customers = (latest_versions(nations).select(F.col("pk").alias("customer_pk"), F.col("n_name").alias("nation_name"))
                 .join(latest_versions(regions).select(F.col("pk").alias("customer_pk"), F.col("r_name").alias("region_name")),
                       "customer_pk"))
    placed = latest_versions(orders).select(F.col("pk").alias("order_pk"), "o_totalprice",
                                            F.trunc("o_orderdate", "MM").alias("order_month"))
    return (placed.join(links.select("order_pk", "customer_pk"), "order_pk", "left").join(customers, "customer_pk", "left")
            .groupBy("region_name", "nation_name", "order_month")
            .agg(F.count("*").alias("orders"), F.count_distinct("customer_pk").alias("customers"),
                 F.sum("o_totalprice").cast("decimal(38,2)").alias("amount")))


VAULT_ORDER_MART_SQL = """
SELECT CASE WHEN n_name IS NOT NULL THEN r_name END AS region_name, n_name AS nation_name,
       CAST(date_trunc('month', o_orderdate) AS DATE) AS order_month, COUNT(*) AS orders,
       COUNT(DISTINCT o_custkey) AS customers,
       CAST(SUM(CAST(o_totalprice AS DECIMAL(15,2))) AS DECIMAL(38,2)) AS amount
FROM orders LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey
LEFT JOIN region ON n_regionkey = r_regionkey
WHERE o_orderdate IS NOT NULL GROUP BY 1, 2, 3
"""


# --- parties and their point-in-time table -------------------------------------------------------

#: Satellites of a party, by what they describe, with their columns.
PARTY_SATELLITES = {"details": ["party_name", "acctbal", "mktsegment"], "nation": ["nation_key"], "region": ["region_key"]}
PARTY_SOURCE = "PARTY-EXTRACTS"


def load_parties(extracts: DataFrame, nation: DataFrame, root: str) -> None:
    """Append new parties to ``hub_party`` and changed states to the satellites ``sat_party_*``.

    Customers and suppliers number their keys separately, so the role is part of the hub's key.
    """
    spark = extracts.sparkSession
    regions = F.broadcast(nation.select(F.col("n_nationkey").alias("nation_key"), F.col("n_regionkey").alias("region_key")))
    staged = (extracts.join(regions, "nation_key", "left").withColumn("party_pk", hash_key("party_role", "party_key"))
              .withColumn("effective_from", F.col(v.LOAD_DATE)).withColumn(v.RECORD_SOURCE, F.lit(PARTY_SOURCE)))
    keys = ["party_role", "party_key"]
    path = f"{root}/hub_party"
    append_rows(v.load_keyed([(PARTY_SOURCE, extracts.select(*keys, v.LOAD_DATE))], keys, "party_pk",
                             {"party_pk": hash_key(*keys), **{k: F.col(k) for k in keys}}, ["party_pk"],
                             read_if_exists(spark, path)), path)
    for name, payload in PARTY_SATELLITES.items():
        path = f"{root}/sat_party_{name}"
        # As JSON, a missing value differs from every text and no text can look like two.
        values = F.array(*[render_part(c, upper=False) for c in payload])
        state = F.md5(F.to_json(values).cast("binary"))
        append_rows(v.load_satellite(staged.withColumn("hashdiff", state), "party_pk", "hashdiff", payload,
                                     existing=read_if_exists(spark, path)), path)


def versions_in_force(satellites: dict[str, DataFrame], last_day) -> DataFrame:
    """Per key and month end up to ``last_day``, the load date of each satellite's version in force.

    A key's versions are reduced to one row per month; the months in between
    repeat the row before them. No key is joined with a calendar.
    """
    dated = reduce(DataFrame.unionByName, [
        df.select("party_pk", F.lit(name).alias("satellite"), v.LOAD_DATE) for name, df in satellites.items()])
    monthly = dated.groupBy("party_pk", F.trunc(v.LOAD_DATE, "MM").alias("month")).agg(*[
        F.max(F.when(F.col("satellite") == name, F.col(v.LOAD_DATE))).alias(f"{name}_load_date") for name in satellites])
    by_month = Window.partitionBy("party_pk").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.trunc(last_day, "MM"))
    return (monthly.select("party_pk", "month", until.alias("until"),
                           *[F.max(f"{name}_load_date").over(so_far).alias(f"{name}_load_date") for name in satellites])
            .withColumn("month", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
            .withColumn("snapshot_date", F.last_day("month")).drop("month", "until"))


def vault_point_in_time(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Which satellite versions held for each party at each month end, so that reports needn't search for them."""
    root = root or work_dir(spark, "party_vault")
    extracts = read_table(spark, data_dir, "party_extracts")
    load_parties(extracts, read_table(spark, data_dir, "nation"), root)
    satellites = {name: spark.read.parquet(f"{root}/sat_party_{name}") for name in PARTY_SATELLITES}
    in_force = versions_in_force(satellites, extracts.agg(F.max(v.LOAD_DATE)).scalar())
    table = (spark.read.parquet(f"{root}/hub_party").drop(v.LOAD_DATE).join(in_force, "party_pk")
             .select("party_role", "party_key", "snapshot_date", hash_key("party_key").alias("pk"),
                     *[f"{name}_load_date" for name in PARTY_SATELLITES]))
    path = f"{root}/point_in_time"
    write_version(table, path, next_version(spark, path))
    return read_folders(spark, folders_of(spark, path))


VAULT_POINT_IN_TIME_SQL = """
WITH s AS (
  SELECT DISTINCT party_role, party_key, load_date, n_regionkey, nation_key,
         [NULLIF(TRIM(party_name), ''), CAST(acctbal AS VARCHAR), NULLIF(TRIM(mktsegment), '')] AS details
  FROM party_extracts LEFT JOIN nation ON nation_key = n_nationkey),
f AS (
  SELECT party_role, party_key, load_date, ROW_NUMBER() OVER w = 1 AS new,
         details IS DISTINCT FROM LAG(details) OVER w AS details,
         nation_key IS DISTINCT FROM LAG(nation_key) OVER w AS nation,
         n_regionkey IS DISTINCT FROM LAG(n_regionkey) OVER w AS region
  FROM s WINDOW w AS (PARTITION BY party_role, party_key ORDER BY load_date)),
m AS (
  SELECT last_day(CAST(UNNEST(generate_series(date_trunc('month', MIN(load_date)), date_trunc('month', MAX(load_date)),
                                              INTERVAL 1 MONTH)) AS DATE)) AS snapshot_date
  FROM party_extracts)
SELECT party_role, party_key, snapshot_date, UPPER(MD5(CAST(party_key AS VARCHAR))) AS pk,
       MAX(load_date) FILTER (new OR details) AS details_load_date,
       MAX(load_date) FILTER (new OR nation) AS nation_load_date,
       MAX(load_date) FILTER (new OR region) AS region_load_date
FROM m JOIN f ON load_date <= snapshot_date GROUP BY 1, 2, 3
"""
