"""Retail marts and dashboard datasets over the shop's landed extracts.

Shared rules of these jobs:

- ``purchases`` may hold exact copies of a receipt (same ``purchase_id``);
  a receipt counts once, so purchases are reduced to one row per id before
  joining. Receipt lines (``purchase_items``) count as they occur.
- ``categories`` (40 rows) and ``manufacturers`` (300 rows) are fixed code
  lists that do not grow with the data, so they are broadcast. ``products``
  and ``stores`` grow with the data and are joined by the planner, which
  broadcasts them at run time only when adaptive execution measures them as
  small, and otherwise splits the partition of a hot product.
- Money is summed exactly as decimals.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.text import contains_keyword
from stockroom.operators.materialize import (
    dated_snapshot,
    freshness_gate,
    materialize_incremental,
    materialize_table,
    materialize_view,
    split_write,
)
from stockroom.operators.relational import (
    distinct_values,
    filter_in,
    first_rows,
    join_outer_reduced,
    join_semi,
    share_of_total,
)
from stockroom.session import work_dir
from stockroom.sources.tables import read_table


def receipts(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """One row per purchase id. Copies of a receipt are exact, so any one serves."""
    purchases = read_table(spark, data_dir, "purchases")
    wanted = ["purchase_id", *[c for c in cols if c != "purchase_id"]]
    return purchases.select(*wanted).dropDuplicates(["purchase_id"])


def line_value():
    return F.col("product_price") * F.col("product_count")


# --- store x category GMV (the flagship mart) --------------------------------------

def gmv_by_store_category_frame(items: DataFrame, products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Sum lines per store and product first, so that one row of a best-seller and store meets the products, not each line."""
    sold = (items.select("product_id", "purchase_id", "product_count", "product_price")
            .join(purchases.select("purchase_id", "store_id"), "purchase_id")
            .groupBy("store_id", "product_id").agg(F.sum(line_value()).alias("value")))
    return (sold.join(products.select("product_id", "category_id"), "product_id")
            .groupBy("store_id", "category_id").agg(F.sum("value").cast("decimal(38,2)").alias("sales_sum")))


def gmv_by_store_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross merchandise value (sum of price x count) per store and product category."""
    return gmv_by_store_category_frame(
        read_table(spark, data_dir, "purchase_items"),
        read_table(spark, data_dir, "products"),
        receipts(spark, data_dir, "store_id"),
    )


GMV_BY_STORE_CATEGORY_SQL = """
WITH p AS (SELECT DISTINCT purchase_id, store_id FROM purchases)
SELECT p.store_id, pr.category_id,
       CAST(SUM(i.product_price * i.product_count) AS DECIMAL(38,2)) AS sales_sum
FROM purchase_items i
JOIN p ON i.purchase_id = p.purchase_id
JOIN products pr ON i.product_id = pr.product_id
GROUP BY p.store_id, pr.category_id
"""


# --- dashboard datasets ------------------------------------------------------------

def sales_sums(spark: SparkSession, data_dir: str, by: str, categories: Sequence[str] | None = None,
               keyword: str | None = None) -> DataFrame:
    """``units``, ``gmv`` and ``lines`` per product and ``by`` (``purchase_day`` or ``product_count``), with the
    product's names, filtered.

    Lines are summed before they meet their product. Filters apply to the
    small side before the join: the category list to the broadcast category
    table, the keyword to products.
    """
    items = read_table(spark, data_dir, "purchase_items") \
        .select("product_id", "purchase_id", "product_count", "product_price")
    purchases = receipts(spark, data_dir, "purchase_date")
    products = read_table(spark, data_dir, "products") \
        .select("product_id", "category_id", "manufacturer_id", "product_name")
    if keyword:
        products = products.filter(contains_keyword("product_name", keyword))
    cats = filter_in(read_table(spark, data_dir, "categories"), "category_name", categories)
    makers = read_table(spark, data_dir, "manufacturers").select("manufacturer_id", "manufacturer_name")
    return (items
            .join(purchases, "purchase_id", "inner")
            .withColumn("purchase_day", F.to_date("purchase_date"))
            .groupBy("product_id", by)
            .agg(F.sum("product_count").alias("units"), F.sum(line_value()).alias("gmv"), F.count("*").alias("lines"))
            .join(products, "product_id", "inner")
            .join(F.broadcast(cats), "category_id", "inner")
            .join(F.broadcast(makers), "manufacturer_id", "inner"))


def sales_detail(spark: SparkSession, data_dir: str, categories: Sequence[str] | None = None,
                 keyword: str | None = None) -> DataFrame:
    """Units and GMV by purchase day, manufacturer, category and product name."""
    sold = sales_sums(spark, data_dir, "purchase_day", categories, keyword)
    return sold.groupBy("purchase_day", "manufacturer_name", "category_name", "product_name").agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("gmv").cast("decimal(38,2)").alias("gmv"))


def sales_by_date(spark: SparkSession, data_dir: str, categories: Sequence[str] | None = None,
                  keyword: str | None = None) -> DataFrame:
    """Daily GMV series under the dashboard filters."""
    sold = sales_sums(spark, data_dir, "purchase_day", categories, keyword)
    return sold.groupBy("purchase_day").agg(F.sum("gmv").cast("decimal(38,2)").alias("gmv"))


def sales_by_category(spark: SparkSession, data_dir: str, categories: Sequence[str] | None = None,
                      keyword: str | None = None) -> DataFrame:
    """GMV per category and its percentage of the total, for the dashboard pie."""
    sold = sales_sums(spark, data_dir, "purchase_day", categories, keyword)
    per_cat = sold.groupBy("category_name").agg(F.sum("gmv").cast("decimal(38,2)").alias("gmv"))
    return share_of_total(per_cat, "gmv", "share_pct")


def quantity_histogram(spark: SparkSession, data_dir: str, categories: Sequence[str] | None = None,
                       keyword: str | None = None, width: int = 1) -> DataFrame:
    """Lines per quantity bin of ``width``; bins start at multiples of the width."""
    if width <= 0:
        raise ValueError("width must be a positive integer")
    sold = sales_sums(spark, data_dir, "product_count", categories, keyword).filter(F.col("product_count").isNotNull())
    count = F.col("product_count")
    bin_start = count - F.pmod(count, F.lit(width).cast("bigint"))
    return sold.groupBy(bin_start.cast("bigint").alias("bin_start")).agg(F.sum("lines").alias("lines"))


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct category names offered in the dashboard's multi-select filter."""
    cats = read_table(spark, data_dir, "categories").filter(F.col("category_name").isNotNull())
    return distinct_values(cats, "category_name")


_SALES_LINES_SQL = """
WITH p AS (SELECT DISTINCT purchase_id, purchase_date FROM purchases),
lines AS (
  SELECT CAST(p.purchase_date AS DATE) AS purchase_day, m.manufacturer_name, c.category_name,
         pr.product_name, i.product_count, i.product_price
  FROM purchase_items i
  JOIN p ON i.purchase_id = p.purchase_id
  JOIN products pr ON i.product_id = pr.product_id
  JOIN categories c ON pr.category_id = c.category_id
  JOIN manufacturers m ON pr.manufacturer_id = m.manufacturer_id
)
"""

SALES_DETAIL_SQL = _SALES_LINES_SQL + """
SELECT purchase_day, manufacturer_name, category_name, product_name,
       CAST(SUM(product_count) AS BIGINT) AS units,
       CAST(SUM(product_count * product_price) AS DECIMAL(38,2)) AS gmv
FROM lines GROUP BY ALL
"""

SALES_BY_DATE_SQL = _SALES_LINES_SQL + """
SELECT purchase_day, CAST(SUM(product_count * product_price) AS DECIMAL(38,2)) AS gmv
FROM lines GROUP BY purchase_day
"""

SALES_BY_CATEGORY_SQL = _SALES_LINES_SQL + """
, per AS (SELECT category_name, CAST(SUM(product_count * product_price) AS DECIMAL(38,2)) AS gmv
          FROM lines GROUP BY category_name)
SELECT category_name, gmv,
       CASE WHEN (SELECT SUM(gmv) FROM per) = 0 THEN NULL
            ELSE 100.0 * CAST(gmv AS DOUBLE) / CAST((SELECT SUM(gmv) FROM per) AS DOUBLE) END AS share_pct
FROM per
"""

QUANTITY_HISTOGRAM_SQL = _SALES_LINES_SQL + """
SELECT CAST(product_count - (((product_count % 1) + 1) % 1) AS BIGINT) AS bin_start,
       CAST(COUNT(*) AS BIGINT) AS lines
FROM lines WHERE product_count IS NOT NULL GROUP BY 1
"""

DASHBOARD_FILTER_OPTIONS_SQL = """
SELECT DISTINCT category_name FROM categories WHERE category_name IS NOT NULL
"""


# --- joins over receipts and customers ----------------------------------------------

def customer_purchases_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with its purchases; purchases of unknown or missing customers are left out.

    A right outer join written as: reduce purchases to the customers that
    exist (semi-join), then left-join customers to that reduced side.
    """
    customers = read_table(spark, data_dir, "customers").select("customer_id", "customer_fname")
    purchases = read_table(spark, data_dir, "purchases").select("customer_id", "purchase_id", "purchase_date")
    joined = join_outer_reduced(purchases, customers, "customer_id")
    return joined.select("customer_id", "customer_fname", "purchase_id", "purchase_date")


CUSTOMER_PURCHASES_OUTER_SQL = """
SELECT c.customer_id, c.customer_fname, p.purchase_id, p.purchase_date
FROM purchases p RIGHT JOIN customers c ON p.customer_id = c.customer_id
"""


def store_country_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and distinct known customers per store country."""
    purchases = read_table(spark, data_dir, "purchases").select("store_id", "customer_id")
    stores = read_table(spark, data_dir, "stores").select("store_id", "store_country")
    joined = purchases.join(stores, "store_id", "inner")
    return joined.groupBy("store_country").agg(
        F.count(F.lit(1)).cast("bigint").alias("purchases"),
        F.countDistinct("customer_id").cast("bigint").alias("customers"))


STORE_COUNTRY_CUSTOMER_COUNTS_SQL = """
SELECT s.store_country, CAST(COUNT(*) AS BIGINT) AS purchases,
       CAST(COUNT(DISTINCT p.customer_id) AS BIGINT) AS customers
FROM purchases p JOIN stores s ON p.store_id = s.store_id
GROUP BY s.store_country
"""


# --- materialized marts --------------------------------------------------------------

MART_DATABASE = "mart"
SNAPSHOT_DATE = datetime.date(2024, 6, 30)


def gmv_freshness_gate(spark: SparkSession, data_dir: str, calc_date: datetime.date = SNAPSHOT_DATE) -> DataFrame:
    """Whether purchases already hold a receipt on or after the calculation date."""
    return freshness_gate(read_table(spark, data_dir, "purchases"), "purchase_date", calc_date)


GMV_FRESHNESS_GATE_SQL = """
SELECT DATE '2024-06-30' AS calc_date,
       EXISTS (SELECT 1 FROM purchases WHERE purchase_date >= TIMESTAMP '2024-06-30 00:00:00') AS ready
"""


def gmv_dated_snapshot(spark: SparkSession, data_dir: str, calc_date: datetime.date = SNAPSHOT_DATE,
                       table: str | None = None, path: str | None = None) -> DataFrame:
    """Store the store-category GMV mart as the ``calc_date`` partition of a dated table.

    The freshness gate runs first; when purchases have nothing on or after
    the date, nothing is written and the stored table keeps its content.
    Rerunning for the same date replaces the partition with the same rows.
    """
    path = path or work_dir(spark, "gmv_by_store_category_dated")
    table = table or "gmv_by_store_category_dated_" + path.rstrip("/").rsplit("-", 1)[-1]
    ready = gmv_freshness_gate(spark, data_dir, calc_date).first()["ready"]
    mart = gmv_by_store_category(spark, data_dir)
    return dated_snapshot(mart, MART_DATABASE, table, path, calc_date, ready)


GMV_DATED_SNAPSHOT_SQL = f"""
SELECT store_id, category_id, sales_sum, DATE '2024-06-30' AS calc_date FROM ({GMV_BY_STORE_CATEGORY_SQL})
"""


def purchase_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """The purchases split into arriving batches: receipts before 2024, then the rest."""
    purchases = read_table(spark, data_dir, "purchases")
    cut = F.lit(datetime.datetime(2024, 1, 1)).cast("timestamp_ntz")
    return [purchases.filter(F.col("purchase_date") < cut),
            purchases.filter((F.col("purchase_date") >= cut) | F.col("purchase_date").isNull())]


def purchases_incremental_load(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Purchases history table: created by the first batch, later batches add unseen receipts.

    The last batch is applied twice to show that a rerun adds nothing.
    """
    path = path or work_dir(spark, "purchases_history")
    batches = purchase_batches(spark, data_dir)
    for batch in [*batches, batches[-1]]:
        materialize_incremental(batch, path, "purchase_id")
    return spark.read.parquet(path)


PURCHASES_INCREMENTAL_LOAD_SQL = "SELECT DISTINCT * FROM purchases"


def split_large_lines(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    """Receipt lines written once into two folders: more than ``threshold`` units, and the rest."""
    items = read_table(spark, data_dir, "purchase_items")
    routes = {"large": F.col("product_count") > threshold, "small": F.col("product_count") <= threshold}
    return split_write(items, work_dir(spark, "purchase_items_by_size"), routes)


SPLIT_LARGE_LINES_SQL = """
SELECT CASE WHEN product_count > 10 THEN 'large' ELSE 'small' END AS route,
       product_id, purchase_id, product_count, product_price
FROM purchase_items WHERE product_count IS NOT NULL
"""


def gmv_mart_table(spark: SparkSession, data_dir: str, schema: str | None = " mart ",
                   table: str | None = None) -> DataFrame:
    """Full rebuild of the store-category GMV mart as a named catalog table.

    A custom schema name, trimmed, replaces the default database; the
    database is created when missing and the table is overwritten on every
    run, so a rerun gives the same table.
    """
    path = work_dir(spark, "gmv_by_store_category_table")
    table = table or "gmv_by_store_category_" + path.rstrip("/").rsplit("-", 1)[-1]
    return materialize_table(gmv_by_store_category(spark, data_dir), table, path, database=schema,
                             default_database="default")


GMV_MART_TABLE_SQL = GMV_BY_STORE_CATEGORY_SQL


# --- receipts, stock and best customers -------------------------------------------------------

def receipt_totals_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view ``receipt_totals``: lines, units and amount of every receipt.

    The view keeps its query, not rows, so it always shows the tables as they are.
    """
    return materialize_view(spark, f"""
        SELECT p.purchase_id, p.store_id, p.customer_id, p.purchase_date, coalesce(i.lines, 0L) AS lines, i.units, i.amount
        FROM (SELECT DISTINCT purchase_id, store_id, customer_id, purchase_date, purchase_payment_type
              FROM parquet.`{data_dir}/purchases.parquet`) p
        LEFT JOIN (SELECT purchase_id, count(*) AS lines, sum(product_count) AS units,
                          cast(sum(product_price * product_count) AS decimal(38,2)) AS amount
                   FROM parquet.`{data_dir}/purchase_items.parquet` GROUP BY purchase_id) i
        ON p.purchase_id = i.purchase_id""", "receipt_totals")


RECEIPT_TOTALS_VIEW_SQL = """
SELECT p.purchase_id, store_id, customer_id, purchase_date,
       COUNT(i.purchase_id) AS lines, CAST(SUM(product_count) AS BIGINT) AS units,
       CAST(SUM(product_price * product_count) AS DECIMAL(38,2)) AS amount
FROM (SELECT DISTINCT * FROM purchases) p LEFT JOIN purchase_items i ON p.purchase_id = i.purchase_id
GROUP BY p.purchase_id, store_id, customer_id, purchase_date
"""


def top_customers(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` customers who spent most, with their place."""
    purchases = receipts(spark, data_dir, "customer_id").where("customer_id IS NOT NULL")
    spent = (read_table(spark, data_dir, "purchase_items").groupBy("purchase_id")
             .agg(F.sum(F.col("product_price") * F.col("product_count")).cast("decimal(38,2)").alias("amount")))
    totals = (purchases.join(spent, "purchase_id", "left").groupBy("customer_id")
              .agg(F.count_distinct("purchase_id").alias("purchases"), F.sum("amount").cast("decimal(38,2)").alias("spent"))
              .where("spent IS NOT NULL"))
    best = first_rows(totals, n, [("spent", False), ("customer_id", True)])
    # Only n rows are left to number and to name.
    placed = best.withColumn("place", F.row_number().over(Window.orderBy(F.desc("spent"), "customer_id")))
    names = read_table(spark, data_dir, "customers").select("customer_id", "customer_fname", "customer_lname")
    return (placed.join(names, "customer_id", "left")
            .select("place", "customer_id", "customer_fname", "customer_lname", "purchases", "spent").orderBy("place"))


TOP_CUSTOMERS_SQL = """
WITH t AS (
  SELECT customer_id, COUNT(DISTINCT p.purchase_id) AS purchases,
         CAST(SUM(product_price * product_count) AS DECIMAL(38,2)) AS spent
  FROM (SELECT DISTINCT * FROM purchases) p LEFT JOIN purchase_items i ON p.purchase_id = i.purchase_id
  WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY spent DESC, t.customer_id) AS INTEGER) AS place, t.customer_id,
       customer_fname, customer_lname, purchases, spent
FROM t LEFT JOIN customers c ON t.customer_id = c.customer_id WHERE spent IS NOT NULL
ORDER BY spent DESC, t.customer_id LIMIT 100
"""


def _sold_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold by store and product."""
    stores = receipts(spark, data_dir, "store_id")
    lines = (read_table(spark, data_dir, "purchase_items").groupBy("purchase_id", "product_id")
             .agg(F.sum("product_count").alias("sold")))
    return lines.join(stores, "purchase_id").groupBy("store_id", "product_id").agg(F.sum("sold").alias("sold"))


def deliveries_of_sold_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries of products that the receiving store has also sold."""
    return join_semi(read_table(spark, data_dir, "deliveries"), _sold_pairs(spark, data_dir), ["store_id", "product_id"]) \
        .select("delivery_id", "store_id", "product_id", "delivery_date", "product_count")


DELIVERIES_OF_SOLD_GOODS_SQL = """
SELECT delivery_id, store_id, product_id, delivery_date, product_count FROM deliveries d
WHERE EXISTS (SELECT 1 FROM purchases p JOIN purchase_items i ON p.purchase_id = i.purchase_id
              WHERE p.store_id = d.store_id AND i.product_id = d.product_id)
"""


def store_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods delivered minus goods sold, by store and product."""
    delivered = (read_table(spark, data_dir, "deliveries").groupBy("store_id", "product_id")
                 .agg(F.sum("product_count").alias("delivered"), F.max("delivery_date").alias("last_delivery")))
    sides = (delivered.select("*", F.lit(None).cast("bigint").alias("sold"))
             .unionByName(_sold_pairs(spark, data_dir), allowMissingColumns=True))
    return (sides.groupBy("store_id", "product_id")
            .agg(F.coalesce(F.sum("delivered"), F.lit(0)).alias("delivered"), F.coalesce(F.sum("sold"), F.lit(0)).alias("sold"),
                 F.max("last_delivery").alias("last_delivery"))
            .select("store_id", "product_id", "delivered", "sold", (F.col("delivered") - F.col("sold")).alias("balance"),
                    "last_delivery"))


STORE_STOCK_BALANCE_SQL = """
WITH s AS (
  SELECT store_id, product_id, product_count AS delivered, NULL AS sold, delivery_date FROM deliveries
  UNION ALL
  SELECT store_id, product_id, NULL, product_count, NULL
  FROM (SELECT DISTINCT * FROM purchases) p JOIN purchase_items i ON p.purchase_id = i.purchase_id)
SELECT store_id, product_id, CAST(COALESCE(SUM(delivered), 0) AS BIGINT) AS delivered,
       CAST(COALESCE(SUM(sold), 0) AS BIGINT) AS sold,
       CAST(COALESCE(SUM(delivered), 0) - COALESCE(SUM(sold), 0) AS BIGINT) AS balance, MAX(delivery_date) AS last_delivery
FROM s GROUP BY store_id, product_id
"""
