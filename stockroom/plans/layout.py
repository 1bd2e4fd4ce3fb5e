"""Layout jobs: bucketed and range-partitioned tables, co-located joins,
skew reports, sizes and the column catalog."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import layout as lay
from stockroom.session import work_dir
from stockroom.sources.tables import read_table

PURCHASE_RANGE_START = datetime.date(2023, 1, 1)
PURCHASE_RANGE_END = datetime.date(2024, 12, 31)
PURCHASE_RANGE_DAYS = 30
AGE_RANGE = (0, 100, 20)


def _table_name(base: str) -> str:
    return f"{base}_{uuid.uuid4().hex[:10]}"


# --- hash distribution and co-located joins -------------------------------------------------

def distribute_by(spark: SparkSession, data_dir: str, n: int = 32, codec: str = "zstd") -> DataFrame:
    """Receipt lines stored in ``n`` buckets on purchase_id, compressed; returns the stored table."""
    items = read_table(spark, data_dir, "purchase_items")
    path = work_dir(spark, "purchase_items_by_purchase")
    return lay.distribute_by(items, _table_name("purchase_items_by_purchase"), path, ["purchase_id"], n, codec)


DISTRIBUTE_BY_SQL = "SELECT product_id, purchase_id, product_count, product_price FROM purchase_items"


def join_colocated(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Receipts joined to their lines, both stored bucketed by purchase_id into ``n`` buckets.

    Both sides are read back from bucketed tables with the same bucket count,
    so the join reads matching buckets together and moves no rows.
    """
    purchases = read_table(spark, data_dir, "purchases").select("purchase_id", "store_id", "purchase_date")
    items = read_table(spark, data_dir, "purchase_items").select(
        "purchase_id", "product_id", "product_count", "product_price")
    left = lay.distribute_by(purchases, _table_name("purchases_bucketed"), work_dir(spark, "purchases_bucketed"),
                             ["purchase_id"], n)
    right = lay.distribute_by(items, _table_name("purchase_items_bucketed"),
                              work_dir(spark, "purchase_items_bucketed"), ["purchase_id"], n)
    joined = left.join(right, "purchase_id", "inner")
    return joined.select("purchase_id", "store_id", "purchase_date", "product_id", "product_count", "product_price")


JOIN_COLOCATED_SQL = """
SELECT p.purchase_id, p.store_id, p.purchase_date, i.product_id, i.product_count, i.product_price
FROM purchases p JOIN purchase_items i ON p.purchase_id = i.purchase_id
"""


# --- range partitions ----------------------------------------------------------------------

def purchases_by_date_range(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write purchases in 30-day ranges of purchase date (default partition for the rest)."""
    purchases = read_table(spark, data_dir, "purchases")
    part = lay.date_range_start("purchase_date", PURCHASE_RANGE_START, PURCHASE_RANGE_END, PURCHASE_RANGE_DAYS)
    return lay.range_partition(purchases, path, part)


def range_partition_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per 30-day purchase-date partition, counted from the written table."""
    stored = purchases_by_date_range(spark, data_dir, work_dir(spark, "purchases_by_date_range"))
    return lay.partition_counts(stored)


RANGE_PARTITION_DATE_SQL = """
SELECT CASE WHEN d BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
            THEN CAST(DATE '2023-01-01' + CAST((datediff('day', DATE '2023-01-01', d) // 30) * 30 AS INTEGER) AS DATE)
       END AS part_start,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM (SELECT CAST(purchase_date AS DATE) AS d FROM purchases) GROUP BY 1
"""


def range_partition_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per 20-year age partition of the shop users, counted from the written table."""
    users = read_table(spark, data_dir, "shop_users")
    start, end, step = AGE_RANGE
    stored = lay.range_partition(users, work_dir(spark, "shop_users_by_age"),
                                 lay.int_range_start("age", start, end, step))
    return lay.partition_counts(stored)


RANGE_PARTITION_INT_SQL = """
SELECT CASE WHEN age >= 0 AND age < 100 THEN CAST(age - (age % 20) AS INTEGER) END AS part_start,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM shop_users GROUP BY 1
"""

RANGE_SCAN_LO = datetime.datetime(2024, 2, 10)
RANGE_SCAN_HI = datetime.datetime(2024, 5, 1)


def range_scan(spark: SparkSession, data_dir: str, lo: datetime.datetime = RANGE_SCAN_LO,
               hi: datetime.datetime = RANGE_SCAN_HI) -> DataFrame:
    """Purchases with lo <= purchase_date < hi from the range-partitioned table.

    Only the ranges the interval touches and the default partition are read.
    """
    path = work_dir(spark, "purchases_by_date_range")
    stored = purchases_by_date_range(spark, data_dir, path)
    starts = lay.date_ranges_touching(lo, hi, PURCHASE_RANGE_START, PURCHASE_RANGE_END, PURCHASE_RANGE_DAYS)
    return lay.range_scan(spark, path, "purchase_date", F.lit(lo).cast("timestamp_ntz"),
                          F.lit(hi).cast("timestamp_ntz"), starts, schema=stored.schema)


RANGE_SCAN_SQL = """
SELECT * FROM purchases
WHERE purchase_date >= TIMESTAMP '2024-02-10 00:00:00' AND purchase_date < TIMESTAMP '2024-05-01 00:00:00'
"""


# --- skew -----------------------------------------------------------------------------------------

SKEW_SEGMENTS = 4


def skew_summary(spark: SparkSession, data_dir: str, n: int = SKEW_SEGMENTS) -> DataFrame:
    """Largest, smallest and relative gap of receipt lines per product_id segment."""
    items = read_table(spark, data_dir, "purchase_items")
    return lay.skew_summary(items, F.pmod(F.col("product_id"), F.lit(n)))


SKEW_SUMMARY_SQL = """
SELECT MAX(n) AS max_rows, MIN(n) AS min_rows, (MAX(n) - MIN(n)) * 100.0 / MAX(n) AS skew_pct
FROM (SELECT CAST(COUNT(*) AS BIGINT) AS n FROM purchase_items GROUP BY ((product_id % 4) + 4) % 4)
"""


def skew_profile(spark: SparkSession, data_dir: str, n: int = SKEW_SEGMENTS) -> DataFrame:
    """Rows and share per segment for a well-spread key (purchase_id) and a skewed one (product_id)."""
    items = read_table(spark, data_dir, "purchase_items")
    segments = {k: F.pmod(F.col(k), F.lit(n)) for k in ("purchase_id", "product_id")}
    return lay.skew_profile(items, segments)


SKEW_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{k}' AS key_name, CAST(((({k} % 4) + 4) % 4) AS INTEGER) AS segment, CAST(COUNT(*) AS BIGINT) AS n_rows, "
    f"COUNT(*) * 100.0 / (SELECT COUNT(*) FROM purchase_items) AS pct FROM purchase_items GROUP BY 2"
    for k in ("purchase_id", "product_id"))


# --- sizes and catalog -----------------------------------------------------------------------------

def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, rows and bytes per table and partition for receipts and receipt lines.

    Reports the landed tables and a copy of the receipts partitioned by
    payment type, which shows one row per partition directory.
    """
    purchases = read_table(spark, data_dir, "purchases")
    by_type = work_dir(spark, "purchases_by_payment_type")
    purchases.hint("rebalance", "purchase_payment_type").write.partitionBy("purchase_payment_type").parquet(by_type)
    return lay.table_sizes({
        "purchases": purchases,
        "purchase_items": read_table(spark, data_dir, "purchase_items"),
        "purchases_by_payment_type": spark.read.parquet(by_type),
    })


CATALOG_TABLES = ["products", "customers", "stores"]


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of products, customers and stores with type and longest string value."""
    return lay.column_catalog({t: read_table(spark, data_dir, t) for t in CATALOG_TABLES})


# Declared columns of the catalogued tables, in order, with Spark type names.
CATALOG_COLUMNS = {
    "products": [("product_id", "bigint"), ("category_id", "bigint"), ("manufacturer_id", "bigint"),
                 ("product_name", "string"), ("product_picture_url", "string"),
                 ("product_description", "string"), ("product_age_restriction", "int")],
    "customers": [("customer_id", "bigint"), ("customer_fname", "string"), ("customer_lname", "string"),
                  ("customer_gender", "string"), ("customer_phone", "string")],
    "stores": [("store_id", "bigint"), ("store_name", "string"), ("store_country", "string"),
               ("store_city", "string"), ("store_address", "string")],
}

COLUMN_CATALOG_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {i + 1} AS ordinal, '{c}' AS column_name, '{ty}' AS data_type, "
    + (f"(SELECT CAST(MAX(LENGTH({c})) AS INTEGER) FROM {t})" if ty == "string" else "CAST(NULL AS INTEGER)")
    + " AS max_length"
    for t, cols in CATALOG_COLUMNS.items() for i, (c, ty) in enumerate(cols))


def storage_compare(spark: SparkSession, data_dir: str, codec: str = "gzip") -> DataFrame:
    """Bytes of the customers table stored by row (CSV) and by column (Parquet, ORC) under one codec."""
    customers = read_table(spark, data_dir, "customers")
    root = work_dir(spark, "storage_compare")
    layouts = [("row", "csv", codec), ("column", "parquet", codec),
               ("column", "orc", "zlib" if codec == "gzip" else codec)]
    parts = []
    for layout, fmt, c in layouts:
        path = f"{root}/{fmt}"
        writer = customers.write.format(fmt).option("compression", c)
        if fmt == "csv":
            writer = writer.option("header", True)
        writer.save(path)
        parts.append(lay.stored_bytes(spark, path).select(
            F.lit(layout).alias("layout"), F.lit(fmt).alias("format"), F.lit(c).alias("codec"), "files", "bytes"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- two keys at once -------------------------------------------------------------------------

def purchases_two_key_layout(spark: SparkSession, data_dir: str, files: int = 64, path: str | None = None) -> DataFrame:
    """Store purchases so that a filter on one store and a filter on one day each need few files; returns how many."""
    stored = lay.two_key_layout(read_table(spark, data_dir, "purchases"), path or work_dir(spark, "purchases_by_store_and_day"),
                                F.col("store_id"), F.to_date("purchase_date"), files)
    return lay.files_needed(stored, {"store_id": F.col("store_id"), "purchase_day": F.to_date("purchase_date")})
