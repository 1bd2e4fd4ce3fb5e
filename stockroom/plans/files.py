"""File-format jobs over the landed tables: Parquet round trips,
partitioned folders, JSON export and format footprints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.materialize import point_table
from stockroom.session import work_dir
from stockroom.sources import files
from stockroom.sources.tables import read_table

PURCHASE_ITEMS_SCHEMA = "product_id bigint, purchase_id bigint, product_count bigint, product_price decimal(9,2)"
PURCHASES_SCHEMA = ("purchase_id bigint, store_id bigint, customer_id bigint, purchase_date timestamp_ntz, "
                    "purchase_payment_type string")
SHOP_USERS_SCHEMA = ("id bigint, name string, surname string, second_name string, passport_num string, "
                     "city string, age int, total_orders int, sex string")


def parquet_roundtrip(spark: SparkSession, data_dir: str, codec: str = "zstd") -> DataFrame:
    """Receipt lines written as Parquet under the declared schema and codec, scanned back."""
    items = read_table(spark, data_dir, "purchase_items")
    return files.parquet_roundtrip(items, work_dir(spark, "purchase_items_parquet"), PURCHASE_ITEMS_SCHEMA, codec)


PARQUET_ROUNDTRIP_SQL = "SELECT product_id, purchase_id, product_count, product_price FROM purchase_items"


def write_purchases_by_payment_type(spark: SparkSession, data_dir: str, path: str) -> None:
    files.partitioned_sink(read_table(spark, data_dir, "purchases"), path, ["purchase_payment_type"])


def partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases written with one directory per payment type, read back from the root."""
    path = work_dir(spark, "purchases_by_payment_type")
    write_purchases_by_payment_type(spark, data_dir, path)
    return files.partitioned_read(spark, path, files.as_schema(PURCHASES_SCHEMA), ["purchase_payment_type"])


PARTITIONED_SINK_SQL = "SELECT * FROM purchases"


def partitioned_scan(spark: SparkSession, data_dir: str, payment_type: str = "card") -> DataFrame:
    """Purchases of one payment type (exact match), reading only that directory."""
    path = work_dir(spark, "purchases_by_payment_type")
    write_purchases_by_payment_type(spark, data_dir, path)
    return files.partitioned_scan(spark, path, files.as_schema(PURCHASES_SCHEMA),
                                  F.col("purchase_payment_type") == F.lit(payment_type))


PARTITIONED_SCAN_SQL = "SELECT * FROM purchases WHERE purchase_payment_type = 'card'"


def json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop user file exported as JSON Lines and read back with its schema."""
    path = work_dir(spark, "shop_users_json")
    files.json_sink(read_table(spark, data_dir, "shop_users"), path)
    return files.json_scan(spark, path, SHOP_USERS_SCHEMA)


JSON_SINK_SQL = "SELECT * FROM shop_users"


def format_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes on disk of the purchases table as CSV, JSON, and plain and compressed Parquet (and Avro if installed)."""
    return files.format_footprint(read_table(spark, data_dir, "purchases"), work_dir(spark, "format_footprint"))


# Record schema of products for the Avro round trip; product_id is required.
PRODUCTS_AVRO_SCHEMA = """{
  "type": "record", "name": "product", "namespace": "shop",
  "fields": [
    {"name": "product_id", "type": "long"},
    {"name": "category_id", "type": ["null", "long"], "default": null},
    {"name": "manufacturer_id", "type": ["null", "long"], "default": null},
    {"name": "product_name", "type": ["null", "string"], "default": null},
    {"name": "product_picture_url", "type": ["null", "string"], "default": null},
    {"name": "product_description", "type": ["null", "string"], "default": null},
    {"name": "product_age_restriction", "type": ["null", "int"], "default": null}
  ]
}"""


def avro_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products written as Avro under a record schema and read back with the embedded schema.

    Needs the Avro data source package on the classpath.
    """
    products = read_table(spark, data_dir, "products")
    return files.avro_roundtrip(products, work_dir(spark, "products_avro"), PRODUCTS_AVRO_SCHEMA)


def group_count_report(spark: SparkSession, csv_path: str, report_path: str, key: str,
                       name: str = "n", table: str = "group_count_report") -> DataFrame:
    """Count rows per value of ``key`` in a CSV with header and write a one-file CSV report.

    The CSV is read as strings; an empty or missing key forms one NULL group.
    The report is small (one row per key value), so it is written as a single
    file. Each one gets a folder of its own under ``report_path``, and the
    catalog table ``table`` is pointed at the latest, so a new report replaces
    the earlier one for all who read the table.
    """
    rows = files.csv_scan(spark, csv_path, header=True)
    counts = rows.groupBy(F.nullif(F.col(key), F.lit("")).alias(key)).agg(
        F.count(F.lit(1)).cast("bigint").alias(name))
    folder = f"{report_path.rstrip('/')}/report={uuid.uuid4().hex[:12]}"
    files.csv_sink(counts, folder, single_file=True)
    return point_table(spark, "default", table, folder, counts.schema, "csv", {"header": "true"})
