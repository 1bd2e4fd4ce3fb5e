"""Loading of the retail tables under their declared rules.

Extracts arrive without constraints. This load enforces them: every table is
checked against its keys, references and column rules, in an order in which
the tables it refers to come first. Rows that keep the rules go to the typed
table; the others are set aside with everything that is wrong with them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stockroom.session import work_dir
from stockroom.sources.storage import folders_of, new_attempt, next_version, read_folders, write_version
from stockroom.sources.tables import read_table

COPIES, REASONS = "__copies", "reasons"


@dataclass(frozen=True)
class TableRules:
    """``references`` maps a column to the table whose column of that name it refers to."""

    name: str
    key: Sequence[str]
    references: Mapping[str, str] = field(default_factory=dict)
    optional: Sequence[str] = ()
    max_chars: int = 100


RETAIL_RULES = [
    TableRules("categories", ["category_id"]),
    TableRules("manufacturers", ["manufacturer_id"]),
    TableRules("stores", ["store_id"], max_chars=255),
    TableRules("customers", ["customer_id"]),
    TableRules("price_change", ["product_id"]),
    TableRules("products", ["product_id"], {"category_id": "categories", "manufacturer_id": "manufacturers"},
               optional=["category_id", "manufacturer_id"], max_chars=255),
    TableRules("deliveries", ["delivery_id"], {"store_id": "stores", "product_id": "price_change"}, optional=["store_id"]),
    TableRules("purchases", ["purchase_id"], {"store_id": "stores", "customer_id": "customers"}),
    TableRules("purchase_items", ["product_id", "purchase_id"], {"product_id": "products", "purchase_id": "purchases"}),
]


def checked_rows(rows: DataFrame, rules: TableRules, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Each distinct row once, with its number of occurrences and the reasons to reject it (none: an empty list)."""
    columns = rows.columns
    out = distinct = rows.groupBy(*columns).agg(F.count("*").alias(COPIES))
    reasons = [F.when(F.col(c).isNull(), F.lit(f"{c} is missing")) for c in columns if c not in rules.optional]
    reasons += [F.when(F.length(f.name) > rules.max_chars, F.lit(f"{f.name} is too long"))
                for f in rows.schema if isinstance(f.dataType, StringType)]
    repeated = distinct.groupBy(*rules.key).agg(F.count("*").alias("n")).where("n > 1")
    out = out.join(repeated.select(*rules.key, F.lit(True).alias("__repeated")), list(rules.key), "left")
    reasons.append(F.when(F.col("__repeated"), F.lit("another row has the same key")))
    for column, parent in rules.references.items():
        known = parents[parent].select(column, F.lit(True).alias(f"__{column}_known"))
        out = out.join(known, column, "left")
        reasons.append(F.when(F.col(column).isNotNull() & F.col(f"__{column}_known").isNull(),
                              F.lit(f"{column} is not among the accepted {parent}")))
    return out.select(*columns, COPIES, F.array_compact(F.array(*reasons)).alias(REASONS))


def load_validated(spark: SparkSession, tables: Mapping[str, DataFrame], root: str,
                   rules: Sequence[TableRules] = RETAIL_RULES, parallel_tables: int = 4) -> DataFrame:
    """Load ``tables`` into ``<root>/<table>`` and ``<root>/rejected/<table>``; report the rows of each.

    A load replaces what readers of the tables see, so loading the same input
    again leaves them as they are. ``rules`` name a table after those it
    refers to; up to ``parallel_tables`` load at the same time, each as soon
    as these are there.
    """
    def load(table: TableRules, parents: Mapping[str, Future]) -> DataFrame:
        for parent in parents.values():
            parent.result()
        accepted = {name: loaded_table(spark, root, name) for name in parents}
        path = f"{root}/checked/{table.name}/{new_attempt()}"
        checked_rows(tables[table.name], table, accepted).write.parquet(path)
        checked = spark.read.parquet(path)
        good = F.size(REASONS) == 0
        for part, target in ((checked.where(good).drop(COPIES, REASONS), f"{root}/{table.name}"),
                             (checked.where(~good).drop(COPIES), f"{root}/rejected/{table.name}")):
            write_version(part, target, next_version(spark, target))
        return checked.agg(
            F.lit(table.name).alias("table_name"), F.coalesce(F.sum(COPIES), F.lit(0)).alias("rows_read"),
            F.coalesce(F.sum(F.col(COPIES) - 1), F.lit(0)).alias("copies"),
            F.count(F.when(good, 1)).alias("accepted"), F.count(F.when(~good, 1)).alias("rejected"))

    loads: dict[str, Future] = {}
    with ThreadPoolExecutor(max_workers=parallel_tables) as pool:
        for table in rules:
            loads[table.name] = pool.submit(load, table, {p: loads[p] for p in table.references.values()})
    return reduce(DataFrame.unionByName, [done.result() for done in loads.values()])


def loaded_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The accepted rows of the newest load."""
    return read_folders(spark, folders_of(spark, f"{root}/{name}"))


def rejected_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows that the newest load set aside, with their ``reasons``."""
    return loaded_table(spark, f"{root}/rejected", name)


def retail_load_validated(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the nine retail tables under their rules; rows read, copies, accepted and rejected rows per table."""
    tables = {rules.name: read_table(spark, data_dir, rules.name) for rules in RETAIL_RULES}
    return load_validated(spark, tables, root or work_dir(spark, "retail"))


def _checked_sql(name: str, key: str, required: str, texts: str, max_chars: int, references: str = "TRUE") -> str:
    """CTEs of one table: its distinct rows, and of these the accepted ones."""
    too_long = " OR ".join(f"COALESCE(length({c}), 0) > {max_chars}" for c in texts.split()) or "FALSE"
    missing = " OR ".join(f"{c} IS NULL" for c in required.split())
    return f"""
d_{name} AS (SELECT DISTINCT * FROM {name}),
a_{name} AS (SELECT * EXCLUDE (same_key) FROM (SELECT *, COUNT(*) OVER (PARTITION BY {key}) AS same_key FROM d_{name})
  WHERE same_key = 1 AND NOT ({missing}) AND NOT ({too_long}) AND {references})"""


def _known_sql(column: str, parent: str) -> str:
    return f"({column} IS NULL OR {column} IN (SELECT {column} FROM a_{parent}))"


RETAIL_LOAD_VALIDATED_SQL = "WITH" + ",".join([
    _checked_sql("categories", "category_id", "category_id category_name", "category_name", 100),
    _checked_sql("manufacturers", "manufacturer_id", "manufacturer_id manufacturer_name manufacturer_legal_entity",
                 "manufacturer_name manufacturer_legal_entity", 100),
    _checked_sql("stores", "store_id", "store_id store_name store_country store_city store_address",
                 "store_name store_country store_city store_address", 255),
    _checked_sql("customers", "customer_id", "customer_id customer_fname customer_lname customer_gender customer_phone",
                 "customer_fname customer_lname customer_gender customer_phone", 100),
    _checked_sql("price_change", "product_id", "product_id price_change_ts new_price", "", 100),
    _checked_sql("products", "product_id",
                 "product_id product_name product_picture_url product_description product_age_restriction",
                 "product_name product_picture_url product_description", 255,
                 _known_sql("category_id", "categories") + " AND " + _known_sql("manufacturer_id", "manufacturers")),
    _checked_sql("deliveries", "delivery_id", "delivery_id product_id delivery_date product_count", "", 100,
                 _known_sql("store_id", "stores") + " AND " + _known_sql("product_id", "price_change")),
    _checked_sql("purchases", "purchase_id", "purchase_id store_id customer_id purchase_date purchase_payment_type",
                 "purchase_payment_type", 100, _known_sql("store_id", "stores") + " AND " + _known_sql("customer_id", "customers")),
    _checked_sql("purchase_items", "product_id, purchase_id", "product_id purchase_id product_count product_price", "", 100,
                 _known_sql("product_id", "products") + " AND " + _known_sql("purchase_id", "purchases")),
]) + " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, r.n AS rows_read, r.n - d.n AS copies, a.n AS accepted, d.n - a.n AS rejected
FROM (SELECT COUNT(*) AS n FROM {t}) r, (SELECT COUNT(*) AS n FROM d_{t}) d, (SELECT COUNT(*) AS n FROM a_{t}) a"""
                        for t in ("categories", "manufacturers", "products", "stores", "customers", "price_change",
                                  "deliveries", "purchases", "purchase_items"))
