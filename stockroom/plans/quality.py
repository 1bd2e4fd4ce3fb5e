"""Data-quality jobs over the shop's landed tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import quality as q
from stockroom.sources.tables import read_table

# --- shop user profile -------------------------------------------------------------

USER_COMPLETENESS_COLUMNS = ["name", "surname", "second_name", "passport_num", "city"]
# Compliance predicates describe bad rows, so a healthy file scores 0.
USER_COMPLIANCE = [
    ("age less than 0", "age < 0"),
    ("age great than 100", "age > 100"),
    ("orders less than 0", "total_orders < 0"),
]


def dq_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, completeness of five columns and three compliance ratios of the shop user file."""
    users = read_table(spark, data_dir, "shop_users")
    metrics = [q.size()]
    metrics += [q.completeness(c) for c in USER_COMPLETENESS_COLUMNS]
    metrics += [q.compliance(label, pred) for label, pred in USER_COMPLIANCE]
    return q.dq_analyze(users, metrics)


DQ_USER_METRICS_SQL = """
SELECT 'Dataset' AS entity, '*' AS instance, 'Size' AS name, CAST(COUNT(*) AS DOUBLE) AS value FROM shop_users
UNION ALL SELECT 'Column', 'name', 'Completeness', COUNT(name) / NULLIF(COUNT(*), 0) FROM shop_users
UNION ALL SELECT 'Column', 'surname', 'Completeness', COUNT(surname) / NULLIF(COUNT(*), 0) FROM shop_users
UNION ALL SELECT 'Column', 'second_name', 'Completeness', COUNT(second_name) / NULLIF(COUNT(*), 0) FROM shop_users
UNION ALL SELECT 'Column', 'passport_num', 'Completeness', COUNT(passport_num) / NULLIF(COUNT(*), 0) FROM shop_users
UNION ALL SELECT 'Column', 'city', 'Completeness', COUNT(city) / NULLIF(COUNT(*), 0) FROM shop_users
UNION ALL SELECT 'Column', 'age less than 0', 'Compliance', COUNT(*) FILTER (WHERE age < 0) / NULLIF(COUNT(*), 0) FROM shop_users
UNION ALL SELECT 'Column', 'age great than 100', 'Compliance', COUNT(*) FILTER (WHERE age > 100) / NULLIF(COUNT(*), 0) FROM shop_users
UNION ALL SELECT 'Column', 'orders less than 0', 'Compliance', COUNT(*) FILTER (WHERE total_orders < 0) / NULLIF(COUNT(*), 0) FROM shop_users
"""


def user_checks() -> list[q.Check]:
    """The four checks run against the shop user file."""
    return [
        q.Check("Users Age Check", "Warning", [
            q.check_max("age", lambda v: v <= 100, name="max age <= 100"),
            q.check_non_negative("age", name="age non-negative"),
            q.check_complete("age", name="age complete"),
        ]),
        q.Check("Users FIO Check", "Warning", [
            q.check_complete("name", name="name complete"),
            q.check_complete("surname", name="surname complete"),
            q.check_complete("second_name", name="second_name complete"),
        ]),
        q.Check("Users Sex Check", "Warning", [
            q.check_contained_in("sex", ["male", "female"], name="sex in male, female"),
        ]),
        q.Check("Users Dataset Check", "Error", [
            q.check_size(lambda v: v >= 20000, name="size >= 20000"),
            q.check_unique("id", name="id unique"),
        ]),
    ]


def dq_user_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the shop user file against four named checks, one row per constraint."""
    return q.dq_verify(read_table(spark, data_dir, "shop_users"), user_checks())


DQ_USER_CHECKS_SQL = """
WITH v AS (
  SELECT CAST(MAX(age) AS DOUBLE) AS max_age,
         COUNT(*) FILTER (WHERE age >= 0 OR age IS NULL) / NULLIF(COUNT(*), 0) AS age_nonneg,
         COUNT(age) / NULLIF(COUNT(*), 0) AS age_complete,
         COUNT(name) / NULLIF(COUNT(*), 0) AS name_complete,
         COUNT(surname) / NULLIF(COUNT(*), 0) AS surname_complete,
         COUNT(second_name) / NULLIF(COUNT(*), 0) AS second_name_complete,
         COUNT(*) FILTER (WHERE sex IN ('male', 'female') OR sex IS NULL) / NULLIF(COUNT(*), 0) AS sex_ok,
         CAST(COUNT(*) AS DOUBLE) AS size
  FROM shop_users),
u AS (
  SELECT SUM(CASE WHEN cnt = 1 THEN cnt END) / NULLIF(SUM(cnt), 0) AS id_unique
  FROM (SELECT id, COUNT(*) AS cnt FROM shop_users WHERE id IS NOT NULL GROUP BY id)),
c AS (
  SELECT 'Users Age Check' AS "check", 'Warning' AS check_level, 'max age <= 100' AS "constraint", max_age AS value,
         COALESCE(max_age <= 100, FALSE) AS ok FROM v
  UNION ALL SELECT 'Users Age Check', 'Warning', 'age non-negative', age_nonneg, COALESCE(age_nonneg = 1, FALSE) FROM v
  UNION ALL SELECT 'Users Age Check', 'Warning', 'age complete', age_complete, COALESCE(age_complete = 1, FALSE) FROM v
  UNION ALL SELECT 'Users FIO Check', 'Warning', 'name complete', name_complete, COALESCE(name_complete = 1, FALSE) FROM v
  UNION ALL SELECT 'Users FIO Check', 'Warning', 'surname complete', surname_complete, COALESCE(surname_complete = 1, FALSE) FROM v
  UNION ALL SELECT 'Users FIO Check', 'Warning', 'second_name complete', second_name_complete, COALESCE(second_name_complete = 1, FALSE) FROM v
  UNION ALL SELECT 'Users Sex Check', 'Warning', 'sex in male, female', sex_ok, COALESCE(sex_ok = 1, FALSE) FROM v
  UNION ALL SELECT 'Users Dataset Check', 'Error', 'size >= 20000', size, COALESCE(size >= 20000, FALSE) FROM v
  UNION ALL SELECT 'Users Dataset Check', 'Error', 'id unique', id_unique, COALESCE(id_unique = 1, FALSE) FROM u)
SELECT "check", check_level,
       CASE WHEN BOOL_AND(ok) OVER (PARTITION BY "check") THEN 'Success' ELSE check_level END AS check_status,
       "constraint", CASE WHEN ok THEN 'Success' ELSE 'Failure' END AS constraint_status, value
FROM c
"""


# --- declared keys and column rules --------------------------------------------------

def purchase_items_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt-line keys (product_id, purchase_id) that repeat or have a NULL part."""
    items = read_table(spark, data_dir, "purchase_items")
    return q.check_primary_key(items, ["product_id", "purchase_id"])


PURCHASE_ITEMS_PRIMARY_KEY_SQL = """
SELECT product_id, purchase_id, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM purchase_items GROUP BY product_id, purchase_id
HAVING COUNT(*) > 1 OR product_id IS NULL OR purchase_id IS NULL
"""

# Foreign keys of the retail schema: (child table, child column, parent table, parent column).
RETAIL_FOREIGN_KEYS = [
    ("purchase_items", "product_id", "products", "product_id"),
    ("purchase_items", "purchase_id", "purchases", "purchase_id"),
    ("purchases", "store_id", "stores", "store_id"),
    ("purchases", "customer_id", "customers", "customer_id"),
    ("deliveries", "store_id", "stores", "store_id"),
    ("deliveries", "product_id", "price_change", "product_id"),
    ("products", "category_id", "categories", "category_id"),
    ("products", "manufacturer_id", "manufacturers", "manufacturer_id"),
]


def retail_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan references of every declared retail foreign key, with the child rows holding them."""
    parts = []
    for child, ccol, parent, pcol in RETAIL_FOREIGN_KEYS:
        orphans = q.check_foreign_key(read_table(spark, data_dir, child), ccol,
                                      read_table(spark, data_dir, parent), pcol)
        parts.append(orphans.select(F.lit(f"{child}.{ccol}->{parent}.{pcol}").alias("fk"),
                                    F.col("key_value").cast("bigint").alias("key_value"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RETAIL_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{cc}->{p}.{pc}' AS fk, CAST(x.{cc} AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS n_rows "
    f"FROM {c} x WHERE x.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc}) "
    f"GROUP BY x.{cc}"
    for c, cc, p, pc in RETAIL_FOREIGN_KEYS)

PRODUCT_RULES = [
    q.ColumnRule("product_name", not_null=True, max_length=255),
    q.ColumnRule("product_picture_url", not_null=True, max_length=255),
    q.ColumnRule("product_description", not_null=True, max_length=255),
    q.ColumnRule("product_age_restriction", not_null=True),
]


def product_column_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products breaking NOT NULL or 255-character rules, with sorted reasons."""
    return q.check_column_contract(read_table(spark, data_dir, "products"), ["product_id"], PRODUCT_RULES)


PRODUCT_COLUMN_CONTRACT_SQL = """
SELECT product_id, r AS reasons FROM (
  SELECT product_id, list_sort(list_filter([
    CASE WHEN product_age_restriction IS NULL THEN 'product_age_restriction is null' END,
    CASE WHEN product_description IS NULL THEN 'product_description is null' END,
    CASE WHEN length(product_description) > 255 THEN 'product_description too long' END,
    CASE WHEN product_name IS NULL THEN 'product_name is null' END,
    CASE WHEN length(product_name) > 255 THEN 'product_name too long' END,
    CASE WHEN product_picture_url IS NULL THEN 'product_picture_url is null' END,
    CASE WHEN length(product_picture_url) > 255 THEN 'product_picture_url too long' END
  ], lambda x: x IS NOT NULL)) AS r FROM products) WHERE len(r) > 0
"""

# Declared tests on the id columns of the main retail tables: (table, column).
MODEL_TEST_COLUMNS = [
    ("purchases", "purchase_id"),
    ("customers", "customer_id"),
    ("products", "product_id"),
    ("stores", "store_id"),
]


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique and not-null tests over the id columns of the main retail tables."""
    models = [(t, read_table(spark, data_dir, t), c, ["unique", "not_null"]) for t, c in MODEL_TEST_COLUMNS]
    return q.model_tests(models)


MODEL_TESTS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'unique_{t}_{c}' AS test_name, CAST(COUNT(*) AS BIGINT) AS failures, "
    f"CASE WHEN COUNT(*) = 0 THEN 'pass' ELSE 'fail' END AS status "
    f"FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1)\n"
    f"UNION ALL SELECT 'not_null_{t}_{c}', CAST(COUNT(*) AS BIGINT), "
    f"CASE WHEN COUNT(*) = 0 THEN 'pass' ELSE 'fail' END FROM {t} WHERE {c} IS NULL"
    for t, c in MODEL_TEST_COLUMNS)


def purchase_date_test(spark: SparkSession, data_dir: str,
                       cutoff: datetime.datetime = datetime.datetime(2023, 1, 1)) -> DataFrame:
    """Count purchases dated before the cutoff; the test passes when there are none."""
    purchases = read_table(spark, data_dir, "purchases")
    bad = F.col("purchase_date") < F.lit(cutoff).cast("timestamp_ntz")
    return q.predicate_test(purchases, "purchase_date_not_before_cutoff", bad)


PURCHASE_DATE_TEST_SQL = """
SELECT 'purchase_date_not_before_cutoff' AS test_name, CAST(COUNT(*) AS BIGINT) AS failures,
       CASE WHEN COUNT(*) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM purchases WHERE purchase_date < TIMESTAMP '2023-01-01 00:00:00'
"""
