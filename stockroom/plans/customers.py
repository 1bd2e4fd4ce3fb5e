"""How customers buy: who comes back, and what goes into one basket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.sources.tables import read_table


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by month of first purchase who buy again in each later month, and their share of the cohort.

    Purchases are reduced to the months in which a customer bought before anything
    else, so a busy customer is a few rows. Guests are left out.
    """
    active = (read_table(spark, data_dir, "purchases").where("customer_id IS NOT NULL AND purchase_date IS NOT NULL")
              .select("customer_id", F.trunc("purchase_date", "month").alias("month")).distinct())
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    number = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    counts = cohorts.groupBy("cohort_month", number.alias("month_number")).agg(F.count("*").alias("customers"))
    # Month 0 has every customer of the cohort.
    everyone = F.max("customers").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("retained_pct", 100.0 * F.col("customers") / everyone)


CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', purchase_date) AS DATE) AS m FROM purchases WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, MIN(m) AS cohort_month FROM a GROUP BY customer_id),
n AS (SELECT cohort_month, COUNT(*) AS everyone FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS month_number, COUNT(*) AS customers,
       100.0::DOUBLE * COUNT(*) / MAX(everyone) AS retained_pct
FROM a JOIN c USING (customer_id) JOIN n USING (cohort_month) GROUP BY 1, 2
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share receipts, and how much more often than by chance.

    Pairs are counted where they are formed, so a pair of best-sellers is one row
    per task in the shuffle. Receipts with a single product only enter the totals.
    """
    held = (read_table(spark, data_dir, "purchase_items").where("purchase_id IS NOT NULL AND product_id IS NOT NULL")
            .select("purchase_id", "product_id").distinct())
    other = held.select("purchase_id", F.col("product_id").alias("product_b"))
    pairs = (held.withColumnRenamed("product_id", "product_a").join(other, "purchase_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("receipts")))
    sold = held.groupBy("product_id").agg(F.count("*").cast("double").alias("held_by"))
    everything = held.agg(F.count_distinct("purchase_id").cast("double")).scalar()
    return (pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("held_by").alias("a")), "product_a")
            .join(sold.select(F.col("product_id").alias("product_b"), F.col("held_by").alias("b")), "product_b")
            .select("product_a", "product_b", "receipts", (F.col("receipts") * everything / (F.col("a") * F.col("b"))).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT purchase_id, product_id FROM purchase_items),
n AS (SELECT product_id, COUNT(*) AS held_by FROM h GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS receipts
      FROM h x JOIN h y ON x.purchase_id = y.purchase_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, receipts,
       receipts::DOUBLE * (SELECT COUNT(DISTINCT purchase_id) FROM h) / (a.held_by::DOUBLE * b.held_by) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b
"""
