"""What products sold for against what they should have sold for.

The price history comes from the change topic of the price table, so a sale
is compared with the list price of its own day and not with today's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.asof import as_of_join
from stockroom.operators.ranking import running_total
from stockroom.plans.cdc import CDC_PRICE_HISTORY_SQL, price_history
from stockroom.plans.retail import receipts
from stockroom.sources.tables import read_table



def sales_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units times price paid, and units times list price at the time, per product.

    Only lines whose price, count and list price are all known enter the two
    sums. Lines are summed per product and moment before they meet the
    prices, so the lines of a best-seller are reduced where they are read.
    """
    lines = read_table(spark, data_dir, "purchase_items").select(
        "product_id", "purchase_id", "product_price", F.col("product_count").cast("decimal(20,0)").alias("units"))
    known = F.col("product_price").isNotNull() & F.col("units").isNotNull()
    sold = (lines.join(receipts(spark, data_dir, "purchase_date"), "purchase_id")
            .groupBy("product_id", "purchase_date")
            .agg(F.count("*").alias("lines"), F.count(F.when(known, 1)).alias("known"),
                 F.sum(F.col("product_price") * F.col("units")).alias("sold"),
                 F.sum(F.when(known, F.col("units"))).alias("units")))
    prices = price_history(read_table(spark, data_dir, "change_records")).withColumnRenamed("new_price", "list_price")
    priced = F.col("list_price").isNotNull()
    return (as_of_join(sold, prices, ["product_id"], "purchase_date", "price_change_ts").groupBy("product_id")
            .agg(F.sum("lines").alias("lines"),
                 F.sum(F.when(priced, F.col("known")).otherwise(0)).alias("priced_lines"),
                 F.sum(F.when(priced, F.col("sold"))).cast("decimal(38,2)").alias("sold_sum"),
                 F.sum(F.col("list_price") * F.col("units")).cast("decimal(38,2)").alias("list_sum")))


SALES_PRICE_AUDIT_SQL = f"""
WITH history AS ({CDC_PRICE_HISTORY_SQL}),
lines AS (
  SELECT i.product_id, i.product_price, i.product_count, p.purchase_date
  FROM purchase_items i JOIN (SELECT DISTINCT * FROM purchases) p USING (purchase_id)),
priced AS (
  SELECT l.*, h.new_price, h.new_price IS NOT NULL AND l.product_price IS NOT NULL AND l.product_count IS NOT NULL AS ok
  FROM lines l ASOF LEFT JOIN history h ON l.product_id = h.product_id AND l.purchase_date >= h.price_change_ts)
SELECT product_id, COUNT(*) AS lines, COUNT(*) FILTER (ok) AS priced_lines,
       CAST(SUM(CAST(product_price AS DECIMAL(18,2)) * CAST(product_count AS DECIMAL(19,0))) FILTER (ok) AS DECIMAL(38,2)) AS sold_sum,
       CAST(SUM(CAST(new_price AS DECIMAL(18,2)) * CAST(product_count AS DECIMAL(19,0))) FILTER (ok) AS DECIMAL(38,2)) AS list_sum
FROM priced GROUP BY product_id
"""


def product_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All products by revenue with their running share of the total: how few products carry the sales."""
    revenue = (read_table(spark, data_dir, "purchase_items").groupBy("product_id")
               .agg(F.sum(F.col("product_price") * F.col("product_count")).cast("decimal(38,2)").alias("revenue"))
               .where("revenue IS NOT NULL"))
    ranked = running_total(revenue, [F.col("revenue").desc(), F.col("product_id")], "revenue")
    share = F.when(F.col("total") != 0, 100 * F.col("running").cast("double") / F.col("total").cast("double"))
    return ranked.select("place", "product_id", "revenue", F.col("running").cast("decimal(38,2)").alias("running_revenue"),
                         share.alias("running_share_pct"))


PRODUCT_REVENUE_RANKING_SQL = """
WITH r AS (SELECT product_id, CAST(SUM(product_price * product_count) AS DECIMAL(38,2)) AS revenue
           FROM purchase_items GROUP BY product_id HAVING SUM(product_price * product_count) IS NOT NULL),
s AS (SELECT ROW_NUMBER() OVER w AS place, product_id, revenue, CAST(SUM(revenue) OVER w AS DECIMAL(38,2)) AS running_revenue,
             SUM(revenue) OVER () AS total
      FROM r WINDOW w AS (ORDER BY revenue DESC, product_id))
SELECT place, product_id, revenue, running_revenue,
       CASE WHEN total <> 0 THEN 100 * CAST(running_revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS running_share_pct
FROM s
"""
