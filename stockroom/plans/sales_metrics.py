"""Sales metrics kept per day in a form that merges.

A distinct count or a median can't be added up, but sketches of them can. The
stored days answer for any longer period, and the sales behind them are read once.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.relational import pick_per_key
from stockroom.session import work_dir
from stockroom.sources.storage import extend_version, folders_of, next_version, read_folders
from stockroom.sources.tables import read_table

#: Sketch sizes. Distinct counts are off by 0.8 % (one standard deviation), medians by about 0.5 % of the ranks.
CUSTOMER_SKETCH_BITS = 14
PRICE_SKETCH_SIZE = 1000


def daily_sketches(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Per date its number of purchases, a sketch of its customers and a sketch of the prices paid, in cents.

    Copies of a purchase count once; every line counts as it occurs.
    """
    receipts = (purchases.select("purchase_id", "customer_id", F.to_date("purchase_date").alias("sale_date"))
                .dropDuplicates(["purchase_id"]))
    bought = receipts.groupBy("sale_date").agg(
        F.count("*").alias("purchases"), F.hll_sketch_agg("customer_id", CUSTOMER_SKETCH_BITS).alias("customers"))
    cents = (F.col("product_price") * 100).cast("bigint")
    prices = (items.where("product_price IS NOT NULL").select("purchase_id", "product_price")
              .join(receipts.select("purchase_id", "sale_date"), "purchase_id")
              .groupBy("sale_date").agg(F.kll_sketch_agg_bigint(cents, PRICE_SKETCH_SIZE).alias("prices")))
    return bought.join(prices, "sale_date", "left")


def _newest_load(days: DataFrame) -> DataFrame:
    return pick_per_key(days, ["sale_date"], [F.col("load")], latest=True)


def load_sales_days(root: str, purchases: DataFrame, items: DataFrame, first: datetime.date | None = None,
                    last: datetime.date | None = None) -> None:
    """Store the metrics of the days from ``first`` to ``last``, or of all days in ``purchases``.

    Days that are there already are replaced, also by nothing if they have no sales
    any more. Earlier days are not read: ``purchases`` and ``items`` may be the
    extracts of the new days alone.
    """
    spark = purchases.sparkSession
    load = next_version(spark, root)
    if first is not None and last is not None:
        purchases = purchases.where((F.col("purchase_date") >= F.lit(first)) & (F.col("purchase_date") < F.lit(last + datetime.timedelta(days=1))))
        calendar = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("sale_date"))
        days = calendar.join(daily_sketches(purchases, items), "sale_date", "left").fillna(0, ["purchases"])
    else:
        days = daily_sketches(purchases, items)
    extend_version(days.withColumn("load", F.lit(load).cast("bigint")), root, load, _newest_load)


def sales_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, distinct customers and median price of every stored day and of every month, from the stored days alone."""
    days = _newest_load(read_folders(spark, folders_of(spark, root))).where("purchases > 0")
    spans = days.withColumn("period", F.explode(F.array(
        F.struct(F.lit("day").alias("grain"), F.col("sale_date").alias("period_start")),
        F.struct(F.lit("month").alias("grain"), F.trunc("sale_date", "month").alias("period_start")))))
    merged = spans.groupBy("period").agg(F.sum("purchases").alias("purchases"), F.hll_union_agg("customers").alias("customers"),
                                         F.kll_merge_agg_bigint("prices").alias("prices"))
    median = F.when(F.kll_sketch_get_n_bigint("prices") > 0, F.kll_sketch_get_quantile_bigint("prices", F.lit(0.5)))
    return merged.select("period.grain", "period.period_start", "purchases", F.hll_sketch_estimate("customers").alias("customers"),
                         (median.cast("decimal(20,0)") / 100).cast("decimal(9,2)").alias("median_price"))


def sales_metrics_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load all landed sales into the metrics at ``root`` and return its days and months."""
    root = root or work_dir(spark, "sales_metrics")
    load_sales_days(root, read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "purchase_items"))
    return sales_metrics(spark, root)
