"""A sales mart that follows its sources: each batch changes the stored sums by what it adds and takes away.

A new line adds its value to its store and category. When a product changes
its category, what it sold is subtracted from the old one and added to the new
one. So a batch joins what is new with what is stored, and never computes the
mart from all lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.cdc import change_events
from stockroom.operators.relational import pick_per_key
from stockroom.plans.cdc import PRODUCTS
from stockroom.session import work_dir
from stockroom.sources.files import as_schema
from stockroom.sources.storage import extend_version, folders_of, is_committed, read_folders, write_version
from stockroom.sources.tables import read_table
from stockroom.streaming.sinks import run_until_caught_up
from stockroom.streaming.topics import RECORD_SCHEMA

#: Sums that can be added and subtracted: the value, the lines with a value, and all lines.
MEASURES = ["amount", "priced", "lines"]
RECEIPTS = "purchase_id bigint, store_id bigint"
WAITING = "purchase_id bigint, product_id bigint, amount decimal(38,2), priced bigint, lines bigint"
SOLD = "store_id bigint, product_id bigint, amount decimal(38,2), priced bigint, lines bigint"
CATEGORIES = "product_id bigint, category_id bigint, partition int, offset bigint"


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("amount").cast("decimal(38,2)").alias("amount"),
                                   *[F.sum(m).alias(m) for m in MEASURES[1:]])


def _latest_category(rows: DataFrame) -> DataFrame:
    return pick_per_key(rows, ["product_id"], [F.col("partition"), F.col("offset")], latest=True)


def apply_sales_batch(spark: SparkSession, root: str, batch_id: int, purchases: DataFrame, items: DataFrame,
                      changes: DataFrame, products: DataFrame) -> None:
    """Bring the mart at ``root`` up to date with new receipts, lines and product changes.

    ``products`` holds the products as they were at the start. Lines may come
    before their receipt or product; they wait until both are there. Each
    stored table has one version per batch and is computed from the versions
    before, so a batch that is repeated after a failure completes what is missing.
    """
    def before(name: str, schema: str) -> DataFrame:
        found = read_folders(spark, folders_of(spark, f"{root}/{name}", batch_id - 1))
        return spark.createDataFrame([], schema) if found is None else found

    def now(name: str) -> DataFrame:
        return read_folders(spark, folders_of(spark, f"{root}/{name}", batch_id))

    if is_committed(spark, f"{root}/mart", batch_id):
        return
    new_receipts = (purchases.select("purchase_id", "store_id").dropDuplicates(["purchase_id"])
                    .join(before("receipts", RECEIPTS), "purchase_id", "left_anti"))
    extend_version(new_receipts, f"{root}/receipts", batch_id, lambda rows: rows)

    value = F.col("product_price") * F.col("product_count")
    new_lines = items.select("purchase_id", "product_id", value.alias("amount"), value.isNotNull().cast("bigint").alias("priced"),
                             F.lit(1).cast("bigint").alias("lines"))
    open_lines = _summed(new_lines.unionByName(before("waiting", WAITING)), "purchase_id", "product_id")
    with_store = open_lines.join(now("receipts"), "purchase_id", "left")
    if not is_committed(spark, f"{root}/waiting", batch_id):
        write_version(with_store.where("store_id IS NULL").drop("store_id"), f"{root}/waiting", batch_id)
    extend_version(_summed(with_store.where("store_id IS NOT NULL"), "store_id", "product_id"), f"{root}/sold", batch_id,
                   lambda rows: _summed(rows, "store_id", "product_id"))

    images = change_events(changes.where(F.col("topic") == PRODUCTS.topic), as_schema(PRODUCTS.row_schema), PRODUCTS.keys)
    extend_version(_latest_category(images.where("after IS NOT NULL")
                                    .select("product_id", "after.category_id", "partition", "offset")),
                   f"{root}/categories", batch_id, _latest_category)

    # A product that no change has touched has the category it started with.
    first = products.select("product_id", "category_id", F.lit(-1).alias("partition"), F.lit(-1).cast("bigint").alias("offset"))
    old = _latest_category(first.unionByName(before("categories", CATEGORIES)))
    new = _latest_category(first.unionByName(now("categories")))
    moved = (new.alias("n").join(old.alias("o"), "product_id", "left")
             .where("o.offset IS NULL OR NOT n.category_id <=> o.category_id")
             .select("product_id", F.col("n.category_id").alias("category_id"), F.col("o.category_id").alias("old_category"),
                     F.col("o.offset").isNotNull().alias("was_known")))
    sold_before = before("sold", SOLD)
    in_motion = _summed(sold_before.join(moved, "product_id", "left_semi"), "store_id", "product_id").join(moved, "product_id")
    taken = in_motion.where("was_known").select("store_id", F.col("old_category").alias("category_id"), *[(-F.col(m)).alias(m) for m in MEASURES])
    given = in_motion.select("store_id", "category_id", *MEASURES)
    added = (_summed(with_store.where("store_id IS NOT NULL"), "store_id", "product_id").join(new, "product_id")
             .select("store_id", "category_id", *MEASURES))
    extend_version(_summed(added.unionByName(taken).unionByName(given), "store_id", "category_id"), f"{root}/mart", batch_id,
                   lambda rows: _summed(rows, "store_id", "category_id"))


def sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """The mart as of the last batch; a group without a priced line has no sum."""
    stored = _summed(read_folders(spark, folders_of(spark, f"{root}/mart")), "store_id", "category_id")
    return (stored.where("lines > 0")
            .select("store_id", "category_id", F.when(F.col("priced") > 0, F.col("amount")).cast("decimal(38,2)").alias("sales_sum")))


def gmv_mart_incremental(spark: SparkSession, data_dir: str, root: str | None = None, files_per_trigger: int = 64) -> DataFrame:
    """Gross merchandise value per store and category, kept current as receipts, lines and product changes land.

    The three landed tables are read as streams, so with the same ``root``
    another run handles only the files that came since, and a batch that a
    failure cut short is finished first.
    """
    root = root or work_dir(spark, "gmv_mart_incremental")

    def landed(table: str, *columns: str) -> DataFrame:
        schema = read_table(spark, data_dir, table).schema
        # Written as a pattern, the path may be one file as well as a folder of files.
        return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
                .parquet(f"{data_dir}/{table}.parque[t]").select(F.lit(table).alias("source"), *columns))

    stream = (landed("purchases", "purchase_id", "store_id")
              .unionByName(landed("purchase_items", "purchase_id", "product_id", "product_price", "product_count"), allowMissingColumns=True)
              .unionByName(landed("change_records", *RECORD_SCHEMA.fieldNames()), allowMissingColumns=True))

    def apply(batch: DataFrame, batch_id: int) -> None:
        purchases, items, changes = (batch.where(F.col("source") == t) for t in ("purchases", "purchase_items", "change_records"))
        apply_sales_batch(spark, root, batch_id, purchases, items, changes, read_table(spark, data_dir, "products"))

    run_until_caught_up(stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/_checkpoints/mart")
                        .trigger(availableNow=True).start())
    return sales_mart(spark, root)


GMV_MART_INCREMENTAL_SQL = """
WITH p AS (SELECT DISTINCT purchase_id, store_id FROM purchases),
r AS (SELECT DISTINCT partition, "offset", decode(value) AS v FROM change_records
      WHERE topic = 'shop.public.products' AND value IS NOT NULL),
i AS (SELECT partition, "offset", CAST(json_extract_string(v, '$.payload.after.product_id') AS BIGINT) AS product_id,
             CAST(json_extract_string(v, '$.payload.after.category_id') AS BIGINT) AS category_id
      FROM r WHERE json_extract_string(v, '$.payload.after') IS NOT NULL),
c AS (SELECT product_id, category_id FROM i
      QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY partition DESC, "offset" DESC) = 1
      UNION ALL SELECT product_id, category_id FROM products WHERE product_id NOT IN (SELECT product_id FROM i))
SELECT p.store_id, c.category_id, CAST(SUM(l.product_price * l.product_count) AS DECIMAL(38,2)) AS sales_sum
FROM purchase_items l JOIN p USING (purchase_id) JOIN c ON l.product_id = c.product_id
GROUP BY p.store_id, c.category_id
"""
