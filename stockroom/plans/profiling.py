"""Profiling jobs: key cardinality, extremes and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.text import WHITESPACE_CLASS, tokens
from stockroom.operators.relational import key_cardinality as key_cardinality_of
from stockroom.sources.tables import read_table

# Candidate distribution keys judged by key_cardinality: (table, column).
CANDIDATE_KEYS = [
    ("purchase_items", "product_id"),
    ("purchase_items", "purchase_id"),
    ("purchases", "store_id"),
    ("purchases", "customer_id"),
]


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, exact distinct values and top-value share of candidate distribution keys."""
    out = None
    for table in dict.fromkeys(t for t, _ in CANDIDATE_KEYS):
        cols = [c for t, c in CANDIDATE_KEYS if t == table]
        part = key_cardinality_of(read_table(spark, data_dir, table), cols) \
            .select(F.lit(table).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


KEY_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST((SELECT COUNT(*) FROM {t}) AS BIGINT) AS n_rows, "
    f"CAST((SELECT COUNT(DISTINCT {c}) FROM {t}) AS BIGINT) AS n_distinct, "
    f"(SELECT MAX(cnt) FROM (SELECT COUNT(*) AS cnt FROM {t} WHERE {c} IS NOT NULL GROUP BY {c})) "
    f"/ NULLIF((SELECT COUNT(*) FROM {t}), 0) AS top_share"
    for t, c in CANDIDATE_KEYS)


def column_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest and smallest line price and purchase date, in one row.

    Both tables are aggregated separately (one partial aggregate each) and
    the two one-row results are stacked and folded, so no cross join is needed.
    """
    items = read_table(spark, data_dir, "purchase_items")
    purchases = read_table(spark, data_dir, "purchases")
    no_price = F.lit(None).cast("decimal(9,2)")
    no_date = F.lit(None).cast("timestamp_ntz")
    a = items.agg(F.max("product_price").alias("max_price"), F.min("product_price").alias("min_price"),
                  no_date.alias("max_date"), no_date.alias("min_date"))
    b = purchases.agg(no_price.alias("max_price"), no_price.alias("min_price"),
                      F.max("purchase_date").alias("max_date"), F.min("purchase_date").alias("min_date"))
    both = a.unionByName(b)
    return both.agg(F.max("max_price").alias("max_price"), F.min("min_price").alias("min_price"),
                    F.max("max_date").alias("max_date"), F.min("min_date").alias("min_date"))


COLUMN_EXTREMES_SQL = """
SELECT (SELECT MAX(product_price) FROM purchase_items) AS max_price,
       (SELECT MIN(product_price) FROM purchase_items) AS min_price,
       (SELECT MAX(purchase_date) FROM purchases) AS max_date,
       (SELECT MIN(purchase_date) FROM purchases) AS min_date
"""


def word_count_frame(df: DataFrame, col: str) -> DataFrame:
    """Occurrences of each whitespace-separated token; case and punctuation are kept.

    Tokens are exploded inside each task and counted with a partially
    aggregated group-by, so a very common word is combined map-side.
    """
    words = df.select(F.explode(tokens(col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over every document's full text."""
    return word_count_frame(read_table(spark, data_dir, "documents").select("text"), "text")


WORD_COUNT_SQL = f"""
SELECT word, CAST(COUNT(*) AS BIGINT) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '{WHITESPACE_CLASS}')) AS word FROM documents)
WHERE word <> '' GROUP BY word
"""


def merge_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Sum ``key<TAB>count`` lines from partial outputs.

    Each line is split at its first tab; lines without a tab, or whose count
    is not an integer, are skipped.
    """
    parts = F.split(F.col(col), "\t", 2)
    pairs = lines.select(parts.getItem(0).alias("word"),
                         F.when(F.size(parts) == 2, parts.getItem(1)).try_cast("bigint").alias("cnt"))
    kept = pairs.filter(F.col("cnt").isNotNull())
    return kept.groupBy("word").agg(F.sum("cnt").cast("bigint").alias("n"))
