"""Removal of boilerplate lines that spread over many sites.

One aggregation over line hashes keeps a HyperLogLog sketch of the sites that
carry each line. The sketches settle all lines but those whose estimate lies
near the threshold; for these few the distinct sites are counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import stored, text_of


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def widespread_lines(lines: DataFrame, min_sites: int, sketch_bits: int = 10) -> DataFrame:
    """``(line, first_id)`` of the hashes in ``lines (id, site, line)`` that occur on ``min_sites`` sites or more."""
    margin = 4 * 1.04 / math.sqrt(2 ** sketch_bits)
    spread = stored(
        lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites"),
                                  F.min("id").alias("first_id"))
        .where(F.col("sites") >= math.floor(min_sites * (1 - margin))), "line-spread")
    sure = F.col("sites") > math.ceil(min_sites * (1 + margin))
    exact = (lines.join(spread.where(~sure), "line").groupBy("line", "first_id")
             .agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= min_sites))
    return spread.where(sure).select("line", "first_id").union(exact.select("line", "first_id"))


def without_boilerplate(docs: DataFrame, min_sites: int = 10, id_column: str = "doc_id", text_column: str = "text",
                        site_column: str = "source") -> DataFrame:
    """Take lines that occur on at least ``min_sites`` sites out of every document but the first that has them.

    Returns every input row with all its columns: the text without those
    lines, and ``n_lines_removed`` (which replaces a column of that name).
    Lines are compared without outer spaces; blank lines stay. The document
    with the smallest id keeps the line, so a text copied to many sites
    survives once; rows that repeat this id all keep it. A missing site counts
    as one site of its own. NULL texts stay NULL, and a text may end up empty.
    """
    line = F.explode(F.split(text_of(text_column), "\n"))
    lines = stored(
        docs.select(F.col(id_column).cast("long").alias("id"),
                    F.coalesce(F.col(site_column).cast("string"), F.lit("")).alias("site"), line.alias("line"))
        .where(F.trim("line") != "").select("id", "site", _line_hash(F.col("line")).alias("line")), "lines")
    gone = (lines.join(widespread_lines(lines, min_sites), "line").where(~F.col("id").eqNullSafe(F.col("first_id")))
            .groupBy("id").agg(F.collect_set("line").alias("__gone")).withColumnRenamed("id", "__id"))
    all_lines = F.split(F.col(text_column), "\n")
    left = F.filter(all_lines, lambda x: (F.trim(x) == "") | ~F.array_contains("__gone", _line_hash(x)))
    has = F.col("__gone").isNotNull() & F.col(text_column).isNotNull()
    rows = docs.drop("n_lines_removed")
    return (rows.join(gone, F.col(id_column).cast("long").eqNullSafe(F.col("__id")), "left")
            .withColumn("__left", F.when(has, left))
            .select(*(F.when(has, F.array_join("__left", "\n")).otherwise(F.col(text_column)).alias(c)
                      if c == text_column else F.col(f"`{c}`") for c in rows.columns),
                    F.when(has, F.size(all_lines) - F.size("__left")).otherwise(0).alias("n_lines_removed")))
