"""Mixing of sources to target weights by iterative proportional fitting.

The corpus is summed into cells (source x language x topic). Each sweep
scales the cells so that the tokens of every source, then of every language,
then of every topic meet their target share, until the scaling settles. A
document is then sampled with a probability proportional to its cell's weight.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import stored, text_of


def flattened_shares(cells: DataFrame, column: str, exponent: float) -> DataFrame:
    """Targets ``(value, share)`` that lift what is rare: the tokens of each cell, raised to ``exponent``, per value.

    As the targets of all margins come from the same cells, they never contradict
    each other, even where a topic occurs in one language only.
    """
    return cells.groupBy(F.col(column).alias("value")).agg(F.sum(F.pow("tokens", F.lit(exponent))).alias("share"))


def _scaled(cells: DataFrame, column: str, tokens_per_share: float) -> DataFrame:
    """Scale the weights so that every value of ``column`` meets its share.

    The join is a shuffle, however small the cells are: each of many sweeps
    would leave its broadcasts in the driver's memory.
    """
    have = cells.groupBy(column).agg(F.sum(F.col("tokens") * F.col("weight")).alias("have"))
    scale = F.when(F.col("have") > 0, F.col(f"{column}_share") * tokens_per_share / F.col("have"))
    return (cells.join(have.hint("merge"), column).withColumn("scale", F.coalesce(scale, F.lit(0.0)))
            .withColumn("weight", F.col("weight") * F.col("scale"))
            .withColumn("change", F.greatest("change", F.when(F.col("weight") > 0, F.abs(F.col("scale") - 1))))
            .drop("scale", "have"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], max_sweeps: int = 20,
         tolerance: float = 0.005) -> DataFrame:
    """Add to ``cells`` the ``weight`` that brings the tokens of every margin to its target share.

    ``targets`` maps a column of ``cells`` to ``(value, share)``. Shares are
    rescaled to the values that occur; values without a target get weight 0.
    Stops when a sweep changes no weight by more than ``tolerance``, or after
    ``max_sweeps``, as targets that contradict each other never settle.
    """
    wholes = {}
    for column, target in targets.items():
        share = target.groupBy(F.col("value").alias(column)).agg(F.sum("share").alias(f"{column}_share"))
        cells = cells.join(share, column, "left")
    cells = stored(cells.withColumn("weight", F.lit(1.0)), "mix-cells")
    for column in targets:
        present = cells.where("tokens > 0").groupBy(column).agg(F.first(f"{column}_share").alias("share"))
        wholes[column] = present.agg(F.sum("share")).first()[0] or 1.0
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    for _ in range(max_sweeps):
        cells = cells.withColumn("change", F.lit(0.0))
        for column, whole in wholes.items():
            # The next margin reads it twice. A cached step would repeat the plans of those before it, twice each.
            cells = stored(_scaled(cells, column, total / whole), "mix-cells")
        if (cells.agg(F.max("change")).first()[0] or 0) <= tolerance:
            break
    return cells.drop("change", *(f"{column}_share" for column in targets))


def sampling_rate(cells: DataFrame, share: float) -> float:
    """Factor that turns weights into probabilities which keep ``share`` of all tokens.

    Cells that the factor lifts above 1 are taken whole and the others make up for what these can't give.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    rate, taken_whole = share, 0
    while True:
        full = F.col("weight") * rate >= 1
        n, tokens, rest = cells.agg(F.count(F.when(full, 1)), F.sum(F.when(full, F.col("tokens"))),
                                    F.sum(F.when(~full, F.col("tokens") * F.col("weight")))).first()
        if n <= taken_whole or not rest:
            return rate
        rate, taken_whole = max(rate, (share * total - tokens) / rest), n


def mixed_sample(docs: DataFrame, topic: Column, share: float = 0.5, exponent: float = 0.8,
                 targets: Mapping[str, DataFrame] | None = None, id_column: str = "doc_id",
                 text_column: str = "text", source_column: str = "source", language_column: str = "lang",
                 seed: int = 7) -> DataFrame:
    """Draw documents so that sources, languages and topics meet their target share of the tokens.

    Without ``targets`` (for ``source``, ``lang``, ``topic``) the present
    shares of their combinations are flattened by ``exponent``. Returns every input row with all its
    columns, and ``topic, tokens, weight, probability, sampled`` (which replace
    columns of these names). Tokens are counted as words. The sample holds about
    ``share`` of them; cells too rare for their target are taken whole. The
    draw hangs on id and text alone: repeated rows share it, and so do reruns. A missing source, language or topic is a value of its
    own; texts without words get weight 0 where their cell has no other text.
    """
    added = ["topic", "tokens", "weight", "probability", "sampled"]
    text = text_of(text_column)
    rows = (docs.withColumn("__topic", topic).drop(*added).withColumnRenamed("__topic", "topic")
            .withColumn("tokens", F.regexp_count(text, F.lit(r"\S+")).cast("long")))
    key = {"__source": F.coalesce(F.col(source_column).cast("string"), F.lit("unknown")),
           "__lang": F.coalesce(F.col(language_column).cast("string"), F.lit("unknown")), "__topic": F.coalesce("topic", F.lit("unknown"))}
    cells = stored(rows.groupBy(*(v.alias(k) for k, v in key.items())).agg(F.sum("tokens").alias("tokens")), "mix-cells")
    goals = {f"__{k}": v for k, v in (targets or {}).items()} or {
        column: flattened_shares(cells, column, exponent) for column in key}
    weighed = rake(cells, goals)
    rate = sampling_rate(weighed, share)
    draw = F.pmod(F.xxhash64(F.col(id_column), text, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return (rows.withColumns(key).join(weighed.drop("tokens"), list(key))
            .withColumn("probability", F.least(F.lit(1.0), F.col("weight") * rate))
            .withColumn("sampled", draw < F.col("probability")).drop(*key))
