"""Readable byte sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units of a power-of-1024 ladder, as a database's size formatter prints them.
SIZE_UNITS = ["bytes", "kB", "MB", "GB", "TB"]


def size_pretty(c) -> Column:
    """Bytes as text: whole bytes below 10 kB, else the largest unit keeping >= 10."""
    b = F.col(c) if isinstance(c, str) else c
    expr = F.concat(b.cast("string"), F.lit(" bytes"))
    for power in range(1, len(SIZE_UNITS)):
        threshold = 10 * 1024 ** power
        scaled = F.round(b / F.lit(1024 ** power)).cast("bigint").cast("string")
        expr = F.when(F.abs(b) >= threshold, F.concat(scaled, F.lit(" " + SIZE_UNITS[power]))).otherwise(expr)
    return expr
