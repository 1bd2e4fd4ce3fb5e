"""Data Vault over the order tables (orders, lineitem, customer, part,
supplier, nation, region).

Batches. Every order is loaded on the date of its order (its load date). A
batch is a half-open range of order dates; loading one batch with all dates
gives the same vault as loading every date in turn, because every loader
orders by load date. Orders without a date form a batch of their own, which
is loaded last because rows without a load date come last.

Stages.

- ``O`` (orders): orders left-joined to customer, the customer's nation and
  region, and, for line-level entities, to their lineitem rows. Record
  source ``TPCH-ORDERS``; effective from the order date.
- ``I`` (inventory): the distinct (part, supplier, order date) of the ordered
  lines with the part, the supplier and the supplier's nation and region,
  plus the quantity ordered and the lowest extended price on that day.
  Record source ``TPCH-INVENTORY``; effective from the load date.
- ``T`` (transactions): one derived financial transaction per order, loaded
  the day after its transaction date. Record source ``RAW_TRANSACTIONS``.

Money is staged as ``decimal(15,2)`` and dates as ``date`` so that hash keys
render them the same way everywhere. ``nation`` and ``region`` are fixed
code lists and are broadcast; every other join is left to the planner.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.hashing import hash_key, hashdiff
from stockroom.operators import vault as v
from stockroom.session import work_dir
from stockroom.sources.storage import append_rows, read_if_exists
from stockroom.sources.tables import read_table

ORDERS_SOURCE = "TPCH-ORDERS"
INVENTORY_SOURCE = "TPCH-INVENTORY"
TRANSACTIONS_SOURCE = "RAW_TRANSACTIONS"
MONEY = "decimal(15,2)"
TRANSACTION_DELAY_DAYS = 20
TRANSACTION_NUMBER_DIGITS = 24
#: As ``start`` of a batch: the orders without a date.
UNDATED = "undated"


# --- raw batches -----------------------------------------------------------------------

def _orders(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Orders of a batch; without bounds all of them, undated ones too."""
    orders = read_table(spark, data_dir, "orders")
    if start == UNDATED:
        orders = orders.filter(F.col("o_orderdate").isNull())
    elif start is not None:
        orders = orders.filter(F.col("o_orderdate") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        orders = orders.filter(F.col("o_orderdate") < F.lit(end).cast("timestamp_ntz"))
    return orders.select(
        "o_orderkey", "o_custkey", "o_orderstatus",
        F.col("o_totalprice").cast(MONEY).alias("o_totalprice"),
        F.to_date("o_orderdate").alias("o_orderdate"), "o_orderpriority",
        F.to_date("o_orderdate").alias(v.LOAD_DATE))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_partkey", "l_suppkey", "l_linenumber",
        *[F.col(c).cast(MONEY).alias(c) for c in ("l_quantity", "l_extendedprice", "l_discount", "l_tax")],
        "l_returnflag", "l_linestatus", F.to_date("l_shipdate").alias("l_shipdate"))


def _nation_region(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    nation = read_table(spark, data_dir, "nation").select("n_nationkey", "n_name", "n_regionkey")
    region = read_table(spark, data_dir, "region").select("r_regionkey", "r_name")
    return F.broadcast(nation), F.broadcast(region)


def raw_orders_batch(spark: SparkSession, data_dir: str, start=None, end=None, with_lines: bool = True,
                     dimensions: Sequence[str] = ("customer", "nation", "region"),
                     lines_join: str = "left") -> DataFrame:
    """Orders of the batch with customer, nation, region and (optionally) their lines.

    Orders without lines keep one row with NULL line columns. The customer
    side is joined at order level first, so the larger line-level result is
    shuffled once, on the order key. Loaders name only the ``dimensions``
    whose columns they use.
    """
    out = _orders(spark, data_dir, start, end)
    nation, region = _nation_region(spark, data_dir)
    if "customer" in dimensions:
        customer = read_table(spark, data_dir, "customer").select(
            "c_custkey", "c_name", "c_nationkey", F.col("c_acctbal").cast(MONEY).alias("c_acctbal"), "c_mktsegment")
        out = out.join(customer, F.col("o_custkey") == F.col("c_custkey"), "left")
    if "nation" in dimensions:
        out = out.join(nation, F.col("c_nationkey") == F.col("n_nationkey"), "left")
    if "region" in dimensions:
        out = out.join(region, F.col("n_regionkey") == F.col("r_regionkey"), "left")
    if with_lines:
        out = out.join(_lines(spark, data_dir), F.col("l_orderkey") == F.col("o_orderkey"), lines_join)
    return out


def _dated_lines(spark: SparkSession, data_dir: str, start, end) -> DataFrame:
    """Part, supplier, quantity and price of the batch's lines with the date of their order."""
    orders = _orders(spark, data_dir, start, end).select("o_orderkey", v.LOAD_DATE)
    lines = read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice")
    return lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "inner")


def _inventory_pairs(lines: DataFrame) -> DataFrame:
    """Distinct (part, supplier, order date): a popular pair is one row per day."""
    return (lines.groupBy("l_partkey", "l_suppkey", v.LOAD_DATE)
            .agg(F.sum("l_quantity").cast(MONEY).alias("availqty"),
                 F.min("l_extendedprice").cast(MONEY).alias("supplycost")))


def _with_part(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    part = read_table(spark, data_dir, "part").select(
        "p_partkey", "p_name", "p_brand", "p_type", "p_size", F.col("p_retailprice").cast(MONEY).alias("p_retailprice"))
    return rows.join(part, F.col("p_partkey") == F.col("l_partkey"), "left")


def _with_supplier(spark: SparkSession, data_dir: str, rows: DataFrame,
                   dimensions: Sequence[str] = ("nation", "region")) -> DataFrame:
    supplier = read_table(spark, data_dir, "supplier").select(
        "s_suppkey", "s_name", "s_nationkey", F.col("s_acctbal").cast(MONEY).alias("s_acctbal"))
    nation, region = _nation_region(spark, data_dir)
    out = rows.join(supplier, F.col("s_suppkey") == F.col("l_suppkey"), "left")
    if "nation" in dimensions:
        out = out.join(nation, F.col("s_nationkey") == F.col("n_nationkey"), "left")
    if "region" in dimensions:
        out = out.join(region, F.col("n_regionkey") == F.col("r_regionkey"), "left")
    return out


def raw_inventory_batch(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Distinct (part, supplier, order date) of the batch's lines with part, supplier, nation, region."""
    pairs = _inventory_pairs(_dated_lines(spark, data_dir, start, end))
    return _with_supplier(spark, data_dir, _with_part(spark, data_dir, pairs))


def raw_transactions_batch(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """One financial transaction per order, dated twenty days after it.

    The number is the order key, the customer key (skipped when NULL) and the
    order date as ``yyyyMMdd``, right-padded with zeros to 24 digits. The type
    follows the order key's parity, so reruns agree.
    """
    orders = _orders(spark, data_dir, start, end)
    number = F.rpad(F.concat_ws("", F.col("o_orderkey").cast("string"), F.col("o_custkey").cast("string"),
                                F.date_format("o_orderdate", "yyyyMMdd")),
                    TRANSACTION_NUMBER_DIGITS, "0")
    return orders.select(
        F.col("o_orderkey").alias("order_id"),
        F.col("o_custkey").alias("customer_id"),
        F.col("o_orderdate").alias("order_date"),
        F.date_add("o_orderdate", TRANSACTION_DELAY_DAYS).alias("transaction_date"),
        number.cast(f"decimal({TRANSACTION_NUMBER_DIGITS},0)").alias("transaction_number"),
        F.col("o_totalprice").alias("amount"),
        F.when(F.pmod(F.col("o_orderkey"), F.lit(2)) == 0, F.lit("DR")).otherwise(F.lit("CR")).alias("type"),
    )


# --- stages ------------------------------------------------------------------------------

ORDER_HASHDIFFS = {
    "customer_hashdiff": ["c_name", "c_acctbal", "c_mktsegment", "c_custkey"],
    "customer_nation_hashdiff": ["n_name", "c_nationkey"],
    "customer_region_hashdiff": ["r_name", "n_regionkey"],
    "order_hashdiff": ["o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority", "o_orderkey"],
}
LINE_HASHDIFFS = {
    "lineitem_hashdiff": ["l_shipdate", "l_discount", "l_extendedprice", "l_quantity", "l_tax",
                          "l_returnflag", "l_linestatus", "l_orderkey", "l_linenumber"],
}
INVENTORY_HASHDIFFS = {
    "part_hashdiff": ["p_name", "p_brand", "p_type", "p_size", "p_retailprice", "p_partkey"],
    "supplier_hashdiff": ["s_name", "s_acctbal", "s_suppkey"],
    "supplier_nation_hashdiff": ["n_name", "s_nationkey"],
    "supplier_region_hashdiff": ["r_name", "n_regionkey"],
    "inventory_hashdiff": ["availqty", "supplycost", "l_partkey", "l_suppkey"],
}


ORDER_KEYS = {
    "customer_pk": ["o_custkey"],
    "order_pk": ["o_orderkey"],
    "nation_pk": ["c_nationkey"],
    "region_pk": ["n_regionkey"],
    "link_customer_nation_pk": ["o_custkey", "c_nationkey"],
    "link_customer_order_pk": ["o_custkey", "o_orderkey"],
    "link_nation_region_pk": ["c_nationkey", "n_regionkey"],
    "lineitem_pk": ["l_orderkey", "l_linenumber"],
    "part_pk": ["l_partkey"],
    "supplier_pk": ["l_suppkey"],
    "link_order_lineitem_pk": ["o_orderkey", "l_orderkey", "l_linenumber"],
    "link_inventory_allocation_pk": ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey"],
    "customer_nation_pk": ["o_custkey", "c_nationkey"],
    "customer_region_pk": ["o_custkey", "n_regionkey"],
    "inventory_pk": ["l_partkey", "l_suppkey"],
}
INVENTORY_KEYS = {
    "part_pk": ["l_partkey"],
    "supplier_pk": ["l_suppkey"],
    "nation_pk": ["s_nationkey"],
    "region_pk": ["n_regionkey"],
    "link_inventory_pk": ["l_partkey", "l_suppkey"],
    "link_supplier_nation_pk": ["l_suppkey", "s_nationkey"],
    "link_nation_region_pk": ["s_nationkey", "n_regionkey"],
    "supplier_nation_pk": ["l_suppkey", "s_nationkey"],
    "supplier_region_pk": ["l_suppkey", "n_regionkey"],
}


def _hashes(raw: DataFrame, keys: dict, diffs: dict) -> dict:
    """Hash keys and hashdiffs whose source columns the raw batch has."""
    have = set(raw.columns)
    out = {name: hash_key(*cols) for name, cols in keys.items() if set(cols) <= have}
    out.update({name: hashdiff(*cols) for name, cols in diffs.items() if set(cols) <= have})
    return out


def stage_orders_batch(raw: DataFrame) -> DataFrame:
    """Hash keys and hashdiffs of the order stage (those its columns allow)."""
    derived = {v.RECORD_SOURCE: F.lit(ORDERS_SOURCE), v.SOURCE_RANK: F.lit(0),
               "effective_from": F.col("o_orderdate")}
    return v.stage(raw, derived, _hashes(raw, ORDER_KEYS, {**ORDER_HASHDIFFS, **LINE_HASHDIFFS}))


def stage_inventory_batch(raw: DataFrame) -> DataFrame:
    """Hash keys and hashdiffs of the inventory stage (those its columns allow)."""
    derived = {v.RECORD_SOURCE: F.lit(INVENTORY_SOURCE), v.SOURCE_RANK: F.lit(1),
               "effective_from": F.col(v.LOAD_DATE)}
    return v.stage(raw, derived, _hashes(raw, INVENTORY_KEYS, INVENTORY_HASHDIFFS))


def stage_transactions_batch(raw: DataFrame) -> DataFrame:
    derived = {"effective_from": F.col("transaction_date"),
               v.LOAD_DATE: F.date_add("transaction_date", 1),
               v.RECORD_SOURCE: F.lit(TRANSACTIONS_SOURCE), v.SOURCE_RANK: F.lit(0)}
    keys = {"transaction_pk": hash_key("customer_id", "transaction_number"),
            "customer_pk": hash_key("customer_id"),
            "order_pk": hash_key("order_id")}
    return v.stage(raw, derived, keys)


# --- entity declarations ---------------------------------------------------------------
# Stage kinds, so that a loader joins only what it stores:
#   O    orders; OC with their customer, OCN also its nation, OCNR also its region
#   L    order lines with their order
#   I    (part, supplier, order date) of the ordered lines
#   P    the parts of the ordered lines, each with its first order date
#   S    the suppliers likewise; SN also their nation, SNR also their region
#   T    transactions

#: Tables loaded together share the widest stage of a kind instead of one each.
SHARED_STAGE = {"O": "OCNR", "OC": "OCNR", "OCN": "OCNR", "S": "SNR", "SN": "SNR"}
DIMENSIONS = {"C": "customer", "N": "nation", "R": "region"}


@dataclass(frozen=True)
class HubSpec:
    pk: str
    keys: Sequence[tuple[str, str]]  # (output column, type)
    sources: Sequence[tuple[str, dict]]  # (stage kind, {output column: stage column})


@dataclass(frozen=True)
class LinkSpec:
    pk: str
    foreign_keys: Sequence[str]
    sources: Sequence[tuple[str, dict]]  # (stage kind, {output column: stage column})


@dataclass(frozen=True)
class SatSpec:
    kind: str
    pk: str  # stage column of the parent key
    hashdiff: str
    payload: Sequence[tuple[str, str]]  # (output column, type)


# The inventory holds the parts and suppliers of the same lines on the same dates as the
# orders, which come first, so hub_part and hub_supplier read the order lines alone.
HUBS = {
    "hub_customer": HubSpec("customer_pk", [("customerkey", "bigint")],
                            [("O", {"customer_pk": "customer_pk", "customerkey": "o_custkey"})]),
    "hub_order": HubSpec("order_pk", [("orderkey", "bigint")],
                         [("O", {"order_pk": "order_pk", "orderkey": "o_orderkey"})]),
    "hub_lineitem": HubSpec("lineitem_pk", [("orderkey", "bigint"), ("linenumber", "int")],
                            [("L", {"lineitem_pk": "lineitem_pk", "orderkey": "l_orderkey",
                                    "linenumber": "l_linenumber"})]),
    "hub_part": HubSpec("part_pk", [("partkey", "bigint")],
                        [("L", {"part_pk": "part_pk", "partkey": "l_partkey"})]),
    "hub_supplier": HubSpec("supplier_pk", [("supplierkey", "bigint")],
                            [("L", {"supplier_pk": "supplier_pk", "supplierkey": "l_suppkey"})]),
    "hub_nation": HubSpec("nation_pk", [("nation_key", "int")],
                          [("OC", {"nation_pk": "nation_pk", "nation_key": "c_nationkey"}),
                           ("S", {"nation_pk": "nation_pk", "nation_key": "s_nationkey"})]),
    "hub_region": HubSpec("region_pk", [("region_key", "int")],
                          [("OCN", {"region_pk": "region_pk", "region_key": "n_regionkey"}),
                           ("SN", {"region_pk": "region_pk", "region_key": "n_regionkey"})]),
}

LINKS = {
    "link_customer_nation": LinkSpec("link_customer_nation_pk", ["customer_pk", "nation_pk"], [
        ("OC", {"link_customer_nation_pk": "link_customer_nation_pk", "customer_pk": "customer_pk",
                "nation_pk": "nation_pk"})]),
    "link_customer_order": LinkSpec("link_customer_order_pk", ["customer_pk", "order_pk"], [
        ("O", {"link_customer_order_pk": "link_customer_order_pk", "customer_pk": "customer_pk",
               "order_pk": "order_pk"})]),
    "link_order_lineitem": LinkSpec("link_order_lineitem_pk", ["order_pk", "lineitem_pk"], [
        ("L", {"link_order_lineitem_pk": "link_order_lineitem_pk", "order_pk": "order_pk",
               "lineitem_pk": "lineitem_pk"})]),
    "link_inventory": LinkSpec("link_inventory_pk", ["part_pk", "supplier_pk"], [
        ("I", {"link_inventory_pk": "link_inventory_pk", "part_pk": "part_pk", "supplier_pk": "supplier_pk"})]),
    "link_inventory_allocation": LinkSpec(
        "link_inventory_allocation_pk", ["part_pk", "supplier_pk", "lineitem_pk"], [
            ("L", {"link_inventory_allocation_pk": "link_inventory_allocation_pk", "part_pk": "part_pk",
                   "supplier_pk": "supplier_pk", "lineitem_pk": "lineitem_pk"})]),
    "link_supplier_nation": LinkSpec("link_supplier_nation_pk", ["supplier_pk", "nation_pk"], [
        ("S", {"link_supplier_nation_pk": "link_supplier_nation_pk", "supplier_pk": "supplier_pk",
               "nation_pk": "nation_pk"})]),
    "link_nation_region": LinkSpec("link_nation_region_pk", ["nation_pk", "region_pk"], [
        ("OCN", {"link_nation_region_pk": "link_nation_region_pk", "nation_pk": "nation_pk",
                 "region_pk": "region_pk"}),
        ("SN", {"link_nation_region_pk": "link_nation_region_pk", "nation_pk": "nation_pk",
                "region_pk": "region_pk"})]),
}

SATELLITES = {
    "sat_customer": SatSpec("OC", "customer_pk", "customer_hashdiff",
                            [("c_name", "string"), ("c_acctbal", MONEY), ("c_mktsegment", "string")]),
    "sat_customer_nation": SatSpec("OCN", "customer_pk", "customer_nation_hashdiff", [("n_name", "string")]),
    "sat_customer_region": SatSpec("OCNR", "customer_pk", "customer_region_hashdiff", [("r_name", "string")]),
    "sat_order": SatSpec("O", "order_pk", "order_hashdiff",
                         [("o_orderstatus", "string"), ("o_totalprice", MONEY), ("o_orderdate", "date"),
                          ("o_orderpriority", "string")]),
    "sat_lineitem": SatSpec("L", "lineitem_pk", "lineitem_hashdiff",
                            [("l_shipdate", "date"), ("l_discount", MONEY), ("l_extendedprice", MONEY),
                             ("l_quantity", MONEY), ("l_tax", MONEY), ("l_returnflag", "string"),
                             ("l_linestatus", "string")]),
    "sat_inventory": SatSpec("I", "link_inventory_pk", "inventory_hashdiff",
                             [("availqty", MONEY), ("supplycost", MONEY)]),
    "sat_part": SatSpec("P", "part_pk", "part_hashdiff",
                        [("p_name", "string"), ("p_brand", "string"), ("p_type", "string"), ("p_size", "int"),
                         ("p_retailprice", MONEY)]),
    "sat_supplier": SatSpec("S", "supplier_pk", "supplier_hashdiff", [("s_name", "string"), ("s_acctbal", MONEY)]),
    "sat_supplier_nation": SatSpec("SN", "supplier_pk", "supplier_nation_hashdiff", [("n_name", "string")]),
    "sat_supplier_region": SatSpec("SNR", "supplier_pk", "supplier_region_hashdiff", [("r_name", "string")]),
}

T_LINKS = {"t_link_transactions": None}

ENTITIES = [*HUBS, *LINKS, *SATELLITES, *T_LINKS]


def _kinds(name: str) -> set[str]:
    if name in HUBS:
        return {k for k, _ in HUBS[name].sources}
    if name in LINKS:
        return {k for k, _ in LINKS[name].sources}
    if name in SATELLITES:
        return {SATELLITES[name].kind}
    return {"T"}


class Stages:
    """Lazily built stages of one batch; optionally written once and read back.

    When many loaders share a batch, each stage is written to the work folder
    the first time it is needed and read back from there, which cuts the
    lineage (a lost executor recomputes from the written stage, not from the
    raw joins) and avoids recomputing the joins for every loader.
    """

    def __init__(self, spark: SparkSession, data_dir: str, start=None, end=None, persist_to: str | None = None):
        self.spark, self.data_dir, self.start, self.end = spark, data_dir, start, end
        self.persist_to = persist_to
        self._cache: dict[str, DataFrame] = {}

    def described(self, kind: str, existing: DataFrame | None = None) -> DataFrame:
        """Parts (``P``) or suppliers (``S``, ``SN``, ``SNR``) of the ordered lines, each on its first order date.

        The description of a part or supplier is the same on every date of a
        batch, so only the first date can bring something new. With the
        ``existing`` rows of a satellite, that is the first one after the
        key's latest stored date.
        """
        key = "l_partkey" if kind == "P" else "l_suppkey"
        rows = self.get("I") if self.persist_to else _dated_lines(self.spark, self.data_dir, self.start, self.end)
        days = rows.select(key, v.LOAD_DATE)
        if existing is not None:
            latest = existing.groupBy("pk").agg(F.max(v.LOAD_DATE).alias("stored"))
            days = (days.distinct().withColumn("pk", hash_key(key)).join(latest, "pk", "left")
                    .where(F.col("stored").isNull() | (F.col(v.LOAD_DATE) > F.col("stored"))))
        first = days.groupBy(key).agg(F.min(v.LOAD_DATE).alias(v.LOAD_DATE))
        if kind == "P":
            return stage_inventory_batch(_with_part(self.spark, self.data_dir, first))
        return stage_inventory_batch(_with_supplier(self.spark, self.data_dir, first, [DIMENSIONS[letter] for letter in kind[1:]]))

    def _build(self, kind: str) -> DataFrame:
        s, d, a, b = self.spark, self.data_dir, self.start, self.end
        dimensions = [DIMENSIONS[letter] for letter in kind[1:]]
        if kind[0] == "O":
            return stage_orders_batch(raw_orders_batch(s, d, a, b, with_lines=False, dimensions=dimensions))
        if kind == "L":
            return stage_orders_batch(raw_orders_batch(s, d, a, b, dimensions=(), lines_join="inner"))
        if kind == "I":
            return stage_inventory_batch(_inventory_pairs(_dated_lines(s, d, a, b)))
        if kind[0] in "PS":
            return self.described(kind)
        return stage_transactions_batch(raw_transactions_batch(s, d, a, b))

    def get(self, kind: str) -> DataFrame:
        if self.persist_to:
            kind = SHARED_STAGE.get(kind, kind)
        if kind not in self._cache:
            df = self._build(kind)
            if self.persist_to:
                path = f"{self.persist_to}/stage_{kind}"
                df.write.option("compression", "zstd").parquet(path)  # hexadecimal hash keys take far less room
                df = self.spark.read.parquet(path)
            self._cache[kind] = df
        return self._cache[kind]


def _of_orders(kind: str) -> bool:
    return kind[0] in "OL"


def _keys_of(kind: str) -> dict:
    return ORDER_KEYS if _of_orders(kind) else INVENTORY_KEYS


def _part_sources(stages: Stages, pk: str, sources) -> tuple[list, list[str]]:
    """Per source, the raw parts of the hash key ``pk`` (as ``__p0``, ``__p1``, ...) and the load date."""
    out, raw = [], None
    for kind, mapping in sources:
        raw = _keys_of(kind)[mapping[pk]]
        df = stages.get(kind).select(*[F.col(c).alias(f"__p{j}") for j, c in enumerate(raw)], v.LOAD_DATE)
        out.append((ORDERS_SOURCE if _of_orders(kind) else INVENTORY_SOURCE, df))
    return out, [f"__p{j}" for j in range(len(raw))]


def _parts_of(kind: str, mapping: dict, pk: str, stage_col: str) -> list[str]:
    """Positions (as ``__p<j>`` names) of a stage column's raw parts inside the hash key's parts."""
    keys = _keys_of(kind)
    pk_raw = keys[mapping[pk]]
    raw = keys[stage_col] if stage_col in keys else [stage_col]
    return [f"__p{pk_raw.index(c)}" for c in raw]


def new_rows(name: str, stages: Stages, existing: DataFrame | None) -> DataFrame:
    """Rows the batch adds to vault table ``name``."""
    if name in HUBS:
        spec = HUBS[name]
        sources, parts = _part_sources(stages, spec.pk, spec.sources)
        kind, mapping = spec.sources[0]
        outputs = {spec.pk: hash_key(*parts)}
        for out, dtype in spec.keys:
            (pos,) = _parts_of(kind, mapping, spec.pk, mapping[out])
            outputs[out] = F.col(pos).cast(dtype)
        return v.load_keyed(sources, parts, spec.pk, outputs, [spec.pk], existing)
    if name in LINKS:
        spec = LINKS[name]
        sources, parts = _part_sources(stages, spec.pk, spec.sources)
        kind, mapping = spec.sources[0]
        outputs = {spec.pk: hash_key(*parts)}
        for fk in spec.foreign_keys:
            outputs[fk] = hash_key(*_parts_of(kind, mapping, spec.pk, mapping[fk]))
        return v.load_keyed(sources, parts, spec.pk, outputs, [spec.pk, *spec.foreign_keys], existing)
    if name in SATELLITES:
        spec = SATELLITES[name]
        parts = {f"__p{j}": F.col(c) for j, c in enumerate(_keys_of(spec.kind)[spec.pk])}
        again = spec.kind[0] in "PS" and existing is not None
        batch = (stages.described(spec.kind, existing) if again else stages.get(spec.kind)).select(
            *[c.alias(name) for name, c in parts.items()], F.col(spec.hashdiff).alias("hashdiff"),
            *[F.col(c).cast(t).alias(c) for c, t in spec.payload],
            "effective_from", v.LOAD_DATE, v.RECORD_SOURCE)
        return v.load_satellite(batch, "pk", "hashdiff", [c for c, _ in spec.payload], existing=existing,
                                parts=list(parts))
    batch = stages.get("T")
    columns = ["transaction_pk", "customer_pk", "order_pk", "transaction_number", "transaction_date",
               "type", "amount", "effective_from"]
    return v.load_t_link(batch, "transaction_pk", columns, tie_breakers=["order_id"], existing=existing)


def load_batch(spark: SparkSession, data_dir: str, root: str, names: Sequence[str],
               start=None, end=None, persist_stages: bool = False, batch_id: str = "all",
               parallel_tables: int = 4) -> None:
    """Load one batch of order dates ``[start, end)`` into the vault tables under ``root``.

    The tables of one batch do not depend on each other, so up to
    ``parallel_tables`` of them are loaded at the same time as concurrent
    Spark jobs; the stages they share are written once beforehand.
    """
    stage_dir = f"{root}/_stages/batch={batch_id}-{uuid.uuid4().hex[:12]}" if persist_stages else None
    stages = Stages(spark, data_dir, start, end, stage_dir)
    if persist_stages:
        for kind in sorted(set().union(*[_kinds(n) for n in names])):
            stages.get(kind)

    def load(name: str) -> None:
        path = f"{root}/{name}"
        existing = read_if_exists(spark, path)
        append_rows(new_rows(name, stages, existing), path)

    if parallel_tables <= 1 or len(names) == 1:
        for name in names:
            load(name)
        return
    with ThreadPoolExecutor(max_workers=parallel_tables) as pool:
        for future in [pool.submit(load, n) for n in names]:
            future.result()


def date_batches(spark: SparkSession, data_dir: str, n_batches: int = 2) -> list[tuple[datetime.date, datetime.date]]:
    """Half-open ranges of whole years covering every order date, in ``n_batches`` steps.

    Only the smallest and largest order date reach the driver.
    """
    lo, hi = read_table(spark, data_dir, "orders").agg(
        F.min("o_orderdate"), F.max("o_orderdate")).first()
    if lo is None:
        return []
    years = list(range(lo.year, hi.year + 2))
    step = max(1, -(-(len(years) - 1) // n_batches))
    bounds = years[::step] + ([years[-1]] if (len(years) - 1) % step else [])
    return [(datetime.date(a, 1, 1), datetime.date(b, 1, 1)) for a, b in zip(bounds, bounds[1:])]


def load_vault_table(spark: SparkSession, data_dir: str, name: str, root: str | None = None,
                     batches: Sequence[tuple] | None = None) -> DataFrame:
    """Load vault table ``name`` from all orders and return the stored table."""
    root = root or work_dir(spark, "vault")
    for i, (start, end) in enumerate(batches or [(None, None)]):
        load_batch(spark, data_dir, root, [name], start, end, batch_id=str(i))
    return spark.read.parquet(f"{root}/{name}")


def vault_load_batches(spark: SparkSession, data_dir: str, root: str | None = None,
                       n_batches: int = 2) -> DataFrame:
    """Load the whole vault in consecutive date batches and report the rows stored per table.

    The orders without a date follow as the last batch, into the transaction
    link only: every other table needs a load date. Each batch writes its stages once and every hub, link, satellite and the
    transaction link reads them back from there; later batches append only
    what the stored tables do not hold yet.
    """
    root = root or work_dir(spark, "vault")
    for i, (start, end) in enumerate(date_batches(spark, data_dir, n_batches)):
        load_batch(spark, data_dir, root, ENTITIES, start, end, persist_stages=True, batch_id=str(i))
    load_batch(spark, data_dir, root, list(T_LINKS), UNDATED, persist_stages=True, batch_id=UNDATED)
    counts = [spark.read.parquet(f"{root}/{n}").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
              .select(F.lit(n).alias("table_name"), "n_rows") for n in ENTITIES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# --- named jobs -----------------------------------------------------------------------------

def vault_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order batch over all order dates: orders with lines, customer, nation and region."""
    return raw_orders_batch(spark, data_dir)


def vault_raw_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw inventory batch over all order dates."""
    return raw_inventory_batch(spark, data_dir)


def vault_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One derived transaction per order."""
    return raw_transactions_batch(spark, data_dir)


def vault_stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order stage: hash keys, hashdiffs, record source and effective date."""
    return stage_orders_batch(raw_orders_batch(spark, data_dir)).drop(v.SOURCE_RANK)


def vault_stage_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inventory stage: hash keys, hashdiffs, record source and effective date."""
    return stage_inventory_batch(raw_inventory_batch(spark, data_dir)).drop(v.SOURCE_RANK)


def _entity_job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return load_vault_table(spark, data_dir, name)
    job.__name__ = name
    job.__doc__ = f"Load ``{name}`` from every order date into a new vault and return the stored rows."
    return job


hub_customer = _entity_job("hub_customer")
hub_order = _entity_job("hub_order")
hub_lineitem = _entity_job("hub_lineitem")
hub_part = _entity_job("hub_part")
hub_supplier = _entity_job("hub_supplier")
hub_nation = _entity_job("hub_nation")
hub_region = _entity_job("hub_region")
link_customer_nation = _entity_job("link_customer_nation")
link_customer_order = _entity_job("link_customer_order")
link_order_lineitem = _entity_job("link_order_lineitem")
link_inventory = _entity_job("link_inventory")
link_inventory_allocation = _entity_job("link_inventory_allocation")
link_supplier_nation = _entity_job("link_supplier_nation")
link_nation_region = _entity_job("link_nation_region")
sat_customer = _entity_job("sat_customer")
sat_customer_nation = _entity_job("sat_customer_nation")
sat_customer_region = _entity_job("sat_customer_region")
sat_order = _entity_job("sat_order")
sat_lineitem = _entity_job("sat_lineitem")
sat_inventory = _entity_job("sat_inventory")
sat_part = _entity_job("sat_part")
sat_supplier = _entity_job("sat_supplier")
sat_supplier_nation = _entity_job("sat_supplier_nation")
sat_supplier_region = _entity_job("sat_supplier_region")
t_link_transactions = _entity_job("t_link_transactions")
