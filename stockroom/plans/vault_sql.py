"""Expected-result SQL (DuckDB) for the Data Vault tables.

Each statement recomputes one vault table from the landed order tables in a
single pass with plain window functions, independently of the incremental
loaders and their declarations, and states what a full load must hold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence


def _part(expr: str, upper: bool = True) -> str:
    text = f"TRIM(CAST({expr} AS VARCHAR))"
    return f"NULLIF({'UPPER(' + text + ')' if upper else text}, '')"


def hash_key_sql(*exprs: str) -> str:
    parts = [_part(e) for e in exprs]
    all_null = " AND ".join(f"{p} IS NULL" for p in parts)
    joined = " || '||' || ".join(f"COALESCE({p}, '^^')" for p in parts)
    return f"(CASE WHEN {all_null} THEN NULL ELSE UPPER(MD5({joined})) END)"


def hashdiff_sql(*cols: str) -> str:
    joined = " || '||' || ".join(f"COALESCE({_part(c, upper=False)}, '^^')" for c in sorted(cols))
    return f"UPPER(MD5({joined}))"


_MONEY = "DECIMAL(15,2)"

STAGE_CTES = f"""
WITH o AS (
  SELECT o.o_orderkey, o.o_custkey, o.o_orderstatus, CAST(o.o_totalprice AS {_MONEY}) AS o_totalprice,
         CAST(o.o_orderdate AS DATE) AS o_orderdate, o.o_orderpriority, CAST(o.o_orderdate AS DATE) AS load_date,
         c.c_custkey, c.c_name, c.c_nationkey, CAST(c.c_acctbal AS {_MONEY}) AS c_acctbal, c.c_mktsegment,
         n.n_name, n.n_regionkey, r.r_name, 'TPCH-ORDERS' AS record_source, 0 AS rnk,
         CAST(o.o_orderdate AS DATE) AS effective_from
  FROM orders o
  LEFT JOIN customer c ON o.o_custkey = c.c_custkey
  LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
  LEFT JOIN region r ON n.n_regionkey = r.r_regionkey
  WHERE o.o_orderdate IS NOT NULL),
l AS (
  SELECT o.*, li.l_orderkey, li.l_partkey, li.l_suppkey, li.l_linenumber,
         CAST(li.l_quantity AS {_MONEY}) AS l_quantity, CAST(li.l_extendedprice AS {_MONEY}) AS l_extendedprice,
         CAST(li.l_discount AS {_MONEY}) AS l_discount, CAST(li.l_tax AS {_MONEY}) AS l_tax,
         li.l_returnflag, li.l_linestatus, CAST(li.l_shipdate AS DATE) AS l_shipdate
  FROM o JOIN lineitem li ON li.l_orderkey = o.o_orderkey),
i AS (
  SELECT g.*, p.p_partkey, p.p_name, p.p_brand, p.p_type, p.p_size, CAST(p.p_retailprice AS {_MONEY}) AS p_retailprice,
         s.s_suppkey, s.s_name, s.s_nationkey, CAST(s.s_acctbal AS {_MONEY}) AS s_acctbal,
         n.n_name, n.n_regionkey, r.r_name, 'TPCH-INVENTORY' AS record_source, 1 AS rnk,
         g.load_date AS effective_from
  FROM (SELECT li.l_partkey, li.l_suppkey, CAST(o.o_orderdate AS DATE) AS load_date,
               CAST(SUM(li.l_quantity) AS {_MONEY}) AS availqty,
               CAST(MIN(li.l_extendedprice) AS {_MONEY}) AS supplycost
        FROM lineitem li JOIN orders o ON li.l_orderkey = o.o_orderkey
        WHERE o.o_orderdate IS NOT NULL GROUP BY 1, 2, 3) g
  LEFT JOIN part p ON p.p_partkey = g.l_partkey
  LEFT JOIN supplier s ON s.s_suppkey = g.l_suppkey
  LEFT JOIN nation n ON s.s_nationkey = n.n_nationkey
  LEFT JOIN region r ON n.n_regionkey = r.r_regionkey)
"""

# In what follows, ``o`` are the orders, ``l`` their lines and ``i`` the inventory.

def _first_per_pk(pk: str, columns: Sequence[str], sources: Sequence[str]) -> str:
    union = "\nUNION ALL\n".join(sources)
    return (f"{STAGE_CTES}, src AS ({union})\n"
            f"SELECT {', '.join(columns)}, load_date, record_source FROM (\n"
            f"  SELECT *, ROW_NUMBER() OVER (PARTITION BY {pk} ORDER BY load_date, rnk, {', '.join(columns)}) AS rn\n"
            f"  FROM src WHERE {' AND '.join(f'{c} IS NOT NULL' for c in columns if c.endswith('_pk'))}) WHERE rn = 1")


def _hub(pk: str, columns: Mapping[str, str], sources: Mapping[str, Sequence[str]]) -> str:
    """Hub with the typed business keys ``columns``; ``sources`` names each table's columns for them."""
    selects = [f"SELECT {hash_key_sql(*keys)} AS {pk}, "
               + ", ".join(f"CAST({key} AS {kind}) AS {name}" for key, (name, kind) in zip(keys, columns.items()))
               + f", load_date, record_source, rnk FROM {table}" for table, keys in sources.items()]
    return _first_per_pk(pk, [pk, *columns], selects)


def _link(pk: str, sources: Mapping[str, Mapping[str, Sequence[str]]]) -> str:
    """Link whose ``sources`` name, per table, the columns behind each hash key, ``pk`` first."""
    selects = [f"SELECT {', '.join(f'{hash_key_sql(*cols)} AS {name}' for name, cols in keys.items())}, "
               f"load_date, record_source, rnk FROM {table}" for table, keys in sources.items()]
    return _first_per_pk(pk, list(next(iter(sources.values()))), selects)


def _satellite(table: str, key: Sequence[str], described: Sequence[str], payload: Mapping[str, str]) -> str:
    """Versions of ``payload`` per parent ``key``; the hashdiff covers ``described``."""
    names = ", ".join(payload)
    return (f"{STAGE_CTES}, rows AS (\n"
            f"  SELECT {hash_key_sql(*key)} AS pk, {hashdiff_sql(*described)} AS hashdiff,\n"
            f"         {', '.join(f'CAST({c} AS {kind}) AS {c}' for c, kind in payload.items())},\n"
            f"         effective_from, load_date, record_source FROM {table}),\n"
            f"d AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY pk, load_date\n"
            f"        ORDER BY hashdiff, {names}, effective_from) AS rn\n"
            f"      FROM rows WHERE pk IS NOT NULL) WHERE rn = 1)\n"
            f"SELECT pk, hashdiff, {names}, effective_from, load_date, record_source FROM (\n"
            f"  SELECT *, LAG(hashdiff) OVER (PARTITION BY pk ORDER BY load_date) AS prev FROM d)\n"
            f"WHERE prev IS NULL OR prev <> hashdiff")


HUB_CUSTOMER_SQL = _hub("customer_pk", {"customerkey": "BIGINT"}, {"o": ["o_custkey"]})
HUB_ORDER_SQL = _hub("order_pk", {"orderkey": "BIGINT"}, {"o": ["o_orderkey"]})
HUB_LINEITEM_SQL = _hub("lineitem_pk", {"orderkey": "BIGINT", "linenumber": "INTEGER"},
                        {"l": ["l_orderkey", "l_linenumber"]})
HUB_PART_SQL = _hub("part_pk", {"partkey": "BIGINT"}, {"l": ["l_partkey"], "i": ["l_partkey"]})
HUB_SUPPLIER_SQL = _hub("supplier_pk", {"supplierkey": "BIGINT"}, {"l": ["l_suppkey"], "i": ["l_suppkey"]})
HUB_NATION_SQL = _hub("nation_pk", {"nation_key": "INTEGER"}, {"o": ["c_nationkey"], "i": ["s_nationkey"]})
HUB_REGION_SQL = _hub("region_pk", {"region_key": "INTEGER"}, {"o": ["n_regionkey"], "i": ["n_regionkey"]})

LINK_CUSTOMER_NATION_SQL = _link("link_customer_nation_pk", {"o": {
    "link_customer_nation_pk": ["o_custkey", "c_nationkey"], "customer_pk": ["o_custkey"],
    "nation_pk": ["c_nationkey"]}})
LINK_CUSTOMER_ORDER_SQL = _link("link_customer_order_pk", {"o": {
    "link_customer_order_pk": ["o_custkey", "o_orderkey"], "customer_pk": ["o_custkey"], "order_pk": ["o_orderkey"]}})
LINK_ORDER_LINEITEM_SQL = _link("link_order_lineitem_pk", {"l": {
    "link_order_lineitem_pk": ["o_orderkey", "l_orderkey", "l_linenumber"], "order_pk": ["o_orderkey"],
    "lineitem_pk": ["l_orderkey", "l_linenumber"]}})
LINK_INVENTORY_SQL = _link("link_inventory_pk", {"i": {
    "link_inventory_pk": ["l_partkey", "l_suppkey"], "part_pk": ["l_partkey"], "supplier_pk": ["l_suppkey"]}})
LINK_INVENTORY_ALLOCATION_SQL = _link("link_inventory_allocation_pk", {"l": {
    "link_inventory_allocation_pk": ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey"],
    "part_pk": ["l_partkey"], "supplier_pk": ["l_suppkey"], "lineitem_pk": ["l_orderkey", "l_linenumber"]}})
LINK_SUPPLIER_NATION_SQL = _link("link_supplier_nation_pk", {"i": {
    "link_supplier_nation_pk": ["l_suppkey", "s_nationkey"], "supplier_pk": ["l_suppkey"],
    "nation_pk": ["s_nationkey"]}})
LINK_NATION_REGION_SQL = _link("link_nation_region_pk", {
    "o": {"link_nation_region_pk": ["c_nationkey", "n_regionkey"], "nation_pk": ["c_nationkey"],
          "region_pk": ["n_regionkey"]},
    "i": {"link_nation_region_pk": ["s_nationkey", "n_regionkey"], "nation_pk": ["s_nationkey"],
          "region_pk": ["n_regionkey"]}})

SAT_CUSTOMER_SQL = _satellite("o", ["o_custkey"], ["c_name", "c_acctbal", "c_mktsegment", "c_custkey"],
                              {"c_name": "VARCHAR", "c_acctbal": _MONEY, "c_mktsegment": "VARCHAR"})
SAT_CUSTOMER_NATION_SQL = _satellite("o", ["o_custkey"], ["n_name", "c_nationkey"], {"n_name": "VARCHAR"})
SAT_CUSTOMER_REGION_SQL = _satellite("o", ["o_custkey"], ["r_name", "n_regionkey"], {"r_name": "VARCHAR"})
SAT_ORDER_SQL = _satellite(
    "o", ["o_orderkey"], ["o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority", "o_orderkey"],
    {"o_orderstatus": "VARCHAR", "o_totalprice": _MONEY, "o_orderdate": "DATE", "o_orderpriority": "VARCHAR"})
SAT_LINEITEM_SQL = _satellite(
    "l", ["l_orderkey", "l_linenumber"],
    ["l_shipdate", "l_discount", "l_extendedprice", "l_quantity", "l_tax", "l_returnflag", "l_linestatus",
     "l_orderkey", "l_linenumber"],
    {"l_shipdate": "DATE", "l_discount": _MONEY, "l_extendedprice": _MONEY, "l_quantity": _MONEY, "l_tax": _MONEY,
     "l_returnflag": "VARCHAR", "l_linestatus": "VARCHAR"})
SAT_PART_SQL = _satellite(
    "i", ["l_partkey"], ["p_name", "p_brand", "p_type", "p_size", "p_retailprice", "p_partkey"],
    {"p_name": "VARCHAR", "p_brand": "VARCHAR", "p_type": "VARCHAR", "p_size": "INTEGER", "p_retailprice": _MONEY})
SAT_SUPPLIER_SQL = _satellite("i", ["l_suppkey"], ["s_name", "s_acctbal", "s_suppkey"],
                              {"s_name": "VARCHAR", "s_acctbal": _MONEY})
SAT_SUPPLIER_NATION_SQL = _satellite("i", ["l_suppkey"], ["n_name", "s_nationkey"], {"n_name": "VARCHAR"})
SAT_SUPPLIER_REGION_SQL = _satellite("i", ["l_suppkey"], ["r_name", "n_regionkey"], {"r_name": "VARCHAR"})
SAT_INVENTORY_SQL = _satellite("i", ["l_partkey", "l_suppkey"], ["availqty", "supplycost", "l_partkey", "l_suppkey"],
                               {"availqty": _MONEY, "supplycost": _MONEY})


RAW_TRANSACTIONS_SQL = """
SELECT o_orderkey AS order_id, o_custkey AS customer_id, CAST(o_orderdate AS DATE) AS order_date,
       CAST(o_orderdate AS DATE) + INTERVAL 20 DAY AS transaction_date,
       CAST(RPAD(CONCAT_WS('', CAST(o_orderkey AS VARCHAR), CAST(o_custkey AS VARCHAR),
                           STRFTIME(CAST(o_orderdate AS DATE), '%Y%m%d')), 24, '0') AS DECIMAL(24,0))
         AS transaction_number,
       CAST(o_totalprice AS DECIMAL(15,2)) AS amount,
       CASE WHEN ((o_orderkey % 2) + 2) % 2 = 0 THEN 'DR' ELSE 'CR' END AS type
FROM orders
"""

VAULT_RAW_TRANSACTIONS_SQL = f"""
SELECT order_id, customer_id, order_date, CAST(transaction_date AS DATE) AS transaction_date,
       transaction_number, amount, type
FROM ({RAW_TRANSACTIONS_SQL})
"""

T_LINK_TRANSACTIONS_SQL = f"""
WITH t AS (
  SELECT {hash_key_sql('customer_id', 'transaction_number')} AS transaction_pk,
         {hash_key_sql('customer_id')} AS customer_pk, {hash_key_sql('order_id')} AS order_pk,
         transaction_number, CAST(transaction_date AS DATE) AS transaction_date, type, amount,
         CAST(transaction_date AS DATE) AS effective_from,
         CAST(transaction_date + INTERVAL 1 DAY AS DATE) AS load_date, 'RAW_TRANSACTIONS' AS record_source,
         order_id
  FROM ({RAW_TRANSACTIONS_SQL}))
SELECT transaction_pk, customer_pk, order_pk, transaction_number, transaction_date, type, amount,
       effective_from, load_date, record_source
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_pk ORDER BY load_date NULLS LAST, order_id) AS rn
      FROM t WHERE transaction_pk IS NOT NULL) WHERE rn = 1
"""
