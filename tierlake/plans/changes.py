"""Jobs over the order change feed: current orders, history, late arrivals.

The starting state is the trusted orders: raw orders with exact repeats
collapsed, keys whose copies disagree and NULL keys set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.timing import whole_seconds
from tierlake.operators.changes import (
    CHANGE_VALUES, apply_changes, classify_changes, latest_changes, version_history)
from tierlake.operators.ranking import ordered_next
from tierlake.plans import q3
from tierlake.plans.medallion import NAMESPACE, open_lake
from tierlake.plans.quality import trusted_orders
from tierlake.sources.lake import Lake
from tierlake.sources.raw import read_table

LATE_AFTER = "INTERVAL 24 HOURS"


def current_orders_of(orders: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current orders, ignored changes with reason) from raw orders and the change feed."""
    start, _ = trusted_orders(orders)
    classified = classify_changes(changes)
    valid = classified.where(F.col("reason") == "ok").drop("reason")
    ignored = classified.where(F.col("reason") != "ok")
    return apply_changes(start, latest_changes(valid)), ignored


def upsert_current_orders(lake: Lake, orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Write the current orders as a new version of silver ``orders_current``."""
    current, ignored = current_orders_of(orders, changes)
    lake.table("silver", NAMESPACE, "order_changes_quarantine").replace(ignored)
    table = lake.table("silver", NAMESPACE, "orders_current")
    if table.exists():
        table.commit(current, event="overwrite")
    else:
        table.replace(current)
    return table.read()


def orders_cdc_upsert(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    lake = open_lake(spark, lake_root, "cdc")
    return upsert_current_orders(lake, read_table(spark, data_dir, "raw_orders"),
                                 read_table(spark, data_dir, "order_changes"))


def order_change_history_of(changes: DataFrame) -> DataFrame:
    """Every change of every order with the period it was in force.

    ``valid_to`` is the next change's time for the same order; the next-row
    lookup is range-partitioned so that an order with a huge number of
    changes spreads over many tasks.
    """
    classified = classify_changes(changes)
    valid = classified.where(F.col("reason") == "ok").drop("reason")
    versions = version_history(valid)
    nxt = ordered_next(versions, "orderkey", ["changed_at", "received_at", "change_id"],
                       "changed_at", "valid_to")
    return nxt.select(
        "orderkey", "op", *CHANGE_VALUES, F.col("changed_at").alias("valid_from"), "valid_to",
        (F.col("valid_to").isNull() & (F.col("op") != "delete")).alias("is_current"))


def order_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_change_history_of(read_table(spark, data_dir, "order_changes"))


def late_changes_of(changes: DataFrame) -> DataFrame:
    late = F.col("received_at") > F.col("changed_at") + F.expr(LATE_AFTER)
    return changes.where(late).select(
        "change_id", "orderkey", "changed_at", "received_at",
        whole_seconds("changed_at", "received_at").alias("late_sec")).orderBy(
        F.col("late_sec").desc(), "change_id")


def late_changes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_changes_of(read_table(spark, data_dir, "order_changes"))


def q3_current_orders(spark: SparkSession, data_dir: str, segment: str = q3.SEGMENT,
                      cutoff: str = q3.CUTOFF, k: int = q3.K) -> DataFrame:
    """Q3 on the current orders (change feed applied), raw customers and lines."""
    current, _ = current_orders_of(read_table(spark, data_dir, "raw_orders"),
                                   read_table(spark, data_dir, "order_changes"))
    return q3.shipping_priority(read_table(spark, data_dir, "raw_customer"), current,
                                read_table(spark, data_dir, "raw_lineitem"), segment, cutoff, k)


def order_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders and their exact total price per (orderstatus, orderpriority).

    The change feed is applied first, so the rollup reflects deletes and late
    corrections; totals are summed as decimals and given as double.
    """
    from tierlake.functions.money import exact_sum, to_double
    current, _ = current_orders_of(read_table(spark, data_dir, "raw_orders"),
                                   read_table(spark, data_dir, "order_changes"))
    return current.groupBy("orderstatus", "orderpriority").agg(
        F.count(F.lit(1)).alias("orders"),
        to_double(exact_sum("totalprice")).alias("totalprice"))


# Expected answers stated as SQL for DuckDB, used by the tests.
LATE_CHANGES_SQL = """
SELECT change_id, orderkey, changed_at, received_at,
       CAST(trunc((epoch_us(received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS late_sec
FROM order_changes WHERE received_at > changed_at + INTERVAL 24 HOURS
ORDER BY late_sec DESC, change_id
"""

CURRENT_ORDERS_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM raw_orders WHERE orderkey IS NOT NULL),
start AS (SELECT * FROM d WHERE orderkey IN
          (SELECT orderkey FROM d GROUP BY orderkey HAVING count(*) = 1)),
c AS (SELECT *, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS nop FROM order_changes
      WHERE orderkey IS NOT NULL),
v AS (SELECT * FROM c WHERE nop IN ('insert', 'update', 'delete')),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY orderkey
        ORDER BY changed_at DESC, received_at DESC, change_id DESC) AS rn FROM v) WHERE rn = 1)
SELECT coalesce(s.orderkey, w.orderkey) AS orderkey, s.custkey,
       CASE WHEN w.orderkey IS NULL THEN s.orderstatus ELSE w.orderstatus END AS orderstatus,
       CASE WHEN w.orderkey IS NULL THEN s.totalprice ELSE w.totalprice END AS totalprice,
       s.orderdate,
       CASE WHEN w.orderkey IS NULL THEN s.orderpriority ELSE w.orderpriority END AS orderpriority,
       s.clerk,
       CASE WHEN w.orderkey IS NULL THEN s.shippriority ELSE w.shippriority END AS shippriority,
       s.comment
FROM start s FULL OUTER JOIN w ON s.orderkey = w.orderkey
WHERE coalesce(w.nop, '') <> 'delete'
"""

ORDER_CHANGE_HISTORY_SQL = r"""
WITH c AS (SELECT *, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS nop FROM order_changes
           WHERE orderkey IS NOT NULL),
v AS (SELECT orderkey, nop AS op, orderstatus, orderpriority, totalprice, shippriority,
             changed_at, min(received_at) AS received_at, min(change_id) AS change_id
      FROM c WHERE nop IN ('insert', 'update', 'delete')
      GROUP BY orderkey, nop, orderstatus, orderpriority, totalprice, shippriority, changed_at)
SELECT orderkey, op, orderstatus, orderpriority, totalprice, shippriority,
       changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY orderkey ORDER BY changed_at, received_at, change_id)
         AS valid_to,
       lead(changed_at) OVER (PARTITION BY orderkey ORDER BY changed_at, received_at, change_id)
         IS NULL AND op <> 'delete' AS is_current
FROM v
"""

Q3_CURRENT_ORDERS_SQL = """
WITH cur AS (""" + CURRENT_ORDERS_SQL + """)
SELECT l.orderkey,
       CAST(sum(CAST(l.extendedprice AS DECIMAL(18,2)) * (1 - CAST(l.discount AS DECIMAL(10,4))))
            AS DOUBLE) AS revenue, o.orderdate, o.shippriority
FROM raw_customer c JOIN cur o ON c.custkey = o.custkey
JOIN raw_lineitem l ON l.orderkey = o.orderkey
WHERE c.mktsegment = 'BUILDING' AND o.orderdate < DATE '1995-03-15'
  AND l.shipdate > DATE '1995-03-15'
GROUP BY l.orderkey, o.orderdate, o.shippriority
ORDER BY sum(CAST(l.extendedprice AS DECIMAL(18,2)) * (1 - CAST(l.discount AS DECIMAL(10,4))))
         DESC NULLS LAST, o.orderdate, l.orderkey, o.shippriority
LIMIT 10
"""

ORDER_STATUS_ROLLUP_SQL = """
WITH cur AS (""" + CURRENT_ORDERS_SQL + """)
SELECT orderstatus, orderpriority, count(*) AS orders,
       CAST(sum(CAST(totalprice AS DECIMAL(18,2))) AS DOUBLE) AS totalprice
FROM cur GROUP BY orderstatus, orderpriority
"""
