"""Erasing a customer from all layers, with everything that old snapshots still hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.plans import q3
from tierlake.plans.medallion import NAMESPACE, gold_from_order_lines, open_lake, refresh
from tierlake.session import new_work_dir
from tierlake.sources.lake import Lake, VersionedTable
from tierlake.sources.raw import read_order_feeds

#: What tells the customer's rows, by table. Bronze orders name the keys of all others, so they and the customer go last.
ERASED_BY = {
    ("gold", "q3_shipping_priority"): "orderkey",
    ("silver", "order_lines"): "orderkey",
    ("bronze", "lineitem"): "orderkey",
    ("silver", "building_orders"): "custkey",
    ("bronze", "orders"): "custkey",
    ("bronze", "customer"): "custkey",
}


def every_snapshot(table: VersionedTable, column: str) -> DataFrame:
    """One column of all rows in all readable snapshots."""
    return reduce(DataFrame.unionByName, [table.read(row["snapshot_id"]).select(column) for row in table.snapshots()])


def erase_from_lake(lake: Lake, custkey: int, k: int = q3.K) -> tuple[DataFrame, list[str]]:
    """Delete a customer, the orders and their lines from all that the lake has stored.

    Gold is built anew from the lines that are left. Stopped halfway, the
    erasure can be run again: the orders, which name the lines, are still there
    until all lines are gone. Returns a report by table, and the directories
    with old data that another run wrote and that remain to be removed.
    """
    spark, folder = lake.spark, new_work_dir(lake.spark, "erasure")
    tables = {place: lake.table(place[0], NAMESPACE, place[1]) for place in ERASED_BY}
    before = {place: table.read().count() for place, table in tables.items()}
    orders = tables["bronze", "orders"]
    (reduce(DataFrame.unionByName, [orders.read(row["snapshot_id"]).select("custkey", "orderkey") for row in orders.snapshots()])
     .where((F.col("custkey") == custkey) & F.col("orderkey").isNotNull()).select("orderkey").distinct().write.parquet(folder))
    keys = spark.read.parquet(folder)
    others = []

    def remaining(column: str):
        if column == "custkey":
            return lambda rows: rows.where(~F.col("custkey").eqNullSafe(custkey))
        return lambda rows: rows.join(keys, "orderkey", "left_anti")

    for place, column in ERASED_BY.items():
        others += tables[place].erase(remaining(column))
        if place == ("silver", "order_lines") and not keys.isEmpty():
            gold = tables["gold", "q3_shipping_priority"]
            gold.commit(gold_from_order_lines(tables[place].read(), k), event="overwrite")
    report = []
    for place, column in ERASED_BY.items():
        stored = every_snapshot(tables[place], column)
        held = stored.where(F.col("custkey") == custkey) if column == "custkey" else stored.join(keys, "orderkey", "left_semi")
        report.append((".".join(place), before[place], tables[place].read().count(), held.count()))
    return spark.createDataFrame(report, "tbl string, rows_before bigint, rows_after bigint, remaining bigint"), others


def erase_customer(spark: SparkSession, data_dir: str, custkey: int = 999_999_001) -> DataFrame:
    """Refresh all layers, then erase one customer; rows before and after, and what is left of the customer."""
    lake = open_lake(spark, None, "erasure")
    refresh(lake, read_order_feeds(spark, data_dir), reports=False)
    return erase_from_lake(lake, custkey)[0]


# The expected counts, from the raw feeds alone; Gold holds ten orders as long as so many others are left.
ERASE_CUSTOMER_SQL = """
WITH gone AS (SELECT DISTINCT orderkey FROM raw_orders WHERE custkey = 999999001),
segment AS (
    SELECT o.orderkey, o.custkey, o.orderdate, o.shippriority FROM raw_orders o JOIN raw_customer c ON o.custkey = c.custkey
    WHERE c.mktsegment = 'BUILDING' AND o.orderdate < DATE '1995-03-15'),
lines AS (
    SELECT l.orderkey, s.orderdate, s.shippriority FROM raw_lineitem l JOIN segment s ON l.orderkey = s.orderkey
    WHERE l.shipdate > DATE '1995-03-15'),
counts AS (
    SELECT 'bronze.customer' AS tbl, count(*) AS rows_before, count(*) FILTER (custkey <> 999999001) AS rows_after FROM raw_customer
    UNION ALL SELECT 'bronze.orders', count(*), count(*) FILTER (custkey IS DISTINCT FROM 999999001) FROM raw_orders
    UNION ALL SELECT 'bronze.lineitem', count(*), count(*) FILTER (orderkey NOT IN (FROM gone)) FROM raw_lineitem
    UNION ALL SELECT 'silver.building_orders', count(*), count(*) FILTER (custkey <> 999999001) FROM segment
    UNION ALL SELECT 'silver.order_lines', count(*), count(*) FILTER (orderkey NOT IN (FROM gone)) FROM lines
    UNION ALL SELECT 'gold.q3_shipping_priority', least(10, count(DISTINCT (orderkey, orderdate, shippriority))),
           least(10, count(DISTINCT (orderkey, orderdate, shippriority)) FILTER (orderkey NOT IN (FROM gone))) FROM lines)
SELECT tbl, rows_before, rows_after, CAST(0 AS BIGINT) AS remaining FROM counts
"""
