"""Taking one faulty delivery of order lines back out of all layers, although later ones followed.

Bronze and Silver lines are stored by ship month. Only months that lose rows
are written again; Gold gets a new version. Each commit notes the withdrawal
it belongs to, so a run that stopped halfway goes on where it ended, and
versions from before stay readable.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators.merge import delete_where, within_partitions
from tierlake.plans import q3
from tierlake.plans.medallion import (
    NAMESPACE, ORDER_LINES_COLUMNS, build_gold, build_segment_orders, gold_from_order_lines, ingest_bronze, open_lake,
    ship_month, with_lineage)
from tierlake.sources.lake import REPLACED, Lake, VersionedTable
from tierlake.sources.raw import read_order_feeds

#: First and last receipt date of the delivery that the job withdraws.
FAULTY_DELIVERY = ("1995-04-01", "1995-04-30")


def silver_lines(bronze_lines: DataFrame, orders: DataFrame, cutoff: str) -> DataFrame:
    """Lines shipped after the cutoff that belong to the segment's orders, with their ship month."""
    kept = orders.select("orderkey", "orderdate", "shippriority")
    return q3.shipped_lines(bronze_lines, cutoff).join(kept, "orderkey").select(*ORDER_LINES_COLUMNS).withColumn(
        "ship_month", ship_month())


def build_monthly_layers(lake: Lake, feeds: dict[str, DataFrame], cutoff: str = q3.CUTOFF) -> None:
    """Bronze, Silver and Gold as after a refresh, the lines of both layers stored by ship month."""
    ingest_bronze(lake, feeds, tables=("customer", "orders"))
    bronze, silver = (lake.table(layer, NAMESPACE, name) for layer, name in (("bronze", "lineitem"), ("silver", "order_lines")))
    bronze.replace(with_lineage(feeds["lineitem"], "raw").withColumn("ship_month", ship_month()), partition_by=["ship_month"])
    silver.replace(silver_lines(bronze.read(), build_segment_orders(lake, cutoff=cutoff).read(), cutoff),
                   partition_by=["ship_month"])
    build_gold(lake)


def _commit_of(table: VersionedTable, name: str) -> dict | None:
    """The summary of the commit in the current lineage that belongs to a withdrawal."""
    lineage = set(table.ancestry())
    return next((row["summary"] for row in table.snapshots()
                 if row["snapshot_id"] in lineage and (row["summary"] or {}).get("withdrawal") == name), None)


def withdraw(lake: Lake, name: str, faulty: Column, cutoff: str = q3.CUTOFF, k: int = q3.K) -> list[str | None]:
    """Remove the Bronze lines for which ``faulty`` is true and what came of them; returns the ship months that lost rows."""
    bronze, silver, gold = (lake.table(layer, NAMESPACE, table) for layer, table in (
        ("bronze", "lineitem"), ("silver", "order_lines"), ("gold", "q3_shipping_priority")))
    note = {"withdrawal": name}
    if _commit_of(bronze, name) is None:
        delete_where(bronze, faulty, summary=note)
    done = _commit_of(bronze, name)
    if done is None:  # no line belongs to it
        return []
    months = json.loads(done[REPLACED])
    if _commit_of(silver, name) is None:
        left = within_partitions(bronze, bronze.read(), months)
        orders = lake.table("silver", NAMESPACE, "building_orders").read()
        silver.commit(silver_lines(left, orders, cutoff), partitions=months, summary=note)
    if _commit_of(gold, name) is None:
        gold.commit(gold_from_order_lines(silver.read(), k), summary=note)
    return months


def rows_by_month(table: VersionedTable, before: int) -> DataFrame:
    """Rows of every ship month that a snapshot held, then and now."""
    sides = [table.read(sid).groupBy("ship_month").agg(F.count("*").alias(name))
             for sid, name in ((before, "rows_before"), (table.current_snapshot_id(), "rows_after"))]
    now = sides[1].withColumnRenamed("ship_month", "_month")
    return sides[0].join(now, F.col("ship_month").eqNullSafe(F.col("_month")), "left").select(
        F.lit(f"{table.layer}.{table.name}").alias("tbl"), "ship_month", "rows_before",
        F.coalesce("rows_after", F.lit(0)).alias("rows_after"))


def withdraw_delivery(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Withdraw the lines received in April 1995 from freshly built layers; rows by table and ship month, before and after."""
    lake = open_lake(spark, lake_root, "withdrawal")
    build_monthly_layers(lake, read_order_feeds(spark, data_dir))
    tables = [lake.table("bronze", NAMESPACE, "lineitem"), lake.table("silver", NAMESPACE, "order_lines")]
    before = [table.current_snapshot_id() for table in tables]
    first, last = map(q3.as_date, FAULTY_DELIVERY)
    withdraw(lake, f"received {first} to {last}", F.col("receiptdate").between(F.lit(first), F.lit(last)))
    reports = [rows_by_month(table, sid) for table, sid in zip(tables, before)]
    return reports[0].unionByName(reports[1])


# Expected answer stated as SQL for DuckDB, used by the tests.
WITHDRAWN_ROWS_SQL = """
WITH l AS (SELECT *, strftime(shipdate, '%Y-%m') AS ship_month,
                  coalesce(receiptdate BETWEEN DATE '1995-04-01' AND DATE '1995-04-30', false) AS faulty FROM raw_lineitem)
SELECT 'bronze.lineitem' AS tbl, ship_month, count(*) AS rows_before, count(*) FILTER (NOT faulty) AS rows_after
FROM l GROUP BY ship_month
UNION ALL
SELECT 'silver.order_lines', ship_month, count(*), count(*) FILTER (NOT faulty)
FROM l JOIN raw_orders o USING (orderkey) JOIN raw_customer c USING (custkey)
WHERE c.mktsegment = 'BUILDING' AND o.orderdate < DATE '1995-03-15' AND l.shipdate > DATE '1995-03-15' GROUP BY ship_month
"""
