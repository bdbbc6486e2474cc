"""Distinct customers of any span of months, from small summaries stored for each month.

A summary holds a month's number of orders and a sketch of its customers of at
most 16 KB. Sketches of several months merge into that of their span without
counting a customer twice, so no span needs the orders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.plans.medallion import NAMESPACE, open_lake
from tierlake.sources.lake import VersionedTable
from tierlake.sources.raw import read_table

#: 2 to this power registers: a standard error of 0.8 percent, and exact counts while they are small.
SKETCH_BITS = 14


def month_summaries(orders: DataFrame) -> DataFrame:
    """One row per month: its orders with a customer and a date, and a sketch of these customers."""
    return orders.dropna(subset=["custkey", "orderdate"]).groupBy(F.date_format("orderdate", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("order_rows"), F.hll_sketch_agg("custkey", SKETCH_BITS).alias("customers"))


def add_load(table: VersionedTable, orders: DataFrame, load: str) -> bool:
    """Merge a load of orders into the stored summaries, unless it is there already; returns whether it was new.

    Only the new orders and the summaries are read.
    """
    new, summary = month_summaries(orders), {"load": load}
    if not table.exists():
        table.replace(new, summary=summary)
        return True
    loads = {row["snapshot_id"]: (row["summary"] or {}).get("load") for row in table.snapshots()}
    if load in {loads.get(sid) for sid in table.ancestry()}:
        return False
    table.commit(table.read().unionByName(new).groupBy("month").agg(
        F.sum("order_rows").alias("order_rows"), F.hll_union_agg("customers").alias("customers")), summary=summary)
    return True


def customers_by_span(summaries: DataFrame) -> DataFrame:
    """Orders and estimated distinct customers of every span between two stored months.

    Every month goes to the spans that start with it or earlier; their number is
    bounded by the calendar, not by the orders.
    """
    months = sorted(row.month for row in summaries.select("month").collect())
    starts = F.filter(F.array(*[F.lit(month) for month in months]).cast("array<string>"), lambda start: start <= F.col("month"))
    span = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return summaries.withColumn("from_month", F.explode(starts)).select(
        "from_month", F.col("month").alias("to_month"), F.sum("order_rows").over(span).alias("order_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("customers").over(span)).alias("customers_approx"))


def active_customers_any_period(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    table = open_lake(spark, lake_root, "periods").table("silver", NAMESPACE, "customers_by_month")
    add_load(table, read_table(spark, data_dir, "raw_orders"), "raw_orders")
    return customers_by_span(table.read())


# Exact numbers stated as SQL for DuckDB; the tests allow the estimates 5 percent.
ACTIVE_CUSTOMERS_SQL = """
WITH o AS (SELECT strftime(orderdate, '%Y-%m') AS month, custkey FROM raw_orders
           WHERE custkey IS NOT NULL AND orderdate IS NOT NULL),
m AS (SELECT DISTINCT month FROM o)
SELECT a.month AS from_month, b.month AS to_month, count(*) AS order_rows, count(DISTINCT custkey) AS customers_approx
FROM m a JOIN m b ON a.month <= b.month JOIN o ON o.month BETWEEN a.month AND b.month GROUP BY ALL
"""
