"""Suppliers who alone kept orders of several suppliers waiting (TPC-H Q21, for all nations)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.sources.raw import read_table


def blocking_suppliers_of(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Number of finished orders that each supplier alone delivered late.

    The least and greatest supplier of an order, among all its lines and among
    the late ones, tell whether there are others, so the lines are read once and
    never joined with themselves.
    """
    finished = orders.where(F.col("orderstatus") == "F").select("orderkey").distinct()
    late = F.when(F.col("receiptdate") > F.col("commitdate"), F.col("suppkey"))
    return (lines.groupBy("orderkey").agg(
        F.min("suppkey").alias("least"), F.max("suppkey").alias("greatest"), F.min(late).alias("suppkey"), F.max(late).alias("last_late"))
        .where((F.col("least") < F.col("greatest")) & (F.col("suppkey") == F.col("last_late")))
        .join(finished, "orderkey", "left_semi").groupBy("suppkey").agg(F.count("*").alias("numwait"))
        .orderBy(F.desc("numwait"), "suppkey"))


def suppliers_blocking_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocking_suppliers_of(read_table(spark, data_dir, "raw_orders"), read_table(spark, data_dir, "raw_lineitem"))


# The expected answer, with one subquery for each condition.
SUPPLIERS_BLOCKING_SQL = """
SELECT l.suppkey, count(DISTINCT l.orderkey) AS numwait FROM raw_lineitem l
WHERE l.receiptdate > l.commitdate
  AND l.orderkey IN (SELECT orderkey FROM raw_orders WHERE orderstatus = 'F')
  AND EXISTS (SELECT 1 FROM raw_lineitem o WHERE o.orderkey = l.orderkey AND o.suppkey <> l.suppkey)
  AND NOT EXISTS (SELECT 1 FROM raw_lineitem o WHERE o.orderkey = l.orderkey AND o.suppkey <> l.suppkey
                  AND o.receiptdate > o.commitdate)
GROUP BY l.suppkey ORDER BY numwait DESC, l.suppkey
"""
