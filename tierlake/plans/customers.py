"""A Gold table with one row for each customer: orders, revenue and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.money import exact_sum, line_revenue, to_double
from tierlake.functions.text import strip_blanks
from tierlake.plans.medallion import NAMESPACE, ingest_bronze, open_lake, read_bronze
from tierlake.plans.quality import trusted_orders
from tierlake.sources.raw import read_order_feeds, read_table


def customer_mart_of(customers: DataFrame, orders: DataFrame, lines: DataFrame, nations: DataFrame) -> DataFrame:
    """Orders, revenue and returned revenue of every customer, from trusted orders and sound lines.

    Lines are added up by order and orders by customer before each join, so a
    customer with very many orders is one row there.
    """
    sound = lines.where("quantity > 0 and discount between 0 and 1 and extendedprice is not null and shipdate is not null")
    revenue = line_revenue("extendedprice", "discount")
    per_order = sound.distinct().groupBy("orderkey").agg(
        exact_sum(revenue).alias("revenue"), exact_sum(F.when(F.col("returnflag") == "R", revenue)).alias("returned"))
    per_customer = trusted_orders(orders)[0].join(per_order, "orderkey", "left").groupBy("custkey").agg(
        F.count("*").alias("orders"), exact_sum("revenue").alias("revenue"), exact_sum("returned").alias("returned"),
        F.max("orderdate").alias("last_orderdate"))
    names = nations.select(F.col("n_nationkey").alias("nationkey"), F.col("n_name").alias("nation"))
    return customers.join(names, "nationkey", "left").join(per_customer, "custkey", "left").select(
        "custkey", "name", "nation", F.upper(strip_blanks("mktsegment")).alias("segment"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        *[F.coalesce(to_double(column), F.lit(0.0)).alias(name) for column, name in (
            ("revenue", "revenue"), ("returned", "returned_revenue"))], "last_orderdate")


def customer_mart(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Load Bronze and write the mart from it as a Gold table, replaced whole on a rerun."""
    lake = open_lake(spark, lake_root, "mart")
    ingest_bronze(lake, read_order_feeds(spark, data_dir))
    bronze, table = read_bronze(lake), lake.table("gold", NAMESPACE, "customer_mart")
    nations = read_table(spark, data_dir, "nation", check=False)
    table.replace(customer_mart_of(bronze["customer"], bronze["orders"], bronze["lineitem"], nations))
    return table.read()


# The expected answer over the raw feeds.
CUSTOMER_MART_SQL = r"""
WITH trusted AS (
    SELECT any_value(o) AS o FROM (SELECT DISTINCT orderkey, raw_orders AS o FROM raw_orders) GROUP BY orderkey HAVING count(*) = 1),
lines AS (
    SELECT orderkey, returnflag, CAST(extendedprice AS DECIMAL(18, 2)) * (1 - CAST(discount AS DECIMAL(9, 4))) AS revenue
    FROM (SELECT DISTINCT * FROM raw_lineitem)
    WHERE quantity > 0 AND discount BETWEEN 0 AND 1 AND extendedprice IS NOT NULL AND shipdate IS NOT NULL)
SELECT c.custkey, any_value(c.name) AS name, any_value(n.n_name) AS nation,
       any_value(upper(regexp_replace(c.mktsegment, '^\s+|\s+$', '', 'g'))) AS segment,
       count(DISTINCT t.o.orderkey) AS orders, coalesce(CAST(sum(l.revenue) AS DOUBLE), 0) AS revenue,
       coalesce(CAST(sum(l.revenue) FILTER (l.returnflag = 'R') AS DOUBLE), 0) AS returned_revenue,
       max(t.o.orderdate) AS last_orderdate
FROM raw_customer c LEFT JOIN nation n ON n.n_nationkey = c.nationkey
LEFT JOIN trusted t ON t.o.custkey = c.custkey LEFT JOIN lines l ON l.orderkey = t.o.orderkey
GROUP BY c.custkey
"""
