"""The shipping-priority question (TPC-H Q3) and its variants.

A line qualifies when its order belongs to a customer of the market segment
(exact string match), the order was placed before the cutoff and the line
shipped after it (both strict; NULL never qualifies). Revenue per
(orderkey, orderdate, shippriority) group is the exact sum of
extendedprice * (1 - discount); the k highest are kept, NULL last, ties to the
earlier orderdate and then the smaller orderkey.

Plan shape: the three scans carry their filters into Parquet (PushedFilters),
read only the needed columns, join customer to orders first and lines last,
aggregate partially before the shuffle, and finish with TakeOrderedAndProject.
No side is forced to broadcast: AQE broadcasts a side only when its measured
size is under the threshold, and splits skewed join partitions otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.money import exact_sum, line_revenue, to_double
from tierlake.operators.ranking import revenue_order, top_k, top_k_per_group
from tierlake.sources.raw import read_order_feeds

SEGMENT = "BUILDING"
CUTOFF = "1995-03-15"
K = 10

GROUP = ["orderkey", "orderdate", "shippriority"]
OUTPUT = ["orderkey", "revenue", "orderdate", "shippriority"]


def as_date(value: str | _dt.date) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def segment_orders(orders: DataFrame, customer: DataFrame, segment: str = SEGMENT,
                   cutoff: str = CUTOFF) -> DataFrame:
    """Orders of the segment placed before the cutoff, each joined to its customer."""
    c = customer.where(F.col("mktsegment") == F.lit(segment)).select("custkey", "mktsegment")
    o = orders.where(F.col("orderdate") < F.lit(as_date(cutoff))).select(
        "orderkey", "custkey", "orderdate", "shippriority")
    return o.join(c, "custkey").select("orderkey", "custkey", "mktsegment", "orderdate",
                                       "shippriority")


def shipped_lines(lines: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Lines shipped after the cutoff with their exact discounted revenue.

    Lines stored in folders by ``ship_month`` are read from the months that qualify.
    """
    day = as_date(cutoff)
    if "ship_month" in lines.columns:
        lines = lines.where(F.col("ship_month") >= F.lit(day.strftime("%Y-%m")))
    return lines.where(F.col("shipdate") > F.lit(day)).select(
        "orderkey", "linenumber", "shipdate", "extendedprice", "discount",
        line_revenue("extendedprice", "discount").alias("line_revenue"))


def order_revenue(customer: DataFrame, orders: DataFrame, lines: DataFrame,
                  segment: str = SEGMENT, cutoff: str = CUTOFF) -> DataFrame:
    """Exact revenue and qualifying line count per (orderkey, orderdate, shippriority)."""
    so = segment_orders(orders, customer, segment, cutoff).select(*GROUP)
    sl = shipped_lines(lines, cutoff).select("orderkey", "line_revenue")
    return sl.join(so, "orderkey").groupBy(*GROUP).agg(
        exact_sum("line_revenue").alias("revenue"), F.count(F.lit(1)).alias("lines"))


def shipping_priority(customer: DataFrame, orders: DataFrame, lines: DataFrame,
                      segment: str = SEGMENT, cutoff: str = CUTOFF, k: int = K) -> DataFrame:
    """Top k groups by revenue, revenue given as double."""
    groups = order_revenue(customer, orders, lines, segment, cutoff)
    best = top_k(groups, revenue_order(), k)
    return best.select("orderkey", to_double("revenue").alias("revenue"), "orderdate",
                       "shippriority")


def all_segments_revenue(customer: DataFrame, orders: DataFrame, lines: DataFrame,
                         cutoff: str = CUTOFF) -> DataFrame:
    """Exact revenue per (mktsegment, orderkey, orderdate, shippriority) for every segment."""
    c = customer.where(F.col("mktsegment").isNotNull()).select("custkey", "mktsegment")
    o = orders.where(F.col("orderdate") < F.lit(as_date(cutoff))).select(
        "orderkey", "custkey", "orderdate", "shippriority")
    sl = shipped_lines(lines, cutoff).select("orderkey", "line_revenue")
    return (sl.join(o.join(c, "custkey"), "orderkey")
            .groupBy("mktsegment", *GROUP)
            .agg(exact_sum("line_revenue").alias("revenue")))


def shipping_priority_all_segments(customer: DataFrame, orders: DataFrame, lines: DataFrame,
                                   cutoff: str = CUTOFF, k: int = K) -> DataFrame:
    groups = all_segments_revenue(customer, orders, lines, cutoff)
    best = top_k_per_group(groups, ["mktsegment"], revenue_order(), k)
    return best.select("mktsegment", "orderkey", to_double("revenue").alias("revenue"),
                       "orderdate", "shippriority")


# ----------------------------------------------------------------- jobs
def q3_direct(spark: SparkSession, data_dir: str, segment: str = SEGMENT, cutoff: str = CUTOFF,
              k: int = K) -> DataFrame:
    """Q3 in one query on the raw feeds."""
    feeds = read_order_feeds(spark, data_dir)
    return shipping_priority(feeds["customer"], feeds["orders"], feeds["lineitem"], segment,
                             cutoff, k)


def order_revenue_full(spark: SparkSession, data_dir: str, segment: str = SEGMENT,
                       cutoff: str = CUTOFF) -> DataFrame:
    """Revenue of every qualifying order of the segment, for downstream ranking and audits."""
    feeds = read_order_feeds(spark, data_dir)
    groups = order_revenue(feeds["customer"], feeds["orders"], feeds["lineitem"], segment, cutoff)
    return groups.select("orderkey", to_double("revenue").alias("revenue"), "orderdate",
                         "shippriority", "lines")


def q3_all_segments(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
                    k: int = K) -> DataFrame:
    """The top k orders of every market segment value, in one pass over the feeds."""
    feeds = read_order_feeds(spark, data_dir)
    return shipping_priority_all_segments(feeds["customer"], feeds["orders"], feeds["lineitem"],
                                          cutoff, k)


# Expected answers stated as SQL for DuckDB over the raw tables, used by the tests.
_REVENUE = ("sum(CAST(l.extendedprice AS DECIMAL(18,2)) "
            "* (1 - CAST(l.discount AS DECIMAL(10,4))))")

Q3_DIRECT_SQL = f"""
SELECT l.orderkey, CAST({_REVENUE} AS DOUBLE) AS revenue, o.orderdate, o.shippriority
FROM raw_customer c
JOIN raw_orders o ON c.custkey = o.custkey
JOIN raw_lineitem l ON l.orderkey = o.orderkey
WHERE c.mktsegment = 'BUILDING'
  AND o.orderdate < DATE '1995-03-15'
  AND l.shipdate > DATE '1995-03-15'
GROUP BY l.orderkey, o.orderdate, o.shippriority
ORDER BY {_REVENUE} DESC NULLS LAST, o.orderdate, l.orderkey, o.shippriority
LIMIT 10
"""

ORDER_REVENUE_FULL_SQL = f"""
SELECT l.orderkey, CAST({_REVENUE} AS DOUBLE) AS revenue, o.orderdate, o.shippriority,
       count(*) AS lines
FROM raw_customer c
JOIN raw_orders o ON c.custkey = o.custkey
JOIN raw_lineitem l ON l.orderkey = o.orderkey
WHERE c.mktsegment = 'BUILDING'
  AND o.orderdate < DATE '1995-03-15'
  AND l.shipdate > DATE '1995-03-15'
GROUP BY l.orderkey, o.orderdate, o.shippriority
"""

Q3_ALL_SEGMENTS_SQL = f"""
SELECT mktsegment, orderkey, revenue, orderdate, shippriority FROM (
  SELECT c.mktsegment, l.orderkey, CAST({_REVENUE} AS DOUBLE) AS revenue,
         o.orderdate, o.shippriority,
         row_number() OVER (PARTITION BY c.mktsegment
                            ORDER BY {_REVENUE} DESC NULLS LAST, o.orderdate, l.orderkey,
                                     o.shippriority) AS rn
  FROM raw_customer c
  JOIN raw_orders o ON c.custkey = o.custkey
  JOIN raw_lineitem l ON l.orderkey = o.orderkey
  WHERE c.mktsegment IS NOT NULL
    AND o.orderdate < DATE '1995-03-15'
    AND l.shipdate > DATE '1995-03-15'
  GROUP BY c.mktsegment, l.orderkey, o.orderdate, o.shippriority
) WHERE rn <= 10
"""
