"""Checks on the raw feeds: validation with quarantine, duplicates, orphans, spellings.

Every check writes two tables per feed: the clean rows, with the feed's own
columns, and the quarantine, whose rows also have the ``reason``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.text import normalized_upper
from tierlake.operators.quality import (
    key_exists, reason_counts, tag_by_key, unique_by_key, with_reason)
from tierlake.plans.medallion import open_lake, ship_month
from tierlake.session import new_work_dir
from tierlake.sources.lake import Lake
from tierlake.sources.raw import read_table

NAMESPACE = "quality"


def line_checks(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each line row with the first failing rule the revenue jobs rely on."""
    flagged = key_exists(lines, orders.select("orderkey"), "orderkey", "_has_order")
    checks = [
        ("null_key", F.col("orderkey").isNull() | F.col("linenumber").isNull()),
        ("null_price", F.col("extendedprice").isNull()),
        ("null_discount", F.col("discount").isNull()),
        ("bad_discount", (F.col("discount") < 0) | (F.col("discount") > 1)),
        ("bad_quantity", F.col("quantity").isNull() | (F.col("quantity") <= 0)),
        ("null_shipdate", F.col("shipdate").isNull()),
        ("orphan", ~F.col("_has_order")),
    ]
    return with_reason(flagged, checks).drop("_has_order")


def order_checks(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order row with the first failing rule the segment and revenue jobs rely on."""
    flagged = key_exists(orders, customers.select("custkey"), "custkey", "_has_customer")
    checks = [
        ("null_key", F.col("orderkey").isNull()),
        ("null_custkey", F.col("custkey").isNull()),
        ("unknown_customer", ~F.col("_has_customer")),
        ("null_orderdate", F.col("orderdate").isNull()),
        ("null_priority", F.col("orderpriority").isNull()),
    ]
    return with_reason(flagged, checks).drop("_has_customer")


def write_checked(lake: Lake, name: str, checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write the clean table ``name`` and ``<name>_quarantine``; return both as read back.

    The checked rows wait on the executors' disks between the two writes, so
    the checks run once; Spark computes lost parts again.
    """
    clean, quarantine = (lake.table("silver", NAMESPACE, n) for n in (name, f"{name}_quarantine"))
    checked = checked.persist(StorageLevel.DISK_ONLY)
    try:
        clean.replace(checked.where(F.col("reason") == "ok").drop("reason"))
        quarantine.replace(checked.where(F.col("reason") != "ok"))
    finally:
        checked.unpersist()
    return clean.read(), quarantine.read()


def written_reasons(clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Rows per reason over both tables, 'ok' for the clean one."""
    return reason_counts(clean.select(F.lit("ok").alias("reason")).unionByName(quarantine.select("reason")))


def validate_raw_lines(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    lake = open_lake(spark, lake_root, "quality")
    lines, orders = read_table(spark, data_dir, "raw_lineitem"), read_table(spark, data_dir, "raw_orders")
    return written_reasons(*write_checked(lake, "lineitem_clean", line_checks(lines, orders)))


def validate_raw_orders(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    lake = open_lake(spark, lake_root, "quality")
    orders = read_table(spark, data_dir, "raw_orders")
    customers = read_table(spark, data_dir, "raw_customer")
    return written_reasons(*write_checked(lake, "orders_clean", order_checks(orders, customers)))


def dedupe_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line row once; rows differing in any column all stay."""
    return read_table(spark, data_dir, "raw_lineitem").distinct()


def trusted_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one trusted row per orderkey, conflicting and NULL-key rows with a reason)."""
    return unique_by_key(orders, "orderkey")


def dedupe_raw_orders(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """One trusted row per order key; conflicting and NULL-key rows quarantined.

    Both tables come out of one dedupe pass.
    """
    lake = open_lake(spark, lake_root, "quality")
    tagged = tag_by_key(read_table(spark, data_dir, "raw_orders"), "orderkey")
    return write_checked(lake, "orders_deduped", tagged)[0]


def orphan_lines_of(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Line order keys no order carries, with their line counts.

    Lines are counted per key first (partial aggregation), so the anti join
    sees one row per key instead of every line.
    """
    per_key = lines.where(F.col("orderkey").isNotNull()).groupBy("orderkey").agg(
        F.count(F.lit(1)).alias("lines"))
    known = orders.where(F.col("orderkey").isNotNull()).select("orderkey").distinct()
    return per_key.join(known, "orderkey", "left_anti").orderBy(F.col("lines").desc(), "orderkey")


def orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_lines_of(read_table(spark, data_dir, "raw_lineitem"),
                           read_table(spark, data_dir, "raw_orders"))


def segment_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = read_table(spark, data_dir, "raw_customer")
    return customers.groupBy("mktsegment").agg(F.count(F.lit(1)).alias("customers")).select(
        "mktsegment", normalized_upper("mktsegment").alias("normalized"), "customers")


def priority_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "raw_orders")
    return orders.groupBy("orderpriority").agg(F.count(F.lit(1)).alias("orders")).orderBy(
        F.col("orderpriority").asc_nulls_last())


def ship_month_orders_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Lines and estimated distinct orders per ship month.

    HyperLogLog++ sketches merge across tasks in constant memory per month;
    ``rsd`` 0.01 keeps estimates well inside a 5% error.
    """
    lines = read_table(spark, data_dir, "raw_lineitem").where(F.col("shipdate").isNotNull())
    return lines.groupBy(ship_month().alias("ship_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("orderkey", rsd).cast("long").alias("orders_approx"))


def supplier_share_report(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The suppliers with the most order lines, with their share of all lines and revenue.

    Sizes the skew that joins and aggregations on ``suppkey`` must absorb
    (one supplier may ship a large part of all lines). Counting per supplier
    aggregates partially on the map side, so the hot supplier costs one row
    per task in the shuffle; the shares divide by the grand totals, taken
    from the per-supplier counts as one small aggregate row.
    """
    from tierlake.functions.money import exact_sum, line_revenue, to_double
    from tierlake.operators.ranking import top_k
    lines = read_table(spark, data_dir, "raw_lineitem")
    per = lines.groupBy("suppkey").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum(line_revenue("extendedprice", "discount")).alias("revenue"))
    folder = new_work_dir(spark, "suppliers")
    per.write.parquet(folder)  # read twice below
    per = spark.read.parquet(folder)
    totals = per.agg(F.sum("lines").alias("all_lines"),
                     F.sum("revenue").cast("double").alias("all_revenue")).first()
    best = top_k(per, [F.col("lines").desc(), F.col("suppkey").asc_nulls_last()], top)
    return best.select(
        "suppkey", "lines", (F.col("lines") / F.lit(totals["all_lines"])).alias("line_share"),
        to_double("revenue").alias("revenue"),
        (to_double("revenue") / F.lit(totals["all_revenue"])).alias("revenue_share")).orderBy(
        F.col("lines").desc(), F.col("suppkey").asc_nulls_last())


# Expected answers stated as SQL for DuckDB over the raw tables, used by the tests.
PRIORITY_COUNTS_SQL = """
SELECT orderpriority, count(*) AS orders FROM raw_orders GROUP BY orderpriority
ORDER BY orderpriority NULLS LAST
"""

ORPHAN_LINES_SQL = """
SELECT l.orderkey, count(*) AS lines FROM raw_lineitem l
WHERE l.orderkey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.orderkey = l.orderkey)
GROUP BY l.orderkey ORDER BY lines DESC, l.orderkey
"""

SEGMENT_SPELLING_SQL = r"""
SELECT mktsegment, upper(regexp_replace(mktsegment, '^\s+|\s+$', '', 'g')) AS normalized,
       count(*) AS customers
FROM raw_customer GROUP BY mktsegment
"""

DEDUPE_RAW_LINES_SQL = "SELECT DISTINCT * FROM raw_lineitem"

DEDUPE_RAW_ORDERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM raw_orders WHERE orderkey IS NOT NULL)
SELECT * FROM d WHERE orderkey IN (SELECT orderkey FROM d GROUP BY orderkey HAVING count(*) = 1)
"""

VALIDATE_RAW_LINES_SQL = """
SELECT reason, count(*) AS rows_cnt FROM (
  SELECT CASE
    WHEN l.orderkey IS NULL OR l.linenumber IS NULL THEN 'null_key'
    WHEN l.extendedprice IS NULL THEN 'null_price'
    WHEN l.discount IS NULL THEN 'null_discount'
    WHEN l.discount < 0 OR l.discount > 1 THEN 'bad_discount'
    WHEN l.quantity IS NULL OR l.quantity <= 0 THEN 'bad_quantity'
    WHEN l.shipdate IS NULL THEN 'null_shipdate'
    WHEN NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.orderkey = l.orderkey) THEN 'orphan'
    ELSE 'ok' END AS reason
  FROM raw_lineitem l) GROUP BY reason
"""

VALIDATE_RAW_ORDERS_SQL = """
SELECT reason, count(*) AS rows_cnt FROM (
  SELECT CASE
    WHEN o.orderkey IS NULL THEN 'null_key'
    WHEN o.custkey IS NULL THEN 'null_custkey'
    WHEN NOT EXISTS (SELECT 1 FROM raw_customer c WHERE c.custkey = o.custkey)
      THEN 'unknown_customer'
    WHEN o.orderdate IS NULL THEN 'null_orderdate'
    WHEN o.orderpriority IS NULL THEN 'null_priority'
    ELSE 'ok' END AS reason
  FROM raw_orders o) GROUP BY reason
"""

SUPPLIER_SHARE_SQL = """
WITH per AS (
  SELECT suppkey, count(*) AS lines,
         sum(CAST(extendedprice AS DECIMAL(18,2)) * (1 - CAST(discount AS DECIMAL(10,4))))
           AS revenue
  FROM raw_lineitem GROUP BY suppkey),
tot AS (SELECT sum(lines) AS all_lines, sum(revenue) AS all_revenue FROM per)
SELECT suppkey, lines, lines / all_lines AS line_share, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue / all_revenue AS DOUBLE) AS revenue_share
FROM per, tot ORDER BY lines DESC, suppkey NULLS LAST LIMIT 20
"""
