"""Pricing summary of shipped order lines (TPC-H Q1)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.money import PRICE_TYPE, RATE_TYPE, line_charge, line_revenue, to_double
from tierlake.plans.q3 import as_date
from tierlake.sources.raw import read_table

SHIPPED_BY = "1998-09-02"


def pricing_summary_of(lines: DataFrame, shipped_by: str = SHIPPED_BY) -> DataFrame:
    """Quantities, prices, discounts and charges per return flag and line status.

    Sums are exact decimals, so they don't depend on the order of addition.
    NULL values are skipped; lines without a ship date don't count.
    """
    amounts = {
        "qty": F.col("quantity").cast(PRICE_TYPE), "base_price": F.col("extendedprice").cast(PRICE_TYPE),
        "disc_price": line_revenue("extendedprice", "discount"), "charge": line_charge("extendedprice", "discount", "tax"),
        "disc": F.col("discount").cast(RATE_TYPE)}
    sums = lines.where(F.col("shipdate") <= F.lit(as_date(shipped_by))).groupBy("returnflag", "linestatus").agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()],
        *[F.count(column).alias(f"n_{column}") for column in ("quantity", "extendedprice", "discount")],
        F.count(F.lit(1)).alias("count_order"))

    def mean(total: str, column: str):
        return F.when(F.col(f"n_{column}") > 0, to_double(total) / F.col(f"n_{column}"))

    return sums.select(
        "returnflag", "linestatus",
        *[to_double(name).alias(f"sum_{name}") for name in ("qty", "base_price", "disc_price", "charge")],
        mean("qty", "quantity").alias("avg_qty"), mean("base_price", "extendedprice").alias("avg_price"),
        mean("disc", "discount").alias("avg_disc"), "count_order").orderBy("returnflag", "linestatus")


def pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing_summary_of(read_table(spark, data_dir, "raw_lineitem"))


# Expected answer stated as SQL for DuckDB over raw_lineitem, used by the tests.
PRICING_SUMMARY_SQL = """
SELECT returnflag, linestatus, CAST(sum(q) AS DOUBLE) AS sum_qty, CAST(sum(p) AS DOUBLE) AS sum_base_price,
       CAST(sum(p * (1 - d)) AS DOUBLE) AS sum_disc_price,
       CAST(sum(p * (1 - d) * (1 + t)) AS DOUBLE) AS sum_charge,
       CAST(sum(q) AS DOUBLE) / count(q) AS avg_qty, CAST(sum(p) AS DOUBLE) / count(p) AS avg_price,
       CAST(sum(d) AS DOUBLE) / count(d) AS avg_disc, count(*) AS count_order
FROM (SELECT *, CAST(quantity AS DECIMAL(12,2)) AS q, CAST(extendedprice AS DECIMAL(14,2)) AS p,
             CAST(discount AS DECIMAL(6,4)) AS d, CAST(tax AS DECIMAL(6,4)) AS t FROM raw_lineitem)
WHERE shipdate <= DATE '1998-09-02' GROUP BY ALL ORDER BY returnflag NULLS FIRST, linestatus NULLS FIRST
"""
