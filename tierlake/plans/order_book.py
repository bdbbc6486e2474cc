"""The order book at each month's end, as it was known then and as it is known now.

Changes that arrive late restate months that were reported already. Both books
follow from the same steps; they differ only in the month from which a change
counts: that in which it happened, or that in which it was also received.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.functions.money import to_double
from tierlake.plans.order_audits import valid_changes
from tierlake.plans.quality import trusted_orders
from tierlake.sources.raw import read_table

_PRICE = "decimal(20,4)"


def _month(time: Column | str) -> Column:
    return F.trunc(time, "month")


def book_steps(start: DataFrame, valid: DataFrame, counts_from: Column, name: str) -> DataFrame:
    """By how much the number of orders and their value change in each month.

    Changes are cut down to the last one of an order and month first, so an
    order has at most one row per calendar month when its states are put in order.
    """
    def state(happened, received, number, op) -> Column:
        return F.struct(happened.alias("happened"), received.alias("received"), number.alias("number"), op.alias("op"),
                        F.col("totalprice").cast(_PRICE).alias("price")).alias("state")

    unset = F.lit(None)  # sorts before every change
    first = start.where("orderdate IS NOT NULL").select("orderkey", _month("orderdate").alias("month"), state(
        unset.cast("timestamp_ntz"), unset.cast("timestamp_ntz"), unset.cast("long"), F.lit("initial")))
    changed = valid.select("orderkey", _month(counts_from).alias("month"), state(
        F.col("changed_at"), F.col("received_at"), F.col("change_id"), F.col("op")))
    monthly = first.unionByName(changed).groupBy("orderkey", "month").agg(F.max("state").alias("state"))
    by_month = Window.partitionBy("orderkey").orderBy("month")
    held = monthly.select(
        "month", F.lead("month").over(by_month).alias("until"),
        F.max("state").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("state"),
    ).where("state.op != 'delete'")
    price = F.coalesce("state.price", F.lit(0).cast(_PRICE))
    begin = held.select("month", F.lit(1).alias("orders"), price.alias("value"))
    end = held.where("until IS NOT NULL").select(F.col("until").alias("month"), F.lit(-1).alias("orders"), (-price).alias("value"))
    return begin.unionByName(end).groupBy("month").agg(
        F.sum("orders").alias(f"orders_{name}"), F.sum("value").alias(f"value_{name}"))


def order_book_of(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders and their total price at the end of every month that lies between the first and the last change."""
    start, valid = trusted_orders(orders)[0], valid_changes(changes)
    known = F.greatest("changed_at", "received_at")
    calendar = valid.agg(_month(F.min("changed_at")).alias("low"), _month(F.max("changed_at")).alias("high")).where(
        "low IS NOT NULL").select(F.explode(F.expr("sequence(low, high, interval 1 month)")).alias("month"), F.lit(True).alias("shown"))
    steps = book_steps(start, valid, known, "reported").join(
        book_steps(start, valid, F.col("changed_at"), "restated"), "month", "full_outer").join(calendar, "month", "full_outer")
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per calendar month

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name).over(so_far), F.lit(0))

    return steps.select(
        F.date_format("month", "yyyy-MM").alias("month"), "shown",
        *[total(name).cast("long").alias(name) for name in ("orders_reported", "orders_restated")],
        *[to_double(total(name)).alias(name) for name in ("value_reported", "value_restated")]).where("shown").drop("shown")


def order_book_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_book_of(read_table(spark, data_dir, "raw_orders"), read_table(spark, data_dir, "order_changes"))


# Expected answer stated as SQL for DuckDB, used by the tests: every month looks at all changes again.
ORDER_BOOK_SQL = """
WITH trusted AS (SELECT * FROM (SELECT DISTINCT * FROM raw_orders WHERE orderkey IS NOT NULL)
                 QUALIFY count(*) OVER (PARTITION BY orderkey) = 1),
valid AS (SELECT * REPLACE (lower(trim(op)) AS op) FROM order_changes
          WHERE lower(trim(op)) IN ('insert', 'update', 'delete') AND orderkey IS NOT NULL),
months AS (SELECT unnest(generate_series(date_trunc('month', min(changed_at)), date_trunc('month', max(changed_at)),
                                         INTERVAL 1 MONTH)) + INTERVAL 1 MONTH AS month_end FROM valid),
entries AS (SELECT orderkey, changed_at, received_at, change_id, op, totalprice FROM valid
            UNION ALL SELECT orderkey, NULL, NULL, NULL, 'initial', totalprice FROM trusted WHERE orderdate IS NOT NULL),
dated AS (SELECT e.*, coalesce(e.changed_at, t.orderdate) AS since, coalesce(e.received_at, t.orderdate) AS seen
          FROM entries e LEFT JOIN trusted t ON t.orderkey = e.orderkey AND e.op = 'initial'),
books AS (SELECT month_end, book, op, totalprice FROM months, (VALUES ('reported'), ('restated')) b(book), dated
          WHERE since < month_end AND (book = 'restated' OR seen < month_end)
          QUALIFY row_number() OVER (PARTITION BY month_end, book, orderkey ORDER BY changed_at DESC NULLS LAST,
                                     received_at DESC NULLS LAST, change_id DESC NULLS LAST) = 1)
SELECT strftime(month_end - INTERVAL 1 MONTH, '%Y-%m') AS month,
       count(*) FILTER (book = 'reported' AND op != 'delete') AS orders_reported,
       count(*) FILTER (book = 'restated' AND op != 'delete') AS orders_restated,
       CAST(coalesce(sum(CAST(totalprice AS DECIMAL(14,2))) FILTER (book = 'reported' AND op != 'delete'), 0) AS DOUBLE) AS value_reported,
       CAST(coalesce(sum(CAST(totalprice AS DECIMAL(14,2))) FILTER (book = 'restated' AND op != 'delete'), 0) AS DOUBLE) AS value_restated
FROM books GROUP BY month_end
"""
