"""Order lines that arrive in deliveries, carried through the layers without rebuilding them.

Each delivery is appended to Bronze. Silver takes over only what was appended
since the Bronze snapshot it has seen last, and keeps each order's revenue of
every delivery as a partial sum, so Gold is taken from these sums and no layer
is read whole again. Every commit names the delivery or the snapshot it stems
from: whatever was done before a failure is found in the logs and not repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.money import exact_sum
from tierlake.plans import q3
from tierlake.plans.medallion import (
    NAMESPACE, ORDER_LINES_COLUMNS, build_segment_orders, gold_from_order_lines, ingest_bronze, open_lake,
    with_lineage)
from tierlake.sources.lake import Lake, VersionedTable
from tierlake.sources.raw import read_order_feeds

#: Receipt dates from which the second and each later delivery starts.
DELIVERY_STARTS = ("1995-04-01", "1995-05-01", "1995-06-01", "1995-07-01", "1995-08-01", "1995-09-01")


def _noted(table: VersionedTable, name: str) -> list[str]:
    """What the commits in the current snapshot's lineage noted under ``name``, newest first."""
    if not table.exists():
        return []
    made = {row["snapshot_id"]: row["summary"] or {} for row in table.snapshots()}
    return [made[sid][name] for sid in table.ancestry() if name in made[sid]]


def _write(table: VersionedTable, rows: DataFrame, event: str, codec: str, **summary) -> None:
    if table.exists():
        table.commit(rows, event=event, codec=codec, summary=summary)
    else:
        table.replace(rows, codec, summary=summary)


def append_delivery(lake: Lake, lines: DataFrame, delivery: str, source_label: str = "raw", codec: str = "ZSTD") -> bool:
    """Append a delivery to Bronze lineitem, unless it is there already; returns whether it was new."""
    table = lake.table("bronze", NAMESPACE, "lineitem")
    if delivery in _noted(table, "delivery"):
        return False
    _write(table, with_lineage(lines, source_label), "append", codec, delivery=delivery)
    return True


def _new_rows(source: VersionedTable, target: VersionedTable) -> DataFrame | None:
    """Rows appended to ``source`` since the snapshot that ``target`` has seen last; None if there was no commit."""
    seen = _noted(target, "seen-snapshot")
    if not seen:
        return source.read()
    return None if int(seen[0]) == source.current_snapshot_id() else source.read_appended(int(seen[0]))


def carry_forward(lake: Lake, cutoff: str = q3.CUTOFF, k: int = q3.K, codec: str = "ZSTD") -> VersionedTable:
    """Take the lines that are new in Bronze into Silver, and renew Gold from the sums kept for each order."""
    lines = lake.table("bronze", NAMESPACE, "lineitem")
    silver = lake.table("silver", NAMESPACE, "order_lines")
    sums = lake.table("silver", NAMESPACE, "order_revenue")
    gold = lake.table("gold", NAMESPACE, "q3_shipping_priority")
    new = _new_rows(lines, silver)
    if new is not None:
        orders = lake.table("silver", NAMESPACE, "building_orders").read().select("orderkey", "orderdate", "shippriority")
        rows = q3.shipped_lines(new, cutoff).join(orders, "orderkey").select(*ORDER_LINES_COLUMNS)
        _write(silver, rows, "append", codec, **{"seen-snapshot": lines.current_snapshot_id()})
    new = _new_rows(silver, sums)
    if new is not None:
        parts = new.groupBy(*q3.GROUP).agg(exact_sum("line_revenue").alias("line_revenue"))
        _write(sums, parts, "append", codec, **{"seen-snapshot": silver.current_snapshot_id()})
    if _noted(gold, "seen-snapshot")[:1] != [str(sums.current_snapshot_id())]:
        _write(gold, gold_from_order_lines(sums.read(), k), "overwrite", codec,
               **{"seen-snapshot": sums.current_snapshot_id()})
    return gold


def split_by_receipt(lines: DataFrame, starts: tuple[str, ...] = DELIVERY_STARTS) -> list[DataFrame]:
    """The lines of each delivery; those received before the first of ``starts`` are the first one."""
    days = [None, *map(q3.as_date, starts), None]
    received = F.col("receiptdate")
    return [lines.where((received >= F.lit(first) if first else F.lit(True)) & (received < F.lit(end) if end else F.lit(True)))
            for first, end in zip(days, days[1:])]


def incremental_refresh(spark: SparkSession, data_dir: str, lake_root: str | None = None, segment: str = q3.SEGMENT,
                        cutoff: str = q3.CUTOFF, k: int = q3.K) -> DataFrame:
    """Deliver the order lines in seven parts; Gold as it stood after each of them."""
    lake, feeds = open_lake(spark, lake_root, "deliveries"), read_order_feeds(spark, data_dir)
    if not lake.table("silver", NAMESPACE, "building_orders").exists():
        ingest_bronze(lake, feeds, tables=("customer", "orders"))
        build_segment_orders(lake, segment, cutoff)
    result = None
    for number, lines in enumerate(split_by_receipt(feeds["lineitem"]), 1):
        append_delivery(lake, lines, str(number))
        gold = carry_forward(lake, cutoff, k)
        part = gold.read(gold.current_snapshot_id()).select(
            F.lit(number).alias("delivery"), "orderkey", "revenue", "orderdate", "shippriority")
        result = part if result is None else result.unionByName(part)
    return result


# The expected answer: lines delivered so far, ranked anew for every delivery.
INCREMENTAL_REFRESH_SQL = """
WITH deliveries AS (
    SELECT CAST(n AS INTEGER) AS delivery, CASE WHEN n < 7 THEN DATE '1995-03-01' + to_months(CAST(n AS INTEGER)) END AS until
    FROM range(1, 8) t(n)
), sums AS (
    SELECT d.delivery, o.orderkey, o.orderdate, o.shippriority,
           sum(CAST(l.extendedprice AS DECIMAL(18, 2)) * (1 - CAST(l.discount AS DECIMAL(9, 4)))) AS revenue
    FROM deliveries d
    JOIN raw_lineitem l ON d.until IS NULL OR l.receiptdate < d.until
    JOIN raw_orders o ON o.orderkey = l.orderkey
    JOIN raw_customer c ON c.custkey = o.custkey
    WHERE c.mktsegment = 'BUILDING' AND o.orderdate < DATE '1995-03-15' AND l.shipdate > DATE '1995-03-15'
    GROUP BY ALL
)
SELECT delivery, orderkey, CAST(revenue AS DOUBLE) AS revenue, orderdate, shippriority FROM sums
QUALIFY row_number() OVER (PARTITION BY delivery
    ORDER BY revenue DESC NULLS LAST, orderdate, orderkey, shippriority) <= 10
"""
