"""Bronze -> Silver -> Gold pipeline for the shipping-priority answer.

* Bronze: each raw feed copied whole, repeats and NULLs included, plus the
  lineage columns ``_source`` (a label) and ``_ingested_at`` (one local
  timestamp per table write).
* Silver ``building_orders``: the segment's orders placed before the cutoff,
  joined to their customer. Silver ``order_lines``: their lines shipped after
  the cutoff, with the exact discounted revenue of each line.
* Gold ``q3_shipping_priority``: the k orders with the highest revenue.

Every table is written as a new version of a versioned table (see
``tierlake.sources.lake``), so a rerun replaces rather than appends and a
failed run leaves the previous version readable. Each step reads its inputs
back from the layer on disk, never from memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.money import exact_sum, round_half_up, to_double
from tierlake.operators.compare import set_and_bag_difference, set_difference_count
from tierlake.operators.ranking import revenue_order, top_k, top_k_per_group
from tierlake.plans import q3
from tierlake.session import new_work_dir
from tierlake.sources.lake import Lake, VersionedTable
from tierlake.sources.raw import ORDER_FEEDS, read_order_feeds, read_table

NAMESPACE = "tpch"
BRONZE_TABLES = ("customer", "orders", "lineitem")
LINEAGE = ("_source", "_ingested_at")
ORDER_LINES_COLUMNS = ["orderkey", "linenumber", "orderdate", "shippriority", "shipdate",
                       "extendedprice", "discount", "line_revenue"]


class ReconciliationError(RuntimeError):
    """Gold differs from the answer recomputed on the raw feeds."""


def open_lake(spark: SparkSession, root: str | None = None, purpose: str = "lake") -> Lake:
    """A lake at ``root``, or a fresh, empty one under the session's shared folder."""
    if root:
        return Lake(spark, root)
    return Lake(spark, new_work_dir(spark, purpose), fresh=True)


# ------------------------------------------------------------------ Bronze
def with_lineage(df: DataFrame, source_label: str) -> DataFrame:
    """Append the lineage columns: the source label and one ingest time per write."""
    return df.withColumns({"_source": F.lit(source_label),
                           "_ingested_at": F.localtimestamp()})


def ingest_bronze(lake: Lake, feeds: dict[str, DataFrame], source_label: str = "raw",
                  codec: str = "ZSTD", tables: tuple[str, ...] = BRONZE_TABLES) -> dict[str, int]:
    """Drop and rebuild each Bronze table from its feed, one append snapshot each.

    Returns the rows written per table, counted during the write.
    """
    written = {}
    for tbl in tables:
        metrics = lake.table("bronze", NAMESPACE, tbl).replace(
            with_lineage(feeds[tbl], source_label), codec)
        written[tbl] = int(metrics["added-records"])
    return written


def bronze_summary(lake: Lake, source_label: str = "raw",
                   tables: tuple[str, ...] = BRONZE_TABLES) -> DataFrame:
    """Rows, label and distinct ingest times of each Bronze table, read back from disk."""
    parts = []
    for tbl in tables:
        df = lake.table("bronze", NAMESPACE, tbl).read()
        parts.append(df.agg(F.count(F.lit(1)).alias("rows_cnt"),
                            F.coalesce(F.max("_source"), F.lit(source_label)).alias("_source"),
                            F.count_distinct("_ingested_at").alias("ingest_values"))
                     .select(F.lit(tbl).alias("tbl"), "rows_cnt", "_source", "ingest_values"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_bronze(lake: Lake, keep_lineage: bool = False,
                tables: tuple[str, ...] = BRONZE_TABLES) -> dict[str, DataFrame]:
    out = {}
    for tbl in tables:
        df = lake.table("bronze", NAMESPACE, tbl).read()
        out[tbl] = df if keep_lineage else df.drop(*LINEAGE)
    return out


# ------------------------------------------------------------------ Silver
def build_segment_orders(lake: Lake, segment: str = q3.SEGMENT, cutoff: str = q3.CUTOFF,
                         codec: str = "ZSTD") -> VersionedTable:
    bronze = read_bronze(lake, tables=("customer", "orders"))
    table = lake.table("silver", NAMESPACE, "building_orders")
    table.replace(q3.segment_orders(bronze["orders"], bronze["customer"], segment, cutoff), codec)
    return table


def build_order_lines(lake: Lake, cutoff: str = q3.CUTOFF, codec: str = "ZSTD") -> VersionedTable:
    """Lines shipped after the cutoff for the Silver segment orders (read back from disk)."""
    lines = lake.table("bronze", NAMESPACE, "lineitem").read()
    orders = lake.table("silver", NAMESPACE, "building_orders").read().select(
        "orderkey", "orderdate", "shippriority")
    df = q3.shipped_lines(lines, cutoff).join(orders, "orderkey").select(*ORDER_LINES_COLUMNS)
    table = lake.table("silver", NAMESPACE, "order_lines")
    table.replace(df, codec)
    return table


def order_lines_output(df: DataFrame) -> DataFrame:
    """The order-lines table with the exact line revenue given as double."""
    return df.withColumn("line_revenue", to_double("line_revenue"))


# -------------------------------------------------------------------- Gold
def gold_from_order_lines(order_lines: DataFrame, k: int = q3.K) -> DataFrame:
    groups = order_lines.groupBy(*q3.GROUP).agg(exact_sum("line_revenue").alias("revenue"))
    return top_k(groups, revenue_order(), k).select(
        "orderkey", to_double("revenue").alias("revenue"), "orderdate", "shippriority")


def build_gold(lake: Lake, k: int = q3.K, codec: str = "ZSTD") -> VersionedTable:
    lines = lake.table("silver", NAMESPACE, "order_lines").read()
    table = lake.table("gold", NAMESPACE, "q3_shipping_priority")
    table.replace(gold_from_order_lines(lines, k), codec)
    return table


# --------------------------------------------------------------- checks
def rounded(df: DataFrame) -> DataFrame:
    return df.select("orderkey", round_half_up("revenue", 2).alias("revenue"), "orderdate",
                     "shippriority")


def reconcile(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """diff_rows between two Q3 answers after rounding revenue to cents."""
    return set_difference_count(rounded(expected), rounded(actual), "diff_rows")


def reconcile_gold_with_feeds(lake: Lake, feeds: dict[str, DataFrame], segment: str = q3.SEGMENT,
                              cutoff: str = q3.CUTOFF, k: int = q3.K) -> DataFrame:
    expected = q3.shipping_priority(feeds["customer"], feeds["orders"], feeds["lineitem"],
                                    segment, cutoff, k)
    actual = lake.table("gold", NAMESPACE, "q3_shipping_priority").read()
    return reconcile(expected, actual)


def layer_row_counts(lake: Lake) -> DataFrame:
    """One labelled row count per table of the three layers, read back from disk."""
    names = [("bronze", t) for t in BRONZE_TABLES] + [
        ("silver", "building_orders"), ("silver", "order_lines"), ("gold", "q3_shipping_priority")]
    parts = [lake.table(layer, NAMESPACE, t).read()
             .agg(F.count(F.lit(1)).alias("rows_cnt"))
             .select(F.lit(f"{layer}.{t}").alias("tbl"), "rows_cnt") for layer, t in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("tbl")


def control_totals_of(df: DataFrame, amount: str = "line_revenue") -> DataFrame:
    """Row count and exact sum rounded to cents, the totals taken around a change."""
    return df.agg(F.count(F.lit(1)).alias("rows_cnt"),
                  to_double(round_half_up(exact_sum(amount), 2)).alias("revenue"))


def refresh(lake: Lake, feeds: dict[str, DataFrame], segment: str = q3.SEGMENT,
            cutoff: str = q3.CUTOFF, k: int = q3.K, codec: str = "ZSTD",
            source_label: str = "raw", reports: bool = True) -> DataFrame:
    """Rebuild all layers, fail on any Gold/source difference, then write the reports."""
    ingest_bronze(lake, feeds, source_label, codec)
    build_segment_orders(lake, segment, cutoff, codec)
    build_order_lines(lake, cutoff, codec)
    gold = build_gold(lake, k, codec)
    diff = reconcile_gold_with_feeds(lake, feeds, segment, cutoff, k).first()["diff_rows"]
    if diff != 0:
        raise ReconciliationError(f"Gold differs from the source answer in {diff} rows")
    if reports:
        from tierlake.plans.catalog import write_lake_reports
        write_lake_reports(lake)
    return gold.read()


# ------------------------------------------------------------------ jobs
def medallion_refresh(spark: SparkSession, data_dir: str, lake_root: str | None = None,
                      segment: str = q3.SEGMENT, cutoff: str = q3.CUTOFF, k: int = q3.K,
                      codec: str = "ZSTD") -> DataFrame:
    """Rebuild Bronze, Silver and Gold from the raw feeds, check, report; return Gold."""
    lake = open_lake(spark, lake_root, "medallion")
    return refresh(lake, read_order_feeds(spark, data_dir), segment, cutoff, k, codec)


def bronze_ingest(spark: SparkSession, data_dir: str, lake_root: str | None = None,
                  source_label: str = "raw", codec: str = "ZSTD") -> DataFrame:
    """Copy the three raw feeds into Bronze; one summary row per table."""
    lake = open_lake(spark, lake_root, "bronze")
    ingest_bronze(lake, read_order_feeds(spark, data_dir), source_label, codec)
    return bronze_summary(lake, source_label)


def _silver_lake(spark: SparkSession, data_dir: str, segment: str, cutoff: str,
                 codec: str = "ZSTD", lines: bool = True) -> Lake:
    lake = open_lake(spark, None, "silver")
    tables = BRONZE_TABLES if lines else ("customer", "orders")
    ingest_bronze(lake, read_order_feeds(spark, data_dir), codec=codec, tables=tables)
    build_segment_orders(lake, segment, cutoff, codec)
    if lines:
        build_order_lines(lake, cutoff, codec)
    return lake


def silver_segment_orders(spark: SparkSession, data_dir: str, segment: str = q3.SEGMENT,
                          cutoff: str = q3.CUTOFF) -> DataFrame:
    lake = _silver_lake(spark, data_dir, segment, cutoff, lines=False)
    return lake.table("silver", NAMESPACE, "building_orders").read()


def silver_order_lines(spark: SparkSession, data_dir: str, segment: str = q3.SEGMENT,
                       cutoff: str = q3.CUTOFF) -> DataFrame:
    lake = _silver_lake(spark, data_dir, segment, cutoff)
    return order_lines_output(lake.table("silver", NAMESPACE, "order_lines").read())


def gold_shipping_priority(spark: SparkSession, data_dir: str, segment: str = q3.SEGMENT,
                           cutoff: str = q3.CUTOFF, k: int = q3.K) -> DataFrame:
    lake = _silver_lake(spark, data_dir, segment, cutoff)
    return build_gold(lake, k).read()


def q3_bronze(spark: SparkSession, data_dir: str, segment: str = q3.SEGMENT,
              cutoff: str = q3.CUTOFF, k: int = q3.K) -> DataFrame:
    """Q3 on the Bronze tables as written to disk; lineage columns play no part."""
    lake = open_lake(spark, None, "bronze")
    ingest_bronze(lake, read_order_feeds(spark, data_dir))
    b = read_bronze(lake)
    return q3.shipping_priority(b["customer"], b["orders"], b["lineitem"], segment, cutoff, k)


def reconcile_gold(spark: SparkSession, data_dir: str, segment: str = q3.SEGMENT,
                   cutoff: str = q3.CUTOFF, k: int = q3.K) -> DataFrame:
    """diff_rows between Gold as written and Q3 recomputed on the raw feeds."""
    lake = _silver_lake(spark, data_dir, segment, cutoff)
    build_gold(lake, k)
    return reconcile_gold_with_feeds(lake, read_order_feeds(spark, data_dir), segment, cutoff, k)


def row_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = open_lake(spark, None, "medallion")
    refresh(lake, read_order_feeds(spark, data_dir), reports=False)
    return layer_row_counts(lake)


def control_totals(spark: SparkSession, data_dir: str, segment: str = q3.SEGMENT,
                   cutoff: str = q3.CUTOFF) -> DataFrame:
    lake = _silver_lake(spark, data_dir, segment, cutoff)
    return control_totals_of(lake.table("silver", NAMESPACE, "order_lines").read())


def reconcile_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set and bag differences between each raw feed and its Bronze copy."""
    feeds = read_order_feeds(spark, data_dir)
    lake = open_lake(spark, None, "bronze")
    ingest_bronze(lake, feeds)
    bronze = read_bronze(lake)
    parts = [set_and_bag_difference(feeds[t], bronze[t]).select(
        F.lit(t).alias("tbl"), "set_diff", "bag_diff") for t in BRONZE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_all_segments(spark: SparkSession, data_dir: str, cutoff: str = q3.CUTOFF,
                           k: int = q3.K) -> DataFrame:
    """Layered Gold against the direct answer for every segment value, in one pass.

    Silver and Gold are built for all segments at once (the segment is a
    column), so the job's cost does not grow with the number of segments.
    """
    feeds = read_order_feeds(spark, data_dir)
    lake = open_lake(spark, None, "segments")
    ingest_bronze(lake, feeds)
    b = read_bronze(lake)
    orders = b["orders"].where(F.col("orderdate") < F.lit(q3.as_date(cutoff))).select(
        "orderkey", "custkey", "orderdate", "shippriority")
    customers = b["customer"].where(F.col("mktsegment").isNotNull()).select("custkey", "mktsegment")
    seg_orders = lake.table("silver", NAMESPACE, "segment_orders")
    seg_orders.replace(orders.join(customers, "custkey"))
    seg_lines = lake.table("silver", NAMESPACE, "segment_order_lines")
    seg_lines.replace(q3.shipped_lines(b["lineitem"], cutoff).join(
        seg_orders.read().select("orderkey", "mktsegment", "orderdate", "shippriority"),
        "orderkey"))
    groups = seg_lines.read().groupBy("mktsegment", *q3.GROUP).agg(
        exact_sum("line_revenue").alias("revenue"))
    gold = lake.table("gold", NAMESPACE, "q3_all_segments")
    gold.replace(top_k_per_group(groups, ["mktsegment"], revenue_order(), k).select(
        "mktsegment", "orderkey", to_double("revenue").alias("revenue"), "orderdate",
        "shippriority"))
    expected = q3.shipping_priority_all_segments(feeds["customer"], feeds["orders"],
                                                 feeds["lineitem"], cutoff, k)

    def tagged(df: DataFrame, side: int) -> DataFrame:
        return df.select("mktsegment", "orderkey", round_half_up("revenue", 2).alias("revenue"),
                         "orderdate", "shippriority").distinct().withColumn("_side", F.lit(side))

    both = tagged(expected, 0).unionByName(tagged(gold.read(), 1))
    per_row = both.groupBy("mktsegment", "orderkey", "revenue", "orderdate", "shippriority").agg(
        F.count(F.lit(1)).alias("sides"))
    diffs = per_row.where(F.col("sides") == 1).groupBy("mktsegment").agg(
        F.count(F.lit(1)).alias("diff_rows"))
    segments = feeds["customer"].where(F.col("mktsegment").isNotNull()).select("mktsegment").distinct()
    return segments.join(diffs, "mktsegment", "left").select(
        "mktsegment", F.coalesce("diff_rows", F.lit(0)).cast("long").alias("diff_rows"))


def bronze_demo_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Bronze table's rows, snapshots in its current lineage, and whether files back it."""
    from tierlake.plans.catalog import list_data_files
    lake = open_lake(spark, None, "bronze")
    ingest_bronze(lake, read_order_feeds(spark, data_dir))
    rows = []
    for tbl in BRONZE_TABLES:
        t = lake.table("bronze", NAMESPACE, tbl)
        data_paths = t.data_paths()
        files = list_data_files(spark, data_paths).count()
        rows_cnt = t.read().count()
        rows.append((tbl, rows_cnt, len(t.ancestry()), files > 0))
    return spark.createDataFrame(rows, "tbl string, rows_cnt bigint, snapshots bigint, "
                                       "has_files boolean")


def ship_month(c: str = "shipdate"):
    return F.date_format(F.col(c), "yyyy-MM")


def bronze_lineitem_partitioned(spark: SparkSession, data_dir: str,
                                source_label: str = "raw", codec: str = "ZSTD") -> DataFrame:
    """Bronze lines stored partitioned by ship month; rows per partition."""
    lake = open_lake(spark, None, "bronze")
    lines = with_lineage(read_table(spark, data_dir, ORDER_FEEDS["lineitem"]), source_label)
    table = lake.table("bronze", NAMESPACE, "lineitem")
    table.replace(lines.withColumn("ship_month", ship_month()), codec, partition_by=["ship_month"])
    return table.read().groupBy("ship_month").agg(F.count(F.lit(1)).alias("rows_cnt"))


def compact(table: VersionedTable, target_file_bytes: int = 128 * 1024 * 1024) -> dict:
    """Rewrite the current data into files of about ``target_file_bytes`` each.

    ``coalesce`` merges input partitions without a shuffle; each output task
    reads about one target file's worth of input and writes one file.
    """
    from tierlake.plans.catalog import list_data_files
    spark = table.spark
    before = table.data_paths()
    stats = list_data_files(spark, before).agg(
        F.count(F.lit(1)).alias("files"), F.sum("file_size_in_bytes").alias("bytes")).first()
    files_before, total = stats["files"], stats["bytes"] or 0
    n = max(1, min(files_before, -(-total // target_file_bytes)))
    table.commit(table.read().coalesce(n), event="overwrite",
                 summary={"compacted-from-files": files_before})
    return {"files_before": files_before, "target_files": n}


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact Bronze lineitem and prove the rows did not change."""
    from tierlake.plans.catalog import list_data_files
    lake = open_lake(spark, None, "bronze")
    ingest_bronze(lake, read_order_feeds(spark, data_dir), tables=("lineitem",))
    table = lake.table("bronze", NAMESPACE, "lineitem")
    first = table.current_snapshot_id()
    compact(table)
    files_before = list_data_files(spark, table.data_paths(first)).count()
    files_after = list_data_files(
        spark, table.data_paths()).count()
    diff = set_and_bag_difference(table.read(first), table.read())
    return diff.select(F.col("left_rows").alias("rows_before"),
                       F.col("right_rows").alias("rows_after"),
                       (F.col("bag_diff") == 0).alias("same_rows"),
                       F.lit(files_before).cast("long").alias("files_before"),
                       F.lit(files_after).cast("long").alias("files_after"))


def full_refresh(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Load Bronze orders twice; the table holds one copy and a fresh one-snapshot lineage."""
    lake = open_lake(spark, None, "bronze")
    feeds = read_order_feeds(spark, data_dir)
    for _ in range(runs):
        ingest_bronze(lake, feeds, tables=("orders",))
    table = lake.table("bronze", NAMESPACE, "orders")
    chain = table.ancestry()
    has_parent = table.parent_of(chain[0]) is not None
    return table.read().agg(F.count(F.lit(1)).alias("rows_cnt")).select(
        "rows_cnt", F.lit(len(chain)).cast("long").alias("snapshots"),
        F.lit(has_parent).alias("has_parent"))




# Expected answers stated as SQL for DuckDB over the raw tables, used by the tests.
BRONZE_INGEST_SQL = """
SELECT 'customer' AS tbl, count(*) AS rows_cnt, 'raw' AS _source, CAST(1 AS BIGINT) AS ingest_values
FROM raw_customer
UNION ALL SELECT 'orders', count(*), 'raw', 1 FROM raw_orders
UNION ALL SELECT 'lineitem', count(*), 'raw', 1 FROM raw_lineitem
"""

BRONZE_DEMO_REPORT_SQL = """
SELECT 'customer' AS tbl, count(*) AS rows_cnt, CAST(1 AS BIGINT) AS snapshots,
       count(*) > 0 AS has_files FROM raw_customer
UNION ALL SELECT 'orders', count(*), 1, count(*) > 0 FROM raw_orders
UNION ALL SELECT 'lineitem', count(*), 1, count(*) > 0 FROM raw_lineitem
"""

FULL_REFRESH_SQL = """
SELECT count(*) AS rows_cnt, CAST(1 AS BIGINT) AS snapshots, false AS has_parent FROM raw_orders
"""

RECONCILE_ALL_SEGMENTS_SQL = """
SELECT DISTINCT mktsegment, CAST(0 AS BIGINT) AS diff_rows FROM raw_customer
WHERE mktsegment IS NOT NULL
"""

BRONZE_LINEITEM_PARTITIONED_SQL = """
SELECT strftime(shipdate, '%Y-%m') AS ship_month, count(*) AS rows_cnt FROM raw_lineitem
GROUP BY 1
"""
