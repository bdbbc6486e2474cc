"""The lake's own history: its snapshots after a series of changes, and the outcome of every changing statement."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators.merge import delete_where, merge_update
from tierlake.plans import q3
from tierlake.plans.evolution import delete_predicate
from tierlake.plans.medallion import (
    BRONZE_TABLES, NAMESPACE, build_order_lines, build_segment_orders, ingest_bronze, open_lake, refresh)
from tierlake.plans.quality import trusted_orders
from tierlake.sources.lake import Lake, VersionedTable
from tierlake.sources.raw import read_order_feeds
from tierlake.sources.runlog import RunLog

LAYER_TABLES = [*[("bronze", name) for name in BRONZE_TABLES], ("silver", "building_orders"), ("silver", "order_lines"),
                ("gold", "q3_shipping_priority")]


def table_versions(table: VersionedTable, name: str) -> DataFrame:
    """Every readable snapshot of a table, with its rows and its place in the lineage."""
    rows, number = table.snapshots(), {None: None}
    number |= {row["snapshot_id"]: n for n, row in enumerate(rows, 1)}
    lineage, current, spark = set(table.ancestry()), table.current_snapshot_id(), table.spark
    listed = spark.createDataFrame(
        [(name, number[r["snapshot_id"]], number.get(r["parent_id"]), r["event"], r["committed_at"],
          r["snapshot_id"] == current, r["snapshot_id"] in lineage) for r in rows],
        "tbl string, version bigint, parent_version bigint, operation string, committed_at timestamp, "
        "is_current boolean, is_current_ancestor boolean")
    counts = reduce(DataFrame.unionByName, [
        table.read(r["snapshot_id"]).agg(F.count("*").alias("rows_cnt")).withColumn("version", F.lit(number[r["snapshot_id"]]))
        for r in rows])
    return listed.join(counts, "version").select(
        "tbl", "version", "parent_version", "operation", "committed_at", "rows_cnt", "is_current", "is_current_ancestor")


def lake_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All snapshots of a refreshed lake whose order lines were deleted from, rolled back, and deleted from again."""
    lake = open_lake(spark, None, "history")
    refresh(lake, read_order_feeds(spark, data_dir), reports=False)
    lines = lake.table("silver", NAMESPACE, "order_lines")
    first = lines.current_snapshot_id()
    delete_where(lines, delete_predicate())
    lines.rollback(first)
    delete_where(lines, F.col("shipdate") >= F.lit(q3.as_date("1995-06-01")))
    return reduce(DataFrame.unionByName, [
        table_versions(lake.table(layer, NAMESPACE, name), f"{layer}.{name}") for layer, name in LAYER_TABLES])


class ChangeLog:
    """Runs changing statements one after the other and notes how each went, also in the lake's run log."""

    def __init__(self, lake: Lake):
        self.lake, self.runs, self.steps = lake, RunLog(lake.spark, f"{lake.root}/_runs"), []

    def run(self, table: VersionedTable, operation: str, change: Callable[[], int | None]) -> None:
        """Make a change that returns the rows it changed; a failure is noted and doesn't stop those that follow."""
        step = (len(self.steps) + 1, table.name, operation)
        try:
            with self.runs.run(f"{operation}-{table.name}", f"{operation.upper()} {table.qualified_name}") as entry:
                entry["rows"] = change() or 0
            self.steps.append((*step, "FINISHED", entry["rows"], None))
        except Exception as error:  # whatever the cause, it is part of the log
            self.steps.append((*step, "FAILED", 0, f"{type(error).__name__}: {error}"))
        self.runs.flush()

    def frame(self) -> DataFrame:
        return self.lake.spark.createDataFrame(
            self.steps, "step int, tbl string, operation string, state string, changed_rows bigint, error string")


def deleted_rows(table: VersionedTable, predicate: Column) -> int:
    """Delete rows and return how many went."""
    return table.read().count() - delete_where(table, predicate)


def lake_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of a column added, two merges (the first from a source with repeated keys), a delete and a rollback."""
    lake, feeds = open_lake(spark, None, "changes"), read_order_feeds(spark, data_dir)
    ingest_bronze(lake, feeds)
    orders, lines = build_segment_orders(lake), build_order_lines(lake)
    first, log, assigned = lines.current_snapshot_id(), ChangeLog(lake), {"orderpriority": "orderpriority"}
    log.run(orders, "add_column", lambda: orders.add_column("orderpriority", "string"))
    for source in (feeds["orders"], trusted_orders(feeds["orders"])[0]):
        log.run(orders, "merge", lambda: merge_update(orders, source, "orderkey", assigned).updated_rows)
    log.run(lines, "delete", lambda: deleted_rows(lines, delete_predicate()))
    log.run(lines, "rollback", lambda: lines.rollback(first))
    return log.frame()
