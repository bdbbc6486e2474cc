"""Structured Streaming jobs for the incremental feeds.

* ``stream_lines_to_bronze``: raw order lines appended to Bronze lineitem
  with lineage columns. Each micro-batch is one appending commit that names
  its stream and batch id, so a restart neither loses nor repeats rows, and
  Silver reads the streamed lines like any others.
* ``stream_change_counts``: changes per hour of change time and op, with
  changes that arrive more than a day late set aside. Each micro-batch
  writes its partial counts and late rows under a folder named by its batch
  id (overwritten on a replay), so results are exactly once; the final
  counts sum the partials.
* ``stream_orders_upsert``: the change feed merged into the current orders
  micro-batch by micro-batch, merge-on-read. Each batch writes its per-key
  winning changes under its batch id; the table keeps, per order, the rank
  (changed_at, received_at, change_id) of the change it reflects and a
  tombstone for deletes, so an older change arriving late never overwrites a
  newer one. Compaction folds pending batches into a new base version and
  records the last folded batch id, so replays after a restart are skipped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.text import normalized_lower
from tierlake.operators.changes import (
    BASE_COLUMNS, CHANGE_VALUES, ORDER_COLUMNS, classify_changes, latest_changes)
from tierlake.plans.medallion import NAMESPACE, open_lake, with_lineage
from tierlake.sources.lake import Lake, VersionedTable
from tierlake.sources.raw import SCHEMAS

LATE_AFTER = "INTERVAL 24 HOURS"


def read_feed_stream(spark: SparkSession, folder: str, name: str, pattern: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of feed ``name`` in ``folder``.

    Without ``pattern`` the feed is ``<name>.parquet``, one file or a folder of
    part files; with it, all files that match. Files are picked up as they
    appear; each is read once, tracked by the query's checkpoint.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if pattern:
        return reader.option("pathGlobFilter", pattern).parquet(folder)
    # Spark streams from a single file only if a glob names it, so the last letter is written as one.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


# ------------------------------------------------------------- ingest
def append_batch(table: VersionedTable, stream: str, source_label: str):
    """A handler that commits each micro-batch of ``stream`` once, also if Spark repeats it."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        summaries = [row["summary"] or {} for row in table.log()]
        if any(s.get("stream") == stream and int(s["batch"]) >= batch_id for s in summaries):
            return
        table.commit(with_lineage(batch, source_label), event="append",
                     summary={"stream": stream, "batch": batch_id})
    return handle


def stream_lines_to_bronze(lines: DataFrame, lake: Lake, checkpoint: str,
                           source_label: str = "raw", codec: str = "ZSTD") -> None:
    """Append every micro-batch of lines to the lake's Bronze lineitem; run until caught up.

    Keep the checkpoint as long as the table: it names the stream in the table's log.
    """
    table = lake.table("bronze", NAMESPACE, "lineitem")
    if not table.exists():
        empty = lake.spark.createDataFrame([], lines.schema)
        table.replace(with_lineage(empty, source_label), codec)
    query = (lines.writeStream.foreachBatch(append_batch(table, checkpoint, source_label))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def bronze_stream_ingest(spark: SparkSession, data_dir: str, root: str | None = None,
                         source_label: str = "raw") -> DataFrame:
    lake = open_lake(spark, root, "stream-bronze")
    stream_lines_to_bronze(read_feed_stream(spark, data_dir, "raw_lineitem"), lake,
                           f"{lake.root}/_checkpoints/bronze_lineitem", source_label)
    return lake.table("bronze", NAMESPACE, "lineitem").read()


# ------------------------------------------------------------- counts
def _count_batch(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        late = F.col("received_at") > F.col("changed_at") + F.expr(LATE_AFTER)
        flagged = batch.withColumn("_late", late)
        (flagged.where("_late").drop("_late").write.mode("overwrite")
         .parquet(f"{root}/late_changes/batch={batch_id}"))
        (flagged.where(~F.col("_late"))
         .groupBy(F.window("changed_at", "1 hour").start.alias("window_start"),
                  normalized_lower("op").alias("op"))
         .agg(F.count(F.lit(1)).alias("changes"))
         .write.mode("overwrite").parquet(f"{root}/change_counts/batch={batch_id}"))
    return handle


def stream_change_counts(changes: DataFrame, root: str) -> None:
    query = (changes.writeStream.foreachBatch(_count_batch(root))
             .option("checkpointLocation", f"{root}/_checkpoints/change_counts")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def change_counts_of(spark: SparkSession, root: str) -> DataFrame:
    """Final counts per (window_start, op): the sum of every batch's partial counts."""
    partial = spark.read.schema(
        "window_start timestamp_ntz, op string, changes bigint, batch int").parquet(
        f"{root}/change_counts")
    return partial.groupBy("window_start", "op").agg(F.sum("changes").cast("long").alias("changes"))


def change_counts_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    from tierlake.session import new_work_dir
    root = root or new_work_dir(spark, "stream-counts")
    stream_change_counts(read_feed_stream(spark, data_dir, "order_changes"), root)
    return change_counts_of(spark, root)


# ------------------------------------------------------------- upsert
STATE_TABLE = ("silver", "tpch", "orders_current_state")
RANK_TYPE = "struct<changed_at:timestamp_ntz,received_at:timestamp_ntz,change_id:bigint>"
WINNER_COLUMNS = ["orderkey", "op", *CHANGE_VALUES, "rank"]
WINNER_SCHEMA = (f"orderkey bigint, op string, orderstatus string, orderpriority string, "
                 f"totalprice double, shippriority int, rank {RANK_TYPE}")


def initial_state(start: DataFrame) -> DataFrame:
    """Trusted start rows: no change applied yet, not deleted."""
    rank = F.lit(None).cast(RANK_TYPE)
    return start.select(*ORDER_COLUMNS, *[F.col(c).alias(f"base_{c}") for c in BASE_COLUMNS],
                        rank.alias("rank"), F.lit(False).alias("deleted"))


def merge_changes(state: DataFrame, winners: DataFrame) -> DataFrame:
    """Apply each key's winning change where it is newer than the state's."""
    w = winners.select("orderkey", F.col("op").alias("_op"), F.col("rank").alias("_rank"),
                       *[F.col(c).alias(f"_new_{c}") for c in CHANGE_VALUES])
    j = state.join(w, "orderkey", "full_outer")
    newer = F.col("_op").isNotNull() & (F.col("rank").isNull() | (F.col("_rank") > F.col("rank")))
    cols = []
    for c in ORDER_COLUMNS:
        if c == "orderkey":
            cols.append(F.col(c))
        elif c in CHANGE_VALUES:
            cols.append(F.when(newer, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(f"base_{c}").alias(c))
    return j.select(
        *cols, *[F.col(f"base_{c}") for c in BASE_COLUMNS],
        F.when(newer, F.col("_rank")).otherwise(F.col("rank")).alias("rank"),
        F.when(newer, F.col("_op") == "delete").otherwise(F.coalesce("deleted", F.lit(False)))
        .alias("deleted"))


def _deltas_path(lake: Lake) -> str:
    return f"{lake.root}/silver/tpch/orders_current_changes"


def _folded_batch(lake: Lake) -> int:
    """The highest batch id already folded into the base version (-1 when none)."""
    folded = [int(r["summary"]["folded-batch"]) for r in lake.table(*STATE_TABLE).log()
              if r["summary"] and "folded-batch" in r["summary"]]
    return max(folded, default=-1)


def _upsert_batch(lake: Lake):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= _folded_batch(lake):
            return
        classified = classify_changes(batch)
        (classified.where(F.col("reason") != "ok").write.mode("overwrite")
         .parquet(f"{lake.root}/_quarantine/order_changes/batch={batch_id}"))
        winners = latest_changes(classified.where(F.col("reason") == "ok").drop("reason"))
        (winners.select(*WINNER_COLUMNS).write.mode("overwrite")
         .parquet(f"{_deltas_path(lake)}/batch={batch_id}"))
    return handle


def pending_winners(lake: Lake) -> DataFrame:
    """Latest change per key over the batches not yet folded into the base version.

    Each batch wrote only its own per-key winners; picking the latest across
    batches is a ``max_by`` with partial aggregation, independent of arrival
    order.
    """
    spark = lake.spark
    try:
        deltas = spark.read.schema(WINNER_SCHEMA + ", batch bigint").parquet(_deltas_path(lake))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        deltas = spark.createDataFrame([], WINNER_SCHEMA + ", batch bigint")
    deltas = deltas.where(F.col("batch") > F.lit(_folded_batch(lake)))
    payload = F.struct("op", *CHANGE_VALUES, "rank")
    return deltas.groupBy("orderkey").agg(F.max_by(payload, F.col("rank")).alias("w")).select(
        "orderkey", "w.op", *[F.col(f"w.{c}").alias(c) for c in CHANGE_VALUES], "w.rank")


def stream_orders_upsert(lake: Lake, start: DataFrame, changes: DataFrame) -> None:
    """Merge the change feed into the current orders, one micro-batch at a time.

    Merge-on-read: a micro-batch writes only its own per-key winners under a
    folder named by its batch id (a replay overwrites the same folder), so its
    cost grows with the batch, not with the table. Readers fold the pending
    winners into the base version; ``compact_orders_state`` makes that fold
    the new base version.
    """
    table = lake.table(*STATE_TABLE)
    if not table.exists():
        table.replace(initial_state(start))
    query = (changes.writeStream.foreachBatch(_upsert_batch(lake))
             .option("checkpointLocation", f"{lake.root}/_checkpoints/orders_upsert")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def compact_orders_state(lake: Lake) -> None:
    """Fold every pending batch into a new base version of the current orders."""
    spark = lake.spark
    table = lake.table(*STATE_TABLE)
    try:
        batches = spark.read.schema("orderkey bigint, batch bigint").parquet(_deltas_path(lake))
        last = batches.agg(F.max("batch")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    if last is None or last <= _folded_batch(lake):
        return
    table.commit(merge_changes(table.read(), pending_winners(lake)), event="overwrite",
                 summary={"folded-batch": last})


def current_orders_from_state(lake: Lake) -> DataFrame:
    merged = merge_changes(lake.table(*STATE_TABLE).read(), pending_winners(lake))
    return merged.where(~F.col("deleted")).select(*ORDER_COLUMNS)


def orders_cdc_stream_upsert(spark: SparkSession, data_dir: str,
                             root: str | None = None) -> DataFrame:
    from tierlake.plans.quality import trusted_orders
    from tierlake.session import new_work_dir
    from tierlake.sources.raw import read_table
    lake = Lake(spark, root) if root else Lake(spark, new_work_dir(spark, "stream-cdc"), fresh=True)
    start, _ = trusted_orders(read_table(spark, data_dir, "raw_orders"))
    stream_orders_upsert(lake, start, read_feed_stream(spark, data_dir, "order_changes"))
    compact_orders_state(lake)
    return current_orders_from_state(lake)


# Expected answer stated as SQL for DuckDB over order_changes, used by the tests.
CHANGE_COUNTS_SQL = r"""
SELECT time_bucket(INTERVAL 1 HOUR, changed_at) AS window_start,
       lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS op, count(*) AS changes
FROM order_changes WHERE NOT received_at > changed_at + INTERVAL 24 HOURS
GROUP BY 1, 2
"""
