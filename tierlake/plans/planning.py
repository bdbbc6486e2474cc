"""Reports for running a lake: how fresh its tables are, and how its storage grows from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.operators.growth import effective_removals, subtree_sums, visible_totals
from tierlake.operators.lineage import current_ancestors, snapshot_rows, table_heads
from tierlake.session import new_work_dir
from tierlake.sources.raw import read_table


# ---------------------------------------------------------- freshness
def reachable_inputs(inputs: DataFrame) -> DataFrame:
    """(table_id, source_id) for every table that another is built from, directly or over others.

    Each round follows one more link from the pairs found last, so shared
    inputs are followed once for each table and cycles end. Every round is
    written to the shared folder.
    """
    spark, folder, number = inputs.sparkSession, new_work_dir(inputs.sparkSession, "inputs"), 0
    links = inputs.select("table_id", F.col("input_id").alias("source_id")).distinct()
    links.write.parquet(f"{folder}/round=0")
    next_link = links.toDF("source_id", "further")
    while True:
        found = spark.read.parquet(folder)
        last = found.where(F.col("round") == number)
        if last.isEmpty():
            return found.drop("round")
        number += 1
        (last.join(next_link, "source_id").select("table_id", F.col("further").alias("source_id")).distinct()
         .join(found, ["table_id", "source_id"], "left_anti").write.parquet(f"{folder}/round={number}"))


def layer_freshness_of(catalog: DataFrame, events: DataFrame, inputs: DataFrame) -> DataFrame:
    """Age of every live table's current snapshot, and when its Bronze sources were last ingested.

    A table is stale when one of its sources was ingested after its snapshot was made.
    """
    made = snapshot_rows(events).groupBy("table_id", "snapshot_id").agg(
        F.min_by(F.struct("event", "committed_at"), "seq").alias("made")).select("table_id", "snapshot_id", "made.*")
    flagged, _ = current_ancestors(events)
    path = flagged.where("is_current_ancestor").select("table_id", F.col("node").alias("snapshot_id"))
    ingested = made.where(F.col("event").isin("append", "overwrite")).join(path, ["table_id", "snapshot_id"]).groupBy(
        "table_id").agg(F.max("committed_at").alias("ingested_at"))
    heads = table_heads(events).where(F.col("last_event") != "drop").select("table_id", F.col("current_id").alias("snapshot_id"))
    live = catalog.join(heads, "table_id").join(made, ["table_id", "snapshot_id"], "left").select(
        "table_id", "layer", F.concat_ws(".", "layer", "namespace", "table_name").alias("tbl"),
        F.col("committed_at").alias("snapshot_at"))
    bronze = live.where(F.col("layer") == "bronze").join(ingested, "table_id", "left").select(
        F.col("table_id").alias("source_id"), "ingested_at")
    itself = live.select("table_id", F.col("table_id").alias("source_id"))
    sources = reachable_inputs(inputs).unionByName(itself).distinct().join(bronze, "source_id").groupBy("table_id").agg(
        F.count("*").alias("sources"), F.min("ingested_at").alias("oldest_ingest"), F.max("ingested_at").alias("newest_ingest"))
    latest = events.agg(F.max("committed_at").alias("latest"))  # one row
    age = F.expr("(unix_micros(latest) - unix_micros(snapshot_at)) div 1000000")
    return live.join(sources, "table_id", "left").join(F.broadcast(latest)).select(
        "table_id", "tbl", "snapshot_at", age.alias("age_sec"), F.coalesce("sources", F.lit(0)).cast("long").alias("sources"),
        "oldest_ingest", "newest_ingest",
        F.coalesce((F.col("newest_ingest") > F.col("snapshot_at")) & (F.col("layer") != "bronze"), F.lit(False)).alias("stale"))


# ------------------------------------------------------------- storage
def storage_trend_of(catalog: DataFrame, events: DataFrame, files: DataFrame) -> DataFrame:
    """Tables, files, rows and bytes of each layer at the end of every day, days without commits included.

    A table's state lasts from the day of a commit to the day of the next one
    with a higher number. Each change is added on its first day and taken off
    again on the day it ends, so a day's totals are a running sum and no table
    is repeated for every day.
    """
    day = F.to_date("committed_at").alias("day")
    ends = events.groupBy("table_id", day).agg(F.max(F.struct("seq", "event", "snapshot_id")).alias("last"))
    so_far = Window.partitionBy("table_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = ends.select("table_id", "day", F.max("last").over(so_far).alias("last"))  # clocks may have gone back
    states = states.select("table_id", "day", F.lead("day").over(Window.partitionBy("table_id").orderBy("day")).alias("until"),
                           "last.event", "last.snapshot_id").where(F.col("event") != "drop")
    totals = visible_totals(events, files).groupBy("table_id", "snapshot_id").agg(
        *[F.first(name).alias(name) for name in ("files", "rows_cnt", "bytes")])
    states = states.join(totals, ["table_id", "snapshot_id"], "left").join(catalog.select("table_id", "layer"), "table_id")
    values = {"tables": F.lit(1), **{name: F.coalesce(name, F.lit(0)) for name in ("files", "rows_cnt", "bytes")}}
    begin = states.select("layer", "day", *[value.cast("long").alias(name) for name, value in values.items()])
    end = states.where("until is not null").select(
        "layer", F.col("until").alias("day"), *[(-value).cast("long").alias(name) for name, value in values.items()])
    calendar = events.select(day).agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    days = calendar.join(F.broadcast(catalog.select("layer").distinct()))  # a row for each day and layer
    changes = begin.unionByName(end).unionByName(
        days.select("layer", "day", *[F.lit(0).cast("long").alias(name) for name in values])).groupBy("layer", "day").agg(
        *[F.sum(name).alias(name) for name in values])
    running = Window.partitionBy("layer").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select("day", "layer", *[F.sum(name).over(running).alias(name) for name in values])


# -------------------------------------------------------------- expiry
def expired_snapshots_of(events: DataFrame, files: DataFrame, retention_days: int = 7) -> DataFrame:
    """Per table: snapshots to expire, and the files and bytes that only they show.

    A snapshot expires when it is outside the current one's lineage and older
    than the retention period, counted back from the latest commit. How many
    remaining and expired snapshots show a file follows from their numbers in
    the subtrees below its adding and its removing snapshots.
    """
    flagged, lineage = current_ancestors(events)
    latest = events.agg((F.max("committed_at") - F.expr(f"interval {int(retention_days)} days")).alias("limit"))  # one row
    made = snapshot_rows(events).groupBy("table_id", F.col("snapshot_id").alias("node")).agg(
        F.min_by("committed_at", "seq").alias("at")).join(F.broadcast(latest))
    expired = (F.col("at") < F.col("limit")) & ~F.col("is_current_ancestor")
    kinds = flagged.join(made, ["table_id", "node"], "left").select(
        "table_id", "node", F.coalesce(expired, F.lit(False)).cast("long").alias("expired"),
        F.coalesce(~expired, F.lit(False)).cast("long").alias("remaining"))
    below = subtree_sums(lineage, kinds, ["expired", "remaining"])
    added = files.select("file_path", "table_id", F.col("snapshot_id").alias("A"), "removed_in", "file_size_in_bytes")
    shown, removals = effective_removals(added, lineage)
    own = shown.select("file_path", "table_id", F.col("A").alias("node"), F.lit(1).alias("sign")).unionByName(
        removals.select("file_path", "table_id", F.col("R").alias("node"), F.lit(-1).alias("sign")))
    seen_by = own.join(below, ["table_id", "node"]).groupBy("file_path").agg(
        *[F.sum(F.col("sign") * F.col(kind)).alias(kind) for kind in ("expired", "remaining")])
    freed = shown.join(seen_by.where("expired > 0 and remaining = 0"), "file_path", "left_semi").groupBy("table_id").agg(
        F.count("*").alias("files"), F.sum("file_size_in_bytes").alias("bytes"))
    return kinds.where("expired > 0").groupBy("table_id").agg(F.count("*").alias("snapshots")).join(
        freed, "table_id", "left").select("table_id", "snapshots", *[
            F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("files", "bytes")])


# ---------------------------------------------------------------- jobs
def expire_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """What expiring old snapshots would free; ``VersionedTable.expire`` does it for a lake's own tables."""
    return expired_snapshots_of(*[read_table(spark, data_dir, name) for name in ("table_events", "data_files")])


def layer_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return layer_freshness_of(*[read_table(spark, data_dir, name) for name in ("table_catalog", "table_events", "table_inputs")])


def storage_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage_trend_of(*[read_table(spark, data_dir, name) for name in ("table_catalog", "table_events", "data_files")])


# Expected answers: ancestors and inputs are followed link by link, days are joined with all earlier commits.
_ANCESTORS = """made AS (
    SELECT table_id, snapshot_id, parent_id, event, committed_at FROM table_events WHERE event IN ('append', 'overwrite', 'delete')),
up AS (
    SELECT table_id, snapshot_id, snapshot_id AS above FROM made
    UNION
    SELECT up.table_id, up.snapshot_id, m.parent_id FROM up
    JOIN made m ON m.table_id = up.table_id AND m.snapshot_id = up.above WHERE m.parent_id IS NOT NULL)"""

LAYER_FRESHNESS_SQL = f"""
WITH RECURSIVE {_ANCESTORS},
heads AS (SELECT table_id, max_by(event, seq) AS event, max_by(snapshot_id, seq) AS snapshot_id FROM table_events GROUP BY 1),
live AS (
    SELECT c.table_id, c.layer, concat_ws('.', c.layer, c.namespace, c.table_name) AS tbl, h.snapshot_id, m.committed_at AS snapshot_at
    FROM table_catalog c JOIN heads h USING (table_id) LEFT JOIN made m USING (table_id, snapshot_id) WHERE h.event <> 'drop'),
ingests AS (
    SELECT l.table_id AS source_id, max(m.committed_at) AS at FROM live l
    LEFT JOIN up ON up.table_id = l.table_id AND up.snapshot_id = l.snapshot_id
    LEFT JOIN made m ON m.table_id = l.table_id AND m.snapshot_id = up.above AND m.event <> 'delete'
    WHERE l.layer = 'bronze' GROUP BY 1),
feeds AS (
    SELECT table_id, table_id AS source_id FROM live
    UNION SELECT f.table_id, i.input_id FROM feeds f JOIN table_inputs i ON i.table_id = f.source_id)
SELECT l.table_id, any_value(l.tbl) AS tbl, any_value(l.snapshot_at) AS snapshot_at,
       (SELECT epoch_us(max(committed_at)) FROM table_events) // 1000000
         - epoch_us(any_value(l.snapshot_at)) // 1000000
         - CAST((SELECT epoch_us(max(committed_at)) FROM table_events) % 1000000
                < epoch_us(any_value(l.snapshot_at)) % 1000000 AS BIGINT) AS age_sec,
       count(g.source_id) AS sources, min(g.at) AS oldest_ingest, max(g.at) AS newest_ingest,
       coalesce(max(g.at) > any_value(l.snapshot_at) AND any_value(l.layer) <> 'bronze', false) AS stale
FROM live l LEFT JOIN feeds f ON f.table_id = l.table_id LEFT JOIN ingests g ON g.source_id = f.source_id
GROUP BY l.table_id
"""

STORAGE_TREND_SQL = f"""
WITH RECURSIVE {_ANCESTORS},
totals AS (
    SELECT s.table_id, s.snapshot_id, count(f.file_path) AS files, coalesce(sum(f.record_count), 0) AS rows_cnt,
           coalesce(sum(f.file_size_in_bytes), 0) AS bytes
    FROM (SELECT table_id, snapshot_id, list(above) AS above FROM up GROUP BY ALL) s
    LEFT JOIN data_files f ON f.table_id = s.table_id AND f.content = 0 AND list_contains(s.above, f.snapshot_id)
         AND NOT list_has_any(s.above, f.removed_in)
    GROUP BY ALL),
days AS (
    SELECT CAST(unnest(generate_series(min(CAST(committed_at AS DATE)), max(CAST(committed_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
    FROM table_events),
states AS (
    SELECT d.day, e.table_id, max_by(e.event, e.seq) AS event, max_by(e.snapshot_id, e.seq) AS snapshot_id
    FROM days d JOIN table_events e ON CAST(e.committed_at AS DATE) <= d.day GROUP BY ALL)
SELECT d.day, l.layer, count(s.table_id) AS tables, CAST(coalesce(sum(t.files), 0) AS BIGINT) AS files,
       CAST(coalesce(sum(t.rows_cnt), 0) AS BIGINT) AS rows_cnt, CAST(coalesce(sum(t.bytes), 0) AS BIGINT) AS bytes
FROM days d CROSS JOIN (SELECT DISTINCT layer FROM table_catalog) l
LEFT JOIN (SELECT s.*, c.layer FROM states s JOIN table_catalog c USING (table_id) WHERE s.event <> 'drop') s
       ON s.day = d.day AND s.layer = l.layer
LEFT JOIN totals t ON t.table_id = s.table_id AND t.snapshot_id = s.snapshot_id
GROUP BY ALL
"""

EXPIRED_SNAPSHOTS_SQL = f"""
WITH RECURSIVE {_ANCESTORS},
heads AS (SELECT table_id, max_by(snapshot_id, seq) AS snapshot_id FROM table_events GROUP BY 1),
kinds AS (
    SELECT m.table_id, m.snapshot_id,
           m.committed_at < (SELECT max(committed_at) FROM table_events) - INTERVAL 7 DAY
           AND NOT EXISTS (SELECT 1 FROM heads h JOIN up ON up.table_id = h.table_id AND up.snapshot_id = h.snapshot_id
                           WHERE h.table_id = m.table_id AND up.above = m.snapshot_id) AS expired FROM made m),
paths AS (SELECT table_id, snapshot_id, list(above) AS above FROM up GROUP BY ALL),
freed AS (
    SELECT f.table_id, f.file_path, any_value(f.file_size_in_bytes) AS size FROM data_files f
    JOIN paths p ON p.table_id = f.table_id AND list_contains(p.above, f.snapshot_id) AND NOT list_has_any(p.above, f.removed_in)
    JOIN kinds k ON k.table_id = p.table_id AND k.snapshot_id = p.snapshot_id
    GROUP BY ALL HAVING bool_and(k.expired))
SELECT k.table_id, count(*) AS snapshots, CAST(any_value(coalesce(n.files, 0)) AS BIGINT) AS files,
       CAST(any_value(coalesce(n.bytes, 0)) AS BIGINT) AS bytes
FROM kinds k LEFT JOIN (SELECT table_id, count(*) AS files, sum(size) AS bytes FROM freed GROUP BY 1) n ON n.table_id = k.table_id
WHERE k.expired GROUP BY k.table_id
"""
