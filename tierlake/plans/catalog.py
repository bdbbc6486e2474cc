"""Reports over a lake's metadata: tables, snapshots, files and properties.

The inputs are three tables in the shape every lake in this package can
produce (``lake_metadata`` derives them from a ``Lake``; the jobs below read
them from Parquet):

* ``table_catalog``: one row per table with its layer, namespace, name,
  configured codec and properties (key/value list).
* ``table_events``: the commit log; (table_id, seq) identifies a row. The
  highest-seq row gives the current snapshot; ``drop`` as the last event
  hides the table.
* ``data_files``: every data or delete file ever written, with the snapshot
  that added it and the snapshots whose overwrite removed it.

A file is visible in snapshot S when the snapshot that added it is S or an
ancestor of S and no snapshot in its ``removed_in`` is. Ancestry is answered
with the pointer-jumping lineage of ``tierlake.operators.lineage``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.text import strip_blanks
from tierlake.operators.lineage import (
    build_lineage, current_ancestors, current_files, file_flags, lineage_nodes, snapshot_rows,
    table_heads)
from tierlake.sources.files import list_parquet_files, with_footers
from tierlake.sources.lake import REPLACED, STORAGE_EVENTS, Lake
from tierlake.sources.raw import read_table

FORMAT_KEYS = ("write.format.default", "write.parquet.compression-codec")
SMALL_FILE_BYTES = 16 * 1024 * 1024


def _tbl_name() -> F.Column:
    return F.concat_ws(".", "layer", "namespace", "table_name").alias("tbl")


# -------------------------------------------------------------- catalog
def list_tables_of(catalog: DataFrame, events: DataFrame) -> DataFrame:
    dropped = table_heads(events).where(F.col("last_event") == "drop").select("table_id")
    return (catalog.join(dropped, "table_id", "left_anti")
            .select("layer", "namespace", "table_name").distinct()
            .orderBy(F.col("layer").asc_nulls_last(), F.col("namespace").asc_nulls_last(),
                     F.col("table_name").asc_nulls_last()))


def describe_tables_of(events: DataFrame) -> DataFrame:
    heads = table_heads(events).where(F.col("last_event") != "drop")
    return heads.select("table_id", F.posexplode("current_columns").alias("pos", "c")).select(
        "table_id", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("c.name").alias("column_name"), F.col("c.type").alias("data_type"))


def table_properties_of(catalog: DataFrame) -> DataFrame:
    return catalog.select("table_id", F.explode("properties").alias("p")).select(
        "table_id", F.col("p.key").alias("key"), F.col("p.value").alias("value"))


def format_report_of(catalog: DataFrame) -> DataFrame:
    return (catalog.select("table_id", _tbl_name(), F.explode("properties").alias("p"))
            .where(F.col("p.key").isin(*FORMAT_KEYS))
            .select("table_id", "tbl", F.col("p.key").alias("key"), F.col("p.value").alias("value"))
            .orderBy(F.col("tbl").asc_nulls_last(), F.col("key").asc_nulls_last()))


# ------------------------------------------------------------ snapshots
def table_snapshots_of(events: DataFrame) -> DataFrame:
    return snapshot_rows(events).select(
        "table_id", "snapshot_id", F.col("event").alias("operation"), "committed_at").orderBy(
        F.col("table_id").asc_nulls_last(), F.col("committed_at").asc_nulls_last())


def table_refs_of(events: DataFrame) -> DataFrame:
    return table_heads(events).where(F.col("last_event") != "drop").select(
        "table_id", F.col("current_id").alias("snapshot_id"))


def table_history_of(events: DataFrame) -> DataFrame:
    flagged, _ = current_ancestors(events)
    flags = flagged.select("table_id", F.col("node").alias("snapshot_id"), "is_current_ancestor")
    return snapshot_rows(events).select(
        "table_id", F.col("committed_at").alias("made_current_at"), "snapshot_id", "parent_id"
    ).join(flags, ["table_id", "snapshot_id"], "left").select(
        "table_id", "made_current_at", "snapshot_id", "parent_id",
        F.coalesce("is_current_ancestor", F.lit(False)).alias("is_current_ancestor"))


def snapshot_depth_of(events: DataFrame) -> DataFrame:
    lineage = build_lineage(lineage_nodes(events))
    made = snapshot_rows(events).select("table_id", F.col("snapshot_id").alias("node")).distinct()
    return made.join(lineage.depth, ["table_id", "node"]).select(
        "table_id", F.col("node").alias("snapshot_id"), F.col("depth").cast("long").alias("depth"))


def describe_at_version_of(events: DataFrame) -> DataFrame:
    return snapshot_rows(events).select(
        "table_id", "snapshot_id", F.posexplode("columns").alias("pos", "c")).select(
        "table_id", "snapshot_id", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("c.physical").alias("physical"), F.col("c.name").alias("column_name"),
        F.col("c.type").alias("data_type"))


def unreachable_snapshots_of(events: DataFrame, files: DataFrame) -> DataFrame:
    flagged, _ = current_ancestors(events)
    gone = flagged.where(~F.col("is_current_ancestor")).select(
        "table_id", F.col("node").alias("snapshot_id"))
    added = files.groupBy("table_id", "snapshot_id").agg(
        F.count(F.lit(1)).alias("files"), F.sum("file_size_in_bytes").alias("bytes"))
    return (snapshot_rows(events).select("table_id", "snapshot_id", "committed_at")
            .join(gone, ["table_id", "snapshot_id"], "left_semi")
            .join(added, ["table_id", "snapshot_id"], "left")
            .select("table_id", "snapshot_id", "committed_at",
                    F.coalesce("files", F.lit(0)).cast("long").alias("files"),
                    F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes")))


# ---------------------------------------------------------------- files
def table_files_of(events: DataFrame, files: DataFrame) -> DataFrame:
    return current_files(events, files).select(
        "file_path", "table_id", "content", "record_count", "file_size_in_bytes")


def storage_report_of(catalog: DataFrame, events: DataFrame, files: DataFrame) -> DataFrame:
    data = current_files(events, files).where(F.col("content") == 0)
    per_table = data.groupBy("table_id").agg(
        F.count(F.lit(1)).alias("files"), F.sum("file_size_in_bytes").alias("bytes"),
        F.sum("record_count").alias("rows_cnt"))
    live = catalog.join(table_heads(events).where(F.col("last_event") == "drop").select("table_id"),
                        "table_id", "left_anti")
    out = live.select("table_id", _tbl_name()).join(per_table, "table_id", "left").select(
        "table_id", "tbl",
        F.coalesce("rows_cnt", F.lit(0)).cast("long").alias("rows_cnt"),
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"))
    return out.withColumn(
        "size_mb", F.expr("(bytes * 200 + 1048576) div 2097152 / 100")).orderBy(F.col("tbl").asc_nulls_last(), "table_id")


def small_files_of(events: DataFrame, files: DataFrame,
                   threshold: int = SMALL_FILE_BYTES) -> DataFrame:
    data = current_files(events, files).where(F.col("content") == 0)
    small = F.col("file_size_in_bytes") < F.lit(threshold)
    return (data.groupBy("table_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.when(small, 1).otherwise(0)).cast("long").alias("small_files"),
        F.coalesce(F.sum(F.when(small, F.col("file_size_in_bytes"))), F.lit(0)).cast("long")
        .alias("small_bytes"))
        .where(F.col("small_files") > 0)
        .orderBy(F.col("small_files").desc(), "table_id"))


def storage_by_codec_of(events: DataFrame, files: DataFrame) -> DataFrame:
    data = current_files(events, files).where(F.col("content") == 0)
    return (data.groupBy(F.upper(strip_blanks("codec")).alias("codec")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("file_size_in_bytes").alias("bytes"),
        F.sum("record_count").alias("rows_cnt"))
        .withColumn("bytes_per_row", F.when(F.col("rows_cnt") != 0,
                                            F.col("bytes") / F.col("rows_cnt")))
        .select("codec", F.col("files").cast("long"), F.col("bytes").cast("long"),
                F.col("rows_cnt").cast("long"), F.col("bytes_per_row").cast("double")))


def snapshot_diff_of(events: DataFrame, files: DataFrame) -> DataFrame:
    """Files the latest change added to or removed from each live table."""
    flagged, _ = current_ancestors(events)
    parents = snapshot_rows(events).groupBy("table_id", "snapshot_id").agg(
        F.min_by("parent_id", "seq").alias("parent_id"))
    heads = table_heads(events).where(F.col("last_event") != "drop").select("table_id", "current_id")
    with_parent = heads.join(parents, (heads.table_id == parents.table_id)
                             & (heads.current_id == parents.snapshot_id)).select(
        heads.table_id, "current_id").where(F.col("parent_id").isNotNull())
    path = flagged.join(with_parent, ["table_id", "current_id"], "left_semi").select(
        "table_id", "node", F.col("is_current_ancestor").alias("on_path"),
        (F.col("node") == F.col("current_id")).alias("is_tip"))
    f = (file_flags(files.join(with_parent, "table_id", "left_semi"), path)
         .join(with_parent, "table_id"))
    added = (F.col("snapshot_id") == F.col("current_id")) & ~F.col("removed_above_tip") \
        & ~F.col("removed_at_tip")
    removed = F.col("added_on_path") & (F.col("snapshot_id") != F.col("current_id")) \
        & ~F.col("removed_above_tip") & F.col("removed_at_tip")
    return f.where(added | removed).select(
        "table_id", "file_path", F.when(added, F.lit("added")).otherwise(F.lit("removed"))
        .alias("change"))


def table_growth_of(events: DataFrame, files: DataFrame) -> DataFrame:
    """Visible rows and bytes of each table after every snapshot it made."""
    from tierlake.operators.growth import visible_totals
    return visible_totals(events, files).drop("files")


# ------------------------------------------------------- our own lakes
def list_data_files(spark: SparkSession, data_paths: str | list[str]) -> DataFrame:
    return list_parquet_files(spark, data_paths)


def _without_store(path: str | Column) -> Column:
    """A path without scheme and host, which listings may add or write in another way."""
    return F.regexp_replace(path, "^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")


def lake_metadata(lake: Lake) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(table_catalog, table_events, data_files) of a ``Lake``, from its logs and files.

    A child snapshot removes every file its parent shows, unless it appends or
    replaces some partitions only, whose files it removes.
    Row counts and codecs come from the footers.
    """
    spark = lake.spark
    log = lake.log_frame()
    events = log.where(~F.col("event").isin(*STORAGE_EVENTS)).select(
        "table_id", "seq", "event", "snapshot_id", "parent_id", "committed_at", "data_path",
        "columns", F.map_entries("summary").alias("summary"))
    first = F.min_by(F.struct("layer", "namespace", "table"), "seq")
    last_props = F.max_by("properties", "seq")
    catalog = log.groupBy("table_id").agg(
        first.alias("n"), F.min("committed_at").alias("created_at"), last_props.alias("props")
    ).select(
        "table_id", F.col("n.layer").alias("layer"), F.col("n.namespace").alias("namespace"),
        F.col("n.table").alias("table_name"),
        F.upper(F.col("props")["write.parquet.compression-codec"]).alias("codec"),
        "created_at", F.map_entries("props").alias("properties"))
    wrote = F.coalesce(F.col("summary")["rewritten"].cast("long"), F.col("snapshot_id"))
    places = log.where("data_path is not null").groupBy("table_id", wrote.alias("snapshot_id")).agg(
        _without_store(F.max_by("data_path", "seq")).alias("dir"))
    made = snapshot_rows(log).join(places, ["table_id", "snapshot_id"]).select(
        "table_id", "snapshot_id", "parent_id", "event",
        F.coalesce("base_id", "snapshot_id").alias("base_id"), "dir",
        F.from_json(F.col("summary")[REPLACED], "array<string>").alias("replaced"))
    parents = made.select("table_id", F.col("snapshot_id").alias("parent_id"), "base_id")
    # A parent shows its own files and those that the appends before it added to the same base.
    removals = made.where(F.col("event") != "append").drop("base_id").join(
        parents, ["table_id", "parent_id"]).groupBy("table_id", "base_id").agg(
        F.sort_array(F.collect_set(F.struct("snapshot_id", "parent_id", "replaced"))).alias("removals"))
    listing = with_footers(list_parquet_files(spark, f"{lake.root}/*/*/*/data"))
    located = listing.withColumn(
        "dir", F.regexp_extract(_without_store("file_path"), r"^(.*/data/[^/]+)/", 1))
    folder = F.regexp_extract("file_path", r"/data/[^/]+/c\d+=([^/]+)/", 1)
    value = F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))
    value = F.when(value != "__HIVE_DEFAULT_PARTITION__", value)  # the folder of NULL
    later = F.filter("removals", lambda removal: (removal["parent_id"] >= F.col("snapshot_id")) & (
        removal["replaced"].isNull() | F.exists(removal["replaced"], lambda gone: gone.eqNullSafe(value))))
    files = located.join(made.select("table_id", "snapshot_id", "base_id", "dir"), "dir").join(
        removals, ["table_id", "base_id"], "left").withColumn("removed_in", later["snapshot_id"]).select(
        "file_path", "table_id", "snapshot_id",
        F.coalesce("removed_in", F.array().cast("array<bigint>")).alias("removed_in"),
        F.lit(0).alias("content"), F.lit("PARQUET").alias("file_format"), "codec",
        "record_count", "file_size_in_bytes")
    return catalog, events, files


def write_lake_reports(lake: Lake, tables: tuple[str, ...] | None = None) -> dict[str, str]:
    """Write the storage and format reports of a lake next to its layers."""
    catalog, events, files = lake_metadata(lake)
    out = {}
    for name, df in (("storage_report", storage_report_of(catalog, events, files)),
                     ("format_report", format_report_of(catalog))):
        path = f"{lake.root}/_reports/{name}"
        df.coalesce(1).write.mode("overwrite").option("compression", "zstd").parquet(path)
        out[name] = path
    return out


# ----------------------------------------------------------------- jobs
def _meta(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, events = _meta(spark, data_dir, "table_catalog", "table_events")
    return list_tables_of(catalog, events)


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    (events,) = _meta(spark, data_dir, "table_events")
    return describe_tables_of(events)


def table_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    (catalog,) = _meta(spark, data_dir, "table_catalog")
    return table_properties_of(catalog)


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    (catalog,) = _meta(spark, data_dir, "table_catalog")
    return format_report_of(catalog)


def table_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    (events,) = _meta(spark, data_dir, "table_events")
    return table_snapshots_of(events)


def table_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    (events,) = _meta(spark, data_dir, "table_events")
    return table_refs_of(events)


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    (events,) = _meta(spark, data_dir, "table_events")
    return table_history_of(events)


def snapshot_lineage_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    (events,) = _meta(spark, data_dir, "table_events")
    return snapshot_depth_of(events)


def describe_at_version(spark: SparkSession, data_dir: str) -> DataFrame:
    (events,) = _meta(spark, data_dir, "table_events")
    return describe_at_version_of(events)


def unreachable_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    events, files = _meta(spark, data_dir, "table_events", "data_files")
    return unreachable_snapshots_of(events, files)


def table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    events, files = _meta(spark, data_dir, "table_events", "data_files")
    return table_files_of(events, files)


def storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, events, files = _meta(spark, data_dir, "table_catalog", "table_events", "data_files")
    return storage_report_of(catalog, events, files)


def small_files_report(spark: SparkSession, data_dir: str,
                       threshold: int = SMALL_FILE_BYTES) -> DataFrame:
    events, files = _meta(spark, data_dir, "table_events", "data_files")
    return small_files_of(events, files, threshold)


def storage_by_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    events, files = _meta(spark, data_dir, "table_events", "data_files")
    return storage_by_codec_of(events, files)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    events, files = _meta(spark, data_dir, "table_events", "data_files")
    return snapshot_diff_of(events, files)


def table_growth_history(spark: SparkSession, data_dir: str) -> DataFrame:
    events, files = _meta(spark, data_dir, "table_events", "data_files")
    return table_growth_of(events, files)


# Expected answers stated as SQL for DuckDB over the metadata tables, used by the tests.
# The recursive walks below enumerate ancestors one step at a time; they are
# fine for test-sized logs and state the expected results plainly.
_SNAP = "('append', 'overwrite', 'delete')"
_HEADS = """heads AS (
  SELECT table_id, arg_max(event, seq) AS last_event, arg_max(snapshot_id, seq) AS current_id,
         arg_max(columns, seq) AS current_columns
  FROM table_events GROUP BY table_id)"""
_MADE = f"""made AS (
  SELECT table_id, snapshot_id, arg_min(parent_id, seq) AS parent_id
  FROM table_events WHERE event IN {_SNAP} GROUP BY table_id, snapshot_id)"""
_ANC = """anc(table_id, node) AS (
  SELECT table_id, current_id FROM heads
  UNION
  SELECT m.table_id, m.parent_id FROM anc a JOIN made m
    ON m.table_id = a.table_id AND m.snapshot_id = a.node WHERE m.parent_id IS NOT NULL)"""
_CURRENT_FILES = """cur AS (
  SELECT f.* FROM data_files f JOIN heads h ON h.table_id = f.table_id AND h.last_event <> 'drop'
  WHERE EXISTS (SELECT 1 FROM anc a WHERE a.table_id = f.table_id AND a.node = f.snapshot_id)
    AND NOT EXISTS (SELECT 1 FROM anc a WHERE a.table_id = f.table_id
                    AND list_contains(f.removed_in, a.node)))"""

LIST_TABLES_SQL = f"""
WITH {_HEADS}
SELECT DISTINCT c.layer, c.namespace, c.table_name
FROM table_catalog c LEFT JOIN heads h ON h.table_id = c.table_id
WHERE coalesce(h.last_event, '') <> 'drop'
ORDER BY 1, 2, 3
"""

DESCRIBE_TABLE_SQL = f"""
WITH {_HEADS}
SELECT table_id, CAST(position AS INTEGER) AS position, c.name AS column_name, c.type AS data_type
FROM (SELECT table_id, unnest(range(1, len(current_columns) + 1)) AS position,
             unnest(current_columns) AS c
      FROM heads WHERE last_event <> 'drop')
"""

TABLE_PROPERTIES_SQL = """
SELECT table_id, p.key AS key, p.value AS value
FROM (SELECT table_id, unnest(properties) AS p FROM table_catalog)
"""

FORMAT_REPORT_SQL = """
SELECT table_id, tbl, p.key AS key, p.value AS value
FROM (SELECT table_id, concat_ws('.', layer, namespace, table_name) AS tbl,
             unnest(properties) AS p FROM table_catalog)
WHERE p.key IN ('write.format.default', 'write.parquet.compression-codec')
ORDER BY tbl, key
"""

TABLE_SNAPSHOTS_SQL = f"""
SELECT table_id, snapshot_id, event AS operation, committed_at FROM table_events
WHERE event IN {_SNAP} ORDER BY table_id, committed_at
"""

TABLE_REFS_SQL = f"""
WITH {_HEADS}
SELECT table_id, current_id AS snapshot_id FROM heads WHERE last_event <> 'drop'
"""

DESCRIBE_AT_VERSION_SQL = f"""
SELECT table_id, snapshot_id, CAST(position AS INTEGER) AS position, c.physical AS physical,
       c.name AS column_name, c.type AS data_type
FROM (SELECT table_id, snapshot_id, unnest(range(1, len(columns) + 1)) AS position,
             unnest(columns) AS c
      FROM table_events WHERE event IN {_SNAP})
"""

TABLE_HISTORY_SQL = f"""
WITH RECURSIVE {_HEADS}, {_MADE}, {_ANC}
SELECT e.table_id, e.committed_at AS made_current_at, e.snapshot_id, e.parent_id,
       a.node IS NOT NULL AS is_current_ancestor
FROM table_events e LEFT JOIN anc a ON a.table_id = e.table_id AND a.node = e.snapshot_id
WHERE e.event IN {_SNAP}
"""

SNAPSHOT_DEPTH_SQL = f"""
WITH RECURSIVE {_MADE},
walk(table_id, snapshot_id, node, depth) AS (
  SELECT table_id, snapshot_id, parent_id, CASE WHEN parent_id IS NULL THEN 0 ELSE 1 END
  FROM made
  UNION ALL
  SELECT w.table_id, w.snapshot_id, m.parent_id, w.depth + 1 FROM walk w JOIN made m
    ON m.table_id = w.table_id AND m.snapshot_id = w.node WHERE m.parent_id IS NOT NULL)
SELECT table_id, snapshot_id, CAST(max(depth) AS BIGINT) AS depth FROM walk GROUP BY 1, 2
"""

UNREACHABLE_SNAPSHOTS_SQL = f"""
WITH RECURSIVE {_HEADS}, {_MADE}, {_ANC}
SELECT e.table_id, e.snapshot_id, e.committed_at, count(f.file_path) AS files,
       CAST(coalesce(sum(f.file_size_in_bytes), 0) AS BIGINT) AS bytes
FROM table_events e
LEFT JOIN anc a ON a.table_id = e.table_id AND a.node = e.snapshot_id
LEFT JOIN data_files f ON f.table_id = e.table_id AND f.snapshot_id = e.snapshot_id
WHERE e.event IN {_SNAP} AND a.node IS NULL
GROUP BY e.table_id, e.snapshot_id, e.committed_at
"""

TABLE_FILES_SQL = f"""
WITH RECURSIVE {_HEADS}, {_MADE}, {_ANC}, {_CURRENT_FILES}
SELECT file_path, table_id, content, record_count, file_size_in_bytes FROM cur
"""

STORAGE_REPORT_SQL = f"""
WITH RECURSIVE {_HEADS}, {_MADE}, {_ANC}, {_CURRENT_FILES},
per AS (SELECT table_id, count(*) AS files, sum(file_size_in_bytes) AS bytes,
               sum(record_count) AS rows_cnt FROM cur WHERE content = 0 GROUP BY table_id)
SELECT c.table_id, concat_ws('.', c.layer, c.namespace, c.table_name) AS tbl,
       CAST(coalesce(p.rows_cnt, 0) AS BIGINT) AS rows_cnt,
       CAST(coalesce(p.files, 0) AS BIGINT) AS files,
       CAST(coalesce(p.bytes, 0) AS BIGINT) AS bytes,
       CAST(round(CAST(coalesce(p.bytes, 0) AS DECIMAL(38, 6)) / 1048576, 2) AS DOUBLE) AS size_mb
FROM table_catalog c LEFT JOIN heads h ON h.table_id = c.table_id
LEFT JOIN per p ON p.table_id = c.table_id
WHERE coalesce(h.last_event, '') <> 'drop'
ORDER BY tbl, c.table_id
"""

SMALL_FILES_SQL = f"""
WITH RECURSIVE {_HEADS}, {_MADE}, {_ANC}, {_CURRENT_FILES}
SELECT table_id, count(*) AS files,
       count(*) FILTER (WHERE file_size_in_bytes < 16777216) AS small_files,
       CAST(coalesce(sum(file_size_in_bytes) FILTER (WHERE file_size_in_bytes < 16777216), 0)
            AS BIGINT) AS small_bytes
FROM cur WHERE content = 0 GROUP BY table_id
HAVING count(*) FILTER (WHERE file_size_in_bytes < 16777216) > 0
ORDER BY small_files DESC, table_id
"""

STORAGE_BY_CODEC_SQL = rf"""
WITH RECURSIVE {_HEADS}, {_MADE}, {_ANC}, {_CURRENT_FILES}
SELECT upper(regexp_replace(codec, '^\s+|\s+$', '', 'g')) AS codec, count(*) AS files,
       CAST(sum(file_size_in_bytes) AS BIGINT) AS bytes,
       CAST(sum(record_count) AS BIGINT) AS rows_cnt,
       CASE WHEN sum(record_count) <> 0
            THEN CAST(sum(file_size_in_bytes) AS DOUBLE) / sum(record_count) END AS bytes_per_row
FROM cur WHERE content = 0 GROUP BY 1
"""

SNAPSHOT_DIFF_SQL = f"""
WITH RECURSIVE {_HEADS}, {_MADE}, {_ANC},
tip AS (SELECT h.table_id, h.current_id, m.parent_id FROM heads h JOIN made m
        ON m.table_id = h.table_id AND m.snapshot_id = h.current_id
        WHERE h.last_event <> 'drop' AND m.parent_id IS NOT NULL),
ppath AS (SELECT a.* FROM anc a JOIN tip t ON t.table_id = a.table_id
          WHERE a.node <> t.current_id),
f AS (SELECT f.*, t.current_id,
        EXISTS (SELECT 1 FROM ppath p WHERE p.table_id = f.table_id AND p.node = f.snapshot_id)
          AS in_parent,
        EXISTS (SELECT 1 FROM ppath p WHERE p.table_id = f.table_id
                AND list_contains(f.removed_in, p.node)) AS removed_before,
        list_contains(f.removed_in, t.current_id) AS removed_now
      FROM data_files f JOIN tip t ON t.table_id = f.table_id)
SELECT table_id, file_path,
       CASE WHEN snapshot_id = current_id THEN 'added' ELSE 'removed' END AS change
FROM f
WHERE (snapshot_id = current_id AND NOT removed_before AND NOT removed_now)
   OR (in_parent AND NOT removed_before AND removed_now)
"""

TABLE_GROWTH_SQL = f"""
WITH RECURSIVE {_MADE},
closure(table_id, s, node) AS (
  SELECT table_id, snapshot_id, snapshot_id FROM made
  UNION
  SELECT c.table_id, c.s, m.parent_id FROM closure c JOIN made m
    ON m.table_id = c.table_id AND m.snapshot_id = c.node WHERE m.parent_id IS NOT NULL),
vis AS (
  SELECT c.table_id, c.s, f.file_path, f.record_count, f.file_size_in_bytes
  FROM closure c JOIN data_files f ON f.table_id = c.table_id AND f.snapshot_id = c.node
  WHERE f.content = 0
    AND NOT EXISTS (SELECT 1 FROM closure c2 WHERE c2.table_id = c.table_id AND c2.s = c.s
                    AND list_contains(f.removed_in, c2.node))),
tot AS (SELECT table_id, s, sum(record_count) AS rows_cnt, sum(file_size_in_bytes) AS bytes
        FROM vis GROUP BY table_id, s)
SELECT e.table_id, e.seq, e.snapshot_id, e.committed_at,
       CAST(coalesce(t.rows_cnt, 0) AS BIGINT) AS rows_cnt,
       CAST(coalesce(t.bytes, 0) AS BIGINT) AS bytes
FROM table_events e LEFT JOIN tot t ON t.table_id = e.table_id AND t.s = e.snapshot_id
WHERE e.event IN {_SNAP}
"""
