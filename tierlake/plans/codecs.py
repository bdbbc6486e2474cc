"""Parquet codec comparison: rewrite Bronze per codec, size it, time Q3 on it.

For each codec (ZSTD last, so Bronze ends as ZSTD) the three Bronze tables
are rebuilt, their files' footers are read to confirm the codec actually
used, their bytes are totalled, and Q3 on that Bronze runs once
first (cold) and three times after that (warm). Every load and query run is
recorded in the run log under a ``load-<CODEC>`` or ``q3-<CODEC>-<phase>``
source tag, which the run-time reports read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.plans import q3
from tierlake.plans.medallion import (
    BRONZE_TABLES, NAMESPACE, ingest_bronze, open_lake, read_bronze, reconcile)
from tierlake.sources.files import list_parquet_files, with_footers
from tierlake.sources.lake import Lake
from tierlake.sources.raw import read_order_feeds
from tierlake.sources.runlog import RunLog

CODECS = ("GZIP", "SNAPPY", "NONE", "ZSTD")
PHASES = ("cold", "warm1", "warm2", "warm3")
# Codec names as Parquet footers spell them.
FOOTER_NAME = {"GZIP": "GZIP", "SNAPPY": "SNAPPY", "NONE": "UNCOMPRESSED", "ZSTD": "ZSTD"}


def _bronze_files(lake: Lake) -> DataFrame:
    paths = [path for t in BRONZE_TABLES for path in lake.table("bronze", NAMESPACE, t).data_paths()]
    return with_footers(list_parquet_files(lake.spark, paths))


def compare_codecs(spark: SparkSession, feeds: dict[str, DataFrame], lake: Lake, runlog: RunLog,
                   codecs: tuple[str, ...] = CODECS, segment: str = q3.SEGMENT,
                   cutoff: str = q3.CUTOFF, k: int = q3.K) -> list[tuple]:
    expected = q3.shipping_priority(feeds["customer"], feeds["orders"], feeds["lineitem"],
                                    segment, cutoff, k)
    rows = []
    for codec in codecs:
        for tbl in BRONZE_TABLES:
            with runlog.run(f"load-{codec}", f"CREATE TABLE bronze.tpch.{tbl} AS SELECT * "
                                            f"FROM raw_{tbl}") as entry:
                entry["rows"] = ingest_bronze(lake, feeds, codec=codec, tables=(tbl,))[tbl]
        b = read_bronze(lake)
        for phase in PHASES:
            with runlog.run(f"q3-{codec}-{phase}", "SELECT ... shipping priority on Bronze") as entry:
                answer = q3.shipping_priority(b["customer"], b["orders"], b["lineitem"], segment,
                                              cutoff, k).collect()
                entry["rows"] = len(answer)
        same = reconcile(expected, q3.shipping_priority(
            b["customer"], b["orders"], b["lineitem"], segment, cutoff, k)).first()["diff_rows"] == 0
        stats = _bronze_files(lake).agg(
            F.sum("record_count").alias("rows_cnt"), F.sum("file_size_in_bytes").alias("bytes"),
            F.sort_array(F.collect_set("codec")).alias("codecs")).first()
        found = [c for c in stats["codecs"] if c]
        rows.append((codec, ",".join(found) if found else None, int(stats["rows_cnt"] or 0),
                     round((stats["bytes"] or 0) / 1048576.0, 1), same))
    runlog.flush()
    return rows


def codec_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = open_lake(spark, None, "codecs")
    runlog = RunLog(spark, f"{lake.root}/_runlog")
    rows = compare_codecs(spark, read_order_feeds(spark, data_dir), lake, runlog)
    return spark.createDataFrame(
        rows, "codec string, footer_codec string, rows_cnt bigint, bronze_mb double, "
              "q3_same boolean")


def codec_timing_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and Q3 timings per codec, from the run log the comparison writes."""
    from tierlake.plans.runlog import cold_warm_of, load_throughput_of
    lake = open_lake(spark, None, "codecs")
    runlog = RunLog(spark, f"{lake.root}/_runlog")
    compare_codecs(spark, read_order_feeds(spark, data_dir), lake, runlog)
    log = runlog.read()
    loads = load_throughput_of(log).select(
        "codec", F.concat(F.lit("load-"), F.col("tbl")).alias("phase"),
        F.col("loads").alias("runs"), F.col("write_sec").alias("seconds"), "rows_cnt")
    runs = cold_warm_of(log)
    cold = runs.select("codec", F.lit("q3-cold").alias("phase"), F.col("cold_runs").alias("runs"),
                       F.col("cold_avg_sec").alias("seconds"), F.lit(None).cast("long").alias("rows_cnt"))
    warm = runs.select("codec", F.lit("q3-warm").alias("phase"), F.col("warm_runs").alias("runs"),
                       F.col("warm_avg_sec").alias("seconds"), F.lit(None).cast("long").alias("rows_cnt"))
    return loads.unionByName(cold).unionByName(warm)
