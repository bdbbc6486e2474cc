"""Streaming jobs against their batch answers, restarts, and the approximate reports."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle import as_bag, duck, rows_of
from tierlake.operators.ranking import ordered_next
from tierlake.plans import catalog, changes, quality
from tierlake.sources.raw import SCHEMAS
from tierlake.streaming import feeds


def _split_feed(spark, base: str, name: str, parts: int, seed: int = 7) -> str:
    """Copy one feed into a landing folder as several files in shuffled row order.

    The shuffled split is made up for the test, to show that arrival order and
    batch boundaries do not change the result.
    """
    folder = tempfile.mkdtemp(prefix="landing-")
    pdf = pd.read_parquet(os.path.join(base, f"{name}.parquet"))
    pdf = pdf.sample(frac=1.0, random_state=seed).reset_index(drop=True)
    for i in range(parts):
        chunk = pdf.iloc[i::parts]
        spark.createDataFrame(chunk, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{folder}/part{i}")
    return folder


def _stream_part(spark, folder: str, name: str):
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_change_counts_stream_matches_sql(spark, sf001):
    folder = _split_feed(spark, sf001, "order_changes", 3)
    root = tempfile.mkdtemp(prefix="counts-")
    feeds.stream_change_counts(_stream_part(spark, folder, "order_changes"), root)
    feeds.stream_change_counts(_stream_part(spark, folder, "order_changes"), root)
    got = feeds.change_counts_of(spark, root)
    _, expected = duck(sf001, r"""
        SELECT time_bucket(INTERVAL 1 HOUR, changed_at) AS window_start,
               lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS op, count(*) AS changes
        FROM order_changes WHERE NOT received_at > changed_at + INTERVAL 24 HOURS
        GROUP BY 1, 2""")
    assert as_bag(rows_of(got)) == as_bag(expected)
    late = spark.read.parquet(f"{root}/late_changes").count()
    assert late == changes.late_changes_report(spark, sf001).count()


def _within(values: list[float], q: float, got: float) -> bool:
    values = sorted(values)
    n = len(values)
    lo = values[max(1, math.floor((q - 0.01) * n)) - 1]
    hi = values[min(n, math.ceil((q + 0.01) * n)) - 1]
    return lo <= got <= hi


def test_ship_month_estimates_within_five_percent(spark, sf01):
    got = {r.ship_month: r for r in quality.ship_month_orders_approx(spark, sf01).collect()}
    _, exact = duck(sf01, """
        SELECT strftime(shipdate, '%Y-%m') AS m, count(*) AS lines, count(DISTINCT orderkey) AS n
        FROM raw_lineitem WHERE shipdate IS NOT NULL GROUP BY 1""")
    assert set(got) == {m for m, _, _ in exact}
    for month, lines, n in exact:
        assert got[month].lines == lines
        assert abs(got[month].orders_approx - n) <= 0.05 * n


def test_next_row_lookup_splits_a_hot_key_and_matches_a_window(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 1, 1)
    # Made-up change times: one key holds most rows, others few, with ties.
    rows = [(1 if rnd.random() < 0.7 else rnd.randint(2, 40),
             base + dt.timedelta(minutes=rnd.randint(0, 500)), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, id bigint")
    got = ordered_next(df, "k", ["ts", "id"], "ts", "nxt", partitions=6)
    from pyspark.sql import Window
    want = df.withColumn("nxt", F.lead("ts").over(Window.partitionBy("k").orderBy("ts", "id")))
    assert as_bag(rows_of(got.select("k", "ts", "id", "nxt"))) == as_bag(
        rows_of(want.select("k", "ts", "id", "nxt")))
