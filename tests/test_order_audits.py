"""Order state at shipping, incomplete orders, changes between versions, customers of any span, and drifting copies."""

from __future__ import annotations

import os

import pytest
from oracle import duck
from pyspark.sql import functions as F

from tierlake.operators import compare as comparison
from tierlake.operators.compare import differing_keys
from tierlake.plans import periods
from tierlake.plans.medallion import open_lake


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_span_is_estimated_within_five_percent(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    exact = {row[:2]: row[2:] for row in duck(base, periods.ACTIVE_CUSTOMERS_SQL)[1]}
    found = {row[:2]: row[2:] for row in map(tuple, periods.active_customers_any_period(spark, base).collect())}
    assert found.keys() == exact.keys()
    for span, (rows, customers) in exact.items():
        assert found[span][0] == rows and abs(found[span][1] - customers) <= 0.05 * customers


def test_a_load_counts_once_and_merges_with_stored_summaries(spark):
    def orders(*rows):
        return spark.createDataFrame(rows, "custkey bigint, orderdate string").withColumn("orderdate", F.to_date("orderdate"))

    table = open_lake(spark, None, "loads").table("silver", "test", "months")
    assert periods.add_load(table, orders((1, "1995-01-03"), (2, "1995-03-01"), (None, "1995-01-01")), "first")
    second = orders((1, "1995-01-09"), (3, "1995-03-02"), (4, None))
    assert periods.add_load(table, second, "second") and not periods.add_load(table, second, "second")
    assert sorted(map(tuple, periods.customers_by_span(table.read()).collect())) == [
        ("1995-01", "1995-01", 2, 1), ("1995-01", "1995-03", 4, 3), ("1995-03", "1995-03", 2, 2)]


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_drift_is_found_wherever_it_lies(spark, kind):
    def table(rows):
        return spark.createDataFrame(rows, "k bigint, a string, b string").selectExpr(f"CAST(k AS {kind}) AS k", "a", "b")

    same = [(k, "x", None) for k in range(5000)]
    left = table([*same, (7000, "x", None), (7001, "r", "s"), (7001, "r", "s"), (None, "n", "n"), (-5, "gone", None)])
    right = table([*same, (7000, None, "x"), (7001, "r", "s"), (None, "n", "m")])
    found = {row.k and int(row.k): (row.missing, row.extra) for row in differing_keys(left, right, "k").collect()}
    assert found == {7000: (1, 1), 7001: (1, 0), None: (1, 1), -5: (1, 0)}
    assert differing_keys(left, left, "k").count() == 0 and differing_keys(left.limit(0), left.limit(0), "k").count() == 0


def test_thinly_spread_drift_compares_few_rows(spark, monkeypatch):
    compared, count = [], comparison._side_counts
    monkeypatch.setattr(comparison, "_side_counts", lambda *sides: compared.extend(side.count() for side in sides) or count(*sides))
    left = spark.range(40_000).selectExpr("id AS k", "'x' AS a")
    right = left.selectExpr("k", "if(k % 1000 = 7, 'y', a) AS a")
    found = differing_keys(left, right, "k").collect()
    assert sorted(map(tuple, found)) == [(k, 1, 1) for k in range(7, 40_000, 1000)]
    assert max(compared) <= 40 * 32
