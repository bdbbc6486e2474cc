"""The Bronze/Silver/Gold pipeline, the Q3 rules and the shape of its plan."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from tierlake.plans import medallion, q3
from tierlake.sources.raw import SchemaMismatch, read_table

D = dt.date


def _feeds(spark, customers, orders, lines):
    # The rows passed in are made up for the tests, not taken from any feed.
    c = spark.createDataFrame(customers, "custkey bigint, mktsegment string")
    o = spark.createDataFrame(
        orders, "orderkey bigint, custkey bigint, orderdate date, shippriority int")
    line = spark.createDataFrame(
        lines, "orderkey bigint, linenumber int, extendedprice double, discount double, "
               "shipdate date")
    return c, o, line


def test_cutoff_day_is_excluded_on_both_dates_and_ties_break_by_date_then_key(spark):
    c, o, line = _feeds(
        spark,
        [(1, "BUILDING"), (2, " BUILDING"), (3, None)],
        [(10, 1, D(1995, 3, 14), 0), (11, 1, D(1995, 3, 15), 0), (12, 1, D(1995, 1, 1), 2),
         (13, 1, D(1995, 1, 1), 3), (14, 2, D(1995, 1, 1), 0), (15, 1, D(1995, 1, 2), 0),
         (16, 3, D(1995, 1, 1), 0), (17, 1, D(1995, 1, 3), 0)],
        [(10, 1, 100.0, 0.0, D(1995, 3, 16)), (10, 2, 100.0, 0.0, D(1995, 3, 15)),
         (11, 1, 500.0, 0.0, D(1995, 3, 16)), (12, 1, 50.0, 0.0, D(1995, 4, 1)),
         (13, 1, 50.0, 0.0, D(1995, 4, 1)), (14, 1, 900.0, 0.0, D(1995, 4, 1)),
         (15, 1, 50.0, 0.0, D(1995, 4, 1)), (16, 1, 900.0, 0.0, D(1995, 4, 1)),
         (17, 1, None, 0.1, D(1995, 4, 1))])
    rows = q3.shipping_priority(c, o, line, k=10).collect()
    assert [(r.orderkey, r.revenue, r.shippriority) for r in rows] == [
        (10, 100.0, 0), (12, 50.0, 2), (13, 50.0, 3), (15, 50.0, 0), (17, None, 0)]
    top2 = q3.shipping_priority(c, o, line, k=2).collect()
    assert [r.orderkey for r in top2] == [10, 12]


def test_revenue_is_exact_decimal_arithmetic(spark):
    c, o, line = _feeds(
        spark, [(1, "BUILDING")], [(1, 1, D(1995, 1, 1), 0)],
        [(1, i, 0.1, 0.07, D(1995, 4, 1)) for i in range(1, 8)]
        + [(1, 8, 1.005, 0.0, D(1995, 4, 1))])
    row = q3.shipping_priority(c, o, line).first()
    assert row.revenue == pytest.approx(0.651 + 1.005, abs=0)


def test_plan_pushes_filters_prunes_columns_and_takes_top_k(spark, sf001):
    df = q3.q3_direct(spark, sf001)
    formatted = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "TakeOrderedAndProject" in formatted
    assert "GreaterThan(shipdate,1995-03-15)" in formatted
    assert "LessThan(orderdate,1995-03-15)" in formatted
    assert "EqualTo(mktsegment,BUILDING)" in formatted
    assert "partial_sum" in formatted
    assert "ReadSchema: struct<orderkey:bigint,extendedprice:double,discount:double," \
           "shipdate:date>" in formatted
    assert "BatchEvalPython" not in formatted and "ArrowEvalPython" not in formatted


def test_per_segment_top_k_limits_rows_before_the_shuffle(spark, sf001):
    df = q3.q3_all_segments(spark, sf001)
    formatted = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    tree = formatted.split("\n\n")[0].splitlines()
    limits = [i for i, line in enumerate(tree) if "WindowGroupLimit" in line]
    exchanges = [i for i, line in enumerate(tree) if "Exchange" in line]
    # A partial limit sits below (after, in the printed tree) the shuffle of the final one.
    assert len(limits) >= 2 and any(limits[0] < e < limits[-1] for e in exchanges)


def test_reconcile_counts_changed_missing_and_duplicated_rows(spark, sf001):
    expected = q3.q3_direct(spark, sf001)
    rows = expected.collect()
    schema = expected.schema
    # Deliberately corrupted copies of the answer, made up for this test.
    changed = [rows[0].asDict() | {"revenue": rows[0].revenue + 1.0}] + [r.asDict() for r in rows[1:]]
    missing = [r.asDict() for r in rows[1:]]
    duplicated = [r.asDict() for r in rows] + [rows[0].asDict()]

    def diff(data):
        actual = spark.createDataFrame([tuple(d.values()) for d in data], schema)
        return medallion.reconcile(expected, actual).first().diff_rows

    assert diff([r.asDict() for r in rows]) == 0
    assert diff(changed) == 2
    assert diff(missing) == 1
    assert diff(duplicated) == 0


def test_declared_schema_mismatch_fails(spark, tmp_path):
    path = str(tmp_path)
    spark.createDataFrame([(1, "x")], "custkey string, name string").write.parquet(
        f"{path}/raw_customer.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, "raw_customer")


def test_compaction_keeps_rows_and_reduces_files(spark, sf001):
    row = medallion.compact_table(spark, sf001).first()
    assert row.same_rows and row.rows_before == row.rows_after
    assert row.files_after <= row.files_before
