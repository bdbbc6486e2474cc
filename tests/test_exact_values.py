"""Values that a shortcut would round, shift by a zone, or read as NULL. All inputs are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierlake.functions.money import exact_sum, line_revenue
from tierlake.sources.raw import SCHEMAS, SchemaMismatch, read_table


def test_revenue_keeps_all_decimals_and_large_prices(spark):
    rows = spark.createDataFrame([(1.005, 0.0), (100.0, 0.12345), (1e17, 0.5)], "price double, discount double")
    found = [float(r[0]) for r in rows.select(line_revenue("price", "discount")).collect()]
    assert found == [1.005, 87.655, 5e16]
    assert rows.agg(exact_sum("price")).first()[0] is not None


@pytest.mark.parametrize("odd_first", [True, False])
@pytest.mark.parametrize("change", ["renamed", "retyped"])
def test_one_file_with_another_schema_fails_the_feed(spark, tmp_path, odd_first, change):
    good = spark.createDataFrame([], SCHEMAS["raw_customer"]).coalesce(1)
    odd = (good.withColumnRenamed("mktsegment", "segment") if change == "renamed"
           else good.withColumn("custkey", F.col("custkey").cast("string")))
    path = str(tmp_path / "raw_customer.parquet")
    for part in (odd, good) if odd_first else (good, odd):
        part.write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "raw_customer")
