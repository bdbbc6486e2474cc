"""Deliveries carried through the layers, and customers erased from all stored versions."""

from __future__ import annotations

import pytest
from oracle import as_bag, compare, rows_of

from tierlake.plans import deliveries, erasure
from tierlake.plans.medallion import (
    NAMESPACE, gold_shipping_priority, ingest_bronze, open_lake, refresh)
from tierlake.sources.raw import read_order_feeds


def test_gold_after_each_delivery_equals_sql(spark, sf01):
    found = deliveries.incremental_refresh(spark, sf01)
    compare(found, sf01, deliveries.INCREMENTAL_REFRESH_SQL)
    last = found.where("delivery = 7").drop("delivery")
    assert as_bag(rows_of(last)) == as_bag(rows_of(gold_shipping_priority(spark, sf01)))


def test_erased_rows_equal_sql(spark, sf01):
    compare(erasure.erase_customer(spark, sf01), sf01, erasure.ERASE_CUSTOMER_SQL)


def test_erasing_an_unknown_customer_changes_nothing(spark, sf001):
    lake = open_lake(spark, None, "test")
    refresh(lake, read_order_feeds(spark, sf001), reports=False)
    report, _ = erasure.erase_from_lake(lake, -5)
    assert all(row.rows_before == row.rows_after and row.remaining == 0 for row in report.collect())
    assert len(lake.table("gold", NAMESPACE, "q3_shipping_priority").snapshots()) == 1
