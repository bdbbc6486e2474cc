"""Changes to partitioned tables write only the partitions they touch, and a delivery can be withdrawn from all layers."""

from __future__ import annotations

import os

import pytest
from oracle import as_bag, compare, rows_of
from pyspark.sql import functions as F
from tierlake.plans import withdrawal
from tierlake.plans.medallion import open_lake
from tierlake.sources.raw import read_order_feeds


def _folders(table):
    newest = table.data_paths()[-1].removeprefix("file:")
    return sorted(name.split("=")[1] for name in os.listdir(newest) if "=" in name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_withdrawn_rows_match_sql(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    compare(withdrawal.withdraw_delivery(spark, base), base, withdrawal.WITHDRAWN_ROWS_SQL)


def test_a_stopped_withdrawal_goes_on_and_ends_as_a_rebuild_would(spark, sf01, monkeypatch):
    feeds, faulty = read_order_feeds(spark, sf01), F.col("receiptdate").between("1995-04-01", "1995-04-30")
    lake, rebuilt = open_lake(spark, None, "withdrawn"), open_lake(spark, None, "rebuilt")
    withdrawal.build_monthly_layers(lake, feeds)
    tables = [lake.table(*name) for name in (("silver", "tpch", "order_lines"), ("gold", "tpch", "q3_shipping_priority"))]
    with monkeypatch.context() as stopped:
        stopped.setattr(withdrawal, "silver_lines", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            withdrawal.withdraw(lake, "april", faulty)
    months = withdrawal.withdraw(lake, "april", faulty)
    assert 0 < len(months) < 12 and _folders(tables[0]) == sorted(m for m in months if m and m > "1995-02")
    versions = [table.current_snapshot_id() for table in tables]
    assert withdrawal.withdraw(lake, "april", faulty) == months and versions == [t.current_snapshot_id() for t in tables]
    withdrawal.build_monthly_layers(rebuilt, {**feeds, "lineitem": feeds["lineitem"].where(~F.coalesce(faulty, F.lit(False)))})
    for table in tables:
        same = rebuilt.table(table.layer, table.namespace, table.name)
        assert as_bag(rows_of(table.read())) == as_bag(rows_of(same.read()))
