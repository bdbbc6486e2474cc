"""The lake's history and change log, and the customer mart."""

from __future__ import annotations

from oracle import compare

from tierlake.plans import customers, history


def test_history_lists_every_snapshot(spark, sf001):
    rows = {(row.tbl, row.version): row for row in history.lake_history(spark, sf001).collect()}
    assert len(rows) == 8 and all(row.committed_at for row in rows.values())
    lines = [rows["silver.order_lines", version] for version in (1, 2, 3)]
    assert [(r.parent_version, r.operation, r.is_current, r.is_current_ancestor) for r in lines] == [
        (None, "append", False, True), (1, "delete", False, False), (1, "delete", True, True)]
    assert max(lines[1].rows_cnt, lines[2].rows_cnt) <= lines[0].rows_cnt


def test_the_mart_equals_sql(spark, sf01):
    compare(customers.customer_mart(spark, sf01), sf01, customers.CUSTOMER_MART_SQL)
