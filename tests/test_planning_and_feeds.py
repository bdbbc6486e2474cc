"""Freshness, storage by day and blocking suppliers against SQL; feeds stored as a file or as a folder."""

from __future__ import annotations

import pytest
from oracle import as_bag, compare, rows_of

from tierlake.plans import planning, suppliers
from tierlake.sources.raw import SchemaMismatch, read_table
from tierlake.streaming import feeds


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (planning.layer_freshness_report, planning.LAYER_FRESHNESS_SQL),
    (planning.storage_trend_daily, planning.STORAGE_TREND_SQL),
    (planning.expire_snapshots, planning.EXPIRED_SNAPSHOTS_SQL),
    (suppliers.suppliers_blocking_orders, suppliers.SUPPLIERS_BLOCKING_SQL)])
def test_reports_equal_sql(spark, data_root, scale, job, sql):
    compare(job(spark, f"{data_root}/{scale}"), f"{data_root}/{scale}", sql)


def test_inputs_are_followed_through_shared_tables_and_cycles(spark):
    links = [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (5, 4), (1, 2), (6, 6)]
    found = planning.reachable_inputs(spark.createDataFrame(links, "table_id long, input_id long"))
    expected = {1: {2, 3, 4, 5}, 2: {4, 5}, 3: {4, 5}, 4: {4, 5}, 5: {4, 5}, 6: {6}}
    assert sorted(tuple(row) for row in found.collect()) == sorted((a, b) for a, others in expected.items() for b in others)
    assert planning.reachable_inputs(spark.createDataFrame([], "table_id long, input_id long")).count() == 0


def test_streams_read_a_folder_of_part_files_like_a_single_file(spark, sf001, tmp_path):
    for name in ("raw_lineitem", "raw_orders", "order_changes"):
        read_table(spark, sf001, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (feeds.bronze_stream_ingest, feeds.orders_cdc_stream_upsert, feeds.change_counts_stream):
        one, many = (job(spark, folder) for folder in (sf001, str(tmp_path)))
        one, many = (rows_of(frame.drop("_ingested_at")) for frame in (one, many))
        assert one and as_bag(one) == as_bag(many)


@pytest.mark.parametrize("missing", ["comment", "mktsegment"])
def test_a_column_missing_in_one_file_only_is_noticed(spark, sf001, tmp_path, missing):
    customers = read_table(spark, sf001, "raw_customer")
    customers.coalesce(1).write.parquet(f"{tmp_path}/raw_customer.parquet")
    customers.drop(missing).coalesce(1).write.mode("append").parquet(f"{tmp_path}/raw_customer.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "raw_customer")
