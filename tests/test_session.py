"""Session sizing and the shared scratch folder."""

from __future__ import annotations

from tierlake.session import new_work_dir, shared_dir, sizing_for


def test_sizing_scales_with_input_and_keeps_every_core_busy():
    big = sizing_for(100 * 2**40, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 * 2**20)
    small = sizing_for(10 * 2**20, 64)
    assert int(small["spark.sql.shuffle.partitions"]) == 128


def test_work_dirs_live_under_the_checkpoint_folder_and_never_repeat(spark):
    base = shared_dir(spark)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a.startswith(base) and b.startswith(base) and a != b
