"""Top-k selection, globally and per group.

Global top-k is ``orderBy(...).limit(k)``, which Spark plans as
TakeOrderedAndProject: every task keeps its own k best rows and only those
reach the final merge. Per-group top-k filters ``row_number() <= k``; Spark
inserts a partial WindowGroupLimit before the shuffle, so a huge group sends
at most k rows per map task, not all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.session import shared_dir


def revenue_order(revenue: str = "revenue") -> list[Column]:
    """Highest revenue first, NULL last; ties to the earlier orderdate, then the smaller key."""
    return [F.col(revenue).desc_nulls_last(), F.col("orderdate").asc_nulls_last(),
            F.col("orderkey").asc_nulls_last(), F.col("shippriority").asc_nulls_last()]


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def ordered_next(df: DataFrame, key: str, order: list[str], value: str, out: str,
                 partitions: int | None = None) -> DataFrame:
    """``lead(value)`` over rows of the same ``key`` in ``order``, safe for hot keys.

    A window partitioned by the key alone sends every row of a hot key to one
    task. Instead the rows are range-partitioned on (key, order...), so a hot
    key spreads over several partitions; each partition computes the lead
    within its own slice, and the last row of each slice takes the first row
    of the next slice of the same key (one small row per slice).

    Range bounds come from sampling, so two evaluations could cut slices
    differently; the sliced rows are therefore checkpointed once (into the
    session's checkpoint folder) and both the rows and the slice heads are
    read from that single copy.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key, *order).withColumn("_slice", F.spark_partition_id())
    w = Window.partitionBy(key, "_slice").orderBy(*order)
    local = (ranged.withColumn(out, F.lead(value).over(w))
             .withColumn("_first", F.lag(F.lit(1)).over(w).isNull())
             .withColumn("_last", F.lead(F.lit(1)).over(w).isNull())
             .checkpoint(eager=True))
    heads = local.where("_first").select(key, "_slice", F.col(value).alias("_head"))
    nxt = heads.withColumn("_next_head", F.lead("_head").over(
        Window.partitionBy(key).orderBy("_slice"))).select(key, "_slice", "_next_head")
    return (local.join(nxt, [key, "_slice"], "left")
            .withColumn(out, F.when(F.col("_last"), F.col("_next_head")).otherwise(F.col(out)))
            .drop("_slice", "_first", "_last", "_next_head"))
