"""Comparing two tables row by row, as sets and as bags.

Both comparisons run as one aggregation over the union of the two sides,
grouped by every column (grouping treats NULL as equal to NULL). Partial
aggregation collapses repeated rows before the shuffle, so a row repeated a
million times costs one shuffled row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tierlake.session import shared_dir

#: Up to so many ranges go to every task, some 50 MB.
_BROADCAST_RANGES = 500_000


def _side_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    cols = left.columns
    if len(cols) != len(right.columns):
        raise ValueError(f"column counts differ: {cols} vs {right.columns}")
    right = right.toDF(*cols)
    tagged = left.withColumn("_side", F.lit(0)).unionByName(right.withColumn("_side", F.lit(1)))
    return tagged.groupBy(*cols).agg(
        F.sum(F.when(F.col("_side") == 0, 1).otherwise(0)).cast("long").alias("_left"),
        F.sum(F.when(F.col("_side") == 1, 1).otherwise(0)).cast("long").alias("_right"))


def set_difference_count(expected: DataFrame, actual: DataFrame, name: str = "diff_rows") -> DataFrame:
    """Distinct rows found on one side only, counted both ways (EXCEPT in each direction).

    A changed row counts 2, a missing row 1 and a duplicated row 0.
    """
    counts = _side_counts(expected, actual)
    return counts.agg(
        F.coalesce(F.sum(F.when((F.col("_left") == 0) | (F.col("_right") == 0), 1)), F.lit(0))
        .cast("long").alias(name))


def set_and_bag_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: set_diff (distinct rows on one side only), bag_diff (multiplicity gap),
    and the row counts of both sides."""
    counts = _side_counts(left, right)
    return counts.agg(
        F.coalesce(F.sum("_left"), F.lit(0)).cast("long").alias("left_rows"),
        F.coalesce(F.sum("_right"), F.lit(0)).cast("long").alias("right_rows"),
        F.coalesce(F.sum(F.when((F.col("_left") == 0) | (F.col("_right") == 0), 1)), F.lit(0))
        .cast("long").alias("set_diff"),
        F.coalesce(F.sum(F.abs(F.col("_left") - F.col("_right"))), F.lit(0))
        .cast("long").alias("bag_diff"))


def same_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: whether both sides hold the same rows with the same multiplicity."""
    return set_and_bag_difference(left, right).select(
        (F.col("bag_diff") == 0).alias("same_rows"))


def _range_of(frame: DataFrame, key: str, width: int) -> Column:
    """The range a key falls in: neighbouring whole numbers share one, other types are spread by their hash."""
    if isinstance(frame.schema[key].dataType, IntegralType):
        return F.floor(F.col(key) / width)
    return F.floor(F.xxhash64(key) / (width << 32))


def differing_keys(original: DataFrame, copy: DataFrame, key: str, width: int = 1024) -> DataFrame:
    """Keys whose rows differ between two tables with equal columns: rows ``missing`` from the copy and ``extra`` in it.

    One pass over both sides adds up row digests by range of ``width`` keys. In
    ranges whose sums differ they are added up once more, by ranges of a 32nd of
    the width, so that faults spread thinly over all keys are closed in on as
    well. Only rows in narrow ranges that differ are then compared, in all columns
    and with their repeats; the bounds of these ranges reach the scan as a
    filter, so files outside them are not read again. NULL equals NULL, also as
    a key.
    """
    shared_dir(original.sparkSession)
    columns = original.columns
    sides = original, copy.select(*columns)

    def digests(side: DataFrame, sign: int) -> DataFrame:
        # A hash leaves NULLs out, so which columns are NULL is hashed as well.
        digest = F.xxhash64(*columns, *[F.col(name).isNull() for name in columns])
        return side.select(key, F.lit(sign).alias("_rows"), (F.lit(sign) * digest.cast("decimal(20,0)")).alias("_digest"))

    coarse = _differing_ranges(*[digests(side, sign) for side, sign in zip(sides, (1, -1))], key, width)
    narrow = max(1, width // 32)
    fine = _differing_ranges(*[_in_ranges(digests(side, sign), key, width, coarse) for side, sign in zip(sides, (1, -1))],
                             key, narrow)
    surplus = F.col("_left") - F.col("_right")
    return _side_counts(*[_in_ranges(side, key, narrow, fine) for side in sides]).where(surplus != 0).groupBy(key).agg(
        F.sum(F.greatest(surplus, F.lit(0))).alias("missing"), F.sum(F.greatest(-surplus, F.lit(0))).alias("extra"))


def _differing_ranges(left: DataFrame, right: DataFrame, key: str, width: int) -> DataFrame:
    """Ranges of ``width`` keys in which the signed row counts or digests of both sides don't add up to 0."""
    return left.unionByName(right).groupBy(_range_of(left, key, width).alias("_range")).agg(
        F.sum("_rows").alias("_rows"), F.sum("_digest").alias("_digest"), F.min(key).alias("_low"),
        F.max(key).alias("_high")).where("_rows != 0 OR _digest != 0").select("_range", "_low", "_high").checkpoint()


def _in_ranges(side: DataFrame, key: str, width: int, ranges: DataFrame) -> DataFrame:
    """The rows whose keys fall in one of the ranges; they are shuffled for it only if the ranges are very many."""
    low, high, nulls, count = ranges.agg(
        F.min("_low"), F.max("_high"), F.count_if(F.col("_low").isNull()), F.count(F.lit(1))).first()
    within = F.col(key).between(F.lit(low), F.lit(high)) if low is not None else F.lit(False)
    near = side.where(within | F.col(key).isNull() if nulls else within)
    wanted = ranges.select("_range")
    return near.join(F.broadcast(wanted) if count <= _BROADCAST_RANGES else wanted,
                     _range_of(side, key, width).eqNullSafe(wanted["_range"]), "left_semi")
