"""Applying an order change feed (inserts, updates, deletes) to a keyed table.

The latest change per key wins, by (changed_at, received_at, change_id), so
the result does not depend on arrival order. Picking the winner is a
``max_by`` aggregation per key, which Spark combines partially on the map
side: a key with millions of changes still ships one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.text import normalized_lower

OPS = ("insert", "update", "delete")
CHANGE_VALUES = ["orderstatus", "orderpriority", "totalprice", "shippriority"]
ORDER_COLUMNS = ["orderkey", "custkey", "orderstatus", "totalprice", "orderdate",
                 "orderpriority", "clerk", "shippriority", "comment"]
BASE_COLUMNS = ["custkey", "orderdate", "clerk", "comment"]


def change_rank() -> Column:
    """Ordering of changes of one key: later change time, then later arrival, then id."""
    return F.struct("changed_at", "received_at", "change_id")


def classify_changes(changes: DataFrame) -> DataFrame:
    """Tag each change with ``reason``: 'ok', 'bad_op' or 'null_orderkey'.

    ``op`` is normalized where the change is ok; other changes keep it as it came.
    """
    op = normalized_lower("op")
    tagged = changes.withColumn(
        "reason",
        F.when(F.col("orderkey").isNull(), F.lit("null_orderkey"))
        .when(~F.coalesce(op.isin(*OPS), F.lit(False)), F.lit("bad_op"))
        .otherwise(F.lit("ok")))
    return tagged.withColumn("op", F.when(F.col("reason") == "ok", op).otherwise(F.col("op")))


def latest_changes(valid: DataFrame) -> DataFrame:
    """The winning change per orderkey: (orderkey, op, the four values, rank struct)."""
    payload = F.struct("op", *CHANGE_VALUES, "changed_at", "received_at", "change_id")
    return valid.groupBy("orderkey").agg(F.max_by(payload, change_rank()).alias("w")).select(
        "orderkey", F.col("w.op").alias("op"),
        *[F.col(f"w.{c}").alias(c) for c in CHANGE_VALUES],
        F.struct(F.col("w.changed_at").alias("changed_at"),
                 F.col("w.received_at").alias("received_at"),
                 F.col("w.change_id").alias("change_id")).alias("rank"))


def apply_changes(start: DataFrame, winners: DataFrame) -> DataFrame:
    """Current orders: the start rows with each key's winning change applied.

    A winning delete removes the order; an insert or update takes the four
    changed values from the change (NULLs included) and the other columns
    from the start row, NULL without one.
    """
    s = start.select(*ORDER_COLUMNS)
    w = winners.select("orderkey", F.col("op").alias("_op"),
                       *[F.col(c).alias(f"_new_{c}") for c in CHANGE_VALUES])
    joined = s.join(w, "orderkey", "full_outer")
    changed = F.col("_op").isNotNull()
    cols = []
    for c in ORDER_COLUMNS:
        if c in CHANGE_VALUES:
            cols.append(F.when(changed, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.where(F.coalesce(F.col("_op"), F.lit("")) != "delete").select(*cols)


def version_history(valid: DataFrame) -> DataFrame:
    """Collapse re-sent changes: equal key, op, values and change time are one change."""
    return valid.groupBy("orderkey", "op", *CHANGE_VALUES, "changed_at").agg(
        F.min("received_at").alias("received_at"), F.min("change_id").alias("change_id"))


def states_on_days(asked: DataFrame, start: DataFrame, valid: DataFrame) -> DataFrame:
    """The order state in force at the end of each asked (orderkey, day).

    Returns each distinct pair with ``held``: the last change up to that day,
    or the start row with the op ``initial``; pairs without either have none.
    Changes are cut down to the last one of each order and day before orders
    are looked at one by one, so an order with any number of changes or
    questions has at most two rows per calendar day there.
    """
    values = ["orderstatus", "orderpriority", "totalprice"]
    daily = valid.groupBy("orderkey", F.to_date("changed_at").alias("day")).agg(
        F.max_by(F.struct("op", *values), change_rank()).alias("state"))
    first = start.select("orderkey", F.lit(None).cast("date").alias("day"),
                         F.struct(F.lit("initial").alias("op"), *values).alias("state"))
    known = first.unionByName(daily).withColumn("asked", F.lit(False))
    asked = asked.select("orderkey", "day").dropna().distinct().withColumn("asked", F.lit(True))
    # Rows of one day are peers in a range frame, so a day's change counts for a question of that day.
    until_day = Window.partitionBy("orderkey").orderBy(F.col("day").asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return known.unionByName(asked, allowMissingColumns=True).withColumn(
        "held", F.last("state", ignorenulls=True).over(until_day)).where("asked").select("orderkey", "day", "held")


def row_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Net changes that turn ``before`` into ``after``, two versions of a table with a unique ``key``.

    One row per key that was inserted, updated or deleted, with the names of
    the columns an update changed and the values after the change (for a
    delete, those before it). NULL equals NULL only.
    """
    columns = before.columns
    old, new = (side.select(key, F.struct(*columns).alias(name)) for side, name in ((before, "_old"), (after, "_new")))
    both = old.join(new, key, "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new")))
    kind = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"_old.{name}").eqNullSafe(F.col(f"_new.{name}")), F.lit(name)) for name in columns]))
    rows = both.select(
        kind.alias("change"), differing.alias("differing"), F.coalesce("_new", "_old").alias("row"))
    return rows.select(
        f"row.{key}", "change",
        F.when(F.col("change") == "update", F.col("differing")).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        *[f"row.{name}" for name in columns if name != key])
