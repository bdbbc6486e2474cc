"""Snapshot lineage over a table commit log, computed without enumerating paths.

Snapshots form a forest per table: each snapshot-making commit names its
parent. Questions such as "is S an ancestor of the current snapshot" or "how
deep is S" would naively walk parent links one step per round, or emit every
(snapshot, ancestor) pair, which grows with the square of the history.

Here the walk uses pointer jumping: round k joins the node table with itself
to learn each node's 2^k-th ancestor, so a chain of n commits needs
ceil(log2(n)) rounds of node-sized joins. The per-round tables are
written to the session's checkpoint folder to keep plans short and to
survive executor loss. Any "ancestor at distance s" question is then
answered with at most log2(n) joins against those levels (binary lifting).

A parent that no commit made is kept as a root node: it counts as an
ancestor, its own parents are unknown.
"""

from __future__ import annotations

from dataclasses import dataclass

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tierlake.session import new_work_dir

SNAPSHOT_EVENTS = ("append", "overwrite", "delete")


class LineageCycle(ValueError):
    """Parent links that loop back, so no depth exists."""


def snapshot_rows(events: DataFrame) -> DataFrame:
    """Rows of the log that make a snapshot."""
    return events.where(F.col("event").isin(*SNAPSHOT_EVENTS))


def table_heads(events: DataFrame) -> DataFrame:
    """Per table: the highest-seq row's event, snapshot and columns.

    ``max_by`` aggregates partially on the map side, so a table with a very
    long log costs one row per map task in the shuffle.
    """
    head = F.max_by(F.struct("event", "snapshot_id", "columns"), "seq")
    return events.groupBy("table_id").agg(head.alias("h")).select(
        "table_id", F.col("h.event").alias("last_event"),
        F.col("h.snapshot_id").alias("current_id"), F.col("h.columns").alias("current_columns"))


def lineage_nodes(events: DataFrame) -> DataFrame:
    """(table_id, node, parent): made snapshots plus unknown parents as roots.

    A snapshot id made by more than one row takes the parent of its earliest row.
    """
    made = snapshot_rows(events).groupBy("table_id", "snapshot_id").agg(
        F.min_by("parent_id", "seq").alias("parent")).withColumnRenamed("snapshot_id", "node")
    unknown = (made.where(F.col("parent").isNotNull())
               .select("table_id", F.col("parent").alias("node")).distinct()
               .join(made.select("table_id", "node"), ["table_id", "node"], "left_anti")
               .withColumn("parent", F.lit(None).cast("long")))
    return made.unionByName(unknown)


@dataclass
class Lineage:
    """Depth of every node and its 2^k-th ancestors."""

    depth: DataFrame   # table_id, node, depth
    levels: DataFrame  # table_id, node, k, anc   (anc = 2^k-th ancestor; absent when none)
    rounds: int

    def ancestor_at(self, query: DataFrame, node_col: str, steps_col: str,
                    out_col: str = "ancestor") -> DataFrame:
        """Add the ancestor ``steps`` links above ``node`` (NULL when steps < 0 or too far)."""
        cur = "_cur"
        q = query.withColumn(cur, F.when(F.col(steps_col) >= 0, F.col(node_col)))
        for k in range(self.rounds + 1):
            lvl = (self.levels.where(F.col("k") == k)
                   .select(F.col("table_id").alias("_tid"), F.col("node").alias("_node"),
                           F.col("anc").alias("_anc")))
            bit = F.shiftright(F.col(steps_col), k).bitwiseAND(F.lit(1)) == 1
            q = (q.join(lvl, (F.col("table_id") == F.col("_tid")) & (F.col(cur) == F.col("_node")),
                        "left")
                 .withColumn(cur, F.when(bit, F.col("_anc")).otherwise(F.col(cur)))
                 .drop("_tid", "_node", "_anc"))
        too_far = F.shiftright(F.col(steps_col), self.rounds + 1) > 0
        return q.withColumn(out_col, F.when(too_far, F.lit(None)).otherwise(F.col(cur))).drop(cur)


def _jump(state: DataFrame, weights: tuple[str, ...] = ()) -> DataFrame:
    """One doubling: every node learns the ancestor twice as far up."""
    y = state.select(F.col("table_id").alias("y_tid"), F.col("node").alias("y"),
                     F.col("a").alias("ya"), F.col("t").alias("yt"), F.col("d").alias("yd"),
                     *[F.col(f"s_{w}").alias(f"ys_{w}") for w in weights])
    jumped = state.join(y, (F.col("table_id") == F.col("y_tid")) & (F.col("a") == F.col("y")),
                        "left")
    has = F.col("a").isNotNull()
    return jumped.select(
        "table_id", "node",
        F.when(has, F.col("ya")).alias("a"),
        F.when(has, F.col("yt")).otherwise(F.col("t")).alias("t"),
        F.when(has, F.col("d") + F.col("yd")).otherwise(F.col("d")).alias("d"),
        *[F.when(has, F.col(f"s_{w}") + F.col(f"ys_{w}")).otherwise(F.col(f"s_{w}"))
          .alias(f"s_{w}") for w in weights])


def build_lineage(nodes: DataFrame, max_rounds: int = 62, weights: tuple[str, ...] = (),
                  doublings_per_job: int = 2) -> Lineage:
    """Pointer jumping over (table_id, node, parent[, weight columns]).

    State per node: ``a`` its 2^k-th ancestor (NULL past the root), ``t`` the
    farthest ancestor reached so far, ``d`` the distance to it and, for each
    weight column w, ``s_w`` the sum of w from the node up to ``t``
    (excluding ``t``); with the root's own weight added this is the sum of w
    over the node and all its ancestors. Several doublings run per job (the
    plan of one job repeats the previous state 2^doublings times, which
    exchange reuse collapses); the result is written as Parquet under a
    fresh folder of the session's checkpoint directory and read back, which
    cuts the plan and survives executor loss. An observed count of nodes that
    still have an ancestor to jump to ends the loop without an extra job.
    """
    spark = nodes.sparkSession
    work = new_work_dir(spark, "lineage")

    def write_rounds(parts: list[tuple[int, DataFrame]]) -> int:
        last_k, last = parts[-1]
        obs = Observation(f"lineage_{last_k}_{uuid.uuid4().hex[:6]}")
        out = None
        for k, df in parts:
            tagged = df.withColumn("round", F.lit(k))
            out = tagged if out is None else out.unionByName(tagged)
        out = out.observe(obs, F.count(F.when((F.col("round") == last_k) & F.col("a").isNotNull(),
                                              1)).alias("active"))
        out.write.mode("append").partitionBy("round").parquet(work)
        return obs.get["active"]

    start = nodes.select(
        "table_id", "node", F.col("parent").alias("a"),
        F.coalesce("parent", "node").alias("t"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("d"),
        *[F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.col(w)).cast("long")
          .alias(f"s_{w}") for w in weights])
    active = write_rounds([(0, start)])
    k = 0
    while active > 0:
        if k >= max_rounds:
            raise LineageCycle("parent links do not reach a root")
        state = spark.read.parquet(f"{work}/round={k}")
        parts = []
        for step in range(1, doublings_per_job + 1):
            state = _jump(state, weights)
            parts.append((k + step, state))
        active = write_rounds(parts)
        k += doublings_per_job
    final = spark.read.parquet(f"{work}/round={k}")
    levels = (spark.read.parquet(work).where(F.col("a").isNotNull())
              .select("table_id", "node", F.col("round").alias("k"), F.col("a").alias("anc")))
    depth = final.select("table_id", "node", F.col("d").alias("depth"))
    if weights:
        root_w = nodes.select(F.col("table_id").alias("r_tid"), F.col("node").alias("r_node"),
                              *[F.col(w).cast("long").alias(f"r_{w}") for w in weights])
        sums = final.join(root_w, (F.col("table_id") == F.col("r_tid"))
                          & (F.col("t") == F.col("r_node")), "left")
        depth = sums.select("table_id", "node", F.col("d").alias("depth"), *[
            (F.col(f"s_{w}") + F.coalesce(F.col(f"r_{w}"), F.lit(0))).alias(f"path_{w}")
            for w in weights])
    return Lineage(depth=depth, levels=levels, rounds=k)


def current_ancestors(events: DataFrame, lineage: Lineage | None = None) -> tuple[DataFrame, Lineage]:
    """(table_id, node, is_current_ancestor, current_id, depth) for every lineage node.

    ``is_current_ancestor`` is true for the table's current snapshot (the one
    on its highest-seq row) and every ancestor of it.
    """
    lineage = lineage or build_lineage(lineage_nodes(events))
    heads = table_heads(events).select("table_id", "current_id")
    # Round k adds the 2^k-th ancestors of all found so far, so each is found once.
    found = heads.withColumnRenamed("current_id", "node")
    for k in range(lineage.rounds + 1):
        above = lineage.levels.where(F.col("k") == k).select("table_id", "node", "anc")
        found = found.join(above, ["table_id", "node"], "left").select(
            "table_id", F.explode(F.array_compact(F.array("node", "anc"))).alias("node"))
    flagged = (lineage.depth.join(heads, "table_id", "left")
               .join(found.withColumn("found", F.lit(True)), ["table_id", "node"], "left")
               .select("table_id", "node", "current_id", "depth",
                       F.coalesce("found", F.lit(False)).alias("is_current_ancestor")))
    # Node-sized and read by several joins downstream: materialize it once.
    return flagged.checkpoint(eager=True), lineage


def file_flags(files: DataFrame, path_nodes: DataFrame) -> DataFrame:
    """Per file: whether its adding snapshot is on a path, and whether a removal is.

    ``path_nodes``: (table_id, node, on_path, is_tip) where ``is_tip`` marks
    the path's newest node. Adds ``added_on_path``, ``removed_above_tip`` (a
    removing snapshot on the path other than the tip) and ``removed_at_tip``.
    """
    on = path_nodes.where("on_path").select("table_id", "node", "is_tip")
    added = files.join(on.select("table_id", F.col("node").alias("snapshot_id"),
                                 F.lit(True).alias("added_on_path")),
                       ["table_id", "snapshot_id"], "left")
    removals = (files.select("file_path", "table_id", F.explode("removed_in").alias("node"))
                .join(on, ["table_id", "node"])
                .groupBy("file_path")
                .agg(F.max(~F.col("is_tip")).alias("removed_above_tip"),
                     F.max(F.col("is_tip")).alias("removed_at_tip")))
    return (added.join(removals, "file_path", "left")
            .withColumn("added_on_path", F.coalesce("added_on_path", F.lit(False)))
            .withColumn("removed_above_tip", F.coalesce("removed_above_tip", F.lit(False)))
            .withColumn("removed_at_tip", F.coalesce("removed_at_tip", F.lit(False))))


def current_files(events: DataFrame, files: DataFrame, live_only: bool = True) -> DataFrame:
    """Files visible in each table's current snapshot (all content kinds)."""
    flagged, _ = current_ancestors(events)
    heads = table_heads(events)
    path = flagged.select("table_id", "node", F.col("is_current_ancestor").alias("on_path"),
                          (F.col("node") == F.col("current_id")).alias("is_tip"))
    f = file_flags(files, path)
    visible = f.where(F.col("added_on_path") & ~F.col("removed_above_tip") & ~F.col("removed_at_tip"))
    if live_only:
        live = heads.where(F.col("last_event") != "drop").select("table_id")
        visible = visible.join(live, "table_id", "left_semi")
    return visible.drop("added_on_path", "removed_above_tip", "removed_at_tip")
