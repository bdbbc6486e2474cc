"""Visible rows and bytes of every snapshot, as sums along the lineage.

File f, added by snapshot A and removed by the snapshots in its
``removed_in``, is visible in S when A is S or an ancestor of S and no
removing snapshot is. In tree terms its visible set is A's subtree minus the
subtrees of the removing snapshots below A. So each file adds its size at A
and subtracts it at each topmost removing snapshot below A; a removing
snapshot at or above A hides the file everywhere, one beside A's branch
never meets it. The visible total of S is then the sum of these weights over
S and its ancestors, which the pointer-jumping lineage computes for every
snapshot at once.

Classifying a removal needs one ancestor test (binary lifting), run once per
distinct (deeper node, distance, shallower node) triple. Nested removals of
the same file (one removing snapshot below another) are found by comparing
the removals within one file's own list, only for files that have several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.operators.lineage import Lineage, build_lineage, lineage_nodes, snapshot_rows
from tierlake.session import new_work_dir, shared_dir


def _node_weights(plus: DataFrame, minus: DataFrame) -> DataFrame:
    return plus.unionByName(minus).groupBy("table_id", "node").agg(
        F.sum("rc").alias("w_rows"), F.sum("sz").alias("w_bytes"), F.sum("fc").alias("w_files"))


def _with_weights(nodes: DataFrame, w: DataFrame) -> DataFrame:
    return nodes.join(w, ["table_id", "node"], "left").select(
        "table_id", "node", "parent", F.coalesce("w_rows", F.lit(0)).alias("w_rows"),
        F.coalesce("w_bytes", F.lit(0)).alias("w_bytes"), F.coalesce("w_files", F.lit(0)).alias("w_files"))


def effective_removals(added: DataFrame, lin: Lineage) -> tuple[DataFrame, DataFrame]:
    """Files that some snapshot shows, and the topmost removals (file_path, table_id, R) below the adding snapshot A.

    A file is visible in the subtree of A without the subtrees of these removals.
    """
    depth = lin.depth.select("table_id", "node", "depth")
    with_da = added.join(depth.select("table_id", F.col("node").alias("A"),
                                      F.col("depth").alias("dA")), ["table_id", "A"])
    removals = (with_da.select("file_path", "table_id", "A", "dA", F.explode("removed_in").alias("R"))
                .join(depth.select("table_id", F.col("node").alias("R"), F.col("depth").alias("dR")),
                      ["table_id", "R"]))
    # One ancestor test per distinct (lower node, distance, upper node) pair:
    # climb from the deeper of A and R by the depth difference and compare.
    r_above = F.col("dR") <= F.col("dA")
    rel = removals.select(
        "file_path", "table_id", "A", "R", "dR", r_above.alias("r_above"),
        F.when(r_above, F.col("A")).otherwise(F.col("R")).alias("lower"),
        F.when(r_above, F.col("R")).otherwise(F.col("A")).alias("upper"),
        F.abs(F.col("dA") - F.col("dR")).alias("steps"))
    tests = rel.select("table_id", "lower", "steps", "upper").distinct()
    tested = lin.ancestor_at(tests, "lower", "steps", "anc").select(
        "table_id", "lower", "steps", "upper", (F.col("anc") == F.col("upper")).alias("related"))
    # Several actions below read the classified removals; checkpoint them once.
    rel = rel.join(tested, ["table_id", "lower", "steps", "upper"]).checkpoint(eager=True)
    hidden = rel.where(F.col("r_above") & F.col("related")).select("file_path").distinct()
    below = rel.where(~F.col("r_above") & F.col("related")).select(
        "file_path", "table_id", "R", "dR")
    several = below.groupBy("file_path").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    if several.limit(1).count():
        cand = below.join(several.select("file_path"), "file_path", "left_semi")
        pairs = (cand.alias("hi").join(cand.alias("lo"), "file_path")
                 .where(F.col("hi.dR") < F.col("lo.dR"))
                 .select("file_path", F.col("lo.table_id").alias("table_id"),
                         F.col("hi.R").alias("R_hi"), F.col("lo.R").alias("R"),
                         (F.col("lo.dR") - F.col("hi.dR")).alias("up")))
        nested = lin.ancestor_at(pairs, "R", "up", "anc").where(
            F.col("anc") == F.col("R_hi")).select("file_path", "R").distinct()
        below = below.join(nested, ["file_path", "R"], "left_anti")
    return with_da.join(hidden, "file_path", "left_anti"), below.join(hidden, "file_path", "left_anti")


def subtree_sums(lin: Lineage, nodes: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` over every node (table_id, node) and all its descendants.

    Each round hands the sums of up to 2^k generations to the 2^k-th ancestor.
    """
    spark, folder = nodes.sparkSession, new_work_dir(nodes.sparkSession, "subtrees")
    nodes.select("table_id", "node", *values).write.parquet(f"{folder}/0")
    for k in range(lin.rounds + 1):
        sums = spark.read.parquet(f"{folder}/{k}")
        above = lin.levels.where(F.col("k") == k).select("table_id", "node", "anc")
        handed = sums.join(above, ["table_id", "node"]).select("table_id", F.col("anc").alias("node"), *values)
        sums.unionByName(handed).groupBy("table_id", "node").agg(
            *[F.sum(value).alias(value) for value in values]).write.parquet(f"{folder}/{k + 1}")
    return spark.read.parquet(f"{folder}/{lin.rounds + 1}")


def visible_totals(events: DataFrame, files: DataFrame) -> DataFrame:
    """Rows, bytes and number of visible data files after every snapshot-making commit.

    Fast path: the lineage is built once with the plain weights (add at the
    adding snapshot, subtract at every removing snapshot). The same lineage
    classifies each removal; only when some file needs other weights (a
    removal at or above its adding snapshot, one beside its branch, or nested
    removals) is a second pass run with the corrected weights.
    """
    shared_dir(events.sparkSession)
    nodes = lineage_nodes(events).checkpoint(eager=True)
    depth_cols = ["table_id", "node"]
    data = files.where(F.col("content") == 0).select(
        "file_path", "table_id", F.col("snapshot_id").alias("A"), "removed_in",
        F.col("record_count").alias("rc"), F.col("file_size_in_bytes").alias("sz"), F.lit(1).alias("fc"))
    node_keys = nodes.select(*depth_cols)
    added = data.join(node_keys.withColumnRenamed("node", "A"), ["table_id", "A"], "left_semi")
    entries = (added.select("file_path", "table_id", "rc", "sz", "fc", F.explode("removed_in").alias("R"))
               .join(node_keys.withColumnRenamed("node", "R"), ["table_id", "R"], "left_semi"))
    plain = _node_weights(
        added.select("table_id", F.col("A").alias("node"), "rc", "sz", "fc"),
        entries.select("table_id", F.col("R").alias("node"), (-F.col("rc")).alias("rc"),
                       (-F.col("sz")).alias("sz"), (-F.col("fc")).alias("fc")))
    lin = build_lineage(_with_weights(nodes, plain), weights=("w_rows", "w_bytes", "w_files"))

    kept, effective = effective_removals(added, lin)
    right = _node_weights(
        kept.select("table_id", F.col("A").alias("node"), "rc", "sz", "fc"),
        effective.join(kept.select("file_path", "rc", "sz", "fc"), "file_path").select(
            "table_id", F.col("R").alias("node"), (-F.col("rc")).alias("rc"),
            (-F.col("sz")).alias("sz"), (-F.col("fc")).alias("fc")))
    p = plain.select(*depth_cols, F.col("w_rows").alias("p_rows"), F.col("w_bytes").alias("p_bytes"), F.col("w_files").alias("p_files"))
    r = right.select(*depth_cols, F.col("w_rows").alias("r_rows"), F.col("w_bytes").alias("r_bytes"), F.col("w_files").alias("r_files"))
    zero = F.lit(0)
    differ = (p.join(r, depth_cols, "full_outer")
              .where((F.coalesce("p_rows", zero) != F.coalesce("r_rows", zero))
                     | (F.coalesce("p_bytes", zero) != F.coalesce("r_bytes", zero))
                     | (F.coalesce("p_files", zero) != F.coalesce("r_files", zero)))
              .limit(1).count())
    sums = lin.depth
    if differ:
        sums = build_lineage(_with_weights(nodes, right), weights=("w_rows", "w_bytes", "w_files")).depth
    return (snapshot_rows(events).select("table_id", "seq", "snapshot_id", "committed_at")
            .join(sums.select("table_id", F.col("node").alias("snapshot_id"),
                              F.col("path_w_rows").cast("long").alias("rows_cnt"),
                              F.col("path_w_bytes").cast("long").alias("bytes"),
                              F.col("path_w_files").cast("long").alias("files")),
                  ["table_id", "snapshot_id"], "left")
            .select("table_id", "seq", "snapshot_id", "committed_at",
                    F.coalesce("rows_cnt", F.lit(0)).alias("rows_cnt"),
                    F.coalesce("bytes", F.lit(0)).alias("bytes"),
                    F.coalesce("files", F.lit(0)).alias("files")))
