"""A Merkle manifest of a dataset: one digest for all rows, and for every row a witness that it is part of it.

Rows are leaves; every 8 neighbouring nodes are hashed into one until a single
node is left. Nodes are appended in aligned blocks. While a subtree is open, its
nodes hold the part of their witness known so far, and each sibling subtree that
is completed later extends it. The roots of the blocks are then appended to the
tree above in the same way, whose witnesses extend those of the blocks.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.session import new_work_dir

#: Nodes that are hashed together, and levels of a block: 32,768 leaves.
FAN, BLOCK_LEVELS = 8, 5
#: Leaves that one task sorts, about.
_SORTED_ROWS = 1_000_000
WITNESS = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """The SHA-256 of texts, one after the other, in lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: of each value ``-`` if it is null, else its length in bytes, a colon, and the value as text."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts])


def append_nodes(digests: list[str], levels: int) -> tuple[str, list[list[dict]]]:
    """Append nodes to an empty tree of so many levels: its root and the witness of every node.

    A witness has an entry for each level: what stands before and after the node's ancestor in its run.
    """
    witnesses: list[list[dict]] = [[] for _ in digests]
    # For each level the completed subtrees of the run that is still open: digest, first node, end.
    open_runs: list[list[tuple[str, int, int]]] = [[] for _ in range(levels + 1)]

    def complete(level: int) -> None:
        run, open_runs[level] = open_runs[level], []
        joined = "".join(node for node, _, _ in run)
        for place, (node, first, end) in enumerate(run):
            part = {"before": joined[:place * len(node)], "after": joined[(place + 1) * len(node):]}
            for at in range(first, end):
                witnesses[at].append(part)
        open_runs[level + 1].append((hashlib.sha256(joined.encode()).hexdigest(), run[0][1], run[-1][2]))

    for at, node in enumerate(digests):
        open_runs[0].append((node, at, at + 1))
        level = 0
        while level < levels and len(open_runs[level]) == FAN:
            complete(level)
            level += 1
    for level in range(levels):
        if open_runs[level]:
            complete(level)
    return open_runs[levels][0][0], witnesses


def numbered(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Add ``place``, the rank from 0 of each row in its group, and ``total``, the group's rows.

    Rows are cut into sorted slices across all groups, so a large group is
    spread over many tasks. Rows alike in ``order`` follow their digest.
    """
    spark, folder = rows.sparkSession, new_work_dir(rows.sparkSession, "numbered")
    slices = max(1, -(-rows.count() // _SORTED_ROWS))
    (rows.repartitionByRange(slices, group, order, "digest").sortWithinPartitions(group, order, "digest")
     .withColumn("slice", F.spark_partition_id()).withColumn("row_id", F.monotonically_increasing_id())
     .write.parquet(folder))
    rows = spark.read.parquet(folder)
    parts = rows.groupBy(group, "slice").agg(F.min("row_id").alias("first"), F.count("*").alias("held"))
    before, whole = Window.partitionBy(group).orderBy("slice"), Window.partitionBy(group)  # a row for each slice
    parts = parts.select(
        F.col(group).alias("of"), F.col("slice").alias("in"), F.sum("held").over(whole).alias("total"),
        (F.sum("held").over(before) - F.col("held") - F.col("first")).alias("shift"))
    return rows.join(parts, rows[group].eqNullSafe(parts["of"]) & (rows["slice"] == parts["in"])).withColumn(
        "place", F.col("row_id") + F.col("shift")).drop("of", "in", "slice", "row_id", "shift")


def witnessed(nodes: DataFrame) -> DataFrame:
    """Append nodes to their trees: each one's witness and the root of its tree.

    ``nodes`` has tree, place (from 0, without gaps), total (the tree's nodes)
    and digest; repeated digests are nodes of their own. Returns tree, place,
    digest, root and witness.
    """
    spark, folder = nodes.sparkSession, new_work_dir(nodes.sparkSession, "witnesses")
    size = FAN ** BLOCK_LEVELS

    def append(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        digests, total, levels = block["digest"].to_pylist(), block["total"][0].as_py(), 0
        while FAN ** levels < total and levels < BLOCK_LEVELS:
            levels += 1
        root, witnesses = append_nodes(digests, levels)
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return pa.table({"tree": block["tree"], "block": block["block"], "place": block["place"], "total": block["total"],
                         "digest": block["digest"], "root": pa.array([root] * len(block), pa.string()),
                         "witness": pa.array(witnesses, kind)})

    (nodes.select("tree", F.expr(f"place div {size}").alias("block"), "place", "total", "digest").groupBy("tree", "block")
     .applyInArrow(append, f"tree long, block long, place long, total long, digest string, root string, witness {WITNESS}")
     .write.option("compression", "zstd").parquet(folder))
    blocks = spark.read.parquet(folder)
    if blocks.where(F.col("block") > 0).isEmpty():
        return blocks.drop("block", "total")
    roots = blocks.where(F.col("place") % size == 0).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("total") / size).alias("total"), F.col("root").alias("digest"))
    above = witnessed(roots).select(
        F.col("tree").alias("of"), F.col("place").alias("at"), F.col("root").alias("top"), F.col("witness").alias("further"))
    return blocks.join(above, (blocks["tree"] == above["of"]) & (blocks["block"] == above["at"])).select(
        "tree", "place", "digest", F.col("top").alias("root"), F.concat("witness", "further").alias("witness"))


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf leads to by a witness; that of the tree if the leaf is unchanged."""
    return F.aggregate(witness, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def build_manifest(leaves: DataFrame) -> DataFrame:
    """The manifest of ``leaves`` (part, id, digest and other columns): adds subroot, root and witness.

    The leaves of each part, in the order of id, make up a tree; the roots of
    the trees, in the order of part, null first, are the leaves of the last one.
    Only leaves that are alike in part, id and digest can't be told apart, which
    makes no difference. No leaves give no rows. ``leaves`` is read several
    times, so it should be a stored table.
    """
    spark, folder = leaves.sparkSession, new_work_dir(leaves.sparkSession, "manifest")
    parts = leaves.groupBy("part").agg(F.lit("").alias("digest")).withColumn("all", F.lit(0))
    numbered(parts, "all", "part").select(
        F.col("part").alias("of"), F.col("place").alias("tree"), F.col("total").alias("trees")).write.parquet(f"{folder}/trees")
    trees = spark.read.parquet(f"{folder}/trees")
    rows = numbered(leaves, "part", "id")
    (rows.join(trees, rows["part"].eqNullSafe(trees["of"])).drop("of").write.parquet(f"{folder}/leaves"))
    rows = spark.read.parquet(f"{folder}/leaves")
    found = witnessed(rows.select("tree", "place", "total", "digest"))
    found.write.option("compression", "zstd").parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found").select(
        F.col("tree").alias("in"), F.col("place").alias("at"), F.col("root").alias("subroot"), "witness")
    subroots = found.where(F.col("at") == 0).join(trees, F.col("in") == F.col("tree")).select(
        F.lit(0).cast("long").alias("tree"), F.col("in").alias("place"), F.col("trees").alias("total"),
        F.col("subroot").alias("digest"))
    above = witnessed(subroots).select(F.col("place").alias("of"), "root", F.col("witness").alias("further"))
    return (rows.join(found, (F.col("tree") == F.col("in")) & (F.col("place") == F.col("at")))
            .join(above, F.col("tree") == F.col("of"))
            .withColumn("witness", F.concat("witness", "further"))
            .drop("in", "at", "of", "further", "tree", "trees", "place", "total"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents by language, and whether each document still leads to the root.

    A third of the documents, by the CRC-32 of their id, are checked with A-Z
    in lower case, which the manifest must notice wherever it changes the text.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder, capitals = new_work_dir(spark, "leaves"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rest = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0,
                     leaf_digest(*rest, F.translate("text", capitals, capitals.lower())))
    docs.select(F.col("lang").alias("part"), F.col("doc_id").alias("id"), leaf_digest(*rest, F.col("text")).alias("digest"),
                changed.alias("changed")).write.parquet(folder)
    siblings = F.array_join(F.transform("witness", lambda level: F.concat(level["before"], level["after"])), "")
    return build_manifest(spark.read.parquet(folder)).select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("changed", "digest"), F.col("witness")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
