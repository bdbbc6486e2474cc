"""Near-duplicate documents by MinHash with tensored tables, every link verified.

Documents whose sets of word shingles are equal form one node. For each node
two small collections of MinHash keys are computed, and every pair of a key of
the first with one of the second is the key of a table, so n tables need the
hashes of about 2 * sqrt(n) keys. Nodes that share a table's key are
candidates. Candidates are gathered into groups that no link leaves; within a
group the full shingle sets decide.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.bit_maps import bit_map, may_hold
from tierlake.llm.components import connected_components
from tierlake.llm.words import WordHasher, mixed, shingle_sets
from tierlake.session import new_work_dir

#: MinHash values in a key, and the largest chance that a pair just similar enough shares no table.
VALUES, MOST_MISSED = 3, 0.00015
#: Shingles that one task compares with as many others; larger groups are cut into blocks.
_BLOCK_SHINGLES = 4_000_000


def keys_for(percent: int) -> int:
    """Keys in each of the two collections: 10 for a similarity of 85 percent, 14 for 80."""
    differs = 1 - (percent / 100) ** VALUES
    return math.ceil(math.log(MOST_MISSED / 2) / math.log(differs)) if differs > 0 else 1


def set_hash(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a set of shingles."""
    return int(mixed(np.bitwise_xor.reduce(mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)), keepdims=True)).view(np.int64)[0])


def sketches(docs: DataFrame, n_keys: int, size: int = 5) -> DataFrame:
    """For each document (doc_id, text) the size and hash of its shingle set and its two times ``n_keys`` MinHash keys.

    Without words node is null and there are no keys.
    """
    def sketch(batches):
        hasher = WordHasher(lower=True)
        factors = mixed(np.arange(1, 2 * n_keys * VALUES + 1, dtype=np.uint64)) | np.uint64(1)
        salts = mixed(np.arange(101, 101 + VALUES, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for shingles in shingle_sets(batch["text"], size, hasher):
                sizes.append(len(shingles))
                if len(shingles):
                    least = np.array([(shingles * factor).min() for factor in factors])
                    nodes.append(set_hash(shingles))
                    keys.append(mixed((mixed(least).reshape(-1, VALUES) * salts).sum(axis=1, dtype=np.uint64)).view(np.int64))
                else:
                    nodes.append(None)
                    keys.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "node", "keys"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, node long, keys array<long>")


def candidate_links(nodes: DataFrame, n_keys: int) -> DataFrame:
    """Link each node (node, keys) to the least node with which it shares the key of a table."""
    keys = nodes.select("node", F.posexplode("keys").alias("i", "key")).select(
        "node", (F.col("i") < n_keys).alias("first"), F.xxhash64("i", "key").alias("half"))
    # The key of a table can only be shared if both its halves are; most nodes have none.
    shared = keys.groupBy("half").agg(F.min("node").alias("least"), F.max("node").alias("most")).where(
        "least < most").select("half")
    halves = keys.join(shared, "half").groupBy("node").agg(
        F.collect_list(F.when(F.col("first"), F.col("half"))).alias("a"),
        F.collect_list(F.when(~F.col("first"), F.col("half"))).alias("b"))
    tables = halves.select("node", F.explode("a").alias("a"), "b").select("node", "a", F.explode("b").alias("b")).select(
        "node", F.xxhash64("a", "b").alias("key"))
    shared = (tables.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most"))
              .where("least < most").select(F.col("key").alias("shared"), "least"))
    return tables.join(shared, F.col("key") == F.col("shared")).where("node != least").select("node", "least").distinct()


def linked_sets(sets: list[np.ndarray], percent: int, ours: int) -> list[tuple[int, int]]:
    """Link all sets that chains of similar sets join to one of them, and no others.

    Two sets are similar if their intersection is at least ``percent`` of their
    union. Similar sets share one of their rarest shingles, so only sets found
    by those are compared. Every set is visited once, and only sets not reached
    before are compared with it. Pairs among the first ``ours`` sets and pairs
    of one of these with a later one are covered.
    """
    sizes = np.array([len(own) for own in sets])
    values, ids, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(values))
    ends = np.cumsum(sizes)
    ids = rank[ids]
    by_rank = [np.sort(ids[end - size:end]) for end, size in zip(ends, sizes)]
    # Similar sets share at least percent of the larger one's shingles.
    rarest = [own[:len(own) - -(-percent * len(own) // 100) + 1] for own in by_rank]
    owner = np.repeat(np.arange(len(sets)), [len(own) for own in rarest])
    shingle = np.concatenate(rarest)
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    left, links, held = np.ones(len(sets), bool), [], np.zeros(len(values), bool)
    for begin in range(len(sets)):
        if not left[begin]:
            continue
        left[begin], queue = False, [begin]
        while queue:
            at = queue.pop()
            low, high = np.searchsorted(shingle, rarest[at]), np.searchsorted(shingle, rarest[at], "right")
            near = np.unique(np.concatenate([owner[a:b] for a, b in zip(low, high)]))
            near = near[left[near] & (100 * np.minimum(sizes[near], sizes[at]) >= percent * np.maximum(sizes[near], sizes[at]))]
            if at >= ours:
                near = near[near < ours]
            if not len(near):
                continue
            held[by_rank[at]] = True
            if 8 * len(near) > len(sets):
                shared = np.add.reduceat(held[ids], ends - sizes, dtype=np.int64)[near]
            else:
                shared = np.array([np.count_nonzero(held[by_rank[other]]) for other in near])
            held[by_rank[at]] = False
            near = near[100 * shared >= percent * (sizes[near] + sizes[at] - shared)]
            left[near] = False
            links += [(other, begin) for other in near.tolist()]
            queue += near.tolist()
    return links


def in_blocks(members: DataFrame) -> DataFrame:
    """Cut large groups into blocks. Adds ``blocks``, their number in the group, and ``block``, the member's own."""
    blocks = members.groupBy(F.col("component").alias("group")).agg(
        F.ceil(F.sum("n_shingles") / _BLOCK_SHINGLES).alias("blocks"))
    return members.join(blocks, members["component"] == blocks["group"]).select(
        F.col("doc_id").alias("of"), "node", "group", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block"))


def verified_links(docs: DataFrame, members: DataFrame, percent: int, size: int) -> DataFrame:
    """Links between nodes of each group, enough to join all that belong together.

    ``members`` are in blocks; each pair of a group's blocks is compared in a
    task of its own. In a group of one block, all linked nodes are linked to the
    same one.
    """
    cells = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("a"), F.greatest("block", other).alias("b")))).alias("cell")
    wanted = bit_map(members.select(F.xxhash64("of").alias("key")))

    def candidates(batches):
        for batch in batches:
            yield batch.filter(pa.array(may_hold(wanted, batch["key"].to_numpy())))

    # Only texts of candidates, and a few others, go through the shuffle of the join.
    docs = docs.withColumn("key", F.xxhash64("doc_id"))
    docs = docs.mapInArrow(candidates, docs.schema).drop("key")
    texts = docs.join(members, docs["doc_id"].eqNullSafe(members["of"])).select("node", "group", "block", cells, "text")

    def link(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("block", "ascending"), ("node", "ascending")])
        nodes, seen, sets, ours = cell["node"].to_pylist(), {}, [], 0
        a, b = cell["cell"][0].as_py().values()
        for node, block, own in zip(nodes, cell["block"].to_pylist(), shingle_sets(cell["text"], size, WordHasher(lower=True))):
            # Rows that repeat a document's id may bring other texts.
            if node not in seen and len(own) and set_hash(own) == node:
                seen[node] = len(sets)
                sets.append(own)
                ours += block == a
        found = linked_sets(sets, percent, ours) if len(sets) > 1 else []
        names = np.array(list(seen), np.int64)
        pairs = names[np.array(found, np.int64).reshape(-1, 2)]
        return pa.table({"node": pairs[:, 0], "other": pairs[:, 1]})

    return texts.groupBy("group", "cell").applyInArrow(link, "node long, other long")


def near_duplicates(docs: DataFrame, percent: int = 85, size: int = 5) -> DataFrame:
    """Find for every document the least doc_id among all that chains of similar documents join with it.

    Similar means that the documents' sets of ``size``-word shingles (A-Z in
    lower case) share at least ``percent`` of their union. Returns doc_id,
    n_shingles and component_id. Documents without words are linked with
    nothing. The ids may be of any type that has an order. Rows with one doc_id may differ in text and are judged each by its
    own; a row whose id is null gets the id of its component, if that has any.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    folder, n_keys = new_work_dir(spark, "near-duplicates"), keys_for(percent)
    sketches(docs, n_keys, size).write.parquet(f"{folder}/sketches")
    every = spark.read.parquet(f"{folder}/sketches")
    (every.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"))
     .write.parquet(f"{folder}/nodes"))
    nodes = spark.read.parquet(f"{folder}/nodes")
    groups = connected_components(candidate_links(nodes, n_keys)).withColumnRenamed("node", "member")
    members = nodes.join(groups, nodes["node"] == groups["member"]).select("node", "doc_id", "n_shingles", "component")
    in_blocks(members).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    verified_links(docs, members, percent, size).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links").toDF("member", "component")
    if (members.agg(F.max("blocks")).first()[0] or 0) > 1:
        links = connected_components(links).withColumnRenamed("node", "member")
    labelled = nodes.join(links, nodes["node"] == links["member"], "left").select(
        "node", "doc_id", F.coalesce("component", "node").alias("component"))
    least = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id")).withColumnRenamed("component", "of")
    named = labelled.join(least, labelled["component"] == least["of"]).select(F.col("node").alias("named"), "component_id")
    return every.join(named, every["node"] == named["named"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether the document is the one to keep."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
