"""Approximate nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Every vector gets one more component that brings all of them to the same
length, so the largest inner product is also the least distance. A table cuts
the projections on a few random Gaussian directions into intervals; a cell is
one interval for each direction. Projections of two vectors at a known distance
follow a normal distribution around each other, so the chance that a neighbour
lies in a cell can be estimated from the query's own projections. A query
first visits its own cell in each table. The last of the neighbours found there
tells how near those still missing must be. The query then visits further cells
by falling chance, until the tables together miss such a neighbour with the
accepted chance only. What they find is merged and ranked by the exact product.

The fewer the dimensions that vectors really vary in, the fewer cells a query
visits. Among random vectors of many dimensions no order of visits helps much,
and most cells are visited.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.session import new_work_dir

#: Width of an interval, when projections have a variance of one; each direction has four intervals.
_WIDTH = 2.0
#: Vectors or queries of a cell that meet in one task; cells with more are cut into slices.
_SLICE_ROWS = 32_768


@dataclass
class Tables:
    """Random directions (table, direction, component), their shifts, and the length of the longest vector."""

    directions: np.ndarray
    shifts: np.ndarray
    longest: float

    def _edges(self) -> np.ndarray:
        return _WIDTH * np.arange(-1, 2) - self.shifts[..., None]

    def cells(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """The cell of every vector in each table (table, vector); queries count as the longest vectors."""
        scaled = vectors / (np.linalg.norm(vectors, axis=1)[:, None] if queries else self.longest)
        filler = np.sqrt(np.clip(1 - np.einsum("ij,ij->i", scaled, scaled), 0, None))
        at = self.directions[..., :-1] @ scaled.T + self.directions[..., -1:] * filler
        intervals = (at[..., None] > self._edges()[:, :, None, :]).sum(axis=-1)
        return np.einsum("tkv,k->tv", intervals, 4 ** np.arange(intervals.shape[1], dtype=np.int64))

    def chances(self, queries: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """The chance that a vector whose product with the query is ``floor`` lies in an interval.

        The result has the axes table, query, direction and interval.
        """
        norms = np.linalg.norm(queries, axis=1)
        near = np.clip(floor / (norms * self.longest), 0, 0.9999)[:, None, None]
        at = np.einsum("tkc,qc->tqk", self.directions[..., :-1], queries / norms[:, None])[..., None]
        z = (self._edges()[:, None] - near * at) / np.sqrt(1 - near ** 2)
        below = 0.5 * (1 + np.tanh(0.7978845608 * (z + 0.044715 * z ** 3)))  # the normal distribution, to 0.0003
        return np.diff(below, prepend=0.0, append=1.0, axis=-1)


def cells_by_chance(chances: np.ndarray, goal: float, least: float = 0.01) -> np.ndarray:
    """Cells by falling chance until their chances add up to ``goal``.

    ``chances`` (direction, interval) are multiplied over the directions. Cells
    below a bound are never built; the bound falls until enough are left.
    """
    rest = np.append(np.cumprod(chances.max(axis=1)[::-1])[::-1][1:], 1.0)
    while True:
        found, cells = np.ones(1), np.zeros(1, np.int64)
        for place, (own, best) in enumerate(zip(chances, rest)):
            found = np.outer(found, own).ravel()
            cells = np.add.outer(cells, np.arange(len(own)) * 4 ** place).ravel()
            kept = found * best >= least
            found, cells = found[kept], cells[kept]
        if found.sum() >= goal or least < 1e-15:
            order = np.lexsort((cells, -found))
            return cells[order[:np.searchsorted(np.cumsum(found[order]), goal) + 1]]
        least /= 8


def draw_tables(vectors: DataFrame, length: int, tables: int, cell_rows: int, seed: int) -> Tables:
    """Draw hash tables for ``vectors`` of ``length`` components, about ``cell_rows`` of them a cell."""
    number, longest = vectors.agg(F.count("*"), F.max(F.expr(
        "sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * double(x)))"))).first()
    directions, draw = max(0, math.ceil(math.log2(max(1, number) / cell_rows))), np.random.default_rng(seed)
    return Tables(draw.normal(size=(tables, directions, length + 1)), draw.uniform(0, _WIDTH, (tables, directions)),
                  longest or 1.0)


def comparable(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of the rows with an id whose vector is neither null nor zero and has finite components only."""
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where(
        F.col("id").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best_of(queries: np.ndarray, floor: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``k`` vectors with the largest products for each query: query, vector, product.

    Products below the query's ``floor`` are left out; ties go to the smaller id.
    """
    found = []
    for first in range(0, len(queries), 256):
        rough = queries[first:first + 256] @ vectors.T
        bound = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(rough), -np.inf)
        bound = np.maximum(bound, floor[first:first + 256])
        for at, (row, least) in enumerate(zip(rough, bound), first):
            # The products of a block may differ in their last bits from those of one pair.
            near = np.flatnonzero(row >= (least - 1e-9 * abs(least) if np.isfinite(least) else least))
            exact = (vectors[near] * queries[at]).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:k]
            found.append((np.full(len(order), at), near[order], exact[order]))
    return tuple(np.concatenate(column) for column in zip(*found))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, missed: float = 0.05, tables: int = 2,
                       cell_rows: int = 4_096, id_column: str = "id", vector_column: str = "vector",
                       seed: int = 7) -> DataFrame:
    """For each query the ``k`` vectors found with the largest inner product: query_id, rank, id and score.

    ``missed`` is the accepted chance to miss a neighbour. A query is not its
    own neighbour: vectors with its id are left out. Vectors that are null,
    zero or hold null or infinite components, or nan, take no part, nor do
    those of another length than most have. Ties go to the smaller id. Ids
    are whole numbers; each vector of a repeated id is a candidate, and the
    best of them counts, while one of them is the query.
    """
    spark = vectors.sparkSession
    vectors, queries = (comparable(rows, id_column, vector_column) for rows in (vectors, queries))
    length = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    vectors, queries = (rows.where(F.size("vector") == (length[0] if length else 0)) for rows in (vectors, queries))
    hashing = draw_tables(vectors, length[0] if length else 0, tables, cell_rows, seed)
    goal, folder = 1 - missed ** (1 / tables), new_work_dir(spark, "neighbours")

    def index(batches):
        for batch in batches:
            if len(batch):
                for table, own in enumerate(hashing.cells(_matrix(batch["vector"]))):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), table)), pa.array(own), batch["id"], batch["vector"]],
                        names=["table", "cell", "id", "vector"])

    def visit(further: bool):
        def visits(batches):
            for batch in batches:
                for first in range(0, len(batch), 512):
                    part = batch.slice(first, 512)
                    matrix = _matrix(part["vector"])
                    own = hashing.cells(matrix, queries=True)
                    chances = hashing.chances(matrix, part["floor"].to_numpy()) if further else own
                    for table, home in enumerate(own):
                        cells = [[cell] for cell in home]
                        if further:
                            cells = [found[found != cell] for found, cell in zip(
                                (cells_by_chance(each, goal) for each in chances[table]), home)]
                        rows = pa.array(np.repeat(np.arange(len(part)), [len(each) for each in cells]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), table)), pa.array(np.concatenate(cells), pa.int64()),
                             *(part[name].take(rows) for name in ("id", "vector", "floor"))],
                            names=["table", "cell", "id", "vector", "floor"])
        return visits

    kind = vectors.schema["vector"].dataType.simpleString()
    schema = f"table long, cell long, id long, vector {kind}"
    stored = vectors.select(F.col("id").cast("long"), "vector").mapInArrow(index, schema)
    stored.groupBy("table", "cell").agg(F.ceil(F.count("*") / _SLICE_ROWS).alias("slices")).write.parquet(f"{folder}/cells")
    held = spark.read.parquet(f"{folder}/cells")

    def search(block: pa.Table, asking: pa.Table) -> pa.Table:
        query, vector, score = [np.zeros(0, np.int64)] * 3
        if len(block) and len(asking):
            query, vector, score = best_of(_matrix(asking["vector"]), asking["floor"].to_numpy(), _matrix(block["vector"]),
                                           block["id"].to_numpy(), k + 1)
        return pa.table({"query_id": asking["id"].to_numpy()[query], "id": block["id"].to_numpy()[vector],
                         "score": score.astype(np.float64)})

    def found_in(asked: DataFrame) -> DataFrame:
        """The best vectors of every slice of a cell that a query visits; large cells and many queries are cut."""
        asked_slices = asked.groupBy("table", "cell").agg(F.ceil(F.count("*") / _SLICE_ROWS).alias("asked_slices"))
        cells, keys = held.join(asked_slices, ["table", "cell"]), ["table", "cell", "slices", "asked_slices"]

        def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
            """Each row in one of its side's slices, and once for every slice of the other side."""
            number = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other)
            return rows.join(cells, ["table", "cell"]).select(
                "table", "cell", F.pmod(F.xxhash64("id"), own).alias(own), number, *rows.columns[2:])

        return dealt(stored, "slices", "asked_slices").groupBy(*keys).cogroup(
            dealt(asked, "asked_slices", "slices").groupBy(*keys)).applyInArrow(
            search, "query_id long, id long, score double").where("id != query_id")

    def ranked(found: DataFrame) -> DataFrame:
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        merged = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
        return merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
            "query_id", "rank", "id", "score")

    queries = queries.select(F.col("id").cast("long"), "vector").dropDuplicates(["id"])
    at_home = queries.withColumn("floor", F.lit(float("-inf"))).mapInArrow(visit(False), schema + ", floor double")
    ranked(found_in(at_home)).write.parquet(f"{folder}/home")
    home = spark.read.parquet(f"{folder}/home")
    floors = home.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor"))
    further = queries.join(floors, "id", "left").select(
        "id", "vector", F.coalesce("floor", F.lit(float("-inf"))).alias("floor")).mapInArrow(
        visit(True), schema + ", floor double")
    return ranked(home.drop("rank").unionByName(found_in(further)))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all of them."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    found = nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), id_column="vec_id", vector_column="embedding")
    return found.withColumnRenamed("id", "vec_id")
