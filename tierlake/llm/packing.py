"""Packing of tokenized documents into training sequences of a fixed length.

Documents are dealt to partitions, and each partition packs its own by
best-fit decreasing. Dual-feasible functions give a lower bound on the number
of sequences; a partition that reaches its bound is certified. Documents in
the sequences that partitions with a gap could not fill, and in each
partition's emptiest sequence, are then exchanged, dealt anew, and packed
again, until the whole packing meets the bound of all documents or an
exchange saves nothing.
"""

from __future__ import annotations

import functools
import itertools
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.encoders import load_encoder, tokenizer_file
from tierlake.llm.words import slices
from tierlake.session import new_work_dir

#: A task tokenizes about so many bytes of text before it hands on their pieces.
_SLICE_BYTES = 2 << 20
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenized_pieces(docs: DataFrame, tokenizer: bytes, capacity: int, end_id: int = 0,
                     keep_ids: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize every text, add ``end_id``, and cut what is longer than ``capacity`` into pieces.

    All pieces of a document but the last have ``capacity`` tokens. A null text
    is the end token alone. With ``keep_ids`` the column ids holds the tokens
    as little-endian unsigned 32-bit numbers.
    """
    encoder = load_encoder(tokenizer)
    end = end_id.to_bytes(4, "little")

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * (5 + keep_ids)
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, kinds)], names=names[:len(columns)])

    def cut(batches):
        for batch in batches:
            for first, last in slices(batch["text"], _SLICE_BYTES):
                some = batch.slice(first, last - first)
                rows: list[tuple] = []
                for doc, text in zip(some["doc_id"].to_pylist(), some["text"]):
                    ids = encoder(text.as_py() or "") + end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start:start + 4 * capacity]
                        rows.append((doc, piece, start // 4, len(part) // 4, zlib.crc32(part),
                                     *([part] if keep_ids else [])))
                yield batch_of(rows)

    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(cut, PIECE_SCHEMA + ", ids binary" * keep_ids))


def fewest_sequences(counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences for ``counts[n]`` pieces of each length n.

    For every threshold, pieces longer than capacity - threshold count as a
    whole sequence, those below the threshold as nothing, and the others as
    their share of a sequence. Each such function is dual feasible: no
    sequence can hold a total above one.
    """
    lengths = np.arange(capacity + 1)
    pieces, tokens = np.cumsum(counts), np.cumsum(counts * lengths)
    threshold = np.arange(1, capacity // 2 + 1)
    whole = pieces[-1] - pieces[capacity - threshold]
    shared = tokens[capacity - threshold] - tokens[threshold - 1]
    bounds = whole + -(-shared // capacity)
    return int(max(bounds.max(initial=0), -(-tokens[-1] // capacity)))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put each piece, longest first, where the least room stays; return sequence, offset, and all fills."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, used = 0, 0  # bit r is set while a sequence has room for exactly r tokens
    rooms: list[int] = []
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            into = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, into = capacity, used
            used += 1
            rooms.append(0)
        sequence[at], offset[at] = into, capacity - room
        left = room - length
        rooms[into] = left
        if left:
            by_room[left].append(into)
            open_rooms |= 1 << left
    return sequence, offset, capacity - np.array(rooms, np.int64)


def _pack_partitions(pieces: DataFrame, partitions: int, salt: int, capacity: int) -> DataFrame:
    """Deal pieces to partitions, pack each, and mark the rows that an exchange may improve."""
    columns = [column for column in pieces.columns if column not in ("sequence_id", "offset", "open")]

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "ids_crc32"], kind="stable", ignore_index=True)
        lengths = group["length"].to_numpy(np.int64)
        sequence, offset, fills = best_fit_decreasing(lengths, capacity)
        bound = fewest_sequences(np.bincount(lengths, minlength=capacity + 1), capacity)
        again = fills < capacity if len(fills) > bound else np.arange(len(fills)) == fills.argmin()
        part = int(group["_part"].iloc[0])
        return group[columns].assign(sequence_id=(((salt << 24) + part) << 24) + sequence, offset=offset,
                                     open=again[sequence] & (fills[sequence] < capacity))

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.select(columns).dtypes)
    dealt = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(salt)), F.lit(partitions)).alias("_part")
    return (pieces.select(*columns, dealt).groupBy("_part")
            .applyInPandas(pack, schema + ", sequence_id long, offset long, open boolean"))


def pack_pieces(pieces: DataFrame, capacity: int, per_partition: int = 50_000, key: str | None = None) -> DataFrame:
    """Pack pieces into as few sequences as possible; add sequence_id and offset to their columns.

    ``pieces`` has doc_id, piece, length (1 to ``capacity``) and ids_crc32, and
    is read several times, so it should be a stored table. A partition holds
    about ``per_partition`` pieces whatever their number. Rows that are alike
    are packed one by one. No pieces give no rows.

    Name a ``key``, a column that differs in every row, if further columns are
    large, such as the tokens: they then stay out of the packing and join its
    result.
    """
    spark = pieces.sparkSession
    folder = new_work_dir(spark, "packing")
    full = (pieces.where(F.col("length") >= capacity)
            .withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")))
    short = pieces.where(F.col("length") < capacity)
    left = short.select(key, "doc_id", "piece", "length", "ids_crc32") if key else short
    counts = np.zeros(capacity + 1, np.int64)
    for length, number in left.groupBy("length").count().collect():  # at most one row for each length
        counts[length] = number
    bound, done = fewest_sequences(counts, capacity), []
    number, sequences = int(counts.sum()), 0
    for salt in itertools.count():
        packed = _pack_partitions(left, max(1, -(-number // per_partition)), salt, capacity)
        packed.write.parquet(f"{folder}/round-{salt}")
        packed = spark.read.parquet(f"{folder}/round-{salt}")
        made, opened, number = packed.agg(
            F.count_distinct("sequence_id"), F.count_distinct(F.when(F.col("open"), F.col("sequence_id"))),
            F.count_if("open")).first()
        if salt and made >= before:
            break  # the exchange saved nothing: its documents stay where they were
        if salt:
            done[-1] = done[-1].where(~F.col("open"))
        done.append(packed)
        sequences += made - (before if salt else 0)
        if sequences <= bound or opened < 2:
            break
        left, before = packed.where("open"), opened
    placed = functools.reduce(DataFrame.unionByName, done).drop("open")
    if key:
        placed = short.join(placed.select(key, "sequence_id", "offset"), key)
    return full.unionByName(placed)


def pack_documents(docs: DataFrame, tokenizer: bytes, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Tokenize documents and pack them: one row for each piece with its sequence and place in it."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "pieces")
    pieces = tokenized_pieces(docs, tokenizer, capacity, keep_ids=keep_ids)
    if not keep_ids:
        pieces.write.parquet(path)
        return pack_pieces(spark.read.parquet(path), capacity)
    # Numbers of rows differ even where doc_id repeats or is null; once stored, they stay as they are.
    pieces.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    return pack_pieces(spark.read.parquet(path), capacity, key="row").drop("row")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          tokenizer_file("word_bpe_49k.json"))
