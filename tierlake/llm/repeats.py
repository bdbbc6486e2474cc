"""Removal of passages that occur more than once in a corpus.

Documents are dealt into reference blocks, and each block is indexed by the
hashes of its windows of words. Every block is parsed relative to the indexes
of all blocks, in the manner of relative Lempel-Ziv compression: a factor is
the longest run of words, from where the parse stands, whose every window is
also found at another place. Because the windows that straddle two factors are
looked up as well, a copied passage is found whole even where its sources
change. The index entries of all blocks meet by ranges of their hash values,
so no task sees more than one block or one range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.words import WordHasher, blank_separated, slices, text_bytes, word_spans

_BLOCK_BYTES = 6 << 20
_RANGE_BYTES = 16 << 20


def range_edges(ranges: int) -> np.ndarray:
    """Lowest hash of each of ``ranges`` equal ranges of 64-bit values."""
    return np.array([(number << 64) // ranges for number in range(ranges)], dtype=np.uint64)


def first_of_each(ordered: np.ndarray) -> np.ndarray:
    """Whether each of the sorted values differs from the one before it."""
    first = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
    return first


def packed_hashes(values: np.ndarray, low: int) -> bytes:
    """Sorted distinct hashes from ``low`` on as their differences, in the fewest whole bytes each.

    The first byte says how many bytes a difference takes.
    """
    steps = np.diff(values, prepend=np.uint64(low))
    width = max(1, -(-int(steps.max()).bit_length() // 8))
    return bytes([width]) + np.ascontiguousarray(steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def unpacked_hashes(data: bytes, low: int) -> np.ndarray:
    """Undo ``packed_hashes``."""
    width = data[0]
    steps = np.zeros((len(data) // width, 8), np.uint8)
    steps[:, :width] = np.frombuffer(data, np.uint8, offset=1).reshape(-1, width)
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64) + np.uint64(low)


def block_windows(texts: pa.ChunkedArray, size: int) -> np.ndarray:
    """Hashes of all windows of the texts of a block, in order."""
    hasher, table, found = WordHasher(), blank_separated(), [np.zeros(0, np.uint64)]
    texts = texts.combine_chunks()
    for first, last in slices(texts):
        data, offsets = text_bytes(texts.slice(first, last - first))
        starts, ends, words = word_spans(data, offsets, table)
        found.append(hasher.windows(hasher.words(data, starts, ends), words, size)[0])
    return np.concatenate(found)


def covered_words(repeated: np.ndarray, size: int) -> np.ndarray:
    """The factors of one document: first word and end of each run of words in repeated windows.

    ``repeated`` says of each window, in order, whether it occurs elsewhere.
    """
    at = np.flatnonzero(repeated)
    if not len(at):
        return np.zeros((0, 2), np.int64)
    breaks = np.flatnonzero(np.diff(at) > size)
    return np.stack([at[np.r_[0, breaks + 1]], at[np.r_[breaks, len(at) - 1]] + size], axis=1)


def without_repeats(docs: DataFrame, size: int = 35, text_column: str = "text") -> DataFrame:
    """Cut every passage of ``size`` or more words that also starts anywhere else, all copies alike.

    Words are separated by blanks and compared as they are. Windows are judged
    on the input, not on what is left. Returns a row for each document with
    the struct ``row`` of its columns, in which the text has lost the repeated
    passages (the rest keeps its blanks), and n_words, n_removed and
    ``passages``, the first word and end of each removed passage. A null text
    stays null and counts as no words; a text may end up empty. Repeated rows
    are documents of their own, so each loses what the other also holds.
    """
    total = docs.select(F.sum(F.octet_length(text_column))).first()[0] or 0
    blocks, ranges = -(-total // _BLOCK_BYTES) or 1, -(-total // _RANGE_BYTES) or 1
    edges = range_edges(ranges)
    dealt = docs.select(F.pmod(F.xxhash64(*docs.columns), F.lit(blocks)).alias("block"), F.struct("*").alias("row"))
    names = docs.columns
    place = names.index(text_column)

    def index(block: pa.Table) -> pa.Table:
        texts = pa.chunked_array([chunk.field(place) for chunk in block["row"].chunks], pa.string())
        values = block_windows(texts, size)
        values.sort()
        values = values[first_of_each(values)]
        cuts = np.r_[np.searchsorted(values, edges), len(values)]
        parts = [n for n in range(ranges) if cuts[n] < cuts[n + 1]]
        return pa.table({
            "range": pa.array(parts, pa.int64()), "block": pa.array([block["block"][0].as_py()] * len(parts), pa.int64()),
            "hashes": pa.array([packed_hashes(values[cuts[n]:cuts[n + 1]], int(edges[n])) for n in parts], pa.binary())})

    def look_up(entries: pa.Table) -> pa.Table:
        low = int(edges[entries["range"][0].as_py()])
        lists = [unpacked_hashes(data.as_py(), low) for data in entries["hashes"]]
        every = np.concatenate(lists)
        every.sort()
        shared = every[~first_of_each(every)]
        found = [np.packbits(_among(values, shared)).tobytes() for values in lists]
        return pa.table({"block": entries["block"], "range": entries["range"], "found": pa.array(found, pa.binary())})

    def parse(key: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
        rows = block["row"].combine_chunks()
        rows = rows.chunk(0) if isinstance(rows, pa.ChunkedArray) else rows
        texts = rows.field(place)
        windows = block_windows(pa.chunked_array([texts]), size)
        values = np.sort(windows)
        first_ones = first_of_each(values)
        shared, values = [values[~first_ones]], values[first_ones]
        cuts = np.r_[np.searchsorted(values, edges), len(values)]
        for part, found in zip(answers["range"].to_pylist(), answers["found"].to_pylist()):
            own = values[cuts[part]:cuts[part + 1]]
            shared.append(own[np.unpackbits(np.frombuffer(found, np.uint8), count=len(own)).astype(bool)])
        repeated, at = _among(windows, np.sort(np.concatenate(shared))), 0
        del windows, values, first_ones, shared
        kept, n_words, n_removed, passages = [], [], [], []
        table = blank_separated()
        for first, last in slices(texts):
            data, offsets = text_bytes(texts.slice(first, last - first))
            starts, _, words = word_spans(data, offsets, table)
            for doc in range(last - first):
                count = int(words[doc + 1] - words[doc])
                windows = max(0, count - size + 1)
                runs = covered_words(repeated[at:at + windows], size)
                at += windows
                n_words.append(count)
                n_removed.append(int((runs[:, 1] - runs[:, 0]).sum()))
                passages.append(runs.tolist())
                text = texts[first + doc].as_py()
                if len(runs):
                    own = np.r_[starts[words[doc]:words[doc + 1]], offsets[doc + 1]]
                    borders = [offsets[doc], *own[runs].ravel(), offsets[doc + 1]]
                    text = b"".join(data[a:b].tobytes() for a, b in zip(borders[::2], borders[1::2])).decode()
                kept.append(text)
        fields = [pa.array(kept, pa.string()) if n == place else rows.field(n) for n in range(len(names))]
        return pa.table({
            "row": pa.StructArray.from_arrays(fields, fields=[pa.field(rows.type.field(n).name, fields[n].type)
                                                              for n in range(len(names))]),
            "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
            "passages": pa.array(passages, pa.list_(pa.list_(pa.int64())))})

    def _among(values: np.ndarray, members: np.ndarray) -> np.ndarray:
        if not len(members):
            return np.zeros(len(values), bool)
        return members[np.minimum(np.searchsorted(members, values), len(members) - 1)] == values

    answers = (dealt.groupBy("block").applyInArrow(index, "range long, block long, hashes binary")
               .groupBy("range").applyInArrow(look_up, "block long, range long, found binary"))
    row = dealt.select("row").schema.simpleString()[len("struct<row:"):-1]
    return (dealt.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(parse, f"row {row}, n_words long, n_removed long, passages array<array<long>>"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its words, how many of them repeated passages of 35 words hold, and what is left.

    ``kept_sha256`` is the digest of the remaining words, joined by one space.
    """
    cut = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("row.text", F.lit("")), "[ \\t-\\r]+", " "), F.lit(" "))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
