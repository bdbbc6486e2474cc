"""Phrases whose words stand together far more often than chance would have it.

Words are counted first, then pairs of neighbours. A phrase can only be frequent
if its first and its last words are, so a phrase of three words is a pair of
overlapping frequent pairs, and so on: each length is the same count over the
units that the length before left. Units are ranked by frequency, and pairs of
ranks are cut into square tiles. A tile that a run of text fills well is counted
in a dense array addressed by the two ranks; the others are sorted and counted
as a list. Spark adds up the counts of all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.llm.bit_maps import bit_map, may_hold
from tierlake.llm.words import WordHasher, mixed, slices, text_bytes, word_spans
from tierlake.session import new_work_dir

#: Side of a tile, units with a rank, and how many cells a pair may cost before a tile is sorted instead.
_TILE, _RANKED, _SPARSE = 1_024, 1 << 20, 16
_RUN_BYTES = 1 << 21
UNKNOWN = "und"
_ENDS = b".,;:!?\n\x0b\x0c\r"


def count_pairs(left: np.ndarray, right: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of every distinct pair, and how often it occurs; ranks of -1 have none and are told apart by ``keys``."""
    tile = np.where((left >= 0) & (right >= 0), left // _TILE * (_RANKED // _TILE) + right // _TILE, -1)
    order = np.argsort(tile, kind="stable")
    borders = np.flatnonzero(np.diff(tile[order], prepend=-2, append=-2))
    places, counts, sparse = [], [], [np.zeros(0, np.int64)]
    for begin, end in zip(borders, borders[1:]):
        own = order[begin:end]
        if tile[own[0]] < 0 or len(own) * _SPARSE < _TILE * _TILE:
            sparse.append(own)
            continue
        code = left[own] % _TILE * _TILE + right[own] % _TILE
        found = np.bincount(code, minlength=_TILE * _TILE)
        place = np.empty(_TILE * _TILE, np.int64)
        place[code] = own
        filled = np.flatnonzero(found)
        places.append(place[filled])
        counts.append(found[filled])
    own = np.concatenate(sparse)
    _, first, found = np.unique(keys[own], return_index=True, return_counts=True)
    return np.concatenate([*places, own[first]]), np.concatenate([*counts, found])


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The key of the unit that two overlapping ones make up; no key is as small as a rank."""
    return (mixed(left.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + right.view(np.uint64)) | np.uint64(1 << 32)).view(np.int64)


class _Run:
    """The words of some texts and where the pieces between punctuation begin."""

    hasher = None

    def __init__(self, batch: pa.RecordBatch, first: int, last: int):
        if _Run.hasher is None:
            _Run.hasher = WordHasher(lower=True)
        ends_piece = np.zeros(256, bool)
        ends_piece[list(_ENDS)] = True
        in_words = ~ends_piece
        in_words[[0x20, 0x09]] = False
        self.data, offsets = text_bytes(batch["text"].slice(first, last - first))
        self.starts, self.ends, words = word_spans(self.data, offsets, in_words)
        self.langs = batch["lang"].slice(first, last - first).to_pylist()
        self.text = np.repeat(np.arange(last - first), np.diff(words))
        data, offsets = text_bytes(pa.array(self.langs, pa.string()))
        salts = self.hasher.words(data, offsets[:-1], offsets[1:])
        words = self.hasher.words(self.data, self.starts, self.ends)
        self.words = pair_keys(mixed(salts)[self.text], words)
        stops = np.searchsorted(np.flatnonzero(ends_piece[self.data]), self.starts)
        begins = np.diff(stops, prepend=-1).astype(bool) | np.diff(self.text, prepend=-1).astype(bool)
        self.pieces = np.append(np.flatnonzero(begins), len(self.starts))

    def units(self, size: int) -> np.ndarray:
        """The key of the phrase of ``size`` words that starts at each word, whether it stays in one piece or not."""
        keys = self.words
        for _ in range(size - 1):
            keys = pair_keys(keys[:-1], keys[1:])
        return keys


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each language has each word: lang, phrase, count, and the key that stands for both."""
    def count(batches):
        for batch in batches:
            for first, last in slices(batch["text"], _RUN_BYTES):
                run = _Run(batch, first, last)
                keys, at, counts = np.unique(run.words, return_index=True, return_counts=True)
                words = [run.data[a:b].tobytes().lower() for a, b in zip(run.starts[at], run.ends[at])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([run.langs[n] for n in run.text[at]], pa.string()), pa.array(words, pa.binary()).cast(pa.string()),
                     pa.array(keys), pa.array(counts)], names=["lang", "phrase", "key", "count"])

    return (docs.mapInArrow(count, "lang string, phrase string, key long, count long")
            .groupBy("lang", "phrase").agg(F.first("key").alias("key"), F.sum("count").alias("count")))


def longer_phrases(docs: DataFrame, units: DataFrame, size: int, least: int) -> DataFrame:
    """Phrases of ``size`` words with at least ``least`` occurrences, from the frequent ones with a word less.

    Returns key, the keys ``left`` and ``right`` of the two units that make up the phrase, and count.
    """
    frequent = bit_map(units)
    ranked = units.orderBy(F.desc("count"), "key").limit(_RANKED).select("key").toPandas()["key"].to_numpy(np.int64)
    by_key = np.argsort(ranked)

    def rank(keys: np.ndarray) -> np.ndarray:
        if not len(ranked):
            return np.full(len(keys), -1)
        at = by_key[np.minimum(np.searchsorted(ranked, keys, sorter=by_key), len(ranked) - 1)]
        return np.where(ranked[at] == keys, at, -1)

    def count(batches):
        for batch in batches:
            for first, last in slices(batch["text"], _RUN_BYTES):
                run = _Run(batch, first, last)
                shorter, ends = run.units(size - 1), np.repeat(run.pieces[1:], np.diff(run.pieces))
                at = np.flatnonzero(np.arange(len(ends)) + size <= ends)
                may = may_hold(frequent, shorter)
                at = at[may[at] & may[at + 1]]
                ranks = rank(shorter)
                place, counts = count_pairs(ranks[at], ranks[at + 1], pair_keys(shorter[at], shorter[at + 1]))
                # Ranks are short numbers, so they take less room than keys on their way to the sum.
                names = np.where(ranks >= 0, ranks, shorter)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column) for column in (names[at[place]], names[at[place] + 1], counts)],
                    names=["left", "right", "count"])

    def name(batches):
        for batch in batches:
            pair = [batch["left"].to_numpy().copy(), batch["right"].to_numpy().copy()]
            for names in pair:
                has_rank = (names >= 0) & (names < _RANKED)
                names[has_rank] = ranked[names[has_rank]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(pair_keys(*pair)), *map(pa.array, pair), batch["count"]], names=["key", "left", "right", "count"])

    return (docs.mapInArrow(count, "left long, right long, count long").groupBy("left", "right")
            .agg(F.sum("count").alias("count")).where(F.col("count") >= least)
            .mapInArrow(name, "key long, left long, right long, count long"))


def cut_score(a: str, n: str, left: str, right: str) -> str:
    """SQL for floor(1000 * a * n / (left * right)) without rounding; the products may have up to 38 digits."""
    wide = "cast({} as decimal(19, 0))".format
    return f"cast({wide(f'1000 * {a}')} * {wide(n)} div ({wide(left)} * {wide(right)}) as bigint)"


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, best: int = 2_000) -> DataFrame:
    """The ``best`` phrases of every language by how much more often they occur than their parts suggest.

    ``docs`` has text and lang. Phrases have 2 to ``longest`` words, occur at
    least ``least`` times and don't cross punctuation or line ends; A-Z count as
    a-z. A phrase is scored by its weakest cut into two parts. One that is always
    part of the same longer phrase gives way to it. A null text has no words, a
    null language is ``und``. Returns lang, rank, phrase, a (occurrences), l and r
    (those of the two parts), n (words of the language) and score. Words and
    phrases are counted by 64-bit hashes.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "phrases")
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    word_counts(docs).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    units = words.where(F.col("count") >= least)
    every, kept = units.select("lang", "phrase", "count"), None
    for size in range(2, longest + 1):
        longer_phrases(docs, units, size, least).write.parquet(f"{folder}/counts-{size}")
        counts = spark.read.parquet(f"{folder}/counts-{size}")
        left = units.select(F.col("key").alias("left"), "lang", F.col("phrase").alias("begin"))
        right = units.select(F.col("key").alias("right"), F.substring_index("phrase", " ", -1).alias("end"))
        (counts.join(left, "left").join(right, "right")
         .select("key", "left", "right", "lang", F.concat_ws(" ", "begin", "end").alias("phrase"), "count")
         .write.parquet(f"{folder}/phrases-{size}"))
        found = spark.read.parquet(f"{folder}/phrases-{size}")
        if size > 2:
            # Whatever is always part of a longer phrase is always part of one with a word more.
            whole = found.select(F.explode(F.array("left", "right")).alias("key"), "count").distinct()
            units = units.join(whole, ["key", "count"], "left_anti")
            kept = units if kept is None else kept.unionByName(units, allowMissingColumns=True)
        every = every.unionByName(found.select("lang", "phrase", "count"))
        units = found
    kept = units if kept is None else kept.unionByName(units, allowMissingColumns=True)

    parts = F.split("phrase", " ", -1)
    cuts = kept.select("lang", "phrase", F.col("count").alias("a"), parts.alias("words")).select(
        "lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.concat_ws(" ", F.slice("words", 1, F.col("k"))).alias("begin"),
        F.concat_ws(" ", F.slice("words", F.col("k") + 1, F.size("words"))).alias("end"))
    begin, end = (every.select("lang", F.col("phrase").alias(part), F.col("count").alias(name))
                  for part, name in (("begin", "l"), ("end", "r")))
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    scored = (cuts.join(begin, ["lang", "begin"]).join(end, ["lang", "end"]).join(totals, "lang")
              .withColumn("score", F.expr(cut_score("a", "n", "l", "r")))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
