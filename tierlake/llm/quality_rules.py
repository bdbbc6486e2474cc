"""Quality rules: fixed limits on a text's signals, and a classifier trained on labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.ngrams import BUCKETS, character_grams, fit_calibration, fit_linear, shares, word_grams
from tierlake.llm.words import WordHasher, blank_separated, slices, text_bytes, word_spans

SIGNALS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, probability double"
_SYMBOLS = b"#*$%&|<>"
_SIZES = (2, 3)
#: Texts with fewer words, or a larger percentage of words in repeated windows, fail.
FEWEST_WORDS, MOST_REPEATED, WINDOW = 20, 30, 8


@dataclass
class QualityModel:
    """Weights over hashed n-grams of characters and words, and the calibration of their sum."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float


def _features(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    return shares(character_grams(data, _SIZES) + word_grams(words))


def fit_quality_model(docs: DataFrame, labels: DataFrame, rows_per_class: int = 1000) -> QualityModel | None:
    """Train on at most ``rows_per_class`` labelled documents of either quality.

    The rows are those with the least hashes of doc_id. A fifth of them is held
    out to calibrate the probabilities. Documents with null or contradictory
    labels are left out. Without both classes there is no model.
    """
    spark = docs.sparkSession
    clear = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most")
             .select(F.col("doc_id").alias("labelled"), "quality"))
    chosen = [clear.where(F.col("quality") == kind).orderBy(F.xxhash64("labelled"), "labelled").limit(rows_per_class)
              for kind in (0, 1)]
    # At most 2 * rows_per_class ids are broadcast.
    sample = docs.select("doc_id", "text").join(
        F.broadcast(chosen[0].unionByName(chosen[1])), F.col("doc_id") == F.col("labelled")).select("quality", "text")

    def extract(batches):
        hasher, table = WordHasher(), blank_separated()
        for batch in batches:
            rows = []
            for at in range(len(batch)):
                data, offsets = text_bytes(batch["text"].slice(at, 1))
                words = hasher.words(data, *word_spans(data, offsets, table)[:2])
                rows.append(_features(data, words).astype(np.float16).tobytes())
            yield pa.RecordBatch.from_arrays([batch["quality"].cast(pa.int64()), pa.array(rows, pa.binary())],
                                             names=["quality", "features"])

    found = sample.mapInArrow(extract, "quality long, features binary").groupBy().applyInArrow(
        _fit_sample, "weights binary, bias double, slope double, shift double").first()  # one task fits the bounded sample
    return found and QualityModel(np.frombuffer(found.weights, np.float32), found.bias, found.slope, found.shift)


def _fit_sample(sample: pa.Table) -> pa.Table:
    """Fit and calibrate the classifier; no row comes back without both classes."""
    names = ["weights", "bias", "slope", "shift"]
    rows = sample.to_pandas()
    if rows["quality"].nunique() < 2:
        return pa.table([pa.array([], kind) for kind in (pa.binary(), *[pa.float64()] * 3)], names=names)
    rows = rows.sort_values(["quality", "features"], ignore_index=True)
    features = np.frombuffer(b"".join(rows.pop("features")), np.float16).reshape(len(rows), -1)
    good = rows["quality"].to_numpy() == 1
    held = np.arange(len(rows)) % 5 == 4
    if len(np.unique(good[held])) < 2 or len(np.unique(good[~held])) < 2:
        held = np.zeros(len(rows), bool)
    weights, bias = fit_linear(features[~held], np.where(good[~held], 1, -1)[:, None].astype(np.float32))
    tried = held if held.any() else ~held
    slope, shift = fit_calibration((features[tried].astype(np.float32) @ weights + bias)[:, 0].astype(float), good[tried])
    return pa.table([[weights[:, 0].tobytes()], [float(bias[0])], [float(slope)], [float(shift)]], names=names)


def repeated_words(windows: np.ndarray, size: int = WINDOW) -> int:
    """How many words of a text lie in windows that it holds twice or more; ``windows`` are all its windows' hashes."""
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    at = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    return int(np.minimum(np.diff(at, append=at[-1] + size), size).sum()) if len(at) else 0


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add to each document's row the signals of its text and the probability of good quality.

    Returns the struct ``row`` of all columns and the columns of SIGNALS. A
    null text has no words. Without a model the probability is null.
    """
    place = docs.columns.index("text")

    def score(batches):
        hasher, table = WordHasher(), blank_separated()
        symbol = np.isin(np.arange(256), list(_SYMBOLS))
        for batch in batches:
            texts, rows = batch["row"].field(place), []
            for begin, end in slices(texts):
                data, offsets = text_bytes(texts.slice(begin, end - begin))
                starts, ends, first = word_spans(data, offsets, table)
                words = hasher.words(data, starts, ends)
                windows, at = hasher.windows(words, first, WINDOW)
                cuts = np.searchsorted(at, first)
                letters = np.r_[0, np.cumsum(table[data] & (data & 0xC0 != 0x80))]
                symbols = np.r_[0, np.cumsum(symbol[data])]
                grams = []
                if model is not None:
                    kinds = [*character_grams(data, _SIZES), *word_grams(words)] if len(data) > max(_SIZES) else []
                    grams = [np.r_[0, np.cumsum(model.weights[n * BUCKETS:(n + 1) * BUCKETS][kind], dtype=np.float64)]
                             for n, kind in enumerate(kinds)]
                for doc in range(end - begin):
                    low, high, a, b = offsets[doc], offsets[doc + 1], first[doc], first[doc + 1]
                    lines = [line for line in data[low:high].tobytes().split(b"\n") if line.strip()]
                    probability = None
                    if model is not None:
                        # The last n-grams of a text would reach into the next one.
                        ranges = [(low, high - size + 1) for size in _SIZES] + [(a, b), (a, b - 1)]
                        margin = model.bias + sum((sums[to] - sums[at]) / (to - at)
                                                  for sums, (at, to) in zip(grams, ranges) if to > at)
                        probability = float(1 / (1 + np.exp(-np.clip(model.slope * margin + model.shift, -30, 30))))
                    rows.append((int(b - a), int(letters[high] - letters[low]), int(symbols[high] - symbols[low]),
                                 len(lines) - len(set(lines)), repeated_words(windows[cuts[doc]:cuts[doc + 1]]), probability))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch["row"], *[pa.array(column, pa.int64()) for column in columns[:5]], pa.array(columns[5], pa.float64())],
                names=["row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "probability"])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, {SIGNALS}")


def judge_quality(docs: DataFrame, labels: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """Score all documents and decide which to keep: ``base_failed`` and ``kept`` join the columns of ``score_quality``."""
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    fine = F.coalesce(F.col("probability") >= least_probability, F.lit(True))
    return (score_quality(docs, fit_quality_model(docs, labels))
            .withColumn("base_failed", failed).withColumn("kept", ~failed & fine))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals, probability of good quality and verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    judged = judge_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "probability")
