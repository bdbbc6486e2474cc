"""Language identification with error-correcting output codes.

Each language has a codeword of bits, and a binary classifier over hashed
character n-grams predicts each bit. The language whose codeword costs the
least, summed over the classifiers' losses weighted by their reliability, is
the prediction; if another one costs nearly as little, the text is ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.llm.ngrams import BUCKETS, character_grams, fit_linear, shares
from tierlake.llm.words import slices, text_bytes

UNKNOWN = "und"
_SIZES = (1, 2, 3)


@dataclass
class LanguageModel:
    """Languages, a row of the code for each, and the classifier and weight of each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray


def codewords(count: int, seed: int = 0) -> np.ndarray:
    """Codewords of 1 and -1 for ``count`` languages: all ways to part a few, the best of random codes for many."""
    if count <= 5:
        parts = np.arange(1, max(2, 1 << (count - 1)))
        return np.where((parts >> np.arange(count)[:, None]) & 1, 1, -1).astype(np.float32)
    draw, bits = np.random.default_rng(seed), 10 * int(np.ceil(np.log2(count)))

    def nearest(code: np.ndarray) -> float:
        return -(code @ code.T - 2 * bits * np.eye(len(code))).max()

    return max((draw.choice(np.array([-1, 1], np.float32), (count, bits)) for _ in range(100)), key=nearest)


def _lower(data: np.ndarray) -> np.ndarray:
    return data + np.uint8(32) * ((data >= 0x41) & (data <= 0x5A))


def fit_language_model(docs: DataFrame, rows_per_language: int = 300) -> LanguageModel | None:
    """Train on at most ``rows_per_language`` documents of each language in the column lang.

    The rows are those with the least hashes of their texts. Rows without text
    or language are left out; without any others there is no model.
    """
    usable = docs.where("lang is not null and trim(text) <> ''").select("lang", "text", F.xxhash64("text").alias("draw"))
    least = usable.select("lang", "draw", F.pmod(F.xxhash64("draw"), F.lit(256)).alias("salt")).distinct()
    for group in (["lang", "salt"], ["lang"]):  # no task ranks all rows of a frequent language
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("draw"))
        least = least.withColumn("rank", rank).where(F.col("rank") <= rows_per_language)
    chosen = F.broadcast(least.select("lang", "draw"))  # at most rows_per_language for each language

    def extract(batches):
        for batch in batches:
            rows = [shares(character_grams(_lower(text_bytes(batch["text"].slice(at, 1))[0]), _SIZES))
                    .astype(np.float16).tobytes() for at in range(len(batch))]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(rows, pa.binary())], names=["lang", "features"])

    found = (usable.join(chosen, ["lang", "draw"]).dropDuplicates(["lang", "draw"]).select("lang", "text")
             .mapInArrow(extract, "lang string, features binary").groupBy().applyInArrow(
                 _fit_sample, "languages array<string>, weights binary, bias binary, trust array<double>").first())
    if found is None:
        return None
    bias = np.frombuffer(found.bias, np.float32)
    return LanguageModel(found.languages, codewords(len(found.languages)),
                         np.frombuffer(found.weights, np.float32).reshape(-1, len(bias)), bias, np.array(found.trust))


def _fit_sample(sample: pa.Table) -> pa.Table:
    """Fit the classifiers of all bits to the sample, in one task."""
    rows = sample.to_pandas()
    rows = rows.sort_values(["lang", "features"], ignore_index=True)
    features = np.frombuffer(b"".join(rows.pop("features")), np.float16).reshape(len(rows), -1)
    languages = sorted(rows["lang"].unique())
    code = codewords(len(languages))
    targets = code[np.searchsorted(languages, rows["lang"].to_numpy(str))]
    held = np.arange(len(rows)) % 5 == 4
    weights, bias = fit_linear(features[~held], targets[~held])
    right = ((features[held].astype(np.float32) @ weights + bias) * targets[held] > 0).mean(axis=0) if held.any() else np.ones(code.shape[1])
    return pa.table({"languages": [[str(language) for language in languages]], "weights": [weights.astype(np.float32).tobytes()],
                     "bias": [bias.astype(np.float32).tobytes()], "trust": [np.maximum(right - 0.5, 0.01).tolist()]})


def detect_language(docs: DataFrame, model: LanguageModel | None, least_lead: float = 0.05) -> DataFrame:
    """Predict the language of every text, from all of it and nothing else.

    Returns the struct ``row`` of all columns, lang_pred, score (0 to 1) and
    ambiguous, which is true if the best language leads the second by less than
    ``least_lead`` of the score. A text that is null or has no letters is
    ``und`` with score 0, and so is every text without a model.
    """
    place = docs.columns.index("text")

    def detect(batches):
        for batch in batches:
            texts, found = batch["row"].field(place), []
            for begin, end in slices(texts):
                part = texts.slice(begin, end - begin)
                data, offsets = text_bytes(part)
                data = _lower(data)
                sums = np.tile(np.zeros(1 if model is None else len(model.bias)), (end - begin, 1))
                if model is not None:
                    for n, kind in enumerate(character_grams(data, _SIZES)):
                        own = model.weights[n * BUCKETS:(n + 1) * BUCKETS]
                        for doc in range(end - begin):
                            low, high = offsets[doc], offsets[doc + 1] - _SIZES[n] + 1
                            if high > low:
                                sums[doc] += (np.bincount(kind[low:high], minlength=BUCKETS) @ own if high - low > 2 * BUCKETS
                                              else own[kind[low:high]].sum(axis=0)) / (high - low)
                for doc, text in enumerate(part):
                    if model is None or not any(map(str.isalpha, text.as_py() or "")):
                        found.append((UNKNOWN, 0.0, True))
                        continue
                    margins = np.clip((sums[doc] + model.bias) * model.code, -30, 30)
                    cost = (np.log1p(np.exp(-margins)) * model.trust).sum(axis=1) / model.trust.sum()
                    likely = np.exp(-len(model.trust) * (cost - cost.min()))
                    likely /= likely.sum()
                    best = np.sort(likely)
                    found.append((model.languages[int(likely.argmax())], float(best[-1]),
                                  bool(len(best) > 1 and best[-1] - best[-2] < least_lead)))
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64()),
                 pa.array(columns[2], pa.bool_())], names=["row", "lang_pred", "score", "ambiguous"])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(
        detect, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double, ambiguous boolean")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by the CRC-32 of its id; null ids are not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, by a model that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = detect_language(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
