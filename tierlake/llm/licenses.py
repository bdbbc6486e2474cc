"""License notices in texts, found by votes for the diagonals along which text and notice agree."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.llm.words import WordHasher, alphanumeric, slices, text_bytes, word_spans

#: Phrases that count wherever their words stand in a row, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Openings of common notices, which may be quoted with small changes, with their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this work is licensed under a creative commons attribution": "creative-commons",
}
#: Words in a gram. The shortest phrase has as many.
GRAM = 2
#: The gram that every text has once, so that texts without any hit stay in the result.
_EVERY_TEXT = 0


def _gram_hashes(texts: pa.Array, hasher: WordHasher) -> list[np.ndarray]:
    found = []
    for begin, end in slices(texts):
        data, offsets = text_bytes(texts.slice(begin, end - begin))
        starts, ends, first = word_spans(data, offsets, alphanumeric())
        grams, at = hasher.windows(hasher.words(data, starts, ends), first, GRAM)
        cuts = np.searchsorted(at, first)
        found += [(int(first[n + 1] - first[n]), grams[cuts[n]:cuts[n + 1]].view(np.int64)) for n in range(end - begin)]
    return found


def template_grams(spark: SparkSession) -> DataFrame:
    """Every gram of every phrase and notice: gram, template, place in it, its number of grams, label, exact."""
    templates = [(text, label, True) for text, label in PHRASES.items()] + [
        (text, label, False) for text, label in NOTICES.items()]
    rows = [(_EVERY_TEXT, -1, 0, 1, None, False)]
    hashes = _gram_hashes(pa.array([text for text, _, _ in templates]), WordHasher(lower=True))
    for number, ((_, label, exact), (_, grams)) in enumerate(zip(templates, hashes)):
        rows += [(int(gram), number, place, len(grams), label, exact) for place, gram in enumerate(grams)]
    return spark.createDataFrame(rows, "gram long, template int, place int, grams int, label string, exact boolean")


def license_scan(docs: DataFrame, least_share: float = 0.75, slack: int = 2) -> DataFrame:
    """Find license phrases and notices in every text.

    All grams of the texts are joined with those of the templates. Hits whose
    places in text and template differ by the same number lie on one diagonal;
    diagonals at most ``slack`` apart are merged, as a word put in or left out
    moves the rest of a notice to the next one. A notice counts if
    ``least_share`` of its grams are found there, a phrase only if all are on
    one diagonal. Returns doc_id, n_words, n_base (places of phrases), their
    first and last first_word and last_word (null if none), base_labels and
    labels (sorted, comma-joined) and score, the largest share of a template
    found. A null text has no words. Rows with equal doc_id stay apart.
    """
    def scan(batches):
        hasher = WordHasher(lower=True)
        for batch in batches:
            found = _gram_hashes(batch["text"], hasher)
            lengths = np.array([len(grams) + 1 for _, grams in found], np.int64)
            offsets = np.r_[0, np.cumsum(lengths)].astype(np.int32)
            grams = np.concatenate([part for _, own in found for part in (np.array([_EVERY_TEXT], np.int64), own)])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], pa.array([count for count, _ in found], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(grams))], names=["row", "doc_id", "n_words", "grams"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
               .mapInArrow(scan, f"row long, doc_id {kind}, n_words long, grams array<long>"))
    templates = F.broadcast(template_grams(docs.sparkSession))  # as many rows as the templates above have grams
    text = ["row", "doc_id", "n_words"]
    # Place 0 of the array is the gram of every text, so word w is at place w + 1.
    hits = scanned.select(*text, F.posexplode("grams").alias("at", "gram")).join(templates, "gram")
    diagonals = hits.groupBy(*text, "template", "grams", "label", "exact", (F.col("at") - 1 - F.col("place")).alias("diagonal")
                             ).agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("places"))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal", 1).over(along) > F.when(F.col("exact"), 0).otherwise(slack)
    merged = (diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("run", F.sum("apart").over(along))
              .groupBy(*text, "template", "grams", "label", "exact", "run")
              .agg(F.bit_count(F.bit_or("places")).alias("found"), F.min("diagonal").alias("word"))
              .withColumn("share", F.col("found") / F.col("grams")))
    notice = F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(least_share)
    phrase = notice & F.col("exact")

    def listed(condition):
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    return merged.groupBy(*text).agg(
        F.count_if(phrase).alias("n_base"), F.min(F.when(phrase, F.col("word"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("word"))).cast("long").alias("last_word"), listed(phrase).alias("base_labels"),
        listed(notice).alias("labels"),
        F.coalesce(F.max(F.when(F.col("template") >= 0, F.col("share"))), F.lit(0.0)).alias("score")).drop("row")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
