"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; ``run``
writes each result and hands what it wrote to the next stage. All stages but
the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.encoders import tokenizer_file
from tierlake.llm.language import UNKNOWN, detect_language, fit_language_model
from tierlake.llm.near_duplicates import near_duplicates
from tierlake.llm.packing import pack_documents
from tierlake.llm.quality_rules import judge_quality
from tierlake.llm.repeats import without_repeats
from tierlake.session import new_work_dir


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or the classifier trained on the labels."""
    return judge_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")).where("kept").select("row.*")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those between two languages.

    If no document names its language, there is nothing to learn from, and only
    those without letters go.
    """
    model = fit_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = detect_language(docs, model)
    return found.where((F.col("lang_pred") != UNKNOWN) & ~F.col("ambiguous")).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every group of near-duplicates, alike to 80 percent or more: that with the least id.

    Null ids come last. Of rows that share the least id, the one with the least
    hash stays. Rows that are equal in all columns count as one.
    """
    nulls = F.array(*[F.isnull(name) for name in docs.columns])  # a hash of the values alone passes over nulls
    key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64(*docs.columns, nulls).alias("own"))
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    found = near_duplicates(docs.select(key.alias("doc_id"), "text"), percent=80)
    kept = found.select(F.col("component_id").alias("keep")).distinct()
    return rows.join(kept, F.col("key") == F.col("keep"), "left_semi").dropDuplicates(["key"]).select("row.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once; drop documents of which nothing is left."""
    cut = without_repeats(docs).where("n_words > n_removed").select("row.*")
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of 2048 tokens; the column ids holds each piece's tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("quality rules", good_quality),
    ("language", known_language),
    ("near-duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
