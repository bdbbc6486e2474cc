"""Token counts of texts, kept by digest so that no text is encoded twice."""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.encoders import load_encoder, tokenizer_file
from tierlake.session import new_work_dir

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def content_digest(text: Column, drops_blanks: bool) -> Column:
    """SHA-256 of a text; where the tokenizer drops blanks, runs of them count as one space."""
    text = F.coalesce(text, F.lit(""))
    if drops_blanks:
        text = F.regexp_replace(text, "[ \\t-\\r]{2,}|[\\t-\\r]", " ")
    return F.unhex(F.sha2(text, 256))


def read_cache(spark: SparkSession, cache_dir: str) -> DataFrame:
    """Stored counts; none where nothing was ever stored."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(f"{cache_dir}/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, cache_dir: str, tokenizer: bytes, drops_blanks: bool = False,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count the tokens of every text; encode only texts whose digest has no stored count.

    New counts are appended to ``cache_dir`` as one more folder, under a digest
    of the tokenizer's file, so a changed tokenizer never meets old counts.
    Returns the id column (as it is: null and repeated ids keep their rows),
    n_bytes and n_tokens. A null text counts as empty, with 0 tokens. Set
    ``drops_blanks`` only for tokenizers to which all runs of blanks are alike.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(tokenizer).hexdigest()
    encoder = load_encoder(tokenizer)
    keyed = docs.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("_text"),
                        content_digest(F.col(text_column), drops_blanks).alias("_digest"))
    known = read_cache(spark, cache_dir).where(F.col("tokenizer") == version)

    def encode(batches):
        for batch in batches:
            counts = [len(encoder(text.as_py())) // 4 for text in batch["_text"]]
            yield pa.RecordBatch.from_arrays([batch["_digest"], pa.array(counts, pa.int64())],
                                             names=["digest", "n_tokens"])

    misses = (keyed.join(known, keyed["_digest"] == known["digest"], "left_anti")
              .groupBy("_digest").agg(F.first("_text").alias("_text")))
    (misses.mapInArrow(encode, "digest binary, n_tokens long")
     .select(F.lit(version).alias("tokenizer"), "digest", "n_tokens")
     .write.parquet(f"{cache_dir}/counts-{uuid.uuid4().hex}"))

    counts = (read_cache(spark, cache_dir).where(F.col("tokenizer") == version)
              .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    sizes = keyed.select(F.col(id_column), F.octet_length("_text").cast("long").alias("n_bytes"), "_digest")
    return (sizes.join(counts, sizes["_digest"] == counts["digest"], "left")
            .select(sizes[id_column], "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, data_dir: str, cache_dir: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    counts = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          cache_dir or new_work_dir(spark, "token-counts"),
                          tokenizer_file("word_bpe_49k.json"), drops_blanks=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
