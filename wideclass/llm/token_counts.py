"""Token counts of texts, with a cache of counts by content."""

from __future__ import annotations

import functools
import hashlib

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideclass.llm.texts import map_texts

CACHE_SCHEMA = "content string, tokenizer string, n_tokens bigint"


@functools.lru_cache(maxsize=1)
def sentence_pieces(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def content_digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes; null and empty are the same content."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts; none if nothing has been stored at ``path`` yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(
    docs: DataFrame,
    model_path: str,
    cache_path: str,
    limit: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokens of every text by a sentencepiece model, and whether they exceed ``limit``.

    Counts are kept at ``cache_path`` by the digests of the content and of the
    model file. Only contents that are missing there are encoded, each once
    however many rows carry it, and appended. Returns ``id_col``, ``n_bytes``
    (UTF-8), ``n_tokens`` and ``over_limit`` for each row; null counts as
    empty, null or repeated ids are allowed, further columns are ignored.
    """
    spark = docs.sparkSession
    with open(model_path, "rb") as file:
        model = file.read()
    version = hashlib.sha256(model).hexdigest()
    known = read_cache(spark, cache_path).where(F.col("tokenizer") == version)
    docs = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").alias("_text"))
    docs = docs.withColumn("content", content_digest(F.col("_text")))

    # One row stands for each missing content. Choosing it needs no texts. Repeated
    # rows become one where they are read, before any text is sent on.
    docs = docs.withColumn("_first", F.struct(F.col(f"`{id_col}`")))
    missing = docs.groupBy("content").agg(F.min("_first").alias("_first")).join(known, "content", "left_anti")
    rows = docs.groupBy("_first", "content").agg(F.any_value("_text").alias("_text"))
    texts = rows.join(missing, ["_first", "content"])

    def encode(batch: list[str]) -> list[list]:
        return [[len(ids) for ids in sentence_pieces(model).encode(batch, num_threads=1)]]

    counts = map_texts(texts, ["content"], "_text", {"n_tokens": pa.int64()}, encode)
    counts = counts.select("content", F.lit(version).alias("tokenizer"), "n_tokens")
    counts.write.mode("append").parquet(cache_path)

    stored = read_cache(spark, cache_path).where(F.col("tokenizer") == version)
    stored = stored.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    return (
        docs.withColumn("n_bytes", F.coalesce(F.octet_length("_text"), F.lit(0)).cast("bigint"))
        .select(F.col(f"`{id_col}`"), "content", "n_bytes")
        .join(stored, "content")
        .select(F.col(f"`{id_col}`"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )
