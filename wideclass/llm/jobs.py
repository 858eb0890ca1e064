"""Ready-made jobs over a folder of Parquet tables: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideclass.llm import (
    chat,
    mixing,
    packing,
    pivot_search,
    projection_forest,
    quality,
    repeats,
    simhash,
    token_counts,
    token_store,
    tokenize,
)
from wideclass.session import new_run_dir, read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return tokenize.round_trip_digests(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4,096."""
    docs = read_table(spark, data_dir, "documents")
    cache = os.path.join(new_run_dir(spark, "token-counts"), "cache")
    return token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"), cache)


def token_store_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as a store and index it from the stored codes."""
    docs = read_table(spark, data_dir, "documents")
    path = os.path.join(new_run_dir(spark, "token-store"), "tokens")
    token_store.write_store(docs, tokenizer_file("byte_bpe_50k.json"), path)
    return token_store.store_index(spark, path)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2,048, with a checksum of the ids."""
    docs = read_table(spark, data_dir, "documents")
    packed = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 2048)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", simhash.hex_digits(F.col("fingerprint")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones that are not held out."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return quality.score_quality(docs, labels)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that stand earlier."""
    return repeats.repeat_report(read_table(spark, data_dir, "documents"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return projection_forest.nearest_neighbours(vectors, F.col("id") % 20 == 0)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth embedding."""
    return pivot_search.exact_top_k(read_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a training text with its turns in a legal order."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


# Shares of a general corpus: by form of text, then language; sources weigh the same.
MIX_WEIGHTS = {"long": 2.0, "short": 1.0, "long/en": 3.0, "short/en": 3.0}


def mix_documents(docs: DataFrame) -> DataFrame:
    """Documents drawn to :data:`MIX_WEIGHTS`, as many tokens as there are."""
    form = F.when(F.length("text") >= 2000, "long").otherwise("short")
    levels = {"domain": form, "language": F.col("lang"), "source": F.col("source")}
    return mixing.mix_sources(docs, levels, MIX_WEIGHTS)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the mix draws, in which epochs."""
    drawn = mix_documents(read_table(spark, data_dir, "documents"))
    return drawn.select("doc_id", "epoch", "lang", "source")
