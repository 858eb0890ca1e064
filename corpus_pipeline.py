"""From raw documents to token ids: filter, remove duplicates, mix and encode.

Each stage takes the documents that the stage before it kept and returns those
that it keeps, with the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideclass.llm import jobs, quality, repeats, simhash, tokenize
from wideclass.session import new_run_dir, read_table, write_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scores = quality.score_quality(docs, read_table(spark, data_dir, "labels"))
    good = scores.where("predicted = 1").select(F.col("doc_id").alias("_good")).distinct()
    return docs.join(good, docs["doc_id"].eqNullSafe(good["_good"]), "left_semi")


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, simhash.near_duplicates(docs))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that stand in an earlier one."""
    return repeats.remove_repeats(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn to the target weights, once for each epoch that they are in."""
    return jobs.mix_documents(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return tokenize.encode_documents(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_distinct),
    ("repeated-passage removal", cut_repeats),
    ("source mixing", mix),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each one's result is written and read again."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), os.path.join(folder, name.replace(" ", "-")))
    return docs
