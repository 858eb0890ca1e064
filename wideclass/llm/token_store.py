"""Store the token ids of a corpus so that any token of any document can be read alone.

A store is a Parquet folder whose rows are blocks of consecutive documents:
their ids, where each one's tokens begin in the block, and the tokens as
directly addressable codes.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wideclass.llm import addressable
from wideclass.llm.pieces import Ids, WordMemory, cut_ids, encode_by_piece, encode_groups, packed
from wideclass.llm.texts import text_slices

BLOCK_TOKENS = 1 << 20  # a longer single document is a block of its own
JOINED_WORDS = 10_000
SLICE_BYTES = 8 << 20

LEVEL = "struct<chunks: binary, more: binary, ranks: binary>"
STORE_SCHEMA = (
    f"part int, block int, doc_ids array<bigint>, ends array<bigint>, levels array<{LEVEL}>"
)


# A cut before every space, with the space left at the front of its word.
AT_SPACES = [
    {"type": "Split", "pattern": {"String": " "}, "behavior": "MergedWithNext", "invert": False},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
]


class LibraryEncoder:
    """Ids of texts by a ``tokenizers`` file, each word encoded once while it is remembered."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        # Words of letters alone are never cut further, so they need no search for word borders.
        plain = {"added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": AT_SPACES}}
        self.letters = Tokenizer.from_str(json.dumps(json.loads(definition) | plain))
        self.memory = WordMemory(lambda words: encode_groups(words, str.isalpha, self.encode_letters, self.encode_words))
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [token.content for token in added]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.opens = np.zeros(self.tokenizer.get_vocab_size(), bool)
        # The byte-level alphabet writes a space as this letter.
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def encode_each(self, texts: list[str]) -> Ids:
        return packed(self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def encode_letters(self, words: list[str]) -> Ids:
        return self.encode_words(words, self.letters)

    def encode_words(self, words: list[str], tokenizer=None) -> Ids:
        """Many words as one text; a token that begins with a space begins the next word."""
        groups = [words[low : low + JOINED_WORDS] for low in range(0, len(words), JOINED_WORDS)]
        texts = [" " + " ".join(group) for group in groups]
        ids, _ = packed((tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False))
        heads = np.flatnonzero(self.opens[ids])
        if len(heads) != len(words):
            raise ValueError("this tokenizer does not begin a token at every space")
        return ids, np.diff(heads, append=len(ids))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, as the library gives them for the whole text."""
        special = lambda text: any(token in text for token in self.special)
        return cut_ids(encode_by_piece(texts, self.encode_each, self.memory, whole=special))


@functools.lru_cache(maxsize=1)
def encoder_of(definition: str) -> LibraryEncoder:
    """One encoder per Python worker, without threads of its own beside Spark's tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return LibraryEncoder(definition)


def write_store(
    docs: DataFrame,
    tokenizer_path: str,
    path: str,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending id order.

    A null text counts as empty and holds the end id alone; a null document id
    comes first; rows that repeat an id stand together, ordered by text.
    ``path`` must be new.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    ordered = (
        docs.select(
            F.col(f"`{id_col}`").cast("bigint").alias("_id"),
            F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("_text"),
        )
        .repartitionByRange("_id")
        .sortWithinPartitions("_id", "_text")
        .select(F.spark_partition_id().alias("_part"), "_id", "_text")
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, tokens, held, block, part = [], [], 0, 0, 0

        def row() -> pa.RecordBatch:
            ends = np.cumsum([len(one) for one in tokens]).tolist()
            levels = addressable.encode(np.concatenate(tokens))
            values = {"part": part, "block": block, "doc_ids": doc_ids, "ends": ends, "levels": levels}
            return pa.RecordBatch.from_pylist([values], schema=ARROW_STORE)

        for batch in text_slices(batches, "_text", SLICE_BYTES):
            part = batch.column("_part")[0].as_py()
            texts = batch.column("_text").to_pylist()
            encoder = encoder_of(definition)
            for doc_id, ids in zip(batch.column("_id").to_pylist(), encoder.encode(texts)):
                if held and held + len(ids) + 1 > BLOCK_TOKENS:
                    yield row()
                    doc_ids, tokens, held, block = [], [], 0, block + 1
                doc_ids.append(doc_id)
                tokens.append(np.append(ids, np.uint32(end_id)))
                held += len(ids) + 1
        if held:
            yield row()

    ordered.mapInArrow(blocks, STORE_SCHEMA).write.parquet(path)


ARROW_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
ARROW_STORE = pa.schema(
    [
        ("part", pa.int32()),
        ("block", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())),
        ("levels", pa.list_(ARROW_LEVEL)),
    ]
)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def store_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document of a store begins, its length, and a checksum of its ids.

    Returns ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of little-endian unsigned 32-bit ids), all
    taken from the stored codes.
    """
    store = read_store(spark, path)
    size = F.element_at("ends", -1)
    # Totals are one row per part, so the running sum over parts stays small.
    parts = store.groupBy("part").agg(F.sum(size).alias("_size"))
    over_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("_size").over(over_parts), F.lit(0)).alias("_before"))
    over_blocks = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = store.select("part", "block", size.alias("_size")).join(parts, "part")
    blocks = blocks.select(
        "part",
        "block",
        (F.col("_before") + F.coalesce(F.sum("_size").over(over_blocks), F.lit(0))).alias("start"),
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                codes = addressable.Codes(block["levels"])
                edges = [0, *block["ends"]]
                sums = [
                    zlib.crc32(codes.at(np.arange(a, b)).astype("<u4").tobytes())
                    for a, b in zip(edges, edges[1:])
                ]
                count = len(sums)
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([block["part"]] * count, pa.int32()),
                        "block": pa.array([block["block"]] * count, pa.int32()),
                        "doc_id": pa.array(block["doc_ids"], pa.int64()),
                        "begin": pa.array(edges[:-1], pa.int64()),
                        "n_tokens": pa.array(np.diff(edges), pa.int64()),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    schema = "part int, block int, doc_id bigint, begin bigint, n_tokens bigint, ids_crc32 bigint"
    read = store.mapInArrow(documents, schema)
    return read.join(blocks, ["part", "block"]).select(
        "doc_id", (F.col("start") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32"
    )


def read_tokens(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """Single tokens of a store: one row per row of ``wanted`` (``doc_id``, ``place``).

    ``place`` counts from 0 in the document. Places outside it give no row.
    """
    blocks = read_store(spark, path).withColumn("_key", F.monotonically_increasing_id())
    where = blocks.select("_key", F.posexplode("doc_ids").alias("_nth", "doc_id")).join(
        wanted.select("doc_id", "place"), "doc_id"
    )
    asked = where.groupBy("_key").agg(F.collect_list(F.struct("_nth", "doc_id", "place")).alias("asked"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                edges = [0, *row["ends"]]
                inside = [
                    a for a in row["asked"] if 0 <= a["place"] < edges[a["_nth"] + 1] - edges[a["_nth"]]
                ]
                codes = addressable.Codes(row["levels"])
                found = codes.at(np.array([edges[a["_nth"]] + a["place"] for a in inside], np.int64))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array([a["doc_id"] for a in inside], pa.int64()),
                        "place": pa.array([a["place"] for a in inside], pa.int64()),
                        "token": pa.array(found.tolist(), pa.int64()),
                    }
                )

    joined = blocks.join(asked, "_key").select("ends", "levels", "asked")
    return joined.mapInArrow(look_up, "doc_id bigint, place bigint, token bigint")
