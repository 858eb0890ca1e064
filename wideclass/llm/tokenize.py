"""Encode whole texts to token ids with byte-level BPE ranks, and decode them back."""

from __future__ import annotations

import functools
import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame

from wideclass.llm.merge_replay import MergeReplay, read_ranks
from wideclass.llm.pieces import cut_ids
from wideclass.llm.texts import map_texts


SLICE_BYTES = 4 << 20  # the ids of a slice and their positions take many times its size


@functools.lru_cache(maxsize=1)
def replay_of(rank_file: bytes) -> MergeReplay:
    """One encoder per Python worker."""
    return MergeReplay(read_ranks(rank_file))


def encode_documents(
    docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every text, packed as little-endian unsigned 32-bit integers.

    Returns ``id_col``, ``n_tokens`` and ``ids`` for each row of ``docs``. A
    null text counts as empty and has no ids. Rows with a null or repeated id
    are encoded like any other, and further columns of ``docs`` are ignored.
    ``rank_path`` is read once, where the job is planned.
    """
    with open(rank_path, "rb") as file:
        ranks = file.read()

    def encode(texts: list[str]) -> list[list]:
        packed = [ids.tobytes() for ids in cut_ids(replay_of(ranks).encode(texts))]
        return [[len(ids) // 4 for ids in packed], packed]

    made = {"n_tokens": pa.int64(), "ids": pa.binary()}
    return map_texts(docs, [id_col], text_col, made, encode, SLICE_BYTES)


def round_trip_digests(
    docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """SHA-256 of the packed ids of every text, and of the bytes decoded from them.

    The second digest equals that of the text itself, so a stored corpus can
    be checked without keeping its ids. Rows are treated as in
    :func:`encode_documents`.
    """
    with open(rank_path, "rb") as file:
        ranks = file.read()

    def digest(texts: list[str]) -> list[list]:
        replay = replay_of(ranks)
        each = cut_ids(replay.encode(texts))
        return [
            [len(ids) for ids in each],
            [hashlib.sha256(ids).hexdigest() for ids in each],
            [hashlib.sha256(replay.decode(ids)).hexdigest() for ids in each],
        ]

    made = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    return map_texts(docs, [id_col], text_col, made, digest, SLICE_BYTES)
