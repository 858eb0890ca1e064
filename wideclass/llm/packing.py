"""Pack the tokens of documents into as few training sequences as possible.

Only the number of pieces of each length matters for the plan, so it is made
from one count per length, whatever the size of the corpus. Pieces above a third
of the capacity fit at most twice into a sequence: the longest is matched with
the longest other one that still fits. Shorter pieces then go, longest first,
where they leave the least room. The plan says where the first, second, third
... piece of a length goes, and every piece looks up its own place.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wideclass.llm.texts import text_slices
from wideclass.llm.word_encoder import word_encoder_of
from wideclass.session import new_run_dir, write_table

SLICE_BYTES = 4 << 20


class Placing(NamedTuple):
    """``count`` pieces of one length from number ``first`` on, ``each`` to a sequence."""

    length: int
    first: int
    count: int
    sequence: int
    each: int
    offset: int


class Packer:
    """Plans sequences from the number of pieces of each length."""

    def __init__(self, pieces: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        for length, count in pieces.items():
            self.left[length] = count
        self.placed = np.zeros(capacity + 1, np.int64)
        self.sequences = 0
        # By free room: groups of neighbouring sequences as (first, number).
        self.room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.plan: list[Placing] = []

    def place(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        self.plan.append(Placing(length, int(self.placed[length]), count, sequence, each, offset))
        self.placed[length] += count
        self.left[length] -= count

    def match_long(self, longest_short: int) -> None:
        """Pairs of long pieces: the longest with the longest that fits beside it."""
        for length in range(self.capacity, longest_short, -1):
            partner = min(length, self.capacity - length)
            while self.left[length]:
                while partner > longest_short and self.left[partner] <= (partner == length):
                    partner -= 1
                alone = partner <= longest_short
                count = int(self.left[length])
                if not alone:
                    count = count // 2 if partner == length else min(count, int(self.left[partner]))
                first, used = self.sequences, length
                self.sequences += count
                if partner == length and not alone:
                    self.place(length, 2 * count, first, 2, 0)
                    used = 2 * length
                else:
                    self.place(length, count, first, 1, 0)
                    if not alone:
                        self.place(partner, count, first, 1, length)
                        used = length + partner
                self.room[self.capacity - used].append((first, count))

    def fill(self, length: int, room: int, first: int, number: int) -> None:
        """Put pieces into ``number`` sequences with equal room, filling one after the other."""
        each = room // length
        full = min(number, int(self.left[length]) // each)
        offset = self.capacity - room
        if full:
            self.place(length, full * each, first, each, offset)
            self.room[room - each * length].append((first, full))
        rest = int(self.left[length])
        if full < number and rest:  # fewer than ``each`` are left
            self.place(length, rest, first + full, rest, offset)
            self.room[room - rest * length].append((first + full, 1))
            full += 1
        if full < number:
            self.room[room].append((first + full, number - full))

    def fit_short(self, longest_short: int) -> None:
        """Every short piece, longest first, goes where it leaves the least room."""
        for length in range(longest_short, 0, -1):
            for room in range(length, self.capacity + 1):
                if not self.left[length]:
                    break
                groups, self.room[room] = self.room[room], []
                for first, number in groups:
                    if self.left[length]:
                        self.fill(length, room, first, number)
                    else:
                        self.room[room].append((first, number))
            if self.left[length]:
                number = -(-int(self.left[length]) // (self.capacity // length))
                self.sequences += number
                self.fill(length, self.capacity, self.sequences - number, number)

    def run(self) -> list[Placing]:
        self.match_long(self.capacity // 3)
        self.fit_short(self.capacity // 3)
        return sorted(self.plan)


def cut_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str, text_col: str
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens, numbered by length within each task."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    narrow = docs.select(
        F.col(f"`{id_col}`").alias("_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("_text")
    )
    kind = narrow.schema["_id"].dataType.simpleString()
    schema = f"_id {kind}, piece int, start bigint, length int, ids binary, _task int, _nth bigint"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in text_slices(batches, "_text", SLICE_BYTES):
            encoder = word_encoder_of(definition)
            found = [np.append(ids, np.uint32(end_id)) for ids in encoder.encode(batch.column("_text").to_pylist())]
            sizes = np.array([len(ids) for ids in found])
            counts = -(-sizes // capacity)
            owner = np.repeat(np.arange(len(found)), counts)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * capacity
            length = np.minimum(sizes[owner] - start, capacity)
            by = np.argsort(length, kind="stable")
            in_order = length[by]
            nth = np.empty(len(owner), np.int64)
            nth[by] = np.arange(len(by)) - np.searchsorted(in_order, in_order) + seen[in_order]
            seen += np.bincount(length, minlength=capacity + 1)
            ids = [found[i][a : a + n].astype("<u4").tobytes() for i, a, n in zip(owner.tolist(), start.tolist(), length.tolist())]
            columns = [
                batch.column("_id").take(pa.array(owner)),
                pa.array(piece, pa.int32()),
                pa.array(start, pa.int64()),
                pa.array(length, pa.int32()),
                pa.array(ids, pa.binary()),
                pa.array(np.full(len(owner), task), pa.int32()),
                pa.array(nth, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["_id", "piece", "start", "length", "ids", "_task", "_nth"])

    return narrow.mapInArrow(cut, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token ids of every text and their place in a packed sequence.

    Each text's ids are followed by ``end_id``. Only a text with more than
    ``capacity`` ids is cut, into pieces of that length and a rest. Returns one
    row per piece: ``id_col``, ``piece`` (from 0), ``start`` (ids of the text
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``sequence_id`` and ``offset`` (where the piece begins in its sequence).

    A null text is empty and holds ``end_id`` alone. Rows with a null or
    repeated id are packed like any other, and further columns are ignored. The
    plan is made from one count per length, at most ``capacity`` of them.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "packing")
    pieces = cut_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col)
    # The numbering must not change if a task runs again, so it is written first.
    pieces = write_table(pieces, os.path.join(folder, "pieces"))
    counts = pieces.groupBy("length", "_task").agg(F.count("*").alias("_count"))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = F.struct("length", F.coalesce(F.sum("_count").over(earlier), F.lit(0)))
    # One row per task. Written, its size is known, and the pieces with their ids need not move.
    counts = counts.select("_task", before.alias("_before")).groupBy("_task")
    counts = counts.agg(F.map_from_entries(F.collect_list("_before")).alias("_before"))
    counts = write_table(counts, os.path.join(folder, "numbering"))
    totals = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}

    plan = np.array(Packer(totals, capacity).run(), np.int64).reshape(-1, len(Placing._fields))
    schema = ", ".join(f"{name} bigint" for name in Placing._fields)
    plan = spark.createDataFrame(pd.DataFrame(plan, columns=Placing._fields), schema)
    fields = F.struct("first", "sequence", "each", "offset")
    # At most ``capacity`` rows, whatever the input.
    plan = F.broadcast(plan.groupBy("length").agg(F.array_sort(F.collect_list(fields)).alias("_plan")))

    number = F.col("_before")[F.col("length")] + F.col("_nth")
    placed = pieces.join(counts, "_task").withColumn("_number", number).join(plan, "length")
    way = F.element_at(F.filter("_plan", lambda way: way["first"] <= F.col("_number")), -1)
    placed = placed.withColumn("_way", way).withColumn("_nth", F.col("_number") - F.col("_way.first"))
    return placed.select(
        F.col("_id").alias(id_col),
        "piece",
        "start",
        F.col("length").cast("bigint").alias("length"),
        "ids",
        (F.col("_way.sequence") + F.floor(F.col("_nth") / F.col("_way.each"))).alias("sequence_id"),
        (F.col("_way.offset") + F.col("_nth") % F.col("_way.each") * F.col("length")).alias("offset"),
    )
