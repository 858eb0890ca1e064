"""Groups of nearly equal documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wideclass.llm.components import connected_components
from wideclass.llm.texts import map_texts
from wideclass.session import new_run_dir, write_table

HASHES_AT_ONCE = 1 << 17
MEMBERS_AT_ONCE = 1 << 16


def shingle_hashes(text: str, words: int) -> list[int]:
    """XXH64 (seed 42) of every shingle of lower-cased words; a shorter text is one shingle."""
    found = text.encode().lower().split()  # on bytes: ASCII letters and white space only
    if not found:
        return []
    digest = xxhash.xxh64_intdigest
    return [
        digest(b" ".join(found[i : i + words]), 42) for i in range(max(1, len(found) - words + 1))
    ]


def fingerprints(texts: list[str], words: int) -> np.ndarray:
    """64-bit fingerprints: a bit is set if it is set in over half of a text's hashes."""
    hashes = [shingle_hashes(text, words) for text in texts]
    sizes = np.array([len(h) for h in hashes], np.int64)
    flat = np.array([h for own in hashes for h in own], dtype="<u8")
    owner = np.repeat(np.arange(len(texts)), sizes)
    ones = np.zeros((len(texts), 64), np.int64)
    for low in range(0, len(flat), HASHES_AT_ONCE):
        part = flat[low : low + HASHES_AT_ONCE]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own = owner[low : low + HASHES_AT_ONCE]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        ones[own[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
    set_bits = 2 * ones > sizes[:, None]
    return np.packbits(set_bits, axis=1, bitorder="little").view("<u8").ravel()


def close_pairs(buckets: list[np.ndarray], radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a bucket that differ in at most ``radius`` bits, for many buckets at once.

    Bit k of all fingerprints is one long integer, a plane. Shifting the planes
    by s lines every member up with the one s places on, so one pass of
    carry-save counters over the planes gives all distances at that offset. A
    pass ends as soon as every distance in it exceeds the radius.
    """
    buckets = sorted(buckets, key=len, reverse=True)
    members = np.concatenate(buckets)
    left = np.concatenate([np.arange(len(b), 0, -1) for b in buckets])
    bits = np.unpackbits(members.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = [as_integer(bits[:, k]) for k in range(64)]
    for offset in range(1, len(buckets[0])):
        together = left > offset  # the member at this offset is of the same bucket
        size = int(np.flatnonzero(together)[-1]) + 1
        within = as_integer(together[:size])
        cut = (1 << (size + offset)) - 1
        # counters[c] has a bit for each pair that differs in more than c bits so far.
        counters = [0] * (radius + 1)
        for plane in planes:
            plane &= cut
            carry = (plane ^ (plane >> offset)) & within
            for c in range(radius + 1):
                counters[c], carry = counters[c] | carry, counters[c] & carry
            if counters[radius] == within:
                break
        near = within & ~counters[radius]
        if near:
            data = near.to_bytes(size // 8 + 1, "little")
            at = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little"))
            yield members[at], members[at + offset]


def as_integer(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


class Forest:
    """Keeps a link only if it joins two groups that were apart."""

    def __init__(self):
        self.up: dict[int, int] = {}

    def root(self, node: int) -> int:
        up = self.up
        while (above := up.get(node, node)) != node:
            up[node] = up.get(above, above)
            node = above
        return node

    def joins(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.up[a] = b
        return a != b


def fingerprint_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links that connect all ``fingerprint`` values within ``radius`` bits of each other.

    Fingerprints are cut into 4 blocks per bit of the radius; two close ones
    agree in all but ``radius`` of them. A bucket shares all other blocks, so it
    holds at most 2^16 different fingerprints whatever the input.
    """
    width = 64 // (4 * radius)
    edges = [i * width for i in range(4 * radius)] + [64]
    blocks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    free = [sum(chosen) for chosen in combinations(blocks, radius)]
    masks = [np.array(~f & (1 << 64) - 1, np.uint64).astype(np.int64).item() for f in free]
    shared = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks])
    buckets = (
        distinct.select("fingerprint", F.posexplode(shared).alias("blocks", "shared"))
        .groupBy("blocks", "shared")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("members")
            values = column.values.to_numpy(zero_copy_only=False).view(np.uint64)
            edges = np.asarray(column.offsets)
            buckets = [values[a:b] for a, b in zip(edges.tolist(), edges[1:].tolist())]
            groups = np.cumsum([len(b) for b in buckets]) // MEMBERS_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(buckets)]
            forest, links = Forest(), []
            for low, high in zip(cuts, cuts[1:]):
                for left, right in close_pairs(buckets[low:high], radius) if high > low else ():
                    pairs = zip(left.view(np.int64).tolist(), right.view(np.int64).tolist())
                    links += [(a, b) for a, b in pairs if forest.joins(a, b)]
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return buckets.mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Fingerprint and group of every document.

    Two documents are linked if their fingerprints differ in at most
    ``max_bits`` bits (1 to 4); a group is all that links connect. Returns ``id_col``,
    ``fingerprint`` (a signed 64-bit integer) and ``component_id``, the
    smallest id of the group. Null, empty and blank texts have fingerprint 0
    and are linked like any other. Null ids stay null and name no group unless
    all of the group are null; repeated rows give a row each; further columns
    are ignored.
    """
    if not 1 <= max_bits <= 4:
        raise ValueError("max_bits must be from 1 to 4")
    path = new_run_dir(docs.sparkSession, "simhash")

    def run(texts: list[str]) -> list:
        return [fingerprints(texts, shingle_words).view(np.int64)]

    marked = map_texts(docs, [id_col], text_col, {"fingerprint": pa.int64()}, run)
    marked = write_table(marked, path)
    distinct = marked.groupBy("fingerprint").agg(F.min(f"`{id_col}`").alias("_first"))
    roots = connected_components(fingerprint_links(distinct, max_bits))
    distinct = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
    distinct = distinct.select("fingerprint", "_first", F.coalesce("root", "fingerprint").alias("_root"))
    groups = distinct.groupBy("_root").agg(F.min("_first").alias("component_id"))
    found = distinct.join(groups, "_root").select("fingerprint", "component_id")
    return marked.join(found, "fingerprint").select(F.col(f"`{id_col}`"), "fingerprint", "component_id")


def hex_digits(fingerprint: Column) -> Column:
    """16 lower-case hex digits of a fingerprint."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def keep_one_of_each(
    docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents that head their group in ``groups`` (see :func:`near_duplicates`), all columns.

    Rows that repeat both id and text are one document and stay once. Without
    ids no document heads a group; such rows stay if nothing in their group has one.
    """
    key = F.col(f"`{id_col}`")
    heads = groups.where(key.eqNullSafe(F.col("component_id"))).select(key.alias("_head")).distinct()
    kept = docs.join(heads, key.eqNullSafe(F.col("_head")), "left_semi")
    one = Window.partitionBy(key, f"`{text_col}`").orderBy(F.lit(0))
    return kept.withColumn("_nth", F.row_number().over(one)).where("_nth = 1").drop("_nth")
