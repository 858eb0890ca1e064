"""Remove passages that stand earlier in the corpus, wherever they occur.

A passage is repeated if any ``width`` bytes of it also start earlier. Every
window of that width is filed under the smallest hash of the short grams in it,
so equal windows share a file and neighbouring windows mostly do. Files with one
text are done; in the others the windows are sorted by bucket refinement.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideclass.llm.texts import text_slices
from wideclass.session import new_run_dir, write_table

GRAM = 24  # bytes whose hash files a window
MAX_RUN = 256  # windows in one passage; only periodic texts have longer runs
BYTES_AT_ONCE = 1 << 20
REFINE_BYTES = 4 << 20
MANY = 4096  # different passages under one hash, beyond which its windows are spread out

BYTE_HASHES = np.random.default_rng(5).integers(0, 1 << 63, 256, dtype=np.uint64)
POSITION = np.uint64((1 << 31) - 1)  # no text is longer
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position on, built from hashes of half the width."""

    def join(left: np.ndarray, right: np.ndarray, gap: int) -> np.ndarray:
        out = left[: len(right) - gap] * FACTOR
        out += right[gap:]
        out ^= out >> np.uint64(29)
        return out

    by_width = {1: BYTE_HASHES[data]}
    for width in (1, 2, 4, 8):
        by_width[2 * width] = join(by_width[width], by_width[width], width)
    return join(by_width[16], by_width[8], 16) * FACTOR


def window_runs(texts: list[bytes], width: int) -> tuple[np.ndarray, ...]:
    """Runs of windows under one hash: text number, first window, number of windows, hash,
    and how many grams with that hash the run has seen (more than one if it repeats itself)."""
    sizes = np.array([len(text) for text in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum(sizes)
    windows = np.maximum(sizes - width + 1, 0)
    if not windows.any():
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    grams = gram_hashes(data)
    # The lower half holds the position, so the smallest value also says where it is.
    low = (grams & ~POSITION) | np.arange(len(grams), dtype=np.uint64)
    span, reach = width - GRAM + 1, 1
    while 2 * reach <= span:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < span:
        low = np.minimum(low[: len(low) - (span - reach)], low[span - reach :])
    owner = np.repeat(np.arange(len(texts)), windows)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    chosen = (low[inside + (ends - sizes)[owner]] & POSITION).astype(np.int64)
    low = grams[chosen]
    new = np.concatenate([[True], (low[1:] != low[:-1]) | (inside[1:] == 0)])
    head = np.flatnonzero(new)
    since = np.arange(len(owner)) - np.repeat(head, np.diff(head, append=len(owner)))
    head = np.flatnonzero(since % MAX_RUN == 0)
    counts = np.diff(head, append=len(owner))
    moves = np.diff(chosen, prepend=0) != 0
    moves[head] = True
    return owner[head], inside[head], counts, low[head].view(np.int64), np.add.reduceat(moves, head, dtype=np.int64)


def small_groups(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``BYTES_AT_ONCE``."""
    low, size = 0, 0
    for high, text in enumerate(texts):
        if size + len(text) > BYTES_AT_ONCE and high > low:
            yield low, high
            low, size = high, 0
        size += len(text)
    if texts:
        yield low, len(texts)


def seen_before(data: bytes, windows: np.ndarray, width: int) -> np.ndarray:
    """Which windows equal one that comes earlier in ``windows`` (positions in ``data``).

    Bucket-pointer refinement: positions are put into buckets by their first 8
    bytes. A bucket is refined by sorting on the bucket identifiers found half a
    width further on, which doubles the width that its members share, and the new
    identifiers serve the next round. Buckets of one position are left alone.
    """
    octets = np.frombuffer(data + bytes(8), np.uint8)
    key = np.zeros(len(data), np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | octets[k : k + len(data)]
    bucket = np.unique(key, return_inverse=True)[1].astype(np.int64)
    shared = 8
    while shared < width:
        step = min(shared, width - shared)
        crowded = np.bincount(bucket)[bucket] > 1
        crowded[len(data) - step :] = False
        at = np.flatnonzero(crowded)
        pair = bucket[at] * (int(bucket.max()) + 1) + bucket[at + step]
        refined = np.unique(pair, return_inverse=True)[1]
        bucket[at] = refined + int(bucket.max()) + 1
        bucket = np.unique(bucket, return_inverse=True)[1] if bucket.max() > 1 << 30 else bucket
        shared += step
    found = np.ones(len(windows), bool)
    found[np.unique(bucket[windows], return_index=True)[1]] = False
    return found


def joined_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlap; touching ones become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def repeated_spans(docs: DataFrame, width: int) -> DataFrame:
    """``doc``, ``tie`` and ``spans`` (start and end in bytes) of texts with repeated windows.

    ``docs`` has ``doc``, ``tie``, ``_text`` and ``key``. The order of the first
    two says which text is earlier; ``key`` is a hash of them. Two texts whose keys
    collided would only be compared in more places than needed.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "repeats")

    def file_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            texts = [text.encode() for text in batch.column("_text").to_pylist()]
            for low, high in small_groups(texts):
                owner, start, count, hashes, grams = window_runs(texts[low:high], width)
                key = batch.column("key").take(pa.array(owner + low))
                run = (start << 32) | (count << 16) | grams
                yield pa.RecordBatch.from_arrays([key, pa.array(run), pa.array(hashes)], ["key", "run", "hash"])

    # Filing the windows again costs less than storing or moving every run twice.
    runs = docs.select("key", "_text").mapInArrow(file_windows, "key bigint, run bigint, hash bigint")
    shared = runs.groupBy("hash").agg(F.sum(F.col("run").bitwiseAND(0xFFFF)).alias("n")).where("n > 1").select("hash")
    shared = write_table(shared, f"{folder}/shared")
    flagged = runs.join(shared, "hash", "left_semi").groupBy("key")
    flagged = flagged.agg(F.collect_list(F.struct("run", "hash")).alias("runs"))

    def cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            column = batch.column("runs")
            runs = column.flatten()
            run, hashes = runs.field(0).to_numpy(), runs.field(1).to_numpy()
            start, count, grams = run >> 32, run >> 16 & 0xFFFF, run & 0xFFFF
            owner = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(column.offsets)))
            texts = [text.encode() for text in batch.column("_text").to_pylist()]
            ends = start + count + width - 1
            # Runs of another text with the same key may lie outside this one.
            own = ends <= np.array([len(text) for text in texts])[owner]
            start, count, grams, ends, owner, hashes = (
                values[own] for values in (start, count, grams, ends, owner, hashes)
            )
            passages = [texts[i][a:b] for i, a, b in zip(owner.tolist(), start.tolist(), ends.tolist())]
            digests = [hashlib.blake2b(passage, digest_size=16).digest() for passage in passages]
            columns = [batch.column(name).take(pa.array(owner)) for name in ("doc", "tie")]
            columns += [pa.array(start, pa.int32()), pa.array(count, pa.int32())]
            columns += [pa.array(hashes), pa.array(grams, pa.int32())]
            columns += [pa.array(digests, pa.binary()), pa.array(passages, pa.binary())]
            names = ["doc", "tie", "start", "count", "hash", "grams", "digest", "passage"]
            yield pa.RecordBatch.from_arrays(columns, names)

    fields = "doc bigint, tie bigint, start int, count int, hash bigint, grams int"
    passages = docs.join(flagged, "key").mapInArrow(cut_passages, fields + ", digest binary, passage binary")
    passages = write_packed(passages, f"{folder}/passages")

    # A passage that stands earlier as a whole is repeated as a whole.
    place = F.struct("doc", "tie", "start")
    first = passages.groupBy("hash", "digest").agg(F.min(place).alias("first"), F.max("grams").alias("grams"))
    first = write_table(first, f"{folder}/first")
    whole = passages.select("doc", "tie", "start", "count", "hash", "digest")
    whole = whole.join(first.drop("grams"), ["hash", "digest"]).where(place != F.col("first"))
    whole = whole.select("doc", "tie", "start", "count")

    # The first of each are compared window by window with the others under their hash.
    several = first.groupBy("hash").agg(F.count("*").alias("n"), F.max("grams").alias("most"))
    several = several.where("n > 1 or most > 1").select("hash", "n")
    several = first.select("hash", "first.*").join(several, "hash")
    partly = passages.drop("digest", "count", "grams").join(several, ["hash", "doc", "tie", "start"])
    partly = write_packed(partly.dropDuplicates(["hash", "doc", "tie", "start"]), f"{folder}/partly")

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "hash", REFINE_BYTES):
            table = table.sort_by([("doc", "ascending"), ("tie", "ascending"), ("start", "ascending")])
            texts = table.column("passage").to_pylist()
            sizes = np.array([len(text) for text in texts])
            counts = sizes - width + 1
            owner = np.repeat(np.arange(len(texts)), counts)
            inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            found = seen_before(b"".join(texts), inside + (np.cumsum(sizes) - sizes)[owner], width)
            yield runs_of(table, owner, inside, found)

    narrow = partly.where(F.col("n") <= MANY).drop("n")
    narrow = narrow.repartition("hash").sortWithinPartitions("hash")
    spans = "doc bigint, tie bigint, start int, count int"
    parts = narrow.mapInArrow(refine, spans)

    # Under a very common hash, every window goes its own way.
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text = row["passage"]
                count = len(text) - width + 1
                digests = [hashlib.blake2b(text[i : i + width], digest_size=16).digest() for i in range(count)]
                columns = [pa.array([row[name]] * count, pa.int64()) for name in ("doc", "tie")]
                columns += [pa.array(row["start"] + np.arange(count), pa.int32()), pa.array(digests, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "tie", "start", "digest"])

    common = partly.where(F.col("n") > MANY).select("doc", "tie", "start", "passage")
    common = common.mapInArrow(spread, "doc bigint, tie bigint, start int, digest binary")
    earliest = common.groupBy("digest").agg(F.min(place).alias("first"))
    common = common.join(earliest, "digest").where(place != F.col("first"))
    common = common.select("doc", "tie", "start", F.lit(1).alias("count"))

    found = whole.union(parts).union(common)
    span = F.struct("start", (F.col("start") + F.col("count") + (width - 1)).alias("end"))
    return found.groupBy("doc", "tie").agg(F.collect_list(span).alias("spans"))


def write_packed(df: DataFrame, path: str) -> DataFrame:
    """Write a table of texts that repeat a lot, and read it back."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, size: int) -> Iterator[pa.Table]:
    """Tables of about ``size`` bytes from sorted batches, never cutting between equal keys."""
    held: list[pa.RecordBatch] = []
    total = 0
    for batch in batches:
        keys = batch.column(key).to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        low = 0
        for a, b in zip(edges, edges[1:]):
            # A new key begins at every edge but perhaps the first of the batch.
            if total > size and (a or held and held[-1].column(key)[-1].as_py() != keys[0]):
                held.append(batch.slice(low, a - low))
                yield pa.Table.from_batches(held)
                held, total, low = [], 0, a
            total += batch.slice(a, b - a).nbytes
        held.append(batch.slice(low))
    if held and sum(batch.num_rows for batch in held):
        yield pa.Table.from_batches(held)


def runs_of(table: pa.Table, owner: np.ndarray, inside: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
    """Neighbouring found windows as one row each."""
    at = np.flatnonzero(found)
    apart = (np.diff(at, prepend=-2) > 1) | (np.diff(owner[at], prepend=-1) != 0)
    head = np.flatnonzero(apart)
    rows = table.take(pa.array(owner[at[head]]))
    start = rows.column("start").to_numpy() + inside[at[head]]
    columns = [rows.column(name).combine_chunks() for name in ("doc", "tie")]
    columns += [pa.array(start, pa.int32()), pa.array(np.diff(head, append=len(at)), pa.int32())]
    return pa.RecordBatch.from_arrays(columns, ["doc", "tie", "start", "count"])


def with_spans(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with a column ``_spans`` of the bytes to remove (see :func:`remove_repeats`)."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    last = F.lit((1 << 63) - 1)
    marked = docs.withColumns(
        {"_doc": F.coalesce(F.col(f"`{id_col}`").cast("bigint"), last), "_tie": F.xxhash64(text)}
    )
    narrow = marked.select(F.col("_doc").alias("doc"), F.col("_tie").alias("tie"), text.alias("_text"))
    narrow = narrow.withColumn("key", F.xxhash64("doc", "tie"))
    spans = repeated_spans(narrow, width).toDF("_doc", "_tie", "_spans")
    return marked.join(spans, ["_doc", "_tie"], "left").drop("_doc", "_tie")


def cut_text(text: str | None, spans: list[dict] | None) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left of a text without its spans, and the spans joined."""
    data = (text or "").encode()
    joined = joined_spans([(span["start"], span["end"]) for span in spans or ()])
    edges = [0, *[edge for span in joined for edge in span], len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), joined


def remove_repeats(
    docs: DataFrame, width: int = 100, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the bytes of passages that stand earlier, all columns.

    A byte goes if ``width`` bytes around it also start earlier: in a document
    with a smaller id, or further up in the same one. What is repeated is
    judged on the texts as they come in. Rows that repeat both id and text are
    one document; different texts under one id, and those without an id, which
    come last, are ordered by a hash. A null text is empty. A character that
    loses some of its bytes goes as a whole.
    """
    marked = with_spans(docs, width, id_col, text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            at = batch.schema.get_field_index(text_col)
            rows = zip(batch.column(at).to_pylist(), batch.column("_spans").to_pylist())
            texts = [cut_text(text, spans)[0].decode(errors="ignore") if spans else text for text, spans in rows]
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    return marked.mapInArrow(cut, docs.schema)


def repeat_report(
    docs: DataFrame, width: int = 100, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """What :func:`remove_repeats` takes from each document.

    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken
    removed stretches) and ``kept_sha256``, the digest of the bytes left.
    """
    marked = with_spans(docs, width, id_col, text_col)
    narrow = marked.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").alias("_text"), "_spans")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            out = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                kept, joined = cut_text(text, spans)
                removed = sum(end - start for start, end in joined)
                out.append((len(kept) + removed, removed, len(joined), hashlib.sha256(kept).hexdigest()))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*out), types)]
            names = [id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    return narrow.mapInArrow(report, schema)
