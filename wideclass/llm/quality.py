"""Quality scores of documents from random-indexing word vectors and a small network."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideclass.llm.texts import map_texts, text_slices
from wideclass.session import new_run_dir, write_table

WORD = re.compile(r"\w+|[^\w\s]+")  # words, and runs of marks
BUCKETS = 1 << 14  # words share this many vectors, so the table has a fixed size
SIZE = 32
NONZERO = 2
REACH = 2
WORDS_AT_ONCE = 1 << 18


def index_vectors(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the few non-zero entries of every word's random index vector."""
    random = np.random.default_rng(seed)
    places = random.integers(0, SIZE, (BUCKETS + 1, NONZERO))
    signs = random.choice([-1.0, 1.0], (BUCKETS + 1, NONZERO))
    signs[BUCKETS] = 0  # the gap between documents is no context
    return places, signs


def word_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word of every text in a row, and how many words each text has."""
    found = [WORD.findall(text) for text in texts]
    counts = np.array([len(words) for words in found], np.int64)
    coded = pc.dictionary_encode(pa.array([w for words in found for w in words], pa.large_string()))
    own = [zlib.crc32(word.encode()) % BUCKETS for word in coded.dictionary.to_pylist()]
    return np.array(own, np.int64)[coded.indices.to_numpy()], counts


def learn_word_vectors(docs: DataFrame, text_col: str, seed: int) -> np.ndarray:
    """One vector per word bucket: the summed index vectors of its neighbours in all texts."""
    places, signs = index_vectors(seed)
    names = [f"d{k}" for k in range(SIZE)]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS + 1) * SIZE)
        for batch in text_slices(batches, "_text"):
            words, counts = word_buckets(batch.column("_text").to_pylist())
            words = np.insert(words, np.repeat(np.cumsum(counts), REACH), BUCKETS)
            for low in range(0, len(words), WORDS_AT_ONCE):
                part = words[low : low + WORDS_AT_ONCE + REACH]
                for step in range(1, REACH + 1):
                    # Each pair of words is counted where the first of them stands.
                    here, there = part[:-step][:WORDS_AT_ONCE], part[step:][:WORDS_AT_ONCE]
                    for one, other in ((here, there), (there, here)):
                        for k in range(NONZERO):
                            cell = one * SIZE + places[other, k]
                            total += np.bincount(cell, signs[other, k], len(total))
        rows = total.reshape(-1, SIZE)[:BUCKETS]
        used = np.flatnonzero(rows.any(axis=1))
        columns = [pa.array(used)] + [pa.array(rows[used, k]) for k in range(SIZE)]
        yield pa.RecordBatch.from_arrays(columns, names=["word", *names])

    texts = docs.select(F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("_text"))
    sums = texts.mapInArrow(gather, "word bigint, " + ", ".join(f"{n} double" for n in names))
    rows = sums.groupBy("word").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    vectors = np.zeros((BUCKETS, SIZE), np.float32)
    vectors[rows["word"].to_numpy(np.int64)] = rows[names].to_numpy(np.float32)
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.maximum(length, 1e-9)


def pool(texts: list[str], vectors: np.ndarray) -> np.ndarray:
    """Per text: mean and spread of its word vectors, the mean over distinct words, and its length."""
    words, counts = word_buckets(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    once = np.unique(owner * BUCKETS + words)

    def mean(own: np.ndarray, which: np.ndarray, power: int) -> np.ndarray:
        total = np.zeros((len(texts), SIZE))
        for low in range(0, len(own), WORDS_AT_ONCE):
            part = own[low : low + WORDS_AT_ONCE]
            first = np.flatnonzero(np.diff(part, prepend=-1))
            values = vectors[which[low : low + WORDS_AT_ONCE]] ** power
            total[part[first]] += np.add.reduceat(values, first, axis=0)
        return total / np.maximum(np.bincount(own, minlength=len(texts)), 1)[:, None]

    centre = mean(owner, words, 1)
    spread = np.sqrt(np.maximum(mean(owner, words, 2) - centre**2, 0))
    distinct = mean(once // BUCKETS, once % BUCKETS, 1)
    return np.hstack([centre, spread, distinct, np.log1p(counts)[:, None]]).astype(np.float32)


@dataclass
class Network:
    """Two layers and a temperature; inputs are standardised first."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((inputs - self.centre) / self.scale @ a + b) @ c + d

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -40, 40)))


def train(inputs: np.ndarray, labels: np.ndarray, seed: int, hidden: int = 32) -> Network:
    """Fit by Adam on four fifths of the rows; the temperature on the rest."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(labels))
    inputs, labels = inputs[order].astype(np.float64), labels[order].astype(np.float64)
    held = len(labels) // 5
    centre, scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
    weights = [
        random.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], hidden)),
        np.zeros(hidden),
        random.normal(0, hidden**-0.5, hidden),
        np.zeros(1),
    ]
    x, y = (inputs[held:] - centre) / scale, labels[held:]
    first, second, step = [0 * w for w in weights], [0 * w for w in weights], 0
    for _ in range(max(30, 600_000 // len(labels))):
        for rows in np.array_split(random.permutation(len(y)), max(1, len(y) // 256)):
            a, b, c, d = weights
            inner = np.tanh(x[rows] @ a + b)
            error = (1 / (1 + np.exp(-(inner @ c + d))) - y[rows]) / len(rows)
            back = np.outer(error, c) * (1 - inner**2)
            slopes = [x[rows].T @ back, back.sum(axis=0), inner.T @ error, error.sum(keepdims=True)]
            step += 1
            for i, slope in enumerate(slopes):
                slope = slope + 1e-4 * weights[i]
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                rate = 0.003 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                weights[i] = weights[i] - rate * first[i] / (np.sqrt(second[i]) + 1e-8)
    network = Network(centre, scale, weights)
    if held:
        logits, target = network.logits(inputs[:held]), labels[:held]
        choices = np.geomspace(0.25, 8, 61)
        loss = [np.logaddexp(0, np.where(target == 1, -1, 1) * logits / t).mean() for t in choices]
        network.temperature = float(choices[int(np.argmin(loss))])
    return network


def held_out(id_column: Column) -> Column:
    """A fifth of the ids, by a checksum; rows without an id have no label and count as held out."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    threshold: float = 0.3,
    max_labelled: int = 20_000,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Probability that each document deserves label 1.

    Word vectors are gathered from all of ``docs``. The network learns from
    about ``max_labelled`` labelled ids (all, if there are fewer), chosen by a
    hash, none of them held out (see :func:`held_out`); an id that repeats is
    learnt from once. Returns ``id_col``, ``held_out``,
    ``score`` and ``predicted`` (1 if the score reaches ``threshold``) for each
    row. Null texts count as empty and are scored too; labels that are null are
    ignored, and of contradicting labels the commoner counts. Without labels
    of both kinds every score is the share of ones, or 0.5 without any.
    """
    key = F.col(f"`{id_col}`")
    vectors = learn_word_vectors(docs, text_col, seed)

    def pooled(texts: list[str]) -> list:
        return [[row.tobytes() for row in pool(texts, vectors)]]

    path = new_run_dir(docs.sparkSession, "quality")
    rows = write_table(map_texts(docs, [id_col], text_col, {"pooled": pa.binary()}, pooled), path)
    known = labels.where(F.col(label_col).isNotNull() & ~held_out(key)).groupBy(key.alias("_id"))
    known = known.agg((F.avg(label_col) >= 0.5).cast("int").alias("label"))
    # A hash threshold keeps the sample bounded without ranking labels in one place.
    share = max_labelled / max(known.count(), 1)
    chosen = known.where(F.xxhash64("_id") / 2.0**64 + 0.5 <= share)
    sample = rows.join(chosen, key == F.col("_id")).groupBy("_id", "label").agg(F.min("pooled").alias("pooled"))
    sample = sample.toPandas().sort_values("_id")
    truth = sample["label"].to_numpy(np.int64)
    network, constant = None, float(truth.mean()) if len(truth) else 0.5
    if len(np.unique(truth)) == 2:
        inputs = np.frombuffer(b"".join(sample["pooled"]), np.float32).reshape(len(truth), -1)
        network = train(inputs, truth, seed)

    schema = f"`{id_col}` {rows.schema[0].dataType.simpleString()}, score double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.full(batch.num_rows, constant)
            if network and batch.num_rows:
                data = b"".join(batch.column("pooled").to_pylist())
                found = network.probability(np.frombuffer(data, np.float32).reshape(batch.num_rows, -1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], [id_col, "score"])

    return rows.mapInArrow(score, schema).select(
        key, held_out(key).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
