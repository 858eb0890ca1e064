"""Encode texts word by word, each distinct word of a batch once.

The byte-level tokenizers here never merge across a single space that follows
a visible character, so a text can be cut before every such space and its ids
are the ids of the pieces, one after the other. Words repeat a lot, so most
pieces are looked up instead of encoded.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_THEN_SPACE = re.compile(r" (?=\s|\Z)")
SPACE_RUN = re.compile(r"\s (?:\s|\Z)")

MARKS = ",."
REMEMBERED_WORDS = 500_000

Ids = tuple[np.ndarray, np.ndarray]  # ids of many texts in a row, and how many each has


def can_cut(text: str) -> bool:
    """Whether no run of white space in ``text`` forbids cutting at its spaces."""
    return not (SPACE_THEN_SPACE.search(text) and SPACE_RUN.search(text))


def encode_by_piece(
    texts: list[str],
    encode_each: Callable[[list[str]], Ids],
    encode_words: Callable[[list[str]], Ids],
    whole: Callable[[str], bool] = lambda text: False,
) -> Ids:
    """Ids of every text and their counts.

    ``encode_each`` encodes arbitrary texts. ``encode_words`` takes distinct
    words without their leading space and encodes each with it. Texts for
    which ``whole`` holds, or with unusual runs of white space, are not cut.
    """
    uncut = [whole(text) or not can_cut(text) for text in texts]
    spaced = pa.array(["" if u else text for u, text in zip(uncut, texts)], pa.large_string())
    split = pc.split_pattern(spaced, " ")
    ends = np.asarray(split.offsets)
    coded = pc.dictionary_encode(split.values)
    piece = coded.indices.to_numpy().copy()
    words = as_list(coded.dictionary)
    first = ends[:-1]

    # The opening piece of a text has no space before it, and so is a piece of its own.
    openings = [text if u else text.partition(" ")[0] for u, text in zip(uncut, texts)]
    piece[first] = len(words) + np.arange(len(texts))
    odd = [i for i, word in enumerate(words) if not word or word[0].isspace()]
    plain = np.ones(len(words), bool)
    plain[odd] = False
    usual = [word for word, ok in zip(words, plain.tolist()) if ok]
    parts = [
        (np.flatnonzero(plain), encode_marked(usual, encode_each, encode_words)),
        (np.array(odd, np.int64), encode_each([" " + words[i] for i in odd])),
        (len(words) + np.arange(len(texts)), encode_each(openings)),
    ]
    where = np.concatenate([which for which, _ in parts])
    ids = np.concatenate([found[0] for _, found in parts])
    counts = np.zeros(len(words) + len(texts), np.int64)
    counts[where] = sizes = np.concatenate([found[1] for _, found in parts])
    starts = np.zeros(len(counts), np.int64)
    starts[where] = np.cumsum(sizes) - sizes
    return chain((ids, counts), starts, piece, np.diff(ends))


def chain(table: Ids, starts: np.ndarray, sequence: np.ndarray, lengths: np.ndarray) -> Ids:
    """Ids of texts that are entries of ``table`` in ``sequence``, ``lengths`` of them each."""
    ids, counts = table
    size = counts[sequence].astype(np.int32)
    upto = np.cumsum(size, dtype=np.int32)
    place = np.repeat(starts[sequence].astype(np.int32) - (upto - size), size)
    place += np.arange(len(place), dtype=np.int32)
    return ids[place], np.diff(np.concatenate([[0], upto])[np.cumsum(lengths)], prepend=0)


def as_list(words: pa.Array) -> list[str]:
    """Words without spaces as Python strings; one split is much faster than a value at a time."""
    if not len(words):
        return []
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), " ")
    return joined[0].as_py().split(" ")


def encode_marked(words: list[str], encode_each, encode_words) -> Ids:
    """As ``encode_words``, but a comma or full stop after a letter, always a token
    apart, does not make another word."""
    marked = np.array([w[-1] in MARKS and w[-2:-1].isalpha() for w in words], bool)
    bare = [w[:-1] if m else w for w, m in zip(words, marked.tolist())]
    coded = pc.dictionary_encode(pa.array(bare, pa.large_string()))
    ids, counts = encode_words(as_list(coded.dictionary))
    mark_ids, mark_counts = encode_each(list(MARKS))
    counts = np.concatenate([counts, mark_counts])
    lengths = 1 + marked
    sequence = np.repeat(coded.indices.to_numpy(), lengths)
    last = np.array([MARKS.index(w[-1]) for w, m in zip(words, marked.tolist()) if m], np.int64)
    sequence[np.cumsum(lengths)[marked] - 1] = len(coded.dictionary) + last
    return chain((np.concatenate([ids, mark_ids]), counts), np.cumsum(counts) - counts, sequence, lengths)


def packed(found: list) -> Ids:
    """Ids of all encodings of the library in a row, and how many each has."""
    ids = [np.array(one.ids, np.uint32) for one in found]
    return np.concatenate([np.zeros(0, np.uint32), *ids]), np.array([len(i) for i in ids], np.int64)


def encode_groups(
    words: list[str],
    chosen: Callable[[str], bool],
    encode_chosen: Callable[[list[str]], Ids],
    encode_others: Callable[[list[str]], Ids],
) -> Ids:
    """Encode the ``chosen`` words one way and the others another way."""
    first = np.array([chosen(word) for word in words], bool)
    groups = [np.flatnonzero(first), np.flatnonzero(~first)]
    parts = [
        encode([words[i] for i in group.tolist()]) for encode, group in zip((encode_chosen, encode_others), groups)
    ]
    counts = np.concatenate([part[1] for part in parts])
    table = np.concatenate([part[0] for part in parts]), counts
    back = np.argsort(np.concatenate(groups))
    ids, _ = chain(table, np.cumsum(counts) - counts, back, np.ones(len(words), np.int64))
    return ids, counts[back]


class WordMemory:
    """Ids of words met before, so that a batch encodes only the words new to its worker.

    Frequent words come early, so a full memory of ``limit`` words keeps those it has.
    """

    def __init__(self, encode: Callable[[list[str]], Ids], limit: int = REMEMBERED_WORDS):
        self.encode, self.limit = encode, limit
        self.place: dict[str, int] = {}
        self.known = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def __call__(self, words: list[str]) -> Ids:
        """Ids of distinct ``words`` and how many each has."""
        where = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        ids, counts = self.known
        new = np.flatnonzero(where < 0)
        if len(new):
            unknown = [words[i] for i in new.tolist()]
            new_ids, new_counts = self.encode(unknown)
            where[new] = len(counts) + np.arange(len(new))
            ids, counts = np.concatenate([ids, new_ids]), np.concatenate([counts, new_counts])
            room = max(self.limit - len(self.place), 0)
            self.place.update(zip(unknown[:room], where[new].tolist()))
            kept = counts[: len(self.place)]
            self.known = ids[: kept.sum()].copy(), kept.copy()
        return chain((ids, counts), np.cumsum(counts) - counts, where, np.ones(len(words), np.int64))


def cut_ids(found: Ids) -> list[np.ndarray]:
    """One array of ids for each text."""
    ids, counts = found
    edges = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]).tolist()
    return [ids[a:b] for a, b in zip(edges, edges[1:])]
