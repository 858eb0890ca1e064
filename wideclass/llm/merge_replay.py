"""Byte-level BPE by replaying all merges over a whole vocabulary of words at once.

An inverted index maps every token pair, by its rank, to the positions where
it stands in the words. Ranks are applied from the lowest up, each at all its
positions together, and a merge only touches the pairs to its left and right.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from wideclass.llm.pieces import Ids, cut_ids, encode_by_piece

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
NO_RANK = np.iinfo(np.int32).max
PAIR = 1 << 32  # a pair of ids is one integer: left * PAIR + right


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file: one base64 token and its rank per line."""
    lines = (line.split() for line in data.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class MergeReplay:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = sorted(
            (ranks[token[:cut]] * PAIR + ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        )
        self.pairs = np.array([pair for pair, _ in pairs] + [np.iinfo(np.int64).max])
        self.pair_ranks = np.array([rank for _, rank in pairs] + [NO_RANK], np.int32)
        self.split = regex.compile(SPLIT_PATTERN).findall

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; ``NO_RANK`` where they do not merge."""
        pair = left.astype(np.int64) * PAIR + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], NO_RANK)

    def replay(self, words: list[bytes], singly: bool = False) -> Ids:
        """Token ids of each word, by one replay of the merges over all of them.

        A merge can bring up a pair of a lower rank, which then goes before the
        other places of the merge in the same word. The few words where that
        happens are replayed again, one place at a time (``singly``).
        """
        sizes = np.array([len(word) for word in words], np.int64)
        data = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        symbols = self.byte_ids[data]
        ends = np.cumsum(sizes + 1) - 1
        symbols[ends] = -1  # the end of a word pairs with nothing
        places = np.arange(len(symbols), dtype=np.int32)
        after, before = places + 1, places - 1
        standing = np.full(len(symbols), NO_RANK, np.int32)  # rank of the pair that starts here
        inner = np.flatnonzero((symbols[:-1] >= 0) & (symbols[1:] >= 0))
        standing[inner] = self.rank_of(symbols[inner], symbols[inner + 1])

        index: defaultdict[int, list] = defaultdict(list)
        found = np.flatnonzero(standing != NO_RANK).astype(np.int32)
        found = found[np.argsort(standing[found], kind="stable")]
        edges = np.flatnonzero(np.diff(standing[found], prepend=-1))
        for rank, at in zip(standing[found[edges]].tolist(), np.split(found, edges[1:])):
            index[rank] = at.tolist()
        queue = list(index)
        heapq.heapify(queue)
        again: set[int] = set()

        while queue:
            rank = heapq.heappop(queue)
            at = index.pop(rank, None)
            if not at:
                continue
            at = np.unique(np.array(at, np.int32))
            at = at[standing[at] == rank]  # a neighbour's merge may have changed a pair
            if singly and len(at) > 1:
                index[rank] = at[1:].tolist()
                heapq.heappush(queue, rank)
                at = at[:1]
            if len(at) > 1:
                # Of overlapping pairs ("aaa") every other one merges, from the left.
                linked = np.concatenate([[False], after[at[:-1]] == at[1:]])
                if linked.any():
                    nth = np.arange(len(at))
                    head = np.maximum.accumulate(np.where(linked, 0, nth))
                    at = at[(nth - head) % 2 == 0]
            if not len(at):
                continue
            other = after[at]
            far = after[other]
            symbols[at], symbols[other] = rank, -2
            standing[other] = NO_RANK
            after[at], before[far] = far, at
            near = before[at]
            near = near[near >= 0]
            near = near[symbols[near] >= 0]
            touched = np.concatenate([at, near])
            right = symbols[after[touched]]
            new = self.rank_of(symbols[touched], right)
            new[right < 0] = NO_RANK
            standing[touched] = new
            if not singly and (new < rank).any():
                again.update(np.searchsorted(ends, touched[new < rank]).tolist())
            some = new != NO_RANK
            for place, one in zip(touched[some].tolist(), new[some].tolist()):
                if one not in index:
                    heapq.heappush(queue, one)
                index[one].append(place)
        left = symbols >= 0
        counts = np.diff(np.cumsum(left)[ends], prepend=0)
        ids = symbols[left].astype(np.uint32)
        if again:
            parts = cut_ids((ids, counts))
            redone = cut_ids(self.replay([words[i] for i in sorted(again)], singly=True))
            for i, part in zip(sorted(again), redone):
                parts[i] = part
            ids, counts = np.concatenate(parts), np.array([len(part) for part in parts])
        return ids, counts

    def encode_split(self, words: list[str], counts: np.ndarray) -> Ids:
        """Ids of texts that are ``words`` in a row, ``counts`` of them each."""
        coded = pc.dictionary_encode(pa.array(words, pa.large_string()))
        which = coded.indices.to_numpy()
        distinct = [word.encode() for word in coded.dictionary.to_pylist()]
        own = np.array([self.ranks.get(word, -1) for word in distinct], np.int64)
        merged = np.flatnonzero(own < 0)  # the others are tokens themselves
        ids, sizes = self.replay([distinct[i] for i in merged.tolist()])
        size = np.ones(len(distinct), np.int64)
        size[merged] = sizes
        start = np.arange(len(distinct), dtype=np.int64)
        start[merged] = len(distinct) + np.cumsum(sizes) - sizes
        table = np.concatenate([np.maximum(own, 0).astype(np.uint32), ids])
        each = size[which]
        upto = np.cumsum(each)
        place = np.repeat(start[which] - (upto - each), each) + np.arange(each.sum())
        ends = np.concatenate([[0], upto])[np.cumsum(counts)]
        return table[place], np.diff(ends, prepend=0)

    def encode_each(self, texts: list[str]) -> Ids:
        split = [self.split(text) for text in texts]
        counts = np.array([len(words) for words in split], np.int64)
        return self.encode_split([word for words in split for word in words], counts)

    def encode_words(self, words: list[str]) -> Ids:
        """As one text: a match that begins with a space begins the next word."""
        if not words:
            return self.encode_each([])
        matches = self.split(" " + " ".join(words))
        heads = np.flatnonzero([match[0] == " " for match in matches])
        return self.encode_split(matches, np.diff(heads, append=len(matches)))

    def encode(self, texts: list[str]) -> Ids:
        """Ids of every text in a row, and how many each text has."""
        return encode_by_piece(texts, self.encode_each, self.encode_words)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))
