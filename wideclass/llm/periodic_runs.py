"""Find stretches of text that repeat themselves, and cut them down to one period.

A run is a stretch of consecutive words in which every word equals the one a
period further on. Pages that a crawler or a template stuttered over, such as
"more more more ..." or a menu printed fifty times, are full of them.

All texts of a slice share one suffix array. Where the common prefix of two
neighbouring suffixes is shallowest, an interval of suffixes parts in two. For
each suffix i on the smaller side, the inverse array tells whether i + depth or
i - depth is on the other side. If so, a square of that depth begins there which
cannot be moved to the right. Moving it to the left as far as it goes gives the
run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wideclass.llm.texts import map_texts

SLICE_BYTES = 4 << 20  # a longer single text is a slice of its own
CHECKED_AT_ONCE = 1 << 20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def words_of(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space of all texts in a row, and how many each text has."""
    trimmed = pc.ascii_trim_whitespace(pa.array(texts, pa.large_string()))
    lists = pc.ascii_split_whitespace(trimmed)
    counts = np.diff(np.asarray(lists.offsets)).astype(np.int64)
    blank = pc.equal(trimmed, "").to_numpy(zero_copy_only=False)
    words = lists.values
    if blank.any():  # an empty text splits into one empty word
        words = words.filter(pa.array(np.repeat(~blank, counts)))
        counts[blank] = 0
    return words, counts


def suffix_array(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order of their owner and words, and ranks by their first 2^k words.

    ``codes`` of each owner end with one that it holds nowhere else. Level k has
    equal ranks where the next 2^k words are equal and of one owner.
    """
    order = np.empty(len(codes), np.int32)
    rank = np.zeros(len(codes), np.int32)
    levels = []
    slots = members = np.arange(len(codes), dtype=np.int32)
    keys = owner.astype(np.int64) << 32 | codes
    while len(slots):
        by = np.argsort(keys)
        members, keys = members[by], keys[by]
        order[slots] = members
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        sizes = np.diff(starts, append=len(keys))
        rank = rank.copy()
        rank[members] = np.repeat(slots[starts], sizes)
        tied = np.repeat(sizes > 1, sizes)
        slots, members = slots[tied], members[tied]
        keys = rank[members].astype(np.int64) << 32 | rank[members + np.int32(1 << len(levels))] if len(slots) else keys
        levels.append(rank)
    return order, levels


def common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many words each suffix in ``order`` shares with the one before it, then a 0."""
    shared = np.zeros(len(order) + 1, np.int32)
    first = levels[0][order]
    at = np.flatnonzero(first[1:] == first[:-1])
    one, other = order[at], order[at + 1]
    for k in range(len(levels) - 1, -1, -1):
        step = (levels[k][one] == levels[k][other]).astype(np.int32) << k
        one, other = one + step, other + step
    shared[at + 1] = one - order[at]
    return shared


def intervals(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each interval of suffixes begins, parts in two and ends.

    An interval of depth d holds suffixes whose neighbours share d words or
    more. It parts at every place where they share d, from left to right.
    """
    deep = shared > 0
    near = deep.copy()
    near[1:] |= deep[:-1]
    near[:-1] |= deep[1:]
    places = np.flatnonzero(near)
    depths = shared[places].tolist()
    begin, end, open_places = [0] * len(depths), [0] * len(depths), []
    for place, depth in enumerate(depths):
        while open_places and depths[open_places[-1]] > depth:
            end[open_places.pop()] = place
        begin[place] = open_places[-1] if open_places else 0
        open_places.append(place)
    parts = deep[places]
    return places[np.array(begin, np.int64)[parts]], places[parts], places[np.array(end, np.int64)[parts]]


def rightmost_squares(order: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and period of every square (twice the same words) that cannot move right."""
    begin, middle, end = intervals(shared)
    place_of = np.empty(len(order), np.int32)
    place_of[order] = np.arange(len(order), dtype=np.int32)
    left = middle - begin <= end - middle  # the side to look at is the smaller one
    low, high = np.where(left, begin, middle), np.where(left, middle, end)
    other_low, other_high = np.where(left, middle, begin), np.where(left, end, middle)
    upto = np.cumsum(high - low)
    squares, periods = [], []
    first = 0
    while first < len(low):
        last = max(first + 1, int(np.searchsorted(upto, upto[first] + CHECKED_AT_ONCE)))
        sizes = (high - low)[first:last]
        which = np.repeat(np.arange(first, last), sizes)
        slot = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[which]
        suffix, depth = order[slot].astype(np.int64), shared[middle[which]].astype(np.int64)
        for start, partner in ((suffix, suffix + depth), (suffix - depth, suffix - depth)):
            found = place_of[np.maximum(partner, 0)]
            hit = (partner >= 0) & (found >= other_low[which]) & (found < other_high[which])
            squares.append(start[hit])
            periods.append(depth[hit])
        first = last
    return np.concatenate([np.zeros(0, np.int64), *squares]), np.concatenate([np.zeros(0, np.int64), *periods])


def runs(codes: np.ndarray, owner: np.ndarray, least_words: int, least_periods: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and then period.

    ``codes`` and ``owner`` are as in :func:`suffix_array`.
    """
    order, levels = suffix_array(codes, owner)
    start, period = rightmost_squares(order, common_prefixes(order, levels))
    end = start + 2 * period
    for k in range(len(levels) - 1, -1, -1):
        before = np.maximum(start - (1 << k), 0)
        moves = (start >= 1 << k) & (levels[k][before] == levels[k][before + period])
        start = np.where(moves, before, start)
    long = end - start >= np.maximum(least_words, least_periods * period)
    start, end, period = start[long], end[long], period[long]
    # Multiples of a run's period give the same stretch again.
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    new = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    found = np.stack([start, end - start, period], axis=1)[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse(texts: list[str], least_words: int, least_periods: int) -> list:
    """Word count, runs and collapsed text of every text."""
    words, counts = words_of(texts)
    coded = words.dictionary_encode()
    ends = np.cumsum(counts + 1)  # with an end mark behind each text
    owner = np.repeat(np.arange(len(texts)), counts + 1)
    is_word = np.ones(len(owner), bool)
    is_word[ends - 1] = False
    codes = np.full(len(owner), len(coded.dictionary), np.int64)
    codes[is_word] = coded.indices.to_numpy()
    found = runs(codes, owner, least_words, least_periods)
    start, length, period = found.T

    change = np.zeros(len(owner) + 1, np.int32)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = (np.cumsum(change[:-1]) == 0)[is_word]
    left = np.bincount(owner[is_word][kept], minlength=len(texts))
    edges = np.concatenate([[0], np.cumsum(left)]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(edges), words.filter(pa.array(kept)).cast(pa.string()))

    of = owner[start]
    fields = [start - (ends - counts - 1)[of], length, period]
    spans = pa.StructArray.from_arrays([pa.array(f) for f in fields], fields=list(RUN))
    spans_upto = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(texts)))]).astype(np.int32)
    return [counts, pa.ListArray.from_arrays(pa.array(spans_upto), spans), pc.binary_join(lists, " ")]


def collapse_runs(
    docs: DataFrame,
    least_words: int = 6,
    least_periods: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Runs of every text, and the text with each run cut down to its first period.

    A run is as long as its words allow, has its smallest period, and spans at
    least ``least_words`` words and ``least_periods`` periods (2 or more). Runs
    may overlap; a word goes if any run holds it after that run's first period.
    Words are what stands between ASCII white space.

    Returns ``id_col``, ``n_words``, ``runs`` (``start``, ``length`` and
    ``period`` in words, by start and then period) and ``collapsed`` (the kept
    words joined by single spaces) for each row of ``docs``. A null text is
    empty and has no runs. Null or repeated ids are rows like any other, and
    further columns of ``docs`` are ignored. A text is handled whole, in memory
    of about 150 bytes a word.
    """
    made = {"n_words": pa.int64(), "runs": pa.list_(RUN), "collapsed": pa.string()}
    work = lambda texts: collapse(texts, least_words, least_periods)
    return map_texts(docs, [id_col], text_col, made, work, SLICE_BYTES)
