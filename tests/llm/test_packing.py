import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wideclass.llm.packing import Packer, pack_documents
from wideclass.llm.word_encoder import WordEncoder

DEFINITION = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")

# Made up for the tests: marks, capitals, other scripts, white space and special strings.
TEXTS = [
    None,
    "",
    " \n ",
    "One, two. THREE, it's and, and. and",
    "İstanbul ΟΔΟΣ café éte ́ x東京, 😀 12,345. ß ẞ",
    "an end<|endoftext|>and <|ENDOFTEXT|> more",
    "a\x85b \x1c c",
    "word " * 3000,
    "One, two. THREE, it's and, and. and",
]


def sequences(lengths, capacity):
    """Pieces of every sequence, as (offset, length), by the plan."""
    counts = {int(n): lengths.count(n) for n in set(lengths)}
    filled = defaultdict(list)
    numbers = defaultdict(list)
    for length, first, count, sequence, each, offset in Packer(counts, capacity).run():
        numbers[length] += range(first, first + count)
        for nth in range(count):
            filled[sequence + nth // each].append((offset + nth % each * length, length))
    assert {n: sorted(own) for n, own in numbers.items()} == {n: list(range(c)) for n, c in counts.items()}
    return filled


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_sequences_have_no_gaps_and_hold_no_more_than_fits(lengths):
    filled = sequences(lengths, 20)
    for pieces in filled.values():
        place = 0
        for offset, length in sorted(pieces):
            assert offset == place
            place += length
        assert place <= 20
    # First fit decreasing never needs more than 11/9 of the best number and 6/9.
    assert len(filled) <= 11 / 9 * fewest(lengths, 20) + 6 / 9 if len(lengths) <= 9 else True
    assert sorted(filled) == list(range(len(filled)))


def fewest(lengths, capacity):
    """The least number of sequences, by trying every way to put each piece."""

    def search(rest, rooms, best):
        if len(rooms) >= best:
            return best
        if not rest:
            return len(rooms)
        for i, room in enumerate(rooms):
            if room >= rest[0] and room not in rooms[:i]:
                best = search(rest[1:], rooms[:i] + [room - rest[0]] + rooms[i + 1 :], best)
        return search(rest[1:], rooms + [capacity - rest[0]], best)

    return search(sorted(lengths, reverse=True), [], len(lengths) + 1)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(8, 20), max_size=9))
def test_long_pieces_are_matched_in_the_fewest_sequences(lengths):
    assert len(sequences(lengths, 20)) == fewest(lengths, 20)


def test_words_are_encoded_as_in_whole_texts():
    with open(DEFINITION, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    texts = [text or "" for text in TEXTS]
    want = [e.ids for e in Tokenizer.from_file(DEFINITION).encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):  # the second time, every word is remembered
        assert [ids.tolist() for ids in encoder.encode(texts)] == want
    with open(DEFINITION, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    encoder.memory.limit = 1  # too small to remember anything
    assert [ids.tolist() for ids in encoder.encode(texts)] == want
    assert encoder.encode([]) == []


@pytest.mark.parametrize("tasks", [1, 5])
def test_packed_sequences_hold_every_document(spark, tasks):
    rows = [(i, text, 7) for i, text in enumerate(TEXTS)] + [(None, "no id", 7), (3, "one", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length int").repartition(tasks)
    library = Tokenizer.from_file(DEFINITION)
    packed = pack_documents(docs, DEFINITION, capacity=64).collect()
    parts, filled = defaultdict(list), defaultdict(list)
    for row in packed:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length and row.start == 64 * row.piece
        parts[row.doc_id].append((row.piece, ids))
        filled[row.sequence_id].append((row.offset, row.length))
    for doc_id, text, _ in rows:
        want = library.encode(text or "", add_special_tokens=False).ids + [0]
        if doc_id == 3:
            assert (0, want) in parts[doc_id]
        else:
            assert [i for _, ids in sorted(parts[doc_id]) for i in ids] == want
    for pieces in filled.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(filled) <= -(-sum(row.length for row in packed) // 64) + 1


def test_an_empty_table_gives_no_pieces(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack_documents(docs, DEFINITION).collect() == []
