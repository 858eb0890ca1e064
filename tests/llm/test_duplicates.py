import random

import numpy as np
import pytest
import xxhash

from wideclass.llm import repeats, simhash


def fingerprint(text: str) -> int:
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(gram, 42) for gram in grams]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def made_up_texts() -> list[str | None]:
    chance = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(chance.choices(words, k=400)) for _ in range(6)]
    near = [text.replace(chance.choice(text.split()), "changed", 1) for text in base for _ in range(12)]
    line = "the same line of some thirty bytes\n" * 12
    return [*base, *near, *base, None, "", " \t", "One two", "one TWO", line, line[:200], "ab" * 400, "é" * 90]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, 1) for i, text in enumerate(made_up_texts())]
    rows += [rows[0], rows[3], (None, "without an id", 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint int")


def test_groups_are_those_of_all_pairs(docs):
    rows = docs.select("doc_id", "text").collect()
    prints = [fingerprint(r.text) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {}
    for row, g in zip(rows, group):
        if row.doc_id is not None:
            first[g] = min(first.get(g, row.doc_id), row.doc_id)
    want = sorted((str(r.doc_id), p, str(first.get(g))) for r, p, g in zip(rows, prints, group))
    found = simhash.near_duplicates(docs)
    got = [(str(r.doc_id), r.fingerprint & (1 << 64) - 1, str(r.component_id)) for r in found.collect()]
    assert sorted(got) == want
    kept = simhash.keep_one_of_each(docs, found).collect()
    assert len(kept) == len(set(group)) and len(kept[0]) == 3


def test_bit_sliced_distances():
    chance = np.random.default_rng(0)
    centres = chance.integers(0, 1 << 63, 30, dtype=np.uint64)
    buckets = [
        np.unique(c ^ np.array([sum(1 << int(k) for k in chance.integers(0, 16, 3)) for _ in range(n)], np.uint64))
        for c, n in zip(centres, chance.integers(2, 50, 30))
    ]
    got = {frozenset(p) for a, b in simhash.close_pairs(buckets, 2) for p in zip(a.tolist(), b.tolist())}
    assert got == {
        frozenset((x, y)) for b in buckets for x in b.tolist() for y in b.tolist() if x < y and (x ^ y).bit_count() <= 2
    }


def without_seen(rows, width):
    """Bytes left of each text, by a set of all windows so far."""
    seen, out = set(), {}
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if data[i : i + width] in seen:
                gone[i : i + width] = b"\1" * width
            seen.add(data[i : i + width])
        out[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    return out


@pytest.mark.parametrize("many", [repeats.MANY, 0])
def test_repeated_passages_equal_a_set_of_windows(docs, monkeypatch, many):
    monkeypatch.setattr(repeats, "MANY", many)
    once = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    want = without_seen(sorted((r.doc_id, r.text) for r in once.select("doc_id", "text").collect()), 100)
    import hashlib

    for row in repeats.repeat_report(docs).where("doc_id is not null").collect():
        assert row.kept_sha256 == hashlib.sha256(want[row.doc_id]).hexdigest()
        assert row.n_bytes - row.n_removed == len(want[row.doc_id])
    left = repeats.remove_repeats(docs)
    assert left.schema == docs.schema and left.count() == docs.count()


def test_empty_tables(docs):
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert repeats.repeat_report(docs.limit(0)).count() == 0
