import random

from hypothesis import given, settings
from hypothesis import strategies as st

from wideclass.llm.periodic_runs import collapse, collapse_runs


def all_runs(words, least_words, least_periods):
    """Runs by comparing all words a period apart, for every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for place in range(len(words) - period + 1):
            if place + period == len(words) or words[place] != words[place + period]:
                end = place + period
                if end - start >= max(least_words, least_periods * period):
                    found.setdefault((start, end), period)
                start = place + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def without_repeats(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def check(texts, least_words=6, least_periods=4):
    counts, runs, collapsed = collapse(texts, least_words, least_periods)
    for text, count, own, rest in zip(texts, counts.tolist(), runs.to_pylist(), collapsed.to_pylist()):
        words = text.encode().split()
        want = all_runs(words, least_words, least_periods)
        assert count == len(words)
        assert [tuple(run.values()) for run in own] == want
        assert rest == without_repeats([word.decode() for word in words], want)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from("ab"), max_size=40).map(" ".join), min_size=1, max_size=5))
def test_runs_equal_those_of_a_direct_comparison(texts):
    check(texts)
    check(texts, least_words=2, least_periods=2)


def test_repeated_tails_of_longer_texts():
    draw = random.Random(3)
    texts = []
    for period in (1, 2, 7, 50, 200):  # made-up texts that begin to repeat themselves
        words = [str(draw.randrange(400)) for _ in range(600)]
        texts.append("\n".join(words + words[-period:] * draw.randint(2, 9)))
    check(texts)


def test_rows_with_odd_texts(spark):
    # Made up for the test: blank, null and repeated rows, and white space that is not ASCII.
    texts = [None, "", " \n\t ", "no no no no no no", "ha\u00a0ha ha\u00a0ha", "no no no no no no", "go " * 100000]
    docs = spark.createDataFrame([(i % 6, text, "x") for i, text in enumerate(texts)], "doc_id int, text string, runs string")
    rows = collapse_runs(docs).collect()
    got = sorted((r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in rows)
    assert got == [
        (0, 0, [], ""),
        (0, 100000, [(0, 100000, 1)], "go"),
        (1, 0, [], ""),
        (2, 0, [], ""),
        (3, 6, [(0, 6, 1)], "no"),
        (4, 2, [], "ha\u00a0ha ha\u00a0ha"),
        (5, 6, [(0, 6, 1)], "no"),
    ]
    assert collapse_runs(docs.limit(0)).collect() == []
