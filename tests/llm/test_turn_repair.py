import random
from functools import lru_cache

import pytest

from wideclass.llm import turn_repair

FIELDS = "conv_id bigint, turn int, role string, text string, run string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
BLANK = " \t\n\x0b\f\r"


def expected(turns):
    """Report and repaired turns by trying every edit of every turn."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1:]))
    faults, seen = [], set()
    for _, role, text in turns:
        if not text.strip(BLANK):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("" if text.strip(BLANK)[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(maxsize=None)
    def best(i, state, inserts=2):
        """Cost, audit and turns of the best repair from turn i on."""
        ways = [(0, "", ())] if i == len(turns) and state in ("", "a") else []
        if inserts:
            cost, audit, rest = best(i, NEXT[state], inserts - 1)
            ways.append((cost + 3, "I" + audit, ((NAMES[NEXT[state]], ""), *rest)))
        if i < len(turns):
            _, role, text = turns[i]
            cost, audit, rest = best(i + 1, state)
            ways.append((cost + 4, "D" + audit, rest))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                if role[:1] == NEXT[state] or (state == "" and role[:1] == "s"):
                    cost, audit, rest = best(i + 1, role[:1])
                    ways.append((cost + extra, "K" + audit, ((role, text), *rest)))
                cost, audit, rest = best(i + 1, NEXT[state])
                ways.append((cost + 3 + extra, "R" + audit, ((NAMES[NEXT[state]], text), *rest)))
        return min(ways, default=(10**9, "", ()))

    cost, audit, repaired = best(0, "")
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    counts = [faults.count(name) for name in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit), list(repaired)


def made_up_chats(count):
    """Short made-up conversations with every kind of fault."""
    draw = random.Random(5)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "cut off", " \n", "", None, "One. two", "Done. \n"]
    for chat in range(count):
        for turn in range(draw.randint(1, 9)):
            row = (chat or None, draw.choice([turn, turn, 2 * turn, None]), draw.choice(roles), draw.choice(texts), "kept out")
            yield from [row] * draw.choice([1, 1, 1, 2, 3])


@pytest.mark.parametrize("run_bits", [13, 1])
def test_repairs_equal_the_best_of_all_repairs(spark, monkeypatch, run_bits):
    monkeypatch.setattr(turn_repair, "RUN_BITS", run_bits)  # 1: runs of two turns
    rows = list(made_up_chats(150))
    found = turn_repair.repair_conversations(spark.createDataFrame(rows, FIELDS).repartition(7))
    report = {row[0]: tuple(row)[1:] for row in found.report.collect()}
    turns = {}
    for row in sorted(found.turns.collect(), key=lambda r: (r.run, r.place)):
        turns.setdefault(row.conv_id, []).append((row.role, row.text))
    chats = {row[0] for row in rows}
    assert set(report) == chats
    for chat in chats:
        want, repaired = expected(tuple(row[1:4] for row in rows if row[0] == chat))
        assert report[chat] == want
        assert turns.get(chat, []) == repaired


def test_a_long_conversation_spreads_over_runs(spark):
    # Made up: 30,000 turns in order, of which every 1,000th answer is missing.
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", "") for i in range(30000) if i % 1000 != 1]
    found = turn_repair.repair_conversations(spark.createDataFrame(rows, FIELDS))
    row = found.report.first()
    assert (row.gaps, row.illegal, row.cost) == (30, 30, 90)
    assert row.audit == ("KI" + "K" * 998) * 30
    assert found.turns.count() == 30000


def test_no_conversations(spark):
    found = turn_repair.repair_conversations(spark.createDataFrame([], FIELDS))
    assert found.report.collect() == [] and found.turns.collect() == []
