"""Repair damaged conversations at the least cost, with an audit of every edit.

A whole conversation has at most one opening system turn and then pairs of a user
and an assistant turn. Blank and repeated turns are deleted; any other turn is
kept, deleted or given another role, and empty turns may be inserted. Of all
cheapest repairs, the one whose audit (D, I, K, R for each edit) comes first in
the alphabet is taken.

The costs of the rest of a conversation tell which edits lie on a cheapest way.
Those edits are ranked by the audits that begin with them, first by one letter,
then by two, four, eight and so on: the rank of a double length comes from the
ranks of its halves, and a pointer leads from each edit to the one that far on.
The ranks select the first edit, and the pointers the rest.

A conversation is worked on in runs of at most 8,192 different turns, so that
a huge one spreads over many tasks.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wideclass.session import new_run_dir, write_table

BLANKS = " \t\n\x0b\f\r"
RUN_BITS = 13

# States: nothing yet, or the role of the last turn that stays.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
EXPECTED = np.array([USER, USER, ASSISTANT, USER])  # a new or changed turn takes this role
ROLES = (None, "system", "user", "assistant")
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

DELETE, CHANGE, INSERT, TRUNCATED = 4, 3, 3, 3
LETTERS = "DIKR"
# What is still to be inserted at the end of a conversation, and its cost.
ENDING = ("", "II", "I", "")
AT_END = [INSERT * len(letters) for letters in ENDING]


class Steps(NamedTuple):
    """Turns of a run in order; equal ones that must go are a single step."""

    row: np.ndarray  # which of the run's turns
    role: np.ndarray  # state of its role, or 0
    extra: np.ndarray  # cost of not deleting it
    forced: np.ndarray  # must be deleted
    times: np.ndarray


def steps_of(turns: list[dict]) -> Steps:
    out = []
    for row, turn in enumerate(turns):
        role = INITIALS.get(turn["initial"], 0)
        if turn["fault"] in ("blank", "duplicate"):
            out.append((row, 0, 0, True, turn["n"]))
            continue
        out.append((row, role, TRUNCATED * (turn["fault"] == "truncated"), False, 1))
        if turn["n"] > 1:
            out.append((row, 0, 0, True, turn["n"] - 1))
    return Steps(*(np.array(column) for column in zip(*out)))


def keeps(state: int, role: int) -> bool:
    """Whether a turn of this role may follow as it is."""
    return role == EXPECTED[state] or (state == EMPTY and role == SYSTEM)


KEEPS = np.array([[keeps(state, role) for role in range(4)] for state in range(4)])


def costs_to_go(steps: Steps, ahead: list[float]) -> np.ndarray:
    """Least cost from each state before each step to the end; ``ahead`` is that after the last."""
    table = [ahead]
    columns = [column.tolist() for column in steps[1:]]
    may_keep = KEEPS.tolist()
    for role, extra, forced, times in reversed(list(zip(*columns))):
        e, s, u, a = after = table[-1]
        best = [DELETE * times + cost for cost in after]
        if not forced:
            changed = (u, u, a, u)
            for state in range(4):
                best[state] = min(best[state], CHANGE + extra + changed[state])
                if may_keep[state][role]:
                    best[state] = min(best[state], extra + after[role])
        e, s, u, a = best
        u, a = min(u, INSERT + a), min(a, INSERT + u)
        table.append([min(e, INSERT + u), min(s, INSERT + u), u, a])
    return np.array(table[::-1])


def cheapest_edits(steps: Steps, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each (step, state) and letter: is it on a cheapest way, and where does it lead."""
    size = len(steps.row)
    at = np.arange(size)[:, None]
    state = np.arange(4)[None, :]
    now, after = costs[:-1], costs[1:]
    role = steps.role[:, None]
    free = ~steps.forced[:, None]
    extra = steps.extra[:, None]
    expected = np.broadcast_to(EXPECTED, (size, 4))
    cost = [
        DELETE * steps.times[:, None] + after,
        INSERT + now[:, EXPECTED],
        np.where(free & KEEPS[state, role], extra + after[at, role], np.inf),
        np.where(free, CHANGE + extra + after[:, EXPECTED], np.inf),
    ]
    target = [4 * (at + 1) + state, 4 * at + expected, 4 * (at + 1) + role + 0 * state, 4 * (at + 1) + expected]
    return np.stack([one == now for one in cost], axis=2), np.stack(target, axis=2)


def least_paths(steps: Steps, costs: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """From each state at the start: the edits with the least audit, and the state at the end.

    An edit is its place in the table of (step, state, letter).
    """
    cheapest, target = (table.reshape(-1, 4) for table in cheapest_edits(steps, costs))
    nodes = len(cheapest)
    # Ranks of edits by their first letter; the last place stands for the end of the run.
    end = 4 * nodes
    rank = np.append(np.where(cheapest, np.arange(1, 5), 5).ravel(), 0)
    first = np.concatenate([np.argmin(rank[:-1].reshape(-1, 4), axis=1) + 4 * np.arange(nodes), [end] * 4])
    pointers = [np.append(first[target.ravel()], end)]
    while (pointers[-1] != end).any():
        onwards = pointers[-1]
        _, rank = np.unique(rank * (len(rank) + 6) + rank[onwards], return_inverse=True)
        pointers.append(onwards[onwards])
    out = []
    for state in range(4):
        edits = np.flatnonzero(cheapest[state]) + 4 * state
        path = np.array([edits[np.argmin(rank[edits])]])
        for onwards in reversed(pointers):  # the edits at every 2^k-th place, then those between
            path = np.stack([path, onwards[path]], axis=1).ravel()
        path = path[path != end]
        out.append((path, int(target.ravel()[path[-1]]) % 4))
    return out


def over_rows(df: DataFrame, function: Callable[[dict], list[tuple]], schema: str) -> DataFrame:
    """Rows that ``function`` makes of each row of ``df``."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [row for low in range(0, batch.num_rows, 1000) for given in batch.slice(low, 1000).to_pylist() for row in function(given)]
            columns = zip(*made) if made else [[]] * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

    return df.mapInArrow(run, schema)


def run_costs(run: dict) -> list[tuple]:
    """Least cost of a run from each state before it to each state after it."""
    steps = steps_of(run["turns"])
    only = [[0.0 if a == b else np.inf for b in range(4)] for a in range(4)]
    return [(run["chat"], run["run"], np.stack([costs_to_go(steps, o)[0] for o in only], axis=1).ravel().tolist())]


def costs_ahead(chat: dict) -> list[tuple]:
    """Least cost of all that follows each run, from each state after it."""
    out, ahead = [], np.array(AT_END, float)
    for run in reversed(chat["runs"]):
        out.append((run["run"], ahead.tolist()))
        ahead = (np.array(run["costs"]).reshape(4, 4) + ahead).min(axis=1)
    return out


def run_audits(run: dict) -> list[tuple]:
    """Audit, end and cost of the best way through a run from each state."""
    steps = steps_of(run["turns"])
    costs = costs_to_go(steps, run["ahead"])
    paths = []
    for path, after in least_paths(steps, costs):
        letters = path % 4
        times = np.where(letters == 0, steps.times[path // 16], 1)
        audit = np.frombuffer(LETTERS.encode(), np.uint8)[np.repeat(letters, times)].tobytes().decode()
        paths.append({"audit": audit, "after": after, "cost": int(costs[0][len(paths)])})
    return [(run["chat"], run["run"], paths)]


def chat_audit(chat: dict) -> list[tuple]:
    """Follow the best way through all runs of a conversation."""
    state, audit, starts = EMPTY, [], []
    for run in chat["runs"]:
        starts.append({"run": run["run"], "state": state})
        audit.append(run["paths"][state]["audit"])
        state = run["paths"][state]["after"]
    audit.append(ENDING[state])
    starts.append({"run": None, "state": state})
    return [(chat["chat"], chat["runs"][0]["paths"][EMPTY]["cost"], "".join(audit), starts)]


def run_turns(run: dict) -> list[tuple]:
    """Turns that stay or are new: place, number of the given turn if any, and new role if any."""
    steps = steps_of(run["turns"])
    path, _ = least_paths(steps, costs_to_go(steps, run["ahead"]))[run["state"]]
    out = []
    for place, edit in enumerate(path.tolist()):
        step, state, letter = edit // 16, edit // 4 % 4, LETTERS[edit % 4]
        turn = None if letter == "I" else run["turns"][steps.row[step]]["number"]
        if letter != "D":
            out.append((run["chat"], run["run"], place, turn, None if letter == "K" else ROLES[EXPECTED[state]]))
    return out


class Repair(NamedTuple):
    report: DataFrame
    turns: DataFrame


def find_faults(ordered: DataFrame) -> DataFrame:
    """The first fault of every different turn: blank, duplicate or truncated."""
    text = F.rtrim(F.col("text"), F.lit(BLANKS))
    same = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    narrow = ordered.select(
        "chat", "number", "turn", "n", F.substring("role", 1, 1).alias("initial"), same.alias("_same"), F.right(text, F.lit(1)).alias("_last")
    )
    # Only the first of equal turns has its number here, however many there are.
    first = narrow.groupBy("chat", "_same").agg(F.min("number").alias("number")).select("number", F.lit(True).alias("_first"))
    fault = (
        F.when(F.col("_last") == "", "blank")
        .when(F.col("_first").isNull(), "duplicate")
        .when(~F.col("_last").isin(".", "!", "?"), "truncated")
    )
    return narrow.join(first, "number", "left").withColumn("fault", fault)


def fault_report(faults: DataFrame) -> DataFrame:
    """Faults, gaps in the numbering and illegal neighbours of each conversation."""
    n, fault = F.col("n"), F.coalesce("fault", F.lit("none"))
    again = F.when(fault == "duplicate", n).when(fault != "blank", n - 1).otherwise(0)
    per_turn = faults.groupBy("chat", "turn").agg(
        F.sum(F.when(fault == "blank", n).otherwise(0)).alias("blank"),
        F.sum(again).alias("duplicate"),
        F.count_if(fault == "truncated").alias("truncated"),
        F.sum(n - 1).alias("illegal"),  # equal turns; border_faults counts the others
    )
    span = F.max("turn").cast("bigint") - F.min("turn") + 1 - F.count("turn")
    return per_turn.groupBy("chat").agg(
        F.coalesce(span, F.lit(0)).alias("gaps"), *[F.sum(c).cast("bigint").alias(c) for c in ("blank", "duplicate", "truncated", "illegal")]
    )


def repair_conversations(turns: DataFrame) -> Repair:
    """Check and repair conversations of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns stand in the order of ``turn`` (nulls first), ``role`` and ``text``. A
    turn's first fault counts: it is blank, equals an earlier one in role and
    text, or does not end in ``.``, ``!`` or ``?``. Deleting costs 4, a new role or
    an inserted turn 3, and a truncated turn that stays 3.

    ``report`` has a row per conversation: ``conv_id``, ``gaps`` (missing turn
    numbers), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours
    out of order), ``cost`` and ``audit``. ``turns`` holds the repaired turns:
    ``conv_id``, ``run`` and ``place`` (their order), ``role`` and ``text``.

    Null roles and texts are empty, and a turn without a known role cannot stay
    as it is. Repeated rows are duplicates. A null ``conv_id`` is a conversation
    like any other. Further columns are ignored.
    """
    folder = new_run_dir(turns.sparkSession, "turn-repair")
    keep = lambda df, name: write_table(df, os.path.join(folder, name))
    kind = turns.schema["conv_id"].dataType.simpleString()

    rows = turns.select(
        F.col("conv_id").alias("chat"), "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    )
    # Equal rows become one with their number, so no key below holds many rows.
    rows = rows.groupBy("chat", "turn", "role", "text").agg(F.count("*").alias("n"))
    rows = rows.repartitionByRange("chat", "turn", "role", F.substring("text", 1, 100))
    rows = rows.sortWithinPartitions("chat", "turn", "role", "text")
    ordered = keep(rows.withColumn("number", F.monotonically_increasing_id()), "turns")

    faults = keep(find_faults(ordered), "faults")
    run = F.shiftright("number", RUN_BITS)
    runs = faults.groupBy("chat", run.alias("_part")).agg(
        F.min("number").alias("run"),
        F.array_sort(F.collect_list(F.struct("number", "initial", "fault", "n"))).alias("turns"),
    )
    runs = keep(runs.drop("_part"), "runs")

    costs = over_rows(runs, run_costs, f"chat {kind}, run bigint, costs array<double>")
    chats = costs.groupBy("chat").agg(F.array_sort(F.collect_list(F.struct("run", "costs"))).alias("runs"))
    ahead = over_rows(chats, costs_ahead, "run bigint, ahead array<double>")
    runs = keep(runs.join(ahead, "run"), "runs-ahead")

    path = "array<struct<audit: string, after: int, cost: bigint>>"
    paths = over_rows(runs, run_audits, f"chat {kind}, run bigint, paths {path}")
    chats = paths.groupBy("chat").agg(F.array_sort(F.collect_list(F.struct("run", "paths"))).alias("runs"))
    starts = "array<struct<run: bigint, state: int>>"
    audits = keep(over_rows(chats, chat_audit, f"chat {kind}, cost bigint, audit string, starts {starts}"), "audits")

    report = fault_report(faults).withColumnRenamed("chat", "_chat")
    report = audits.join(report, F.col("chat").eqNullSafe(F.col("_chat")))
    borders = border_faults(runs).withColumnRenamed("chat", "_of")
    report = report.join(borders, F.col("chat").eqNullSafe(F.col("_of"))).select(
        F.col("chat").alias("conv_id"),
        "gaps",
        "blank",
        "duplicate",
        "truncated",
        (F.col("illegal") + F.col("_illegal")).alias("illegal"),
        "cost",
        "audit",
    )

    entered = audits.select("chat", F.inline("starts"))
    edits = over_rows(
        runs.join(entered.where("run is not null").select("run", "state"), "run"),
        run_turns,
        f"chat {kind}, run bigint, place bigint, number bigint, given string",
    )
    given = ordered.select("number", "role", "text")
    repaired = edits.join(given, "number", "left").select(
        F.col("chat").alias("conv_id"),
        "run",
        "place",
        F.coalesce("given", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    added = F.when(F.col("state") == USER, F.array(F.lit("assistant"))).when(F.col("state") == SYSTEM, F.array(F.lit("user"), F.lit("assistant")))
    ending = entered.where("run is null").select("chat", F.posexplode(added).alias("place", "role"))
    ending = ending.select(
        F.col("chat").alias("conv_id"), F.lit((1 << 63) - 1).alias("run"), F.col("place").cast("bigint").alias("place"), "role", F.lit("").alias("text")
    )
    return Repair(report, repaired.unionByName(ending))


def border_faults(runs: DataFrame) -> DataFrame:
    """How many different neighbouring turns of each conversation are out of order."""
    legal = ("su", "ua", "au")
    initials = F.transform("turns", lambda turn: turn["initial"])
    pair = F.zip_with(
        F.slice(initials, 1, F.size("turns") - 1), F.slice(initials, 2, F.size("turns")), lambda a, b: F.concat(a, b)
    )
    inside = runs.select(
        "chat",
        F.size(F.filter(pair, lambda p: ~p.isin(*legal))).cast("bigint").alias("_inside"),
        F.struct("run", initials[0].alias("first"), F.element_at(initials, -1).alias("last")).alias("_ends"),
    )
    chats = inside.groupBy("chat").agg(F.sum("_inside").alias("_inside"), F.array_sort(F.collect_list("_ends")).alias("_ends"))
    between = F.zip_with(
        F.slice("_ends", 1, F.size("_ends") - 1), F.slice("_ends", 2, F.size("_ends")), lambda a, b: F.concat(a["last"], b["first"])
    )
    return chats.select("chat", (F.col("_inside") + F.size(F.filter(between, lambda p: ~p.isin(*legal)))).alias("_illegal"))
