"""Repair the order of roles in chats at the least cost, and render them for training."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideclass.session import new_run_dir, write_table

ROLES = ("system", "user", "assistant")
MARKERS = {role: f"<|{role}|>\n" for role in ROLES}
END = "\n<|end|>\n"
WHOLE_TURNS = 10_000

# States of a legal chat: nothing yet, or the role of the last turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
MERGE, INSERT, RELABEL, NAME = 2, 3, 4, 1

# (state before, role given to the turn) -> (state after, cost, action)
STEPS = {
    (EMPTY, "system"): (SYSTEM, 0, "keep"),
    (SYSTEM, "system"): (SYSTEM, MERGE, "merge"),
    (EMPTY, "user"): (USER, 0, "keep"),
    (SYSTEM, "user"): (USER, 0, "keep"),
    (ASSISTANT, "user"): (USER, 0, "keep"),
    (USER, "user"): (USER, MERGE, "merge"),
    (USER, "assistant"): (ASSISTANT, 0, "keep"),
    (ASSISTANT, "assistant"): (ASSISTANT, MERGE, "merge"),
    (EMPTY, "assistant"): (ASSISTANT, INSERT, "insert"),
    (SYSTEM, "assistant"): (ASSISTANT, INSERT, "insert"),
}


def relabel_cost(role: str | None, given: str) -> int:
    """A turn without a known role only needs a name."""
    return 0 if role == given else RELABEL if role in ROLES else NAME


def costs_through(roles: list[str | None]) -> np.ndarray:
    """Least cost from each state before these turns to each state after them."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        new = np.full((4, 4), np.inf)
        for (state, given), (after, cost, _) in STEPS.items():
            new[:, after] = np.minimum(new[:, after], total[:, state] + cost + relabel_cost(role, given))
        total = new
    return total


def repair(roles: list[str | None], start: int, end: int) -> list[tuple[str, str]]:
    """Role and action of every turn on the cheapest way from state ``start`` to ``end``."""
    best = {start: 0}
    steps: list[dict[int, tuple[int, str, str]]] = []
    for role in roles:
        new: dict[int, int] = {}
        came: dict[int, tuple[int, str, str]] = {}
        for (state, given), (after, cost, action) in STEPS.items():
            if state in best:
                total = best[state] + cost + relabel_cost(role, given)
                if total < new.get(after, total + 1):
                    new[after], came[after] = total, (state, given, action)
        best = new
        steps.append(came)
    out = []
    for came in reversed(steps):
        end, given, action = came[end]
        out.append((given, action))
    return out[::-1]


def render(texts: list[str | None], plan: list[tuple[str, str]], first: bool, last: bool) -> str:
    """The repaired turns as text; ``first`` and ``last`` tell if the chat begins and ends here."""
    out = []
    for nth, (text, (role, action)) in enumerate(zip(texts, plan)):
        if nth or not first:
            out.append("\n" if action == "merge" else END)
        if action == "insert":
            out += [MARKERS["user"], END]
        if action != "merge":
            out.append(MARKERS[role])
        out.append(text or "")
    return "".join(out) + (END if last else "")


def format_chats(turns: DataFrame) -> DataFrame:
    """Each conversation as one training text, with its turns in a legal order.

    Legal is an optional system turn, then user and assistant in turns. The
    cheapest repair merges neighbouring turns of one role, gives a turn another
    role, or puts an empty user turn before an opening answer. ``turns`` has
    ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``,
    ``part`` (0), ``n_turns``, ``cost`` of the repair and ``text``. A
    conversation of more than 10,000 turns may come in parts, in order, whose
    texts belong together. Role names are read without regard to case or outer
    blanks; null texts are empty; turns without a number come first; exact
    repeats of a turn count once; a null ``conv_id`` is a conversation too.
    """
    spark = turns.sparkSession
    role = F.lower(F.trim("role"))
    rows = turns.select("conv_id", "turn", role.alias("role"), "text").distinct()
    # Only a huge conversation is cut, where the ranges of (conversation, turn) of the tasks meet.
    huge = rows.groupBy("conv_id").agg(F.count("*").alias("_turns")).where(F.col("_turns") > WHOLE_TURNS)
    huge = huge.select(F.col("conv_id").alias("_huge"), F.lit(True).alias("_cut"))
    rows = rows.join(huge, F.col("conv_id").eqNullSafe(F.col("_huge")), "left").drop("_huge")
    rows = rows.repartitionByRange("conv_id", "turn")
    rows = rows.withColumn("run", F.when(F.col("_cut"), F.spark_partition_id()).otherwise(0))
    runs = rows.groupBy("conv_id", "run").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    runs = write_table(runs, new_run_dir(spark, "chats"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs = [costs_through(roles).ravel().tolist() for roles in batch.column("roles").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(costs, pa.list_(pa.float64()))], ["conv_id", "run", "costs"]
            )

    kind = runs.schema["conv_id"].dataType.simpleString()
    narrow = runs.select("conv_id", "run", F.col("turns.role").alias("roles"))
    costs = narrow.mapInArrow(measure, f"conv_id {kind}, run int, costs array<double>")
    chains = costs.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("run", "costs"))).alias("runs"))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The state at the ends of every run, on the cheapest way through all of them."""
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                tables = [np.array(run["costs"]).reshape(4, 4) for run in row["runs"]]
                reach = [np.array([0, np.inf, np.inf, np.inf])]
                for table in tables:
                    reach.append((reach[-1][:, None] + table).min(axis=0))
                state = int(reach[-1].argmin())
                cost = int(reach[-1][state])
                for nth in range(len(tables) - 1, -1, -1):
                    before = int((reach[nth] + tables[nth][:, state]).argmin())
                    run = row["runs"][nth]["run"]
                    out.append((row["conv_id"], run, nth, nth == len(tables) - 1, before, state, cost))
                    state = before
            names = ["_conv", "_run", "part", "last", "start", "end", "cost"]
            types = [batch.schema.field("conv_id").type, pa.int32(), pa.int32(), pa.bool_()]
            types += [pa.int32(), pa.int32(), pa.int64()]
            columns = zip(*out) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    fields = f"_conv {kind}, _run int, part int, last boolean, start int, end int, cost bigint"
    routes = chains.mapInArrow(route, fields)
    joined = runs.join(routes, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("run") == F.col("_run")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for row in batch.to_pylist():
                plan = repair([turn["role"] for turn in row["turns"]], row["start"], row["end"])
                own = [turn["text"] for turn in row["turns"]]
                texts.append(render(own, plan, row["part"] == 0, row["last"]))
            kept = [batch.column(name) for name in ("conv_id", "part", "n_turns", "cost")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(texts, pa.string())], ["conv_id", "part", "n_turns", "cost", "text"]
            )

    joined = joined.withColumn("n_turns", F.size("turns").cast("bigint"))
    columns = joined.select("conv_id", "turns", "part", "last", "start", "end", "cost", "n_turns")
    return columns.mapInArrow(write, f"conv_id {kind}, part int, n_turns bigint, cost bigint, text string")
