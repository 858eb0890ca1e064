"""Mix sources of documents to target weights, with token budgets down a tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wideclass.session import new_run_dir, write_table

SLOT_BITS = 50  # of 62: a source's random order is cut into 4,096 slots with known totals


def share_among_siblings(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` by ``weight`` over its nodes, none above its ``capacity``.

    What a full node cannot take goes to its siblings by their weights. Nodes
    fill up in the order of capacity per weight, so the water level at which
    the budget is spent follows from running sums.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), "weight", "node")
    filled = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(filled), F.lit(0.0))
    level = left / F.sum("weight").over(rest)  # if this node is the first that does not fill up
    open_ = F.when(F.col("_level") * F.col("weight") < F.col("capacity"), F.col("_level"))
    first = F.first(open_, ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    given = F.least(F.coalesce(F.col("_first") * F.col("weight"), F.col("capacity")), "capacity")
    nodes = nodes.withColumn("_level", level).withColumn("_first", first)
    return nodes.withColumn("budget", F.greatest(given, F.lit(0.0))).drop("_level", "_first")


def leaf_budgets(
    leaves: DataFrame, levels: list[str], weights: dict[str, float], total: float | None, epochs: float
) -> DataFrame:
    """Token budget of every leaf of the tree that ``levels`` span.

    ``leaves`` has the levels and ``tokens``. ``weights`` maps a path such as
    ``"web/en"`` to its weight among its siblings; others weigh 1. A leaf can
    give its tokens ``epochs`` times.
    """
    table = F.create_map(*[F.lit(x) for item in weights.items() for x in item]) if weights else None
    leaves = leaves.withColumn("capacity", F.col("tokens") * F.lit(float(epochs)))
    everything = F.sum("tokens").cast("double")
    root = leaves.agg((F.lit(float(total)) if total is not None else everything).alias("budget"))
    tree = leaves.crossJoin(F.broadcast(root))  # one row
    paths = [levels[:depth] for depth in range(1, len(levels) + 1)]
    names = [F.concat_ws("/", *path) for path in paths]
    weighs = [F.coalesce(table[name], F.lit(1.0)) if table is not None else F.lit(1.0) for name in names]
    for weight in weighs:  # what weighs nothing must not count as something its parent can give
        tree = tree.where(weight > 0)
    for path, name, weight in zip(paths, names, weighs):
        nodes = tree.groupBy(*path).agg(F.sum("capacity").alias("capacity"), F.first("budget").alias("budget"))
        nodes = nodes.withColumn("node", name).withColumn("weight", weight.cast("double"))
        nodes = share_among_siblings(nodes, path[:-1])
        tree = tree.drop("budget").join(nodes.select(*path, "budget"), path)
    return tree


def mix_sources(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[str, float] | None = None,
    total: float | None = None,
    epochs: int = 4,
    seed: int = 11,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Documents drawn so that their tokens follow target weights; all columns of ``docs``.

    ``levels`` names the tree's levels, outermost first, and how to get them
    from a row (null is a value of its own, the empty name). ``total`` tokens,
    by default as many as there are, go down the tree by ``weights``; a node
    that lacks tokens leaves its share to its siblings, and only what all of
    them lack goes to other branches. A leaf gives whole epochs of its
    documents and then the start of one more, each epoch in a random order of
    its own that depends on ``seed`` and the id. A document comes once per
    epoch that it is in, with the epoch in ``epoch``.

    Tokens are words between white space. The last document of a leaf may
    exceed the budget; rows that repeat an id stand or fall together. A leaf
    without any words gives nothing.
    """
    tokens = F.coalesce(F.regexp_count(f"`{text_col}`", F.lit(r"\S+")), F.lit(0)).cast("bigint")
    key = F.xxhash64(F.col(f"`{id_col}`").cast("string"), F.lit(seed))

    own = [f"_{name}" for name in levels]
    marks = {f"_{name}": F.coalesce(c.cast("string"), F.lit("")) for name, c in levels.items()}
    marked = docs.withColumns(marks | {"_key": key})
    place = F.shiftrightunsigned(F.xxhash64("_key", "_whole"), 2)  # in an epoch's random order
    rows = marked.select("_key", *own, tokens.alias("tokens"))
    folder = new_run_dir(docs.sparkSession, "mixing")
    rows = write_table(rows, f"{folder}/tokens")
    leaves = rows.groupBy(*own).agg(F.sum("tokens").alias("tokens"))
    plan = leaf_budgets(leaves, own, weights or {}, total, epochs)
    whole = F.floor(F.col("budget") / F.greatest("tokens", F.lit(1)))
    rest = F.col("budget") - whole * F.col("tokens")
    plan = plan.select(*own, whole.cast("int").alias("_whole"), rest.alias("_rest"))
    # Spark sees the size of a written plan, a row per leaf, and need not deal out
    # the documents by source to join it, unless there are very many leaves.
    plan = write_table(plan, f"{folder}/budgets")

    # The order of the last epoch is cut into slots; only the slot where the
    # budget ends is looked at document by document.
    placed = rows.join(plan, own).where("_rest > 0").withColumn("_at", place)
    placed = placed.withColumn("_slot", F.shiftrightunsigned("_at", SLOT_BITS))
    slots = placed.groupBy(*own, "_slot").agg(F.sum("tokens").alias("_size"), F.first("_rest").alias("_rest"))
    before = Window.partitionBy(*own).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    last = slots.where("_before < _rest and _before + _size >= _rest").select(*own, "_slot", "_before")
    inside = placed.join(last, [*own, "_slot"])
    upto = Window.partitionBy(*own).orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumn("_sum", F.col("_before") + F.coalesce(F.sum("tokens").over(upto), F.lit(0)))
    ends = inside.where("_sum < _rest").groupBy(*own).agg(F.max("_at").alias("_end"))
    plan = plan.join(ends, own, "left").select(*own, "_whole", F.coalesce("_end", F.lit(-1)).alias("_end"))
    plan = write_table(plan, f"{folder}/plan")

    count = F.col("_whole") + (place <= F.col("_end")).cast("int")
    drawn = F.when(count > 0, F.sequence(F.lit(0), count - 1))
    chosen = marked.join(plan, own).withColumn("_epoch", F.explode(drawn))
    kept = [F.col(f"`{name}`") for name in docs.columns if name != "epoch"]
    return chosen.select(*kept, F.col("_epoch").alias("epoch"))
