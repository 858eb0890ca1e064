"""Judging features one by one: how well each separates the classes, and which say nothing new."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideclass.operators.metrics import exact_auc


def feature_names(df: DataFrame, names: list[str]) -> DataFrame:
    """``position`` (from 1) and ``column_name`` of every feature."""
    rows = list(enumerate(names, 1))
    return df.sparkSession.createDataFrame(rows, "position int, column_name string")


def by_feature(df: DataFrame, *keep: str) -> DataFrame:
    """A row per row and feature: ``keep``, ``position`` (from 1) and ``value``."""
    long = df.select(*keep, F.posexplode("features").alias("_slot", "value"))
    return long.select(*keep, (F.col("_slot") + 1).alias("position"), "value")


def screen_features(train: DataFrame, names: list[str]) -> DataFrame:
    """``position, column_name, auc`` of every feature taken alone as a score.

    Equal values of a feature collapse to one row with their counts before
    anything moves, so all features are ranked in a single pass.
    """
    auc = exact_auc(by_feature(train, "label"), "value", groups=["position"])
    return feature_names(train, names).join(F.broadcast(auc), "position", "left").select("position", "column_name", "auc")


def same_value(a: Column, b: Column) -> Column:
    """Equal as doubles: NaN equals NaN, and 0 has no sign."""
    return a.eqNullSafe(b)


def redundant_features(clean: DataFrame, names: list[str]) -> DataFrame:
    """``position, column_name, reason, copy_of`` of features that never vary or repeat an earlier one.

    Every column gets a digest that does not depend on the order of rows. Only
    columns with equal digests can be equal, and those are then compared row by
    row in one more pass.
    """
    digest = lambda salt: F.bit_xor(F.xxhash64(F.lit(salt), "ID", F.col("value") + 0.0))
    columns = by_feature(clean, "ID").groupBy("position").agg(
        same_value(F.min("value"), F.max("value")).alias("constant"), digest(1).alias("one"), digest(2).alias("two")
    )
    found = sorted(columns.collect())  # one row per feature
    alike: dict[tuple, list[int]] = {}
    for position, constant, one, two in found:
        if not constant:
            alike.setdefault((one, two), []).append(position)
    pairs = [(group[i], group[j]) for group in alike.values() for j in range(1, len(group)) for i in range(j)]
    copy_of: dict[int, int] = {}
    if pairs:
        slot = lambda position: F.col("features")[position - 1]
        differs = [F.count_if(~same_value(slot(a), slot(b))) for a, b in pairs]
        counts = clean.agg(F.array(*differs)).first()[0]
        for (a, b), count in sorted(zip(pairs, counts)):
            if count == 0:
                copy_of.setdefault(b, a)
    rows = [(position, names[position - 1], "constant", None) for position, constant, _, _ in found if constant]
    rows += [(b, names[b - 1], "copy", names[a - 1]) for b, a in copy_of.items()]
    return clean.sparkSession.createDataFrame(rows, "position int, column_name string, reason string, copy_of string")


def without_features(clean: DataFrame, names: list[str], dropped: set[str]) -> DataFrame:
    """``ID, label, features`` without the named features, the others in their order."""
    kept = [F.col("features")[slot] for slot, name in enumerate(names) if name not in dropped]
    return clean.select("ID", "label", F.array(*kept).cast("array<double>").alias("features"))
