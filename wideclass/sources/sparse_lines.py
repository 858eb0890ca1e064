"""Parsing sparse labelled lines: ``label index:value index:value ...``.

Every rule is a built-in string or higher-order array expression, so lines
are parsed inside whole-stage generated code without Python. A line is
trimmed of white space; its first token must be a number equal to 0 or 1;
each further token (split on spaces or tabs) is ``i:v`` with ``i`` an
integer of at least 1, ``v`` a finite decimal number, and the ``i`` strictly
ascending. Indices become 0-based.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INDEX_PATTERN = r"^\+?[0-9]+$"
_NUM = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
# A whole well-formed line: label, then white-space separated index:value
# entries. Possessive quantifiers keep the match linear in the line length.
LINE_PATTERN = rf"^{_NUM}(?:[ \t]++\+?[0-9]++:{_NUM})*+$"
MAX_INDEX = 2147483647

REASONS = ["empty", "comment", "bad_label", "bad_entry", "bad_index", "unsorted_index"]


def _entries(tokens: Column) -> Column:
    return F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))


def _index_text(entry: Column) -> Column:
    return F.substring_index(entry, ":", 1)


def _value_text(entry: Column) -> Column:
    return F.substring(entry, F.instr(entry, ":") + 1, F.length(entry))


def _index(entry: Column) -> Column:
    """The 1-based index as bigint, whatever zeros lead it; null if it is 0 or far too large."""
    digits = F.ltrim(_index_text(entry), F.lit("+0"))
    return F.when(F.length(digits) <= 10, digits.try_cast("bigint"))


def tokenised(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Append ``_text`` (trimmed) and the numbers of a well-formed line: ``_label``, ``_indices`` (from 1), ``_values``.

    The numbers are read in one cast of the whole line. Doubles hold every
    allowed index exactly.
    """
    numbers = F.split("_text", r"[ \t]+|:").try_cast("array<double>")
    return (
        lines.withColumn("_text", F.btrim(F.col(line_col), F.lit(" \t\n\x0b\f\r")))
        .withColumn("_numbers", numbers)
        .withColumn("_label", F.col("_numbers")[0])
        .withColumn("_indices", F.filter("_numbers", lambda _, i: i % 2 == 1))
        .withColumn("_values", F.filter("_numbers", lambda _, i: (i % 2 == 0) & (i > 0)))
    )


def _is_number(text: Column) -> Column:
    return text.rlike(NUMBER_PATTERN)


def _finite(text: Column) -> Column:
    """A decimal text whose double value does not overflow to infinity."""
    v = text.try_cast("double")
    return ~F.coalesce(F.abs(v) == F.lit(float("inf")), F.lit(False))


def _malformed(text: Column) -> Column:
    """The first broken rule of a line, found entry by entry; null if there is none."""
    tokens = F.split(text, r"[ \t]+")
    entries = _entries(tokens)
    bad_entry = F.exists(
        entries,
        lambda e: ~(
            (F.instr(e, ":") > 0)
            & F.coalesce(_is_number(_value_text(e)), F.lit(False))
            & F.coalesce(_finite(_value_text(e)), F.lit(False))
        ),
    )
    bad_index = F.exists(
        entries,
        lambda e: ~(
            _index_text(e).rlike(INDEX_PATTERN)
            & F.coalesce(_index(e).between(1, MAX_INDEX), F.lit(False))
        ),
    )
    return F.when(bad_entry, F.lit("bad_entry")).when(bad_index, F.lit("bad_index"))


def reason() -> Column:
    """The first broken rule of a tokenised line, or null for a valid one."""
    text, indices, values = F.col("_text"), F.col("_indices"), F.col("_values")
    label = F.substring_index(F.translate(text, "\t", " "), " ", 1)
    label_ok = _is_number(label) & F.coalesce(label.try_cast("double").isin(0.0, 1.0), F.lit(False))
    infinite = F.array_contains(values, float("inf")) | F.array_contains(values, float("-inf"))
    unsorted = F.when(F.sort_array(F.array_distinct(indices)) != indices, F.lit("unsorted_index"))
    # Lines matching the whole-line pattern skip the per-entry rules; only
    # their range and order are left to check.
    return (
        F.when(text == "", F.lit("empty"))
        .when(text.startswith("#"), F.lit("comment"))
        .when(~label_ok, F.lit("bad_label"))
        .when(
            text.rlike(LINE_PATTERN),
            F.when(infinite, F.lit("bad_entry"))
            .when((F.array_min(indices) < 1) | (F.array_max(indices) > MAX_INDEX), F.lit("bad_index"))
            .otherwise(unsorted),
        )
        .otherwise(F.coalesce(_malformed(text), unsorted))
    )


LINE_ORIGIN = ("line_id", "file_name", "line_no")


def checked_lines(lines: DataFrame, keep: tuple[str, ...] = LINE_ORIGIN) -> DataFrame:
    """Every line with ``reason`` (null when valid) and, for valid lines,
    ``label``, ``indices`` (0-based) and ``values``, from one projection."""
    valid = F.col("reason").isNull()
    return (
        tokenised(lines)
        .withColumn("reason", reason())
        .select(
            *keep,
            "reason",
            F.when(valid, F.col("_label")).alias("label"),
            F.when(valid, F.transform("_indices", lambda i: i.cast("int") - 1)).alias("indices"),
            F.when(valid, F.col("_values")).alias("values"),
        )
    )


def parsed_lines(checked: DataFrame) -> DataFrame:
    """Valid lines as ``line_id, label, indices, values`` (0-based indices)."""
    return checked.where(F.col("reason").isNull()).select("line_id", "label", "indices", "values")


def labelled_line(label: Column, features: Column) -> Column:
    """``label index:value ...``: every feature that is not 0, with indices from 1.

    A double is written with as many digits as tell it from its neighbours.
    """
    entry = lambda value, i: F.when(value != 0, F.concat_ws(":", i + 1, value))
    return F.concat_ws(" ", label.cast("int"), F.array_compact(F.transform(features, entry)))


def write_lines(rows: DataFrame, path: str) -> None:
    """Write ``label, features`` rows as sparse labelled text files in a new folder.

    Rows with a NaN or infinite feature have no such line and are left out.
    """
    nan, inf, minus_inf = (F.array_contains("features", float(odd)) for odd in ("nan", "inf", "-inf"))
    rows.where(~(nan | inf | minus_inf)).select(labelled_line(F.col("label"), F.col("features")).alias("value")).write.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Valid lines of any folder of sparse labelled text files: ``label, indices, values``.

    Indices become 0-based. Malformed lines are left out.
    """
    checked = checked_lines(spark.read.text(path).withColumnRenamed("value", "line"), keep=())
    # A filter would be moved below the parsing and repeat it; a null array just gives no row.
    row = F.struct("label", "indices", "values")
    return checked.select(F.inline(F.when(F.col("reason").isNull(), F.array(row))))


def with_width(parsed: DataFrame) -> DataFrame:
    """Append ``num_features``: the largest 1-based index of all valid lines.

    The width is one aggregated row, so joining it to every line is bounded.
    """
    width = parsed.agg(F.coalesce(F.max(F.array_max("indices") + 1), F.lit(0)).cast("int").alias("num_features"))
    return parsed.crossJoin(F.broadcast(width))


def quarantine(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")


def dense_values(indices: Column, values: Column, width: Column) -> Column:
    """A dense array of ``width`` doubles with each value at its index.

    Indices are strictly ascending, so the array is the concatenation of
    (zeros up to the next index, the value) runs plus trailing zeros: linear
    in the width, with no per-slot search.
    """
    runs = F.transform(
        values,
        lambda v, k: F.concat(
            F.array_repeat(
                F.lit(0.0),
                (indices[k] - F.when(k == 0, F.lit(-1)).otherwise(indices[k - 1]) - 1).cast("int"),
            ),
            F.array(v),
        ),
    )
    last = F.coalesce(F.try_element_at(indices, F.lit(-1)), F.lit(-1))
    return F.concat(F.flatten(runs), F.array_repeat(F.lit(0.0), (width - last - 1).cast("int")))
