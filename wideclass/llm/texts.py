"""Feed whole texts to a Python function, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 8 << 20  # a longer single text is a slice of its own


def text_slices(
    batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, never cutting a text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes) // size
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for low, high in zip(edges, edges[1:]):
            if high > low:
                yield batch.slice(low, high - low)


def map_texts(
    docs: DataFrame,
    keep: list[str],
    text: str,
    made: dict[str, pa.DataType],
    function: Callable[[list[str]], list],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``keep`` columns of ``docs`` followed by what ``function`` makes of the texts.

    ``function`` takes a list of texts (null becomes empty) and returns one
    list of values for each column in ``made``. It gets about ``slice_bytes`` of
    text at a time.
    """
    narrow = docs.select(
        *[F.col(f"`{name}`") for name in keep],
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"),
    )
    schema = StructType(
        narrow.schema.fields[:-1] + [StructField(n, from_arrow_type(t)) for n, t in made.items()]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text", slice_bytes):
            values = function(batch.column("_text").to_pylist())
            arrays = [pa.array(v, type=t) for v, t in zip(values, made.values())]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + arrays, names=schema.names)

    return narrow.mapInArrow(run, schema)
