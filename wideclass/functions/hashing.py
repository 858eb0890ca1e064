"""A portable, reproducible uniform number per key.

``U(salt, key)`` reads the first 8 hex digits of ``md5(salt + ':' + key)`` as
an unsigned 32-bit integer and divides by 2^32. It depends on the key alone,
so splits and folds built on it do not move with partitioning, row order or
reruns, and any engine with ``md5`` computes the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_hash(salt: str, key: Column | str) -> Column:
    """``U(salt, key)`` in [0, 1) as a double column."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


# The same expression for DuckDB, used by the SQL statements of the tests.
UNIFORM_HASH_SQL = "(('0x' || substr(md5('{salt}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT / 4294967296e0)"


def uniform_hash_sql(salt: str, key: str) -> str:
    return UNIFORM_HASH_SQL.format(salt=salt, key=key)
