"""Size-checked broadcast hints.

A side is broadcast only after its row count is measured under a bound;
beyond the bound the join is left to the optimizer (a shuffle join, or a
runtime broadcast if adaptive execution finds it small after all).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a manifest-like side (ids, paths, hashes: a few hundred bytes a
# row) that are safe to ship to every executor.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
