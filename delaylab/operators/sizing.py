"""Size-checked broadcast: broadcast a side only when it is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows. Counts no further than that, so it stays cheap for large inputs."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when ``is_small``; a larger side is left to a shuffle join (and AQE)."""
    return F.broadcast(df) if is_small(df, max_rows) else df
