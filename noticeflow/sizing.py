"""Join helpers that broadcast a side only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a "small" side is joined by shuffle instead of broadcast.
# Sides passed here are narrow (a few ids and a timestamp), so this bounds the
# broadcast to a few tens of megabytes.
BROADCAST_MAX_ROWS = 2_000_000


def bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return df marked for broadcast when it holds at most max_rows rows.

    The count runs on df itself, so callers persist df first when it is
    expensive to recompute. Above the bound the hint is left off and Spark
    plans a shuffle join (with AQE free to pick a strategy at run time).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def broadcast_if(df: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark df for broadcast when its already counted size is within bound."""
    return F.broadcast(df) if rows <= max_rows else df
