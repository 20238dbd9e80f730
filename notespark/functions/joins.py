"""Join helpers for side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Side tables (dictionaries, term lists) up to this many rows are shipped
# to every task; larger ones are joined with a shuffle.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Mark ``side`` for broadcast only when its row count is within ``max_rows``.

    Returns the (possibly hinted) frame and whether it will be broadcast.
    The count runs on the side table only, which is small by design.
    """
    return broadcast_if(side, side.count(), max_rows)


def broadcast_if(side: DataFrame, n_rows: int, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Like ``bounded_broadcast`` for a side whose row count is already known."""
    if n_rows <= max_rows:
        return F.broadcast(side), True
    return side, False
