"""Choosing how a small side of a join travels.

A dimension (the app dictionary, the exploded IP ranges) is broadcast only
after measuring it: one job adds up its rows and their size as text, and the
side is broadcast when both stay within bounds.  A larger side is hinted for a sort-merge join instead, where adaptive execution
splits partitions made hot by a busy key.  The decision does not depend on
file-size estimates, which say nothing about how many rows an aggregate or
an explode will produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension that is broadcast.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 128 << 20


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                   max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Add up the rows of ``df`` and their bytes as text, and say whether both are within bounds."""
    width = F.octet_length(F.to_json(F.struct("*")))
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def sized_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast join when it is small, and for a sort-merge join otherwise."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df.hint("merge")
