"""Joins whose small side is broadcast only after a check of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of narrow columns that fit comfortably into every executor.
BROADCAST_ROWS = 1_000_000


def if_small(frame: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """The frame, marked for broadcast when it has at most ``rows`` rows; otherwise as
    it is, so that joins shuffle it. Pass frames read from written tables: the rows are
    counted."""
    return F.broadcast(frame) if frame.count() <= rows else frame
