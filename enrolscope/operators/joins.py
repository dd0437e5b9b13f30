"""Join helpers that keep broadcasts within a checked size."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Largest dimension broadcast to every task.  A one-row-per-pincode table holds two
# small columns, so a million rows stay far below executor memory; a national
# directory has about twenty thousand pincodes.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` marked for broadcast if it has at most ``max_rows`` rows.

    The check counts the rows (one small job over an already reduced table).  Beyond
    the bound the plain DataFrame is returned and Spark plans a shuffle join, with
    adaptive execution splitting skewed partitions.
    """
    rows = dim.count()
    if rows <= max_rows:
        return F.broadcast(dim)
    log.warning("dimension of %d rows exceeds %d; joining by shuffle", rows, max_rows)
    return dim
