"""Broadcast only what has been counted.

A table is broadcast to every executor only after a count has shown it to be within a row limit.
Beyond the limit the join is left to the planner, which shuffles both sides on the key and, with
adaptive execution, splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.session import shared_root

# Default row limit for broadcasting a derived table (cohort windows, catalogs): about 2 million
# narrow rows stay well under 100 MB on every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The table, marked for broadcast when it holds at most ``max_rows`` rows.

    It is checkpointed rather than cached, so that counting it doesn't leave anything in memory that somebody has to release.
    """
    shared_root(df.sparkSession)
    kept = df.checkpoint()
    return F.broadcast(kept) if kept.count() <= max_rows else kept
