"""Joining a large feed with a small table derived from it.

A per-partition or per-topic summary is tiny, but its size is only known once
it is computed. :func:`small_side` computes it once (a reliable checkpoint in
the shared folder, which also cuts its lineage), counts it, and marks it for
broadcast only under a row bound. Above the bound the join stays a shuffle
join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

# Largest derived table that is broadcast to every task.
BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` materialized once, with a broadcast hint when it has at most ``max_rows`` rows."""
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
