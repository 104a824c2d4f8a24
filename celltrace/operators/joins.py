"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.session import shared_root

# A dimension is broadcast only when it holds at most this many rows.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Write a small derived table once to the checkpoint folder and cut its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a fact table to a derived dimension.

    The dimension is materialized once and counted. Within the row bound it is
    broadcast, so the fact table is never shuffled; beyond it the join falls
    back to a shuffle join chosen by the optimizer.
    """
    dim = materialize(dim)
    if dim.count() <= max_broadcast_rows:
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)
