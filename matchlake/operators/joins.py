"""Lookups of a large table against a dimension.

A dimension is broadcast only after its row count has been checked against a
bound, so what is shipped to every executor never grows unchecked with the data.
Past the bound the join is left to the planner, where adaptive execution picks
sort-merge or shuffled hash and splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when `df` has at most `max_rows` rows; reads no more than max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`df` with a broadcast hint if its checked size allows, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def lookup(left: DataFrame, dim: DataFrame, on: Column | list, how: str = "left",
           max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join `left` to `dim`, broadcasting `dim` when its size is checked small."""
    return left.join(bounded(dim, max_rows), on, how)
