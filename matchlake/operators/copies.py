"""Aggregates over tables that hold repeated rows once.

A row with the column `_copies` stands for that many equal rows; without the column, for one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES = "_copies"


def count_rows(df: DataFrame, condition: Column | None = None) -> Column:
    """The number of rows that `df` stands for, or of those that meet the condition."""
    if COPIES not in df.columns:
        return F.count(F.lit(1)) if condition is None else F.count_if(condition)
    copies = F.col(COPIES).cast("bigint")
    return F.coalesce(F.sum(copies if condition is None else F.when(condition, copies)), F.lit(0).cast("bigint"))


def sum_rows(df: DataFrame, column: Column) -> Column:
    """The sum of a column over the rows that `df` stands for."""
    return F.sum(column * F.col(COPIES).cast("bigint") if COPIES in df.columns else column)


def mean_rows(df: DataFrame, column: Column) -> Column:
    """The mean of a column over the rows that `df` stands for."""
    if COPIES not in df.columns:
        return F.avg(column)
    return sum_rows(df, column) / F.sum(F.when(column.isNotNull(), F.col(COPIES).cast("bigint")))


def with_copies(df: DataFrame) -> list[str]:
    """The name of the column, if `df` has it, to select it along."""
    return [COPIES] if COPIES in df.columns else []
