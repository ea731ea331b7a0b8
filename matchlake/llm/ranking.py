"""Numbers for the rows of a table in a given order, without a sort in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.operators.joins import bounded
from matchlake.sources.workspace import written


def ranked(rows: DataFrame, within: str, order: list[str], path: str) -> DataFrame:
    """`rows` with `place`, a row's number from 0 among those of its `within`, and their count `size`.

    The rows are sorted over all tasks by ranges and written under `path`; what each range holds of
    each `within` is then summed, which takes one row for each of the ranges and values.  `within`
    may not be null.  Rows that are equal in `order` get different numbers.
    """
    kept = written(
        rows.repartitionByRange(within, *order).sortWithinPartitions(within, *order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")), path)
    every = Window.partitionBy(within)
    earlier = every.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = kept.groupBy(within, "_part").agg(F.min("_row").alias("first"), F.count("*").alias("n")).select(
        within, "_part", F.sum("n").over(every).alias("size"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return kept.join(bounded(shifts), [within, "_part"]).select(
        *rows.columns, (F.col("_row") + F.col("shift")).alias("place"), "size")
