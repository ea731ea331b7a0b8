"""Match days stored as bitmaps of dates, to count distinct dates for any grouping.

Distinct counts can't be added up: two stadiums may share a date.  Sets of dates can be united, so the store
keeps one bitmap for each tournament, stadium and result, and any coarser grouping is a union of them.  The
store grows with these combinations and not with the matches.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUPS = {"tournament_id": "by_tournament", "stadium_id": "by_stadium", "result": "by_result"}


def day_sets(fact: DataFrame) -> DataFrame:
    """The bitmap of dates of each tournament, stadium and result in `fact`.

    Bitmaps are large and are only made once the matches have come down to their distinct dates.
    """
    day = F.unix_date("date_id")
    return fact.select(*GROUPS, "date_id").distinct().groupBy(*GROUPS, F.bitmap_bucket_number(day).alias("bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(day)).alias("days"))


def add_match_days(fact: DataFrame, path: str) -> None:
    """Add the matches in `fact` to the store at `path`; what is there is neither read nor changed.

    Adding a match again changes no count.
    """
    day_sets(fact).write.mode("append").parquet(path)


def match_days(spark: SparkSession, path: str) -> DataFrame:
    """Distinct dates of play for every grouping of the store by none to all three of its keys."""
    keys = list(GROUPS)
    sets = [[*some, "bucket"] for n in range(len(keys) + 1) for some in combinations(keys, n)]
    grouped = [F.grouping(key).alias(flag) for key, flag in GROUPS.items()]
    united = spark.read.parquet(path).groupingSets([[F.col(c) for c in some] for some in sets], *keys, "bucket") \
        .agg(F.bitmap_or_agg("days").alias("days"), *grouped)
    return united.groupBy(*GROUPS.values(), *keys).agg(F.sum(F.when(F.col("bucket").isNotNull(), F.bitmap_count("days"))
                                                            .otherwise(0)).alias("match_days")) \
        .select(*[(F.col(flag) == 0).alias(flag) for flag in GROUPS.values()], *keys, "match_days")


MATCH_DAYS_BY_ANY_GROUPING_SQL = """
SELECT grouping(tournament_id) = 0 AS by_tournament, grouping(stadium_id) = 0 AS by_stadium, grouping(result) = 0 AS by_result,
       tournament_id, stadium_id, result, count(DISTINCT date_id) AS match_days
FROM gold_fct_matches GROUP BY CUBE (tournament_id, stadium_id, result)
"""
