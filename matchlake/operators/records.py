"""Two-sided team records from a match fact in a single scan.

Each match is a home side and an away side.  Rather than aggregating each side
and merging them with a full outer join, every fact row is turned into its two
sides with `inline(array(home, away))` and aggregated once, so the fact is read
once and the aggregate is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.copies import count_rows, sum_rows, with_copies

RECORD_COLUMNS = ("matches_played", "wins", "draws", "losses", "goals_for",
                  "goals_against", "goal_difference", "points")


def match_sides(fact: DataFrame, home_key: Column, away_key: Column,
                shared: dict[str, Column] | None = None, side_key: str = "team_id") -> DataFrame:
    """One row per side of each match: its key, the shared columns, goals and outcome.

    Sides whose key is NULL are dropped.
    """
    shared = shared or {}
    r = F.col("result")

    def side(key: Column, goals_for: str, goals_against: str, win: str, loss: str) -> Column:
        return F.struct(
            key.alias(side_key),
            *[c.alias(n) for n, c in shared.items()],
            F.col(goals_for).alias("goals_for"),
            F.col(goals_against).alias("goals_against"),
            (r == win).alias("won"),
            (r == "draw").alias("drew"),
            (r == loss).alias("lost"),
            *with_copies(fact),
        )

    sides = fact.select(F.inline(F.array(
        side(home_key, "home_goals", "away_goals", "home_win", "away_win"),
        side(away_key, "away_goals", "home_goals", "away_win", "home_win"),
    )))
    return sides.where(F.col(side_key).isNotNull())


def record(sides: DataFrame, keys: list[str], points_per_win: int = 3,
           points_per_draw: int = 1) -> DataFrame:
    """Played, won, drawn, lost, goals for and against (0 when none), difference, points."""
    agg = sides.groupBy(*keys).agg(
        count_rows(sides).alias("matches_played"),
        count_rows(sides, F.col("won")).alias("wins"),
        count_rows(sides, F.col("drew")).alias("draws"),
        count_rows(sides, F.col("lost")).alias("losses"),
        F.coalesce(sum_rows(sides, F.col("goals_for")), F.lit(0).cast("bigint")).alias("goals_for"),
        F.coalesce(sum_rows(sides, F.col("goals_against")), F.lit(0).cast("bigint")).alias("goals_against"),
    )
    return agg.withColumns({
        "goal_difference": F.col("goals_for") - F.col("goals_against"),
        "points": F.col("wins") * points_per_win + F.col("draws") * points_per_draw,
    })
