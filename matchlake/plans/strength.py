"""How good teams are: against their opponents, and against the size of their country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.least_squares import pair_ratings


def team_ratings(all_matches: DataFrame) -> DataFrame:
    """Each team's goal difference per match, adjusted for its opponents' ratings.

    Most teams only meet within their group, so plain goal differences favour teams in weak groups.  There is no
    home advantage, and matches without both teams and both scores don't count.
    """
    scored = all_matches.select("home_team", "away_team", (F.col("home_goals") - F.col("away_goals")).alias("lead"))
    return pair_ratings(scored, "home_team", "away_team", "lead") \
        .select(F.col("name").alias("team_name"), F.col("sides").alias("matches"), "rating")


def results_against_population(team_stats: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Points per match beside what the population of a team's country lets one expect.

    The expectation is a least-squares line over the logarithm of the population, each team weighing the same;
    with fewer than two different populations it is the mean.  Teams without a population are left out.
    """
    people = dim_teams.where("population_avg > 0").select("team_id", "population_avg").distinct()
    record = team_stats.select("team_id", "team_name", "matches_played", "points").distinct()
    kept = record.join(people, "team_id").withColumn("points_per_match", F.col("points") / F.col("matches_played"))
    y, x = F.col("points_per_match"), F.ln("population_avg")
    line = kept.agg(F.when(F.min("population_avg") < F.max("population_avg"),
                           F.struct(F.regr_intercept(y, x).alias("a"), F.regr_slope(y, x).alias("b")))
                    .otherwise(F.struct(F.avg(y).alias("a"), F.lit(0.0).alias("b"))).alias("line")).scalar()
    expected = kept.withColumn("line", line).withColumn("expected_points_per_match", F.col("line.a") + F.col("line.b") * x)
    return expected.select(
        "team_id", "team_name", "matches_played", "points", "population_avg", "points_per_match",
        "expected_points_per_match", (y - F.col("expected_points_per_match")).alias("difference"))


TEAM_RESULTS_AGAINST_POPULATION_SQL = """
WITH kept AS (
  SELECT DISTINCT s.team_id, s.team_name, s.matches_played, s.points, d.population_avg,
         CAST(s.points AS DOUBLE) / s.matches_played AS points_per_match
  FROM kpi_team_stats s JOIN gold_dim_teams d ON d.team_id = s.team_id WHERE d.population_avg > 0),
fitted AS (
  SELECT *, CASE WHEN min(population_avg) OVER () < max(population_avg) OVER ()
                 THEN (SELECT regr_intercept(points_per_match, ln(population_avg)) FROM kept)
                    + (SELECT regr_slope(points_per_match, ln(population_avg)) FROM kept) * ln(population_avg)
                 ELSE avg(points_per_match) OVER () END AS expected_points_per_match
  FROM kept)
SELECT *, points_per_match - expected_points_per_match AS difference FROM fitted
"""
