"""Gold layer: the star schema's dimensions and the match fact.

The dimensions republish the silver entities; the date dimension holds only
dates on which a match was played.  The fact is a projection of the keyed
matches, so it adds no shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.copies import with_copies


def dim_teams(teams: DataFrame) -> DataFrame:
    return teams.select("team_id", "team_name", "team_code", "population_avg")


def dim_groups(groups: DataFrame) -> DataFrame:
    return groups.select("group_id", "group_name")


def dim_stadiums(stadiums: DataFrame) -> DataFrame:
    return stadiums.select("stadium_id", "stadium_name")


def dim_tournaments(tournaments: DataFrame) -> DataFrame:
    return tournaments.select("tournament_id", "tournament_name", "year")


def dim_date(matches: DataFrame) -> DataFrame:
    """One row per distinct calendar date of play, NULL included as one row."""
    dates = matches.select(F.to_date("match_date").alias("d")).distinct()
    return dates.select(
        F.col("d").alias("date_id"),
        F.col("d").alias("full_date"),
        F.year("d").alias("year"),
        F.month("d").alias("month"),
        F.dayofmonth("d").alias("day"),
        F.date_format("d", "EEEE").alias("weekday"),
    )


def match_result(home_goals: Column, away_goals: Column) -> Column:
    """'home_win', 'away_win', else 'draw' (also when a score is missing)."""
    return (F.when(home_goals > away_goals, F.lit("home_win"))
            .when(home_goals < away_goals, F.lit("away_win"))
            .otherwise(F.lit("draw")))


def fct_matches(matches: DataFrame) -> DataFrame:
    """Match fact: ids, date, kick-off hour, goals, total goals and result.

    Keyed matches that still list their groups keep the list and the number of their rows.
    """
    return matches.select(
        "match_id", "tournament_id", "group_ids" if "group_ids" in matches.columns else "group_id", "stadium_id", "home_team_id", "away_team_id",
        F.to_date("match_date").alias("date_id"),
        "match_number", "round_number",
        F.hour("match_date").alias("match_hour"),
        "home_goals", "away_goals",
        (F.col("home_goals") + F.col("away_goals")).alias("total_goals"),
        match_result(F.col("home_goals"), F.col("away_goals")).alias("result"),
        "data_origin", *with_copies(matches),
    )


GOLD_DIM_TEAMS_SQL = "SELECT team_id, team_name, team_code, population_avg FROM silver_teams"
GOLD_DIM_GROUPS_SQL = "SELECT group_id, group_name FROM silver_groups"
GOLD_DIM_STADIUMS_SQL = "SELECT stadium_id, stadium_name FROM silver_stadiums"
GOLD_DIM_TOURNAMENTS_SQL = "SELECT tournament_id, tournament_name, year FROM silver_tournaments"

GOLD_DIM_DATE_SQL = """
SELECT d AS date_id, d AS full_date, CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       dayname(d) AS weekday
FROM (SELECT DISTINCT CAST(match_date AS DATE) AS d FROM silver_matches)
"""

GOLD_FCT_MATCHES_SQL = """
SELECT match_id, tournament_id, group_id, stadium_id, home_team_id, away_team_id,
       CAST(match_date AS DATE) AS date_id, match_number, round_number,
       CAST(hour(match_date) AS INTEGER) AS match_hour, home_goals, away_goals,
       home_goals + away_goals AS total_goals,
       CASE WHEN home_goals > away_goals THEN 'home_win'
            WHEN home_goals < away_goals THEN 'away_win' ELSE 'draw' END AS result,
       data_origin
FROM silver_matches
"""
