"""When goals fell, from the goal lists of the tournament documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.sources.documents import document_id, named_documents, parse_documents

_GOALS = "ARRAY<STRUCT<minute: STRING, penalty: BOOLEAN>>"
GOALS_SCHEMA = f"matches ARRAY<STRUCT<team1: STRING, team2: STRING, goals1: {_GOALS}, goals2: {_GOALS}>>"


def _entries(goals: Column, side: str, team: Column) -> Column:
    return F.transform(goals, lambda g: F.struct(
        F.lit(side).alias("side"), team.alias("team_name"), g["minute"].cast("int").alias("minute"),
        F.coalesce(g["penalty"], F.lit(False)).alias("penalty")))


def _score(entries: str) -> Column:
    """Goals of a side up to the row's minute; NULL for a goal without a minute."""
    until = F.size(F.filter(entries, lambda g: g["minute"] <= F.col("goal.minute")))
    return F.when(F.col("goal.minute").isNotNull(), until)


def goal_timeline(documents: DataFrame, tournament: str = "Euro 2024") -> DataFrame:
    """One row per recorded goal of a tournament, with the score at that minute.

    Goals of one minute show the same score, so the order within a list doesn't matter.  A
    repeated document repeats its goals.  All work is within a document: nothing is shuffled.
    """
    # Both are read from a document before its matches become rows, so its text is parsed once each.
    parsed = named_documents(documents, tournament).select(
        document_id(F.col("doc")).alias("document_id"),
        parse_documents(F.col("doc"), GOALS_SCHEMA)["matches"].alias("matches"))
    matches = parsed.select("document_id", F.posexplode("matches").alias("position", "m"))
    none = F.array()
    sides = matches.select(
        "document_id", (F.col("position") + 1).cast("int").alias("match_number"),
        _entries(F.coalesce("m.goals1", none), "home", F.col("m.team1")).alias("home"),
        _entries(F.coalesce("m.goals2", none), "away", F.col("m.team2")).alias("away"))
    goals = sides.select("*", F.explode(F.concat("home", "away")).alias("goal"))
    return goals.select("document_id", "match_number", "goal.*", _score("home").alias("home_score"),
                        _score("away").alias("away_score"))


GOAL_TIMELINE_SQL = """
WITH docs AS (
  SELECT row_number() OVER () AS copy, json_extract_string(doc, '$._id."$oid"') AS document_id,
         CAST(json_extract(doc, '$.matches') AS JSON[]) AS matches
  FROM cup_documents WHERE json_extract_string(doc, '$.name') = 'Euro 2024'),
elements AS (
  SELECT copy, document_id, unnest(matches) AS m, generate_subscripts(matches, 1) AS match_number FROM docs),
goals AS (
  SELECT copy, document_id, match_number, 'home' AS side, json_extract_string(m, '$.team1') AS team_name,
         unnest(CAST(json_extract(m, '$.goals1') AS JSON[])) AS g FROM elements
  UNION ALL
  SELECT copy, document_id, match_number, 'away', json_extract_string(m, '$.team2'),
         unnest(CAST(json_extract(m, '$.goals2') AS JSON[])) FROM elements),
timed AS (
  SELECT * EXCLUDE g, CAST(json_extract_string(g, '$.minute') AS INTEGER) AS minute,
         coalesce(CAST(json_extract_string(g, '$.penalty') AS BOOLEAN), false) AS penalty FROM goals)
SELECT document_id, CAST(match_number AS INTEGER) AS match_number, side, team_name, minute, penalty,
  CASE WHEN minute IS NOT NULL THEN CAST(count(*) FILTER (side = 'home') OVER so_far AS INTEGER) END AS home_score,
  CASE WHEN minute IS NOT NULL THEN CAST(count(*) FILTER (side = 'away') OVER so_far AS INTEGER) END AS away_score
FROM timed
WINDOW so_far AS (PARTITION BY copy, match_number ORDER BY minute NULLS LAST
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
