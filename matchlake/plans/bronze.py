"""Bronze layer: each feed conformed to one match schema, and the population file typed.

All of it is row-local (filters, projections, a JSON parse and an array unnest),
so Spark runs it in the scan stage with no shuffle.  The feed filters run on the
raw text first, so rows of other tournaments are dropped before any parsing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.text import (
    FLAT_FEED_ROUND_LABELS,
    FLAT_FEED_TEAM_ALIASES,
    first_four_digits,
    group_label,
    kickoff_from_date_and_time,
    kickoff_from_day_first,
    round_label,
    score_part,
    team_alias,
)
from matchlake.sources.documents import match_elements, named_documents
from matchlake.sources.population import population_csv

MATCH_COLUMNS = (
    "tournament_name", "tournament_year", "match_number", "round_number", "match_date",
    "location", "home_team", "away_team", "group_name", "home_goals", "away_goals",
    "data_origin",
)


@dataclass(frozen=True)
class FeedSettings:
    """What each feed contributes, with the defaults the warehouse was built with."""

    flat_tournament: str = "Euro 2021"
    flat_year: int = 2021
    flat_origin: str = "postgresql"
    flat_team_aliases: dict = field(default_factory=lambda: dict(FLAT_FEED_TEAM_ALIASES))
    flat_round_labels: dict = field(default_factory=lambda: dict(FLAT_FEED_ROUND_LABELS))
    document_tournament: str = "Euro 2024"
    document_origin: str = "mongodb"
    population_years: tuple = ("2021", "2024")


def flat_feed_filter(match_date, year: int):
    """Rows of `year`: the raw date text contains '/<year> ', before any cleaning."""
    return match_date.contains(f"/{year} ")


def flat_matches(match_feed: DataFrame, settings: FeedSettings = FeedSettings()) -> DataFrame:
    """Conform the flat feed's rows of one tournament year to the match schema."""
    m = F.col
    kept = match_feed.where(flat_feed_filter(m("match_date"), settings.flat_year))
    return kept.select(
        F.lit(settings.flat_tournament).alias("tournament_name"),
        F.lit(settings.flat_year).cast("int").alias("tournament_year"),
        m("match_number").cast("int").alias("match_number"),
        round_label(m("round_number"), settings.flat_round_labels).alias("round_number"),
        kickoff_from_day_first(m("match_date")).alias("match_date"),
        m("location").alias("location"),
        team_alias(m("home_team"), settings.flat_team_aliases).alias("home_team"),
        team_alias(m("away_team"), settings.flat_team_aliases).alias("away_team"),
        group_label(m("group_name")).alias("group_name"),
        score_part(m("result"), 1).alias("home_goals"),
        score_part(m("result"), 2).alias("away_goals"),
        F.lit(settings.flat_origin).alias("data_origin"),
    )


def document_matches(cup_documents: DataFrame, settings: FeedSettings = FeedSettings(),
                     carried: tuple[str, ...] = ()) -> DataFrame:
    """Conform the documents of one tournament: a row per match element, after the `carried` columns.

    A repeated document contributes its matches again.  match_number is the
    element's 1-based position in its document's array.
    """
    elements = match_elements(named_documents(cup_documents, settings.document_tournament), carried=carried)
    m = F.col("m")
    return elements.select(
        *carried, F.col("name").alias("tournament_name"),
        first_four_digits(F.col("name")).alias("tournament_year"),
        F.col("match_number"),
        m["round"].alias("round_number"),
        kickoff_from_date_and_time(m["date"], m["time"]).alias("match_date"),
        m["ground"].alias("location"),
        m["team1"].alias("home_team"),
        m["team2"].alias("away_team"),
        group_label(m["group"]).alias("group_name"),
        F.get(m["score"]["ft"], 0).cast("int").alias("home_goals"),
        F.get(m["score"]["ft"], 1).cast("int").alias("away_goals"),
        F.lit(settings.document_origin).alias("data_origin"),
    )


def all_matches(flat: DataFrame, documents: DataFrame) -> DataFrame:
    """Bag union of the conformed feeds; nothing is deduplicated."""
    return flat.select(*MATCH_COLUMNS).unionByName(documents.select(*MATCH_COLUMNS))


def population(population_lines: DataFrame, settings: FeedSettings = FeedSettings()) -> DataFrame:
    """Population rows of the tournament years with a value, typed."""
    raw = population_csv(population_lines)
    kept = raw.where(F.col("Year").isin(*settings.population_years)
                     & F.col("Value").isNotNull() & (F.col("Value") != ""))
    return kept.select(
        F.col("Country Name").cast("string").alias("country_name"),
        F.col("Country Code").cast("string").alias("country_code"),
        F.col("Year").cast("int").alias("year"),
        F.col("Value").cast("bigint").alias("population"),
    )


BRONZE_FLAT_MATCHES_SQL = r"""
SELECT
  'Euro 2021' AS tournament_name,
  2021 AS tournament_year,
  CAST(match_number AS INTEGER) AS match_number,
  CASE round_number WHEN '1' THEN 'Matchday 1' WHEN '2' THEN 'Matchday 2'
                    WHEN '3' THEN 'Matchday 3' ELSE round_number END AS round_number,
  strptime(trim(regexp_replace(match_date, '[^0-9/: ]', '', 'g')), '%d/%m/%Y %H:%M') AS match_date,
  location,
  CASE home_team WHEN 'Türkiye' THEN 'Turkey' WHEN 'Czechia' THEN 'Czech Republic'
                 ELSE home_team END AS home_team,
  CASE away_team WHEN 'Türkiye' THEN 'Turkey' WHEN 'Czechia' THEN 'Czech Republic'
                 ELSE away_team END AS away_team,
  CASE WHEN starts_with(group_name, 'Group ') THEN group_name END AS group_name,
  CAST(nullif(trim(split_part(result, ' - ', 1)), '') AS INTEGER) AS home_goals,
  CAST(nullif(trim(split_part(result, ' - ', 2)), '') AS INTEGER) AS away_goals,
  'postgresql' AS data_origin
FROM match_feed
WHERE contains(match_date, '/2021 ')
"""

BRONZE_DOCUMENT_MATCHES_SQL = r"""
SELECT
  d.name AS tournament_name,
  CAST(regexp_extract(d.name, '\d{4}') AS INTEGER) AS tournament_year,
  CAST(e.pos AS INTEGER) AS match_number,
  e.m ->> 'round' AS round_number,
  CAST((e.m ->> 'date') || ' ' || (e.m ->> 'time') AS TIMESTAMP) AS match_date,
  e.m ->> 'ground' AS location,
  e.m ->> 'team1' AS home_team,
  e.m ->> 'team2' AS away_team,
  CASE WHEN starts_with(e.m ->> 'group', 'Group ') THEN e.m ->> 'group' END AS group_name,
  CAST(e.m -> 'score' -> 'ft' ->> 0 AS INTEGER) AS home_goals,
  CAST(e.m -> 'score' -> 'ft' ->> 1 AS INTEGER) AS away_goals,
  'mongodb' AS data_origin
FROM (SELECT doc ->> 'name' AS name, CAST(doc -> 'matches' AS JSON[]) AS ms
      FROM (SELECT CAST(doc AS JSON) AS doc FROM cup_documents)) d,
     LATERAL (SELECT unnest(d.ms) AS m, generate_subscripts(d.ms, 1) AS pos) e
WHERE d.name = 'Euro 2024'
"""

BRONZE_ALL_MATCHES_SQL = """
SELECT * FROM bronze_flat_matches
UNION ALL
SELECT * FROM bronze_document_matches
"""

POPULATION_CSV_LOAD_SQL = r"""
SELECT
  replace(regexp_replace(f[1], '^"(.*)"$', '\1'), '""', '"') AS "Country Name",
  replace(regexp_replace(f[2], '^"(.*)"$', '\1'), '""', '"') AS "Country Code",
  replace(regexp_replace(f[3], '^"(.*)"$', '\1'), '""', '"') AS "Year",
  replace(regexp_replace(f[4], '^"(.*)"$', '\1'), '""', '"') AS "Value"
FROM (SELECT regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS f
      FROM population_lines WHERE line_no > 1)
"""

BRONZE_POPULATION_SQL = """
SELECT "Country Name" AS country_name, "Country Code" AS country_code,
       CAST("Year" AS INTEGER) AS year, CAST("Value" AS BIGINT) AS population
FROM population_csv_load
WHERE "Year" IN ('2021', '2024') AND "Value" IS NOT NULL AND "Value" <> ''
"""
