"""Measures, report queries and audits over the star schema.

Report queries are fixed slices of the star (see `operators.measures`): a
grouping, a filter and a few measures.  The visiting-team reports reach teams
through the away side, the relationship the published report keeps active.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.lookups import population_country_code, population_share
from matchlake.functions.numeric import rounded_ratio
from matchlake.operators.copies import COPIES, count_rows
from matchlake.operators.joins import bounded
from matchlake.operators.measures import (
    MEASURE_NAMES,
    Dimension,
    resolves,
    role_dimension,
    star_slice,
)
from matchlake.operators.records import RECORD_COLUMNS

# The saved selection of the audit page's origin selector.
SELECTED_ORIGIN = "mongodb"


def star_dimensions(w, team_role: str = "away") -> dict[str, Dimension]:
    """The star's dimensions, with the team dimension reached through `team_role`."""
    return {
        "tournaments": Dimension(w.gold_dim_tournaments, "tournament_id", "tournament_id"),
        "groups": Dimension(w.gold_dim_groups, "group_id", "group_id"),
        "stadiums": Dimension(w.gold_dim_stadiums, "stadium_id", "stadium_id"),
        "dates": Dimension(w.gold_dim_date, "date_id", "date_id"),
        "teams": role_dimension(w.gold_dim_teams, team_role),
    }


def slice_star(w, by: list[str], measures=MEASURE_NAMES, team_role: str = "away",
               **kwargs) -> DataFrame:
    """Generic star query over a Warehouse `w`; see `operators.measures.star_slice`.

    Matches are repeated for their groups only where the query asks for groups.
    """
    attributes = [*by, *kwargs.get("filter_attributes", ())]
    counted = w.counted_fct_matches
    by_group = any(a == "group_id" or a.startswith("groups.") for a in attributes) \
        or not all(resolves(counted, c) for c in kwargs.get("filters") or [])
    return star_slice(w.gold_fct_matches if by_group else counted, star_dimensions(w, team_role), by, measures,
                      max_broadcast_rows=w.max_broadcast_rows, **kwargs)


# measures --------------------------------------------------------------------

def star_measures(w) -> DataFrame:
    return slice_star(w, [])


def measures_by_tournament(w) -> DataFrame:
    return slice_star(w, ["tournaments.tournament_name", "tournaments.year"])


def measures_by_weekday(w) -> DataFrame:
    return slice_star(w, ["dates.weekday"])


def measures_by_round(w) -> DataFrame:
    return slice_star(w, ["round_number"])


def goals_by_kickoff_hour(w) -> DataFrame:
    return slice_star(w, ["match_hour"])


def measures_by_team_role(w) -> DataFrame:
    """The measures per team name, once through each side of the match.

    Each fact row is read once and turned into one row per role, so both roles
    come from a single scan of the fact and a single aggregate.
    """
    fact = w.counted_fct_matches
    roles = fact.select(
        F.inline(F.array(F.struct(F.lit("home").alias("team_role"), F.col("home_team_id").alias("role_team_id")),
                         F.struct(F.lit("away").alias("team_role"), F.col("away_team_id").alias("role_team_id")))),
        "total_goals", "result", COPIES)
    return star_slice(roles, {"teams": Dimension(w.gold_dim_teams, "team_id", "role_team_id")},
                      ["team_role", "teams.team_name"], MEASURE_NAMES,
                      max_broadcast_rows=w.max_broadcast_rows)


def measures_under_result_filter(w, result: str = "draw") -> DataFrame:
    """Measures per tournament under an outer filter on the result.

    Matches and goals count only rows with that result; the outcome counts
    replace the filter and count every row of the tournament.
    """
    return slice_star(w, ["tournaments.tournament_name", "tournaments.year"],
                      result_filter=F.col("result") == result)


# report queries --------------------------------------------------------------

def goals_by_group(w) -> DataFrame:
    return slice_star(w, ["groups.group_name"], ["total_goals"], drop_empty=True) \
        .orderBy(F.desc("total_goals"), F.asc("group_name"))


def goals_by_visiting_team(w) -> DataFrame:
    return slice_star(w, ["teams.team_name"], ["home_goals", "away_goals"], drop_empty=True) \
        .orderBy(F.desc("home_goals"), F.asc("team_name"))


def goals_by_weekday(w) -> DataFrame:
    return slice_star(w, ["dates.weekday"], ["total_goals"], drop_empty=True) \
        .orderBy(F.desc("total_goals"), F.asc("weekday"))


def _match_days(w, count) -> DataFrame:
    fact = w.counted_fct_matches
    names = w.gold_dim_tournaments.select(F.col("tournament_id").alias("_t"),
                                          "tournament_name").distinct()
    joined = fact.join(bounded(names, w.max_broadcast_rows), F.col("tournament_id") == F.col("_t"), "left")
    return joined.groupBy("result", "tournament_name").agg(count(F.col("date_id")).alias("days"))


def match_days_by_result(w) -> DataFrame:
    """Distinct dates of play per result and tournament: dates, not matches."""
    days = _match_days(w, F.count_distinct).where(F.col("days") > 0)
    return days.select("result", "tournament_name", F.col("days").alias("match_days")) \
        .orderBy(F.desc("match_days"), F.asc("result"), F.asc("tournament_name"))


def approx_match_days_by_result(w, relative_sd: float = 0.01) -> DataFrame:
    """The same counts from a HyperLogLog++ sketch, for facts too large to count exactly.

    The sketch merges map-side, so no task ever holds a group's distinct dates.
    """
    days = _match_days(w, lambda c: F.approx_count_distinct(c, relative_sd))
    return days.where(F.col("days") > 0).select(
        "result", "tournament_name", F.col("days").cast("double").alias("match_days_estimate"))


def origin_selector(w, selected: str = SELECTED_ORIGIN) -> DataFrame:
    origins = w.counted_fct_matches.select("data_origin").distinct()
    return origins.select("data_origin",
                          F.coalesce(F.col("data_origin") == selected, F.lit(False)).alias("selected"))


def origin_audit_by_team(w, selected: str = SELECTED_ORIGIN) -> DataFrame:
    return slice_star(w, ["data_origin", "teams.team_name"], ["total_goals", "home_goals"],
                      filters=[F.col("data_origin") == selected], drop_empty=True)


def origin_audit_by_stadium(w, selected: str = SELECTED_ORIGIN) -> DataFrame:
    return slice_star(w, ["stadiums.stadium_name", "data_origin"], ["away_goals", "home_goals"],
                      filters=[F.col("data_origin") == selected], drop_empty=True)


# cross filters and default sums ------------------------------------------------

def cross_filter_teams(w, origin: str = SELECTED_ORIGIN) -> DataFrame:
    """Teams reached, through the away side, by facts of one data origin."""
    keys = w.counted_fct_matches.where(F.col("data_origin") == origin) \
        .select(F.col("away_team_id").alias("team_id")).distinct()
    return w.gold_dim_teams.join(keys, "team_id", "left_semi")


def cross_filter_dates(w, result: str = "home_win") -> DataFrame:
    """Dates of play that carry at least one fact with the given result."""
    keys = w.counted_fct_matches.where(F.col("result") == result).select("date_id").distinct()
    return w.gold_dim_date.join(keys, "date_id", "left_semi")


def default_sums_by_tournament(w) -> DataFrame:
    """Sums of the fact's numeric columns per tournament name."""
    fact = w.gold_fct_matches
    names = w.gold_dim_tournaments.select(F.col("tournament_id").alias("_t"),
                                          "tournament_name").distinct()
    joined = fact.join(bounded(names, w.max_broadcast_rows),
                       F.col("tournament_id") == F.col("_t"), "left")
    cols = ("match_number", "match_hour", "home_goals", "away_goals", "total_goals")
    return joined.groupBy("tournament_name").agg(
        *[F.sum(F.col(c).cast("bigint")).alias(c) for c in cols])


def kpi_default_sums(w) -> DataFrame:
    """Sums of every team-statistics column over all its rows."""
    stats = w.kpi_team_stats
    return stats.agg(*[F.sum(c).alias(c) for c in RECORD_COLUMNS],
                     F.sum("avg_goals_per_match").alias("avg_goals_per_match"))


# audits --------------------------------------------------------------------------

def kpi_invariants(w) -> DataFrame:
    """Whether the team statistics balance, as (invariant, left, right, holds) rows."""
    def metric(name: str, value) -> "F.Column":
        return F.struct(F.lit(name).alias("metric"), value.cast("bigint").alias("value"))

    sums = w.kpi_team_stats.select(F.inline(F.array(
        metric("wins", F.col("wins")), metric("losses", F.col("losses")),
        metric("goals_for", F.col("goals_for")), metric("goals_against", F.col("goals_against")),
        metric("played", F.col("matches_played")),
        metric("outcomes", F.col("wins") + F.col("draws") + F.col("losses")),
    )))
    sides = w.counted_fct_matches.agg((2 * count_rows(w.counted_fct_matches)).alias("value")).select(F.lit("sides").alias("metric"), "value")
    totals = sums.unionByName(sides).groupBy().pivot(
        "metric", ["wins", "losses", "goals_for", "goals_against", "played", "outcomes", "sides"]
    ).agg(F.sum("value"))
    def pair(name: str, left: str, right: str) -> "F.Column":
        return F.struct(F.lit(name).alias("invariant"), F.col(left).alias("l_"),
                        F.col(right).alias("r_"))

    pairs = F.array(
        pair("wins_equal_losses", "wins", "losses"),
        pair("goals_for_equal_against", "goals_for", "goals_against"),
        pair("played_equals_outcomes", "played", "outcomes"),
        pair("appearances_twice_matches", "played", "sides"),
    )
    out = totals.select(F.inline(pairs))
    return out.select("invariant", F.col("l_").cast("bigint").alias("left_value"),
                      F.col("r_").cast("bigint").alias("right_value"),
                      F.coalesce(F.col("l_") == F.col("r_"), F.lit(False)).alias("holds"))


def duplicate_match_ids(w) -> DataFrame:
    fact = w.gold_fct_matches.where(F.col("match_id").isNotNull())
    return fact.groupBy("match_id").agg(F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") > 1)


def unseeded_teams(w) -> DataFrame:
    """Teams with no seed code and how many sides of the bronze matches carry the name."""
    sides = w.bronze_all_matches.select(F.explode(F.array("home_team", "away_team")).alias("n")) \
        .groupBy("n").agg(F.count(F.lit(1)).alias("appearances"))
    missing = w.silver_teams.where(F.col("team_code").isNull()).select("team_name")
    joined = missing.join(sides, missing["team_name"].eqNullSafe(sides["n"]), "left")
    return joined.select("team_name", F.coalesce("appearances", F.lit(0)).cast("bigint")
                         .alias("appearances"))


def population_by_team(w) -> DataFrame:
    """Apportioned population of each coded team for each tournament year."""
    pop = w.bronze_population.groupBy("country_code", "year").agg(
        F.sum("population").alias("s"), F.count("population").alias("k"))
    seed = w.team_codes.where(F.col("team_code").isNotNull()).select(
        "team_name", "team_code",
        population_country_code(F.col("team_code")).alias("_code"),
        population_share(F.col("team_code")).alias("_share"))
    joined = seed.join(bounded(pop, w.max_broadcast_rows), F.col("_code") == F.col("country_code"))
    value = rounded_ratio(F.col("s") * F.col("_share") * F.lit(1000), F.col("k") * F.lit(1000), 0)
    return joined.select("team_name", "team_code", "year", value.cast("bigint").alias("population"))


# reference SQL ---------------------------------------------------------------

def _measures_sql(keys: str, source: str, where: str = "", draw_only: bool = False) -> str:
    cond = "result = 'draw'" if draw_only else "TRUE"
    group = f"GROUP BY {keys}" if keys else ""
    sel = f"{keys}, " if keys else ""
    return f"""
SELECT {sel}CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS total_matches,
       CAST(sum(total_goals) FILTER (WHERE {cond}) AS BIGINT) AS total_goals,
       CAST(avg(total_goals) FILTER (WHERE {cond}) AS DOUBLE) AS avg_goals_per_match,
       CAST(count(*) FILTER (WHERE result = 'home_win') AS BIGINT) AS home_wins,
       CAST(count(*) FILTER (WHERE result = 'away_win') AS BIGINT) AS away_wins,
       CAST(count(*) FILTER (WHERE result = 'draw') AS BIGINT) AS draws,
       coalesce(count(*) FILTER (WHERE result = 'home_win')
                / nullif(count(*) FILTER (WHERE {cond}), 0), 0.0) AS home_win_rate,
       coalesce(count(*) FILTER (WHERE result = 'away_win')
                / nullif(count(*) FILTER (WHERE {cond}), 0), 0.0) AS away_win_rate,
       coalesce(count(*) FILTER (WHERE result = 'draw')
                / nullif(count(*) FILTER (WHERE {cond}), 0), 0.0) AS draw_rate
FROM {source} {where} {group}
"""


_BY_TOURNAMENT = """(SELECT f.*, t.tournament_name, t.year FROM gold_fct_matches f
  LEFT JOIN (SELECT DISTINCT tournament_id, tournament_name, year FROM gold_dim_tournaments) t
  ON t.tournament_id = f.tournament_id)"""
_BY_WEEKDAY = """(SELECT f.*, d.weekday FROM gold_fct_matches f
  LEFT JOIN (SELECT DISTINCT date_id, weekday FROM gold_dim_date) d ON d.date_id = f.date_id)"""


def _by_team(role: str) -> str:
    return f"""(SELECT f.*, t.team_name FROM gold_fct_matches f
  LEFT JOIN (SELECT DISTINCT team_id, team_name FROM gold_dim_teams) t
  ON t.team_id = f.{role}_team_id)"""


_BY_GROUP = """(SELECT f.*, g.group_name FROM gold_fct_matches f
  LEFT JOIN (SELECT DISTINCT group_id, group_name FROM gold_dim_groups) g
  ON g.group_id = f.group_id)"""
_BY_STADIUM = """(SELECT f.*, s.stadium_name FROM gold_fct_matches f
  LEFT JOIN (SELECT DISTINCT stadium_id, stadium_name FROM gold_dim_stadiums) s
  ON s.stadium_id = f.stadium_id)"""

REPORT_SQL = {
    "star_measures": _measures_sql("", "gold_fct_matches"),
    "measures_by_tournament": _measures_sql("tournament_name, year", _BY_TOURNAMENT),
    "measures_by_weekday": _measures_sql("weekday", _BY_WEEKDAY),
    "measures_by_round": _measures_sql("round_number", "gold_fct_matches"),
    "goals_by_kickoff_hour": _measures_sql("match_hour", "gold_fct_matches"),
    "measures_by_team_role": (
        "SELECT 'home' AS team_role, * FROM (" + _measures_sql("team_name", _by_team("home"))
        + ") UNION ALL SELECT 'away', * FROM (" + _measures_sql("team_name", _by_team("away")) + ")"),
    "measures_under_result_filter": _measures_sql("tournament_name, year", _BY_TOURNAMENT,
                                                  draw_only=True),
    "report_goals_by_group": f"""
SELECT group_name, CAST(sum(total_goals) AS BIGINT) AS total_goals FROM {_BY_GROUP}
GROUP BY group_name HAVING sum(total_goals) IS NOT NULL
ORDER BY total_goals DESC, group_name""",
    "report_goals_by_visiting_team": f"""
SELECT team_name, CAST(sum(home_goals) AS BIGINT) AS home_goals,
       CAST(sum(away_goals) AS BIGINT) AS away_goals FROM {_by_team('away')}
GROUP BY team_name HAVING sum(home_goals) IS NOT NULL OR sum(away_goals) IS NOT NULL
ORDER BY home_goals DESC, team_name""",
    "report_goals_by_weekday": f"""
SELECT weekday, CAST(sum(total_goals) AS BIGINT) AS total_goals FROM {_BY_WEEKDAY}
GROUP BY weekday HAVING sum(total_goals) IS NOT NULL
ORDER BY total_goals DESC, weekday""",
    "report_match_days_by_result": f"""
SELECT result, tournament_name, CAST(count(DISTINCT date_id) FILTER (WHERE weekday IS NOT NULL)
       AS BIGINT) AS match_days
FROM (SELECT f.*, d.weekday, t.tournament_name FROM gold_fct_matches f
      LEFT JOIN (SELECT DISTINCT date_id, weekday FROM gold_dim_date) d ON d.date_id = f.date_id
      LEFT JOIN (SELECT DISTINCT tournament_id, tournament_name FROM gold_dim_tournaments) t
        ON t.tournament_id = f.tournament_id)
GROUP BY result, tournament_name
HAVING count(DISTINCT date_id) FILTER (WHERE weekday IS NOT NULL) > 0
ORDER BY match_days DESC, result, tournament_name""",
    "report_origin_selector": """
SELECT data_origin, coalesce(data_origin = 'mongodb', FALSE) AS selected
FROM (SELECT DISTINCT data_origin FROM gold_fct_matches)""",
    "report_origin_audit_by_team": f"""
SELECT data_origin, team_name, CAST(sum(total_goals) AS BIGINT) AS total_goals,
       CAST(sum(home_goals) AS BIGINT) AS home_goals
FROM {_by_team('away')} WHERE data_origin = 'mongodb'
GROUP BY data_origin, team_name
HAVING sum(total_goals) IS NOT NULL OR sum(home_goals) IS NOT NULL""",
    "report_origin_audit_by_stadium": f"""
SELECT stadium_name, data_origin, CAST(sum(away_goals) AS BIGINT) AS away_goals,
       CAST(sum(home_goals) AS BIGINT) AS home_goals
FROM {_BY_STADIUM} WHERE data_origin = 'mongodb'
GROUP BY stadium_name, data_origin
HAVING sum(away_goals) IS NOT NULL OR sum(home_goals) IS NOT NULL""",
    "cross_filter_teams": """
SELECT * FROM gold_dim_teams WHERE team_id IN (
  SELECT away_team_id FROM gold_fct_matches WHERE data_origin = 'mongodb')""",
    "cross_filter_dates": """
SELECT * FROM gold_dim_date WHERE date_id IN (
  SELECT date_id FROM gold_fct_matches WHERE result = 'home_win')""",
    "default_sums_by_tournament": f"""
SELECT tournament_name, CAST(sum(match_number) AS BIGINT) AS match_number,
       CAST(sum(match_hour) AS BIGINT) AS match_hour, CAST(sum(home_goals) AS BIGINT) AS home_goals,
       CAST(sum(away_goals) AS BIGINT) AS away_goals, CAST(sum(total_goals) AS BIGINT) AS total_goals
FROM {_BY_TOURNAMENT} GROUP BY tournament_name""",
    "kpi_default_sums": """
SELECT CAST(sum(matches_played) AS BIGINT) AS matches_played, CAST(sum(wins) AS BIGINT) AS wins,
       CAST(sum(draws) AS BIGINT) AS draws, CAST(sum(losses) AS BIGINT) AS losses,
       CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against,
       CAST(sum(goal_difference) AS BIGINT) AS goal_difference, CAST(sum(points) AS BIGINT) AS points,
       CAST(sum(avg_goals_per_match) AS DECIMAL(30,2)) AS avg_goals_per_match
FROM kpi_team_stats""",
    "kpi_invariants": """
WITH s AS (SELECT sum(wins) AS w, sum(losses) AS l, sum(goals_for) AS gf, sum(goals_against) AS ga,
                  sum(matches_played) AS mp, sum(wins + draws + losses) AS o FROM kpi_team_stats),
     n AS (SELECT 2 * count(*) AS twice FROM gold_fct_matches)
SELECT invariant, CAST(l AS BIGINT) AS left_value, CAST(r AS BIGINT) AS right_value,
       coalesce(l = r, FALSE) AS holds
FROM (SELECT 'wins_equal_losses' AS invariant, w AS l, l AS r FROM s
      UNION ALL SELECT 'goals_for_equal_against', gf, ga FROM s
      UNION ALL SELECT 'played_equals_outcomes', mp, o FROM s
      UNION ALL SELECT 'appearances_twice_matches', mp, twice FROM s, n)""",
    "duplicate_match_ids": """
SELECT match_id, CAST(count(*) AS BIGINT) AS copies FROM gold_fct_matches
WHERE match_id IS NOT NULL GROUP BY match_id HAVING count(*) > 1""",
    "unseeded_teams": """
SELECT t.team_name, CAST(coalesce(a.n, 0) AS BIGINT) AS appearances
FROM (SELECT team_name FROM silver_teams WHERE team_code IS NULL) t
LEFT JOIN (SELECT name, count(*) AS n FROM (
             SELECT home_team AS name FROM bronze_all_matches
             UNION ALL SELECT away_team FROM bronze_all_matches) GROUP BY name) a
  ON a.name IS NOT DISTINCT FROM t.team_name""",
    "population_by_team": """
SELECT c.team_name, c.team_code, p.year,
       CAST((2 * p.s * c.share + 1000 * p.k) // (2000 * p.k) AS BIGINT) AS population
FROM (SELECT team_name, team_code,
             CASE team_code WHEN 'ENG' THEN 'GBR' WHEN 'SCO' THEN 'GBR' WHEN 'WAL' THEN 'GBR'
               WHEN 'GER' THEN 'DEU' WHEN 'NED' THEN 'NLD' WHEN 'POR' THEN 'PRT'
               WHEN 'SUI' THEN 'CHE' WHEN 'CRO' THEN 'HRV' WHEN 'DEN' THEN 'DNK'
               ELSE team_code END AS code,
             CASE team_code WHEN 'ENG' THEN 850 WHEN 'SCO' THEN 80 WHEN 'WAL' THEN 45
               ELSE 1000 END AS share
      FROM team_codes WHERE team_code IS NOT NULL) c
JOIN (SELECT country_code, year, sum(population) AS s, count(population) AS k
      FROM bronze_population GROUP BY country_code, year) p ON p.country_code = c.code""",
}


# feed reconciliation and a generic slice ----------------------------------------

def cross_feed_tournament_counts(w) -> DataFrame:
    """Rows per tournament label in each raw feed, and how many the bronze filters keep.

    The flat feed is labelled by the first four-digit run of its raw date, the
    documents by their name; both are single scans with a tiny aggregate.
    """
    from matchlake.plans.bronze import flat_feed_filter
    from matchlake.sources.documents import match_elements

    s = w.settings
    flat = w.sources.match_feed.select(
        F.regexp_substr(F.col("match_date"), F.lit(r"\d{4}")).alias("label"),
        F.coalesce(flat_feed_filter(F.col("match_date"), s.flat_year), F.lit(False)).alias("kept"))
    docs = match_elements(w.sources.cup_documents).select(
        F.col("name").alias("label"),
        F.coalesce(F.col("name") == s.document_tournament, F.lit(False)).alias("kept"))
    counted = [df.groupBy("label").agg(F.count(F.lit(1)).alias("rows"),
                                       F.count_if("kept").alias("kept_rows"))
               .select(F.lit(feed).alias("feed"), "label", "rows", "kept_rows")
               for feed, df in (("flat", flat), ("document", docs))]
    return counted[0].unionByName(counted[1])


def star_slice_generic(w) -> DataFrame:
    """An example slice: all measures per tournament and home team code, weekends only."""
    return slice_star(w, ["tournaments.tournament_name", "teams.team_code"], team_role="home",
                      filters=[F.col("weekday").isin("Saturday", "Sunday")],
                      filter_attributes=["dates.weekday"])


REPORT_SQL["cross_feed_tournament_counts"] = r"""
SELECT 'flat' AS feed, regexp_extract(match_date, '\d{4}') AS label, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE contains(match_date, '/2021 ')) AS BIGINT) AS kept_rows
FROM match_feed GROUP BY 2
UNION ALL
SELECT 'document', name, CAST(sum(n) AS BIGINT),
       CAST(coalesce(sum(n) FILTER (WHERE name = 'Euro 2024'), 0) AS BIGINT)
FROM (SELECT CAST(doc AS JSON) ->> 'name' AS name,
             coalesce(json_array_length(CAST(doc AS JSON) -> 'matches'), 0) AS n
      FROM cup_documents)
GROUP BY name HAVING sum(n) > 0
"""

REPORT_SQL["star_slice_generic"] = _measures_sql(
    "tournament_name, team_code",
    """(SELECT f.*, t.tournament_name, h.team_code, d.weekday FROM gold_fct_matches f
  LEFT JOIN (SELECT DISTINCT tournament_id, tournament_name FROM gold_dim_tournaments) t
    ON t.tournament_id = f.tournament_id
  LEFT JOIN (SELECT DISTINCT team_id, team_code FROM gold_dim_teams) h ON h.team_id = f.home_team_id
  LEFT JOIN (SELECT DISTINCT date_id, weekday FROM gold_dim_date) d ON d.date_id = f.date_id)""",
    where="WHERE weekday IN ('Saturday', 'Sunday')")
