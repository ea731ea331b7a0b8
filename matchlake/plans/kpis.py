"""KPI tables over the match fact: team records, standings, stadiums, tournaments.

Every KPI aggregates the fact first and joins the small result to its
dimensions afterwards, so the fact is shuffled only as partial aggregates.
Means and percentages are exact and rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.numeric import rounded_ratio
from matchlake.operators.copies import COPIES, count_rows, sum_rows
from matchlake.operators.records import RECORD_COLUMNS, match_sides, record
from matchlake.plans.gold import match_result



def standings_order() -> list:
    """Group ascending; points, goal difference and goals for descending; then name."""
    return [F.asc("group_name"), F.desc("points"), F.desc("goal_difference"),
            F.desc("goals_for"), F.asc("team_name")]


def _fact_sides(fact: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return match_sides(fact, F.col("home_team_id"), F.col("away_team_id"),
                       {c: F.col(c) for c in extra})


def team_stats(fact: DataFrame, teams: DataFrame) -> DataFrame:
    """Each team's record over all tournaments and rounds, with goals per match."""
    rec = record(_fact_sides(fact), ["team_id"])
    out = rec.join(teams.select("team_id", "team_name", "team_code"), "team_id", "inner")
    return out.select(
        "team_id", "team_name", "team_code", *RECORD_COLUMNS,
        rounded_ratio(F.col("goals_for"), F.col("matches_played"), 2).alias("avg_goals_per_match"),
    )


def team_record_by_tournament(fact: DataFrame, teams: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Each team's record kept apart per tournament."""
    rec = record(_fact_sides(fact, ("tournament_id",)), ["tournament_id", "team_id"])
    out = rec.join(tournaments.select("tournament_id", "tournament_name", "year"), "tournament_id") \
        .join(teams.select("team_id", "team_name", "team_code"), "team_id")
    return out.select(
        "tournament_name", "year", "team_id", "team_name", "team_code", *RECORD_COLUMNS,
        rounded_ratio(F.col("goals_for"), F.col("matches_played"), 2).alias("avg_goals_per_match"),
    )


def group_standings(fact: DataFrame, teams: DataFrame, groups: DataFrame) -> DataFrame:
    """Records per group and team for facts that carry a group, sorted as a table.

    Tournaments are not separated, and a knockout match counts in the group its
    home team's membership gave it.  Where matches still list their groups, records are first
    added up for each list, so that few rows are repeated for its groups.
    """
    if "group_ids" in fact.columns:
        once = fact.where(F.col("group_ids").isNotNull()).drop(COPIES)
        listed = record(_fact_sides(once, ("group_ids",)), ["group_ids", "team_id"])
        rec = listed.select(F.explode("group_ids").alias("group_id"), "team_id", *RECORD_COLUMNS) \
            .groupBy("group_id", "team_id").agg(*[F.sum(c).alias(c) for c in RECORD_COLUMNS])
    else:
        rec = record(_fact_sides(fact.where(F.col("group_id").isNotNull()), ("group_id",)), ["group_id", "team_id"])
    out = rec.join(teams.select("team_id", "team_name", "team_code"), "team_id") \
        .join(groups.select("group_id", "group_name"), "group_id")
    return out.select("group_name", "team_name", "team_code", *RECORD_COLUMNS) \
        .orderBy(*standings_order())


def group_standings_by_tournament(fact: DataFrame, teams: DataFrame, groups: DataFrame,
                                  tournaments: DataFrame) -> DataFrame:
    """Group standings with each tournament's groups kept apart."""
    grouped = fact.where(F.col("group_id").isNotNull())
    rec = record(_fact_sides(grouped, ("tournament_id", "group_id")),
                 ["tournament_id", "group_id", "team_id"])
    out = rec.join(teams.select("team_id", "team_name", "team_code"), "team_id") \
        .join(groups.select("group_id", "group_name"), "group_id") \
        .join(tournaments.select("tournament_id", "tournament_name", "year"), "tournament_id")
    return out.select("tournament_name", "year", "group_name", "team_name", "team_code",
                      *RECORD_COLUMNS) \
        .orderBy(F.asc("tournament_name"), *standings_order())


def group_standings_group_stage_only(all_matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Standings from group-stage matches only, each in the group its own label names.

    No membership lookup is used, so knockout matches and visiting teams never
    gain a row in another group.  Sides are keyed by exact team name.
    """
    staged = all_matches.where(F.col("group_name").isNotNull()).withColumn(
        "result", match_result(F.col("home_goals"), F.col("away_goals")))
    sides = match_sides(staged, F.col("home_team"), F.col("away_team"),
                        {"group_name": F.col("group_name")}, side_key="team_name")
    rec = record(sides, ["group_name", "team_name"])
    out = rec.join(teams.select("team_name", "team_code"), "team_name")
    return out.select("group_name", "team_name", "team_code", *RECORD_COLUMNS) \
        .orderBy(*standings_order())


def _stadium_measures(fact: DataFrame):
    r, goals = F.col("result"), F.col("total_goals")
    return [
        count_rows(fact).alias("matches_hosted"),
        sum_rows(fact, goals).alias("total_goals"),
        rounded_ratio(sum_rows(fact, goals), count_rows(fact, goals.isNotNull()), 2).alias("avg_goals_per_match"),
        count_rows(fact, r == "home_win").alias("home_wins"),
        count_rows(fact, r == "away_win").alias("away_wins"),
        count_rows(fact, r == "draw").alias("draws"),
    ]


STADIUM_COLUMNS = ("matches_hosted", "total_goals", "avg_goals_per_match", "home_wins",
                   "away_wins", "draws")


def stadium_stats(fact: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Matches hosted, goals, mean goals and outcome counts per stadium.

    A stadium hosting a large share of all matches costs nothing extra: each
    scan task folds its rows into one partial row per stadium.
    """
    agg = fact.groupBy("stadium_id").agg(*_stadium_measures(fact))
    out = agg.join(stadiums.select("stadium_id", "stadium_name"), "stadium_id")
    return out.select("stadium_id", "stadium_name", *STADIUM_COLUMNS)


def stadium_stats_by_tournament(fact: DataFrame, stadiums: DataFrame,
                                tournaments: DataFrame) -> DataFrame:
    """Stadium statistics kept apart per tournament."""
    agg = fact.groupBy("tournament_id", "stadium_id").agg(*_stadium_measures(fact))
    out = agg.join(tournaments.select("tournament_id", "tournament_name", "year"), "tournament_id") \
        .join(stadiums.select("stadium_id", "stadium_name"), "stadium_id")
    return out.select("tournament_name", "year", "stadium_id", "stadium_name", *STADIUM_COLUMNS)


def tournament_summary(fact: DataFrame, keys: tuple[str, ...] = ("tournament_id",)) -> DataFrame:
    """Matches, goals, mean and maximum goals, outcome counts and percentages."""
    r, goals = F.col("result"), F.col("total_goals")
    agg = fact.groupBy(*keys).agg(
        count_rows(fact).alias("total_matches"),
        sum_rows(fact, goals).alias("total_goals"),
        rounded_ratio(sum_rows(fact, goals), count_rows(fact, goals.isNotNull()), 2).alias("avg_goals_per_match"),
        F.max("total_goals").alias("max_goals_in_match"),
        count_rows(fact, r == "home_win").alias("total_home_wins"),
        count_rows(fact, r == "away_win").alias("total_away_wins"),
        count_rows(fact, r == "draw").alias("total_draws"),
    )
    pct = {f"{name}_pct": rounded_ratio(F.col(f"total_{count}"), F.col("total_matches"), 1,
                                        multiplier=100)
           for name, count in (("home_win", "home_wins"), ("away_win", "away_wins"),
                               ("draw", "draws"))}
    return agg.withColumns(pct)


def _record_sql(source: str, home_key: str, away_key: str, extra: list[str], keys: list[str]) -> str:
    ex = "".join(f"{c}, " for c in extra)
    k = ", ".join(keys)
    return f"""
  SELECT {k}, count(*) AS matches_played,
         count(*) FILTER (WHERE won) AS wins, count(*) FILTER (WHERE drew) AS draws,
         count(*) FILTER (WHERE lost) AS losses,
         coalesce(sum(gf), 0) AS goals_for, coalesce(sum(ga), 0) AS goals_against
  FROM (
    SELECT {ex}{home_key} AS side, home_goals AS gf, away_goals AS ga,
           result = 'home_win' AS won, result = 'draw' AS drew, result = 'away_win' AS lost
    FROM {source}
    UNION ALL
    SELECT {ex}{away_key}, away_goals, home_goals,
           result = 'away_win', result = 'draw', result = 'home_win'
    FROM {source}) s
  WHERE side IS NOT NULL
  GROUP BY {k}"""


_REC = ("CAST(r.matches_played AS BIGINT) AS matches_played, CAST(r.wins AS BIGINT) AS wins, "
        "CAST(r.draws AS BIGINT) AS draws, CAST(r.losses AS BIGINT) AS losses, "
        "CAST(r.goals_for AS BIGINT) AS goals_for, CAST(r.goals_against AS BIGINT) AS goals_against, "
        "CAST(r.goals_for - r.goals_against AS BIGINT) AS goal_difference, "
        "CAST(3 * r.wins + r.draws AS BIGINT) AS points")


def _round_sql(num: str, den: str, places: int, mult: int = 1) -> str:
    f = mult * 10 ** places
    return (f"CAST(CAST(CASE WHEN ({den}) > 0 THEN (2 * ({num}) * {f} + ({den})) // (2 * ({den})) END "
            f"AS DECIMAL(38,0)) / {10 ** places} AS DECIMAL(20,{places}))")


KPI_TEAM_STATS_SQL = f"""
SELECT d.team_id, d.team_name, d.team_code, {_REC},
       {_round_sql('r.goals_for', 'r.matches_played', 2)} AS avg_goals_per_match
FROM ({_record_sql('gold_fct_matches', 'home_team_id', 'away_team_id', [], ['side'])}) r
JOIN gold_dim_teams d ON d.team_id = r.side
"""

TEAM_RECORD_BY_TOURNAMENT_SQL = f"""
SELECT t.tournament_name, t.year, d.team_id, d.team_name, d.team_code, {_REC},
       {_round_sql('r.goals_for', 'r.matches_played', 2)} AS avg_goals_per_match
FROM ({_record_sql('gold_fct_matches', 'home_team_id', 'away_team_id', ['tournament_id'],
                   ['tournament_id', 'side'])}) r
JOIN gold_dim_teams d ON d.team_id = r.side
JOIN gold_dim_tournaments t ON t.tournament_id = r.tournament_id
"""

KPI_GROUP_STANDINGS_SQL = f"""
SELECT g.group_name, d.team_name, d.team_code, {_REC}
FROM ({_record_sql('(SELECT * FROM gold_fct_matches WHERE group_id IS NOT NULL)',
                   'home_team_id', 'away_team_id', ['group_id'], ['group_id', 'side'])}) r
JOIN gold_dim_teams d ON d.team_id = r.side
JOIN gold_dim_groups g ON g.group_id = r.group_id
ORDER BY g.group_name, points DESC, goal_difference DESC, goals_for DESC, d.team_name
"""

KPI_GROUP_STANDINGS_BY_TOURNAMENT_SQL = f"""
SELECT t.tournament_name, t.year, g.group_name, d.team_name, d.team_code, {_REC}
FROM ({_record_sql('(SELECT * FROM gold_fct_matches WHERE group_id IS NOT NULL)',
                   'home_team_id', 'away_team_id', ['tournament_id', 'group_id'],
                   ['tournament_id', 'group_id', 'side'])}) r
JOIN gold_dim_teams d ON d.team_id = r.side
JOIN gold_dim_groups g ON g.group_id = r.group_id
JOIN gold_dim_tournaments t ON t.tournament_id = r.tournament_id
ORDER BY t.tournament_name, g.group_name, points DESC, goal_difference DESC, goals_for DESC,
         d.team_name
"""

KPI_GROUP_STANDINGS_GROUP_STAGE_ONLY_SQL = f"""
SELECT r.group_name, r.side AS team_name, d.team_code, {_REC}
FROM ({_record_sql('''(SELECT *, CASE WHEN home_goals > away_goals THEN 'home_win'
                                     WHEN home_goals < away_goals THEN 'away_win'
                                     ELSE 'draw' END AS result
                      FROM bronze_all_matches WHERE group_name IS NOT NULL)''',
                   'home_team', 'away_team', ['group_name'], ['group_name', 'side'])}) r
JOIN gold_dim_teams d ON d.team_name = r.side
ORDER BY r.group_name, points DESC, goal_difference DESC, goals_for DESC, r.side
"""

_STADIUM_SQL = f"""CAST(count(*) AS BIGINT) AS matches_hosted,
       CAST(sum(total_goals) AS BIGINT) AS total_goals,
       {_round_sql('sum(total_goals)', 'count(total_goals)', 2)} AS avg_goals_per_match,
       CAST(count(*) FILTER (WHERE result = 'home_win') AS BIGINT) AS home_wins,
       CAST(count(*) FILTER (WHERE result = 'away_win') AS BIGINT) AS away_wins,
       CAST(count(*) FILTER (WHERE result = 'draw') AS BIGINT) AS draws"""

KPI_STADIUM_STATS_SQL = f"""
SELECT s.stadium_id, s.stadium_name, a.* EXCLUDE (stadium_id)
FROM (SELECT stadium_id, {_STADIUM_SQL} FROM gold_fct_matches GROUP BY stadium_id) a
JOIN gold_dim_stadiums s ON s.stadium_id = a.stadium_id
"""

STADIUM_STATS_BY_TOURNAMENT_SQL = f"""
SELECT t.tournament_name, t.year, s.stadium_id, s.stadium_name,
       a.* EXCLUDE (tournament_id, stadium_id)
FROM (SELECT tournament_id, stadium_id, {_STADIUM_SQL}
      FROM gold_fct_matches GROUP BY tournament_id, stadium_id) a
JOIN gold_dim_tournaments t ON t.tournament_id = a.tournament_id
JOIN gold_dim_stadiums s ON s.stadium_id = a.stadium_id
"""


def tournament_summary_sql(source: str, keys: str) -> str:
    return f"""
SELECT {keys}, CAST(count(*) AS BIGINT) AS total_matches,
       CAST(sum(total_goals) AS BIGINT) AS total_goals,
       {_round_sql('sum(total_goals)', 'count(total_goals)', 2)} AS avg_goals_per_match,
       max(total_goals) AS max_goals_in_match,
       CAST(count(*) FILTER (WHERE result = 'home_win') AS BIGINT) AS total_home_wins,
       CAST(count(*) FILTER (WHERE result = 'away_win') AS BIGINT) AS total_away_wins,
       CAST(count(*) FILTER (WHERE result = 'draw') AS BIGINT) AS total_draws,
       {_round_sql("count(*) FILTER (WHERE result = 'home_win')", 'count(*)', 1, 100)} AS home_win_pct,
       {_round_sql("count(*) FILTER (WHERE result = 'away_win')", 'count(*)', 1, 100)} AS away_win_pct,
       {_round_sql("count(*) FILTER (WHERE result = 'draw')", 'count(*)', 1, 100)} AS draw_pct
FROM {source} GROUP BY {keys}
"""


KPI_TOURNAMENT_SUMMARY_SQL = tournament_summary_sql("gold_fct_matches", "tournament_id")
