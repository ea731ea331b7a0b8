"""Silver layer: entities with hashed ids, the membership bridge and keyed matches.

Entities are distinct values of the bronze matches.  Spark computes each with a
partial aggregate in every scan task, so only one row per distinct value per
task crosses the shuffle, however many rows share a value.  Keyed matches take
their ids from lookups against those small entities, broadcast after a size
check, so the match table itself is never shuffled to be keyed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.keys import surrogate_key
from matchlake.functions.lookups import population_country_code, population_share
from matchlake.functions.numeric import rounded_ratio
from matchlake.operators.copies import COPIES
from matchlake.operators.joins import DEFAULT_BROADCAST_ROWS, bounded, fits_broadcast

MATCH_COLUMNS = ("match_id", "match_number", "round_number", "match_date", "stadium_id", "home_team_id", "away_team_id",
                 "tournament_id", "group_id", "home_goals", "away_goals", "data_origin")


def distinct_sides(all_matches: DataFrame) -> DataFrame:
    """The matches' distinct tournaments, groups and teams: a row for each team of a group, as both sides of a match.

    Tournaments, groups, teams and memberships are the same from these rows as from all matches.
    """
    sides = all_matches.select("tournament_name", "tournament_year", "group_name",
                               F.explode(F.array("home_team", "away_team")).alias("home_team")).distinct()
    return sides.withColumn("away_team", F.col("home_team"))


def tournaments(all_matches: DataFrame) -> DataFrame:
    """One row per distinct (tournament_name, tournament_year), keyed on both."""
    pairs = all_matches.select("tournament_name", "tournament_year").distinct()
    return pairs.select(
        surrogate_key("tournament_name", "tournament_year").alias("tournament_id"),
        "tournament_name",
        F.col("tournament_year").alias("year"),
    )


def groups(all_matches: DataFrame) -> DataFrame:
    """Distinct non-NULL group labels, shared by all tournaments."""
    names = all_matches.where(F.col("group_name").isNotNull()).select("group_name").distinct()
    return names.select(surrogate_key("group_name").alias("group_id"), "group_name")


def stadiums(all_matches: DataFrame) -> DataFrame:
    """Distinct non-NULL locations, compared byte for byte ('' is a stadium)."""
    names = all_matches.where(F.col("location").isNotNull()).select("location").distinct()
    return names.select(surrogate_key("location").alias("stadium_id"),
                        F.col("location").alias("stadium_name"))


def team_names(all_matches: DataFrame) -> DataFrame:
    """Distinct names over both sides of every match; NULL counts as one name."""
    return all_matches.select(
        F.explode(F.array("home_team", "away_team")).alias("team_name")).distinct()


def teams(all_matches: DataFrame, team_codes: DataFrame, population: DataFrame,
          country_codes: dict | None = None, shares: dict | None = None,
          max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Teams with their seed code and apportioned mean population.

    A name listed k times in the seed gives k rows.  population_avg is, per
    team, the exact mean of the population rows of all its codes (after the
    country-code crosswalk) times the largest share among its codes, rounded
    half away from zero; every row of a team carries the same value.
    """
    seed = team_codes.select("team_name", "team_code")
    coded = team_names(all_matches).join(bounded(seed, max_broadcast_rows), "team_name", "left") \
        .select(surrogate_key("team_name").alias("team_id"), "team_name", "team_code")

    by_country = population.groupBy("country_code").agg(
        F.sum("population").alias("pop_sum"), F.count("population").alias("pop_rows"))
    per_code = coded.select(
        "team_id",
        population_country_code(F.col("team_code"), country_codes).alias("pop_code"),
        population_share(F.col("team_code"), shares).alias("share"),
    )
    joined = per_code.join(bounded(by_country, max_broadcast_rows),
                           per_code["pop_code"] == by_country["country_code"], "left")
    per_team = joined.groupBy("team_id").agg(
        F.sum("pop_sum").alias("pop_sum"), F.sum("pop_rows").alias("pop_rows"),
        F.max("share").alias("share"))
    # mean * share = (sum * share * 1000) / (rows * 1000): shares have three places.
    avg = rounded_ratio((F.col("pop_sum") * F.col("share") * F.lit(1000)),
                        F.col("pop_rows") * F.lit(1000), 0).cast("bigint")
    pop_avg = per_team.select("team_id", avg.alias("population_avg"))
    return coded.join(pop_avg, "team_id", "left") \
        .select("team_id", "team_name", "team_code", "population_avg")


def team_groups(all_matches: DataFrame) -> DataFrame:
    """Membership bridge: both sides of each group-stage match, one row per distinct tuple.

    Ids are computed from the natural keys, not looked up, and a team seen in
    two groups of one tournament has two rows.
    """
    sides = all_matches.where(F.col("group_name").isNotNull()).select(
        "tournament_name", "tournament_year", "group_name",
        F.explode(F.array("home_team", "away_team")).alias("team_name"))
    return sides.distinct().select(
        surrogate_key("team_name", "group_name", "tournament_year").alias("team_group_id"),
        surrogate_key("team_name").alias("team_id"),
        surrogate_key("group_name").alias("group_id"),
        surrogate_key("tournament_name", "tournament_year").alias("tournament_id"),
    )


def keyed_matches(all_matches: DataFrame, tournaments_df: DataFrame, stadiums_df: DataFrame,
                  teams_df: DataFrame, team_groups_df: DataFrame,
                  max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Key each bronze match and attach dimension ids by exact-equality lookups.

    A NULL value never matches and a miss leaves NULL.  A lookup that matches k rows repeats
    the match k times, except for its groups: `group_ids` lists those of the home team in the
    match's tournament, and `with_groups` makes a row of each.
    """
    def hinted(dim: DataFrame):
        small = fits_broadcast(dim, max_broadcast_rows)
        return lambda df: F.broadcast(df) if small else df

    on_tournaments, on_stadiums = hinted(tournaments_df), hinted(stadiums_df)
    on_teams, on_bridge = hinted(teams_df), hinted(team_groups_df)
    t = on_tournaments(tournaments_df.select(
        "tournament_id", F.col("tournament_name").alias("_t_name"), F.col("year").alias("_t_year")))
    s = on_stadiums(stadiums_df.select("stadium_id", F.col("stadium_name").alias("_s_name")))
    home = on_teams(teams_df.select(F.col("team_id").alias("home_team_id"),
                                    F.col("team_name").alias("_h_name")))
    away = on_teams(teams_df.select(F.col("team_id").alias("away_team_id"),
                                    F.col("team_name").alias("_a_name")))
    bridge = on_bridge(team_groups_df.groupBy(F.col("team_id").alias("_g_team"), F.col("tournament_id").alias("_g_tour"))
                       .agg(F.collect_list("group_id").alias("group_ids")))

    keyed = all_matches.withColumn("match_id", surrogate_key(
        "tournament_year", "match_number", "home_team", "away_team", "match_date"))
    keyed = keyed.join(t, (F.col("tournament_name") == F.col("_t_name"))
                       & (F.col("tournament_year") == F.col("_t_year")), "left")
    keyed = keyed.join(s, F.col("location") == F.col("_s_name"), "left")
    keyed = keyed.join(home, F.col("home_team") == F.col("_h_name"), "left")
    keyed = keyed.join(away, F.col("away_team") == F.col("_a_name"), "left")
    keyed = keyed.join(bridge, (F.col("home_team_id") == F.col("_g_team"))
                       & (F.col("tournament_id") == F.col("_g_tour")), "left")
    return keyed.select(*["group_ids" if c == "group_id" else c for c in MATCH_COLUMNS])


def with_groups(keyed: DataFrame) -> DataFrame:
    """Each keyed match once for every group of its home team, or once without a group."""
    return keyed.select(*[F.explode_outer(c).alias("group_id") if c == "group_ids" else c for c in keyed.columns if c != COPIES])


def counted(keyed: DataFrame) -> DataFrame:
    """Each keyed match once, with the number of rows that `with_groups` makes of it."""
    return keyed.withColumn(COPIES, F.greatest(F.size("group_ids"), F.lit(1)))


def matches(all_matches: DataFrame, tournaments_df: DataFrame, stadiums_df: DataFrame,
            teams_df: DataFrame, team_groups_df: DataFrame,
            max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Keyed matches with the group from the home team's membership in the match's tournament.

    So knockout matches get a group too, and a match of a team in k groups has k rows.
    """
    return with_groups(keyed_matches(all_matches, tournaments_df, stadiums_df, teams_df, team_groups_df,
                                     max_broadcast_rows))


def _key_sql(*parts: str) -> str:
    texts = ", ".join(f"coalesce(CAST({p} AS VARCHAR), '_dbt_utils_surrogate_key_null_')"
                      for p in parts)
    return f"md5(concat_ws('-', {texts}))"


SILVER_TOURNAMENTS_SQL = f"""
SELECT {_key_sql('tournament_name', 'tournament_year')} AS tournament_id,
       tournament_name, tournament_year AS year
FROM (SELECT DISTINCT tournament_name, tournament_year FROM bronze_all_matches)
"""

SILVER_GROUPS_SQL = f"""
SELECT {_key_sql('group_name')} AS group_id, group_name
FROM (SELECT DISTINCT group_name FROM bronze_all_matches WHERE group_name IS NOT NULL)
"""

SILVER_STADIUMS_SQL = f"""
SELECT {_key_sql('location')} AS stadium_id, location AS stadium_name
FROM (SELECT DISTINCT location FROM bronze_all_matches WHERE location IS NOT NULL)
"""

SILVER_TEAMS_SQL = f"""
WITH names AS (
  SELECT DISTINCT team_name FROM (
    SELECT home_team AS team_name FROM bronze_all_matches
    UNION ALL SELECT away_team FROM bronze_all_matches)),
coded AS (
  SELECT {_key_sql('n.team_name')} AS team_id, n.team_name, c.team_code
  FROM names n LEFT JOIN team_codes c ON c.team_name = n.team_name),
per_team AS (
  SELECT x.team_id,
         sum(p.population) AS s, count(p.population) AS k,
         max(CASE x.team_code WHEN 'ENG' THEN 850 WHEN 'SCO' THEN 80 WHEN 'WAL' THEN 45
                              ELSE 1000 END) AS share
  FROM coded x LEFT JOIN bronze_population p
    ON p.country_code = CASE x.team_code
         WHEN 'ENG' THEN 'GBR' WHEN 'SCO' THEN 'GBR' WHEN 'WAL' THEN 'GBR'
         WHEN 'GER' THEN 'DEU' WHEN 'NED' THEN 'NLD' WHEN 'POR' THEN 'PRT'
         WHEN 'SUI' THEN 'CHE' WHEN 'CRO' THEN 'HRV' WHEN 'DEN' THEN 'DNK'
         ELSE x.team_code END
  GROUP BY x.team_id)
SELECT c.team_id, c.team_name, c.team_code,
       CASE WHEN p.k > 0 THEN CAST((2 * p.s * p.share + 1000 * p.k) // (2000 * p.k) AS BIGINT) END
         AS population_avg
FROM coded c LEFT JOIN per_team p USING (team_id)
"""

SILVER_TEAM_GROUPS_SQL = f"""
SELECT {_key_sql('team_name', 'group_name', 'tournament_year')} AS team_group_id,
       {_key_sql('team_name')} AS team_id,
       {_key_sql('group_name')} AS group_id,
       {_key_sql('tournament_name', 'tournament_year')} AS tournament_id
FROM (
  SELECT DISTINCT tournament_name, tournament_year, group_name, team_name FROM (
    SELECT tournament_name, tournament_year, group_name, home_team AS team_name
    FROM bronze_all_matches WHERE group_name IS NOT NULL
    UNION ALL
    SELECT tournament_name, tournament_year, group_name, away_team
    FROM bronze_all_matches WHERE group_name IS NOT NULL))
"""

SILVER_MATCHES_SQL = f"""
SELECT {_key_sql('m.tournament_year', 'm.match_number', 'm.home_team', 'm.away_team', 'm.match_date')}
         AS match_id,
       m.match_number, m.round_number, m.match_date, s.stadium_id,
       h.team_id AS home_team_id, a.team_id AS away_team_id, t.tournament_id, g.group_id,
       m.home_goals, m.away_goals, m.data_origin
FROM bronze_all_matches m
LEFT JOIN silver_tournaments t ON t.tournament_name = m.tournament_name AND t.year = m.tournament_year
LEFT JOIN silver_stadiums s ON s.stadium_name = m.location
LEFT JOIN silver_teams h ON h.team_name = m.home_team
LEFT JOIN silver_teams a ON a.team_name = m.away_team
LEFT JOIN silver_team_groups g ON g.team_id = h.team_id AND g.tournament_id = t.tournament_id
"""
