"""Reference SQL for the landing, streaming and publishing queries.

These queries land, register, stream or publish; their result is still a plain
function of the raw tables, which is what the statements below compute.
"""

from __future__ import annotations
from matchlake.plans.quality import QUALITY_SQL

_PUBLISHED = (
    ("bronze", "matches_csv", "bronze_flat_matches"),
    ("bronze", "matches_mongo", "bronze_document_matches"),
    ("bronze", "all_matches", "bronze_all_matches"),
    ("bronze", "population", "bronze_population"),
    ("silver", "tournament", "silver_tournaments"),
    ("silver", "groups", "silver_groups"),
    ("silver", "stadiums", "silver_stadiums"),
    ("silver", "teams", "silver_teams"),
    ("silver", "re_teams_groups", "silver_team_groups"),
    ("silver", "matches", "silver_matches"),
    ("gold", "dim_teams", "gold_dim_teams"),
    ("gold", "dim_groups", "gold_dim_groups"),
    ("gold", "dim_stadiums", "gold_dim_stadiums"),
    ("gold", "dim_tournaments", "gold_dim_tournaments"),
    ("gold", "dim_date", "gold_dim_date"),
    ("gold", "fct_matches", "gold_fct_matches"),
    ("gold", "kpi_team_stats", "kpi_team_stats"),
    ("gold", "kpi_group_standings", "kpi_group_standings"),
    ("gold", "kpi_stadium_stats", "kpi_stadium_stats"),
    ("gold", "kpi_tournament_summary", "kpi_tournament_summary"),
    ("seed", "team_codes", "team_codes"),
)


def _counts(rows, with_schema: bool) -> str:
    parts = []
    for schema, table, model in rows:
        head = f"'{schema}' AS schema_name, " if with_schema else ""
        parts.append(f"SELECT {head}'{table}' AS table_name, CAST(count(*) AS BIGINT) AS row_count "
                     f"FROM {model}")
    return "\nUNION ALL\n".join(parts)


LANDING_SQL = {
    "flat_feed_snapshot_load": "SELECT * FROM match_feed",
    "flat_feed_external_table": "SELECT * FROM match_feed",
    "population_file_load": "SELECT * FROM population_csv_load",
    "population_external_table": "SELECT * FROM population_csv_load",
    "team_codes_seed_load": "SELECT team_name, team_code FROM team_codes",
    "document_key_union": r"""
WITH k AS (
  SELECT coalesce(json_extract_string(CAST(doc AS JSON), '$._id."$oid"'),
                  CAST(doc AS JSON) ->> '_id') AS id,
         unnest(json_keys(CAST(doc AS JSON))) AS key_name,
         generate_subscripts(json_keys(CAST(doc AS JSON)), 1) AS pos
  FROM cup_documents),
f AS (SELECT key_name, id, pos,
             row_number() OVER (PARTITION BY key_name ORDER BY id, pos) AS rn FROM k)
SELECT CAST(row_number() OVER (ORDER BY id, pos) AS INTEGER) AS ordinal, key_name
FROM f WHERE rn = 1
""",
}
