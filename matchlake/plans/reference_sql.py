"""Reference SQL for the models, for checking them against an independent engine.

Each model's SQL lives beside its DataFrame code and reads upstream models by
name.  `statement(name)` inlines every model a query depends on as a CTE, giving
one self-contained statement over the raw tables (match_feed, cup_documents,
population_lines, team_codes), written in DuckDB's dialect.
"""

from __future__ import annotations

import re

from matchlake.plans import bronze, editions, goals, gold, kpis, match_days, quality, reconciliation, reports, silver, strength
from matchlake.plans.landing_sql import LANDING_SQL

MODEL_SQL: dict[str, str] = {
    "population_csv_load": bronze.POPULATION_CSV_LOAD_SQL,
    "bronze_flat_matches": bronze.BRONZE_FLAT_MATCHES_SQL,
    "bronze_document_matches": bronze.BRONZE_DOCUMENT_MATCHES_SQL,
    "bronze_all_matches": bronze.BRONZE_ALL_MATCHES_SQL,
    "bronze_population": bronze.BRONZE_POPULATION_SQL,
    "silver_tournaments": silver.SILVER_TOURNAMENTS_SQL,
    "silver_groups": silver.SILVER_GROUPS_SQL,
    "silver_stadiums": silver.SILVER_STADIUMS_SQL,
    "silver_teams": silver.SILVER_TEAMS_SQL,
    "silver_team_groups": silver.SILVER_TEAM_GROUPS_SQL,
    "silver_matches": silver.SILVER_MATCHES_SQL,
    "gold_dim_teams": gold.GOLD_DIM_TEAMS_SQL,
    "gold_dim_groups": gold.GOLD_DIM_GROUPS_SQL,
    "gold_dim_stadiums": gold.GOLD_DIM_STADIUMS_SQL,
    "gold_dim_tournaments": gold.GOLD_DIM_TOURNAMENTS_SQL,
    "gold_dim_date": gold.GOLD_DIM_DATE_SQL,
    "gold_fct_matches": gold.GOLD_FCT_MATCHES_SQL,
    "kpi_team_stats": kpis.KPI_TEAM_STATS_SQL,
    "team_record_by_tournament": kpis.TEAM_RECORD_BY_TOURNAMENT_SQL,
    "kpi_group_standings": kpis.KPI_GROUP_STANDINGS_SQL,
    "kpi_group_standings_by_tournament": kpis.KPI_GROUP_STANDINGS_BY_TOURNAMENT_SQL,
    "kpi_group_standings_group_stage_only": kpis.KPI_GROUP_STANDINGS_GROUP_STAGE_ONLY_SQL,
    "kpi_stadium_stats": kpis.KPI_STADIUM_STATS_SQL,
    "stadium_stats_by_tournament": kpis.STADIUM_STATS_BY_TOURNAMENT_SQL,
    "kpi_tournament_summary": kpis.KPI_TOURNAMENT_SUMMARY_SQL,
    "goal_timeline": goals.GOAL_TIMELINE_SQL,
    "all_editions_match_load": editions.ALL_EDITIONS_MATCH_LOAD_SQL,
    "cross_feed_match_reconciliation": editions.CROSS_FEED_MATCH_RECONCILIATION_SQL,
    "team_results_against_population": strength.TEAM_RESULTS_AGAINST_POPULATION_SQL,
    "match_days_by_any_grouping": match_days.MATCH_DAYS_BY_ANY_GROUPING_SQL,
    **reports.REPORT_SQL,
    **quality.QUALITY_SQL,
    **reconciliation.RECONCILIATION_SQL,
}
MODEL_SQL.update(LANDING_SQL)

# Queries whose statement is another query's, computed over a rewritten raw table.
REWRITTEN_SQL: dict[str, tuple[str, str, str]] = {
}


def register(name: str, sql: str) -> None:
    """Add a model's reference SQL to the registry."""
    MODEL_SQL[name] = sql


def _dependencies(sql: str) -> list[str]:
    return [n for n in MODEL_SQL if re.search(rf"\b{re.escape(n)}\b", sql)]


def statement(name: str) -> str:
    """One statement computing model `name` from the raw tables."""
    if name in REWRITTEN_SQL:
        base, table, replacement = REWRITTEN_SQL[name]
        return re.sub(rf"\bFROM {table}\b", f"FROM {replacement}", statement(base))
    order: list[str] = []

    def visit(model: str, path: tuple[str, ...]) -> None:
        if model in order:
            return
        if model in path:
            raise ValueError(f"cycle through {model}")
        for dep in _dependencies(MODEL_SQL[model]):
            if dep != model:
                visit(dep, path + (model,))
        order.append(model)

    body = MODEL_SQL[name].strip()
    for dep in _dependencies(body):
        visit(dep, (name,))
    if not order:
        return body
    ctes = ",\n".join(f"{m} AS (\n{MODEL_SQL[m].strip()}\n)" for m in order)
    if re.match(r"(?i)with\s", body):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
