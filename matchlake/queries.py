"""Named queries: each takes a SparkSession and a folder of raw tables.

A folder holds match_feed, cup_documents, population_lines and team_codes as
`<name>.parquet`.  Queries over the same session and folder share one
Warehouse, so the materialised bronze and silver tables are built once, until
a file of the folder's tables changes.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from matchlake.plans import kpis
from matchlake.plans.warehouse import Warehouse
from matchlake.sources.tables import source_state

_LOCK = threading.Lock()
_WAREHOUSES: dict[tuple[int, str, str], tuple[tuple, Warehouse]] = {}


def warehouse_for(spark: SparkSession, folder: str) -> Warehouse:
    """The shared Warehouse of this session over the tables in `folder`."""
    key = (id(spark), spark.sparkContext.applicationId, folder.rstrip("/"))
    state = source_state(spark, folder)
    with _LOCK:
        if key not in _WAREHOUSES or _WAREHOUSES[key][0] != state:
            _WAREHOUSES[key] = (state, Warehouse.from_folder(spark, folder))
        return _WAREHOUSES[key][1]


# bronze --------------------------------------------------------------------

def bronze_flat_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The flat feed's 2021 rows in the unified match schema."""
    return warehouse_for(spark, folder).bronze_flat_matches


def bronze_document_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 2024 documents' match elements in the unified match schema."""
    return warehouse_for(spark, folder).bronze_document_matches


def bronze_all_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Both conformed feeds as one bag of matches."""
    return warehouse_for(spark, folder).bronze_all_matches


def bronze_population(spark: SparkSession, folder: str) -> DataFrame:
    """Typed population rows of the tournament years."""
    return warehouse_for(spark, folder).bronze_population


def population_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """The population file as an all-text table named by its header."""
    from matchlake.sources.population import population_csv
    return population_csv(warehouse_for(spark, folder).sources.population_lines)


# silver --------------------------------------------------------------------

def silver_tournaments(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tournaments with hashed ids."""
    return warehouse_for(spark, folder).silver_tournaments


def silver_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct group labels, shared by all tournaments, with hashed ids."""
    return warehouse_for(spark, folder).silver_groups


def silver_stadiums(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stadium names, compared byte for byte, with hashed ids."""
    return warehouse_for(spark, folder).silver_stadiums


def silver_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Teams with their seed code and apportioned mean population."""
    return warehouse_for(spark, folder).silver_teams


def silver_team_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Team, group and tournament membership from group-stage matches."""
    return warehouse_for(spark, folder).silver_team_groups


def silver_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed matches with dimension ids from lookups; group from the home team."""
    return warehouse_for(spark, folder).silver_matches


# gold ----------------------------------------------------------------------

def gold_dim_teams(spark: SparkSession, folder: str) -> DataFrame:
    """The team dimension."""
    return warehouse_for(spark, folder).gold_dim_teams


def gold_dim_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group dimension."""
    return warehouse_for(spark, folder).gold_dim_groups


def gold_dim_stadiums(spark: SparkSession, folder: str) -> DataFrame:
    """The stadium dimension."""
    return warehouse_for(spark, folder).gold_dim_stadiums


def gold_dim_tournaments(spark: SparkSession, folder: str) -> DataFrame:
    """The tournament dimension."""
    return warehouse_for(spark, folder).gold_dim_tournaments


def gold_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Dates on which matches were played, with their parts and weekday."""
    return warehouse_for(spark, folder).gold_dim_date


def gold_fct_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The match fact: ids, date, hour, goals, total goals and result."""
    return warehouse_for(spark, folder).gold_fct_matches


# KPIs ----------------------------------------------------------------------

def kpi_team_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's record over all tournaments and rounds."""
    return warehouse_for(spark, folder).kpi_team_stats


def kpi_group_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Records per group and team, sorted as a standings table."""
    return warehouse_for(spark, folder).kpi_group_standings


def kpi_stadium_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Matches, goals, mean goals and outcomes per stadium."""
    return warehouse_for(spark, folder).kpi_stadium_stats


def kpi_tournament_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Matches, goals, outcomes and percentages per tournament."""
    return warehouse_for(spark, folder).kpi_tournament_summary


def team_record_by_tournament(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's record per tournament."""
    w = warehouse_for(spark, folder)
    return kpis.team_record_by_tournament(w.gold_fct_matches, w.gold_dim_teams,
                                          w.gold_dim_tournaments)


def kpi_group_standings_by_tournament(spark: SparkSession, folder: str) -> DataFrame:
    """Standings with each tournament's groups kept apart."""
    w = warehouse_for(spark, folder)
    return kpis.group_standings_by_tournament(w.gold_fct_matches, w.gold_dim_teams,
                                              w.gold_dim_groups, w.gold_dim_tournaments)


def kpi_group_standings_group_stage_only(spark: SparkSession, folder: str) -> DataFrame:
    """Standings from group-stage matches in their own group."""
    w = warehouse_for(spark, folder)
    return kpis.group_standings_group_stage_only(w.bronze_all_matches, w.gold_dim_teams)


def stadium_stats_by_tournament(spark: SparkSession, folder: str) -> DataFrame:
    """Stadium statistics per tournament."""
    w = warehouse_for(spark, folder)
    return kpis.stadium_stats_by_tournament(w.gold_fct_matches, w.gold_dim_stadiums,
                                            w.gold_dim_tournaments)


# measures and reports --------------------------------------------------------

def _report(name: str):
    from matchlake.plans import reports

    def run(spark: SparkSession, folder: str) -> DataFrame:
        return getattr(reports, name)(warehouse_for(spark, folder))
    return run


def star_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The nine report measures over the whole match fact."""
    return _report("star_measures")(spark, folder)


def measures_by_tournament(spark: SparkSession, folder: str) -> DataFrame:
    """The nine measures per tournament."""
    return _report("measures_by_tournament")(spark, folder)


def measures_by_team_role(spark: SparkSession, folder: str) -> DataFrame:
    """The nine measures per team, through the home and the away side."""
    return _report("measures_by_team_role")(spark, folder)


def measures_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """The nine measures per weekday of play."""
    return _report("measures_by_weekday")(spark, folder)


def measures_by_round(spark: SparkSession, folder: str) -> DataFrame:
    """The nine measures per round label."""
    return _report("measures_by_round")(spark, folder)


def goals_by_kickoff_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The nine measures per kick-off hour."""
    return _report("goals_by_kickoff_hour")(spark, folder)


def measures_under_result_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Measures per tournament under a draw filter the outcome counts ignore."""
    return _report("measures_under_result_filter")(spark, folder)


def cross_filter_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Teams reached through the away side by document-feed facts."""
    return _report("cross_filter_teams")(spark, folder)


def cross_filter_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Dates of play with at least one home win."""
    return _report("cross_filter_dates")(spark, folder)


def default_sums_by_tournament(spark: SparkSession, folder: str) -> DataFrame:
    """Sums of the fact's numeric columns per tournament."""
    return _report("default_sums_by_tournament")(spark, folder)


def kpi_default_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Sums of every team-statistics column."""
    return _report("kpi_default_sums")(spark, folder)


def report_goals_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Total goals per group, largest first."""
    return _report("goals_by_group")(spark, folder)


def report_goals_by_visiting_team(spark: SparkSession, folder: str) -> DataFrame:
    """Home and away goals per visiting team, by home goals."""
    return _report("goals_by_visiting_team")(spark, folder)


def report_goals_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Total goals per weekday, largest first."""
    return _report("goals_by_weekday")(spark, folder)


def report_match_days_by_result(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dates of play per result and tournament."""
    return _report("match_days_by_result")(spark, folder)


def approx_match_days_by_result(spark: SparkSession, folder: str) -> DataFrame:
    """The same date counts from a mergeable sketch."""
    return _report("approx_match_days_by_result")(spark, folder)


def report_origin_selector(spark: SparkSession, folder: str) -> DataFrame:
    """Data origins with the audit page's saved selection."""
    return _report("origin_selector")(spark, folder)


def report_origin_audit_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Goals per visiting team for the selected origin."""
    return _report("origin_audit_by_team")(spark, folder)


def report_origin_audit_by_stadium(spark: SparkSession, folder: str) -> DataFrame:
    """Goals per stadium for the selected origin."""
    return _report("origin_audit_by_stadium")(spark, folder)


def kpi_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the team statistics balance."""
    return _report("kpi_invariants")(spark, folder)


def duplicate_match_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Match ids that occur more than once in the fact."""
    return _report("duplicate_match_ids")(spark, folder)


def unseeded_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Teams without a seed code and how often they appear."""
    return _report("unseeded_teams")(spark, folder)


def population_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Apportioned population per coded team and tournament year."""
    return _report("population_by_team")(spark, folder)


# data checks -------------------------------------------------------------------

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """The declared not-null checks."""
    from matchlake.plans.quality import run_declared
    return run_declared(warehouse_for(spark, folder), ("not_null",))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """The declared uniqueness checks."""
    from matchlake.plans.quality import run_declared
    return run_declared(warehouse_for(spark, folder), ("unique",))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """The declared accepted-values checks."""
    from matchlake.plans.quality import run_declared
    return run_declared(warehouse_for(spark, folder), ("accepted_values",))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The declared foreign-key checks."""
    from matchlake.plans.quality import run_declared
    return run_declared(warehouse_for(spark, folder), ("relationships",))


def data_check_report(spark: SparkSession, folder: str) -> DataFrame:
    """All declared checks as warnings."""
    from matchlake.plans.quality import data_check_report as report
    return report(warehouse_for(spark, folder))


# all editions, and teams compared ---------------------------------------------------

def all_editions_match_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the matches of every edition, setting unreadable rows aside; the matches."""
    from matchlake.plans.editions import load_all_matches
    matches, _ = load_all_matches(spark, _source(spark, folder, "match_feed"),
                                  _source(spark, folder, "cup_documents"), _layout(spark))
    return spark.table(matches)


def cross_feed_match_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every match of either feed: who delivers it and whether the scores agree."""
    from matchlake.plans.editions import all_matches, feed_comparison
    return feed_comparison(all_matches(_source(spark, folder, "match_feed"), _source(spark, folder, "cup_documents")))


def team_strength_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Goal difference per match adjusted for the strength of the opponents."""
    from matchlake.plans.strength import team_ratings
    return team_ratings(warehouse_for(spark, folder).bronze_all_matches)


def team_results_against_population(spark: SparkSession, folder: str) -> DataFrame:
    """Points per match against what the country's population suggests."""
    from matchlake.plans.strength import results_against_population
    w = warehouse_for(spark, folder)
    return results_against_population(w.kpi_team_stats, w.gold_dim_teams)


# landing, catalog and publishing -------------------------------------------------
#
# These queries write to the catalog.  Each run uses a fresh Layout (schemas with
# a prefix of their own, under the session's checkpoint folder), so a run never
# sees tables of another and "into an empty catalog" holds for every run.

def _layout(spark: SparkSession):
    from matchlake.sources.catalog import Layout
    return Layout.fresh(spark)


def _source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    from matchlake.sources.tables import read_table
    return read_table(spark, folder, name)


def flat_feed_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the flat feed into raw.euro_matches_raw as text, appending."""
    from matchlake.sources.landing import land_snapshot
    table = land_snapshot(spark, _source(spark, folder, "match_feed"), _layout(spark),
                          "euro_matches_raw")
    return spark.table(table)


def flat_feed_external_table(spark: SparkSession, folder: str) -> DataFrame:
    """Register the flat feed as a live raw table and read it."""
    from matchlake.sources.landing import register_external
    table = register_external(spark, _layout(spark), "euro_matches_raw", "parquet",
                              f"{folder.rstrip('/')}/match_feed.parquet")
    return spark.table(table)


def _population_files(spark: SparkSession, folder: str, location: str) -> str:
    from matchlake.sources.population import export_csv
    path = f"{location}/population"
    export_csv(_source(spark, folder, "population_lines"), path)
    return path


def population_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the population's CSV files into raw.population as text."""
    from matchlake.sources.landing import land_csv
    layout = _layout(spark)
    return spark.table(land_csv(spark, _population_files(spark, folder, layout.location), layout))


def population_external_table(spark: SparkSession, folder: str) -> DataFrame:
    """Register the population's CSV files as the live table raw.population and read it."""
    from matchlake.sources.landing import register_csv
    layout = _layout(spark)
    return spark.table(register_csv(spark, _population_files(spark, folder, layout.location), layout))


def relational_schema_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the flat feed's source table in ordinal order with their types."""
    from matchlake.sources.landing import schema_frame
    return schema_frame(spark, _source(spark, folder, "match_feed"))


def document_key_union(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level keys of the collection in order of first appearance."""
    from matchlake.sources.documents import key_union
    return key_union(_source(spark, folder, "cup_documents"))


def document_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """The live document table's columns and types, from the smallest-_id document."""
    from matchlake.sources.documents import inferred_columns
    cols = inferred_columns(spark, _source(spark, folder, "cup_documents"))
    return spark.createDataFrame([(i + 1, c, t) for i, (c, t) in enumerate(cols)],
                                 "ordinal int, column_name string, data_type string")


def document_external_table(spark: SparkSession, folder: str) -> DataFrame:
    """Register the collection as the live typed table raw.eurocup and read it."""
    from matchlake.sources.documents import register_documents
    return spark.table(register_documents(spark, _layout(spark), f"{folder.rstrip('/')}/cup_documents.parquet"))


def goal_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded goal of the 2024 tournament with the score at its minute."""
    from matchlake.plans import goals
    return goals.goal_timeline(_source(spark, folder, "cup_documents"))


def team_codes_seed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the seed into seed.team_codes, replacing it."""
    from matchlake.sources.landing import load_seed
    table = load_seed(spark, _source(spark, folder, "team_codes"), _layout(spark))
    return spark.table(table)


def check_history(spark: SparkSession, folder: str) -> DataFrame:
    """Two check runs, 'r1' and 'r2', appended to a new history table."""
    from matchlake.plans.quality import append_history, data_check_report
    path = f"{_layout(spark).location}/check_history"
    report = data_check_report(warehouse_for(spark, folder))
    for run_id in ("r1", "r2"):
        append_history(spark, report, path, run_id)
    return spark.read.parquet(path)


def unusual_check_results(spark: SparkSession, folder: str) -> DataFrame:
    """Not-null checks of each day of play that fail far more often than on the days before."""
    from matchlake.plans.quality import daily_not_null_runs, unusual_results
    path = f"{_layout(spark).location}/daily_checks"
    daily_not_null_runs(warehouse_for(spark, folder).bronze_all_matches).write.mode("append").parquet(path)
    found = unusual_results(spark.read.parquet(path))
    return found.selectExpr("CAST(run_at AS DATE) AS run_date", "column_name", "failures", "expected_failures", "unusual")


def match_days_by_any_grouping(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dates of play for all groupings by tournament, stadium and result, from stored bitmaps."""
    from matchlake.plans.match_days import add_match_days, match_days
    path = f"{_layout(spark).location}/match_days"
    add_match_days(warehouse_for(spark, folder).counted_fct_matches, path)
    return match_days(spark, path)


# streaming -------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = f"{_layout(spark).location}/{name}"
    return f"{base}/table", f"{base}/_checkpoint"


def document_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every field path of the documents and the JSON types it has."""
    from matchlake.sources.documents import field_profile
    return field_profile(_source(spark, folder, "cup_documents"))


def cross_feed_tournament_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per tournament label in each raw feed, and rows kept."""
    return _report("cross_feed_tournament_counts")(spark, folder)


def star_slice_generic(spark: SparkSession, folder: str) -> DataFrame:
    """All measures per tournament and home-team code over weekend matches."""
    return _report("star_slice_generic")(spark, folder)


# spelling reconciliation -----------------------------------------------------------

def stadium_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Stadium spellings that differ only in Unicode form, case or surrounding spaces."""
    from matchlake.plans.reconciliation import stadium_name_variants as variants
    return variants(warehouse_for(spark, folder))


def team_alias_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Unseeded team names that match a seeded name after trimming and case folding."""
    from matchlake.plans.reconciliation import team_alias_candidates as candidates
    return candidates(warehouse_for(spark, folder))
