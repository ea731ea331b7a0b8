"""Physical plans: built-in expressions only, no Cartesian products, one fact scan per record."""

import re

import pytest

from matchlake import queries


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLANNED = ["bronze_all_matches", "silver_matches", "kpi_team_stats", "kpi_group_standings",
           "kpi_stadium_stats", "kpi_tournament_summary", "measures_by_team_role",
           "report_goals_by_visiting_team", "report_match_days_by_result", "check_foreign_keys",
           "check_unique", "unseeded_teams", "cross_filter_teams"]


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_cartesian(spark, small_dir, name):
    text = plan(getattr(queries, name)(spark, small_dir))
    for banned in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in text, banned


def test_team_record_scans_the_fact_once(spark, small_dir):
    from matchlake.plans import kpis
    w = queries.warehouse_for(spark, small_dir)
    text = plan(kpis.team_stats(w.gold_fct_matches, w.gold_dim_teams))
    fact_scans = re.findall(r"FileScan parquet \[home_team_id", text)
    assert len(fact_scans) == 1, text
    assert "partial_count" in text
    assert w.silver_matches is not None


def test_keyed_matches_do_not_shuffle_the_matches(spark, small_dir):
    from matchlake.plans import silver
    w = queries.warehouse_for(spark, small_dir)
    keyed = silver.matches(w.bronze_all_matches, w.silver_tournaments, w.silver_stadiums,
                           w.silver_teams, w.silver_team_groups)
    text = plan(keyed)
    assert "SortMergeJoin" not in text
    assert text.count("BroadcastHashJoin") == 5


def test_filters_reach_the_scan(spark, small_dir):
    from matchlake.plans import bronze
    df = bronze.flat_matches(spark.read.parquet(f"{small_dir}/match_feed.parquet"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(match_date), StringContains(match_date,/2021 )]" in text


def test_approximate_match_days_within_five_percent(spark, small_dir):
    exact = {(r.result, r.tournament_name): r.match_days
             for r in queries.report_match_days_by_result(spark, small_dir).collect()}
    approx = {(r.result, r.tournament_name): r.match_days_estimate
              for r in queries.approx_match_days_by_result(spark, small_dir).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        if n <= 1:
            assert approx[key] == n
        else:
            assert abs(approx[key] - n) <= 0.05 * n


def test_team_stats_laws(spark, small_dir):
    for r in queries.kpi_team_stats(spark, small_dir).collect():
        assert r.matches_played == r.wins + r.draws + r.losses
        assert r.points == 3 * r.wins + r.draws
        assert r.goal_difference == r.goals_for - r.goals_against
    inv = {r.invariant: r for r in queries.kpi_invariants(spark, small_dir).collect()}
    assert inv["played_equals_outcomes"].holds


def test_measures_laws(spark, small_dir):
    r = queries.star_measures(spark, small_dir).first()
    assert r.home_wins + r.away_wins + r.draws == r.total_matches
    assert abs(r.home_win_rate + r.away_win_rate + r.draw_rate - 1) < 1e-9
    facts = queries.gold_fct_matches(spark, small_dir).count()
    by_role = queries.measures_by_team_role(spark, small_dir)
    for role in ("home", "away"):
        total = sum(x.total_matches for x in by_role.where(f"team_role = '{role}'").collect())
        assert total == facts


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from matchlake.plans import kpis
    w = queries.warehouse_for(spark, small_dir)
    a = sorted(tuple(r) for r in kpis.team_stats(w.gold_fct_matches, w.gold_dim_teams).collect())
    b = sorted(tuple(r) for r in kpis.team_stats(w.gold_fct_matches.repartition(13),
                                                 w.gold_dim_teams.repartition(3)).collect())
    assert a == b


def test_stadium_and_tournament_splits_sum_up(spark, small_dir):
    whole = {r.stadium_id: r for r in queries.kpi_stadium_stats(spark, small_dir).collect()}
    split = queries.stadium_stats_by_tournament(spark, small_dir).collect()
    for c in ("matches_hosted", "home_wins", "away_wins", "draws"):
        sums = {}
        for r in split:
            sums[r.stadium_id] = sums.get(r.stadium_id, 0) + r[c]
        assert sums == {k: v[c] for k, v in whole.items()}


def test_feed_counts_reconcile(spark, small_dir):
    rows = queries.cross_feed_tournament_counts(spark, small_dir).collect()
    flat = sum(r.kept_rows for r in rows if r.feed == "flat")
    docs = sum(r.kept_rows for r in rows if r.feed == "document")
    assert flat == queries.bronze_flat_matches(spark, small_dir).count()
    assert docs == queries.bronze_document_matches(spark, small_dir).count()


def test_origin_filters_prune_partitions(spark, small_dir):
    for df in (queries.report_origin_audit_by_stadium(spark, small_dir),
               queries.bronze_flat_matches(spark, small_dir)):
        text = plan(df)
        assert re.search(r"PartitionFilters: \[[^\]]*data_origin", text), text


def test_lookups_past_the_broadcast_bound_give_the_same_rows(spark, small_dir):
    """With no dimension allowed as a broadcast, the planner's own joins give the same rows."""
    from matchlake.plans import reports
    from matchlake.plans.warehouse import Warehouse
    shuffled = Warehouse.from_folder(spark, small_dir, max_broadcast_rows=0)
    broadcast = queries.warehouse_for(spark, small_dir)
    for a, b in ((shuffled.silver_matches, broadcast.silver_matches),
                 (shuffled.kpi_team_stats, broadcast.kpi_team_stats),
                 (reports.measures_by_team_role(shuffled), reports.measures_by_team_role(broadcast))):
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
