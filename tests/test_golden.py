"""A hand-worked fixture: every expected value below was worked out by hand.

The teams, stadiums and scores are made up for the test.  The fixture pins the
knockout-gets-a-group rule, merged tournaments in standings, unscored matches
counted as draws, the visiting-team role of the reports, match days counted as
dates, and exact rounding.
"""

from decimal import Decimal

import pytest
from matchlake.plans.quality import data_check_report
from matchlake.plans import reports
from matchlake.plans.warehouse import Warehouse
from tests.tables import POPULATION_HEADER, write_tables

FEED = [
    ("1", "1", "11/06/2021 21:00", "Arena One", "Türkiye", "Italy", "Group A", "0 - 3"),
    ("2", "2", "16/06/2021 18:00*", "Arena Two", "Türkiye", "Wales", "Group A", "0 - 2"),
    ("3", "3", "20/06/2021 18:00", "Arena One", "Italy", "Wales", "Group A", "1 - 1"),
    ("4", "1", "13/06/2021 15:00", "Arena Two", "England", "Czechia", "Group B", "1 - 0"),
    ("5", "Final", "11/07/2021 21:00", "Arena Two", "Italy", "England", "", "2 - 1"),
    ("1", "1", "14/06/2024 21:00", "Arena Three", "Germany", "Italy", "Group A", "2 - 0"),
]
DOCS = [
    {"_id": "a", "name": "Euro 2021", "matches": [
        {"round": "Final", "date": "2021-07-11", "time": "21:00", "team1": "Italy",
         "team2": "England", "ground": "Arena Two", "score": {"ft": [2, 1]}}]},
    {"_id": "b", "name": "Euro 2024", "matches": [
        {"round": "Matchday 1", "date": "2024-06-14", "time": "21:00", "team1": "Germany",
         "team2": "Italy", "group": "Group A", "ground": "Arena Three",
         "score": {"ft": [2, 0], "ht": [1, 0]}},
        {"round": "Matchday 1", "date": "2024-06-14", "time": "18:00", "team1": "England",
         "team2": "Wales", "group": "Group B", "ground": "Arena Three", "score": {"ft": [3, 1]}},
        {"round": "Final", "date": "2024-07-14", "time": "21:00", "team1": "Germany",
         "team2": "England", "ground": "Arena One"}]},
]
POPULATION = [POPULATION_HEADER, "United Kingdom,GBR,2021,1000", "United Kingdom,GBR,2024,1001",
              "Germany,DEU,2021,800", "Germany,DEU,2024,801", "Italy,ITA,2021,600",
              "Italy,ITA,2024,", "Turkiye,TUR,2020,850"]
SEED = [("Italy", "ITA"), ("England", "ENG"), ("Germany", "GER"), ("Wales", "WAL"),
        ("Czech Republic", "CZE"), ("Turkey", "TUR"), ("Spain", "ESP")]


@pytest.fixture(scope="module")
def w(spark):
    return Warehouse.from_folder(spark, write_tables(FEED, DOCS, POPULATION, SEED))


def test_entity_counts(w):
    assert w.bronze_all_matches.count() == 8
    assert w.silver_tournaments.count() == 2
    assert w.silver_groups.count() == 2
    assert w.silver_stadiums.count() == 3
    assert w.silver_teams.count() == 6
    assert w.silver_team_groups.count() == 9
    assert w.gold_dim_date.count() == 7
    assert w.gold_fct_matches.count() == 8


def test_team_stats_and_population(w):
    pop = {r.team_name: r.population_avg for r in w.silver_teams.collect()}
    assert pop == {"Italy": 600, "England": 850, "Germany": 801, "Wales": 45,
                   "Czech Republic": None, "Turkey": None}
    got = {r.team_name: (r.matches_played, r.wins, r.draws, r.losses, r.goals_for,
                         r.goals_against, r.points, r.avg_goals_per_match)
           for r in w.kpi_team_stats.collect()}
    assert got == {
        "Italy": (4, 2, 1, 1, 6, 4, 7, Decimal("1.50")),
        "England": (4, 2, 1, 1, 5, 3, 7, Decimal("1.25")),
        "Germany": (2, 1, 1, 0, 2, 0, 4, Decimal("1.00")),
        "Wales": (3, 1, 1, 1, 4, 4, 4, Decimal("1.33")),
        "Czech Republic": (1, 0, 0, 1, 0, 1, 0, Decimal("0.00")),
        "Turkey": (2, 0, 0, 2, 0, 5, 0, Decimal("0.00")),
    }


def test_group_standings_in_order(w):
    rows = [(r.group_name, r.team_name, r.matches_played, r.wins, r.draws, r.losses,
             r.goals_for, r.goals_against, r.points) for r in w.kpi_group_standings.collect()]
    assert rows == [
        ("Group A", "Italy", 4, 2, 1, 1, 6, 4, 7),
        ("Group A", "Wales", 2, 1, 1, 0, 3, 1, 4),
        ("Group A", "Germany", 2, 1, 1, 0, 2, 0, 4),
        ("Group A", "England", 2, 0, 1, 1, 1, 2, 1),
        ("Group A", "Turkey", 2, 0, 0, 2, 0, 5, 0),
        ("Group B", "England", 2, 2, 0, 0, 4, 1, 6),
        ("Group B", "Czech Republic", 1, 0, 0, 1, 0, 1, 0),
        ("Group B", "Wales", 1, 0, 0, 1, 1, 3, 0),
    ]


def test_tournament_and_stadium_statistics(w):
    names = {r.tournament_id: r.tournament_name for r in w.gold_dim_tournaments.collect()}
    got = {names[r.tournament_id]: (r.total_matches, r.total_goals, r.avg_goals_per_match,
                                    r.max_goals_in_match, r.total_home_wins, r.total_away_wins,
                                    r.total_draws, r.home_win_pct, r.away_win_pct, r.draw_pct)
           for r in w.kpi_tournament_summary.collect()}
    assert got == {
        "Euro 2021": (5, 11, Decimal("2.20"), 3, 2, 2, 1, Decimal("40.0"), Decimal("40.0"),
                      Decimal("20.0")),
        "Euro 2024": (3, 6, Decimal("3.00"), 4, 2, 0, 1, Decimal("66.7"), Decimal("0.0"),
                      Decimal("33.3")),
    }
    stadiums = {r.stadium_name: (r.matches_hosted, r.total_goals, r.avg_goals_per_match,
                                 r.home_wins, r.away_wins, r.draws)
                for r in w.kpi_stadium_stats.collect()}
    assert stadiums == {
        "Arena One": (3, 5, Decimal("2.50"), 0, 1, 2),
        "Arena Two": (3, 6, Decimal("2.00"), 2, 1, 0),
        "Arena Three": (2, 6, Decimal("3.00"), 2, 0, 0),
    }


def test_measures(w):
    r = reports.star_measures(w).first()
    assert (r.total_matches, r.total_goals, r.home_wins, r.away_wins, r.draws) == (8, 17, 4, 2, 2)
    assert r.avg_goals_per_match == pytest.approx(17 / 7)
    assert (r.home_win_rate, r.away_win_rate, r.draw_rate) == (0.5, 0.25, 0.25)


def test_reports(w):
    assert [tuple(r) for r in reports.goals_by_group(w).collect()] == [("Group A", 12), ("Group B", 5)]
    assert [tuple(r) for r in reports.goals_by_visiting_team(w).collect()] == [
        ("Wales", 4, 4), ("England", 2, 1), ("Italy", 2, 3), ("Czech Republic", 1, 0)]
    assert [tuple(r) for r in reports.goals_by_weekday(w).collect()] == [
        ("Friday", 9), ("Sunday", 6), ("Wednesday", 2)]
    days = {(r.result, r.tournament_name): r.match_days
            for r in reports.match_days_by_result(w).collect()}
    assert days == {("home_win", "Euro 2021"): 2, ("away_win", "Euro 2021"): 2,
                    ("draw", "Euro 2021"): 1, ("home_win", "Euro 2024"): 1,
                    ("draw", "Euro 2024"): 1}


def test_origin_audit_page(w):
    assert {tuple(r) for r in reports.origin_selector(w).collect()} == {("postgresql", False), ("mongodb", True)}
    # Of the documents' matches, the unscored final shows neither England nor its stadium.
    assert {tuple(r) for r in reports.origin_audit_by_team(w).collect()} == {("mongodb", "Italy", 2, 2), ("mongodb", "Wales", 4, 3)}
    assert {tuple(r) for r in reports.origin_audit_by_stadium(w).collect()} == {("Arena Three", "mongodb", 1, 5)}


def test_cross_filters(w):
    assert {r.team_name for r in reports.cross_filter_teams(w).collect()} == {"Italy", "Wales", "England"}
    assert {str(r.date_id) for r in reports.cross_filter_dates(w).collect()} == {"2021-06-13", "2021-07-11", "2024-06-14"}


def test_default_sums(w):
    # Match numbers, kick-off hours, home, away and all goals.
    assert {tuple(r) for r in reports.default_sums_by_tournament(w).collect()} == {
        ("Euro 2021", 15, 93, 4, 7, 11), ("Euro 2024", 6, 60, 5, 1, 6)}
    assert tuple(reports.kpi_default_sums(w).first()) == (16, 6, 4, 6, 17, 17, 0, 22, Decimal("5.08"))


def test_team_statistics_balance(w):
    assert {tuple(r) for r in reports.kpi_invariants(w).collect()} == {
        ("wins_equal_losses", 6, 6, True), ("goals_for_equal_against", 17, 17, True),
        ("played_equals_outcomes", 16, 16, True), ("appearances_twice_matches", 16, 16, True)}


def test_check_report_warns_on_unscored_final(w):
    report = data_check_report(w)
    warned = {(r.table_name, r.column_name, r.failures) for r in report.collect()
              if r.check_name == "not_null" and r.status == "warn"}
    assert warned == {
        (t, c, 1) for t in ("bronze_document_matches", "bronze_all_matches", "silver_matches",
                            "gold_fct_matches") for c in ("home_goals", "away_goals")
    } | {("gold_fct_matches", "total_goals", 1)}
    assert report.count() == 134
    assert {r.severity for r in report.collect()} == {"warn"}
