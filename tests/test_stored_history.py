"""Stored match days and check history, and slices with mixed conditions, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchlake.operators.measures import Dimension, star_slice
from matchlake.plans.match_days import add_match_days, match_days
from matchlake.plans.quality import unusual_results

HISTORY = "run_id string, run_at timestamp_ntz, table_name string, column_name string, check_name string, failures long"


def runs(spark, **series):
    rows = [(f"r{k}", dt.datetime(2024, 1, 1) + dt.timedelta(days=k), "t", column, "not_null", n)
            for column, counts in series.items() for k, n in enumerate(counts)]
    return spark.createDataFrame(rows, HISTORY)


def test_only_a_jump_is_unusual(spark):
    steady, noisy = [4] * 20, [3, 5] * 10
    found = unusual_results(runs(spark, steady=steady, rise=steady[:-1] + [5], fall=steady[:-1] + [3], noisy=noisy + [7], jump=noisy + [8],
                                 early=[0, 0, 0, 0, 0, 0, 9], first=[0] * 7 + [1], forgotten=[900] + steady + [5])).collect()
    unusual = {(r.column_name, r.run_id) for r in found if r.unusual}
    # Fourteen runs of 3 and 5 have the mean 4 and a deviation of 1.04: 7 is within three of them, 8 is not.
    assert unusual == {("rise", "r19"), ("jump", "r20"), ("first", "r7"), ("forgotten", "r21")}
    by_run = {(r.column_name, r.run_id): r.expected_failures for r in found}
    assert by_run["early", "r6"] is None and by_run["first", "r7"] == 0 and by_run["forgotten", "r8"] == (900 + 7 * 4) / 8


def test_match_days_grow_with_new_matches_only(spark, scratch):
    path = f"{scratch}/match-days"
    day = lambda n: dt.date(2024, 6, n)
    schema = "tournament_id string, stadium_id string, result string, date_id date, extra int"
    first = spark.createDataFrame([("t", "a", "draw", day(1), 1), ("t", "b", "draw", day(1), 1), ("t", "b", "home_win", day(2), 1),
                                   ("t", None, "draw", None, 1), ("u", "a", "draw", dt.date(1950, 1, 1), 1)], schema)
    add_match_days(first, path)
    counts = lambda: {tuple(r)[:-1]: r.match_days for r in match_days(spark, path).collect()}
    found = counts()
    assert found[False, False, False, None, None, None] == 3
    assert found[True, False, False, "t", None, None] == 2 and found[False, True, False, None, "b", None] == 2
    assert found[False, True, False, None, None, None] == 0 and found[True, True, True, "t", None, "draw"] == 0
    add_match_days(first, path)
    assert counts() == found
    add_match_days(spark.createDataFrame([("t", "a", "draw", day(3), 1), ("t", "b", "draw", day(2), 1)], schema), path)
    assert counts()[True, False, False, "t", None, None] == 3 and counts()[True, False, True, "t", None, "draw"] == 3


@pytest.mark.parametrize("by, expected", [
    ([], [(2,)]), (["teams.team_name"], [("A", 1), ("B", 1)]), (["teams.team_code"], [("AAA", 1), ("AAB", 1), ("B", 1)])])
def test_a_match_counts_once_under_mixed_conditions(spark, by, expected):
    fact = spark.createDataFrame([("a", 3, 3, "draw"), ("b", 1, 2, "away_win"), ("b", 0, 0, "draw")],
                                 "home_team_id string, home_goals int, total_goals int, result string")
    teams = spark.createDataFrame([("a", "A", "AAA"), ("a", "A", "AAB"), ("b", "B", "B")], "team_id string, team_name string, team_code string")
    found = star_slice(fact, {"teams": Dimension(teams, "team_id", "home_team_id")}, by, ["total_matches"],
                       [F.length("team_code") <= F.col("home_goals") * 3], ["teams.team_code"])
    assert sorted(map(tuple, found.collect())) == expected
