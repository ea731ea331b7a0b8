"""All editions, the feeds compared, and team ratings, on small rows made up for the tests."""

import datetime as dt
import json
import random

import numpy as np
import pytest

from matchlake import queries
from matchlake.operators.least_squares import pair_ratings
from matchlake.plans import editions, strength
from matchlake.sources.catalog import Layout
from tests.tables import FEED_COLUMNS

GOOD = ("7", "1", "1/6/2021 9:05", "Dome", "Türkiye", "B", "Group A", "2 - 1")


def feed(spark, *changes):
    """GOOD with one change each; a change maps columns to values."""
    rows = [tuple(change.get(c, v) for c, v in zip(FEED_COLUMNS, GOOD)) for change in changes]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FEED_COLUMNS))


def documents(spark, *docs):
    return spark.createDataFrame([(d if isinstance(d, str) else json.dumps(d),) for d in docs], "doc string")


@pytest.mark.parametrize("change, values", [
    ({}, {"tournament_name": "Euro 2021", "round_number": "Matchday 1", "home_team": "Turkey", "match_number": 7,
          "match_date": dt.datetime(2021, 6, 1, 9, 5), "home_goals": 2, "away_goals": 1}),
    ({"match_date": " *28/02/1996 18:00h"}, {"tournament_name": "Euro 1996", "match_date": dt.datetime(1996, 2, 28, 18)}),
    ({"match_number": "", "result": None}, {"match_number": None, "home_goals": None, "away_goals": None}),
    ({"result": "3"}, {"home_goals": 3, "away_goals": None}),
    ({"result": " 3 -  - 4"}, {"home_goals": 3, "away_goals": None}),
    ({"match_date": None}, "no year"), ({"match_date": "01/07/2021"}, "no year"), ({"match_date": ""}, "no year"),
    ({"match_date": "30/02/2021 18:00"}, "match date"), ({"match_date": "1/7/2021 25:00"}, "match date"),
    ({"match_date": "1/7/2021 "}, "match date"),
    ({"result": "2-1"}, "home goals"), ({"result": "1 (4) - 1 (3)"}, "home goals, away goals"),
    ({"match_number": "7a", "result": "1 - x"}, "match number, away goals"),
    ({"match_number": "99999999999"}, "match number"),
])
def test_flat_rows(spark, change, values):
    row = editions.read_flat_rows(feed(spark, change)).first()
    if isinstance(values, str):
        assert row.reason == values
        assert json.loads(row.source) == {c: v for c, v in (dict(zip(FEED_COLUMNS, GOOD)) | change).items() if v is not None}
    else:
        assert row.reason is None and row.source is None
        assert {c: row[c] for c in values} == values


MATCH = {"round": "Final", "date": "2000-07-02", "time": "20:00", "team1": "A", "team2": "B", "ground": "Dome", "score": {"ft": [2, "1"]}}


def test_document_rows(spark):
    elements = [MATCH, None, {}, MATCH | {"time": None}, MATCH | {"date": ""}, MATCH | {"score": {"ft": []}}, MATCH | {"score": None},
                MATCH | {"date": "2000-13-02"}, MATCH | {"time": "late"}, MATCH | {"score": {"ft": ["2-1"]}},
                MATCH | {"score": "2-1"}, MATCH | {"score": {"ft": "2"}}, MATCH | {"score": {"ft": [1, 1.5]}}, 5, "text"]
    reasons = [None] * 7 + ["date", "time", "home goals", "score", "goals", "away goals", "not a match", "not a match"]
    docs = documents(spark, {"name": "EURO 2000", "matches": elements}, {"name": "Euro", "matches": [MATCH]},
                     {"matches": [MATCH]}, {"name": "Euro 2004", "matches": []}, {"name": "Euro 2004"}, "{broken")
    found = editions.read_document_rows(docs).collect()
    named = sorted((r for r in found if r.tournament_name == "EURO 2000"), key=lambda r: r.match_number)
    assert [r.reason for r in named] == reasons
    assert [r.match_number for r in named] == list(range(1, 16))
    assert (named[0].home_goals, named[0].away_goals, named[0].match_date) == (2, 1, dt.datetime(2000, 7, 2, 20))
    assert json.loads(named[7].source) == elements[7]
    assert sorted(r.reason for r in found if r.tournament_name != "EURO 2000") == ["no year", "no year", "not a document"]


def test_every_row_is_loaded_or_set_aside(spark, small_dir):
    sources = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("match_feed", "cup_documents")]
    matches, quarantine = editions.load_all_matches(spark, *sources, Layout.fresh(spark))
    editions.load_all_matches(spark, *sources, Layout(matches.split("_")[0] + "_", None))       # again: replaces
    elements = sources[1].selectExpr("sum(json_array_length(get_json_object(doc, '$.matches'))) AS n").first().n
    assert spark.table(matches).count() + spark.table(quarantine).count() == sources[0].count() + elements
    assert spark.table(quarantine).where("source IS NULL OR reason IS NULL").count() == 0
    bronze = spark.table(matches).where("data_origin = 'postgresql' AND tournament_year = 2021 OR "
                                        "data_origin = 'mongodb' AND tournament_name = 'Euro 2024'")
    expected = queries.bronze_all_matches(spark, small_dir)
    assert bronze.exceptAll(expected).count() == expected.exceptAll(bronze).count() == 0


def test_feeds_compared(spark):
    day = "2021-06-01 18:00:00"
    rows = [(2021, day, "A", "B", 1, 0, o) for o in ("postgresql", "postgresql", "mongodb")]
    rows += [(2021, day, "B", "A", 1, 0, "postgresql"), (None, None, None, "A", 1, 0, "mongodb")]
    rows += [(2021, day, "C", "D", *score) for score in ((1, None, "postgresql"), (1, None, "mongodb"), (2, 0, "mongodb"))]
    rows += [(2021, day, "E", None, *score) for score in ((1, None, "postgresql"), (0, 2, "mongodb"), (0, 2, "postgresql"), (1, None, "mongodb"))]
    matches = spark.createDataFrame(rows, "tournament_year int, match_date string, home_team string, away_team string, "
                                          "home_goals int, away_goals int, data_origin string")
    expected = {("A", "B"): (2, 1, "agree"), ("B", "A"): (1, 0, "only_flat"), (None, "A"): (0, 1, "only_document"),
                ("C", "D"): (1, 2, "differ"), ("E", None): (2, 2, "agree")}
    for table in (matches, matches.unionByName(matches)):
        found = {(r.home_team, r.away_team): r[4:] for r in editions.feed_comparison(table).collect()}
        assert {k: v[2] for k, v in found.items()} == {k: v[2] for k, v in expected.items()}
        if table is matches:
            assert found == expected


def test_ratings_equal_a_dense_solution(spark):
    rng = random.Random(4)
    names = [f"t{k}" for k in range(12)]
    rows = [(*rng.choices(names[:8], k=2), rng.randrange(-4, 5)) for _ in range(60)]
    rows += [("t8", "t9", 3), ("t8", "t9", 3), ("t10", "t10", 1), (None, "t1", 2), ("t11", "t1", None)]
    used, at = rows[:63], {name: k for k, name in enumerate(names[:11])}
    system, right = np.eye(11), np.zeros(11)
    for a, b, d in used:
        side = np.zeros(11)
        side[at[a]] += 1
        side[at[b]] -= 1
        system += np.outer(side, side)
        right += d * side
    table = spark.createDataFrame(rows, "a string, b string, d int")
    found = {r.name: (r.sides, r.rating) for r in pair_ratings(table, "a", "b", "d").collect()}
    assert found.keys() == at.keys()
    assert {name: n for name, (n, _) in found.items()} == {name: sum((a, b).count(name) for a, b, _ in used) for name in found}
    assert np.allclose([found[name][1] for name in at], np.linalg.solve(system, right), atol=1e-10)
    assert abs(sum(r for _, r in found.values())) < 1e-9
    assert pair_ratings(table.limit(0), "a", "b", "d").count() == 0


def test_ratings_of_all_matches(spark, small_dir):
    found = queries.team_strength_ratings(spark, small_dir).collect()
    matches = queries.bronze_all_matches(spark, small_dir).dropna(subset=["home_team", "away_team", "home_goals", "away_goals"])
    assert sum(r.matches for r in found) == 2 * matches.count() and abs(sum(r.rating for r in found)) < 1e-8


def test_population_expectation(spark):
    stats = "team_id string, team_name string, team_code string, matches_played long, points long"
    rows = [("a", "A", "X", 2, 6), ("b", "B", "X", 4, 4), ("b", "B", "Y", 4, 4), ("c", "C", "Z", 1, 0), ("d", "D", "Q", 1, 3), ("e", "E", None, 1, 3)]
    people = {"a": 1000, "b": 10_000, "c": 100_000, "d": 0, "e": None}

    def compare(people):
        teams = spark.createDataFrame([(r[0], r[2], people[r[0]]) for r in rows], "team_id string, team_code string, population_avg long")
        found = strength.results_against_population(spark.createDataFrame(rows, stats), teams).collect()
        assert abs(sum(r.difference for r in found)) < 1e-9
        return {r.team_id: round(r.expected_points_per_match, 9) for r in found}

    # Points per match are 3, 1 and 0 at equal steps of the logarithm: the line falls from 17/6 by 3/2 a step.
    assert compare(people) == {"a": round(17 / 6, 9), "b": round(4 / 3, 9), "c": round(-1 / 6, 9)}
    assert compare(people | dict.fromkeys("abc", 50)) == dict.fromkeys("abc", round(4 / 3, 9))
