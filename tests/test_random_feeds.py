"""Randomly generated dirty feeds agree with the reference SQL.

All teams, stadiums and scores are generated for the test.  Each example writes
small raw tables and compares several models with DuckDB over the same files.
"""

import random

import pytest

from matchlake.plans.warehouse import Warehouse
from tests.oracle import assert_matches_reference
from tests.tables import POPULATION_HEADER, write_tables

TEAMS = ["Alpha", "Beta", "Türkiye", "Czechia", "Turkey", " Alpha", "gamma", None, "Delta"]
GROUPS = ["Group A", "Group B", "group b", "Group  C", "", None, "Knockout stage"]
ROUNDS = ["1", "2", "3", "Final", "Round of 16", "Matchday 2"]
RESULTS = ["1 - 0", "0 - 0", "2 - 3", "", None, "4", "0 - 1 "]
PLACES = ["Arena", "Dome", None, "", "Café", "Café"]
DATES = ["11/06/2021 21:00", "1/7/2021 9:05", " 12/06/2021 18:00h", "13/06/2021 15:00*",
         "11/06/2024 21:00", None, "11/06/2021"]

MODELS = ["bronze_all_matches", "silver_teams", "silver_team_groups", "silver_matches",
          "gold_dim_date", "kpi_team_stats", "kpi_group_standings", "kpi_stadium_stats",
          "kpi_tournament_summary", "report_goals_by_visiting_team", "check_unique",
          "check_foreign_keys"]


def generated_tables(seed: int) -> str:
    rng = random.Random(seed)
    feed = []
    for i in range(rng.randint(5, 40)):
        feed.append((str(rng.randint(1, 30)), rng.choice(ROUNDS), rng.choice(DATES),
                     rng.choice(PLACES), rng.choice(TEAMS), rng.choice(TEAMS),
                     rng.choice(GROUPS), rng.choice(RESULTS)))
    feed += feed[: rng.randint(0, 3)]
    docs = []
    for d in range(rng.randint(1, 4)):
        matches = []
        for _ in range(rng.randint(0, 6)):
            m = {"round": rng.choice(["Matchday 1", "Quarter-finals", "Final"]),
                 "date": "2024-06-%02d" % rng.randint(10, 30), "team1": rng.choice(TEAMS),
                 "team2": rng.choice(TEAMS)}
            if rng.random() < 0.8:
                m["time"] = rng.choice(["9:00", "21:00", "18:30"])
            if rng.random() < 0.7:
                m["group"] = rng.choice(["Group A", "Group B", "group a"])
            if rng.random() < 0.8:
                m["ground"] = rng.choice(["Arena", "Dome", "Park"])
            if rng.random() < 0.85:
                ft = rng.choice([[1, 0], [2, 2], ["3", "1"], [1]])
                m["score"] = {"ft": ft}
            matches.append(m)
        docs.append({"_id": {"$oid": "%024x" % d}, "name": rng.choice(["Euro 2024", "Euro 2020"]),
                     "matches": matches})
    docs += docs[: rng.randint(0, 1)]
    population = [POPULATION_HEADER, "United Kingdom,GBR,2021,1000", "United Kingdom,GBR,2024,1003",
                  "Alphaland,ALP,2021,700", "Alphaland,ALP,2024,", '"Beta, Republic",BET,2024,55']
    seed_rows = [("Alpha", "ALP"), ("Beta", "BET"), ("Turkey", "ENG"), ("Beta", "SCO"),
                 ("Delta", None)]
    return write_tables(feed, docs, population, seed_rows)


@pytest.mark.parametrize("seed", range(6))
def test_generated_feeds(spark, seed):
    folder = generated_tables(seed)
    w = Warehouse.from_folder(spark, folder)
    from matchlake.plans import quality, reports
    frames = {
        "check_unique": lambda: quality.run_declared(w, ("unique",)),
        "check_foreign_keys": lambda: quality.run_declared(w, ("relationships",)),
        "report_goals_by_visiting_team": lambda: reports.goals_by_visiting_team(w),
    }
    for name in MODELS:
        df = frames[name]() if name in frames else getattr(w, name)
        assert_matches_reference(df, folder, name)
