"""Matches of teams in several groups: repeated in the keyed matches, stored once.  All rows are made up."""

import glob

import pyarrow.parquet as pq
from matchlake.plans import  reports, silver
from matchlake.plans.match_days import day_sets
from matchlake.plans.warehouse import Warehouse, spread
from matchlake.queries import warehouse_for
from tests.tables import POPULATION_HEADER, write_tables


def test_matches_are_stored_once_however_many_groups_their_team_is_in(spark):
    feed = [(str(k), "1", "12/06/2021 21:00", "Park", "Aland", "Borland", f"Group {g}", "2 - 1") for k, g in enumerate("ABCDE")]
    feed.append(("9", "Final", "11/07/2021 21:00", "Park", "Aland", "Nowhere", "", "0 - 0"))
    feed.append(("10", "Final", "11/07/2021 21:00", "Park", "Nowhere", "Aland", "", "0 - 3"))
    folder = write_tables(feed, [{"name": "Euro 2024", "matches": []}], [POPULATION_HEADER], [("Aland", "ALA")])
    w = Warehouse.from_folder(spark, folder)
    rows = w.silver_matches.collect()
    groups = {r.group_name: r.group_id for r in w.silver_groups.collect()}
    assert len(rows) == 6 * 5 + 1
    for number in (0, 1, 2, 3, 4, 9):
        assert sorted(r.group_id for r in rows if r.match_number == number) == sorted(groups.values())
    assert [r.group_id for r in rows if r.match_number == 10] == [None]
    files = glob.glob(f"{w.work_dir.removeprefix('file:')}/*/**/*.parquet", recursive=True)
    stored = [pq.ParquetFile(f).metadata.num_rows for f in files if "match_id" in pq.ParquetFile(f).schema_arrow.names]
    assert sum(stored) == len(feed)


def test_counting_matches_stores_none_of_their_ids(spark):
    feed = [(str(k), "1", "12/06/2021 21:00", "Park", home, "Borland", group, "2 - 1")
            for k, (home, group) in enumerate([("Aland", "Group A"), ("Aland", "Group B"), (None, "Group B"), ("Aland", None)])]
    folder = write_tables(feed, [{"name": "Euro 2024", "matches": []}], [POPULATION_HEADER], [("Aland", "ALA")])
    w = Warehouse.from_folder(spark, folder)
    assert [(r.matches_hosted, r.home_wins) for r in w.kpi_stadium_stats.collect()] == [(7, 7)]
    assert {r.team_name: r.matches_played for r in w.kpi_team_stats.collect() if r.team_name} == {"Aland": 6, "Borland": 7}
    assert [r.full_date.day for r in w.gold_dim_date.collect()] == [12]
    reports.measures_by_tournament(w).collect()
    files = glob.glob(f"{w.work_dir.removeprefix('file:')}/*/**/*.parquet", recursive=True)
    assert files and not [f for f in files if "match_id" in pq.ParquetFile(f).schema_arrow.names]
    assert w.counted_matches.exceptAll(w.keyed_matches).isEmpty() and w.keyed_matches.exceptAll(w.counted_matches).isEmpty()


def test_entities_are_the_same_from_the_sides_as_from_all_matches(spark):
    matches = spark.createDataFrame(
        [("Cup", 2021, "Group A", "Aland", "Borland"), ("Cup", 2021, "Group B", "Borland", None), ("Cup", 2024, None, "Cerland", "Aland"),
         (None, None, None, None, "Derland"), ("Cup", 2021, "Group A", "Aland", "Borland")],
        "tournament_name string, tournament_year int, group_name string, home_team string, away_team string")
    sides = silver.distinct_sides(matches)
    for derive in (silver.tournaments, silver.groups, silver.team_names, silver.team_groups):
        assert sorted(map(str, derive(sides).collect())) == sorted(map(str, derive(matches).collect()))


def test_bitmaps_are_made_of_distinct_dates(spark, small_dir):
    text = day_sets(warehouse_for(spark, small_dir).counted_fct_matches)._jdf.queryExecution().optimizedPlan().toString()
    bitmaps, dates = text.split("bitmap_construct_agg", 1)
    assert "Aggregate [tournament_id" in dates and "team_name" not in dates


def test_rows_are_only_shuffled_if_most_cores_would_idle(spark):
    partitions = lambda before: spread(spark.range(100).repartition(before), 12).rdd.getNumPartitions()
    assert [partitions(n) for n in (2, 5, 6, 11, 12, 20)] == [12, 12, 6, 11, 12, 20]
