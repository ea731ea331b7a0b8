"""Landing, catalog registration, publishing, the refresh job and the check history."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from matchlake import queries
from matchlake.plans import kpis, quality
from matchlake.plans.bronze import document_matches
from matchlake.sources.catalog import Layout
from matchlake.sources.documents import inferred_columns, register_documents
from matchlake.sources.landing import land_snapshot, register_external
from matchlake.sources.tables import SourceTables


def bag(df):
    return sorted(tuple(r) for r in df.collect())


def text_bag(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_snapshot_appends_by_name(spark, small_dir):
    source = spark.read.parquet(f"{small_dir}/match_feed.parquet")
    layout = Layout.fresh(spark)
    table = land_snapshot(spark, source, layout, "euro_matches_raw")
    assert table == f"{layout.prefix}raw.euro_matches_raw"
    assert bag(spark.table(table)) == bag(source)
    land_snapshot(spark, source.select("result", "match_number"), layout, "euro_matches_raw")
    assert spark.table(table).count() == 2 * source.count()
    assert spark.table(table).where("home_team IS NULL").count() >= source.count()


def test_external_table_reads_live(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    path = os.path.join(folder, "feed")
    spark.createDataFrame([("1", "x")], "a string, b string").write.parquet(path)
    layout = Layout.fresh(spark)
    table = register_external(spark, layout, "feed", "parquet", path)
    assert spark.table(table).count() == 1
    spark.createDataFrame([("2", "y")], "a string, b string").write.mode("append").parquet(path)
    assert spark.table(table).count() == 2
    spark.createDataFrame([("3", "z")] * 4, "a string, b string").write.mode("overwrite").parquet(path)
    assert spark.table(table).count() == 4
    with pytest.raises(ValueError):     # made-up credentials
        register_external(spark, layout, "remote", "jdbc", None, {"url": "jdbc:x", "password": "made-up"})
    register_external(spark, layout, "feed", "parquet", path)
    assert [f.name for f in spark.table(table).schema.fields] == ["a", "b"]


def test_schema_discovery_of_missing_table_fails(spark, scratch):
    with pytest.raises(Exception):
        queries.relational_schema_discovery(spark, os.path.join(scratch, "no-such-folder"))


def test_schema_inference_from_smallest_id(spark):
    docs = ['{"name": "x", "_id": {"$oid": "b"}, "n": 1}',
            '{"edition": 3, "_id": {"$oid": "a"}, "ratio": 0.5, "flag": true, "notes": null, '
            '"when": {"$date": "2024-01-01T00:00:00Z"}, "list": [1], "obj": {"k": 1}, "s": "t"}']
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    assert inferred_columns(spark, df) == [
        ("_id", "name"), ("edition", "int"), ("ratio", "float8"), ("flag", "boolean"),
        ("notes", "text"), ("when", "text"), ("list", "json"), ("obj", "json"), ("s", "text")]


def test_check_history_appends_and_refuses_repeats(spark, small_dir, scratch):
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "history")
    w = queries.warehouse_for(spark, small_dir)
    report = quality.data_check_report(w)
    quality.append_history(spark, report, path, "r1", dt.datetime(2024, 1, 1))
    quality.append_history(spark, report, path, "r2")
    history = spark.read.parquet(path)
    assert history.count() == 268
    assert {r.run_id: r["count"] for r in history.groupBy("run_id").count().collect()} == \
        {"r1": 134, "r2": 134}
    with pytest.raises(ValueError):
        quality.append_history(spark, report, path, "r1")
    assert history.where("run_id = 'r1'").select(F.max("run_at")).first()[0] == dt.datetime(2024, 1, 1)


def test_csv_load_and_live_csv_table(spark, scratch):
    # A small CSV made up for the test: a quoted comma, doubled quotes and blanks.
    from matchlake.sources.landing import land_csv, register_csv
    folder = tempfile.mkdtemp(dir=scratch)
    path = os.path.join(folder, "Population_File.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('Country Name,Country Code,Year,Value\n"a, b",AAA,2021,5\n"x ""q""",BBB,2024,\n'
                'Plain,"",2021,7\n')
    layout = Layout.fresh(spark)
    table = land_csv(spark, path, layout)
    assert table.endswith("raw.population_file")
    rows = sorted(tuple(r) for r in spark.table(table).collect())
    assert rows == [("Plain", "", "2021", "7"), ("a, b", "AAA", "2021", "5"), ('x "q"', "BBB", "2024", "")]
    live = register_csv(spark, path, layout, "population_live")
    assert sorted(tuple(r) for r in spark.table(live).collect()) == rows
    with open(os.path.join(folder, "more.csv"), "w", encoding="utf-8") as f:
        f.write("Country Name,Country Code,Year,Value\nNew,NEW,2021,1\n")
    with pytest.raises(ValueError):     # the name already stands for another source
        register_csv(spark, folder, layout, "population_live")
    assert register_csv(spark, folder, layout, "population_live", replace=True) == live
    assert spark.table(live).count() == 4
    with open(os.path.join(folder, "last.csv"), "w", encoding="utf-8") as f:
        f.write("Country Name,Country Code,Year,Value\nLast,LST,2021,1\n")
    assert spark.table(live).count() == 5 and register_csv(spark, folder, layout, "population_live") == live


def test_types_come_from_the_sample_values(spark):
    doc = ('{"_id": {"$oid": "a"}, "by": {"owner": {"$oid": "b"}}, "at": {"on": {"$date": "2024-01-01"}}, '
           '"none": {}, "big": 12345678901234567890}')
    assert inferred_columns(spark, spark.createDataFrame([(doc,)], "doc string")) == [
        ("_id", "name"), ("by", "json"), ("at", "json"), ("none", "json"), ("big", "int")]


def test_broken_lines_stop_the_job(spark, scratch):
    # Broken CSV made up for the test.
    from matchlake.sources.landing import read_csv_text
    from matchlake.sources.population import population_csv
    for broken in ('"Open,AAA,2021,5', "Short,AAA"):
        lines = spark.createDataFrame([(1, "Country Name,Country Code,Year,Value"), (2, broken)],
                                      "line_no long, line string")
        with pytest.raises(Exception):
            population_csv(lines).collect()
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "x.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('a,b\n"x\ny",1\n')
    assert [tuple(r) for r in read_csv_text(spark, path, multi_line=True).collect()] == [("x\ny", "1")]
    with pytest.raises(Exception):
        read_csv_text(spark, path).collect()


def test_replaced_source_and_simultaneous_first_queries(spark, small_dir, scratch):
    import shutil
    from concurrent.futures import ThreadPoolExecutor
    folder = tempfile.mkdtemp(dir=scratch)
    for name in ("match_feed", "cup_documents", "population_lines", "team_codes"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        counts = list(pool.map(lambda _: queries.bronze_flat_matches(spark, folder).count(), range(4)))
    assert len(set(counts)) == 1 and counts[0] > 0
    feed = spark.read.parquet(f"{small_dir}/match_feed.parquet")
    half = os.path.join(tempfile.mkdtemp(dir=scratch), "half")
    feed.unionByName(feed).coalesce(1).write.parquet(half)
    part = next(f for f in os.listdir(half) if f.endswith(".parquet"))
    shutil.copyfile(f"{half}/{part}", f"{folder}/match_feed.parquet")
    assert queries.bronze_flat_matches(spark, folder).count() == 2 * counts[0]


def test_filtering_on_a_repeated_attribute_counts_a_match_once(spark):
    from matchlake.operators.measures import Dimension, star_slice
    fact = spark.createDataFrame([("t", 3, "draw", "c")], "home_team_id string, total_goals int, result string, cup string")
    teams = spark.createDataFrame([("t", "T", "AA"), ("t", "T", "BB")], "team_id string, team_name string, code string")
    for by in ("teams.team_name", "cup"):
        row = star_slice(fact, {"teams": Dimension(teams, "team_id", "home_team_id")}, [by],
                         filters=[F.col("code").isin("AA", "BB")], filter_attributes=["teams.code"]).first()
        assert row.total_matches == 1


def test_document_table_reads_live(spark, scratch):
    # Documents made up for the test.
    path = os.path.join(scratch, "live-documents")
    add = lambda text, mode: spark.createDataFrame([(text,)], "doc string").write.mode(mode).parquet(path)
    add('{"name": "x", "_id": {"$oid": "a"}, "it\'s": 3, "at": {"$date": "2024-05-06T12:00:00+02:00"}, "m": [1]}', "append")
    layout = Layout.fresh(spark)
    table = register_documents(spark, layout, path)
    first = ("a", "x", 3, "2024-05-06 10:00:00", "[1]")
    assert spark.table(table).columns == ["_id", "name", "it's", "at", "m"]
    assert [tuple(r) for r in spark.table(table).collect()] == [first]
    add('{"_id": {"$oid": "b"}, "it\'s": null}', "append")
    assert register_documents(spark, layout, path) == table
    assert {tuple(r) for r in spark.table(table).collect()} == {first, ("b", None, None, None, None)}
    add('{"_id": {"$oid": "c"}, "name": "z"}', "overwrite")
    assert [tuple(r) for r in spark.table(table).collect()] == [("c", "z", None, None, None)]


def test_broken_documents_of_other_names_stop_the_job(spark):
    # The second document is cut off on purpose.
    docs = spark.createDataFrame([('{"name": "Euro 2024", "matches": []}',), ('{"name": "Other", "matches": [{',)],
                                 "doc string")
    with pytest.raises(Exception, match="(?i)malformed"):
        document_matches(docs).collect()
