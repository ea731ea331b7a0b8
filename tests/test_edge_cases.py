"""Dirty inputs, one at a time.  All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from matchlake.functions.numeric import rounded_ratio
from matchlake.plans import bronze
from matchlake.sources.documents import key_union
from matchlake.sources.population import population_csv


def feed(spark, *rows):
    cols = "match_number string, round_number string, match_date string, location string, " \
           "home_team string, away_team string, group_name string, result string"
    return spark.createDataFrame(list(rows), cols)


def docs(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "doc string")


def test_scores(spark):
    rows = bronze.flat_matches(feed(
        spark,
        ("1", "1", "11/06/2021 21:00", "A", "X", "Y", "Group A", ""),
        ("2", "1", "11/06/2021 21:00", "A", "X", "Y", "Group A", "2"),
        ("3", "1", "11/06/2021 21:00", "A", "X", "Y", "Group A", "0 - 0 "),
        ("4", "1", "11/06/2021 21:00", "A", "X", "Y", "Group A", None),
    )).orderBy("match_number").collect()
    assert [(r.home_goals, r.away_goals) for r in rows] == [(None, None), (2, None), (0, 0), (None, None)]


def test_unparseable_score_stops_the_job(spark):
    df = bronze.flat_matches(feed(spark, ("1", "1", "11/06/2021 21:00", "A", "X", "Y", "", "2-1")))
    with pytest.raises((PySparkException, Py4JJavaError)):
        df.collect()


def test_dates_and_filter(spark):
    rows = bronze.flat_matches(feed(
        spark,
        ("1", "2", "1/6/2021 9:00", "A", "Türkiye", "Czechia", "group c", "1 - 0"),
        ("2", "3", "11/06/2021", "A", "X", "Y", "Group A", "1 - 0"),
        ("3", "Final", " 14/06/2021 18:00h ", "A", " X", "Y ", "Group  C", "1 - 0"),
        ("4", "1", None, "A", "X", "Y", "Group A", "1 - 0"),
        ("5", "1", "11/06/2020 21:00", "A", "X", "Y", "Group A", "2-1"),
    )).orderBy("match_number").collect()
    assert [r.match_number for r in rows] == [1, 3]
    first, third = rows
    assert first.match_date == dt.datetime(2021, 6, 1, 9, 0)
    assert (first.round_number, first.home_team, first.away_team, first.group_name) == \
        ("Matchday 2", "Turkey", "Czech Republic", None)
    assert third.match_date == dt.datetime(2021, 6, 14, 18, 0)
    assert (third.round_number, third.home_team, third.away_team, third.group_name) == \
        ("Final", " X", "Y ", "Group  C")


def test_documents(spark):
    out = bronze.document_matches(docs(
        spark,
        '{"name": "Euro 2024", "matches": []}',
        '{"name": "Euro 2024"}',
        '{"name": "Euro 2020", "matches": [{"team1": "A", "team2": "B"}]}',
        '{"name": "Euro 2024", "matches": [{"round": "Matchday 1", "date": "2024-06-14", '
        '"team1": "A", "team2": "B", "group": "group a", "score": {"ft": [1]}}, '
        '{"round": "Round of 16", "date": "2024-06-30", "time": "9:00", "team1": "C", '
        '"team2": "D", "score": {"ft": ["3", "2"]}}]}',
    )).orderBy("match_number").collect()
    assert [(r.match_number, r.match_date, r.group_name, r.home_goals, r.away_goals)
            for r in out] == [(1, None, None, 1, None),
                              (2, dt.datetime(2024, 6, 30, 9, 0), None, 3, 2)]
    assert {(r.tournament_name, r.tournament_year, r.data_origin) for r in out} == \
        {("Euro 2024", 2024, "mongodb")}


def test_broken_document_stops_the_job(spark):
    with pytest.raises((PySparkException, Py4JJavaError)):
        bronze.document_matches(docs(spark, '{"name": "Euro 2024", "matches": [')).collect()


def test_empty_collection_is_an_error(spark):
    with pytest.raises(ValueError):
        key_union(spark.createDataFrame([], "doc string"))


def test_population_csv_quotes_and_blanks(spark):
    lines = spark.createDataFrame(
        [(1, "Country Name,Country Code,Year,Value"),
         (2, '"a, b",AAA,2021,5'),
         (3, '"x ""q""",BBB,2024,'),
         (4, "Plain,,2021,7")], "line_no long, line string")
    rows = population_csv(lines).orderBy("Value").collect()
    assert [tuple(r) for r in rows] == [('x "q"', "BBB", "2024", ""), ("a, b", "AAA", "2021", "5"),
                                        ("Plain", "", "2021", "7")]


@pytest.mark.parametrize("n,d,scale,mult,expected", [
    (1, 201, 2, 1, Decimal("0.00")), (23, 80, 1, 100, Decimal("28.8")),
    (201, 200, 2, 1, Decimal("1.01")), (5, 2, 0, 1, Decimal("3")), (-5, 2, 0, 1, Decimal("-3")),
    (1, 0, 2, 1, None), (10 ** 15 + 1, 2 * 10 ** 15, 0, 1, Decimal("1")),
])
def test_exact_rounding(spark, n, d, scale, mult, expected):
    df = spark.createDataFrame([(n, d)], "n long, d long")
    got = df.select(rounded_ratio(F.col("n"), F.col("d"), scale, mult).alias("r")).first().r
    assert got == expected


def test_results_do_not_depend_on_the_session_time_zone(spark, small_dir):
    from matchlake.plans.warehouse import Warehouse

    def snapshot():
        w = Warehouse.from_folder(spark, small_dir, materialize=False)
        ids = tuple(w.bronze_all_matches.agg(
            F.count(F.lit(1)), F.min("match_date"), F.max("match_date"),
            F.sum(F.pmod(F.xxhash64(F.col("match_date").cast("string"), "match_number"),
                         F.lit(1000000007)))).first())
        dates = sorted(tuple(r) for r in w.gold_dim_date.collect() if r.date_id is not None)
        keys = sorted(r.match_id for r in w.silver_matches.select("match_id").distinct().collect())
        return ids, dates, keys

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_exact_rounding_against_decimal_arithmetic(spark):
    import random
    from decimal import ROUND_HALF_UP, localcontext

    rng = random.Random(7)
    pairs = [(rng.randint(-10 ** rng.randint(1, 15), 10 ** rng.randint(1, 15)),
              rng.randint(1, 10 ** rng.randint(1, 12))) for _ in range(2000)]
    pairs += [(23, 80), (1, 201), (5, 2), (-5, 2), (0, 7), (7, 14), (-7, 14)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", rounded_ratio(F.col("n"), F.col("d"), 2).alias("r2"),
                    rounded_ratio(F.col("n"), F.col("d"), 1, multiplier=100).alias("pct")).collect()
    with localcontext() as ctx:
        ctx.prec = 80
        for r in got:
            exact = Decimal(r.n) / Decimal(r.d)
            assert r.r2 == exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), (r.n, r.d)
            assert r.pct == (exact * 100).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP), (r.n, r.d)
