"""Matches of every edition in both feeds, and how the feeds agree where they overlap.

The bronze models take one tournament from each feed and stop at a value they can't read, which suits a
feed that is known to be clean.  Older editions aren't.  Here a row that can't be read is set aside with
its source text and the reason, and all others are conformed by the same rules.  Both kinds of row are
written in one pass over the sources, partitioned so that a reader of one kind never opens the other's files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.text import first_four_digits, group_label, round_label, team_alias
from matchlake.plans.bronze import MATCH_COLUMNS, FeedSettings
from matchlake.plans.warehouse import spread
from matchlake.sources.catalog import Layout
from matchlake.sources.landing import replace_table

READ_COLUMNS = (*MATCH_COLUMNS, "source", "reason")
DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$"


def _present(text: Column) -> Column:
    """The text without surrounding spaces; NULL if nothing is left."""
    return F.nullif(F.trim(text), F.lit(""))


def _unread(name: str, text: Column, value: Column) -> Column:
    """`name` when there is a text but no value could be read from it."""
    return F.when(_present(text).isNotNull() & value.isNull(), F.lit(name))


def _with_reason(rows: DataFrame, source: Column, *faults: Column) -> DataFrame:
    reason = F.nullif(F.concat_ws(", ", *faults), F.lit(""))
    return rows.withColumn("reason", reason).withColumn("source", F.when(F.col("reason").isNotNull(), source)) \
        .select(*READ_COLUMNS)


def read_flat_rows(match_feed: DataFrame, settings: FeedSettings = FeedSettings()) -> DataFrame:
    """Every flat row conformed, with a reason and its source text if it can't be read.

    The edition is the year between a slash and a space in the raw date.
    """
    raw = {c: F.col(f"raw.{c}") for c in match_feed.columns}
    year = F.nullif(F.regexp_extract(raw["match_date"], r"/(\d{4}) ", 1), F.lit("")).cast("int")
    cleaned = F.trim(F.regexp_replace(raw["match_date"], "[^0-9/: ]", ""))
    goals = [_present(F.split_part(raw["result"], F.lit(" - "), F.lit(part))) for part in (1, 2)]
    rows = match_feed.select(F.struct(*match_feed.columns).alias("raw")).select(
        "raw",
        F.concat(F.lit("Euro "), year.cast("string")).alias("tournament_name"),
        year.alias("tournament_year"),
        _present(raw["match_number"]).try_cast("int").alias("match_number"),
        round_label(raw["round_number"], settings.flat_round_labels).alias("round_number"),
        F.regexp_replace(cleaned, DAY_FIRST, "$3-$2-$1 $4:$5").try_cast("timestamp_ntz").alias("match_date"),
        raw["location"].alias("location"),
        team_alias(raw["home_team"], settings.flat_team_aliases).alias("home_team"),
        team_alias(raw["away_team"], settings.flat_team_aliases).alias("away_team"),
        group_label(raw["group_name"]).alias("group_name"),
        goals[0].try_cast("int").alias("home_goals"), goals[1].try_cast("int").alias("away_goals"),
        F.lit(settings.flat_origin).alias("data_origin"))
    return _with_reason(
        rows, F.to_json("raw"),
        F.when(F.col("tournament_year").isNull(), F.lit("no year")),
        _unread("match number", raw["match_number"], F.col("match_number")),
        F.when(F.col("tournament_year").isNotNull(), _unread("match date", raw["match_date"], F.col("match_date"))),
        _unread("home goals", goals[0], F.col("home_goals")), _unread("away goals", goals[1], F.col("away_goals")))


def read_document_rows(cup_documents: DataFrame, settings: FeedSettings = FeedSettings(),
                       doc_col: str = "doc") -> DataFrame:
    """Every match element of every document conformed, with a reason and its JSON text if it can't be read.

    A document that isn't JSON, or whose matches aren't a list, counts as one row that can't be read.
    """
    document = F.from_json(doc_col, "name STRING, matches ARRAY<STRING>, broken STRING",
                           {"columnNameOfCorruptRecord": "broken"})
    elements = cup_documents.select(document.alias("d")).select(
        F.col("d.name").alias("name"), F.col("d.broken").isNotNull().alias("broken"),
        F.posexplode(F.when(F.col("d.broken").isNotNull(), F.array("d.broken")).otherwise(F.col("d.matches")))
        .alias("pos", "element"))
    fields = "round STRING, date STRING, time STRING, team1 STRING, team2 STRING, `group` STRING, ground STRING, score STRING"
    m = F.col("m")
    parsed = elements.withColumn("m", F.from_json("element", fields)) \
        .withColumn("score", F.from_json(m["score"], "ft STRING")) \
        .withColumn("ft", F.from_json("score.ft", "ARRAY<STRING>"))
    goals = [_present(F.get("ft", k)) for k in (0, 1)]
    date, time = _present(m["date"]), _present(m["time"])
    rows = parsed.select(
        "element", "broken", "m", "score", "ft",
        F.col("name").alias("tournament_name"), first_four_digits(F.col("name")).alias("tournament_year"),
        F.when(~F.col("broken"), F.col("pos") + 1).cast("int").alias("match_number"),
        m["round"].alias("round_number"),
        F.concat(date, F.lit(" "), time).try_cast("timestamp_ntz").alias("match_date"),
        m["ground"].alias("location"), m["team1"].alias("home_team"), m["team2"].alias("away_team"),
        group_label(m["group"]).alias("group_name"),
        goals[0].try_cast("int").alias("home_goals"), goals[1].try_cast("int").alias("away_goals"),
        F.lit(settings.document_origin).alias("data_origin"))
    is_object = F.ltrim("element").startswith("{")
    return _with_reason(
        rows, F.col("element"),
        F.when(F.col("broken"), F.lit("not a document")),
        F.when(~F.col("broken") & F.col("element").isNotNull() & ~is_object, F.lit("not a match")),
        F.when(~F.col("broken") & F.col("tournament_year").isNull(), F.lit("no year")),
        _unread("date", date, date.try_cast("date")),
        _unread("time", time, F.concat(F.lit("2000-01-01 "), time).try_cast("timestamp_ntz")),
        _unread("score", m["score"], F.when(F.ltrim(m["score"]).startswith("{"), 1)),
        _unread("goals", F.col("score.ft"), F.when(F.ltrim("score.ft").startswith("["), 1)),
        _unread("home goals", goals[0], F.col("home_goals")), _unread("away goals", goals[1], F.col("away_goals")))


def read_all_rows(match_feed: DataFrame, cup_documents: DataFrame, settings: FeedSettings = FeedSettings()) -> DataFrame:
    """Both feeds' rows, readable or not; nothing is merged and repeats stay."""
    tasks = match_feed.sparkSession.sparkContext.defaultParallelism
    return read_flat_rows(spread(match_feed, tasks), settings).unionByName(
        read_document_rows(spread(cup_documents, tasks), settings))


def all_matches(match_feed: DataFrame, cup_documents: DataFrame, settings: FeedSettings = FeedSettings()) -> DataFrame:
    """The readable matches of every edition, in the bronze match schema."""
    return read_all_rows(match_feed, cup_documents, settings).where("reason IS NULL").select(*MATCH_COLUMNS)


def load_all_matches(spark: SparkSession, match_feed: DataFrame, cup_documents: DataFrame, layout: Layout,
                     settings: FeedSettings = FeedSettings()) -> tuple[str, str]:
    """Write all editions; returns the names of the match table and of the quarantine.

    One table holds both kinds of row, and a view shows each: the matches, and what could not be
    read with data_origin, source and reason.  Loading again replaces them.
    """
    layout.ensure_schema(spark, "bronze")
    table, matches, quarantine = (layout.table("bronze", name) for name in ("edition_rows", "all_editions", "unreadable_matches"))
    rows = read_all_rows(match_feed, cup_documents, settings)
    replace_table(rows.withColumn("readable", F.col("reason").isNull()), table, ("readable",))
    spark.sql(f"CREATE OR REPLACE VIEW {matches} AS SELECT {', '.join(MATCH_COLUMNS)} FROM {table} WHERE readable")
    spark.sql(f"CREATE OR REPLACE VIEW {quarantine} AS SELECT data_origin, source, reason FROM {table} WHERE NOT readable")
    return matches, quarantine


def feed_comparison(matches: DataFrame, settings: FeedSettings = FeedSettings()) -> DataFrame:
    """Each match of either feed, how often each delivers it, and whether their scores agree.

    A match is a year, day, home and away team; NULL is a value like any other.  The feeds agree
    when every score that one has for the match is also in the other.  Rows are counted per score first, so
    a match delivered any number of times crosses the shuffle as a few rows.
    """
    match = ["tournament_year", "match_day", "home_team", "away_team"]
    scores = matches.withColumn("match_day", F.to_date("match_date")).groupBy(*match, "home_goals", "away_goals").agg(
        F.count_if(F.col("data_origin") == settings.flat_origin).alias("flat"),
        F.count_if(F.col("data_origin") == settings.document_origin).alias("document"))
    in_both = (F.col("flat") > 0) & (F.col("document") > 0)
    return scores.groupBy(*match).agg(
        F.sum("flat").alias("flat_rows"), F.sum("document").alias("document_rows"), F.every(in_both).alias("same")).select(
        *match, "flat_rows", "document_rows",
        F.when(F.col("document_rows") == 0, "only_flat").when(F.col("flat_rows") == 0, "only_document")
        .when(F.col("same"), "agree").otherwise("differ").alias("status"))


ALL_EDITIONS_MATCH_LOAD_SQL = r"""
WITH flat AS (
  SELECT f.*, try_cast(nullif(regexp_extract(match_date, '/(\d{4}) ', 1), '') AS INTEGER) AS y,
         trim(regexp_replace(match_date, '[^0-9/: ]', '', 'g')) AS d,
         nullif(trim(split_part(result, ' - ', 1)), '') AS h, nullif(trim(split_part(result, ' - ', 2)), '') AS a
  FROM match_feed f),
elements AS (
  SELECT doc ->> 'name' AS name, unnest(CAST(doc -> 'matches' AS JSON[])) AS m,
         generate_subscripts(CAST(doc -> 'matches' AS JSON[]), 1) AS pos
  FROM (SELECT CAST(doc AS JSON) AS doc FROM cup_documents))
SELECT 'Euro ' || y AS tournament_name, y AS tournament_year, try_cast(match_number AS INTEGER) AS match_number,
       CASE round_number WHEN '1' THEN 'Matchday 1' WHEN '2' THEN 'Matchday 2'
                         WHEN '3' THEN 'Matchday 3' ELSE round_number END AS round_number,
       try_strptime(d, '%d/%m/%Y %H:%M') AS match_date, location,
       CASE home_team WHEN 'Türkiye' THEN 'Turkey' WHEN 'Czechia' THEN 'Czech Republic' ELSE home_team END AS home_team,
       CASE away_team WHEN 'Türkiye' THEN 'Turkey' WHEN 'Czechia' THEN 'Czech Republic' ELSE away_team END AS away_team,
       CASE WHEN starts_with(group_name, 'Group ') THEN group_name END AS group_name,
       try_cast(h AS INTEGER) AS home_goals, try_cast(a AS INTEGER) AS away_goals, 'postgresql' AS data_origin
FROM flat
WHERE y IS NOT NULL AND try_strptime(d, '%d/%m/%Y %H:%M') IS NOT NULL
  AND (coalesce(trim(match_number), '') = '' OR try_cast(match_number AS INTEGER) IS NOT NULL)
  AND (h IS NULL OR try_cast(h AS INTEGER) IS NOT NULL) AND (a IS NULL OR try_cast(a AS INTEGER) IS NOT NULL)
UNION ALL
SELECT name, CAST(regexp_extract(name, '\d{4}') AS INTEGER), CAST(pos AS INTEGER), m ->> 'round',
       CAST((m ->> 'date') || ' ' || (m ->> 'time') AS TIMESTAMP), m ->> 'ground', m ->> 'team1', m ->> 'team2',
       CASE WHEN starts_with(m ->> 'group', 'Group ') THEN m ->> 'group' END,
       CAST(m -> 'score' -> 'ft' ->> 0 AS INTEGER), CAST(m -> 'score' -> 'ft' ->> 1 AS INTEGER), 'mongodb'
FROM elements WHERE regexp_matches(name, '\d{4}')
"""

CROSS_FEED_MATCH_RECONCILIATION_SQL = """
WITH m AS (SELECT *, CAST(match_date AS DATE) AS match_day,
                  coalesce(CAST(home_goals AS VARCHAR), '-') || ':' || coalesce(CAST(away_goals AS VARCHAR), '-') AS score
           FROM all_editions_match_load)
SELECT tournament_year, match_day, home_team, away_team,
       count(*) FILTER (WHERE data_origin = 'postgresql') AS flat_rows,
       count(*) FILTER (WHERE data_origin = 'mongodb') AS document_rows,
       CASE WHEN count(*) FILTER (WHERE data_origin = 'mongodb') = 0 THEN 'only_flat'
            WHEN count(*) FILTER (WHERE data_origin = 'postgresql') = 0 THEN 'only_document'
            WHEN list_sort(list(DISTINCT score) FILTER (WHERE data_origin = 'mongodb'))
               = list_sort(list(DISTINCT score) FILTER (WHERE data_origin = 'postgresql')) THEN 'agree'
            ELSE 'differ' END AS status
FROM m GROUP BY tournament_year, match_day, home_team, away_team
"""
