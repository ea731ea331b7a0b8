"""Tournament documents delivered again or in newer versions, each counted once.

The stream keeps one state row for each document: its latest version so far.  A batch stores the matches of the
documents that it brought, in a folder of its own, and a reader takes each document from the last batch that
has it.  A batch that is repeated after a stop writes the same folder again, and an old or repeated delivery
stores the same latest version once more, so neither changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchlake.plans.bronze import MATCH_COLUMNS, FeedSettings, document_matches
from matchlake.sources.documents import document_id
from matchlake.streaming.feeds import CUP_DOCUMENTS_SCHEMA, FeedStream


def updated_at(doc: Column) -> Column:
    """The instant in a document's `updated` field, NULL if it has none."""
    top = "map<string,string>"
    return F.to_timestamp(F.from_json(F.from_json(doc, top)["updated"], top)["$date"])


def latest_documents(documents: DataFrame) -> DataFrame:
    """(document_id, doc): the version of each document that was updated last.

    One without an update is older than any with it, and of equals the text that sorts last counts.
    """
    doc = F.col("doc")
    return documents.groupBy(document_id(doc).alias("document_id")) \
        .agg(F.max(F.struct(updated_at(doc).alias("updated"), "doc")).alias("latest")).select("document_id", "latest.doc")


def keep_latest_matches(spark: SparkSession, feed: FeedStream, path: str, checkpoint: str,
                        settings: FeedSettings = FeedSettings(), available_now: bool = True) -> StreamingQuery:
    """Keep under `path` what `latest_matches` reads; start again with the same checkpoint after a stop."""
    def store(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        # The matches come first: a batch counts for its documents once it is in `documents`.
        document_matches(batch, settings, carried=("document_id",)).write.mode("overwrite").parquet(f"{path}/matches/batch={number}")
        batch.select("document_id").write.mode("overwrite").parquet(f"{path}/documents/batch={number}")
        batch.unpersist()

    writer = latest_documents(feed.read(spark, CUP_DOCUMENTS_SCHEMA)).writeStream.outputMode("update") \
        .foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def latest_matches(spark: SparkSession, path: str) -> DataFrame:
    """The matches of each document's latest version, with document_id."""
    last = spark.read.parquet(f"{path}/documents").groupBy("document_id").agg(F.max("batch").alias("batch"))
    return spark.read.parquet(f"{path}/matches").join(last, ["document_id", "batch"]).select("document_id", *MATCH_COLUMNS)


LATEST_DOCUMENT_MATCHES_SQL = r"""
WITH versions AS (
  SELECT CAST(doc AS JSON) AS d, coalesce(json_extract_string(CAST(doc AS JSON), '$._id."$oid"'), CAST(doc AS JSON) ->> '_id') AS document_id,
         row_number() OVER (PARTITION BY coalesce(json_extract_string(CAST(doc AS JSON), '$._id."$oid"'), CAST(doc AS JSON) ->> '_id')
           ORDER BY CAST(json_extract_string(CAST(doc AS JSON), '$.updated."$date"') AS TIMESTAMPTZ) DESC NULLS LAST, doc DESC) AS n
  FROM cup_documents),
elements AS (
  SELECT document_id, d ->> 'name' AS name, unnest(CAST(d -> 'matches' AS JSON[])) AS m, generate_subscripts(CAST(d -> 'matches' AS JSON[]), 1) AS pos
  FROM versions WHERE n = 1 AND d ->> 'name' = 'Euro 2024')
SELECT document_id, name AS tournament_name, 2024 AS tournament_year, CAST(pos AS INTEGER) AS match_number, m ->> 'round' AS round_number,
       CAST((m ->> 'date') || ' ' || (m ->> 'time') AS TIMESTAMP) AS match_date, m ->> 'ground' AS location,
       m ->> 'team1' AS home_team, m ->> 'team2' AS away_team,
       CASE WHEN starts_with(m ->> 'group', 'Group ') THEN m ->> 'group' END AS group_name,
       CAST(m -> 'score' -> 'ft' ->> 0 AS INTEGER) AS home_goals, CAST(m -> 'score' -> 'ft' ->> 1 AS INTEGER) AS away_goals,
       'mongodb' AS data_origin
FROM elements
"""
