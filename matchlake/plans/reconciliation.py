"""Spelling reconciliation: names that differ as written but mean the same thing.

The warehouse compares names exactly, so a stadium written in composed and in
decomposed Unicode is two stadiums, and a team written with stray spaces or in
lower case misses its seed code.  These audits list such variants with how often
each occurs, so they can be merged deliberately rather than silently.

Only distinct names go through the Unicode normalisation, a vectorised pandas
function; the counting and matching are Spark aggregates and joins.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.joins import bounded


def nfc(name: Column) -> Column:
    """Unicode NFC form of a name (NULL stays NULL), computed on Arrow batches.

    The batch function is defined here so that it ships to the Python workers by
    value and needs nothing but the standard library there.
    """
    def to_nfc(names: pd.Series) -> pd.Series:
        import unicodedata
        return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))

    return F.pandas_udf(to_nfc, "string")(name)


def folded(name: Column) -> Column:
    """A name trimmed and lower-cased."""
    return F.lower(F.trim(name))


def stadium_name_variants(w) -> DataFrame:
    """Stadium names that collapse to one name under NFC, trimming and case folding.

    One row per written name whose folded form is shared by another written
    name: the folded form, the name as written and its matches in the bronze
    matches.
    """
    counts = w.bronze_all_matches.where(F.col("location").isNotNull()) \
        .groupBy("location").agg(F.count(F.lit(1)).alias("matches"))
    keyed = counts.withColumn("folded_name", folded(nfc(F.col("location"))))
    shared = keyed.groupBy("folded_name").agg(F.count(F.lit(1)).alias("spellings")) \
        .where(F.col("spellings") > 1).select("folded_name")
    return keyed.join(shared, "folded_name", "left_semi") \
        .select("folded_name", F.col("location").alias("stadium_name"), "matches")


def team_alias_candidates(w) -> DataFrame:
    """Unseeded team names that equal a seeded name once trimmed and lower-cased.

    One row per (unseeded name, seed row): the seeded name and code, and how many
    sides of the bronze matches carry the unseeded name.
    """
    sides = w.bronze_all_matches.select(F.explode(F.array("home_team", "away_team")).alias("name")) \
        .where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("appearances"))
    seed = w.team_codes.where(F.col("team_name").isNotNull())
    unseeded = sides.join(bounded(seed.select(F.col("team_name").alias("name")).distinct(),
                                  w.max_broadcast_rows), "name", "left_anti")
    seeded = seed.select(F.col("team_name").alias("seeded_name"), "team_code",
                         folded(F.col("team_name")).alias("folded_name"))
    return unseeded.withColumn("folded_name", folded(F.col("name"))) \
        .join(bounded(seeded, w.max_broadcast_rows), "folded_name") \
        .select(F.col("name").alias("team_name"), "seeded_name", "team_code", "appearances")


RECONCILIATION_SQL = {
    "stadium_name_variants": """
WITH counts AS (SELECT location, count(*) AS matches FROM bronze_all_matches
                WHERE location IS NOT NULL GROUP BY location),
keyed AS (SELECT lower(trim(nfc_normalize(location))) AS folded_name, location, matches FROM counts)
SELECT folded_name, location AS stadium_name, CAST(matches AS BIGINT) AS matches FROM keyed
WHERE folded_name IN (SELECT folded_name FROM keyed GROUP BY folded_name HAVING count(*) > 1)
""",
    "team_alias_candidates": """
WITH sides AS (SELECT name, count(*) AS appearances FROM (
                 SELECT home_team AS name FROM bronze_all_matches
                 UNION ALL SELECT away_team FROM bronze_all_matches)
               WHERE name IS NOT NULL GROUP BY name),
unseeded AS (SELECT * FROM sides WHERE name NOT IN (
               SELECT team_name FROM team_codes WHERE team_name IS NOT NULL))
SELECT u.name AS team_name, s.team_name AS seeded_name, s.team_code,
       CAST(u.appearances AS BIGINT) AS appearances
FROM unseeded u JOIN team_codes s
  ON lower(trim(s.team_name)) = lower(trim(u.name))
""",
}
