"""The tournament document feed: one extended-JSON document per row.

Documents are parsed with `from_json` against a declared schema, so only the
fields the warehouse reads are materialised and leaf values are kept as text
before they are cast.  Broken JSON stops the job (FAILFAST).
"""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.sources.catalog import Layout

# The part of a tournament document that the bronze layer reads.
MATCHES_SCHEMA = (
    "ARRAY<STRUCT<round: STRING, date: STRING, time: STRING, team1: STRING, team2: STRING, "
    "`group`: STRING, ground: STRING, score: STRUCT<ft: ARRAY<STRING>>>>"
)
MATCH_DOCUMENT_SCHEMA = f"name STRING, matches {MATCHES_SCHEMA}"


def parse_documents(doc: Column, schema: str = MATCH_DOCUMENT_SCHEMA) -> Column:
    """Parse document text strictly; malformed JSON fails the query."""
    return F.from_json(doc, schema, {"mode": "FAILFAST"})


def named_documents(documents: DataFrame, name: str, doc_col: str = "doc") -> DataFrame:
    """The documents called `name`.

    Only the name is read from the others' text; broken JSON still fails the query.
    """
    if doc_col not in documents.columns and "matches" in documents.columns:
        return documents.where(F.col("name") == name)
    return documents.where(parse_documents(F.col(doc_col), "name STRING")["name"] == name)


def match_elements(documents: DataFrame, doc_col: str = "doc", carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of each document's matches array, numbered from 1.

    Columns: those `carried` along, name, match_number and the element struct `m`.  An empty or absent
    array yields no rows.  `documents` holds either whole documents in `doc_col`
    or a landed collection with `name` and `matches` (JSON text) columns.
    """
    if doc_col not in documents.columns and "matches" in documents.columns:
        matches = F.from_json(F.col("matches"), MATCHES_SCHEMA, {"mode": "FAILFAST"})
        parsed = documents.select(*carried, F.struct(F.col("name").alias("name"),
                                                     matches.alias("matches")).alias("d"))
    else:
        parsed = documents.select(*carried, parse_documents(F.col(doc_col)).alias("d"))
    return parsed.select(*carried, F.col("d.name").alias("name"), F.posexplode("d.matches").alias("pos", "m")) \
        .select(*carried, "name", (F.col("pos") + 1).cast("int").alias("match_number"), "m")


# collections: key union, text values and sample-based schema --------------------

_TOP = "map<string,string>"


def document_id(doc: Column) -> Column:
    """The document's _id as text: the hex of {"$oid": ...}, else the value as is."""
    raw = F.from_json(doc, _TOP)["_id"]
    return F.coalesce(F.when(raw.startswith("{"), F.from_json(raw, _TOP)["$oid"]), raw)


def key_positions(documents: DataFrame, doc_col: str = "doc") -> DataFrame:
    """(doc_id, pos, key_name): each top-level key of each document with its position."""
    # The id is read before the keys become rows, once for each document.
    keyed = documents.select(document_id(F.col(doc_col)).alias("doc_id"),
                             F.json_object_keys(F.col(doc_col)).alias("keys"))
    return keyed.select("doc_id", F.posexplode("keys").alias("pos", "key_name"))


def key_union(documents: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Every top-level key, ranked by first appearance (documents by _id, keys by position).

    Each scan task folds its documents to one (earliest position) row per key
    before the shuffle, so only the distinct key names, a handful, are ranked.
    An empty collection is an error.
    """
    if documents.isEmpty():
        raise ValueError("the document collection is empty")
    firsts = key_positions(documents, doc_col).groupBy("key_name").agg(
        F.min(F.struct("doc_id", "pos")).alias("first"))
    return firsts.select(
        F.row_number().over(Window.orderBy(F.col("first.doc_id"), F.col("first.pos")))
        .cast("int").alias("ordinal"), "key_name")


def value_as_text(key: str, doc_col: str = "doc") -> str:
    """SQL for a top-level value as text: ObjectId as hex, {"$date": ...} as 'YYYY-MM-DD HH:MM:SS'.

    Other objects and arrays stay JSON text, numbers keep their digits, strings
    pass unchanged and JSON null is NULL.  The instant is shown as its UTC wall clock,
    whatever the session's time zone.
    """
    quoted = key.replace("\\", "\\\\").replace("'", "\\'")
    value = f"from_json(`{doc_col}`, '{_TOP}')['{quoted}']"
    inner = f"CASE WHEN startswith({value}, '{{') THEN from_json({value}, '{_TOP}') END"
    seconds = f"unix_seconds(to_timestamp(({inner})['$date']))"
    stamp = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {seconds})"
    return f"coalesce(({inner})['$oid'], CAST({stamp} AS STRING), {value})"


def _named(expression: str, name: str) -> str:
    return f"{expression} AS `{name.replace('`', '``')}`"


def documents_as_text(documents: DataFrame, columns: list[str], doc_col: str = "doc") -> DataFrame:
    """One all-text row per document with the given top-level keys as columns."""
    return documents.selectExpr(*[_named(value_as_text(c, doc_col), c) for c in columns])


def _type_name(value) -> str:
    """The type the live document table gives to a sample value."""
    if isinstance(value, dict) and set(value) == {"$oid"}:
        return "name"
    if isinstance(value, dict) and set(value) == {"$date"}:
        return "text"
    for kind, name in (((dict, list), "json"), (bool, "boolean"), (int, "int"), (float, "float8")):
        if isinstance(value, kind):
            return name
    return "text"


def sample_document(documents: DataFrame, doc_col: str = "doc") -> str:
    """The document with the smallest _id (one document reaches the driver)."""
    row = documents.select(F.min_by(F.col(doc_col), document_id(F.col(doc_col))).alias("d")).first()
    if row is None or row["d"] is None:
        raise ValueError("the document collection is empty")
    return row["d"]


def inferred_columns(spark, documents: DataFrame, doc_col: str = "doc") -> list[tuple[str, str]]:
    """(column, type) from one sample document: _id first, then keys in sample order."""
    values = json.loads(sample_document(documents, doc_col))
    return [(key, _type_name(values[key])) for key in sorted(values, key=lambda k: k != "_id")]


def register_documents(spark, layout: Layout, path: str, table: str = "eurocup", fmt: str = "parquet",
                       doc_col: str = "doc") -> str:
    """Register a live, typed table over a document collection; a no-op if it exists already.

    The columns come from one sample document, nested values are JSON text, and the
    documents are read at each query.  A value that does not fit the sample's type in
    another document stops that query with a cast error, since NULL would hide it.
    """
    layout.ensure_schema(spark, "raw")
    qualified = layout.table("raw", table)
    if spark.catalog.tableExists(qualified):
        return qualified
    casts = {"int": "BIGINT", "float8": "DOUBLE", "boolean": "BOOLEAN"}
    columns = []
    for name, kind in inferred_columns(spark, spark.read.format(fmt).load(path), doc_col):
        text = value_as_text(name, doc_col)
        columns.append(_named(f"CAST({text} AS {casts[kind]})" if kind in casts else text, name))
    spark.sql(f"CREATE VIEW IF NOT EXISTS {qualified} AS SELECT {', '.join(columns)} FROM {fmt}.`{path}`")
    return qualified


def read_json_lines(spark, path: str, doc_col: str = "doc") -> DataFrame:
    """A JSON-lines export of a collection: one document's text per line, blank lines skipped."""
    lines = spark.read.text(path).withColumnRenamed("value", doc_col)
    return lines.where(F.trim(F.col(doc_col)) != "")


def _walk(value, path: str, found: Counter) -> None:
    """Count (path, type) of everything below a parsed JSON value."""
    inner = ((f"{path}.{key}" if path else key, v) for key, v in value.items()) if isinstance(value, dict) \
        else ((f"{path}[]", v) for v in value)
    for name, v in inner:
        found[name, JSON_TYPES[type(v)]] += 1
        if isinstance(v, (dict, list)):
            _walk(v, name, found)


JSON_TYPES = {dict: "object", list: "array", str: "string", int: "integer", float: "number", bool: "boolean", type(None): "null"}


def field_profile(documents: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Every field path of the documents with each JSON type that it has: path, json_type, occurrences, documents.

    A path is the keys from the top joined by '.', with '[]' for the elements of an array.  Documents may nest in
    any way, which no declared schema covers, so a Python function walks them.  It adds up its counts before
    it returns them: what is shuffled is one row per path, type and task.  Broken JSON stops the job.
    """
    def count(batches):
        occurrences, rows = Counter(), Counter()
        for batch in batches:
            for text in batch["doc"].dropna():
                found: Counter = Counter()
                _walk(json.loads(text), "", found)
                occurrences.update(found)
                rows.update(found.keys())
        yield pd.DataFrame([(*key, n, rows[key]) for key, n in occurrences.items()],
                           columns=["path", "json_type", "occurrences", "documents"])

    counted = documents.select(F.col(doc_col).alias("doc")).mapInPandas(
        count, "path string, json_type string, occurrences long, documents long")
    return counted.groupBy("path", "json_type").agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))
