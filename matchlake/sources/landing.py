"""Landing raw data: copied snapshots, live external tables and the seed.

Copies land as all-text tables appended by column name in one INSERT, so a
second landing holds every row twice, as an append-only raw layer should.
External tables copy nothing: the catalog entry points at the source, and each
read sees the source as it is then.  Only schemas ever reach the driver.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.sources.catalog import Layout

SECRET_OPTIONS = ("user", "password", "accesskey", "secretkey", "token")


def discover_schema(source: DataFrame) -> list[tuple[int, str, str]]:
    """(ordinal, column name, lower-case type name) of a source, in ordinal order."""
    return [(i + 1, f.name, f.dataType.simpleString().lower())
            for i, f in enumerate(source.schema.fields)]


def schema_frame(spark: SparkSession, source: DataFrame) -> DataFrame:
    """The discovered schema as rows (ordinal, column_name, data_type)."""
    return spark.createDataFrame(discover_schema(source),
                                 "ordinal int, column_name string, data_type string")


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to string, names and order kept; NULL stays NULL."""
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def create_text_table(spark: SparkSession, qualified: str, columns: list[str]) -> None:
    """CREATE TABLE IF NOT EXISTS with every column typed string."""
    cols = ", ".join(f"`{c}` STRING" for c in columns)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({cols}) USING parquet")


def append_by_name(spark: SparkSession, df: DataFrame, qualified: str) -> None:
    """INSERT INTO ... BY NAME: one commit, columns matched by name."""
    view = f"_landing_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {qualified} BY NAME SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def land_snapshot(spark: SparkSession, source: DataFrame, layout: Layout, table: str,
                  layer: str = "raw", mode: str = "append") -> str:
    """Copy a source into an all-text table of the raw layer.

    mode 'append' adds the rows to what is there; 'overwrite' replaces them.
    Returns the qualified table name.
    """
    layout.ensure_schema(spark, layer)
    qualified = layout.table(layer, table)
    text = as_text(source)
    if mode == "overwrite":
        replace_table(text, qualified)
    elif mode == "append":
        create_text_table(spark, qualified, text.columns)
        append_by_name(spark, text, qualified)
    else:
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
    return qualified


def replace_table(df: DataFrame, qualified: str, partition_by: tuple[str, ...] = ()) -> None:
    """Make `qualified` hold exactly the rows and columns of `df`.

    The table's folder is named explicitly, so a folder that a stopped run left without a
    catalog entry is written over instead of standing in the way.
    """
    schema, table = qualified.rsplit(".", 1)
    folder = df.sparkSession.catalog.getDatabase(schema).locationUri
    df.write.mode("overwrite").format("parquet").partitionBy(*partition_by) \
        .option("path", f"{folder.rstrip('/')}/{table}").saveAsTable(qualified)


def create_live_view(spark: SparkSession, qualified: str, query: str, replace: bool = False) -> str:
    """A view that runs `query` over its sources at each read, and so always shows their present rows.

    Creating the same view again changes nothing.  A view of that name over anything else is an error, since a
    reader would silently get the old source, unless `replace` says that the new one should take its place.
    """
    mark = f"live view {hashlib.md5(query.encode()).hexdigest()}"
    if spark.catalog.tableExists(qualified) and not replace:
        if spark.catalog.getTable(qualified).description != mark:
            raise ValueError(f"{qualified} exists and reads another source; drop it or replace it")
        return qualified
    spark.sql(f"CREATE OR REPLACE VIEW {qualified} COMMENT '{mark}' AS {query}")
    return qualified


def _refuse_secrets(options: dict) -> None:
    secret = [k for k in options if k.lower() in SECRET_OPTIONS]
    if secret or any("password=" in str(v).lower() for v in options.values()):
        raise ValueError(f"credentials can't be stored in the catalog: {secret or 'url'}")


def _quoted(text: str) -> str:
    return "'" + str(text).replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_external(spark: SparkSession, layout: Layout, table: str, fmt: str,
                      path: str | None = None, options: dict | None = None,
                      layer: str = "raw", replace: bool = False) -> str:
    """Register a live table over a source without copying; a no-op if it exists.

    `fmt` is any Spark data source (parquet, csv, json, jdbc ...).  The table's
    columns are the source's own names and types, in source order.  Files are listed and other
    sources asked at every read.  Options are stored in the catalog, so credentials are refused.
    `replace` lets a source that has moved take the place of the old one.
    """
    options = options or {}
    _refuse_secrets(options)
    layout.ensure_schema(spark, layer)
    qualified = layout.table(layer, table)
    pairs = ", ".join(f"{_quoted(k)} = {_quoted(v)}" for k, v in options.items())
    if path:
        return create_live_view(spark, qualified, f"SELECT * FROM {fmt}.`{path}`" + f" WITH ({pairs})" * bool(pairs), replace)
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} USING {fmt}" + f" OPTIONS ({pairs})" * bool(pairs))
    return qualified


def load_seed(spark: SparkSession, seed: DataFrame, layout: Layout,
              table: str = "team_codes") -> str:
    """Replace the seed table with the given rows; loading again never doubles them."""
    layout.ensure_schema(spark, "seed")
    qualified = layout.table("seed", table)
    replace_table(seed.select("team_name", "team_code"), qualified)
    return qualified


def read_relational(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """A remote relational table over JDBC, read in parallel when bounds are given."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions,
                               properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A CSV file as all-text columns named by its header row.

    Doubled quotes inside quoted fields are unescaped and empty fields, quoted or
    not, stay '' rather than NULL, as a plain text copy of the file would have it.  A row that
    can't be parsed stops the job.  Set `multi_line` for files whose quoted fields hold line
    breaks; such a file is read by one task.
    """
    df = spark.read.csv(path, header=True, inferSchema=False, escape='"', multiLine=multi_line,
                        mode="FAILFAST")
    return df.fillna("")


def default_table_name(path: str) -> str:
    """The lower-cased file stem: '/in/Euro_Matches.csv' lands as 'euro_matches'."""
    import os
    return os.path.splitext(os.path.basename(path.rstrip("/")))[0].lower()


def land_csv(spark: SparkSession, path: str, layout: Layout, table: str | None = None,
             mode: str = "append", multi_line: bool = False) -> str:
    """Copy a CSV file into the raw layer as an all-text table."""
    return land_snapshot(spark, read_csv_text(spark, path, multi_line), layout,
                         table or default_table_name(path), mode=mode)


def register_csv(spark: SparkSession, path: str, layout: Layout, table: str | None = None,
                 replace: bool = False) -> str:
    """A live table over a CSV file or a folder of them: all text, empty fields '' as in `read_csv_text`."""
    layout.ensure_schema(spark, "raw")
    names = [c.replace("`", "``") for c in read_csv_text(spark, path).columns]
    columns = ", ".join(f"coalesce(`{c}`, '') AS `{c}`" for c in names)
    return create_live_view(
        spark, layout.table("raw", table or default_table_name(path)),
        f"""SELECT {columns} FROM csv.`{path}` WITH ('header' = 'true', 'escape' = '"', 'mode' = 'FAILFAST')""", replace)
