"""The four raw inputs of the warehouse, read from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("match_feed", "cup_documents", "population_lines", "team_codes")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def source_state(spark: SparkSession, folder: str) -> tuple:
    """A fingerprint of the raw tables' files: their names, sizes and modification times."""
    paths = [f"{folder.rstrip('/')}/{name}.parquet" for name in RAW_TABLES]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return tuple(files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h"))
                 .agg(F.count("*"), F.sum("h")).first())


@dataclass(frozen=True)
class SourceTables:
    """Raw inputs: flat match feed, document feed, population file lines and seed."""

    match_feed: DataFrame
    cup_documents: DataFrame
    population_lines: DataFrame
    team_codes: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "SourceTables":
        return cls(*(read_table(spark, folder, name) for name in RAW_TABLES))
