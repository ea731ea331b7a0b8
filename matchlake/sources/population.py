"""The population CSV file, delivered as numbered lines.

Each line is parsed with Spark's CSV parser (`from_csv`), so quoted names with
commas and doubled quotes come out as written.  The header line names the
columns; empty fields stay '' as in a plain CSV load.  A line that can't be parsed
(an open quote, missing fields) stops the job, since dropping it would lose data.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POPULATION_HEADER = ("Country Name", "Country Code", "Year", "Value")


def header_names(lines: DataFrame) -> list[str]:
    """Column names from line 1 (a single short row reaches the driver)."""
    first = lines.where(F.col("line_no") == 1).select("line").first()
    if first is None:
        raise ValueError("population file has no header line")
    return next(csv.reader([first["line"]]))


def population_csv(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """All-text rows of the population file, one per data line, named by the header."""
    names = header_names(lines) if columns is None else list(columns)
    ddl = ", ".join(f"`c{i}` STRING" for i in range(len(names)))
    parsed = lines.where(F.col("line_no") > 1).select(
        F.from_csv(F.col("line"), ddl, {"escape": '"', "mode": "FAILFAST"}).alias("r"))
    return parsed.select(*[F.coalesce(F.col(f"r.c{i}"), F.lit("")).alias(n)
                           for i, n in enumerate(names)])


def export_csv(lines: DataFrame, path: str) -> None:
    """Write the population rows as a folder of CSV files, each with the header, for tools that read files."""
    population_csv(lines).write.csv(path, header=True, escape='"', emptyValue="")
