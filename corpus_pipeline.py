"""From raw documents to packed training sequences, one stage after another.

Each stage takes the session, the documents that the stage before it kept, and the folder with the
other tables, and returns a DataFrame.  All but the last return the documents' own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.line_dedup import without_repeated_lines
from matchlake.llm.near_duplicates import keep_one_of_each
from matchlake.llm.packing import packed_sequences
from matchlake.llm.quality import keep_good
from matchlake.llm.surrogates import replace_personal_data, session_key
from matchlake.llm.tokenizer import definition
from matchlake.sources.workspace import work_folder, written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def line_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier line already holds; those that have no word left go."""
    return without_repeated_lines(docs).where(F.col("text").rlike(r"\S"))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data."""
    return replace_personal_data(docs, session_key(spark))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the documents' tokens lies in the training sequences."""
    return packed_sequences(docs, definition())


STAGES = [
    ("quality rules", quality_rules),
    ("line deduplication", line_deduplication),
    ("near duplicates", near_duplicate_removal),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is written and read again."""
    folder = work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
