"""The warehouse: every model built once per set of sources, layer by layer.

Models are lazy DataFrames.  The tables many models read (the bronze matches,
the silver entities and the keyed matches) are written once as Parquet under
the session's checkpoint folder and read back, which cuts the lineage, lets
later scans prune columns and push filters, and survives the loss of an
executor.  The folder comes from `spark.checkpoint.dir`; without one, the
models stay plain lineage and are recomputed where they are reused.

What only counts matches takes their ids from the entities in memory on each read: it needs
few of them, and to store them all takes longer than the rest of the build.
"""

from __future__ import annotations

import threading
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast
from matchlake.plans import bronze, gold, kpis, silver
from matchlake.plans.bronze import FeedSettings
from matchlake.sources.catalog import Layout
from matchlake.sources.landing import replace_table
from matchlake.sources.tables import SourceTables
from matchlake.sources.workspace import checkpoint_root, unsorted_partitions

# Each model's published table: (layer, table name).
PUBLISHED_NAMES = {
    "team_codes": ("seed", "team_codes"),
    "bronze_flat_matches": ("bronze", "matches_csv"),
    "bronze_document_matches": ("bronze", "matches_mongo"),
    "bronze_all_matches": ("bronze", "all_matches"),
    "bronze_population": ("bronze", "population"),
    "silver_tournaments": ("silver", "tournament"),
    "silver_groups": ("silver", "groups"),
    "silver_stadiums": ("silver", "stadiums"),
    "silver_teams": ("silver", "teams"),
    "silver_team_groups": ("silver", "re_teams_groups"),
    "silver_matches": ("silver", "matches"),
    "gold_dim_teams": ("gold", "dim_teams"),
    "gold_dim_groups": ("gold", "dim_groups"),
    "gold_dim_stadiums": ("gold", "dim_stadiums"),
    "gold_dim_tournaments": ("gold", "dim_tournaments"),
    "gold_dim_date": ("gold", "dim_date"),
    "gold_fct_matches": ("gold", "fct_matches"),
    "kpi_team_stats": ("gold", "kpi_team_stats"),
    "kpi_group_standings": ("gold", "kpi_group_standings"),
    "kpi_stadium_stats": ("gold", "kpi_stadium_stats"),
    "kpi_tournament_summary": ("gold", "kpi_tournament_summary"),
}


class model(cached_property):
    """A DataFrame built on first use, by one thread at a time for each warehouse."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with instance.building:
            return super().__get__(instance, owner)


__all__ = ["Warehouse", "SourceTables", "FeedSettings", "checkpoint_root"]


def spread(df: DataFrame, tasks: int) -> DataFrame:
    """`df` in `tasks` partitions if it has less than half as many, so a write uses the cores.

    A small input read from one or two files is spread round robin so that the
    tables derived from it are written in parallel.  An input that keeps half of the
    cores busy or more stays as it is: sorting and shuffling all its rows costs more than it gains.
    """
    if 2 * df.rdd.getNumPartitions() >= tasks:
        return df
    return df.repartition(tasks)


class Warehouse:
    """Bronze, silver and gold models over one set of raw sources."""

    def __init__(self, spark: SparkSession, sources: SourceTables, *,
                 settings: FeedSettings = FeedSettings(), work_dir: str | None = None,
                 materialize: bool = True, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                 publish_to: Layout | None = None):
        """`publish_to` makes the shared tables land directly as published catalog tables."""
        self.spark = spark
        self.sources = sources
        self.settings = settings
        self.max_broadcast_rows = max_broadcast_rows
        self.publish_to = publish_to
        self.published: set[str] = set()
        self.building = threading.RLock()
        root = work_dir or checkpoint_root(spark)
        self.work_dir = (f"{root.rstrip('/')}/matchlake-{uuid.uuid4().hex}"
                         if (materialize and root) else None)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> "Warehouse":
        return cls(spark, SourceTables.from_folder(spark, folder), **kwargs)

    def _materialized(self, name: str, df: DataFrame,
                      partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write `df` under the work folder, or as its published table, and read it back.

        With `partition_by`, the table is partitioned on those columns so that
        filters on them prune whole folders; columns keep their order on read.
        """
        columns = df.columns
        if self.publish_to is not None:
            layer, table = PUBLISHED_NAMES[name]
            self.publish_to.ensure_schema(self.spark, layer)
            qualified = self.publish_to.table(layer, table)
            with unsorted_partitions(self.spark):
                replace_table(df, qualified, partition_by)
            self.published.add(qualified)
            return self.spark.table(qualified).select(*columns)
        return self._stored(name, df, partition_by)

    def _stored(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """`df` from a copy under the work folder, if there is one."""
        if self.work_dir is None:
            return df
        path = f"{self.work_dir}/{name}"
        with unsorted_partitions(self.spark):
            df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return self.spark.read.parquet(path).select(*df.columns)

    # bronze -----------------------------------------------------------------
    @model
    def team_codes(self) -> DataFrame:
        return self.sources.team_codes.select("team_name", "team_code")

    def _conformed_flat(self) -> DataFrame:
        feed = spread(self.sources.match_feed, self.spark.sparkContext.defaultParallelism)
        return bronze.flat_matches(feed, self.settings)

    def _conformed_documents(self) -> DataFrame:
        # Documents are large rows and parsing them is the costly part, so they are
        # spread over every core before parsing.
        documents = spread(self.sources.cup_documents, self.spark.sparkContext.defaultParallelism)
        return bronze.document_matches(documents, self.settings)

    def _feed_part(self, origin: str) -> DataFrame | None:
        """One feed's rows of the materialised bronze matches, when origins tell them apart."""
        s = self.settings
        if self.work_dir is None and self.publish_to is None or s.flat_origin == s.document_origin:
            return None
        return self.bronze_all_matches.where(F.col("data_origin") == origin)

    @model
    def bronze_flat_matches(self) -> DataFrame:
        part = self._feed_part(self.settings.flat_origin)
        return self._conformed_flat() if part is None else part

    @model
    def bronze_document_matches(self) -> DataFrame:
        part = self._feed_part(self.settings.document_origin)
        return self._conformed_documents() if part is None else part

    @model
    def bronze_all_matches(self) -> DataFrame:
        union = bronze.all_matches(self._conformed_flat(), self._conformed_documents())
        return self._materialized("bronze_all_matches", union, partition_by=("data_origin",))

    @model
    def bronze_population(self) -> DataFrame:
        return self._materialized("bronze_population",
                                  bronze.population(self.sources.population_lines, self.settings))

    # silver -----------------------------------------------------------------
    @model
    def match_sides(self) -> DataFrame:
        """The distinct sides of all matches: every entity but the stadiums comes from these few rows."""
        return self._stored("match_sides", silver.distinct_sides(self.bronze_all_matches))

    @model
    def silver_tournaments(self) -> DataFrame:
        return self._materialized("silver_tournaments", silver.tournaments(self.match_sides))

    @model
    def silver_groups(self) -> DataFrame:
        return self._materialized("silver_groups", silver.groups(self.match_sides))

    @model
    def silver_stadiums(self) -> DataFrame:
        return self._materialized("silver_stadiums", silver.stadiums(self.bronze_all_matches))

    @model
    def silver_teams(self) -> DataFrame:
        return self._materialized("silver_teams", silver.teams(
            self.match_sides, self.team_codes, self.bronze_population,
            max_broadcast_rows=self.max_broadcast_rows))

    @model
    def silver_team_groups(self) -> DataFrame:
        return self._materialized("silver_team_groups", silver.team_groups(self.match_sides))

    def _entities(self) -> tuple[DataFrame, ...]:
        """What gives the matches their ids."""
        return self.silver_tournaments, self.silver_stadiums, self.silver_teams, self.silver_team_groups

    def _keyed(self, matches: DataFrame) -> DataFrame:
        return silver.counted(silver.keyed_matches(matches, *self._entities(), max_broadcast_rows=self.max_broadcast_rows))

    @model
    def keyed_matches(self) -> DataFrame:
        """The bronze matches with their ids, each with the list of its groups and the number of its rows.

        This is what is stored for readers of whole matches: the home teams' groups repeat most matches several times.
        """
        matches = spread(self.bronze_all_matches, self.spark.sparkContext.defaultParallelism)
        return self._stored("keyed_matches", self._keyed(matches), partition_by=("data_origin",))

    @model
    def counted_matches(self) -> DataFrame:
        """The same matches for what counts them: only the ids that a reader asks for are looked up.

        These are the stored matches if they are there already, or if an entity is too large to be looked
        up in memory, as each read would then shuffle all matches.
        """
        if "keyed_matches" not in vars(self) and all(fits_broadcast(entity, self.max_broadcast_rows) for entity in self._entities()):
            return self._keyed(self.bronze_all_matches)
        return self.keyed_matches

    @model
    def silver_matches(self) -> DataFrame:
        rows = silver.with_groups(self.keyed_matches)
        return rows if self.work_dir else self._materialized("silver_matches", rows)

    # gold -------------------------------------------------------------------
    @model
    def gold_dim_teams(self) -> DataFrame:
        return gold.dim_teams(self.silver_teams)

    @model
    def gold_dim_groups(self) -> DataFrame:
        return gold.dim_groups(self.silver_groups)

    @model
    def gold_dim_stadiums(self) -> DataFrame:
        return gold.dim_stadiums(self.silver_stadiums)

    @model
    def gold_dim_tournaments(self) -> DataFrame:
        return gold.dim_tournaments(self.silver_tournaments)

    @model
    def gold_dim_date(self) -> DataFrame:
        return self._materialized("gold_dim_date", gold.dim_date(self.counted_matches))

    @model
    def gold_fct_matches(self) -> DataFrame:
        # Dates, hours and results are computed before matches are repeated for their groups.
        return silver.with_groups(gold.fct_matches(self.keyed_matches)) if self.work_dir \
            else gold.fct_matches(self.silver_matches)

    @model
    def counted_fct_matches(self) -> DataFrame:
        """The match fact with each match once, the list of its groups and the number of its rows."""
        return gold.fct_matches(self.counted_matches)

    # KPIs -------------------------------------------------------------------
    # KPI tables are small; they are written once so that reports and checks
    # read them instead of aggregating the fact again.
    @model
    def kpi_team_stats(self) -> DataFrame:
        return self._materialized("kpi_team_stats",
                                  kpis.team_stats(self.counted_fct_matches, self.gold_dim_teams))

    @model
    def kpi_group_standings(self) -> DataFrame:
        standings = kpis.group_standings(self.counted_fct_matches, self.gold_dim_teams,
                                         self.gold_dim_groups)
        # Row order is part of the standings, so the sort is applied on every read.
        return self._materialized("kpi_group_standings", standings).orderBy(*kpis.standings_order())

    @model
    def kpi_stadium_stats(self) -> DataFrame:
        return self._materialized("kpi_stadium_stats",
                                  kpis.stadium_stats(self.counted_fct_matches, self.gold_dim_stadiums))

    @model
    def kpi_tournament_summary(self) -> DataFrame:
        return self._materialized("kpi_tournament_summary",
                                  kpis.tournament_summary(self.counted_fct_matches))

    def gold_tables(self) -> dict[str, DataFrame]:
        """The ten gold tables under their published names."""
        return {
            "dim_teams": self.gold_dim_teams,
            "dim_groups": self.gold_dim_groups,
            "dim_stadiums": self.gold_dim_stadiums,
            "dim_tournaments": self.gold_dim_tournaments,
            "dim_date": self.gold_dim_date,
            "fct_matches": self.gold_fct_matches,
            "kpi_team_stats": self.kpi_team_stats,
            "kpi_group_standings": self.kpi_group_standings,
            "kpi_stadium_stats": self.kpi_stadium_stats,
            "kpi_tournament_summary": self.kpi_tournament_summary,
        }

    def layer(self, name: str) -> dict[str, DataFrame]:
        """One layer's models under their published names; later layers are not built."""
        if name == "bronze":
            return {"matches_csv": self.bronze_flat_matches, "matches_mongo": self.bronze_document_matches,
                    "all_matches": self.bronze_all_matches, "population": self.bronze_population}
        if name == "silver":
            return {"tournament": self.silver_tournaments, "groups": self.silver_groups,
                    "stadiums": self.silver_stadiums, "teams": self.silver_teams,
                    "re_teams_groups": self.silver_team_groups, "matches": self.silver_matches}
        if name == "gold":
            return self.gold_tables()
        if name == "seed":
            return {"team_codes": self.team_codes}
        raise ValueError(f"no layer {name!r}")
