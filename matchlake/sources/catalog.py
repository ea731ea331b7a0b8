"""Where the warehouse's layers live in the Spark catalog.

Each layer is a schema (raw, bronze, silver, gold, seed).  A `Layout` can give
every schema a common prefix and a base folder, so several warehouses (say, a
production one and a rehearsal) can share one catalog without touching each
other's tables.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

LAYERS = ("raw", "bronze", "silver", "gold", "seed")


@dataclass(frozen=True)
class Layout:
    """Schema names (prefix + layer) and, optionally, the folder holding them."""

    prefix: str = ""
    location: str | None = None

    def schema(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.schema(layer)}.{name}"

    def ensure_schema(self, spark: SparkSession, layer: str) -> str:
        """CREATE SCHEMA IF NOT EXISTS for one layer; returns the schema name."""
        name = self.schema(layer)
        where = f" LOCATION '{self.location.rstrip('/')}/{name}.db'" if self.location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name}{where}")
        return name

    @classmethod
    def fresh(cls, spark: SparkSession, root: str | None = None) -> "Layout":
        """A layout no other run uses: a new prefix and folder.

        The folder is under `root`, else under the session's checkpoint folder.
        """
        from matchlake.sources.workspace import work_folder
        token = uuid.uuid4().hex[:10]
        location = f"{root.rstrip('/')}/catalog-{token}" if root else work_folder(spark, "catalog")
        return cls(prefix=f"w{token}_", location=location)
