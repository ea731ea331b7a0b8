"""Build small raw-table folders for tests (all rows are made up for the tests)."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

FEED_COLUMNS = ("match_number", "round_number", "match_date", "location", "home_team",
                "away_team", "group_name", "result")


def write_tables(feed_rows, documents, population_lines, seed_rows, folder: str | None = None) -> str:
    """Write the four raw tables as Parquet files in a new folder and return it."""
    folder = folder or tempfile.mkdtemp(prefix="matchlake-tables-")
    feed = {c: [r[i] for r in feed_rows] for i, c in enumerate(FEED_COLUMNS)}
    pq.write_table(pa.table(feed, schema=pa.schema([(c, pa.string()) for c in FEED_COLUMNS])),
                   os.path.join(folder, "match_feed.parquet"))
    docs = [d if isinstance(d, str) else json.dumps(d, ensure_ascii=False) for d in documents]
    pq.write_table(pa.table({"doc": pa.array(docs, pa.string())}),
                   os.path.join(folder, "cup_documents.parquet"))
    pq.write_table(pa.table({"line_no": pa.array(list(range(1, len(population_lines) + 1)), pa.int64()),
                             "line": pa.array(population_lines, pa.string())}),
                   os.path.join(folder, "population_lines.parquet"))
    pq.write_table(pa.table({"team_name": pa.array([r[0] for r in seed_rows], pa.string()),
                             "team_code": pa.array([r[1] for r in seed_rows], pa.string())}),
                   os.path.join(folder, "team_codes.parquet"))
    return folder


POPULATION_HEADER = "Country Name,Country Code,Year,Value"
