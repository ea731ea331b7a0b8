"""The warehouse's 134 declared data checks, the check report and its history.

Every check warns: failures are reported per check and never stop a build.
Checks name the query whose output they inspect ('team_codes' for the seed).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.operators.checks import Check, report_sql, run_checks
from matchlake.plans.warehouse import Warehouse

_MATCH = ("tournament_name", "tournament_year", "match_number", "round_number", "match_date",
          "location", "home_team", "away_team", "home_goals", "away_goals")

# Columns declared not NULL, per checked table.
NOT_NULL_COLUMNS = {
    "team_codes": ("team_name", "team_code"),
    "bronze_flat_matches": _MATCH,
    "bronze_document_matches": _MATCH,
    "bronze_all_matches": _MATCH,
    "bronze_population": ("country_name", "country_code", "year", "population"),
    "silver_tournaments": ("tournament_id", "tournament_name", "year"),
    "silver_groups": ("group_id", "group_name"),
    "silver_stadiums": ("stadium_id", "stadium_name"),
    "silver_teams": ("team_id", "team_name", "team_code"),
    "silver_team_groups": ("team_group_id", "team_id", "group_id", "tournament_id"),
    "silver_matches": ("match_id", "match_number", "round_number", "match_date", "stadium_id",
                       "home_team_id", "away_team_id", "tournament_id", "home_goals", "away_goals"),
    "gold_dim_teams": ("team_id", "team_name", "team_code"),
    "gold_dim_groups": ("group_id", "group_name"),
    "gold_dim_stadiums": ("stadium_id", "stadium_name"),
    "gold_dim_tournaments": ("tournament_id", "tournament_name", "year"),
    "gold_dim_date": ("date_id", "full_date", "year", "month", "day", "weekday"),
    "gold_fct_matches": ("match_id", "tournament_id", "stadium_id", "home_team_id",
                         "away_team_id", "date_id", "match_number", "round_number", "match_hour",
                         "home_goals", "away_goals", "total_goals", "result", "data_origin"),
    "kpi_team_stats": ("team_id",),
    "kpi_tournament_summary": ("tournament_id",),
    "kpi_stadium_stats": ("stadium_id",),
    "kpi_group_standings": ("group_name",),
}

# Columns declared unique, per checked table.
UNIQUE_COLUMNS = {
    "team_codes": ("team_name", "team_code"),
    "silver_tournaments": ("tournament_id",),
    "silver_groups": ("group_id",),
    "silver_teams": ("team_id", "team_code"),
    "silver_team_groups": ("team_group_id",),
    "silver_stadiums": ("stadium_id", "stadium_name"),
    "silver_matches": ("match_id",),
    "gold_dim_teams": ("team_id", "team_code"),
    "gold_dim_groups": ("group_id",),
    "gold_dim_tournaments": ("tournament_id",),
    "gold_dim_stadiums": ("stadium_id", "stadium_name"),
    "gold_dim_date": ("date_id", "full_date"),
    "gold_fct_matches": ("match_id",),
    "kpi_team_stats": ("team_id",),
    "kpi_tournament_summary": ("tournament_id",),
    "kpi_stadium_stats": ("stadium_id",),
}

# Allowed values, per checked (table, column).
ACCEPTED_VALUES = {
    ("bronze_all_matches", "tournament_year"): (2021, 2024),
    ("bronze_population", "year"): (2021, 2024),
    ("gold_fct_matches", "result"): ("home_win", "away_win", "draw"),
    ("gold_fct_matches", "data_origin"): ("postgresql", "mongodb"),
}

# Foreign keys: (child table, column) to the parent table holding the same column.
RELATIONSHIPS = {
    ("silver_team_groups", "team_id"): "silver_teams",
    ("silver_team_groups", "group_id"): "silver_groups",
    ("silver_team_groups", "tournament_id"): "silver_tournaments",
    ("silver_matches", "stadium_id"): "silver_stadiums",
    ("silver_matches", "home_team_id"): "silver_teams",
    ("silver_matches", "away_team_id"): "silver_teams",
    ("silver_matches", "tournament_id"): "silver_tournaments",
    ("silver_matches", "group_id"): "silver_groups",
    ("gold_fct_matches", "tournament_id"): "gold_dim_tournaments",
    ("gold_fct_matches", "group_id"): "gold_dim_groups",
    ("gold_fct_matches", "stadium_id"): "gold_dim_stadiums",
    ("gold_fct_matches", "home_team_id"): "gold_dim_teams",
    ("gold_fct_matches", "away_team_id"): "gold_dim_teams",
    ("gold_fct_matches", "date_id"): "gold_dim_date",
}


def declared_checks(kinds: tuple[str, ...] = ("not_null", "unique", "accepted_values",
                                              "relationships")) -> list[Check]:
    checks: list[Check] = []
    if "not_null" in kinds:
        checks += [Check(t, c, "not_null") for t, cols in NOT_NULL_COLUMNS.items() for c in cols]
    if "unique" in kinds:
        checks += [Check(t, c, "unique") for t, cols in UNIQUE_COLUMNS.items() for c in cols]
    if "accepted_values" in kinds:
        checks += [Check(t, c, "accepted_values", values=v) for (t, c), v in ACCEPTED_VALUES.items()]
    if "relationships" in kinds:
        checks += [Check(t, c, "relationships", parent=p)
                   for (t, c), p in RELATIONSHIPS.items()]
    return checks


def _child_column(parent_check: Check) -> str:
    # The parent column has the child's name, except the two team roles.
    return "team_id" if parent_check.column in ("home_team_id", "away_team_id") else parent_check.column


def run_declared(w, kinds=("not_null", "unique", "accepted_values", "relationships")) -> DataFrame:
    """Run the declared checks of the given kinds over a Warehouse's outputs."""
    checks = declared_checks(kinds)
    parents = {}

    def table(name: str) -> DataFrame:
        if name in parents:
            return parents[name]
        return getattr(w, name)

    resolved = []
    for check in checks:
        if check.kind == "relationships" and _child_column(check) != check.column:
            alias = f"{check.parent}__{check.column}"
            parents[alias] = getattr(w, check.parent).select(
                F.col(_child_column(check)).alias(check.column))
            check = Check(check.table, check.column, check.kind, parent=alias)
        resolved.append(check)
    counted = {"silver_matches": w.counted_matches, "gold_fct_matches": w.counted_fct_matches} \
        if isinstance(w, Warehouse) else {}
    return run_checks(resolved, table, counted)


def data_check_report(w) -> DataFrame:
    """All 134 declared checks, each with severity 'warn'."""
    return run_declared(w).withColumn("severity", F.lit("warn"))


def append_history(spark: SparkSession, report: DataFrame, path: str, run_id: str,
                   run_at: dt.datetime | None = None) -> None:
    """Append one run's check report to the history table at `path`.

    Rows of earlier runs are never touched: the write is an append, and a
    run_id already present in the history is refused rather than added twice.
    """
    run_at = run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    try:
        seen = spark.read.parquet(path).where(F.col("run_id") == run_id).limit(1).count() > 0
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        seen = False
    if seen:
        raise ValueError(f"run {run_id!r} is already in the check history")
    tagged = report.select(
        F.lit(run_id).alias("run_id"), F.lit(run_at).cast("timestamp_ntz").alias("run_at"),
        F.coalesce(F.col("severity"), F.lit("warn")).alias("severity") if "severity" in report.columns
        else F.lit("warn").alias("severity"),
        "table_name", "column_name", "check_name", "failures", "status")
    tagged.write.mode("append").parquet(path)


def daily_not_null_runs(all_matches: DataFrame) -> DataFrame:
    """A check history by day of play: each day's rows under the matches' not-null checks.

    One row per day and check, in the columns of the history; days are runs.
    """
    columns = NOT_NULL_COLUMNS["bronze_all_matches"]
    days = all_matches.where("match_date IS NOT NULL").groupBy(F.to_date("match_date").alias("run_day")).agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    checks = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns]))
    return days.select("run_day", checks).select(
        F.col("run_day").cast("string").alias("run_id"), F.col("run_day").cast("timestamp_ntz").alias("run_at"),
        F.lit("warn").alias("severity"), F.lit("bronze_all_matches").alias("table_name"), "column_name",
        F.lit("not_null").alias("check_name"), "failures",
        F.when(F.col("failures") > 0, "warn").otherwise("pass").alias("status"))


def unusual_results(history: DataFrame, runs: int = 14, least_runs: int = 7, deviations: int = 3) -> DataFrame:
    """Each run and check of a history, with the failures that its last `runs` runs let one expect.

    A result is unusual if its failures exceed their mean by more than `deviations` sample standard
    deviations; after constant runs that is any rise.  With fewer than `least_runs` earlier runs there
    is no expectation.  The comparison is made in whole numbers, so no rounding decides it.
    """
    check = ["table_name", "column_name", "check_name"]
    before = Window.partitionBy(*check).orderBy("run_at", "run_id").rowsBetween(-runs, -1)
    exact = F.col("failures").cast("decimal(18,0)")
    n, total, squares = (F.count("*").over(before).cast("decimal(4,0)"), F.sum(exact).over(before), F.sum(exact * exact).over(before))
    rows = history.select("*", n.alias("n"), total.alias("total"), squares.alias("squares"))
    # failures - total/n > k * deviation, with both sides multiplied by n and squared.
    above = (F.col("n") * exact - F.col("total")).cast("decimal(18,0)")
    spread = (F.col("n") * F.col("squares") - F.col("total") * F.col("total")).cast("decimal(30,0)")
    enough = F.col("n") >= least_runs
    return rows.select(
        "run_id", "run_at", *check, "failures",
        F.when(enough, F.col("total").cast("double") / F.col("n").cast("double")).alias("expected_failures"),
        (enough & (above > 0) & (above * above * (F.col("n") - 1) > spread * F.col("n") * deviations ** 2)).alias("unusual"))


# reference SQL -----------------------------------------------------------------

def _sql_checks(kind: str):
    out = []
    for check in declared_checks((kind,)):
        if check.kind == "relationships" and _child_column(check) != check.column:
            out.append(Check(check.table, check.column, check.kind,
                             parent=f"(SELECT team_id AS {check.column} FROM {check.parent})"))
        else:
            out.append(check)
    return out


QUALITY_SQL = {
    "check_not_null": report_sql(_sql_checks("not_null")),
    "check_unique": report_sql(_sql_checks("unique")),
    "check_accepted_values": report_sql(_sql_checks("accepted_values")),
    "check_foreign_keys": report_sql(_sql_checks("relationships")),
}
QUALITY_SQL["data_check_report"] = (
    "SELECT *, 'warn' AS severity FROM (\n" + "\nUNION ALL\n".join(
        f"SELECT * FROM ({QUALITY_SQL[k]})" for k in
        ("check_not_null", "check_unique", "check_accepted_values", "check_foreign_keys")) + "\n)")

QUALITY_SQL["unusual_check_results"] = """
WITH runs AS (
  SELECT CAST(match_date AS DATE) AS run_date, """ + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in NOT_NULL_COLUMNS["bronze_all_matches"]) + """
  FROM bronze_all_matches WHERE match_date IS NOT NULL GROUP BY 1),
checks AS (UNPIVOT runs ON * EXCLUDE (run_date) INTO NAME column_name VALUE failures)
SELECT run_date, column_name, failures, CASE WHEN count(*) OVER w >= 7 THEN avg(failures) OVER w END AS expected_failures,
       count(*) OVER w >= 7 AND failures > avg(failures) OVER w + 3 * stddev_samp(failures) OVER w AS unusual
FROM checks WINDOW w AS (PARTITION BY column_name ORDER BY run_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
"""
