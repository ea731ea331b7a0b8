"""Report measures and slicing of the star schema.

A slice joins the fact to just the dimensions it needs, filters, groups by any
fact or dimension attribute and evaluates measures.  Dimensions are reduced to
distinct (key, attribute) pairs first, so a duplicated dimension row never
counts a fact row twice, and a NULL or unmatched key falls into one NULL group,
as in a left join.  The team dimension is reached through one active role,
home or away.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.numeric import rate
from matchlake.operators.copies import count_rows, mean_rows, sum_rows
from matchlake.operators.joins import DEFAULT_BROADCAST_ROWS, bounded

# The nine report measures, in report order.
MEASURE_NAMES = ("total_matches", "total_goals", "avg_goals_per_match", "home_wins",
                 "away_wins", "draws", "home_win_rate", "away_win_rate", "draw_rate")

_OUTCOMES = {"home_wins": "home_win", "away_wins": "away_win", "draws": "draw"}
_RATES = {"home_win_rate": "home_wins", "away_win_rate": "away_wins", "draw_rate": "draws"}


@dataclass(frozen=True)
class Dimension:
    """A dimension table and the fact column that reaches it."""

    table: DataFrame
    key: str
    fact_key: str


def measure_aggregates(fact: DataFrame, names, row_filter: Column | None = None) -> dict[str, Column]:
    """Aggregate columns for the base measures (the rates are derived afterwards).

    `row_filter` restricts matches and goals but not the outcome counts, which
    replace an outer filter on the result as the report model evaluates them.
    """
    def within(col: Column) -> Column:
        return col if row_filter is None else F.when(row_filter, col)

    wanted = set(names) | {_RATES[n] for n in names if n in _RATES}
    if any(n in _RATES for n in names):
        wanted.add("total_matches")
    aggs: dict[str, Column] = {}
    if "total_matches" in wanted:
        aggs["total_matches"] = count_rows(fact, None if row_filter is None else F.coalesce(row_filter, F.lit(False)))
    if "total_goals" in wanted:
        aggs["total_goals"] = sum_rows(fact, within(F.col("total_goals")))
    if "avg_goals_per_match" in wanted:
        aggs["avg_goals_per_match"] = mean_rows(fact, within(F.col("total_goals"))).cast("double")
    for name, outcome in _OUTCOMES.items():
        if name in wanted:
            aggs[name] = count_rows(fact, F.col("result") == outcome)
    for column in ("home_goals", "away_goals"):
        if column in wanted:
            aggs[column] = sum_rows(fact, within(F.col(column)))
    return aggs


def with_rates(df: DataFrame, names) -> DataFrame:
    rates = {n: rate(F.col(_RATES[n]), F.col("total_matches")) for n in names if n in _RATES}
    return df.withColumns(rates) if rates else df


def any_not_null(columns: list[str]) -> Column:
    """True when at least one of the columns holds a value."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNotNull()
    return cond


def _split(ref: str) -> tuple[str | None, str]:
    return tuple(ref.split(".", 1)) if "." in ref else (None, ref)


def resolves(df: DataFrame, condition: Column) -> bool:
    """Whether a condition needs no other columns than those of `df`; nothing is run."""
    try:
        df.where(condition).schema
    except AnalysisException:
        return False
    return True


def star_slice(fact: DataFrame, dimensions: dict[str, Dimension], by: list[str],
               measures=MEASURE_NAMES, filters: list[Column] | None = None,
               filter_attributes: list[str] = (), result_filter: Column | None = None,
               drop_empty: bool = False,
               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Evaluate `measures` over the fact grouped by `by` and filtered by `filters`.

    `by` and `filter_attributes` name fact columns or '<dimension>.<attribute>';
    the grouping column is the attribute's own name, and `filters` are conditions
    over fact columns and those attributes.  A condition on one dimension picks its rows before
    the join, so a fact row counts once however many of them it reaches; one that reaches none
    is left out.  A condition over a dimension and the fact, or two dimensions, is tested on every row that they
    reach together, and the fact row counts once in its group if any passes.  `result_filter` is a condition on the
    fact's result that narrows matches and goals but not the outcome counts.
    With `drop_empty`, groups whose measures are all NULL are left out.
    """
    needed: dict[str, list[str]] = {}
    for ref in list(by) + list(filter_attributes):
        dim, attr = _split(ref)
        if dim is not None and attr not in needed.setdefault(dim, []):
            needed[dim].append(attr)
    out_cols = [_split(ref)[1] for ref in by]
    joined, left = fact, list(filters or [])
    own: dict[str, list[Column]] = {}
    for dim_name, attrs in needed.items():
        own[dim_name] = [c for c in left if resolves(dimensions[dim_name].table.select(*attrs), c)]
        left = [c for c in left if not any(c is o for o in own[dim_name])]
    separate = all(resolves(fact, c) for c in left)
    if not separate:
        joined = joined.withColumn("_fact_row", F.monotonically_increasing_id())
    for dim_name, attrs in needed.items():
        d = dimensions[dim_name]
        key = f"_{dim_name}_key"
        pairs = d.table.select(F.col(d.key).alias(key), *[F.col(a) for a in attrs])
        for cond in own[dim_name]:
            pairs = pairs.where(cond)
        if separate:
            # Attributes that only filter have done their work; kept, they would repeat fact rows.
            pairs = pairs.select(key, *[a for a in attrs if f"{dim_name}.{a}" in by])
        joined = joined.join(bounded(pairs.distinct(), max_broadcast_rows),
                             F.col(d.fact_key) == F.col(key), "inner" if own[dim_name] else "left").drop(key)
    for cond in left:
        joined = joined.where(cond)
    if not separate:
        joined = joined.dropDuplicates(["_fact_row", *out_cols])
    aggs = measure_aggregates(joined, measures, result_filter)
    grouped = joined.groupBy(*out_cols).agg(*[c.alias(n) for n, c in aggs.items()])
    result = with_rates(grouped, measures).select(*out_cols, *measures)
    if drop_empty:
        result = result.where(any_not_null(list(measures)))
    return result


def role_dimension(teams: DataFrame, role: str) -> Dimension:
    """The team dimension reached through the home or the away side."""
    if role not in ("home", "away"):
        raise ValueError(f"team role must be 'home' or 'away', not {role!r}")
    return Dimension(teams, "team_id", f"{role}_team_id")
