"""Parsing of the raw feeds' text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Team names the flat feed spells differently from the rest of the warehouse.
FLAT_FEED_TEAM_ALIASES = {"Türkiye": "Turkey", "Czechia": "Czech Republic"}

# Round labels the flat feed writes as bare matchday numbers.
FLAT_FEED_ROUND_LABELS = {"1": "Matchday 1", "2": "Matchday 2", "3": "Matchday 3"}


def _replace_exact(col: Column, mapping: dict[str, str]) -> Column:
    if not mapping:
        return col
    expr = None
    for raw, label in mapping.items():
        expr = (F.when(col == raw, F.lit(label)) if expr is None
                else expr.when(col == raw, F.lit(label)))
    return expr.otherwise(col)


def round_label(col: Column, mapping: dict[str, str] | None = None) -> Column:
    """'1', '2', '3' become 'Matchday n'; any other label passes unchanged."""
    return _replace_exact(col, FLAT_FEED_ROUND_LABELS if mapping is None else mapping)


def team_alias(col: Column, mapping: dict[str, str] | None = None) -> Column:
    """Replace exact alias spellings; case and spaces of other names are kept."""
    return _replace_exact(col, FLAT_FEED_TEAM_ALIASES if mapping is None else mapping)


def group_label(col: Column) -> Column:
    """Keep a group label only if it begins with 'Group ' (case-sensitive)."""
    return F.when(col.startswith("Group "), col)


def kickoff_from_day_first(col: Column) -> Column:
    """Kick-off from 'D/M/YYYY H:MI' text with junk characters removed.

    Everything but digits, '/', ':' and space is deleted and the rest trimmed.
    Parsing is strict: text that still does not match stops the job.
    """
    cleaned = F.trim(F.regexp_replace(col, r"[^0-9/: ]", ""))
    return F.to_timestamp_ntz(cleaned, F.lit("d/M/yyyy H:mm"))


def kickoff_from_date_and_time(date: Column, time: Column) -> Column:
    """Wall-clock kick-off from 'YYYY-MM-DD' and 'H:MI'; NULL if either is absent."""
    return F.concat(date, F.lit(" "), time).cast("timestamp_ntz")


def score_part(result: Column, part: int) -> Column:
    """Goals from an 'H - A' score: part 1 or 2, as an integer.

    A NULL, missing or blank part gives NULL; surrounding spaces are ignored;
    any other text fails the cast and stops the job.
    """
    text = F.trim(F.split_part(result, F.lit(" - "), F.lit(part)))
    return F.nullif(text, F.lit("")).cast("int")


def first_four_digits(col: Column) -> Column:
    """First run of four digits in the text, as an integer; NULL if there is none."""
    return F.regexp_substr(col, F.lit(r"\d{4}")).cast("int")
