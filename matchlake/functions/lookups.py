"""Small fixed lookups written as map literals, so they stay inside generated code."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Team code to the country code used by the population file.  England, Scotland
# and Wales share the United Kingdom's row; the others use their ISO-3 code.
POPULATION_COUNTRY_CODES = {
    "ENG": "GBR",
    "SCO": "GBR",
    "WAL": "GBR",
    "GER": "DEU",
    "NED": "NLD",
    "POR": "PRT",
    "SUI": "CHE",
    "CRO": "HRV",
    "DEN": "DNK",
}

# Share of the population row that belongs to a team whose country row is
# shared: England, Scotland and Wales of the United Kingdom.  Others get 1.
POPULATION_SHARES = {
    "ENG": Decimal("0.850"),
    "SCO": Decimal("0.080"),
    "WAL": Decimal("0.045"),
}
DEFAULT_SHARE = Decimal("1.000")


def _map_literal(mapping: dict) -> Column:
    items = []
    for key, value in mapping.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def population_country_code(code: Column, mapping: dict[str, str] | None = None) -> Column:
    """Country code under which a team's population is listed; unmapped codes pass."""
    mapping = POPULATION_COUNTRY_CODES if mapping is None else mapping
    if not mapping:
        return code
    return F.coalesce(F.try_element_at(_map_literal(mapping), code), code)


def population_share(code: Column, shares: dict[str, Decimal] | None = None,
                     default: Decimal = DEFAULT_SHARE) -> Column:
    """Exact decimal share of the population row that the team stands for."""
    shares = POPULATION_SHARES if shares is None else shares
    default_col = F.lit(default).cast("decimal(4,3)")
    if not shares:
        return default_col
    lookup = F.create_map(*[x for k, v in shares.items()
                            for x in (F.lit(k), F.lit(v).cast("decimal(4,3)"))])
    return F.coalesce(F.try_element_at(lookup, code), default_col)
