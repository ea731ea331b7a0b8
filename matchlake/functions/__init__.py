"""Column expressions shared by the models: keys, parsing, lookups and exact rounding."""

from matchlake.functions.keys import surrogate_key, NULL_KEY_PART
from matchlake.functions.lookups import population_country_code, population_share
from matchlake.functions.numeric import rounded_ratio, rate
from matchlake.functions.text import (
    first_four_digits,
    group_label,
    kickoff_from_day_first,
    kickoff_from_date_and_time,
    round_label,
    score_part,
    team_alias,
)

__all__ = [
    "surrogate_key",
    "NULL_KEY_PART",
    "population_country_code",
    "population_share",
    "rounded_ratio",
    "rate",
    "first_four_digits",
    "group_label",
    "kickoff_from_day_first",
    "kickoff_from_date_and_time",
    "round_label",
    "score_part",
    "team_alias",
]
