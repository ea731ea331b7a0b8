"""Hashed surrogate keys.

A key is the lower-case hex MD5 of its parts cast to text and joined by '-', with
a NULL part written as a fixed marker.  Because the key is a pure function of the
natural key, any table can compute the id of a dimension row without a lookup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part, so that keys agree with those of the
# surrogate-key macro the warehouse's ids were first defined with.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: Column | str) -> Column:
    """MD5 of the parts as text joined by '-', NULL parts replaced by the marker.

    Timestamps without a zone cast to 'YYYY-MM-DD HH:MM:SS' and integers to
    decimal digits, so the text hashed never depends on the session time zone.
    """
    texts = [F.coalesce(F.col(p).cast("string") if isinstance(p, str) else p.cast("string"),
                        F.lit(NULL_KEY_PART)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))
