"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key text used for a null natural key, so a null never collides with a real value.
NULL_KEY_TEXT = "_indicus_null_"


def surrogate_key(col: Column | str) -> Column:
    """Lower-case hex MD5 of the key's text (integers as decimal text)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.md5(F.coalesce(c.cast("string"), F.lit(NULL_KEY_TEXT)))
