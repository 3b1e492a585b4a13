"""Substring patterns with LIKE wildcards, compiled to Java regular expressions in Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pieces of a pattern: an escaped character, a lone trailing backslash, a wildcard or a literal run.
_PIECES = r"(?s)\\.|\\$|%|_|[^%_\\]+"


def like_regex(pattern: Column | str) -> Column:
    """Regex equivalent of ``'%' || pattern || '%'`` under LIKE rules.

    ``%`` matches any run, ``_`` any one character, and a backslash makes the next character
    literal. A pattern ending in a lone backslash matches nothing (the regex is null).
    """
    p = F.col(pattern) if isinstance(pattern, str) else pattern
    pieces = F.regexp_extract_all(p, F.lit(_PIECES), 0)

    def piece(x: Column) -> Column:
        return (
            F.when(x == "%", F.lit(".*"))
            .when(x == "_", F.lit("."))
            .when(x == "\\", F.lit(None).cast("string"))
            .when(x == "\\\\", F.lit("\\\\"))
            .when(F.startswith(x, F.lit("\\")), F.concat(F.lit("\\Q"), F.substring(x, 2, 1), F.lit("\\E")))
            .otherwise(F.concat(F.lit("\\Q"), x, F.lit("\\E")))
        )

    parts = F.transform(pieces, piece)
    has_null = F.exists(parts, lambda x: x.isNull())
    return F.when(has_null, F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("(?s)"), F.array_join(parts, ""))
    )


def contains_like(text: Column, regex: Column) -> Column:
    """Case-insensitive containment of a compiled ``like_regex`` (both sides lower-cased)."""
    return F.coalesce(F.rlike(F.lower(text), regex), F.lit(False))
