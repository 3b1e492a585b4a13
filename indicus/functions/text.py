"""String helpers: whitespace stripping, entity and citation extraction, embedding texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by ``strip_ascii``: space, tab, newline, carriage return, vertical tab, form feed.
ASCII_WHITESPACE = " \t\n\r\x0b\x0c"

# Java regex class of Unicode white space (includes no-break spaces).
UNICODE_SPACE = r"[\s\p{Z}\x{0085}\x{00A0}\x{2007}\x{202F}\x{001C}-\x{001F}]"

# A whole-word token of three ASCII capitals, and a whole-word year 19xx or 20xx.
# Word neighbours are Unicode letters, digits and underscore.
COUNTRY_TOKEN_RE = r"(?<![\p{L}\p{N}_])[A-Z]{3}(?![\p{L}\p{N}_])"
YEAR_RE = r"(?<![\p{L}\p{N}_])(?:19|20)[0-9]{2}(?![\p{L}\p{N}_])"

# A citation marker [IND:CODE]; CODE is one or more characters other than ']'.
CITATION_RE = r"\[IND:([^\]]+)\]"

# A marker of an indicator or a document: [IND:CODE] or [DOC:ID].
SOURCE_RE = r"\[((?:IND|DOC):[^\]]+)\]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ascii(col: Column | str) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return F.btrim(_c(col), F.lit(ASCII_WHITESPACE))


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, as Python's ``str.strip``."""
    return F.regexp_replace(_c(col), rf"\A{UNICODE_SPACE}++|(?<!{UNICODE_SPACE}){UNICODE_SPACE}++\z", "")


def is_blank(col: Column | str) -> Column:
    """True when the text is null or holds only Unicode whitespace."""
    c = _c(col)
    return c.isNull() | F.regexp_like(c, F.lit(rf"\A{UNICODE_SPACE}*+\z"))


def normalize_query(col: Column | str) -> Column:
    """Strip Unicode whitespace at both ends and lower-case; inner whitespace is kept."""
    return F.lower(strip_unicode(col))


def country_tokens(col: Column | str) -> Column:
    """Distinct three-capital tokens in order of first appearance."""
    return F.array_distinct(F.regexp_extract_all(_c(col), F.lit(COUNTRY_TOKEN_RE), 0))


def years(col: Column | str) -> Column:
    """Distinct whole-word years 1900-2099, ascending, as integers."""
    found = F.regexp_extract_all(_c(col), F.lit(YEAR_RE), 0)
    return F.array_sort(F.array_distinct(F.transform(found, lambda y: y.cast("int"))))


def _distinct_matches(col: Column | str, pattern: str) -> Column:
    return F.coalesce(F.array_distinct(F.regexp_extract_all(_c(col), F.lit(pattern), 1)), F.array().cast("array<string>"))


def citations(col: Column | str) -> Column:
    """Distinct codes of ``[IND:CODE]`` markers, in order of first appearance."""
    return _distinct_matches(col, CITATION_RE)


def cited_sources(col: Column | str) -> Column:
    """Distinct ``IND:CODE`` and ``DOC:ID`` citations, in order of first appearance."""
    return _distinct_matches(col, SOURCE_RE)


def _or_na(col: Column) -> Column:
    return F.when(col.isNull() | (col == ""), F.lit("N/A")).otherwise(col)


def indicator_text(name: Column | str = "indicator_name", code: Column | str = "indicator_code",
                   category: Column | str = "category", unit: Column | str = "unit",
                   description: Column | str = "description") -> Column:
    """Text embedded for a catalogue indicator; the description line only when non-empty."""
    desc = _c(description)
    head = F.concat_ws(
        "\n",
        F.concat(F.lit("Indicator: "), _c(name)),
        F.concat(F.lit("Code: "), _c(code)),
        F.concat(F.lit("Category: "), _or_na(_c(category))),
        F.concat(F.lit("Unit: "), _or_na(_c(unit))),
    )
    return F.when(desc.isNull() | (desc == ""), head).otherwise(
        F.concat(head, F.lit("\nDescription: "), desc)
    )


def chunk_embedding_text(doc_id: Column | str = "doc_id", chunk_index: Column | str = "chunk_index",
                         total_chunks: Column | str = "total_chunks", text: Column | str = "text") -> Column:
    """Text embedded for a chunk: document id, 1-based chunk position and content."""
    return F.concat_ws(
        "\n",
        F.concat(F.lit("Document ID: "), F.coalesce(_c(doc_id), F.lit("unknown"))),
        F.concat(
            F.lit("Chunk: "),
            F.coalesce(_c(chunk_index) + 1, F.lit(1)).cast("string"),
            F.lit("/"),
            F.coalesce(_c(total_chunks), F.lit(1)).cast("string"),
        ),
        F.concat(F.lit("Content: "), F.coalesce(_c(text), F.lit(""))),
    )


def build_prompt(context: Column | str, query: Column | str) -> Column:
    """Model prompt: the context block, a blank line, then the original question."""
    return F.concat(
        F.lit("\nContext Data:\n"), _c(context), F.lit("\n\nUser Question: "), _c(query), F.lit("\n")
    )
