"""Explicit schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


S, I, L, D, B, T = StringType(), IntegerType(), LongType(), DoubleType(), BooleanType(), TimestampType()
VECTOR = ArrayType(FloatType())

COUNTRY_SEED = _s(
    ("country_code", S, False), ("country_name", S, False), ("region", S, False),
    ("income_group", S, False), ("is_asean", S, False), ("is_primary", S, False),
)
#: The country lookup with its flags as booleans.
COUNTRIES = StructType([StructField(f.name, B if f.name.startswith("is_") else f.dataType) for f in COUNTRY_SEED.fields])
INDICATOR_SEED = _s(
    ("indicator_code", S, False), ("indicator_name", S, False), ("source_system", S, False),
    ("category", S, False), ("unit", S, True), ("frequency", S, False), ("description", S, True),
)
OBSERVATIONS = _s(
    ("country_code", S, False), ("country_name", S, False), ("indicator_code", S, False),
    ("indicator_name", S, False), ("year", I, False), ("value", D, True),
    ("ingested_at", T, False), ("source", S, False),
)
OBS_PAGES = _s(
    ("request_id", L, False), ("country_code", S, False), ("indicator_code", S, False),
    ("page", I, False), ("status", I, False), ("fetched_at", T, False), ("body", S, True),
)
DOC_PAGES = _s(
    ("request_id", L, False), ("country_code", S, False), ("offset", I, False),
    ("status", I, False), ("fetched_at", T, False), ("body", S, True),
)
DOC_TEXTS = _s(
    ("doc_id", S, False), ("txt_url", S, True), ("status", I, True),
    ("fetched_at", T, False), ("body", S, True),
)
DOC_CHUNKS = _s(
    ("chunk_id", S, False), ("doc_id", S, False), ("chunk_index", I, False),
    ("total_chunks", I, False), ("text", S, False), ("char_count", I, False), ("source", S, False),
)
VECTORS = _s(
    ("id", L, False), ("ref_type", S, False), ("ref_id", S, False), ("embedding", VECTOR, False),
    ("metadata", S, True), ("created_at", T, False),
)
VECTOR_BATCH = _s(
    ("seq", L, False), ("ref_type", S, False), ("ref_id", S, False), ("embedding", VECTOR, False),
    ("metadata", S, False), ("produced_at", T, False),
)
API_REQUESTS = _s(
    ("request_id", L, False), ("route", S, False), ("country_code", S, True),
    ("indicator_codes", ArrayType(S), True), ("years", ArrayType(I), True), ("region", S, True),
    ("income_group", S, True), ("category", S, True), ("page", I, True), ("page_size", I, True),
    ("q", S, True), ("search_limit", I, True), ("q_vector", VECTOR, True), ("requested_at", T, False),
)
QUESTIONS = _s(
    ("question_id", L, False), ("query", S, False), ("max_indicators", I, False),
    ("profile", S, False), ("search_text", S, True), ("asked_at", T, False),
)
ANALYST_QUESTIONS = StructType([*QUESTIONS.fields, StructField("q_vector", VECTOR)])
TEXT_FETCHES = _s(
    ("fetch_id", L, False), ("txt_url", S, False), ("status", I, False), ("fetched_at", T, False), ("body", S, True),
)
REPLY_TOKENS = _s(("question_id", L, False), ("seq", I, False), ("token", S, False), ("sent_at", T, False))

TABLES = {
    "country_seed": COUNTRY_SEED,
    "indicator_seed": INDICATOR_SEED,
    "observations": OBSERVATIONS,
    "obs_pages": OBS_PAGES,
    "doc_pages": DOC_PAGES,
    "doc_texts": DOC_TEXTS,
    "doc_chunks": DOC_CHUNKS,
    "vectors": VECTORS,
    "vector_batch": VECTOR_BATCH,
    "api_requests": API_REQUESTS,
    "questions": QUESTIONS,
    "analyst_questions": ANALYST_QUESTIONS,
    "text_fetches": TEXT_FETCHES,
    "reply_tokens": REPLY_TOKENS,
}

# Bronze tables written by the ingestion jobs.
BRONZE_OBSERVATIONS = OBSERVATIONS
BRONZE_DOCUMENTS = _s(
    ("doc_id", S, False), ("title", S, False), ("abstract", S, True), ("display_date", S, True),
    ("doc_type", S, True), ("pdf_url", S, True), ("txt_url", S, True),
    ("countries", ArrayType(S), True), ("topics", ArrayType(S), True), ("language", S, True),
    ("ingested_at", T, False), ("source", S, False),
)
BRONZE_CHUNKS = DOC_CHUNKS

OBS_PAGE_META = _s(("page", I, True), ("pages", I, True), ("per_page", I, True), ("total", I, True))

RAW_DOCUMENT_FIELDS = ("id", "display_title", "docdt", "docty", "pdfurl", "txturl", "count", "theme", "lang", "abstract")
RAW_DOCUMENT = StructType(
    [StructField(f, S, True) for f in RAW_DOCUMENT_FIELDS] + [StructField("docna", S, True)]
)
