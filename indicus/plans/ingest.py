"""Ingestion jobs: fetch plan, raw pages to bronze observations, documents and chunks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicus import schemas
from indicus.models import HashingEmbedder
from indicus.operators import embeddings as E
from indicus.operators import ingest as I
from indicus.operators import text as TX
from indicus.operators import warehouse as W
from indicus.operators.search import CHUNK_REF
from indicus.plans.embed import embed_pending, vector_store
from indicus.session import work_dir, written
from indicus.sources import document_stream, remote
from indicus.sources.files import VersionedTable, write_table
from indicus.streaming.common import run_available
from indicus.tables import Tables


def ingest_plan(spark: SparkSession, root: str, country_codes: list[str] | None = None,
                indicator_codes: list[str] | None = None) -> DataFrame:
    t = Tables(spark, root)
    return I.ingest_plan(t.country_seed, t.indicator_seed, country_codes, indicator_codes)


def fetch_observation_pages(spark: SparkSession, root: str, transport_factory, start_year: int | None = None,
                            end_year: int | None = None, total_rate: float = 10.0) -> DataFrame:
    """Fetch every page of each series that is not complete yet, once; returns the stored pages."""
    pages = remote.fetch_observation_pages(unfinished_series(spark, root), transport_factory, start_year, end_year, total_rate,
                                           spark.sparkContext.defaultParallelism)
    return written(pages, "fetch_observation_pages")


def fetch_document_pages(spark: SparkSession, root: str, transport_factory, out: str | None = None,
                         query: document_stream.Query = document_stream.Query(), total_rate: float = 10.0) -> DataFrame:
    """Page through the document metadata of every country; returns all pages landed in ``out``. A later run
    with the same ``out`` fetches only what was added since."""
    out = out or work_dir(spark, "fetch_document_pages")
    countries = [r[0] for r in Tables(spark, root).country_seed.select("country_code").orderBy("country_code").collect()]
    pages = document_stream.read_document_stream(spark, countries, transport_factory, query, total_rate)
    run_available(pages.writeStream.format("parquet").option("path", f"{out}/pages"), f"{out}/checkpoint")
    return spark.read.schema(remote.FETCHED_DOC_PAGE).parquet(f"{out}/pages")


def unfinished_series(spark: SparkSession, root: str) -> DataFrame:
    """The series of the plan that a stopped or partly failed fetch still has to request."""
    t = Tables(spark, root)
    return I.unfinished_series(I.ingest_plan(t.country_seed, t.indicator_seed), t.obs_pages)


def unpack_observation_pages(spark: SparkSession, root: str) -> DataFrame:
    return I.unpack_observation_pages(Tables(spark, root).obs_pages)


def normalize_observations(spark: SparkSession, root: str) -> DataFrame:
    return I.normalize_observations(Tables(spark, root).obs_pages)


def validate_observations(spark: SparkSession, root: str) -> DataFrame:
    records = I.with_load_columns(I.normalize_observations(Tables(spark, root).obs_pages), W.run_timestamp())
    return I.validate_observations(records).select("request_id", "pos", "valid", "reason")


def ingest_observations(spark: SparkSession, root: str, out: str | None = None, source: str = I.OBS_SOURCE,
                        ingested_at: dt.datetime | None = None) -> DataFrame:
    """Land bronze observations (replacing the target) and quarantine rejected records.

    Nothing is written when no rows result; the landed table is returned, read back.
    """
    out = out or work_dir(spark, "ingest_observations")
    landed, rejects = I.land_observations(Tables(spark, root).obs_pages, W.run_timestamp(ingested_at), source)
    bronze, quarantine = f"{out}/bronze_observations", f"{out}/rejected_observations"
    wrote = write_table(landed, bronze, skip_empty=True)
    write_table(rejects, quarantine, skip_empty=True)
    if not wrote:
        return spark.createDataFrame([], schemas.BRONZE_OBSERVATIONS)
    return spark.read.schema(schemas.BRONZE_OBSERVATIONS).parquet(bronze)


def unpack_document_pages(spark: SparkSession, root: str) -> DataFrame:
    return I.unpack_document_pages(Tables(spark, root).doc_pages)


def normalize_documents(spark: SparkSession, root: str) -> DataFrame:
    return I.normalize_document_records(Tables(spark, root).doc_pages)


def settle_documents(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return I.settle_documents(t.doc_pages, t.country_seed)


def ingest_documents(spark: SparkSession, root: str, out: str | None = None, source: str = I.DOC_SOURCE,
                     ingested_at: dt.datetime | None = None) -> DataFrame:
    """Land bronze documents (replacing the target); non-object entries go to a rejects table."""
    out = out or work_dir(spark, "ingest_documents")
    pages = Tables(spark, root).doc_pages
    docs = I.land_documents(pages, W.run_timestamp(ingested_at), source)
    write_table(docs, f"{out}/bronze_documents")
    write_table(I.rejected_document_entries(pages), f"{out}/rejected_documents", skip_empty=True)
    return spark.read.schema(schemas.BRONZE_DOCUMENTS).parquet(f"{out}/bronze_documents")


def fetch_document_text(spark: SparkSession, root: str) -> DataFrame:
    """Usable text of each document from its latest fetch, or null."""
    return TX.latest_texts(Tables(spark, root).doc_texts)


def chunk_text(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping chunks of every document with text."""
    return TX.chunk_documents(TX.latest_texts(Tables(spark, root).doc_texts))


def land_chunks(table: VersionedTable, texts: DataFrame, source: str) -> str:
    """Land the chunks of ``texts`` as a new version, in place of these documents' stored ones.

    Stored chunks of other documents stay, so documents need no folder of their own.
    """
    records, _invalid = TX.split_valid(TX.chunk_records(texts, source), TX.CHUNK_REQUIRED)
    previous = table.read(schemas.BRONZE_CHUNKS)
    if previous is not None:
        records = records.unionByName(previous.join(texts.where("text IS NOT NULL"), "doc_id", "left_anti"))
    return table.commit(records)


def ingest_chunks(spark: SparkSession, root: str, store: str | None = None, source: str = TX.CHUNK_SOURCE) -> DataFrame:
    """Land bronze chunks; each document's previous chunks are replaced by this run's."""
    table = VersionedTable(spark, store or work_dir(spark, "ingest_chunks"))
    path = land_chunks(table, TX.latest_texts(Tables(spark, root).doc_texts), source)
    return spark.read.schema(schemas.BRONZE_CHUNKS).parquet(path)


def refresh_documents(spark: SparkSession, root: str, out: str | None = None, embedder=None) -> DataFrame:
    """Fetched document metadata and bodies to searchable chunks with document details and vectors.

    Lands documents and chunks under ``out`` and adds missing vectors to the store there. Chunks that
    the model fails on have no vector and stay pending for the next run.
    """
    out, t = out or work_dir(spark, "refresh_documents"), Tables(spark, root)
    landed = I.latest_documents(t.doc_pages).withColumn("ingested_at", W.run_timestamp()).withColumn("source", F.lit(I.DOC_SOURCE))
    write_table(landed, f"{out}/bronze_documents")
    documents = spark.read.schema(schemas.BRONZE_DOCUMENTS).parquet(f"{out}/bronze_documents")
    texts = TX.fetched_texts(documents, t.text_fetches)
    path = land_chunks(VersionedTable(spark, f"{out}/chunks"), texts, TX.CHUNK_SOURCE)
    chunks = spark.read.schema(schemas.BRONZE_CHUNKS).parquet(path).join(texts, "doc_id", "left_semi")
    store = vector_store(spark, root, f"{out}/vectors")
    embed_pending(spark, E.chunk_items(chunks), store, embedder or HashingEmbedder(), work_dir(spark, "refresh_documents/embedded"))
    vectors = store.read().where(F.col("ref_type") == CHUNK_REF).select(F.col("ref_id").alias("chunk_id"), "embedding")
    details = documents.select("doc_id", "title", "doc_type", "display_date", "language", "countries")
    return chunks.join(details, "doc_id").join(vectors, "chunk_id", "left").select(
        "chunk_id", "doc_id", "chunk_index", "total_chunks", "text", "title", "doc_type", "display_date", "language",
        "countries", "embedding")


# The result stated in SQL (DuckDB) for page classification.

UNPACK_OBSERVATION_PAGES_SQL = """
SELECT request_id, outcome,
       CAST(CASE WHEN outcome = 'ok' THEN coalesce(json_array_length(body, '$[1]'), 0) ELSE 0 END AS INTEGER) AS records,
       CASE WHEN outcome = 'ok' THEN TRY_CAST(json_extract_string(body, '$[0].pages') AS INTEGER) END AS pages
FROM (
  SELECT *, CASE
    WHEN status <> 200 OR body IS NULL THEN 'http_error'
    WHEN json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) = 2
         AND json_type(body, '$[1]') IN ('ARRAY', 'NULL') THEN 'ok'
    ELSE 'format_error' END AS outcome
  FROM obs_pages
)
"""
