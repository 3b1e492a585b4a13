"""Embedding jobs: texts to embed, pending items, store merges and incremental embedding."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from indicus import schemas
from indicus.models import HashingEmbedder
from indicus.operators import embeddings as E
from indicus.operators import warehouse as W
from indicus.operators.search import CHUNK_REF
from indicus.operators.text import distinct_chunks
from indicus.session import work_dir, written
from indicus.sources.files import BucketedTable, RunTable, read_chunk_files
from indicus.tables import Tables

#: A chunk that a stream embedded, with its vector and the number of its batch.
STREAMED = StructType([*schemas.DOC_CHUNKS.fields, *(f for f in schemas.VECTORS.fields if not f.name.startswith("ref_")),
                       StructField("batch", LongType())])


def indicator_text(spark: SparkSession, root: str) -> DataFrame:
    items = E.indicator_items(Tables(spark, root).indicator_seed)
    return items.select(F.col("ref_id").alias("indicator_code"), "text")


def chunk_embedding_text(spark: SparkSession, root: str) -> DataFrame:
    items = E.chunk_items(Tables(spark, root).doc_chunks)
    return items.select(F.col("ref_id").alias("chunk_id"), "text")


def pending_embeddings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return E.pending_embeddings(t.indicator_seed, t.doc_chunks, t.vectors)


def next_id(store: DataFrame) -> int:
    row = store.agg(F.max("id").alias("m")).first()
    return int(row["m"] or 0) + 1


class VectorStore(BucketedTable):
    """Stored vectors. Those that a stream adds lie in runs beside the buckets, so that a micro-batch
    doesn't rewrite the store. Readers see both, and the next merge takes the runs' vectors into the buckets."""

    TAKEN = -2  # the part whose path is the number of streamed batches taken into the buckets

    def __init__(self, spark: SparkSession, base: str):
        super().__init__(spark, base, schemas.VECTORS, E.ITEM_KEY)
        self.streamed = RunTable(spark, f"{self.base}/streamed", STREAMED, distinct_chunks)

    def _not_taken(self) -> tuple[int, DataFrame | None]:
        """The number of streamed batches, and the vectors of those not taken into the buckets."""
        runs, taken = self.streamed.runs(), int(self.current().get(self.TAKEN, (0, "0"))[1])
        batches = runs[-1][1] + 1 if runs else 0
        rows = self.streamed.combine(self.streamed.stored(runs)).where(F.col("batch") >= taken) if batches > taken else None
        return batches, rows and rows.select(F.lit(CHUNK_REF).alias("ref_type"), F.col("chunk_id").alias("ref_id"), "id", "embedding",
                                             "metadata", "created_at").select(*self.schema.names)

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        stored, (_, new) = super().read(buckets), self._not_taken()
        if new is None:
            return stored
        return _put(stored, new if buckets is None else new.where(self.bucket.isin(list(buckets))))

    def merge(self, updates: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        batches, new = self._not_taken()
        if new is not None:
            super().merge(written(new, "streamed_vectors"), _put)
            self.switch({self.TAKEN: str(batches)})
        super().merge(updates, combine)

    def replace(self, df: DataFrame) -> None:
        batches, new = self._not_taken()
        super().replace(df)
        if new is not None:
            self.switch({self.TAKEN: str(batches)})


def _put(stored: DataFrame, new: DataFrame) -> DataFrame:
    return stored.join(new, list(E.ITEM_KEY), "left_anti").unionByName(new)


def vector_store(spark: SparkSession, root: str, base: str | None) -> VectorStore:
    """The job's vector store; a new store starts from the ``vectors`` table of ``root``."""
    table = VectorStore(spark, base or work_dir(spark, "vector_store"))
    table.start_from(f"{root.rstrip('/')}/vectors.parquet")
    return table


def merge_into_store(table: BucketedTable, batch: DataFrame, created_at: dt.datetime | None = None) -> None:
    first_id = next_id(table.read())
    table.merge(batch, lambda stored, new: E.upsert_vectors(stored, new, W.run_timestamp(created_at), first_id))


def upsert_embeddings(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge ``vector_batch`` into the store; returns the merged store."""
    table = vector_store(spark, root, store)
    merge_into_store(table, Tables(spark, root).vector_batch)
    return table.read()


def embed_pending(spark: SparkSession, items: DataFrame, table: BucketedTable, embedder, out: str,
                  batch_size: int = E.EMBED_BATCH, backoff: float = 1.0) -> DataFrame:
    """Embed items not yet in the store, write them once, then merge them into the store."""
    todo = E.pending(items, table.read())
    embedded = E.embed_items(todo, embedder, batch_size=batch_size, backoff=backoff)
    embedded.write.mode("overwrite").parquet(out)
    stored = spark.read.schema(E.EMBEDDED_SCHEMA).parquet(out)
    merge_into_store(table, E.as_batch(stored, W.run_timestamp()))
    return stored


def embed_indicators(spark: SparkSession, root: str, store: str | None = None, embedder=None) -> DataFrame:
    """Embed every catalogue indicator not yet stored; returns the rows stored by this run."""
    table = vector_store(spark, root, store)
    items = E.indicator_items(Tables(spark, root).indicator_seed)
    return embed_pending(spark, items, table, embedder or HashingEmbedder(),
                         f"{table.base}/runs/indicators-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}")


def embed_chunks(spark: SparkSession, root: str, store: str | None = None, embedder=None,
                 chunks_prefix: str | None = None) -> DataFrame:
    """Embed every landed chunk not yet stored; chunks come from ``doc_chunks`` or, with
    ``chunks_prefix``, from every readable chunk file under that folder."""
    table = vector_store(spark, root, store)
    chunks = read_chunk_files(spark, chunks_prefix) if chunks_prefix else Tables(spark, root).doc_chunks
    return embed_pending(spark, E.chunk_items(chunks), table, embedder or HashingEmbedder(),
                         f"{table.base}/runs/chunks-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}")


def migrate_vector_store(spark: SparkSession, root: str, store: str | None = None, model: str = "text-embedding-model-a",
                         embedder=None) -> DataFrame:
    """Bring the store to one embedding model, so that all its vectors can be compared.

    ``embedder`` makes the new vectors; its name counts as the model. Items that it fails on leave
    the store and are added by the next run. Vectors of vanished items are dropped.
    """
    embedder = embedder or HashingEmbedder(name=model)
    t, table = Tables(spark, root), vector_store(spark, root, store)
    old = table.read()
    items = E.indicator_items(t.indicator_seed).unionByName(E.chunk_items(t.doc_chunks))
    plan = written(E.migration_plan(items, old, embedder.name), "migrate_vector_store/plan")
    embedded = written(E.embed_items(plan.where("action != 'kept'"), embedder), "migrate_vector_store/embedded")
    table.replace(E.migrated_store(old, plan, embedded.drop("text"), W.run_timestamp(), next_id(old)))
    return plan.select(*E.ITEM_KEY, "action").join(table.read().select(*E.ITEM_KEY, "embedding"), list(E.ITEM_KEY), "left")


# The result stated in SQL (DuckDB) for the embedding inputs.

INDICATOR_TEXT_SQL = """
SELECT indicator_code,
       'Indicator: ' || indicator_name || chr(10) || 'Code: ' || indicator_code || chr(10)
       || 'Category: ' || CASE WHEN category IS NULL OR category = '' THEN 'N/A' ELSE category END || chr(10)
       || 'Unit: ' || CASE WHEN unit IS NULL OR unit = '' THEN 'N/A' ELSE unit END
       || CASE WHEN description IS NULL OR description = '' THEN '' ELSE chr(10) || 'Description: ' || description END
       AS text
FROM indicator_seed
"""

PENDING_EMBEDDINGS_SQL = """
SELECT 'economic_indicator' AS ref_type, indicator_code AS ref_id FROM indicator_seed
WHERE indicator_code NOT IN (SELECT ref_id FROM vectors WHERE ref_type = 'economic_indicator')
UNION
SELECT 'report_chunk', chunk_id FROM doc_chunks
WHERE chunk_id <> '' AND chunk_id NOT IN (SELECT ref_id FROM vectors WHERE ref_type = 'report_chunk')
"""
