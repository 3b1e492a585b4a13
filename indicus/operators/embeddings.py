"""Incremental embedding: find pending items, embed them in batches, merge into the store.

Items are skipped by key, so a rerun embeds only what is still pending. Model calls run in
``mapInPandas`` on the executors, in sub-batches with retries; a batch that keeps failing is
left out (its items stay pending) instead of failing the job. Because a recomputed stage
would call the model again, callers write the embedded rows once and read them back.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from indicus.functions.text import chunk_embedding_text, indicator_text
from indicus.models import RetryableModelError
from indicus.operators.search import CHUNK_REF, INDICATOR_REF
from indicus.operators.text import distinct_chunks
from indicus.schemas import VECTOR

EMBED_BATCH = 5
EMBED_ATTEMPTS = 5
EMBEDDED_ROWS = 250  # that a task holds before it passes them on
ITEM_KEY = ("ref_type", "ref_id")


def indicator_items(indicators: DataFrame) -> DataFrame:
    """Catalogue indicators as embedding items with their text."""
    return indicators.select(F.lit(INDICATOR_REF).alias("ref_type"), F.col("indicator_code").alias("ref_id"),
                             indicator_text().alias("text"))


def chunk_items(chunks: DataFrame) -> DataFrame:
    """Distinct landed chunks as embedding items with their text."""
    return distinct_chunks(chunks).select(F.lit(CHUNK_REF).alias("ref_type"), F.col("chunk_id").alias("ref_id"),
                                          chunk_embedding_text().alias("text"))


def pending(items: DataFrame, store: DataFrame) -> DataFrame:
    """Items with no stored vector of the same (ref_type, ref_id); exact, case-sensitive."""
    return items.join(store.select(*ITEM_KEY), list(ITEM_KEY), "left_anti")


def pending_embeddings(indicators: DataFrame, chunks: DataFrame, store: DataFrame) -> DataFrame:
    """(ref_type, ref_id) of every catalogue indicator and landed chunk still lacking a vector."""
    keys = indicator_items(indicators).select(*ITEM_KEY).unionByName(chunk_items(chunks).select(*ITEM_KEY))
    return pending(keys, store)


def _call_with_retries(fn, attempts: int, backoff: float):
    for attempt in range(attempts):
        try:
            return fn()
        except RetryableModelError:
            if attempt == attempts - 1:
                raise
            if backoff > 0:
                time.sleep(backoff * (2 ** attempt))


EMBEDDED_SCHEMA = StructType([
    StructField("ref_type", StringType()), StructField("ref_id", StringType()), StructField("text", StringType()),
    StructField("embedding", VECTOR), StructField("metadata", StringType()),
])


def embed_items(items: DataFrame, embedder, batch_size: int = EMBED_BATCH, attempts: int = EMBED_ATTEMPTS,
                backoff: float = 1.0, task_type: str = "retrieval_document") -> DataFrame:
    """Embed ``(ref_type, ref_id, text)`` rows; failed batches are dropped and stay pending.

    ``metadata`` records the embedder actually used.
    """
    meta = json.dumps({"source": embedder.name})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for start in range(0, len(pdf), batch_size):
                part = pdf.iloc[start:start + batch_size]
                texts = part["text"].tolist()
                try:
                    vecs = _call_with_retries(lambda: embedder.embed(texts, task_type), attempts, backoff)
                except Exception:
                    continue
                for (_, r), v in zip(part.iterrows(), vecs):
                    rows.append((r["ref_type"], r["ref_id"], r["text"], np.asarray(v, dtype=np.float32), meta))
                if len(rows) >= EMBEDDED_ROWS:
                    yield pd.DataFrame(rows, columns=EMBEDDED_SCHEMA.names)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=EMBEDDED_SCHEMA.names)

    return items.select("ref_type", "ref_id", "text").mapInPandas(run, EMBEDDED_SCHEMA)


def upsert_vectors(store: DataFrame, batch: DataFrame, created_at: Column, next_id: int) -> DataFrame:
    """Merge a batch into the store by (ref_type, ref_id).

    Batch keys take embedding and metadata from their greatest ``seq``; stored keys keep
    ``id`` and ``created_at``. New keys get ``created_at`` and unique ids from ``next_id`` up.
    Applying the same batch again yields the same store.
    """
    w = Window.partitionBy(*ITEM_KEY).orderBy(F.col("seq").desc())
    latest = batch.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(
        *ITEM_KEY, F.col("embedding").alias("_new_embedding"), F.col("metadata").alias("_new_metadata")
    )
    merged = store.join(latest, list(ITEM_KEY), "full_outer")
    new_id = F.lit(next_id).cast("bigint") + F.monotonically_increasing_id()
    return merged.select(
        F.coalesce(F.col("id"), new_id).alias("id"), *ITEM_KEY,
        F.coalesce(F.col("_new_embedding"), F.col("embedding")).alias("embedding"),
        F.when(F.col("_new_embedding").isNotNull(), F.col("_new_metadata")).otherwise(F.col("metadata")).alias("metadata"),
        F.coalesce(F.col("created_at"), created_at).alias("created_at"),
    )


def migration_plan(items: DataFrame, store: DataFrame, model: str) -> DataFrame:
    """Each item with its text, stored ``id`` and ``created_at``, and an action: ``kept`` if its vector
    is from ``model``, ``replaced`` if it is from another model or names none, ``added`` if there is none."""
    stored = store.select(*ITEM_KEY, "id", "created_at", F.get_json_object("metadata", "$.source").alias("_model"))
    action = F.when(F.col("id").isNull(), "added").when(F.col("_model") == model, "kept").otherwise("replaced")
    return items.join(stored, list(ITEM_KEY), "left").withColumn("action", action).drop("_model")


def migrated_store(store: DataFrame, plan: DataFrame, embedded: DataFrame, created_at: Column, next_id: int) -> DataFrame:
    """The store after a migration: kept vectors as they were, and the new vectors of all other items."""
    kept = store.join(plan.where("action = 'kept'"), list(ITEM_KEY), "left_semi")
    new_id = F.lit(next_id).cast("bigint") + F.monotonically_increasing_id()
    new = plan.where("action != 'kept'").drop("text").join(embedded, list(ITEM_KEY)).withColumn("_new_id", new_id)
    return kept.unionByName(new.select(F.coalesce("id", "_new_id").alias("id"), *ITEM_KEY, "embedding", "metadata",
                                       F.coalesce("created_at", created_at).alias("created_at")))


def as_batch(embedded: DataFrame, produced_at: Column) -> DataFrame:
    """Embedded rows in the shape of a vector batch, ready for ``upsert_vectors``."""
    return embedded.select(F.lit(0).cast("bigint").alias("seq"), *ITEM_KEY, "embedding", "metadata",
                           produced_at.alias("produced_at"))
