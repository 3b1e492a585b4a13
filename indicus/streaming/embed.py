"""Chunks embedded as they land, each once; a later row of a chunk that the batch job would choose
instead replaces the earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicus import schemas
from indicus.models import HashingEmbedder
from indicus.operators import embeddings as E
from indicus.operators.text import distinct_chunks
from indicus.plans.embed import VectorStore, next_id, vector_store
from indicus.session import work_dir, written
from indicus.streaming.common import run_available, table_stream

CHUNK = schemas.DOC_CHUNKS.names


def chunks_to_embed(best: DataFrame, chosen: DataFrame, stored: DataFrame) -> DataFrame:
    """The chunks that are new, or better than the row ``chosen`` before. Those that were ``stored``
    before the stream stay as they are."""
    same = [F.col(f"best.{c}").eqNullSafe(F.col(f"chosen.{c}")) for c in ("chunk_id", "total_chunks", "text")]
    changed = best.alias("best").join(chosen.alias("chosen"), same, "left_anti")
    return changed.join(stored.join(chosen, "chunk_id", "left_anti"), "chunk_id", "left_anti")


def embed_batch(table: VectorStore, stored: DataFrame, first_id: int, batch: DataFrame, embedder) -> None:
    """Embed what a micro-batch adds and upsert it into the vector store, as one run.

    ``stored`` holds the ids of the chunks in the store when the stream began. The ids of a micro-batch are
    few, so they go to the stored rows and not the other way round.
    """
    batch = written(distinct_chunks(batch.select(*CHUNK)), "arrived_chunks")
    ids, runs = F.broadcast(batch.select("chunk_id")), table.streamed.runs()
    before = table.streamed.stored(runs)
    known = distinct_chunks(before.drop("embedding").join(ids, "chunk_id", "left_semi"))
    best = distinct_chunks(batch.unionByName(known.select(*CHUNK)))
    todo = chunks_to_embed(best, known.select(*CHUNK), stored.join(ids, "chunk_id", "left_semi"))
    embedded = E.embed_items(E.chunk_items(todo), embedder).select(F.col("ref_id").alias("chunk_id"), "embedding", "metadata")
    new_id = F.lit(max(first_id, next_id(before))) + F.monotonically_increasing_id()
    rows = embedded.join(best, "chunk_id").join(known.select("chunk_id", "id", "created_at"), "chunk_id", "left")
    table.streamed.add(rows.withColumn("id", F.coalesce("id", new_id)).withColumn("created_at", F.coalesce("created_at", F.current_timestamp()))
                       .withColumn("batch", F.lit(runs[-1][1] + 1 if runs else 0)))


def stream_embed_chunks(spark: SparkSession, root: str, out: str | None = None, embedder=None,
                        max_files_per_trigger: int | None = 1) -> DataFrame:
    """Run the stream over the landed chunks; returns the items stored by the stream."""
    out = out or work_dir(spark, "stream_embed_chunks")
    table, emb = vector_store(spark, root, f"{out}/vectors"), embedder or HashingEmbedder()
    held = table.read()
    stored = written(held.where(F.col("ref_type") == E.CHUNK_REF).select(F.col("ref_id").alias("chunk_id")), "stored_chunks")
    first_id = next_id(held)
    stream = table_stream(spark, root, "doc_chunks", max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(lambda df, epoch: embed_batch(table, stored, first_id, df, emb)), f"{out}/checkpoint")
    return E.chunk_items(table.streamed.stored())
