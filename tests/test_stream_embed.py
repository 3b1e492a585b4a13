"""Chunks that arrive in several micro-batches end as in the batch job."""

import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from indicus.models import HashingEmbedder
from indicus.operators.text import distinct_chunks
from indicus.plans import embed
from indicus.streaming.embed import stream_embed_chunks
from indicus.tables import Tables


class Counting(HashingEmbedder):
    """Notes every text that it embeds."""

    def __init__(self, log):
        super().__init__(dim=8)
        self.log = log

    def embed(self, texts, task_type):
        with open(self.log, "a", encoding="utf-8") as file:
            file.writelines(f"{t!r}\n" for t in texts)
        return super().embed(texts, task_type)


def test_differing_rows_of_a_chunk_end_as_in_the_batch_job(spark, sf001):
    root, out = tempfile.mkdtemp(prefix="indicus-chunks-"), tempfile.mkdtemp(prefix="indicus-chunks-out-")
    chunks = pd.read_parquet(os.path.join(sf001, "doc_chunks.parquet")).drop_duplicates("chunk_id").head(30)
    stored = pd.read_parquet(os.path.join(sf001, "vectors.parquet"))
    stored = stored[stored["ref_id"].isin(chunks["chunk_id"][:10]) | (stored["ref_type"] != "report_chunk")]
    stored.to_parquet(os.path.join(root, "vectors.parquet"), index=False)
    # made-up revisions: some win over the first rows, some don't, and some belong to chunks stored before
    better, worse = chunks.assign(text="~" + chunks["text"]), chunks.assign(total_chunks=np.int32(0))
    folder = os.path.join(root, "doc_chunks.parquet")
    os.makedirs(folder)
    for i, part in enumerate([chunks[:20], better[5:15], chunks, worse, better[12:25]]):
        path = os.path.join(folder, f"{i}.parquet")
        part.to_parquet(path, index=False)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
    log = os.path.join(out, "log")
    run = lambda: {tuple(r) for r in stream_embed_chunks(spark, root, out=f"{out}/stream", embedder=Counting(log)).collect()}
    streamed = run()
    batch = {(r.ref_type, r.ref_id, r.text) for r in embed.embed_chunks(spark, root, store=f"{out}/batch", embedder=HashingEmbedder(dim=8)).collect()}
    assert streamed == batch and len(batch) > 10
    with open(log, encoding="utf-8") as file:
        lines = file.readlines()
    assert len(lines) == len(set(lines))  # a text is never embedded twice
    assert run() == streamed
    with open(log, encoding="utf-8") as file:
        assert len(file.readlines()) == len(lines)

    store = embed.vector_store(spark, root, f"{out}/stream/vectors").read().where("ref_type = 'report_chunk'")
    vectors = {r.ref_id: r.embedding for r in store.collect()}
    for _, chunk, text in batch:
        assert np.allclose(vectors[chunk], HashingEmbedder(dim=8).embed([text], "retrieval_document")[0])
    assert distinct_chunks(Tables(spark, root).doc_chunks).where(F.col("chunk_id").isin(list(vectors))).count() == 30
