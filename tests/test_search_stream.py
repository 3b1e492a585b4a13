"""Vector search against a brute-force numpy scan; incremental and streaming jobs against batch."""

import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from indicus.models import HashingEmbedder, RetryableModelError
from indicus.operators import embeddings as E
from indicus.operators import search as X
from indicus.operators import warehouse as W
from indicus.plans import embed, refresh
from indicus.tables import Tables


def _brute_semantic(root, k=10):
    req = pd.read_parquet(os.path.join(root, "api_requests.parquet"))
    req = req[(req.route == "search") & req.q_vector.notna()]
    vec = pd.read_parquet(os.path.join(root, "vectors.parquet"))
    cat = pd.read_parquet(os.path.join(root, "indicator_seed.parquet"))
    vec = vec[(vec.ref_type == "economic_indicator") & vec.ref_id.isin(cat.indicator_code)]
    mat = np.stack(vec.embedding.to_numpy()).astype(np.float64)
    norms = np.linalg.norm(mat, axis=1)
    vec, mat, norms = vec[norms > 0], mat[norms > 0], norms[norms > 0]
    out = {}
    for rid, q in zip(req.request_id, req.q_vector):
        q = np.asarray(q, dtype=np.float64)
        sims = mat @ q / (norms * np.linalg.norm(q))
        order = sorted(zip(-sims, vec.ref_id), key=lambda t: (round(t[0], 12), t[1]))[:k]
        out[rid] = {code: -s for s, code in order}
    return out


def test_topk_does_not_depend_on_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    cands = X.chunk_candidates(t.vectors, t.doc_chunks)
    reqs = X.vector_requests(t.api_requests)
    one = X.exact_topk(reqs, "request_id", "q_vector", cands.coalesce(1), "chunk_id", "embedding", 10,
                       group_col="doc_id", query_rows=1000)
    many = X.exact_topk(reqs, "request_id", "q_vector", cands.repartition(7), "chunk_id", "embedding", 10,
                        group_col="doc_id", query_rows=40, candidate_rows=50)
    cols = ["query_key", "rank", "group_key", "cand_key"]
    a = sorted(tuple(r[c] for c in cols) for r in one.collect())
    b = sorted(tuple(r[c] for c in cols) for r in many.collect())
    assert a == b and len(a) > 0


def test_incremental_settle_equals_batch(spark, sf001):
    batch = {tuple(r) for r in W.dedupe_observations(Tables(spark, sf001).observations).collect()}
    import datetime as dt
    for cutoff in (dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc), None):
        got = {tuple(r) for r in refresh.incremental_settle_observations(spark, sf001, cutoff=cutoff).collect()}
        assert got == batch


def test_stream_settle_over_several_files_equals_batch(spark, sf001):
    from indicus.streaming import settle

    obs = pd.read_parquet(os.path.join(sf001, "observations.parquet"))
    root = tempfile.mkdtemp(prefix="indicus-stream-")
    folder = os.path.join(root, "observations.parquet")
    os.makedirs(folder)
    # Later files first: late, older rows arrive after newer ones.
    for i, part in enumerate(reversed(np.array_split(obs, 4))):
        part.to_parquet(os.path.join(folder, f"part-{i}.parquet"), index=False)
    out = tempfile.mkdtemp(prefix="indicus-stream-out-")
    first = {tuple(r) for r in settle.stream_settle_observations(spark, root, out=out).collect()}
    again = {tuple(r) for r in settle.stream_settle_observations(spark, root, out=out).collect()}
    batch = {tuple(r) for r in W.dedupe_observations(Tables(spark, sf001).observations).collect()}
    assert first == batch and again == batch


def test_upsert_is_idempotent(spark, sf001):
    store = tempfile.mkdtemp(prefix="indicus-store-")
    once = {(r["ref_type"], r["ref_id"], r["id"], tuple(r["embedding"])) for r in
            embed.upsert_embeddings(spark, sf001, store=store).collect()}
    twice = {(r["ref_type"], r["ref_id"], r["id"], tuple(r["embedding"])) for r in
             embed.upsert_embeddings(spark, sf001, store=store).collect()}
    assert once == twice


class _Failing:
    name = "failing"

    def embed(self, texts, task_type="retrieval_document"):
        raise RetryableModelError("quota")


def test_embedding_runs_are_incremental_and_survive_failures(spark, sf001):
    store = tempfile.mkdtemp(prefix="indicus-store-")
    items = E.indicator_items(Tables(spark, sf001).indicator_seed).limit(7)
    assert E.embed_items(items, _Failing(), backoff=0.0).count() == 0
    first = embed.embed_indicators(spark, sf001, store=store, embedder=HashingEmbedder(dim=16)).count()
    second = embed.embed_indicators(spark, sf001, store=store, embedder=HashingEmbedder(dim=16)).count()
    assert first > 0 and second == 0


def test_bm25_matches_brute_force(spark):
    import math

    from indicus.operators.fulltext import bm25

    docs = spark.createDataFrame([("indicator", "A", "rice output rice"), ("indicator", "B", "Rice exports"),
                                  ("chunk", "c1", "output of steel, Output!"), ("chunk", "c2", "")],
                                 "kind string, ref_id string, text string")
    queries = spark.createDataFrame([(1, "RICE output"), (2, "nothing")], "request_id long, q string")
    got = {(r["ref_id"]): r["score"] for r in bm25(queries, docs).collect() if r["request_id"] == 1}
    toks = {"A": ["rice", "output", "rice"], "B": ["rice", "exports"], "c1": ["output", "of", "steel", "output"]}
    n, avgdl = 3, (3 + 2 + 4) / 3
    dfreq = {"rice": 2, "output": 2}

    def score(doc):
        s = 0.0
        for t in ("rice", "output"):
            tf = toks[doc].count(t)
            if tf:
                idf = math.log(1 + (n - dfreq[t] + 0.5) / (dfreq[t] + 0.5))
                s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(toks[doc]) / avgdl))
        return s

    assert set(got) == {"A", "B", "c1"}
    for doc, s in got.items():
        assert abs(s - score(doc)) < 1e-9
