"""Tables that grow by batches, and streams that upsert into them."""

import datetime as dt

from pyspark.sql import functions as F

from indicus import schemas
from indicus.models import HashingEmbedder
from indicus.operators import embeddings as E
from indicus.plans import embed
from indicus.streaming.embed import stream_embed_chunks
from indicus.streaming.replies import stream_reply_citations
from indicus.streaming.settle import stream_settle_observations


def in_files(spark, tmp_path, name, batches):
    """A table of ``tmp_path`` with one file per batch."""
    for rows in batches:
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))


def rows_written(spark, base):
    return spark.read.option("recursiveFileLookup", True).parquet(str(base)).count()


def test_streamed_observations_are_not_rewritten_by_every_batch(spark, tmp_path):
    row = lambda i: ("AAA", "Aland", f"I{i % 4}", "n", 2000, float(i), dt.datetime(2024, 1, 1 + i), "s")
    in_files(spark, tmp_path, "observations", [[row(i)] for i in (5, 1, 7, 2, 4)])
    settled = stream_settle_observations(spark, str(tmp_path), str(tmp_path / "out"))
    assert {r.indicator_code: r.value for r in settled.collect()} == {"I0": 4, "I1": 5, "I2": 2, "I3": 7}
    assert rows_written(spark, tmp_path / "out" / "silver") == 5


def test_citations_across_batches(spark, tmp_path):
    # made-up answer pieces: late, out of order and repeated
    piece = lambda q, seq, token: (q, seq, token, dt.datetime(2024, 1, 1))
    in_files(spark, tmp_path, "reply_tokens", [[piece(1, 2, "B] [IND:A]"), piece(2, 1, "none")], [piece(1, 1, "[IND:")], [piece(1, 1, "[IND:")]])
    for _ in range(2):
        cited = stream_reply_citations(spark, str(tmp_path), str(tmp_path / "out"))
        assert {r.question_id: r.sources for r in cited.collect()} == {1: ["B", "A"], 2: []}
    assert rows_written(spark, tmp_path / "out" / "citations") == 4


def test_later_merges_take_streamed_vectors_into_the_store(spark, tmp_path):
    chunk = lambda i, text: (f"d_{i}", "d", i, 3, text, len(text), "s")
    vector = (1, "report_chunk", "d_0", [1.0] * 8, None, dt.datetime(2024, 1, 1))
    spark.createDataFrame([vector], schemas.VECTORS).write.parquet(str(tmp_path / "vectors.parquet"))
    in_files(spark, tmp_path, "doc_chunks", [[chunk(0, "a"), chunk(1, "b")], [chunk(1, "c"), chunk(2, "d")]])
    stream_embed_chunks(spark, str(tmp_path), str(tmp_path / "out"), HashingEmbedder(dim=8))
    store = embed.vector_store(spark, str(tmp_path), str(tmp_path / "out" / "vectors"))
    held = lambda: {r.ref_id: (r.id, r.embedding) for r in store.read().collect()}
    streamed = held()
    assert len({i for i, _ in streamed.values()}) == 3 and set(streamed) == {"d_0", "d_1", "d_2"}
    assert set(store.current()) == {store.START}
    items = spark.createDataFrame([("report_chunk", "d_1", [2.0] * 8, "m")], "ref_type string, ref_id string, embedding array<float>, metadata string")
    embed.merge_into_store(store, E.as_batch(items, F.current_timestamp()))
    assert held() == {**streamed, "d_1": (streamed["d_1"][0], [2.0] * 8)}
