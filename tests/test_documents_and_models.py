"""Document refresh, seed files, one embedding model for the store, and what answers cite."""

import datetime as dt
import json

from indicus import schemas
from indicus.models import HashingEmbedder, RetryableModelError
from indicus.operators import replies
from indicus.plans import embed, ingest, seeds

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def save(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")


def test_seed_files_keep_every_character(spark, tmp_path):
    (tmp_path / "c.csv").write_text(
        "country_code,country_name,region,income_group,is_asean,is_primary\n"
        'AAA,"Aland, ""North""\nisle", East \\,,true,FALSE\nBBB,Bé,R,"",yes,\n', encoding="utf-8")
    (tmp_path / "i.csv").write_text("indicator_code,indicator_name,source_system,category,unit,frequency,description\nX.Y,Rice,S,C,,A,\n")
    rows = {r.code: r for r in seeds.load_seeds(spark, str(tmp_path / "c.csv"), str(tmp_path / "i.csv"), str(tmp_path / "out")).collect()}
    assert (rows["AAA"].name, rows["AAA"].region, rows["AAA"].income_group) == ('Aland, "North"\nisle', " East \\", None)
    assert [(rows[c].is_asean, rows[c].is_primary) for c in ("AAA", "BBB")] == [(True, False), (None, None)]
    assert rows["X.Y"].seed == "indicator_seed" and rows["X.Y"].unit is None and rows["X.Y"].region is None
    assert dict(spark.read.parquet(str(tmp_path / "out/country_seed")).dtypes)["is_asean"] == "boolean"


class FailsOn(HashingEmbedder):
    """Fails on texts that hold a word."""

    def __init__(self, word, name="fails"):
        super().__init__(8, name)
        self.word = word

    def embed(self, texts, task_type=""):
        if any(self.word in t for t in texts):
            raise ValueError(self.word)
        return super().embed(texts, task_type)


def document_page(request_id, day, docs):
    body = json.dumps({"rows": 1, "os": 0, "total": 1, "documents": docs})
    return request_id, "AAA", 0, 200, DAY + dt.timedelta(days=day), body


def test_documents_are_refreshed_from_their_last_page_and_fetch(spark, tmp_path):
    record = lambda i, url, title: {"id": i, "txturl": url, "display_title": title, "count": "Aland", "lang": "English"}
    save(spark, tmp_path, vectors=[(1, "report_chunk", "d1_0000", [9.0], None, DAY)], doc_pages=[
        document_page(1, 2, {"a": record("d1", "u1", "new"), "b": record("d2", "u2", "no text"), "c": record("", "u1", "no id")}),
        document_page(2, 1, {"a": record("d1", "u2", "old"), "d": record("d3", "u3", "third"), "e": record("d4", "", "no url")}),
    ], text_fetches=[(1, "u1", 200, DAY, "older"), (2, "u1", 200, DAY, "newer"), (3, "u2", 200, DAY, "was there"),
                     (4, "u2", 404, DAY + dt.timedelta(days=1), "gone"), (5, "u3", 200, DAY, "third text"), (6, "", 200, DAY, "none")])
    run = lambda model: sorted((r.chunk_id, r.title, r.text, r.embedding and len(r.embedding)) for r in
                               ingest.refresh_documents(spark, str(tmp_path), str(tmp_path / "out"), model).collect())
    assert run(FailsOn("third")) == [("d1_0000", "new", "newer", 1), ("d3_0000", "third", "third text", None)]
    assert run(HashingEmbedder(8)) == [("d1_0000", "new", "newer", 1), ("d3_0000", "third", "third text", 8)]
    assert spark.read.parquet(str(tmp_path / "out/bronze_documents")).count() == 4


def test_store_moves_to_one_model(spark, tmp_path):
    seed = lambda code: (code, f"name {code}", "S", "C", None, "A", None)
    by = lambda model: json.dumps({"source": model})
    save(spark, tmp_path, indicator_seed=[seed(c) for c in ("A", "B", "C", "D")],
         doc_chunks=[("d_0000", "d", 0, 1, "text", 4, "s")] * 2,
         vectors=[(1, "economic_indicator", "A", [1.0], by("m"), DAY), (2, "economic_indicator", "B", [2.0], by("old"), DAY),
                  (3, "economic_indicator", "C", [3.0], "not json", DAY), (4, "economic_indicator", "gone", [4.0], by("m"), DAY)])
    run = lambda model: {r.ref_id: (r.action, r.embedding and len(r.embedding)) for r in
                         embed.migrate_vector_store(spark, str(tmp_path), str(tmp_path / "store"), embedder=model).collect()}
    first = run(FailsOn("name C", "m"))
    assert first["A"] == ("kept", 1) and first["C"] == ("replaced", None) and set(first) == {"A", "B", "C", "D", "d_0000"}
    second = run(HashingEmbedder(8, "m"))
    assert all(second[i] == (("kept", n) if n else ("added", 8)) for i, (_, n) in first.items())
    store = {r.ref_id: r for r in embed.vector_store(spark, str(tmp_path), str(tmp_path / "store")).read().collect()}
    assert set(store) == set(first) and len({r.id for r in store.values()}) == 5 and store["A"].embedding == [1.0]


def test_citations_are_looked_up_in_catalogue_and_context(spark):
    cited = spark.createDataFrame([(1, ["A", "a", "Z"]), (2, ["A"]), (3, [])], "question_id bigint, sources array<string>")
    known = spark.createDataFrame([("A",)], "indicator_code string")
    given = spark.createDataFrame([(1, "A"), (1, "A"), (1, "Z")], "question_id bigint, indicator_code string")
    rows = sorted(tuple(r) for r in replies.audit_citations(cited, known, given).select(
        "question_id", "pos", "indicator_code", "in_catalogue", "in_context").collect())
    assert rows == [(1, 0, "A", True, True), (1, 1, "a", False, False), (1, 2, "Z", False, True), (2, 0, "A", True, False)]


class Busy:
    """Answers only every third call."""

    name, calls = "busy", 0

    def generate(self, prompt, instructions=""):
        self.calls += 1
        if self.calls % 3:
            raise RetryableModelError("quota")
        return instructions
