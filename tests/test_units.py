"""Golden cases of the column functions and operators, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from indicus.functions import numbers, patterns, text
from indicus.operators import replies as RP
from indicus.operators import text as TX
from indicus.operators import warehouse as W
from indicus.operators.text import split_text


def test_chunk_golden_cases():
    assert split_text("") == [] and split_text("   \n ") == []
    assert split_text("A" * 100, 100, 10) == ["A" * 100]
    assert split_text("1234567890", 6, 2) == ["123456", "567890"]
    assert [len(c) for c in split_text("A" * 1000, 600, 100)] == [600, 500]
    assert split_text("This is a sentence. And this is another sentence that continues.", 30, 5) == [
        "This is a sentence.", "nce. And this is another sente", "sentence that continues."]


def test_chunk_prefers_paragraphs_and_bounds():
    body = ("word " * 200 + "\n\n") * 30 + "tail 🌾 end."
    chunks = split_text(body)
    assert all(0 < len(c) <= 1500 for c in chunks)
    assert chunks[0].endswith("word")
    with pytest.raises(ValueError):
        split_text("abc", 10, 6)


def test_chunk_records_ids_and_counts(spark):
    texts = spark.createDataFrame([("doc_1", "chunk 1"), ("doc_2", None), ("doc_3", "x" * 3100)], "doc_id string, text string")
    rows = {r["chunk_id"]: r for r in TX.chunk_records(texts).collect()}
    assert rows["doc_1_0000"]["total_chunks"] == 1 and rows["doc_1_0000"]["char_count"] == 7
    assert sorted(k for k in rows if k.startswith("doc_3")) == ["doc_3_0000", "doc_3_0001", "doc_3_0002"]


def _like(spark, q, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rx = patterns.like_regex(F.lower(F.lit(q)))
    return [r["t"] for r in df.where(patterns.contains_like(F.col("t"), rx)).collect()]


def test_like_wildcards_and_escapes(spark):
    texts = ["GDP growth", "100% of total", "a_b", "axb", "back\\slash", "line\nbreak"]
    assert _like(spark, "gdp", texts) == ["GDP growth"]
    assert _like(spark, "%", texts) == texts
    assert _like(spark, "a_b", texts) == ["a_b", "axb"]
    assert _like(spark, "a\\_b", texts) == ["a_b"]
    assert _like(spark, "0\\%", texts) == ["100% of total"]
    assert _like(spark, "k\\\\s", texts) == ["back\\slash"]
    assert _like(spark, "line_break", texts) == ["line\nbreak"]
    assert _like(spark, "abc\\", texts) == []


def test_python_float_text(spark):
    df = spark.createDataFrame([(3.4e11,), (1e-4,), (1e-5,), (1e16,), (2.5,), (None,), (-0.0,)], "v double")
    got = [r[0] for r in df.select(numbers.float_text("v")).collect()]
    assert got == ["340000000000.0", "0.0001", "1e-05", "1e+16", "2.5", "None", "-0.0"]


def test_entities_and_citations(spark):
    df = spark.createDataFrame([(1, "What is the GDP of VNM and THA in 2023? VNM again, 1899, 2100, 1999"),
                                (2, "What is economic growth?"), (3, "ÉVNM_ABC xyz ABCD")], "id int, q string")
    rows = {r["id"]: r for r in df.select("id", text.country_tokens("q").alias("t"), text.years("q").alias("y")).collect()}
    assert rows[1]["t"] == ["GDP", "VNM", "THA"] and rows[1]["y"] == [1999, 2023]
    assert rows[2]["t"] == [] and rows[2]["y"] == []
    assert rows[3]["t"] == []
    c = spark.createDataFrame([("a [IND:X.1] b [IND:] [ind:y] [IND:Z] [IND:X.1]",), (None,)], "a string")
    assert [r[0] for r in c.select(text.citations("a")).collect()] == [["X.1", "Z"], []]


def test_normalize_query_unicode_whitespace(spark):
    df = spark.createDataFrame([("  What is GDP of Vietnam?\t\n",)], "q string")
    assert df.select(text.normalize_query("q")).first()[0] == "what is gdp of vietnam?"


def test_replies_reassemble_split_markers(spark):
    rows = [(1, 1, "[IN", 0), (1, 0, "See ", 0), (1, 2, "D:A.B] ok", 0), (1, 2, "D:A.B] ok", 1), (2, 0, "none", 0)]
    df = spark.createDataFrame(rows, "question_id long, seq int, token string, n int").drop("n")
    out = {r["question_id"]: r for r in RP.assemble_replies(df).collect()}
    assert out[1]["answer"] == "See [IND:A.B] ok" and out[1]["pieces"] == 3
    cites = {r["question_id"]: r["sources"] for r in RP.extract_citations(RP.assemble_replies(df)).collect()}
    assert cites == {1: ["A.B"], 2: []}


def test_settle_cleans_before_deduplicating(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("abc ", "A", "i.x", "I", 2000, 1.0, t0, "s"),
        ("ABC", "A", "I.X", "I", 2000, None, t1, "s "),
        ("ABC", "A", "I.X", "I", 2001, 1.0, t1, "s"),
        ("ABC", "A", "I.X", "I", 2001, 5.0, t1, "s"),
    ]
    obs = spark.createDataFrame(rows, "country_code string, country_name string, indicator_code string, "
                                      "indicator_name string, year int, value double, ingested_at timestamp, source string")
    got = {(r["year"]): r for r in W.dedupe_observations(obs).collect()}
    assert set(got) == {2000, 2001}
    assert got[2000]["value"] is None and got[2000]["source"] == "s"
    assert got[2001]["value"] == 5.0


def test_dim_dates_century_and_decade(spark):
    rows = {r["year"]: r for r in W.dim_dates(spark).collect()}
    assert len(rows) == 81 and rows[2000]["century"] == 21 and rows[1999]["century"] == 20
    assert rows[1987]["decade"] == 1980
