"""Rows that are valid but rare, and checks on planted faults."""

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F

from indicus.functions.text import is_blank, strip_unicode
from indicus.operators import analytics, quality, search, serving


def test_snapshot_holds_every_reported_indicator(spark):
    facts = spark.createDataFrame([("AAA", f"X.{i}", y, float(i + y)) for i in range(6) for y in (2019, 2020)],
                                  "country_code string, indicator_code string, year int, value double")
    names = spark.createDataFrame([(f"X.{i}", f"n{i}", "cat", "%") for i in range(6)],
                                  "indicator_code string, indicator_name string, category string, unit string")
    rows = analytics.country_snapshot(facts, names, 2020).collect()
    assert sorted((r.indicator_code, r.change) for r in rows) == [(f"X.{i}", 1.0) for i in range(6)]


def test_request_without_codes_finds_nothing(spark):
    asked = spark.createDataFrame([(1, "get_indicator", []), (2, "get_indicator", ["A"]), (3, "get_indicator", None)],
                                  "request_id bigint, route string, indicator_codes array<string>")
    known = spark.createDataFrame([("A", "a", "c", "u", "d")], "indicator_code string, indicator_name string, category string, unit string, description string")
    assert [r.request_id for r in serving.get_indicator(asked, known).collect()] == [2]


def test_long_runs_of_spaces_take_linear_time(spark):
    text = "a" + " " * 400_000 + "b"
    df = spark.createDataFrame([(f"  {text}\n ",), ("  \n",), ("",), (None,)], "t string")
    df.select(is_blank("t")).collect()
    began = time.time()
    rows = df.select(is_blank("t").alias("b"), strip_unicode("t").alias("s")).collect()
    assert time.time() - began < 5
    assert [r.b for r in rows] == [False, True, True, True] and [r.s for r in rows] == [text, "", "", None]


def test_a_far_value_among_equal_ones_is_flagged(spark):
    rows = [("AAA", "X", 1990 + i, 1.0) for i in range(20)] + [("AAA", "X", 2020, 1e9)]
    silver = spark.createDataFrame(rows, "country_code string, indicator_code string, year int, value double")
    units = spark.createDataFrame([("X", None)], "indicator_code string, unit string")
    assert [r.year for r in quality.value_range_check(silver, units).collect()] == [2020]


def test_planted_faults_are_counted_and_stop_the_export(spark, tmp_path, sf0001):
    from indicus.plans.common import build_gold

    tables = build_gold(spark, sf0001).check_tables()
    clean = {(r.table_name, r.check_name, r["columns"]): r.failures for r in quality.quality_report(tables).collect()}
    assert len(clean) == 27 and not any(clean.values())
    first = tables["dim_countries"].orderBy("country_code").limit(1)
    tables["dim_countries"] = tables["dim_countries"].unionByName(first).unionByName(
        first.withColumn("country_name", F.lit(None).cast("string")).withColumn("country_key", F.lit("new")))
    fact = tables["fact_economic_indicators"]
    tables["fact_economic_indicators"] = fact.unionByName(fact.limit(1).withColumn("date_key", F.lit("none")))
    found = {(r.table_name, r.check_name): r.failures for r in quality.quality_report(tables).where("failures > 0").collect()}
    assert found.pop(("fact_economic_indicators", "relationships")) == 1
    assert found and set(t for t, _ in found) == {"dim_countries"}
    with pytest.raises(quality.QualityCheckFailed):
        quality.gate(quality.quality_report(tables), str(tmp_path / "report"))
    assert spark.read.parquet(str(tmp_path / "report")).count() == 27


class CountingEmbedder:
    """Writes down every text that it is asked for."""

    name = "counting"

    def __init__(self, log):
        self.log = str(log)

    def embed(self, texts, task_type=""):
        with open(self.log, "a") as f:
            f.writelines(f"{len(t)}\n" for t in texts)
        return [[1.0, 0.0] for _ in texts]


def test_replayed_batch_keeps_its_rows_and_calls_no_model(spark, tmp_path, sf0001):
    from indicus.plans.embed import vector_store
    from indicus.streaming.embed import embed_batch
    from indicus.tables import Tables

    table = vector_store(spark, sf0001, str(tmp_path / "store"))
    batch, model = Tables(spark, sf0001).doc_chunks, CountingEmbedder(tmp_path / "log")
    held = table.read().where("ref_type = 'report_chunk'").selectExpr("ref_id AS chunk_id")
    rows = lambda: sorted(r.chunk_id for r in table.streamed.stored().collect())
    embed_batch(table, held, 0, batch, model)
    stored, calls = rows(), (tmp_path / "log").read_text()
    embed_batch(table, held, 0, batch, model)
    assert stored and rows() == stored and (tmp_path / "log").read_text() == calls
