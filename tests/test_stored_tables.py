"""Tables whose versions are switched by a log, and jobs that keep or read stored tables."""

import datetime as dt
import json

from pyspark.sql.types import LongType, StructField, StructType

from indicus import schemas
from indicus.plans import common, ingest, refresh, serving
from indicus.streaming.ingest import land_batch, landed_rows, landed_table, stream_ingest_observations

ROWS = StructType([StructField("k", LongType()), StructField("v", LongType())])


def upsert(stored, new):
    return stored.join(new, "k", "left_anti").unionByName(new)


def observation_page(request_id, series, years, status=200):
    records = [{"countryiso3code": "AAA", "country": {"value": "Aland"}, "indicator": {"id": series, "value": "n"}, "date": y, "value": 1} for y in years]
    body = json.dumps([{"page": 1, "pages": 1}, records])
    return request_id, "AAA", series, 1, status, dt.datetime(2024, 1, 1), body


def test_late_failure_takes_back_the_rows_of_its_series(spark, tmp_path):
    from pyspark.sql import functions as F

    table = landed_table(spark, str(tmp_path))
    batches = [[observation_page(1, "X", ["2000", "2001"]), observation_page(2, "Y", ["2000", "soon"])],
               [observation_page(3, "X", [], status=500)], [observation_page(4, "X", ["2002"]), observation_page(5, "Z", ["2003"])]]
    landed = []
    for rows in [*batches, *batches]:
        land_batch(table, spark.createDataFrame(rows, schemas.OBS_PAGES), F.current_timestamp(), "s")
        landed.append(sorted((r.indicator_code, r.year) for r in landed_rows(table)[0].collect()))
    assert landed[0] == [("X", 2000), ("X", 2001), ("Y", 2000)] and landed[1] == [("Y", 2000)]
    assert landed[2:] == [[("Y", 2000), ("Z", 2003)]] * 4
    rejects = sorted((r.request_id, r.pos, r.reason) for r in landed_rows(table)[1].collect())
    assert rejects == [(1, 0, "failed_series"), (1, 1, "failed_series"), (2, 1, "null_year"), (4, 0, "failed_series")]


def test_streamed_pages_land_as_in_one_run(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/obs_pages.parquet").repartition(3).write.parquet(str(tmp_path / "obs_pages.parquet"))
    rows = lambda df: sorted(map(repr, df.drop("ingested_at").collect()))
    once = rows(ingest.ingest_observations(spark, sf0001))
    for _ in range(2):
        assert rows(stream_ingest_observations(spark, str(tmp_path), str(tmp_path / "out"))) == once != []


def test_stored_gold_answers_requests_without_settling(spark, sf0001, tmp_path):
    refresh.refresh_warehouse(spark, sf0001, str(tmp_path))
    stored = serving.timeseries(spark, sf0001, common.stored_gold(spark, str(tmp_path)))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, serving.timeseries(spark, sf0001).collect())) != []
    assert "ingested_at" not in stored._jdf.queryExecution().optimizedPlan().toString()


def test_reading_one_indicator_skips_the_facts_of_others(spark, sf0001, tmp_path):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 100)
    try:
        refresh.refresh_warehouse(spark, sf0001, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    gold = common.stored_gold(spark, str(tmp_path))
    code, n = gold.facts.groupBy("indicator_code").count().orderBy("count", "indicator_code").first()
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        found = gold.facts.where(gold.facts["indicator_code"] == code)
        plan = found._jdf.queryExecution().executedPlan()
        assert plan.executeCollect() and len(found.collect()) == n
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", True)
    leaves = plan.collectLeaves()
    scan = next(s for s in (leaves.apply(i) for i in range(leaves.size())) if "date_key" in s.toString() and "value" in s.toString())
    assert "EqualTo(indicator_key," in scan.verboseStringWithOperatorId()
    assert gold.fact.count() > 500 and scan.metrics().apply("numOutputRows").value() <= 200
