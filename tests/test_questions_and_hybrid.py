"""Contexts of questions, hybrid search and the refresh's gate, against rows written by hand."""

import pytest
from pyspark.sql import functions as F

from indicus import schemas
from indicus.operators import quality, search
from indicus.plans import refresh


@pytest.fixture(scope="module")
def catalogue(spark):
    rows = [("R.A", "Rice output", "S", "Agri", None, "A", "Tonnes of rice"), ("R.B", "Rice 100% milled", "S", "Agri", None, "A", ""),
            ("GDP", "Gross product", "S", "Econ", None, "A", None)]
    return spark.createDataFrame(rows, schemas.INDICATOR_SEED)


def question(i, query, profile="rest", search_text=None, listed=5):
    return i, query, listed, profile, search_text


def test_hybrid_search_puts_similar_indicators_first(spark, catalogue):
    vectors = spark.createDataFrame([("economic_indicator", "R.B", [1.0, 0.0]), ("economic_indicator", "GDP", [1.0, 1.0]),
                                     ("economic_indicator", "unknown", [1.0, 0.0])], "ref_type string, ref_id string, embedding array<float>")
    asked = spark.createDataFrame([(1, "search", "rice", [2.0, 0.0], 5), (2, "search", "rice", [2.0, 0.0], 1), (3, "search", "rice", None, 2),
                                   (4, "search", "rice", [2.0, 0.0], 51), (5, "search", "", [2.0, 0.0], 5)],
                                  "request_id bigint, route string, q string, q_vector array<float>, search_limit int")
    rows = search.hybrid_search(asked, vectors, catalogue).collect()
    assert sorted((r.request_id, r["rank"], r.indicator_code, r.source) for r in rows) == [
        (1, 1, "R.B", "semantic"), (1, 2, "GDP", "semantic"), (1, 3, "R.A", "lexical"), (2, 1, "R.B", "semantic"),
        (3, 1, "R.A", "lexical"), (3, 2, "R.B", "lexical")]


def test_failed_check_stops_the_refresh_before_its_export(spark, sf0001, tmp_path, monkeypatch):
    build, exported = refresh.build_gold, []

    def faulty(*args):
        gold = build(*args)
        gold.dim_countries = gold.dim_countries.withColumn("country_code", F.lit(None).cast("string"))
        return gold

    monkeypatch.setattr(refresh, "build_gold", faulty)
    monkeypatch.setattr(refresh.jdbc, "export_tables", lambda *args, **kwargs: exported.append(args))
    with pytest.raises(quality.QualityCheckFailed):
        refresh.refresh_warehouse(spark, sf0001, str(tmp_path), jdbc_url="jdbc:none")
    assert not exported and not (tmp_path / "vectors").exists()
    assert spark.read.parquet(str(tmp_path / "quality_report")).where("NOT passed").count() > 0
