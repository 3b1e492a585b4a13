"""Read-request jobs: lookups, pages, time series, analytical views and the request replay.

Jobs on facts take ``gold``, the tables of an earlier refresh (``common.stored_gold``). Without it they
settle the raw observations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicus.operators import analytics as A
from indicus.operators import search as X
from indicus.operators import serving as S
from indicus.operators import warehouse as W
from indicus.plans.common import Gold, build_gold
from indicus.plans.warehouse import FACTS_SQL
from indicus.session import work_dir
from indicus.tables import Tables


def get_country(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.get_country(t.api_requests, W.dim_countries(t.country_seed))


def get_indicator(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.get_indicator(t.api_requests, W.dim_indicators(t.indicator_seed))


def list_countries(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.list_countries(t.api_requests, W.dim_countries(t.country_seed))


def list_indicators(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.list_indicators(t.api_requests, W.dim_indicators(t.indicator_seed))


def timeseries(spark: SparkSession, root: str, gold: Gold | None = None) -> DataFrame:
    requests = Tables(spark, root).api_requests
    return S.timeseries(requests, (gold or build_gold(spark, root, series=S.requested_series(requests))).facts)


def _most_reported(facts: DataFrame, cols: list[str]):
    """The key with the most non-null facts (ties by key), as a default parameter."""
    row = (facts.where(F.col("value").isNotNull()).groupBy(*cols).count()
           .orderBy(F.col("count").desc(), *cols).first())
    return None if row is None else tuple(row[c] for c in cols)


def timeseries_all_countries(spark: SparkSession, root: str, indicator_codes: list[str] | None = None,
                             start_year: int | None = None, end_year: int | None = None, gold: Gold | None = None) -> DataFrame:
    """Yearly values for all countries; without codes, every catalogue indicator."""
    gold = gold or build_gold(spark, root)
    facts = gold.facts
    if indicator_codes is None:
        return _all_series(facts, gold, start_year, end_year)
    return A.timeseries_all_countries(facts, gold.dim_countries, gold.dim_indicators, indicator_codes, start_year, end_year)


def _all_series(facts, gold, start_year, end_year) -> DataFrame:
    cond = F.lit(True)
    if start_year is not None:
        cond &= F.col("year") >= start_year
    if end_year is not None:
        cond &= F.col("year") <= end_year
    return (
        facts.where(cond)
        .join(gold.dim_countries.select("country_code", "country_name"), "country_code")
        .join(gold.dim_indicators.select("indicator_code", "indicator_name", "source_system"), "indicator_code")
        .select("country_code", "country_name", "indicator_code", "indicator_name", "source_system",
                F.col("year").cast("bigint").alias("year"), "value", "loaded_at")
    )


def indicator_matrix(spark: SparkSession, root: str, indicator_code: str | None = None,
                     country_codes: list[str] | None = None, start_year: int | None = None,
                     end_year: int | None = None, gold: Gold | None = None) -> DataFrame:
    """Year-by-country matrix of one indicator (default: the most reported one)."""
    facts = (gold or build_gold(spark, root)).facts
    if indicator_code is None:
        found = _most_reported(facts, ["indicator_code"])
        indicator_code = found[0] if found else ""
    return A.indicator_matrix(facts, indicator_code, country_codes, start_year, end_year)


def compare_countries(spark: SparkSession, root: str, indicator_code: str | None = None, year: int | None = None,
                      country_codes: list[str] | None = None, gold: Gold | None = None) -> DataFrame:
    """One indicator across countries in one year (default: the most reported pair)."""
    gold = gold or build_gold(spark, root)
    if indicator_code is None or year is None:
        found = _most_reported(gold.facts, ["indicator_code", "year"])
        indicator_code, year = found if found else ("", 0)
    return A.compare_countries(gold.facts, gold.dim_countries, indicator_code, int(year), country_codes)


def country_snapshot(spark: SparkSession, root: str, year: int | None = None,
                     country_codes: list[str] | None = None, gold: Gold | None = None) -> DataFrame:
    """Key indicators per country for one year (default: the most reported year)."""
    gold = gold or build_gold(spark, root)
    if year is None:
        found = _most_reported(gold.facts, ["year"])
        year = int(found[0]) if found else 0
    return A.country_snapshot(gold.facts, gold.dim_indicators, int(year), country_codes)


def regional_summary(spark: SparkSession, root: str, gold: Gold | None = None) -> DataFrame:
    gold = gold or build_gold(spark, root)
    return A.regional_summary(gold.facts, gold.dim_countries)


def forecast_series(spark: SparkSession, root: str, gold: Gold | None = None) -> DataFrame:
    """Every long enough series, forecast for its last known year and five years ahead."""
    return A.forecast_series((gold or build_gold(spark, root)).facts)


def correlated_indicators(spark: SparkSession, root: str, gold: Gold | None = None) -> DataFrame:
    """The indicators that move most closely with each indicator of a country."""
    return A.correlated_indicators((gold or build_gold(spark, root)).facts)


def unmet_requests(spark: SparkSession, root: str, gold: Gold | None = None) -> DataFrame:
    """The series that users ask for but the warehouse can't answer, for the next ingestion."""
    requests = Tables(spark, root).api_requests
    gold = gold or build_gold(spark, root, series=S.requested_series(requests))
    return S.unmet_requests(requests, gold.facts, gold.dim_countries, gold.dim_indicators)


def replay_api_requests(spark: SparkSession, root: str, out: str | None = None, gold: Gold | None = None) -> DataFrame:
    """Answer every logged request in one job; each route's rows go to their own table.

    Returns one row per request with the number of rows it got and, for list routes with
    valid paging, the filtered total.
    """
    t = Tables(spark, root)
    req = t.api_requests
    gold = gold or build_gold(spark, root, series=S.requested_series(req))
    out = out or work_dir(spark, "replay_api_requests")
    results = {
        "timeseries": S.timeseries(req, gold.facts),
        "get_country": S.get_country(req, gold.dim_countries),
        "get_indicator": S.get_indicator(req, gold.dim_indicators),
        "list_countries": S.list_countries(req, gold.dim_countries),
        "list_indicators": S.list_indicators(req, gold.dim_indicators),
        "search": X.hybrid_search(req, t.vectors, gold.dim_indicators),
    }
    counts = []
    for route, df in results.items():
        path = f"{out}/{route}"
        df.write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).groupBy("request_id").agg(F.count("*").alias("rows")))
    rows = reduce(lambda a, b: a.unionByName(b), counts)
    totals = S.list_totals(req, gold.dim_countries, gold.dim_indicators)
    return (
        req.select("request_id", "route")
        .join(rows, "request_id", "left").join(totals, "request_id", "left")
        .select("request_id", "route", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                F.col("total").cast("bigint").alias("total"))
    )


# The result stated in SQL (DuckDB) for the request jobs.

TIMESERIES_SQL = f"""
WITH req AS (
  SELECT DISTINCT request_id, country_code, indicator_code, years
  FROM (SELECT request_id, country_code, unnest(indicator_codes) AS indicator_code, years
        FROM api_requests WHERE route = 'timeseries')
)
SELECT r.request_id,
       CAST(row_number() OVER (PARTITION BY r.request_id ORDER BY f.indicator_code, f.year) AS INTEGER) AS rank,
       f.country_code, f.indicator_code, f.year, f.value, f.source
FROM req r JOIN ({FACTS_SQL}) f ON f.country_code = r.country_code AND f.indicator_code = r.indicator_code
WHERE r.years IS NULL OR len(r.years) = 0 OR list_contains(r.years, CAST(f.year AS INTEGER))
"""

GET_COUNTRY_SQL = """
SELECT r.request_id, c.country_code, c.country_name, c.region, c.income_group,
       CASE upper(c.is_asean) WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS is_asean,
       CASE upper(c.is_primary) WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS is_primary
FROM api_requests r JOIN country_seed c ON r.country_code = c.country_code
WHERE r.route = 'get_country'
"""

GET_INDICATOR_SQL = """
SELECT r.request_id, i.indicator_code, i.indicator_name, i.category, i.unit, i.description
FROM api_requests r JOIN indicator_seed i ON r.indicator_codes[1] = i.indicator_code
WHERE r.route = 'get_indicator'
"""

LIST_COUNTRIES_SQL = """
WITH v AS (
  SELECT request_id, coalesce(page, 1) AS p, coalesce(page_size, 20) AS s,
         nullif(region, '') AS rg, nullif(income_group, '') AS ig
  FROM api_requests WHERE route = 'list_countries'
), m AS (
  SELECT v.request_id, v.p, v.s, c.*,
         row_number() OVER (PARTITION BY v.request_id ORDER BY c.country_code) AS rk,
         count(*) OVER (PARTITION BY v.request_id) AS total
  FROM v JOIN country_seed c ON (v.rg IS NULL OR c.region = v.rg) AND (v.ig IS NULL OR c.income_group = v.ig)
  WHERE v.p >= 1 AND v.s BETWEEN 1 AND 100
)
SELECT request_id, CAST(rk AS INTEGER) AS rank, country_code, country_name, region, income_group,
       CASE upper(is_asean) WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS is_asean,
       CASE upper(is_primary) WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS is_primary,
       CAST(total AS BIGINT) AS total
FROM m WHERE rk BETWEEN (p - 1) * s + 1 AND p * s
"""

LIST_INDICATORS_SQL = """
WITH v AS (
  SELECT request_id, coalesce(page, 1) AS p, coalesce(page_size, 20) AS s, nullif(category, '') AS cat
  FROM api_requests WHERE route = 'list_indicators'
), m AS (
  SELECT v.request_id, v.p, v.s, i.*,
         row_number() OVER (PARTITION BY v.request_id ORDER BY i.indicator_code) AS rk,
         count(*) OVER (PARTITION BY v.request_id) AS total
  FROM v JOIN indicator_seed i ON (v.cat IS NULL OR i.category = v.cat)
  WHERE v.p >= 1 AND v.s BETWEEN 1 AND 100
)
SELECT request_id, CAST(rk AS INTEGER) AS rank, indicator_code, indicator_name, category, unit, description,
       CAST(total AS BIGINT) AS total
FROM m WHERE rk BETWEEN (p - 1) * s + 1 AND p * s
"""
