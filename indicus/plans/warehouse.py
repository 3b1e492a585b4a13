"""Warehouse jobs: silver observations, dimensions, fact, checks and refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from indicus.operators import quality as Q
from indicus.operators import warehouse as W
from indicus.plans.common import build_gold
from indicus.session import work_dir
from indicus.tables import Tables


def clean_observations(spark: SparkSession, root: str) -> DataFrame:
    """Landed observations with standardised codes and names; every row kept."""
    return W.clean_observations(Tables(spark, root).observations)


def dedupe_observations(spark: SparkSession, root: str) -> DataFrame:
    """Silver observations: one latest row per (country, indicator, year)."""
    return W.dedupe_observations(Tables(spark, root).observations)


def observation_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions of every observation, to read the warehouse as of a past moment."""
    return W.observation_history(Tables(spark, root).observations)


def dedupe_observations_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Silver observations settled per source."""
    return W.dedupe_observations_by_source(Tables(spark, root).observations)


def dim_countries(spark: SparkSession, root: str) -> DataFrame:
    """Country dimension with surrogate key and boolean flags."""
    return W.dim_countries(Tables(spark, root).country_seed)


def dim_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Indicator dimension with surrogate key."""
    return W.dim_indicators(Tables(spark, root).indicator_seed)


def dim_dates(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension, 1950 to 2030."""
    return W.dim_dates(spark)


def build_fact(spark: SparkSession, root: str) -> DataFrame:
    """Fact table keyed by the three surrogate keys, one load time per run."""
    return build_gold(spark, root).fact


def latest_values(spark: SparkSession, root: str) -> DataFrame:
    """Most recent yearly fact per indicator and country."""
    return W.latest_values(build_gold(spark, root).facts)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_not_null(build_gold(spark, root).check_tables())


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_unique(build_gold(spark, root).check_tables())


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_unique_combination(build_gold(spark, root).check_tables())


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_relationships(build_gold(spark, root).check_tables())


def quality_report(spark: SparkSession, root: str, out: str | None = None, raise_on_failure: bool = True) -> DataFrame:
    """All 27 checks with pass flags, over one stored copy of the silver and fact tables. The report is written
    before a failed check raises ``QualityCheckFailed``, which stops an export that follows."""
    out = out or work_dir(spark, "quality_report")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    silver = stored(W.dedupe_observations(Tables(spark, root).observations), "silver_observations")
    tables = build_gold(spark, root, silver=silver).check_tables()
    tables["fact_economic_indicators"] = stored(tables["fact_economic_indicators"], "fact_economic_indicators")
    return Q.gate(Q.quality_report(tables), f"{out}/report", raise_on_failure)


def future_year_check(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Facts dated after the year of ``as_of`` (default today), per country."""
    year = (as_of or dt.datetime.now(dt.timezone.utc).date()).year
    return Q.future_year_check(build_gold(spark, root).facts, year)


def value_range_check(spark: SparkSession, root: str) -> DataFrame:
    """Observation values outside their indicator's plausible range."""
    t = Tables(spark, root)
    return Q.value_range_check(W.dedupe_observations(t.observations), W.dim_indicators(t.indicator_seed))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per gold table."""
    return Q.table_row_counts(build_gold(spark, root).tables())


def gold_row_counts(gold) -> dict[str, int]:
    """Row counts of the gold tables, computed in one job."""
    rows = Q.table_row_counts(gold.tables()).collect()
    return {r["table_name"]: int(r["rows"]) for r in rows}


def export_gold(spark: SparkSession, root: str, url: str | None = None, db_schema: str | None = None,
                properties: dict | None = None) -> DataFrame:
    """Column type mapping and row counts of each gold table; with a JDBC ``url``, also replace
    each non-empty table in that database."""
    from indicus.sources import jdbc

    gold = build_gold(spark, root)
    counts = gold_row_counts(gold)
    if url:
        jdbc.export_tables(gold.tables(), counts, url, db_schema, properties)
    return jdbc.export_report(spark, gold.tables(), counts)



# The result stated in SQL (DuckDB, input tables as views under their names) stating what the jobs compute.

CLEAN_OBSERVATIONS_SQL = """
SELECT upper(trim(country_code)) AS country_code, trim(country_name) AS country_name,
       upper(trim(indicator_code)) AS indicator_code, trim(indicator_name) AS indicator_name,
       year, value, trim(source) AS source, ingested_at
FROM observations
"""

DEDUPE_OBSERVATIONS_SQL = f"""
SELECT country_code, country_name, indicator_code, indicator_name, year, value, source
FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code, indicator_code, year
                               ORDER BY ingested_at DESC, value DESC NULLS LAST,
                                        country_name, indicator_name, source) AS rn
  FROM ({CLEAN_OBSERVATIONS_SQL}) c
) WHERE rn = 1
"""

DEDUPE_OBSERVATIONS_BY_SOURCE_SQL = f"""
SELECT country_code, country_name, indicator_code, indicator_name, year, value, source
FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code, indicator_code, year, source
                               ORDER BY ingested_at DESC, value DESC NULLS LAST,
                                        country_name, indicator_name) AS rn
  FROM ({CLEAN_OBSERVATIONS_SQL}) c
) WHERE rn = 1
"""

DIM_COUNTRIES_SQL = """
SELECT md5(country_code) AS country_key, country_code, country_name, region, income_group,
       CASE upper(is_asean) WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS is_asean,
       CASE upper(is_primary) WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS is_primary
FROM country_seed
"""

DIM_INDICATORS_SQL = """
SELECT md5(indicator_code) AS indicator_key, indicator_code, indicator_name, source_system, category,
       unit, frequency, description
FROM indicator_seed
"""

DIM_DATES_SQL = """
SELECT md5(CAST(y AS VARCHAR)) AS date_key, CAST(y AS BIGINT) AS year, CAST((y // 10) * 10 AS BIGINT) AS decade,
       CAST(CASE WHEN y < 2000 THEN 20 ELSE 21 END AS INTEGER) AS century
FROM range(1950, 2031) t(y)
"""

# Settled facts with their codes, year and keys.
FACTS_SQL = f"""
SELECT md5(s.indicator_code) AS indicator_key, md5(s.country_code) AS country_key,
       md5(CAST(s.year AS VARCHAR)) AS date_key, s.country_code, s.indicator_code,
       CAST(s.year AS BIGINT) AS year, s.value, s.source
FROM ({DEDUPE_OBSERVATIONS_SQL}) s
JOIN country_seed c ON s.country_code = c.country_code
JOIN indicator_seed i ON s.indicator_code = i.indicator_code
WHERE s.year BETWEEN 1950 AND 2030
"""

LATEST_VALUES_SQL = f"""
SELECT indicator_key, country_key, date_key, year, value, source
FROM (
  SELECT *, row_number() OVER (PARTITION BY indicator_key, country_key ORDER BY year DESC, source DESC) AS rn
  FROM ({FACTS_SQL}) f
) WHERE rn = 1
"""

TABLE_ROW_COUNTS_SQL = f"""
SELECT 'dim_countries' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM country_seed
UNION ALL SELECT 'dim_indicators', CAST(count(*) AS BIGINT) FROM indicator_seed
UNION ALL SELECT 'dim_dates', CAST(81 AS BIGINT)
UNION ALL SELECT 'fact_economic_indicators', CAST(count(*) AS BIGINT) FROM ({FACTS_SQL}) f
"""
