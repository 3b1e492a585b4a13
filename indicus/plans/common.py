"""Shared building of the gold tables for the jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicus.functions.keys import surrogate_key
from indicus.operators import warehouse as W
from indicus.tables import Tables


@dataclass
class Gold:
    silver: DataFrame
    dim_countries: DataFrame
    dim_indicators: DataFrame
    dim_dates: DataFrame
    fact: DataFrame
    facts: DataFrame  # fact rows with their codes and year

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_countries": self.dim_countries, "dim_indicators": self.dim_indicators,
                "dim_dates": self.dim_dates, "fact_economic_indicators": self.fact}

    def check_tables(self) -> dict[str, DataFrame]:
        return {"silver_observations": self.silver, **self.tables()}


def build_gold(spark: SparkSession, root: str, loaded_at: dt.datetime | None = None, series: DataFrame | None = None,
               silver: DataFrame | None = None) -> Gold:
    """The gold tables; with ``series`` (country_code, indicator_code) only of those observations, and
    with ``silver`` from observations that are settled already."""
    t = Tables(spark, root)
    ts = W.run_timestamp(loaded_at)
    if silver is None:
        cleaned = W.clean_observations(t.observations)
        silver = W.settle(cleaned if series is None else cleaned.join(series, ["country_code", "indicator_code"], "left_semi"))
    dc, di, dd = W.dim_countries(t.country_seed), W.dim_indicators(t.indicator_seed), W.dim_dates(spark)
    rows = W.fact_rows(silver, dc, di, dd)
    fact = rows.select("indicator_key", "country_key", "date_key", "value", "source", ts.alias("loaded_at"))
    facts = rows.withColumn("loaded_at", ts)
    return Gold(silver, dc, di, dd, fact, facts)


def facts(spark: SparkSession, root: str) -> DataFrame:
    return build_gold(spark, root).facts


def stored_gold(spark: SparkSession, folder: str) -> Gold:
    """The gold tables that a warehouse refresh wrote to ``folder``; reading them settles nothing.

    Facts are stored in order of series. A filter for one ``indicator_code`` (or ``country_code``) becomes one
    for its key, which reaches the scan of the facts and skips the parts of other indicators.
    """
    silver, countries, indicators, dates, fact = (spark.read.parquet(f"{folder.rstrip('/')}/{name}") for name in (
        "silver_observations", "dim_countries", "dim_indicators", "dim_dates", "fact_economic_indicators"))
    # the conditions hold for all rows; through them the optimizer knows the key of a given code
    by_code = lambda lookup, key, code: lookup.where(F.col(key) == surrogate_key(code)).select(key, code)
    facts = (fact.join(by_code(countries, "country_key", "country_code"), "country_key")
             .join(by_code(indicators, "indicator_key", "indicator_code"), "indicator_key")
             .join(dates.select("date_key", "year"), "date_key"))
    return Gold(silver, countries, indicators, dates, fact, facts)
