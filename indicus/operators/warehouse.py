"""Silver and gold layers: cleaning, settling, dimensions, fact and latest values.

The settle step is the main shuffle of a refresh. It is keyed on the cleaned
(country, indicator, year) triple, so one heavy country spreads over many keys, and
``row_number() == 1`` is planned as a window group limit that already keeps one row per
key before the exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicus.functions.keys import surrogate_key
from indicus.functions.text import strip_ascii

SETTLE_KEY = ("country_code", "indicator_code", "year")
SILVER_COLUMNS = ("country_code", "country_name", "indicator_code", "indicator_name", "year", "value", "source")
FIRST_YEAR, LAST_YEAR = 1950, 2030


def run_timestamp(ts: dt.datetime | None = None) -> Column:
    """The run's load time as one literal, so every row of a run carries the same value."""
    ts = ts or dt.datetime.now(dt.timezone.utc)
    return F.lit(ts).cast("timestamp")


def clean_observations(observations: DataFrame) -> DataFrame:
    """Trim and upper-case both codes; trim names and source. Every row is kept."""
    return observations.select(
        F.upper(strip_ascii("country_code")).alias("country_code"),
        strip_ascii("country_name").alias("country_name"),
        F.upper(strip_ascii("indicator_code")).alias("indicator_code"),
        strip_ascii("indicator_name").alias("indicator_name"),
        F.col("year").cast("int").alias("year"),
        F.col("value").cast("double").alias("value"),
        strip_ascii("source").alias("source"),
        F.col("ingested_at"),
    )


def settle_order(extra_ties: tuple[str, ...] = ("country_name", "indicator_name", "source")) -> list[Column]:
    """Latest ingested first; then greater value, nulls last; then the smallest names."""
    return [F.col("ingested_at").desc(), F.col("value").desc_nulls_last()] + [F.col(c).asc() for c in extra_ties]


def settle(cleaned: DataFrame, key: tuple[str, ...] = SETTLE_KEY,
           ties: tuple[str, ...] = ("country_name", "indicator_name", "source"), keep_ingested: bool = False) -> DataFrame:
    """Keep one row per key: the latest ingested, ties broken by ``settle_order``."""
    w = Window.partitionBy(*key).orderBy(*settle_order(ties))
    ranked = cleaned.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    cols = list(SILVER_COLUMNS) + (["ingested_at"] if keep_ingested else [])
    return ranked.select(*cols)


def dedupe_observations(observations: DataFrame) -> DataFrame:
    """Silver observations: clean first, then one latest row per (country, indicator, year)."""
    return settle(clean_observations(observations))


def observation_history(observations: DataFrame) -> DataFrame:
    """Every value that an observation had, with the time from which and until which it was in force.

    At any moment that is the value settling would keep of the rows landed so far. A landing that repeats
    the value in force starts no new version.
    """
    key = list(SETTLE_KEY)
    landed = clean_observations(observations).groupBy(*key, "ingested_at").agg(F.max("value").alias("value"))
    by_time = Window.partitionBy(*key).orderBy("ingested_at")
    changed = F.lag("ingested_at").over(by_time).isNull() | ~F.col("value").eqNullSafe(F.lag("value").over(by_time))
    versions = landed.withColumn("_new", changed).where("_new")
    return versions.select(
        *key, F.row_number().over(by_time).cast("int").alias("version"), "value",
        F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(by_time).alias("valid_to"))


def dedupe_observations_by_source(observations: DataFrame) -> DataFrame:
    """Silver observations settled per source, so several sources can share one fact table."""
    return settle(clean_observations(observations), key=SETTLE_KEY + ("source",), ties=("country_name", "indicator_name"))


def _flag(col: str) -> Column:
    up = F.upper(F.col(col))
    return F.when(up == "TRUE", F.lit(True)).when(up == "FALSE", F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def dim_countries(country_seed: DataFrame) -> DataFrame:
    """Country dimension: the lookup plus an MD5 surrogate key, flags as booleans."""
    return country_seed.select(
        surrogate_key("country_code").alias("country_key"),
        "country_code", "country_name", "region", "income_group",
        _flag("is_asean").alias("is_asean"),
        _flag("is_primary").alias("is_primary"),
    )


def dim_indicators(indicator_seed: DataFrame) -> DataFrame:
    """Indicator dimension: the catalogue unchanged plus an MD5 surrogate key."""
    return indicator_seed.select(
        surrogate_key("indicator_code").alias("indicator_key"),
        "indicator_code", "indicator_name", "source_system", "category", "unit", "frequency", "description",
    )


def dim_dates(spark: SparkSession, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """One row per year of the calendar; the year 2000 belongs to century 21."""
    years = spark.range(first_year, last_year + 1, numPartitions=1).select(F.col("id").alias("year"))
    return years.select(
        surrogate_key("year").alias("date_key"),
        F.col("year").cast("bigint").alias("year"),
        ((F.col("year") / 10).cast("bigint") * 10).alias("decade"),
        F.when(F.col("year") < 2000, F.lit(20)).otherwise(F.lit(21)).cast("int").alias("century"),
    )


def fact_rows(silver: DataFrame, countries: DataFrame, indicators: DataFrame, dates: DataFrame) -> DataFrame:
    """Settled rows whose codes and year exist in the dimensions, with their natural keys kept.

    The dimensions are fixed-size lookups (countries, catalogue, calendar), so the optimizer's
    size-checked broadcast applies; with larger dimensions the same plan becomes a shuffle join.
    """
    c = countries.select("country_key", "country_code")
    i = indicators.select("indicator_key", "indicator_code")
    d = dates.select("date_key", F.col("year").alias("_year"))
    return (
        silver.join(c, "country_code", "inner")
        .join(i, "indicator_code", "inner")
        .join(d, silver["year"] == d["_year"], "inner")
        .select("indicator_key", "country_key", "date_key", "country_code", "indicator_code",
                F.col("_year").alias("year"), "value", "source")
    )


def build_fact(silver: DataFrame, countries: DataFrame, indicators: DataFrame, dates: DataFrame,
               loaded_at: Column | None = None) -> DataFrame:
    """Fact table keyed by the three surrogate keys; null values stay."""
    loaded = loaded_at if loaded_at is not None else run_timestamp()
    return fact_rows(silver, countries, indicators, dates).select(
        "indicator_key", "country_key", "date_key", "value", "source", loaded.alias("loaded_at")
    )


def latest_values(facts: DataFrame) -> DataFrame:
    """One fact per (indicator, country): the greatest year, ties by greatest source. Nulls kept."""
    w = Window.partitionBy("indicator_key", "country_key").orderBy(F.col("year").desc(), F.col("source").desc())
    return (
        facts.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
        .select("indicator_key", "country_key", "date_key", F.col("year").cast("bigint").alias("year"), "value", "source")
    )
