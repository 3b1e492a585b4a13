"""Analytical views over the fact: cross-country series, matrices, comparisons, snapshots."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A series is forecast from this many values on, and for so many years after its last one.
FORECAST_FROM, FORECAST_YEARS = 10, 5
#: Two indicators are compared from this many common years on; the closest ones are listed.
CORRELATION_YEARS, MOST_CORRELATED = 10, 10


def _year_range(start_year: int | None, end_year: int | None) -> Column:
    cond = F.lit(True)
    if start_year is not None:
        cond = cond & (F.col("year") >= F.lit(start_year))
    if end_year is not None:
        cond = cond & (F.col("year") <= F.lit(end_year))
    return cond


def timeseries_all_countries(facts: DataFrame, countries: DataFrame, indicators: DataFrame,
                             indicator_codes: list[str], start_year: int | None = None,
                             end_year: int | None = None) -> DataFrame:
    """Yearly values of chosen indicators for every country in a year range, with names."""
    f = facts.where(F.col("indicator_code").isin(list(indicator_codes)) & _year_range(start_year, end_year))
    return (
        f.join(countries.select("country_code", "country_name"), "country_code")
        .join(indicators.select("indicator_code", "indicator_name", "source_system"), "indicator_code")
        .select("country_code", "country_name", "indicator_code", "indicator_name", "source_system",
                F.col("year").cast("bigint").alias("year"), "value", "loaded_at")
    )


def indicator_matrix(facts: DataFrame, indicator_code: str, country_codes: list[str] | None = None,
                     start_year: int | None = None, end_year: int | None = None) -> DataFrame:
    """One row per year: a map from country code to that year's value (null values kept).

    A map column rather than a pivot keeps the plan independent of the number of countries:
    a pivot would need the country list on the driver and one column per country.
    """
    cond = (F.col("indicator_code") == F.lit(indicator_code)) & _year_range(start_year, end_year)
    if country_codes is not None:
        cond = cond & F.col("country_code").isin(list(country_codes))
    return (
        facts.where(cond)
        .groupBy(F.col("year").cast("bigint").alias("year"))
        .agg(F.map_from_entries(F.collect_list(F.struct("country_code", "value"))).alias("values"))
    )


def compare_countries(facts: DataFrame, countries: DataFrame, indicator_code: str, year: int,
                      country_codes: list[str] | None = None) -> DataFrame:
    """One indicator across countries in one year."""
    cond = (F.col("indicator_code") == F.lit(indicator_code)) & (F.col("year") == F.lit(year))
    if country_codes is not None:
        cond = cond & F.col("country_code").isin(list(country_codes))
    return facts.where(cond).join(countries.select("country_code", "country_name"), "country_code").select(
        "country_code", "country_name", "value"
    )


def country_snapshot(facts: DataFrame, indicators: DataFrame, year: int, country_codes: list[str] | None = None) -> DataFrame:
    """Key indicators of each country for one year, with change from the year before.

    Every indicator with a non-null value that year, with its category and the previous year's value, the absolute and relative
    change, and the country's rank among all countries reporting that indicator that year.
    """
    f = facts.where(F.col("year").isin(year, year - 1))
    cur = f.where(F.col("year") == year).select("country_code", "indicator_code", "value")
    prev = f.where(F.col("year") == year - 1).select("country_code", "indicator_code", F.col("value").alias("previous_value"))
    rank_w = Window.partitionBy("indicator_code").orderBy(F.col("value").desc(), F.col("country_code"))
    reporting = cur.where(F.col("value").isNotNull()).withColumn("country_rank", F.row_number().over(rank_w)).withColumn(
        "countries_reporting", F.count("*").over(Window.partitionBy("indicator_code"))
    )
    if country_codes is not None:
        reporting = reporting.where(F.col("country_code").isin(list(country_codes)))
    snap = (
        reporting.join(prev, ["country_code", "indicator_code"], "left")
        .join(indicators.select("indicator_code", "indicator_name", "category", "unit"), "indicator_code")
    )
    return (
        snap.select(
            "country_code", F.lit(year).cast("bigint").alias("year"), "category", "indicator_code", "indicator_name",
            "unit", "value", "previous_value",
            (F.col("value") - F.col("previous_value")).alias("change"),
            F.try_divide(F.col("value") - F.col("previous_value"), F.abs("previous_value")).alias("relative_change"),
            F.col("country_rank").cast("int").alias("country_rank"),
            F.col("countries_reporting").cast("bigint").alias("countries_reporting"),
        )
    )


def regional_summary(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Every indicator per year over the countries of each region and income group, each region (null
    income group), each income group (null region) and the world (both null).

    Null, NaN and infinite values don't count, and a group without any other value has no row.
    """
    usable = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") < float("inf"))
    rows = facts.where(usable).select("country_code", "indicator_code", F.col("year").cast("bigint").alias("year"), "value").join(
        countries.select("country_code", "region", "income_group"), "country_code")
    series, groups = ["indicator_code", "year"], (["region", "income_group"], ["region"], ["income_group"], [])
    every = rows.groupingSets([[F.col(c) for c in series + g] for g in groups], *series, "region", "income_group")
    return every.agg(
        F.count("*").alias("countries"), F.avg("value").alias("mean"), F.median("value").alias("median"),
        F.min("value").alias("lowest"), F.max("value").alias("highest"))


def forecast_series(facts: DataFrame) -> DataFrame:
    """Forecasts of every series of at least ten yearly values: for its last known year, made without that
    year's value, and for the five years after it. Null, NaN and infinite values don't count.

    Four simple forecasts compete: the last value, the median so far, the middle of the two, and the line from
    the first to the last value. Each year takes the one whose median miss in the earlier years of the same series
    is the least, so a few wild values change little. All of it is window functions over one shuffle by series; a series has at most one row a year.
    """
    series = ["country_code", "indicator_code"]
    whole, year = Window.partitionBy(*series), F.col("year")
    before = whole.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    usable = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") < float("inf"))
    known = facts.where(usable).select(*series, year.cast("bigint").alias("year"), "value").select(
        "*", F.count("*").over(whole).alias("_n"), F.max("year").over(whole).alias("_last")).where(F.col("_n") >= FORECAST_FROM)
    # the years to come are rows without a value
    ahead = F.explode(F.sequence(F.lit(0), F.when(year == F.col("_last"), FORECAST_YEARS).otherwise(0)))
    rows = known.select("*", ahead.alias("_ahead")).select(
        *series, (year + F.col("_ahead")).alias("year"), F.when(F.col("_ahead") == 0, F.col("value")).alias("value"), "_last")
    seen = F.when(F.col("value").isNotNull(), year)
    rows = rows.select("*", F.last("value", True).over(before).alias("_value"), F.percentile("value", 0.5).over(before).alias("_median"),
                       F.first("value").over(before).alias("_first"), F.min(seen).over(before).alias("_from"), F.max(seen).over(before).alias("_to"))
    slope = F.coalesce(F.try_divide(F.col("_value") - F.col("_first"), F.col("_to") - F.col("_from")), F.lit(0.0))
    guesses = {"_value": F.col("_value"), "_median": F.col("_median"), "_middle": F.col("_value") / 2 + F.col("_median") / 2,
               "_line": F.col("_value") + slope * (year - F.col("_to"))}
    rows = rows.withColumns({k: g for k, g in guesses.items() if k not in rows.columns})
    missed = {f"{g}_missed": F.percentile(F.abs(F.col(g) - F.col("value")), 0.5).over(before) for g in guesses}
    finite = lambda g: F.abs(g) < float("inf")  # lines through huge values may not be
    best = F.array_min(F.array_compact(F.array(*[
        F.when(finite(g), F.struct(F.col(f"{g}_missed").alias("missed"), F.lit(k).alias("order"), F.col(g).alias("forecast")))
        for k, g in enumerate(guesses)])))
    return rows.withColumns(missed).where(year >= F.col("_last")).select(
        *series, "year", F.col("value").alias("actual"), best["forecast"].alias("forecast"))


def _most_correlated(rows: pd.DataFrame) -> pd.DataFrame:
    """The closest indicators of each indicator of one country."""
    table = rows.pivot(index="indicator_code", columns="year", values="value").sort_index()
    table = table.reindex(columns=range(rows["year"].min(), rows["year"].max() + 1))
    changes, codes = np.diff(table.to_numpy(float), axis=1), table.index.to_numpy()
    has, found = ~np.isnan(changes), []
    changes = np.where(has, changes, 0.0)

    def spread(values: np.ndarray, both: np.ndarray, years: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Differences from the mean, the largest being one, and whether the values differ at all."""
        values = np.broadcast_to(values, both.shape)
        differ = np.where(both, values, -np.inf).max(axis=1) > np.where(both, values, np.inf).min(axis=1)
        away = np.where(both, values - (np.where(both, values, 0).sum(axis=1) / years)[:, None], 0)
        return away / np.where(differ, np.abs(away).max(axis=1), 1)[:, None], differ

    enough = np.flatnonzero(has.sum(axis=1) >= CORRELATION_YEARS)
    for i in enough:
        both = has[enough] & has[i]
        years = both.sum(axis=1)
        others = enough[(years >= CORRELATION_YEARS) & (enough != i)]
        if not len(others):
            continue
        both = has[others] & has[i]
        years = both.sum(axis=1)
        (x, x_differs), (y, y_differs) = spread(changes[i], both, years), spread(changes[others], both, years)
        compared = x_differs & y_differs
        x, y, others, years = x[compared], y[compared], others[compared], years[compared]
        r = (x * y).sum(axis=1) / (np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1)))
        r = np.round(np.clip(r, -1, 1), 9) + 0.0
        top = np.lexsort((others, -np.abs(r)))[:MOST_CORRELATED]  # codes are sorted
        found += [(codes[i], k, codes[others[j]], r[j], years[j]) for k, j in enumerate(top, 1)]
    out = pd.DataFrame(found, columns=["indicator_code", "rank", "related_code", "correlation", "years"])
    out.insert(0, "country_code", rows["country_code"].iloc[0])
    return out


def correlated_indicators(facts: DataFrame) -> DataFrame:
    """Per country and indicator, the ten others whose changes from year to year correlate most with its own,
    with or against it, over at least ten common years. Values beyond 1e100 don't count.

    A country's indicators are one matrix in one task. It has a row for each indicator of the catalogue and a
    column for each year of the calendar at most, however many observations there were.
    """
    usable = F.abs("value") < 1e100  # neither null nor NaN
    rows = facts.where(usable).select("country_code", "indicator_code", F.col("year").cast("int").alias("year"), "value")
    return rows.groupBy("country_code").applyInPandas(
        _most_correlated, "country_code string, indicator_code string, rank int, related_code string, correlation double, years int")
