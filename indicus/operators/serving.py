"""Read queries over the gold tables, answered for a whole table of requests at once.

Every operator takes the request log and returns the rows each request would get, keyed by
``request_id``. Lookups against the fixed-size dimensions are equi joins the optimizer can
broadcast; time series are an equi join of exploded requests against the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_PAGE_SIZE = 100
DEFAULT_PAGE_SIZE = 20


def requests_for(requests: DataFrame, route: str) -> DataFrame:
    return requests.where(F.col("route") == route)


def get_country(requests: DataFrame, countries: DataFrame) -> DataFrame:
    """Exact, case-sensitive code lookup; requests without a match give no row."""
    req = requests_for(requests, "get_country").select("request_id", "country_code")
    return req.join(countries, "country_code", "inner").select(
        "request_id", "country_code", "country_name", "region", "income_group", "is_asean", "is_primary"
    )


def get_indicator(requests: DataFrame, indicators: DataFrame) -> DataFrame:
    """Exact lookup of the first requested indicator code."""
    req = requests_for(requests, "get_indicator").select(
        "request_id", F.get("indicator_codes", F.lit(0)).alias("indicator_code")
    )
    return req.join(indicators, "indicator_code", "inner").select(
        "request_id", "indicator_code", "indicator_name", "category", "unit", "description"
    )


def _filter_value(col: str) -> Column:
    """A request filter: null when absent or empty (meaning no filter)."""
    return F.when(F.col(col).isNull() | (F.col(col) == ""), F.lit(None).cast("string")).otherwise(F.col(col))


def _paging(requests: DataFrame) -> DataFrame:
    page = F.coalesce(F.col("page"), F.lit(1))
    size = F.coalesce(F.col("page_size"), F.lit(DEFAULT_PAGE_SIZE))
    return (
        requests.withColumn("_page", page).withColumn("_size", size)
        .where((F.col("_page") >= 1) & F.col("_size").between(1, MAX_PAGE_SIZE))
        .withColumn("_lo", (F.col("_page") - 1).cast("bigint") * F.col("_size") + 1)
        .withColumn("_hi", F.col("_page").cast("bigint") * F.col("_size"))
    )


def filtered_rankings(lookup: DataFrame, filters: tuple[str, ...], order_col: str) -> DataFrame:
    """Rank the lookup under every combination of set and unset filters.

    Each lookup row is emitted once per subset of ``filters`` (a null filter value means
    "not filtered"), ranked by ``order_col`` within that combination, with the combination's
    total. A request then finds its page with one null-safe equi join on the filter values,
    instead of a nested loop over the lookup. The result has ``2**len(filters)`` rows per
    lookup row.
    """
    variants = []
    n = len(filters)
    for mask in range(2 ** n):
        cols = [
            (F.col(f) if mask & (1 << i) else F.lit(None).cast("string")).alias(f"_f_{f}")
            for i, f in enumerate(filters)
        ]
        variants.append(lookup.select("*", *cols))
    out = variants[0]
    for v in variants[1:]:
        out = out.unionByName(v)
    part = [f"_f_{f}" for f in filters]
    w = Window.partitionBy(*part).orderBy(order_col)
    return (
        out.withColumn("rank", F.row_number().over(w))
        .withColumn("total", F.count("*").over(Window.partitionBy(*part)).cast("bigint"))
    )


def _list_page(requests: DataFrame, lookup: DataFrame, route: str, filters: tuple[str, ...],
               order_col: str, columns: list[str]) -> DataFrame:
    req = _paging(requests_for(requests, route)).select(
        "request_id", "_lo", "_hi", *[_filter_value(f).alias(f"_r_{f}") for f in filters]
    )
    ranked = filtered_rankings(lookup, filters, order_col)
    cond = [ranked[f"_f_{f}"].eqNullSafe(req[f"_r_{f}"]) for f in filters]
    joined = req.join(ranked, cond, "inner").where(F.col("rank").between(F.col("_lo"), F.col("_hi")))
    return joined.select("request_id", F.col("rank").cast("int").alias("rank"), *columns, "total")


def list_countries(requests: DataFrame, countries: DataFrame) -> DataFrame:
    """One page of countries per request, filtered by region and income group, with the total."""
    return _list_page(
        requests, countries, "list_countries", ("region", "income_group"), "country_code",
        ["country_code", "country_name", "region", "income_group", "is_asean", "is_primary"],
    )


def list_indicators(requests: DataFrame, indicators: DataFrame) -> DataFrame:
    """One page of catalogue indicators per request, filtered by category, with the total."""
    return _list_page(
        requests, indicators, "list_indicators", ("category",), "indicator_code",
        ["indicator_code", "indicator_name", "category", "unit", "description"],
    )


def list_totals(requests: DataFrame, countries: DataFrame, indicators: DataFrame) -> DataFrame:
    """The filtered total of each valid list request, whether or not its page has rows."""
    out = []
    for route, lookup, filters, order_col in (
        ("list_countries", countries, ("region", "income_group"), "country_code"),
        ("list_indicators", indicators, ("category",), "indicator_code"),
    ):
        req = _paging(requests_for(requests, route)).select(
            "request_id", *[_filter_value(f).alias(f"_r_{f}") for f in filters]
        )
        totals = filtered_rankings(lookup, filters, order_col).select(
            *[f"_f_{f}" for f in filters], "total"
        ).distinct()
        cond = [totals[f"_f_{f}"].eqNullSafe(req[f"_r_{f}"]) for f in filters]
        out.append(
            req.join(totals, cond, "left")
            .select("request_id", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"))
        )
    return out[0].unionByName(out[1])


def requested_series(requests: DataFrame) -> DataFrame:
    """The distinct (country_code, indicator_code) pairs that time series requests ask for."""
    return requests_for(requests, "timeseries").select(
        "country_code", F.explode("indicator_codes").alias("indicator_code")).distinct()


def timeseries(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Facts of the requested indicators for one country per request, ranked by code then year.

    Requested codes are de-duplicated and exploded, so the join against the fact is an
    equi join on (country_code, indicator_code); the optional year list is applied after
    the join as an array membership test.
    """
    req = requests_for(requests, "timeseries").select(
        "request_id", "country_code",
        F.explode(F.array_distinct(F.coalesce("indicator_codes", F.array().cast("array<string>")))).alias("indicator_code"),
        F.coalesce("years", F.array().cast("array<int>")).alias("_years"),
    )
    f = facts.select("country_code", "indicator_code", "year", "value", "source")
    joined = req.join(f, ["country_code", "indicator_code"], "inner").where(
        (F.size("_years") == 0) | F.array_contains("_years", F.col("year").cast("int"))
    )
    w = Window.partitionBy("request_id").orderBy("indicator_code", "year")
    return joined.select(
        "request_id", F.row_number().over(w).cast("int").alias("rank"), "country_code", "indicator_code",
        F.col("year").cast("bigint").alias("year"), "value", "source",
    )


def unmet_requests(requests: DataFrame, facts: DataFrame, countries: DataFrame, indicators: DataFrame) -> DataFrame:
    """The series that time series requests ask for but get no value of, as requested, with the number of
    these requests, the latest one's time and the years they name. ``in_catalogue`` tells whether both
    lookups hold exactly these codes, so that the series can be fetched."""
    asked = requests_for(requests, "timeseries").where(F.col("country_code").isNotNull()).select(
        "request_id", "country_code", "years", "requested_at", F.explode(F.array_distinct("indicator_codes")).alias("indicator_code"))
    answered = timeseries(requests, facts).where(F.col("value").isNotNull()).select("request_id", "indicator_code").distinct()
    missed = asked.where(F.col("indicator_code").isNotNull()).join(answered, ["request_id", "indicator_code"], "left_anti")
    # a request counts once, however many years it names
    by_year = missed.select("country_code", "indicator_code", "requested_at", F.posexplode_outer("years").alias("_pos", "_year"))
    found = by_year.groupBy("country_code", "indicator_code").agg(
        F.count(F.when(F.coalesce("_pos", F.lit(0)) == 0, 1)).alias("requests"), F.max("requested_at").alias("last_requested_at"),
        F.array_sort(F.collect_set("_year")).alias("years"))
    known = lambda lookup, code: lookup.select(code, F.lit(True).alias(f"_{code}"))
    return found.join(known(countries, "country_code"), "country_code", "left").join(
        known(indicators, "indicator_code"), "indicator_code", "left").select(
        "country_code", "indicator_code", "requests", "last_requested_at", "years",
        (F.col("_country_code").isNotNull() & F.col("_indicator_code").isNotNull()).alias("in_catalogue"))
