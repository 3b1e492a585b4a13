"""Data-quality checks over the silver and gold tables.

Each check returns rows ``(table_name, check_name, columns, failures)``. All checks of one
kind over one table are computed in a single aggregation pass, so the report costs one scan
per table plus one shuffle per uniqueness check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_NULL = {
    "silver_observations": ("country_code", "country_name", "indicator_code", "indicator_name", "year", "source"),
    "dim_countries": ("country_key", "country_code"),
    "dim_indicators": ("indicator_key", "indicator_code"),
    "dim_dates": ("date_key", "year"),
    "fact_economic_indicators": ("indicator_key", "country_key", "date_key", "source"),
}
UNIQUE = {
    "dim_countries": ("country_key", "country_code"),
    "dim_indicators": ("indicator_key", "indicator_code"),
    "dim_dates": ("date_key", "year"),
}
UNIQUE_COMBINATION = {
    "silver_observations": ("country_code", "indicator_code", "year"),
    "fact_economic_indicators": ("indicator_key", "country_key", "date_key", "source"),
}
RELATIONSHIPS = (
    ("fact_economic_indicators", "indicator_key", "dim_indicators", "indicator_key"),
    ("fact_economic_indicators", "country_key", "dim_countries", "country_key"),
    ("fact_economic_indicators", "date_key", "dim_dates", "date_key"),
)
REPORT_COLUMNS = ("table_name", "check_name", "columns", "failures")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _stack(table: str, check: str, df_row: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Turn a one-row frame of per-column counts into one report row per column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("columns"), F.col(f"_{i}").alias("failures")) for i, c in enumerate(cols)])
    return df_row.select(F.explode(pairs).alias("p")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
        F.col("p.columns").alias("columns"), F.col("p.failures").cast("bigint").alias("failures"),
    )


def check_not_null(tables: dict[str, DataFrame], spec: dict = NOT_NULL) -> DataFrame:
    """Null cells per declared not-null column, one pass per table."""
    out = []
    for table, cols in spec.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(cols)])
        out.append(_stack(table, "not_null", counts, cols))
    return _union(out)


def check_unique(tables: dict[str, DataFrame], spec: dict = UNIQUE) -> DataFrame:
    """Distinct non-null values that occur more than once."""
    out = []
    for table, cols in spec.items():
        for c in cols:
            dup = (
                tables[table].where(F.col(c).isNotNull()).groupBy(c).count().where("count > 1")
                .agg(F.count("*").alias("_0"))
            )
            out.append(_stack(table, "unique", dup, (c,)))
    return _union(out)


def check_unique_combination(tables: dict[str, DataFrame], spec: dict = UNIQUE_COMBINATION) -> DataFrame:
    """Distinct composite keys that occur more than once; nulls compare equal."""
    out = []
    for table, cols in spec.items():
        dup = tables[table].groupBy(*cols).count().where("count > 1").agg(F.count("*").alias("_0"))
        out.append(_stack(table, "unique_combination", dup, (",".join(cols),)))
    return _union(out)


def check_relationships(tables: dict[str, DataFrame], spec: tuple = RELATIONSHIPS) -> DataFrame:
    """Child rows whose non-null key has no parent row."""
    out = []
    for child, col, parent, parent_col in spec:
        parents = tables[parent].select(F.col(parent_col).alias("_parent_key")).distinct()
        orphans = (
            tables[child].select(col).where(F.col(col).isNotNull())
            .join(parents, F.col(col) == F.col("_parent_key"), "left_anti")
            .agg(F.count("*").alias("_0"))
        )
        out.append(_stack(child, "relationships", orphans, (col,)))
    return _union(out)


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """All checks in one frame, each with ``passed = failures == 0``."""
    report = _union([
        check_not_null(tables), check_unique(tables), check_unique_combination(tables), check_relationships(tables),
    ])
    return report.withColumn("passed", F.col("failures") == 0)


class QualityCheckFailed(RuntimeError):
    """Warehouse checks failed; gold tables must not be exported."""


def gate(report: DataFrame, path: str, raise_on_failure: bool = True) -> DataFrame:
    """Write the report to ``path``, then raise if a check failed; returns the stored report."""
    report.write.mode("overwrite").parquet(path)
    report = report.sparkSession.read.parquet(path)
    failed = report.where(~F.col("passed")).count()
    if failed and raise_on_failure:
        raise QualityCheckFailed(f"{failed} warehouse checks failed; see {path}")
    return report


def future_year_check(facts: DataFrame, as_of_year: int) -> DataFrame:
    """Facts dated after the run's year, counted per country."""
    return (
        facts.where(F.col("year") > F.lit(as_of_year))
        .groupBy("country_code").agg(F.count("*").cast("bigint").alias("future_rows"))
    )


def value_range_check(silver: DataFrame, indicators: DataFrame, k: float = 6.0) -> DataFrame:
    """Flag values outside a plausible range for their indicator.

    Two rules. A percentage indicator (unit starting with ``%``) must lie in [-100, 1000];
    every value must lie within ``k`` robust deviations (median absolute deviation, scaled to
    a normal sigma) of the median of its indicator. Where over half of the values are equal, that
    deviation is zero and the mean absolute deviation takes its place. Medians are approximate per indicator,
    computed by one aggregation keyed by the indicator.
    """
    vals = silver.where(F.col("value").isNotNull() & ~F.isnan("value"))
    med = vals.groupBy("indicator_code").agg(F.percentile_approx("value", 0.5, 1000).alias("median"))
    dev = (
        vals.join(med, "indicator_code")
        .groupBy("indicator_code", "median")
        .agg(F.percentile_approx(F.abs(F.col("value") - F.col("median")), 0.5, 1000).alias("mad"),
             F.avg(F.abs(F.col("value") - F.col("median"))).alias("mean_deviation"))
    )
    units = indicators.select("indicator_code", "unit")
    scored = vals.join(dev, "indicator_code").join(units, "indicator_code", "left")
    sigma = F.when(F.col("mad") > 0, F.col("mad") * 1.4826).otherwise(F.col("mean_deviation") * 1.2533)
    robust_z = F.try_divide(F.abs(F.col("value") - F.col("median")), sigma)
    pct = F.coalesce(F.startswith(F.col("unit"), F.lit("%")), F.lit(False))
    reason = (
        F.when(pct & ((F.col("value") < -100) | (F.col("value") > 1000)), F.lit("percent_out_of_range"))
        .when(robust_z > F.lit(k), F.lit("robust_outlier"))
    )
    return scored.select(
        "country_code", "indicator_code", "year", "value", "median", "mad",
        robust_z.alias("robust_z"), reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table; an empty table reports 0."""
    return _union([
        df.agg(F.count("*").cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ])
