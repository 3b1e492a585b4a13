"""The monthly refresh and the incremental settle of landed observations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicus import schemas
from indicus.operators import quality as Q
from indicus.operators import warehouse as W
from indicus.plans.common import build_gold
from indicus.plans.embed import embed_indicators
from indicus.plans.warehouse import gold_row_counts
from indicus.session import work_dir, written
from indicus.sources import jdbc
from indicus.sources.files import BucketedTable
from indicus.tables import Tables


def refresh_warehouse(spark: SparkSession, root: str, out: str | None = None, jdbc_url: str | None = None,
                      jdbc_properties: dict | None = None, embedder=None, raise_on_failure: bool = True) -> DataFrame:
    """Settle, rebuild the four gold tables, check them, then export and embed new indicators.

    The gold tables are written (replacing the previous ones) and read back, so the checks,
    counts and export all read one materialised copy. A failed check writes the report and
    stops before the export.
    """
    out = out or work_dir(spark, "refresh_warehouse")
    gold = build_gold(spark, root)
    for name, df in {"silver_observations": gold.silver, **gold.tables()}.items():
        if name == "fact_economic_indicators":  # in order of series, so that reads of a few skip most of it
            df = df.repartitionByRange("indicator_key", "country_key").sortWithinPartitions("indicator_key", "country_key", "date_key")
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    stored = {name: spark.read.parquet(f"{out}/{name}") for name in ["silver_observations", *gold.tables()]}
    report = Q.gate(Q.quality_report(stored), f"{out}/quality_report", raise_on_failure)
    gold_tables = {k: v for k, v in stored.items() if k != "silver_observations"}
    counts = {r["table_name"]: int(r["rows"]) for r in Q.table_row_counts(gold_tables).collect()}
    if not report.where(~F.col("passed")).count():
        if jdbc_url:
            jdbc.export_tables(gold_tables, counts, jdbc_url, properties=jdbc_properties)
        embed_indicators(spark, root, store=f"{out}/vectors", embedder=embedder)
    return spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")


def _default_cutoff(observations: DataFrame) -> dt.datetime:
    row = observations.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5).alias("m")).first()
    micros = int(row["m"] or 0)
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def settled_table(spark: SparkSession, base: str) -> BucketedTable:
    """A stored table of settled observations, which keep ``ingested_at``; a series shares a bucket."""
    return BucketedTable(spark, base, schemas.OBSERVATIONS, ("country_code", "indicator_code"))


def settle_into(table: BucketedTable, cleaned: DataFrame) -> None:
    """Merge cleaned observations into a settled table, in any order and any number of times."""
    later = written(W.settle(cleaned, keep_ingested=True), "settled_batch")
    table.merge(later, lambda stored, new: W.settle(stored.unionByName(new), keep_ingested=True))


def incremental_settle_observations(spark: SparkSession, root: str, cutoff: dt.datetime | None = None,
                                    store: str | None = None) -> DataFrame:
    """Settle rows landed before ``cutoff``, then merge the later rows in."""
    obs = Tables(spark, root).observations
    cutoff = cutoff or _default_cutoff(obs)
    cleaned = W.clean_observations(obs)
    before = cleaned.where(F.col("ingested_at") < F.lit(cutoff))
    after = cleaned.where(F.col("ingested_at") >= F.lit(cutoff))
    table = settled_table(spark, store or work_dir(spark, "silver_observations"))
    table.replace(W.settle(before, keep_ingested=True))
    settle_into(table, after)
    return table.read().select(*W.SILVER_COLUMNS)


