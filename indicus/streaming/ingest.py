"""Observation pages landed continuously into bronze rows.

A series may fail on a page that arrives after its good pages. The landed table therefore keeps each
record with the reason for its rejection, if any, and one row without a record for each failed series.
A micro-batch is appended as a run, and replaying it changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from indicus import schemas
from indicus.operators import ingest as I
from indicus.operators import warehouse as W
from indicus.session import work_dir
from indicus.sources.files import RunTable
from indicus.streaming.common import run_available, table_stream

SERIES = ("_series_country", "_series_indicator")
RECORD = ("request_id", "pos")


def landed_table(spark: SparkSession, base: str) -> RunTable:
    schema = StructType([*schemas.BRONZE_OBSERVATIONS.fields, StructField("request_id", LongType()), StructField("pos", IntegerType()),
                         *(StructField(name, StringType()) for name in ("reason", *SERIES))])
    return RunTable(spark, base, schema, reject_failed_series)


def reject_failed_series(records: DataFrame) -> DataFrame:
    """Each record once; those of a failed series are rejected."""
    failed = F.bool_or(F.col("request_id").isNull()).over(Window.partitionBy(*SERIES))
    rows = records.withColumn("reason", F.when(failed, F.lit("failed_series")).otherwise(F.col("reason")))
    return rows.dropDuplicates([*SERIES, *RECORD])


def land_batch(table: RunTable, batch: DataFrame, ingested_at: Column, source: str) -> None:
    # a file of pages is small but slow to parse, so all cores share it
    batch = batch.repartition(batch.sparkSession.sparkContext.defaultParallelism)
    pages = I.classify_observation_pages(batch).select("country_code", "indicator_code", "outcome")
    failed = pages.where("outcome != 'ok'").select(F.col("country_code").alias(SERIES[0]), F.col("indicator_code").alias(SERIES[1]))
    records = I.validate_observations(I.with_load_columns(I.normalize_observation_records(batch), ingested_at, source)).drop("valid")
    table.add(records.unionByName(failed, allowMissingColumns=True))


def landed_rows(table: RunTable) -> tuple[DataFrame, DataFrame]:
    """(bronze rows, rejects) of what the stream has landed so far."""
    records = table.read().where(F.col("request_id").isNotNull())
    return (records.where(F.col("reason").isNull()).select(*I.BRONZE_OBS_COLUMNS),
            records.where(F.col("reason").isNotNull()).select(*RECORD, *I.BRONZE_OBS_COLUMNS, "reason"))


def stream_ingest_observations(spark: SparkSession, root: str, out: str | None = None, source: str = I.OBS_SOURCE,
                               ingested_at: dt.datetime | None = None, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Run the stream over the fetched pages and return the landed bronze rows."""
    out, ts = out or work_dir(spark, "stream_ingest_observations"), W.run_timestamp(ingested_at)
    table = landed_table(spark, f"{out}/landed")
    stream = table_stream(spark, root, "obs_pages", max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(lambda df, epoch: land_batch(table, df, ts, source)), f"{out}/checkpoint")
    return landed_rows(table)[0]
