"""Settled latest observations maintained from a stream of landed observations.

Each micro-batch is upserted as a run of the settled table. Re-applying a batch changes nothing, and a
late, older row never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indicus import schemas
from indicus.operators import warehouse as W
from indicus.session import work_dir
from indicus.sources.files import RunTable
from indicus.streaming.common import run_available, table_stream


def stream_settle_observations(spark: SparkSession, root: str, out: str | None = None,
                               max_files_per_trigger: int | None = 1) -> DataFrame:
    """Run the stream over what has landed and return the settled silver table."""
    out = out or work_dir(spark, "stream_settle_observations")
    table = RunTable(spark, f"{out}/silver", schemas.OBSERVATIONS, lambda rows: W.settle(rows, keep_ingested=True))
    stream = table_stream(spark, root, "observations", max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(lambda df, epoch: table.add(W.clean_observations(df))), f"{out}/checkpoint")
    return table.read().select(*W.SILVER_COLUMNS)
