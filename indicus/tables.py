"""Read the input tables of a data folder with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicus import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with the declared schema of ``name``.

    The declared schema is applied by casting, so a file written with a narrower or
    wider nullability still loads, and column pruning reaches the Parquet scan.
    """
    schema = schemas.TABLES[name]
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, root).observations``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
