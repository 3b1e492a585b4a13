"""Export of gold tables to a SQL database over JDBC, with a fixed column type mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    TimestampNTZType,
    TimestampType,
)


def sql_type(dtype: DataType) -> str:
    """SQL column type for a Spark type: integers widen to BIGINT; others not listed become TEXT."""
    if isinstance(dtype, (ByteType, ShortType, IntegerType, LongType)):
        return "BIGINT"
    if isinstance(dtype, DoubleType):
        return "DOUBLE PRECISION"
    if isinstance(dtype, BooleanType):
        return "BOOLEAN"
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return "TIMESTAMP"
    if isinstance(dtype, DateType):
        return "DATE"
    return "TEXT"


def export_casts(df: DataFrame) -> DataFrame:
    """Cast columns to the types the database table is created with (TEXT columns as strings)."""
    cols = []
    for f in df.schema.fields:
        t = sql_type(f.dataType)
        c = F.col(f.name)
        if t == "BIGINT":
            c = c.cast("bigint")
        elif t == "TEXT":
            c = F.to_json(c) if f.dataType.typeName() in ("array", "map", "struct") else c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(cols)


def export_report(spark: SparkSession, tables: dict[str, DataFrame], counts: dict[str, int]) -> DataFrame:
    """One row per table and column: position, SQL type and the table's row count."""
    rows = []
    for name, df in tables.items():
        for pos, f in enumerate(df.schema.fields, start=1):
            rows.append((name, pos, f.name, sql_type(f.dataType), int(counts[name])))
    return spark.createDataFrame(rows, "table_name string, pos int, column_name string, sql_type string, rows bigint")


def export_tables(tables: dict[str, DataFrame], counts: dict[str, int], url: str, schema: str | None = None,
                  properties: dict | None = None, batch_size: int = 10_000) -> dict[str, int]:
    """Replace each non-empty table in the database; an empty table is skipped (the old one stays).

    Only the table itself is replaced (``truncate`` keeps dependent views in place).
    """
    props = dict(properties or {})
    written = {}
    for name, df in tables.items():
        if counts[name] == 0:
            written[name] = 0
            continue
        target = f"{schema}.{name}" if schema else name
        (
            export_casts(df).write.mode("overwrite").option("truncate", "true").option("batchsize", batch_size)
            .jdbc(url, target, properties=props)
        )
        written[name] = counts[name]
    return written
