"""The lookups of countries and indicators, loaded from the CSV files that people edit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicus import schemas
from indicus.session import work_dir
from indicus.sources.files import read_seed, write_table


def load_seeds(spark: SparkSession, countries_csv: str, indicators_csv: str, out: str | None = None) -> DataFrame:
    """Write each lookup as a typed table under ``out``, replacing the old one.

    Returns the records of both, with the lookup's name, ``code`` and ``name``.
    """
    out, records = out or work_dir(spark, "seeds"), []
    for seed, path, schema, kind in (("country_seed", countries_csv, schemas.COUNTRIES, "country"),
                                     ("indicator_seed", indicators_csv, schemas.INDICATOR_SEED, "indicator")):
        write_table(read_seed(spark, path, schema), f"{out}/{seed}")
        records.append(spark.read.parquet(f"{out}/{seed}").withColumnsRenamed({f"{kind}_code": "code", f"{kind}_name": "name"})
                       .withColumn("seed", F.lit(seed)))
    return records[0].unionByName(records[1], allowMissingColumns=True).select(
        "seed", "code", "name", "region", "income_group", "is_asean", "is_primary", "source_system", "category", "unit",
        "frequency", "description")
