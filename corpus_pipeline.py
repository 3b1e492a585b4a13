"""From raw documents to shuffled training shards.

Each stage takes ``(spark, docs, folder)`` and returns the documents it lets through. ``run`` writes
every stage's result as Parquet to shared storage and hands the stored copy to the next stage.
"""

from pyspark.sql import DataFrame, SparkSession

from indicus.llm import decontamination, mixing, quality_rules, sharding, simhash_dedup
from indicus.session import work_dir


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return quality_rules.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights, in blocks of 1,024 words."""
    return mixing.Mix(docs, block_words=1024).parts(n_chars="n_chars")


def shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle the rows into 40 shards of equal size."""
    return sharding.shuffle_into_shards(docs, 40, ["doc_id", "text"])


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("source mix", mix_sources),
    ("shards", shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder; returns the last stage's result."""
    docs, path = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"), work_dir(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
