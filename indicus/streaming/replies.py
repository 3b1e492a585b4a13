"""Citations of streamed answers, kept current as pieces arrive late, out of order or twice.

Every micro-batch is upserted as a run that holds the pieces of the questions it touched, with the citations
in them. Where runs share a question, their pieces are joined and the citations derived anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from indicus.functions.text import citations
from indicus.session import work_dir
from indicus.sources.files import RunTable
from indicus.streaming.common import run_available, table_stream

PIECE = StructType([StructField("seq", IntegerType()), StructField("token", StringType())])
CITATIONS = StructType([StructField("question_id", LongType()), StructField("sources", ArrayType(StringType())),
                        StructField("pieces", ArrayType(PIECE))])


def cited(pieces: DataFrame) -> DataFrame:
    """Per question, its distinct ``pieces`` in order and the citations in them."""
    whole = pieces.select("question_id", F.explode("pieces").alias("piece")).groupBy("question_id").agg(
        F.array_sort(F.collect_set("piece")).alias("pieces"))
    answer = F.array_join(F.transform("pieces", lambda x: x["token"]), "")
    return whole.select("question_id", citations(answer).alias("sources"), "pieces")


def stream_reply_citations(spark: SparkSession, root: str, out: str | None = None,
                           max_files_per_trigger: int | None = 1) -> DataFrame:
    out = out or work_dir(spark, "stream_reply_citations")
    table = RunTable(spark, f"{out}/citations", CITATIONS, cited)
    pieces = table_stream(spark, root, "reply_tokens", max_files_per_trigger).select(
        "question_id", F.array(F.struct("seq", "token")).alias("pieces"))
    run_available(pieces.writeStream.foreachBatch(lambda df, epoch: table.add(cited(df))), f"{out}/checkpoint")
    return table.read().select("question_id", "sources")
