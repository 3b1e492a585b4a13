"""Streamed answer pieces back to answers, and the citations in them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicus.functions.text import citations


def assemble_replies(tokens: DataFrame) -> DataFrame:
    """Each question's answer: its pieces in ascending ``seq``, each ``seq`` once.

    Repeated deliveries are identical, so a set of (seq, token) de-duplicates them during the
    map-side partial aggregation, before the shuffle.
    """
    pieces = tokens.groupBy("question_id").agg(F.array_sort(F.collect_set(F.struct("seq", "token"))).alias("_p"))
    return pieces.select(
        "question_id",
        F.array_join(F.transform("_p", lambda x: x["token"]), "").alias("answer"),
        F.size(F.array_distinct(F.transform("_p", lambda x: x["seq"]))).cast("int").alias("pieces"),
    )


def extract_citations(answers: DataFrame) -> DataFrame:
    """Distinct ``[IND:CODE]`` codes per answer, in order of first appearance."""
    return answers.select("question_id", citations("answer").alias("sources"))


def audit_citations(cited: DataFrame, indicators: DataFrame, given: DataFrame) -> DataFrame:
    """Whether each cited code is in the catalogue, and whether the question's context held it.

    ``given`` holds the (question_id, indicator_code) pairs of the contexts.
    """
    ex = cited.select("question_id", F.posexplode("sources").alias("pos", "indicator_code"))
    known = indicators.select("indicator_code").distinct().withColumn("_known", F.lit(True))
    shown = given.select("question_id", "indicator_code").distinct().withColumn("_shown", F.lit(True))
    return ex.join(known, "indicator_code", "left").join(shown, ["question_id", "indicator_code"], "left").select(
        "question_id", F.col("pos").cast("int").alias("pos"), "indicator_code",
        F.coalesce("_known", F.lit(False)).alias("in_catalogue"), F.coalesce("_shown", F.lit(False)).alias("in_context"))


def resolve_citations(cited: DataFrame, indicators: DataFrame) -> DataFrame:
    """One row per question and citation, with the catalogue name or the code itself."""
    ex = cited.select("question_id", F.posexplode("sources").alias("pos", "indicator_code"))
    return ex.join(indicators.select("indicator_code", "indicator_name"), "indicator_code", "left").select(
        "question_id", F.col("pos").cast("int").alias("pos"), "indicator_code",
        F.coalesce("indicator_name", "indicator_code").alias("indicator_name"))
