"""Question-answering jobs and the handling of streamed replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicus.functions.text import cited_sources
from indicus.functions.text import normalize_query as normalize_text
from indicus.models import ExtractiveAnswerer, HashingEmbedder
from indicus.operators import embeddings as E
from indicus.operators import rag as R
from indicus.operators import replies as RP
from indicus.operators import search as X
from indicus.operators import text as TX
from indicus.operators import warehouse as W
from indicus.plans.common import build_gold
from indicus.session import work_dir, written
from indicus.tables import Tables


def normalize_query(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).questions.select("question_id", normalize_text("query").alias("normalized"))


def extract_entities(spark: SparkSession, root: str) -> DataFrame:
    return R.question_entities(Tables(spark, root).questions).select("question_id", "country_tokens", "years")


def _retrieve(spark: SparkSession, root: str, questions: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Entities, found indicators and observations of ``questions``.

    Each step that later ones use is stored; only the series that are asked for are settled.
    """
    entities = written(R.question_entities(questions), "question_entities")
    catalogue = W.dim_indicators(Tables(spark, root).indicator_seed)
    matches = written(R.text_matches(entities, catalogue), "text_matches")
    found = written(R.question_indicators(entities, catalogue, matches), "question_indicators")
    series = R.question_series(entities, found).select("country_code", "indicator_code").distinct()
    return entities, found, R.question_observations(entities, found, build_gold(spark, root, series=series).facts)


def question_indicators(spark: SparkSession, root: str) -> DataFrame:
    return _retrieve(spark, root, Tables(spark, root).questions)[1]


def question_observations(spark: SparkSession, root: str) -> DataFrame:
    return _retrieve(spark, root, Tables(spark, root).questions)[2]


def build_context(spark: SparkSession, root: str) -> DataFrame:
    return R.build_context(*_retrieve(spark, root, Tables(spark, root).questions))


def build_prompt(spark: SparkSession, root: str) -> DataFrame:
    return R.prompts(Tables(spark, root).questions, build_context(spark, root)).select("question_id", "prompt")


def _answers(spark: SparkSession, root: str, profile: str | None, generator, out: str | None) -> DataFrame:
    """Contexts and model answers, written once so recomputation never calls the model again."""
    questions = Tables(spark, root).questions
    if profile is not None:
        questions = questions.where(F.col("profile") == profile)
    rows = written(R.prompts(questions, R.build_context(*_retrieve(spark, root, questions))), "prompts")
    answered = rows.join(R.generate_answers(rows, generator or ExtractiveAnswerer()), "question_id")
    out = out or work_dir(spark, f"answers_{profile or 'all'}")
    answered.select("question_id", "context", "prompt", "answer", "model").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def generate_answers(spark: SparkSession, root: str, generator=None, out: str | None = None) -> DataFrame:
    """An answer per question from the generator, told to use only the context and cite codes."""
    return _answers(spark, root, None, generator, out).select("question_id", "prompt", "answer", "model")


def answer_questions(spark: SparkSession, root: str, generator=None, out: str | None = None) -> DataFrame:
    """REST-profile questions: context, answer and cited codes."""
    ans = _answers(spark, root, "rest", generator, out)
    return R.cite(ans).select("question_id", "context", "answer", "sources")


def answer_questions_socket(spark: SparkSession, root: str, generator=None, out: str | None = None) -> DataFrame:
    """Socket-profile questions: context, answer, cited codes and their names."""
    ans = _answers(spark, root, "socket", generator, out)
    di = W.dim_indicators(Tables(spark, root).indicator_seed)
    return R.name_sources(R.cite(ans), di).select("question_id", "context", "answer", "sources", "source_names")


def answer_questions_from_reports(spark: SparkSession, root: str, generator=None, out: str | None = None) -> DataFrame:
    """Analysts' questions answered from figures and from the closest report passages, with the
    indicators and documents that each answer cites."""
    t = Tables(spark, root)
    questions = t.analyst_questions
    context = R.build_context(*_retrieve(spark, root, questions))
    rows = written(R.report_prompts(questions, context, R.report_passages(questions, t.vectors, t.doc_chunks)), "report_prompts")
    answers = R.generate_answers(rows, generator or ExtractiveAnswerer(), instructions=R.REPORT_INSTRUCTIONS)
    out = out or work_dir(spark, "answers_from_reports")
    rows.drop("prompt").join(answers, "question_id").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("question_id", F.col("context").alias("data_context"), "passages", "answer",
                                          cited_sources("answer").alias("sources"))


def question_countries_by_name(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.question_countries_by_name(t.questions, t.country_seed)


def question_chunk_retrieval(spark: SparkSession, root: str, embedder=None, k: int = 5) -> DataFrame:
    """The k landed chunks most similar to each question. One embedder makes both sides' vectors, which
    are written once, so that they can be compared."""
    t = Tables(spark, root)
    emb = embedder or HashingEmbedder()
    text = F.when(F.coalesce(F.length("search_text") > 0, F.lit(False)), F.col("search_text")).otherwise(F.col("query"))
    questions = t.questions.select(F.lit("question").alias("ref_type"), F.col("question_id").cast("string").alias("ref_id"),
                                   text.alias("text"))
    chunks = TX.distinct_chunks(t.doc_chunks)
    items = chunks.select(F.lit("chunk").alias("ref_type"), F.col("chunk_id").alias("ref_id"), "text")

    def embedded(rows: DataFrame, task: str) -> DataFrame:
        path = work_dir(spark, f"question_chunk_retrieval/{task}")
        E.embed_items(rows, emb, task_type=task, backoff=0.0).write.parquet(path)
        return spark.read.parquet(path)

    asked = embedded(questions, "retrieval_query").select(F.col("ref_id").cast("bigint").alias("question_id"), "embedding")
    offered = embedded(items, "retrieval_document").select(F.col("ref_id").alias("chunk_id"), "embedding")
    top = X.exact_topk(asked, "question_id", "embedding", offered, "chunk_id", "embedding", k)
    return top.join(chunks.select("chunk_id", "doc_id"), top["cand_key"] == chunks["chunk_id"]).select(
        F.col("query_key").alias("question_id"), "rank", "chunk_id", "doc_id", "similarity")


def assemble_replies(spark: SparkSession, root: str) -> DataFrame:
    return RP.assemble_replies(Tables(spark, root).reply_tokens)


def extract_citations(spark: SparkSession, root: str) -> DataFrame:
    return RP.extract_citations(RP.assemble_replies(Tables(spark, root).reply_tokens))


def resolve_citations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return RP.resolve_citations(RP.extract_citations(RP.assemble_replies(t.reply_tokens)), t.indicator_seed)


def audit_citations(spark: SparkSession, root: str) -> DataFrame:
    """Cited codes that the catalogue or the question's context lacks: what a model made up."""
    t = Tables(spark, root)
    cited = RP.extract_citations(RP.assemble_replies(t.reply_tokens))
    answered = t.questions.join(cited.where(F.size("sources") > 0), "question_id", "left_semi")
    entities, found, observations = _retrieve(spark, root, answered)
    given = R.listed_indicators(entities, found).select("question_id", "indicator_code").unionByName(
        observations.select("question_id", "indicator_code"))
    return RP.audit_citations(cited, t.indicator_seed, given)


# The result stated in SQL (DuckDB) for reply assembly.

ASSEMBLE_REPLIES_SQL = """
SELECT question_id, string_agg(token, '' ORDER BY seq) AS answer, CAST(count(*) AS INTEGER) AS pieces
FROM (SELECT DISTINCT question_id, seq, token FROM reply_tokens)
GROUP BY question_id
"""
