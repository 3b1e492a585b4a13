"""Document bodies to overlapping chunks.

Chunk boundaries are sequential within a document (each start depends on the previous
cut), so the chunker is a Python function of one document and documents are processed in
parallel across tasks. It takes few documents at a time, since bodies can be long. Everything around it (choosing the body, numbering,
ids, counts) is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from indicus.functions.text import is_blank

CHUNK_SIZE = 1500
CHUNK_OVERLAP = 150
# Break points tried in this order; the first kind present wins at its last occurrence.
SEPARATORS = ("\n\n", "\n", ". ", "! ", "? ", ".", "!", "?")
CHUNK_SOURCE = "document_api"
CHUNK_REQUIRED = ("chunk_id", "doc_id", "chunk_index", "total_chunks", "text", "char_count", "source")


def _sentence_end(half: str) -> int:
    """How much of a window's second half to keep: up to the last separator of the first kind found."""
    for separator in SEPARATORS:
        before, found, _ = half.rpartition(separator)
        if found:
            return len(before) + len(separator)
    return len(half)


def split_text(text: str | None, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> list[str]:
    """Overlapping chunks of at most ``size`` code points, cut at paragraph or sentence ends
    found in the second half of each window."""
    half = size // 2
    if size < 2 or not 0 <= overlap <= half:
        raise ValueError("chunk size must be at least 2 and overlap between 0 and size // 2")
    body, cuts = (text or "").strip(), [(0, 0)]
    while len(body) > cuts[-1][0] + size:
        middle = cuts[-1][0] + half
        end = middle + _sentence_end(body[middle : middle + size - half])
        cuts[-1] = (cuts[-1][0], end)
        cuts.append((end - overlap, 0))
    cuts[-1] = (cuts[-1][0], len(body))
    return [chunk for begin, end in cuts if (chunk := body[begin:end].strip())]


def chunk_udf(size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP):
    """A UDF mapping a text column to its chunk array. An Arrow batch would hold thousands of whole bodies
    and their chunks in memory; without Arrow, Spark passes about a hundred at a time."""
    split_text("", size, overlap)
    return F.udf(lambda text: split_text(text, size, overlap), ArrayType(StringType()), useArrow=False)


def latest_texts(doc_texts: DataFrame) -> DataFrame:
    """Each document's text from its latest fetch, or null when that fetch has no usable body.

    Latest is the greatest ``fetched_at``; ties prefer a fetch with text, then the greater body.
    A fetch has text when it has a URL, status 200 and a non-blank body.
    """
    has_text = F.col("txt_url").isNotNull() & F.coalesce(F.col("status") == 200, F.lit(False)) & ~is_blank("body")
    w = Window.partitionBy("doc_id").orderBy(F.col("fetched_at").desc(), F.col("_has").desc(),
                                             F.col("body").desc_nulls_last())
    return (
        doc_texts.withColumn("_has", has_text)
        .withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
        .select("doc_id", F.when(F.col("_has"), F.col("body")).alias("text"))
    )


def fetched_texts(documents: DataFrame, fetches: DataFrame) -> DataFrame:
    """Documents with the text last fetched from their ``txt_url``, if that fetch gave any."""
    w = Window.partitionBy("txt_url").orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
    latest = fetches.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    usable = latest.where((F.col("status") == 200) & (F.col("txt_url") != "") & ~is_blank("body"))
    return documents.join(usable.select("txt_url", F.col("body").alias("text")), "txt_url").select("doc_id", "text")


def chunk_documents(texts: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """One row per chunk of every document with text: doc_id, 0-based chunk_index, text."""
    chunked = texts.where(F.col("text").isNotNull()).select("doc_id", chunk_udf(size, overlap)("text").alias("_chunks"))
    return chunked.select("doc_id", F.posexplode("_chunks").alias("chunk_index", "text")).select(
        "doc_id", F.col("chunk_index").cast("int").alias("chunk_index"), "text"
    )


def chunk_records(texts: DataFrame, source: str = CHUNK_SOURCE, size: int = CHUNK_SIZE,
                  overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Bronze chunk rows with ids, per-document totals and code-point counts; no shuffle."""
    chunked = texts.where(F.col("text").isNotNull()).select("doc_id", chunk_udf(size, overlap)("text").alias("_chunks"))
    return chunked.select("doc_id", F.size("_chunks").alias("total_chunks"),
                          F.posexplode("_chunks").alias("chunk_index", "text")).select(
        F.format_string("%s_%04d", F.col("doc_id"), F.col("chunk_index")).alias("chunk_id"),
        "doc_id",
        F.col("chunk_index").cast("int").alias("chunk_index"),
        F.col("total_chunks").cast("int").alias("total_chunks"),
        "text",
        F.length("text").cast("int").alias("char_count"),
        F.lit(source).alias("source"),
    )


def split_valid(df: DataFrame, required: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Rows with every required column present, and the rest with the first missing column."""
    reason = F.lit(None).cast("string")
    for c in reversed(required):
        reason = F.when(F.col(c).isNull(), F.lit(f"null_{c}")).otherwise(reason)
    tagged = df.withColumn("_reason", reason)
    return (tagged.where(F.col("_reason").isNull()).drop("_reason"),
            tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason"))


def distinct_chunks(chunks: DataFrame) -> DataFrame:
    """One row per non-empty chunk_id: among differing rows, the greatest total_chunks, then text."""
    w = Window.partitionBy("chunk_id").orderBy(F.col("total_chunks").desc_nulls_last(), F.col("text").desc_nulls_last())
    return (
        chunks.where(F.col("chunk_id").isNotNull() & (F.col("chunk_id") != ""))
        .withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    )
