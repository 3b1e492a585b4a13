"""The operators applied to whole tables of a data folder: ``(spark, folder) -> DataFrame``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicus.llm import (
    chat_format, conversation_repair, decontamination, language_model, license_scan, link_trust, mixing, quality_rules, sharding,
    simhash_dedup, substring_dedup, token_files)
from indicus.session import work_dir

#: URL rules by host and path.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of ten words or more from which benchmark items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, _table(spark, folder, "benchmark"), into="c")
    items = F.array_sort(F.array_distinct(F.col("c.matches.item_id")))
    return found.select("doc_id", "c.n_words", "c.n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("c.n_hit") > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The host, path, rule and verdict of every page."""
    pages = link_trust.judge_urls(_table(spark, folder, "pages").select("page_id", "url", "html"), URL_RULES)
    return pages.select("page_id", "host", "path", "rule", "verdict")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document by a model that a fifth of the documents is held out from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    docs = _table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return language_model.score_texts(docs, ~F.col("held_out"), keep=["doc_id", "held_out"])


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document in a uniform shuffle."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.shuffle_into_shards(docs, SHARDS, ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether the rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    judged = quality_rules.judge(docs, measures=quality_rules.MEASURES, into="q")
    failed = (F.col("q.n_words") < 10) | (100 * F.col("q.n_repeat_words") > 20 * F.col("q.n_words"))
    return judged.select("doc_id", *[f"q.{m}" for m in quality_rules.MEASURES], failed.alias("base_failed"),
                         F.isnull("q.rejected_by").alias("kept"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain texts, and read turns and trained text back from the result."""
    done = chat_format.format_conversations(turns.withColumn("parts", chat_format.text_parts(F.col("text"))))
    done = done.select("conv_id", chat_format.formatted(F.col("segments")).alias("text"),
                       chat_format.trained_text(F.col("segments")).alias("trained"))
    done = done.withColumn("turns", chat_format.read_turns(F.col("text")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("text").cast("long").alias("formatted_chars"))


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.Mix(_table(spark, folder, "documents"), keep=["doc_id"]).documents()


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words removed because they repeat an earlier passage, and a digest of the rest."""
    left = substring_dedup.remove_repeated_passages(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices of every document."""
    return license_scan.find_licenses(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "licenses")


def hex_digits(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the near-duplicates it belongs to."""
    classes = simhash_dedup.near_duplicate_classes(_table(spark, folder, "documents"))
    return classes.withColumn("fingerprint", hex_digits(F.col("fingerprint")))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with every conversation, the cheapest repair, and a digest of the repaired turns."""
    done = conversation_repair.repair_conversations(turns, conversations)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return done.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                       F.sha2(said, 256).alias("repaired_sha256"))


def packed_token_ids(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where the token ids of every document lie in packed files of the whole corpus, and a checksum of them.

    ``tokenizer`` is a tokenizer's JSON file; by default a byte-level one in the folder TOKENIZER_DIR.
    """
    path = work_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, folder, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                                  path, end_id=2)
    return token_files.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
