"""Indicator and document search: substring, exact vector similarity, merge.

Vector search scores every (query, candidate) pair, so both sides are cut into blocks of bounded
size and each pair of blocks is one group: a matrix product and a top-k per query. Only those
partial lists are shuffled again, for a final window per query. No vector passes through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from indicus.functions.patterns import contains_like, like_regex
from indicus.functions.vectors import is_zero

INDICATOR_REF = "economic_indicator"
CHUNK_REF = "report_chunk"
LEXICAL_CAP = 50
SEMANTIC_CAP = 10
MAX_QUERY_CHARS = 500
QUERY_ROWS, CANDIDATE_ROWS = 8_000, 10_000  # of a block
QUERY_BLOCK, CANDIDATE_BLOCK = 512, 2_000  # of one matrix product


# ---------------------------------------------------------------------------------------------
# Requests and candidates
# ---------------------------------------------------------------------------------------------

def search_requests(requests: DataFrame) -> DataFrame:
    """Search requests whose text has 1 to 500 code points."""
    return requests.where(
        (F.col("route") == "search") & F.col("q").isNotNull() & F.length("q").between(1, MAX_QUERY_CHARS)
    )


def vector_requests(requests: DataFrame) -> DataFrame:
    """Search requests that carry a query vector."""
    return requests.where((F.col("route") == "search") & F.col("q_vector").isNotNull())


def indicator_candidates(vectors: DataFrame, indicators: DataFrame) -> DataFrame:
    """Stored indicator vectors whose code is in the catalogue, all-zero vectors excluded.

    Bounded by the catalogue size, since the store holds one row per (ref_type, ref_id).
    """
    v = vectors.where((F.col("ref_type") == INDICATOR_REF) & ~is_zero("embedding")).select(
        F.col("ref_id").alias("indicator_code"), "embedding"
    )
    return v.join(indicators.select("indicator_code", "indicator_name", "category"), "indicator_code", "inner")


def chunk_candidates(vectors: DataFrame, chunks: DataFrame) -> DataFrame:
    """Stored chunk vectors whose chunk is landed, with its document; all-zero vectors excluded."""
    v = vectors.where((F.col("ref_type") == CHUNK_REF) & ~is_zero("embedding")).select(
        F.col("ref_id").alias("chunk_id"), "embedding"
    )
    owners = chunks.select("chunk_id", "doc_id").distinct()
    return v.join(owners, "chunk_id", "inner")


# ---------------------------------------------------------------------------------------------
# Lexical search
# ---------------------------------------------------------------------------------------------

def trigrams(text: Column) -> Column:
    """The distinct runs of three characters in a text."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
    return F.when(F.length(text) >= 3, F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(3))))).otherwise(
        F.array().cast("array<string>"))


def _rarest_trigram(asked: DataFrame, index: DataFrame, key: str) -> DataFrame:
    """Each pattern with the one of its ``_grams`` that the fewest texts hold."""
    counts = index.groupBy("_gram").agg(F.count("*").alias("_n"))
    each = asked.select(key, "_rx", F.explode("_grams").alias("_gram")).join(counts, "_gram", "left")
    return each.groupBy(key, "_rx").agg(F.min(F.struct(F.coalesce("_n", F.lit(0)), "_gram"))["_gram"].alias("_gram"))


def lexical_matches(queries: DataFrame, indicators: DataFrame, text_col: str = "q",
                    key: str = "request_id", cap: int | None = LEXICAL_CAP) -> DataFrame:
    """Catalogue rows whose name or description contains the query under LIKE rules.

    A text that contains a pattern has all of its trigrams. So patterns meet the texts that hold their
    rarest one in an equality join, and only those are compared. Patterns without three literal
    characters in a row are compared with the whole catalogue.
    """
    q = queries.select(key, F.lower(F.col(text_col)).alias("_q")).select(
        key, like_regex("_q").alias("_rx"), F.filter(trigrams(F.col("_q")), lambda g: ~g.rlike(r"[%_\\]")).alias("_grams"))
    q = q.where(F.col("_rx").isNotNull())
    cat = indicators.select("indicator_code", "indicator_name", "description", "category")
    cond = contains_like(F.col("indicator_name"), F.col("_rx")) | contains_like(F.col("description"), F.col("_rx"))
    grams = F.array_union(*[trigrams(F.lower(F.coalesce(c, F.lit("")))) for c in ("indicator_name", "description")])
    index = cat.select("indicator_code", F.explode(grams).alias("_gram"))
    near = _rarest_trigram(q, index, key).join(index, "_gram").join(cat, "indicator_code").where(cond)
    columns = [key, *cat.columns]
    hits = near.select(columns).unionByName(q.where(F.size("_grams") == 0).join(cat, cond).select(columns))
    w = Window.partitionBy(key).orderBy("indicator_code")
    ranked = hits.withColumn("rank", F.row_number().over(w).cast("int"))
    if cap is not None:
        ranked = ranked.where(F.col("rank") <= cap)
    return ranked.select(key, "rank", "indicator_code", "indicator_name", "description", "category")


def lexical_search(requests: DataFrame, indicators: DataFrame) -> DataFrame:
    """Per search request, the first 50 matching indicators by code."""
    return lexical_matches(search_requests(requests), indicators)


# ---------------------------------------------------------------------------------------------
# Exact top-k scoring
# ---------------------------------------------------------------------------------------------

def _unit_rows(m: np.ndarray) -> np.ndarray:
    n = np.linalg.norm(m, axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        return m / n[:, None]


def _matrix(column: pd.Series) -> np.ndarray:
    """Vectors as rows."""
    return np.stack(column.to_numpy()).astype(np.float64)


def _merge_topk(frame: pd.DataFrame, k: int, group_key: bool) -> pd.DataFrame:
    """Keep, per query, the k best rows by (score desc, tie key asc); one row per group key."""
    frame = frame.sort_values(["q", "score", "tie", "cand"], ascending=[True, False, True, True], kind="mergesort")
    if group_key:
        frame = frame.drop_duplicates(["q", "tie"], keep="first")
    return frame.groupby("q", sort=False).head(k)


def _score_partition(batches: Iterator[pd.DataFrame], qids: np.ndarray, qmat: np.ndarray, k: int,
                     cand_key: str, group_col: str | None, exclude_self: bool,
                     decimals: int | None = None) -> Iterator[pd.DataFrame]:
    """Running per-query top-k of one task's candidates against a broadcast query block.

    With ``group_col`` (documents), a group scores its best candidate (smallest key on
    ties) and appears at most once per query. Keeping k groups per task is exact: a group
    outside a task's top-k has k better groups there, so it cannot reach the global top-k.
    """
    best = None
    for pdf in batches:
        if pdf.empty:
            continue
        order = [group_col, cand_key] if group_col else [cand_key]
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        cmat = _unit_rows(_matrix(pdf["embedding"]))
        keys = pdf[cand_key].to_numpy()
        if group_col:
            groups_all = pdf[group_col].to_numpy()
            starts = np.flatnonzero(np.r_[True, groups_all[1:] != groups_all[:-1]])
            groups = groups_all[starts]
            seg = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(keys)]))
        for start in range(0, len(qids), QUERY_BLOCK):
            qs = qids[start:start + QUERY_BLOCK]
            sims = qmat[start:start + QUERY_BLOCK] @ cmat.T
            if decimals is not None:
                sims = np.round(sims, decimals)
            sims[~np.isfinite(sims)] = -np.inf
            if exclude_self:
                sims[qs[:, None] == keys[None, :]] = -np.inf
            if group_col:
                gmax = np.maximum.reduceat(sims, starts, axis=1)
                col = np.where(sims >= gmax[:, seg], np.arange(len(keys))[None, :], len(keys))
                first = np.minimum.reduceat(col, starts, axis=1)
                scores, ties, cands = gmax, groups, None
            else:
                scores, ties, cands = sims, keys, keys
            # all candidates that reach the k-th best score stay until ties are ordered by key
            last = max(scores.shape[1] - k, 0)
            rows, cols = np.nonzero(scores >= np.partition(scores, last, axis=1)[:, last, None])
            frame = pd.DataFrame({
                "q": qs[rows],
                "score": scores[rows, cols],
                "tie": ties[cols],
                "cand": keys[first[rows, cols]] if group_col else cands[cols],
            })
            frame = frame[np.isfinite(frame["score"].to_numpy())]
            frame = _merge_topk(frame, k, group_key=bool(group_col))
            best = frame if best is None else _merge_topk(pd.concat([best, frame], ignore_index=True), k,
                                                          bool(group_col))
    if best is not None and not best.empty:
        yield pd.DataFrame({
            "query_key": best["q"].to_numpy(),
            "group_key": best["tie"].astype(object).to_numpy(),
            "cand_key": best["cand"].astype(object).to_numpy(),
            "similarity": best["score"].astype(np.float64).to_numpy(),
        })


def _blocks(df: DataFrame, key: str, rows: int) -> tuple[Column, int]:
    """A block number for each row by its key, and the number of blocks of about ``rows`` rows."""
    n = math.ceil(df.count() / rows) or 1
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int"), n


def exact_topk(queries: DataFrame, query_key: str, query_vec: str, candidates: DataFrame, cand_key: str, cand_vec: str,
               k: int, group_col: str | None = None, exclude_self: bool = False, query_rows: int = QUERY_ROWS,
               candidate_rows: int = CANDIDATE_ROWS, decimals: int | None = None) -> DataFrame:
    """Per query, the k candidates (or groups) with the highest cosine similarity.

    Ties go to the smaller candidate key (group key when grouping). Returns
    ``query_key, rank, group_key, cand_key, similarity`` with keys named as the inputs.
    Zero-length query vectors score nothing.
    With ``decimals``, similarities are rounded before they are compared.
    """
    key_type = queries.schema[query_key].dataType
    cand_type = candidates.schema[cand_key].dataType
    group_type = candidates.schema[group_col].dataType if group_col else cand_type
    out_schema = StructType([
        StructField("query_key", key_type), StructField("group_key", group_type),
        StructField("cand_key", cand_type), StructField("similarity", DoubleType()),
    ])
    asked = queries.where(F.col(query_vec).isNotNull()).select(F.col(query_key).alias("_qk"), F.col(query_vec).alias("_qv"))
    offered = candidates.select(cand_key, F.col(cand_vec).alias("embedding"), *([group_col] if group_col else []))
    q_block, n_q = _blocks(asked, "_qk", query_rows)
    c_block, n_c = _blocks(offered, group_col or cand_key, candidate_rows)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.withColumn("_qb", q_block).withColumn("_cb", every(n_c))
    offered = offered.withColumn("_cb", c_block).withColumn("_qb", every(n_q))

    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame(columns=out_schema.names, dtype=object)
        if left.empty or right.empty:
            return none
        found = []
        for start in range(0, len(left), QUERY_BLOCK):
            some = left.iloc[start:start + QUERY_BLOCK]
            mat = _unit_rows(_matrix(some["_qv"]))
            keep = np.isfinite(mat).all(axis=1)
            parts = (right.iloc[i:i + CANDIDATE_BLOCK] for i in range(0, len(right), CANDIDATE_BLOCK))
            found += _score_partition(parts, some["_qk"].to_numpy()[keep], mat[keep], k, cand_key, group_col, exclude_self, decimals)
        return pd.concat(found) if found else none

    partial = asked.groupBy("_qb", "_cb").cogroup(offered.groupBy("_qb", "_cb")).applyInPandas(score, out_schema)
    w = Window.partitionBy("query_key").orderBy(F.col("similarity").desc(), F.col("group_key"))
    return partial.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def semantic_search(requests: DataFrame, vectors: DataFrame, indicators: DataFrame,
                    k: int = SEMANTIC_CAP) -> DataFrame:
    """Per request with a query vector, the k most similar catalogue indicators."""
    cands = indicator_candidates(vectors, indicators)
    top = exact_topk(vector_requests(requests), "request_id", "q_vector",
                     cands, "indicator_code", "embedding", k)
    return top.join(indicators.select("indicator_code", "indicator_name", "category"),
                    top["cand_key"] == indicators["indicator_code"]).select(
        F.col("query_key").alias("request_id"), "rank", "indicator_code", "indicator_name", "category", "similarity"
    )


def document_search(requests: DataFrame, vectors: DataFrame, chunks: DataFrame,
                    k: int = SEMANTIC_CAP) -> DataFrame:
    """Per request, the k documents whose best chunk is most similar to the query vector."""
    cands = chunk_candidates(vectors, chunks)
    top = exact_topk(vector_requests(requests), "request_id", "q_vector",
                     cands, "chunk_id", "embedding", k, group_col="doc_id")
    return top.select(F.col("query_key").alias("request_id"), "rank", F.col("group_key").alias("doc_id"),
                      F.col("cand_key").alias("chunk_id"), "similarity")


def similar_indicators(vectors: DataFrame, indicators: DataFrame, k: int = 10) -> DataFrame:
    """For each stored indicator, the k most similar other catalogue indicators."""
    items = indicator_candidates(vectors, indicators).select("indicator_code", "embedding")
    top = exact_topk(items, "indicator_code", "embedding", items, "indicator_code", "embedding", k,
                     exclude_self=True)
    return top.select(F.col("query_key").alias("indicator_code"), "rank",
                      F.col("cand_key").alias("similar_code"), "similarity")


# ---------------------------------------------------------------------------------------------
# Hybrid search
# ---------------------------------------------------------------------------------------------

def merge_search_results(semantic: DataFrame, lexical: DataFrame, limits: DataFrame) -> DataFrame:
    """Semantic hits in rank order, then unseen lexical hits in code order, cut to each limit."""
    sem = semantic.select("request_id", "indicator_code", "indicator_name", "category",
                          F.lit(None).cast("string").alias("description"), "similarity",
                          F.lit("semantic").alias("source"), F.lit(0).alias("_side"), F.col("rank").alias("_r"))
    lex = lexical.select("request_id", "indicator_code", "indicator_name", "category", "description",
                         F.lit(None).cast("double").alias("similarity"), F.lit("lexical").alias("source"),
                         F.lit(1).alias("_side"), F.col("rank").alias("_r"))
    both = sem.unionByName(lex)
    first = Window.partitionBy("request_id", "indicator_code").orderBy("_side", "_r")
    dedup = both.withColumn("_d", F.row_number().over(first)).where("_d = 1")
    order = Window.partitionBy("request_id").orderBy("_side", "_r")
    ranked = dedup.withColumn("rank", F.row_number().over(order).cast("int")).join(limits, "request_id")
    return ranked.where(F.col("rank") <= F.col("_limit")).select(
        "request_id", "rank", "indicator_code", "indicator_name", "category", "description", "similarity", "source"
    )


def hybrid_search(requests: DataFrame, vectors: DataFrame, indicators: DataFrame,
                  semantic_cap: int = SEMANTIC_CAP) -> DataFrame:
    """Semantic hits first (at most min(limit, cap)), then lexical hits, up to the request's limit."""
    valid = search_requests(requests).where(F.col("search_limit").between(1, LEXICAL_CAP))
    limits = valid.select("request_id", F.col("search_limit").alias("_limit"))
    sem = semantic_search(valid, vectors, indicators, semantic_cap).join(limits, "request_id").where(
        F.col("rank") <= F.least(F.col("_limit"), F.lit(semantic_cap))
    ).drop("_limit")
    lex = lexical_matches(valid, indicators)
    return merge_search_results(sem, lex, limits)
