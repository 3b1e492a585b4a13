"""Ranked full-text search: BM25 over catalogue indicators and document chunks.

Documents are tokenised with built-in expressions (lower case, split on anything that is
not a Unicode letter or digit). Each item keeps the hashes of its terms. Queries and items are cut
into blocks of bounded size, and each pair of blocks is scored by itself through postings of its
terms. Only the k best items per query leave it, however many share a common term with the query.
Collection statistics are aggregations; the two scalars come back to the driver as one row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from indicus.operators import search as S
from indicus.operators.text import distinct_chunks
from indicus.session import written

K1, B = 1.2, 0.75
TOP_K = 10
QUERY_ROWS, ITEM_ROWS = 50_000, 20_000  # of a block


def tokens(col: Column) -> Column:
    """Lower-cased terms: maximal runs of Unicode letters and digits."""
    return F.filter(F.split(F.lower(col), r"[^\p{L}\p{N}]+"), lambda t: F.length(t) > 0)


def corpus(indicators: DataFrame, chunks: DataFrame) -> DataFrame:
    """(kind, ref_id, text) of every searchable item."""
    ind = indicators.select(F.lit("indicator").alias("kind"), F.col("indicator_code").alias("ref_id"),
                            F.concat_ws(" ", "indicator_name", "description").alias("text"))
    chk = distinct_chunks(chunks).select(F.lit("chunk").alias("kind"), F.col("chunk_id").alias("ref_id"), "text")
    return ind.unionByName(chk)


def item_terms(docs: DataFrame) -> DataFrame:
    """(kind, ref_id, terms) of every item that has terms: their 64-bit hashes, repeats included."""
    hashed = F.transform(tokens(F.col("text")), lambda t: F.xxhash64(t))
    return docs.groupBy("kind", "ref_id").agg(F.flatten(F.collect_list(hashed)).alias("terms")).where(F.size("terms") > 0)


def _best_items(asked: pd.DataFrame, items: pd.DataFrame, k: int, k1: float, b: float, avgdl: float) -> pd.DataFrame:
    """The k best of a block of items for each query of a block."""
    items = items.sort_values(["kind", "ref_id"], na_position="first", kind="stable")  # the order of ties
    wanted = np.unique(np.concatenate(asked["terms"].to_numpy()))
    lengths = items["terms"].map(len).to_numpy()
    terms, item = np.concatenate(items["terms"].to_numpy()), np.repeat(np.arange(len(items)), lengths)
    place = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
    used = wanted[place] == terms
    # postings of the wanted terms, in the order of terms and then items
    posting, tf = np.unique(place[used] * len(items) + item[used], return_counts=True)
    first, item = np.searchsorted(posting, np.arange(len(wanted) + 1) * len(items)), posting % len(items)
    weight = tf * (k1 + 1) / (tf + k1 * (1 - b + b * lengths[item] / avgdl))
    rows, scores = [], []
    for query, idf in zip(asked["terms"], asked["idf"]):
        total = np.zeros(len(items))
        for t, rarity in zip(np.searchsorted(wanted, query), idf):
            total[item[first[t]:first[t + 1]]] += rarity * weight[first[t]:first[t + 1]]
        found = np.flatnonzero(total)
        if len(found) > k:
            found = found[total[found] >= np.partition(total[found], -k)[-k]]
        found = found[np.argsort(-total[found], kind="stable")[:k]]
        rows.append(found)
        scores.append(total[found])
    best = items[["kind", "ref_id"]].iloc[np.concatenate(rows)]
    keys = asked["key"].repeat([len(r) for r in rows])
    return pd.DataFrame({"key": keys.array, "kind": best["kind"].array, "ref_id": best["ref_id"].array, "score": np.concatenate(scores)})


def bm25(queries: DataFrame, docs: DataFrame, key: str = "request_id", text_col: str = "q", k: int = TOP_K,
         k1: float = K1, b: float = B) -> DataFrame:
    """Per query, the k items with the highest BM25 score (ties by kind, then ref_id)."""
    items = written(item_terms(docs), "fulltext_items")
    stats = items.agg(F.count("*").alias("n"), F.avg(F.size("terms")).alias("avgdl")).first()
    n, avgdl = int(stats["n"]), float(stats["avgdl"] or 1.0)
    df = items.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log(F.lit(1.0) + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    q = queries.select(F.col(key).alias("key"), F.explode(F.array_distinct(tokens(F.col(text_col)))).alias("term"))
    known = q.select("key", F.xxhash64("term").alias("term")).join(df.select("term", idf.alias("idf")), "term")
    asked = known.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("term", "idf"))).alias("terms"))
    asked = written(asked.select("key", "terms.term", "terms.idf").withColumnRenamed("term", "terms"), "fulltext_queries")

    q_block, n_q = S._blocks(asked, "key", QUERY_ROWS)
    i_block, n_i = S._blocks(items, "ref_id", ITEM_ROWS)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = asked.withColumn("qb", q_block).withColumn("ib", every(n_i))
    items = items.withColumn("ib", i_block).withColumn("qb", every(n_q))
    out_schema = StructType([asked.schema["key"], items.schema["kind"], items.schema["ref_id"], StructField("score", DoubleType())])

    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame(columns=out_schema.names, dtype=object)
        return _best_items(left, right, k, k1, b, avgdl)

    scored = asked.groupBy("qb", "ib").cogroup(items.groupBy("qb", "ib")).applyInPandas(score, out_schema)
    w = Window.partitionBy("key").orderBy(F.col("score").desc(), "kind", "ref_id")
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        F.col("key").alias(key), "rank", "kind", "ref_id", "score")


def ranked_fulltext_search(requests: DataFrame, indicators: DataFrame, chunks: DataFrame, k: int = TOP_K) -> DataFrame:
    """BM25 top-k indicators and chunks per search request."""
    return bm25(S.search_requests(requests), corpus(indicators, chunks), k=k)
