"""Near-duplicate documents by SimHash fingerprints, compared at the anchors of a covering code.

The anchors are the words of a Hamming code over 63 bits, with the last bit free: every 64-bit value
lies within one bit of an anchor. Two fingerprints at most ``d`` bits apart have a value halfway, at
most ``ceil(d / 2)`` bits from each; the anchor that covers it is at most one bit further. So it is
enough to copy a fingerprint to the anchors within that distance, and to compare per anchor.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from indicus.llm.components import connected_components
from indicus.llm.words import utf8
from indicus.session import work_dir

SEED = 42


def _fingerprint(words: list[bytes], size: int) -> int:
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(size))))) if len(words) > size else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles))
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += part.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text, shingle_words: int = 3):
    """The SimHash of a text column as a signed 64-bit number.

    A bit is 1 if it is set in over half of the hashes (XXH64, seed 42) of the shingles of
    consecutive words, with A-Z lower-cased and repeats included. A text of fewer words is one
    shingle; without a word, or null, it has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        split = (t.lower().split() for t in utf8(texts))
        return pa.array([_fingerprint(w, shingle_words) if w else 0 for w in split], pa.int64())

    return simhash(text)


def _anchors(max_distance: int):
    """Per fingerprint, the distinct anchors of all values at most half of ``max_distance`` away."""
    bits = [np.uint64(1 << i) for i in range(64)]
    flips = [np.bitwise_xor.reduce(np.array(c, np.uint64)) if c else np.uint64(0)
             for r in range((max_distance + 1) // 2 + 1) for c in combinations(bits, r)]
    flips = np.array(flips, np.uint64)
    # bit i of a value (from 1 to 63) is in check k if k is one of i's binary digits
    checks = np.array([sum(1 << (i - 1) for i in range(1, 64) if i >> k & 1) for k in range(6)], np.uint64)
    mend = np.array([0] + [1 << (i - 1) for i in range(1, 64)], np.uint64)

    @F.arrow_udf("array<long>")
    def anchors(fingerprints: pa.Array) -> pa.Array:
        f = fingerprints.to_numpy(zero_copy_only=False).view(np.uint64)
        out = []
        for k in range(0, len(f), 4096):
            near = f[k : k + 4096, None] ^ flips
            wrong = sum((np.bitwise_count(near & c) & 1).astype(np.int64) << i for i, c in enumerate(checks))
            near = np.sort(near ^ mend[wrong], axis=1)
            new = np.ones(near.shape, bool)
            new[:, 1:] = near[:, 1:] != near[:, :-1]
            out.append((near[new].view(np.int64), new.sum(axis=1)))
        if not out:
            return pa.array([], pa.list_(pa.int64()))
        ends = np.concatenate([[0], np.cumsum(np.concatenate([n for _, n in out]))]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([v for v, _ in out]))

    return anchors


def _links(max_distance: int):
    """Of fingerprints at one anchor, links that join the same ones as all close pairs do."""

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def links(groups: pa.Array) -> pa.Array:
        out = []
        for group in groups.to_pylist():
            f = np.array(group, np.int64)
            bits, left, found = f.view(np.uint64), np.ones(len(f), bool), []
            while left.any():
                reached = [int(np.argmax(left))]
                left[reached[0]] = False
                while reached:
                    k = reached.pop()
                    near = np.flatnonzero(left & (np.bitwise_count(bits ^ bits[k]) <= max_distance))
                    left[near] = False
                    reached += near.tolist()
                    found += [{"a": int(f[k]), "b": int(f[j])} for j in near]
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return links


def fingerprint_components(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """(fingerprint, root) for fingerprints that have a link; ``fingerprints`` holds distinct values.

    An anchor only holds distinct values at a small distance, so its size has a bound that does not
    depend on the data: 2,081 values for a distance of 2.
    """
    at = fingerprints.select("fingerprint", F.explode(_anchors(max_distance)("fingerprint")).alias("anchor"))
    groups = at.groupBy("anchor").agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    links = groups.select(F.explode(_links(max_distance)("all")).alias("link")).select("link.a", "link.b")
    return connected_components(links).withColumnRenamed("node", "fingerprint")


def _classes(docs: DataFrame, doc_id: str, max_distance: int) -> DataFrame:
    """(fingerprint, first, root): every distinct fingerprint with its smallest document id and its component."""
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "fingerprints")
    docs.groupBy("fingerprint").agg(F.min(doc_id).alias("first")).write.parquet(path)
    first = spark.read.parquet(path)
    roots = first.join(fingerprint_components(first.select("fingerprint"), max_distance), "fingerprint", "left")
    return roots.withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                           max_distance: int = 2) -> DataFrame:
    """Per row of ``docs`` its id, ``fingerprint`` (signed 64-bit) and ``component_id``: the smallest id
    among the documents that can be reached over links of at most ``max_distance`` differing bits.

    Null and empty texts share fingerprint 0 and are linked like any other. Rows with a null id take
    part; a component has a null id only if all its rows have. Repeated rows share a component.
    """
    thin = docs.select(F.col(doc_id).alias("_id"), fingerprint(F.col(text), shingle_words).alias("fingerprint"))
    path = work_dir(docs.sparkSession, "simhash")
    thin.write.parquet(path)
    thin = docs.sparkSession.read.parquet(path)
    roots = _classes(thin, "_id", max_distance)
    named = roots.join(roots.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return thin.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        F.col("_id").alias(doc_id), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                         max_distance: int = 2) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id (null ids last), with
    the columns of ``docs``. Of rows with equal ids and fingerprints, the smallest text stays."""
    path = work_dir(docs.sparkSession, "simhash")
    docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                fingerprint(F.col(text), shingle_words).alias("fingerprint")).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    roots = _classes(rows.select("fingerprint", F.col("row")[doc_id].alias("_id")), "_id", max_distance)
    keep = roots.groupBy("root").agg(F.min(F.struct(F.isnull("first"), "first", "fingerprint")).alias("k"))
    in_class = Window.partitionBy("fingerprint").orderBy(F.col("row")[doc_id].asc_nulls_last(), F.col("row")[text])
    firsts = rows.withColumn("_k", F.row_number().over(in_class)).where("_k = 1")
    return firsts.join(keep.select(F.col("k.fingerprint")), "fingerprint", "left_semi").select("row.*")
