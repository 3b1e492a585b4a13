import re

import pytest
import xxhash
from pyspark.sql import functions as F

from indicus.llm import simhash_dedup
from indicus.llm.components import connected_components

from .texts import corpus, rows


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(20, 60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (5, 3), (3, 5), (9, 5)]
    edges += [(None, 4)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 20 for i in range(20, 61)} | {i: 100 for i in range(100, 140)} | {3: 3, 5: 3, 9: 3}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _classes(fingerprints):
    """Smallest id reachable over pairs at most two bits apart."""
    root = {i: i for i in fingerprints}
    changed = True
    while changed:
        changed = False
        for i, f in fingerprints.items():
            for j, g in fingerprints.items():
                if (f ^ g).bit_count() <= 2 and root[i] > root[j]:
                    root[i], changed = root[j], True
    return root


def test_classes_equal_comparison_of_all_pairs(spark):
    docs = corpus(spark)
    texts = {r.doc_id: r.text for r in docs.collect()}
    expected = {i: _fingerprint(t) for i, t in texts.items()}
    got = rows(simhash_dedup.near_duplicate_classes(docs))
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == expected
    assert {i: r.component_id for i, r in got.items()} == _classes(expected)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_every_close_pair_meets_at_an_anchor(spark, distance):
    base = 0x0123456789ABCDEF
    values = [base] + [base ^ 1 << i for i in range(0, 64, 3)] + [base ^ 1 << i ^ 1 << (i + 7) % 64 ^ (1 << 63) for i in range(0, 60, 5)]
    values = [v - 2**64 if v >= 2**63 else v for v in values]
    links = simhash_dedup.fingerprint_components(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance)
    root = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if ((a ^ b) % 2**64).bit_count() <= distance:
                    root[a] = min(root[a], root[b])
    got = {r.fingerprint: r.root for r in links.collect()}
    assert {v: got.get(v, v) for v in values} == root


def test_one_document_of_each_class_stays(spark):
    docs = corpus(spark).withColumn("row", F.lit("a column of its own")).withColumn("fingerprint", F.lit("mine"))
    docs = docs.union(docs.where("doc_id = 3")).union(docs.where("doc_id = 5").withColumn("doc_id", F.lit(None).cast("long")))
    left = simhash_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    classes = _classes({r.doc_id: _fingerprint(r.text) for r in docs.where("doc_id is not null").collect()})
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(classes.values()))
    assert simhash_dedup.drop_near_duplicates(docs.limit(0)).count() == 0
