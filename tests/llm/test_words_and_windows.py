import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from indicus.llm import decontamination, substring_dedup
from indicus.llm.words import covered, window_hashes

from .texts import DOCS, corpus, rows


def test_equal_windows_have_equal_hashes():
    words = np.array([3, 1, 4, 1, 5, 3, 1, 4, 1, 9] * 3, np.uint64)
    for size in (1, 2, 3, 5, 7, 10):
        hashes = window_hashes(words, size)
        windows = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        assert len(hashes) == len(windows)
        assert len(set(hashes.tolist())) == len(set(windows))
        assert len(set(zip(hashes.tolist(), windows))) == len(set(windows))
    assert len(window_hashes(words[:3], 4)) == 0


def test_covered_words_of_overlapping_spans():
    assert covered(np.array([1, 2, 2]), 2, 6).tolist() == [False, True, True, True, False, False]


def _contamination(text, items, size):
    """Words, words hit and item ids, by comparing every window."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        own = split(item)
        n = min(size, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(item_id)
    return len(words), len(hit), found


def _compare(spark, docs, items, size):
    found = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id string, text string"), size)
    for r in found.collect():
        n, hit, ids = _contamination(r.text, items, size)
        c = r.contamination
        assert (c.n_words, c.n_hit, {m.item_id for m in c.matches}) == (n, hit, ids)
    return found


def test_contamination_equals_window_comparison(spark):
    docs = corpus(spark, words=4)
    texts = [r.text for r in docs.orderBy("doc_id").collect() if r.text]
    items = [("1", texts[3]), ("2", texts[9][5:90]), ("3", "the of été"), ("4", ""), ("5", None), ("6", texts[3]), ("7", "a " * 30)]
    _compare(spark, docs, items, 6)
    _compare(spark, docs, [("2", None)], 6)
    _compare(spark, docs.limit(0), items, 6)


def test_longest_match_and_its_place(spark):
    docs = spark.createDataFrame([(1, "x y one two three four z", "en", "s", 1)], DOCS)
    items = spark.createDataFrame([("q", "zero one, TWO three four five")], "item_id string, text string")
    match = decontamination.find_contamination(docs, items, 3).first().contamination.matches
    assert [tuple(m) for m in match] == [("q", 1, 2, 4)]
    assert decontamination.decontaminate(docs, items, 3).count() == 0
    assert decontamination.decontaminate(docs, items, 5).columns == docs.columns


def test_items_in_several_blocks_give_the_same_result(spark, monkeypatch):
    docs = corpus(spark, words=4)
    texts = [r.text for r in docs.orderBy("doc_id").collect() if r.text]
    monkeypatch.setattr(decontamination, "ITEM_BYTES", 300)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 500)
    _compare(spark, docs, [(str(i), t[:200]) for i, t in enumerate(texts[:9])], 6)


def _without_repeats(texts, size):
    """(words, removed, text left) of texts in order, by remembering every window."""
    seen, out = set(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                gone |= set(range(i, i + size))
            seen.add(window)
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def test_repeated_passages_equal_a_plain_loop(spark, monkeypatch):
    docs = corpus(spark, words=4, n=80)
    ordered = [r for r in docs.orderBy("doc_id").collect()]
    for block_bytes, range_windows, bits in ((8 << 20, 4 << 20, 30), (700, 20, 30), (700, 300, 4)):
        monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", block_bytes)
        monkeypatch.setattr(substring_dedup, "RANGE_WINDOWS", range_windows)
        monkeypatch.setattr(substring_dedup, "CELL_BITS", bits)  # few cells: nearly all windows look repeated
        left = rows(substring_dedup.remove_repeated_passages(docs, 5))
        for r, (n, removed, text) in zip(ordered, _without_repeats([r.text for r in ordered], 5)):
            got = left[r.doc_id]
            assert (got.n_words, got.n_removed, got.text) == (n, removed, text)


def test_repeated_rows_keep_one_text(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (1, "a b c d"), (1, "a b c d"), (2, "b c d e")], "doc_id long, text string")
    left = substring_dedup.remove_repeated_passages(docs, 3)
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "a b c d"), (1, ""), (1, ""), (2, "e")]
    assert substring_dedup.remove_repeated_passages(docs.limit(0), 3).count() == 0


def test_digest_of_no_item_is_that_of_an_empty_text(spark):
    assert spark.range(1).select(F.sha2(F.array_join(F.array().cast("array<string>"), ","), 256)).first()[0] == hashlib.sha256(b"").hexdigest()


def test_suffixes_of_millions_of_distinct_words_are_sorted():
    tokens = np.random.default_rng(3).choice([0, 1, 2**21 - 1, 2**21, 2**21 + 1, 5_000_000], 400)
    order = decontamination.suffix_array(tokens, np.arange(len(tokens)), 12)
    suffixes = [tokens[i : i + 12].tolist() for i in order]
    assert suffixes == sorted(suffixes)
