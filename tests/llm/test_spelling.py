import re
from collections import Counter

from indicus.llm import spelling

from .texts import corpus


def near(a, b):
    """Whether one letter inserted, deleted or replaced turns a word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(texts, min_letters, min_count, times):
    counts = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", t.encode().lower().decode()) if len(w) >= min_letters)
    counts = {w: n for w, n in counts.items() if n >= min_count}
    partners = {w: sorted((x for x in counts if near(w, x)), key=lambda x: (-counts[x], x)) for w in counts}
    form = {w: p[0] if p and counts[p[0]] >= times * counts[w] else None for w, p in partners.items()}
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(partners[w]), counts.get(form[w])))
    return rows


def test_variants_equal_a_plain_comparison_of_all_words(spark):
    words = ["aaaa"] * 27 + ["aaab"] * 9 + ["aabb"] * 3 + ["abbb", "Àbbb", "àbbb", "baaaa", "aaaaa", "aba", "ab", "bab", "日本"] + ["ba"] * 3
    words += ["x" * 3000] * 4 + ["x" * 2999]
    docs = corpus(spark).select("text").unionByName(spark.createDataFrame([(" ".join(words),), (";".join(words[5:]),)], "text string"))
    expected = variants([r.text for r in docs.collect()], 2, 1, 3)
    assert any(form and form != root for _, form, root, *_ in expected)
    for block_words in (4, 1000):
        got = spelling.spelling_variants(docs, min_letters=2, min_count=1, times=3, block_words=block_words)
        assert Counter(map(tuple, got.collect())) == Counter(expected)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_words_that_share_a_beginning_are_dealt_over_blocks(spark):
    words = [f"shared{a}{b}{c}" for a in "abcdefgh" for b in "abcdefgh" for c in "abcdefgh"]
    got = spelling.near_words(spark.createDataFrame([(w, 1 + i) for i, w in enumerate(words)], "word string, n long"), 50).collect()
    assert len(got) == len(words)
    assert {r.n_near for r in got} == {21}  # seven other letters at each of three places
