"""Small made-up corpora with odd rows, for tests that compare with plain loops."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(spark, n=60, words=12, seed=1, partitions=5):
    """Random texts over few words, so that passages repeat; with copies, nulls, blanks and a long text."""
    rng = random.Random(seed)
    vocabulary = ["the", "a", "of,", "Of", "été", "x-1", "ÀB", "end.", "日本", "w9"][: max(3, words)]
    rows = []
    for i in range(n):
        k = rng.choice([0, 1, 3, 9, 10, 25, 60, 120])
        text = "".join(rng.choice(vocabulary) + rng.choice([" ", "  ", "\n", "\t"]) for _ in range(k))
        rows.append((i, text, "en", f"s{i % 4}", len(text)))
    rows += [(n, None, None, None, None), (n + 1, "", "en", "s1", 0), (n + 2, " \n  ", "en", None, 4)]
    rows += [(n + 3 + i, rows[7 + i][1], "en", "s0", rows[7 + i][4]) for i in range(5)]
    rows.append((n + 9, " ".join(rng.choice(vocabulary) for _ in range(5000)), "en", "s2", 1))
    return spark.createDataFrame(rows, DOCS).repartition(partitions)


def rows(df):
    return {r["doc_id"]: r for r in df.collect()}
