import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from indicus.llm import language_model, license_scan, link_trust, quality_rules

from .texts import DOCS, corpus, rows


def _measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated)}


def test_measures_and_verdicts_equal_plain_counts(spark):
    docs = corpus(spark).where("doc_id < 69").unionByName(spark.createDataFrame([
        (200, "a | b | c | d\n\nsame # line\nsame # line\nÄ * ü", "en", "s", 1), (201, " ".join("SHOUTED WORD%d" % i for i in range(20)), "en", "s", 1)], DOCS))
    for r in quality_rules.judge(docs, measures=quality_rules.MEASURES, into="lang").collect():
        m = _measures(r.text)
        assert {k: r.lang[k] for k in m} == m
        if m["n_words"] < 10 or 100 * m["n_repeat_words"] > 20 * m["n_words"]:
            assert r.lang.rejected_by
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and not kept.where("doc_id = 201 or text is null").count()
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_a_latin_capital_does_not_spoil_a_text_in_another_script(spark):
    texts = ["これ は 長い 日本語 の 文章 で A と いう 文字 を 含む もの です", "Это длинный русский текст про витамин A и про другие очень полезные вещи",
             "THIS TEXT SHOUTS AT ITS READERS FROM THE FIRST WORD TO THE VERY LAST ONE", "one two three four five six seven eight nine ten eleven"]
    judged = quality_rules.judge(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [r.quality.rejected_by for r in judged] == [None, None, "capitals", None]


def test_rules_run_by_rejections_per_cost(spark):
    def slow(answer):
        return lambda t: (sum(range(200_000)) >= 0) and answer

    rules = {"never": lambda t: False, "slow": slow(True), "fast": lambda t: True}
    docs = spark.createDataFrame([(str(i),) for i in range(20)], "text string")
    assert quality_rules.rule_order(docs, rules) == ["fast", "slow", "never"]
    assert {r.quality.rejected_by for r in quality_rules.judge(docs, rules).collect()} == {"fast"}


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def test_longest_fitting_url_rule_wins(spark):
    cases = {
        "http://example.com/en/x": ("example.com", "/en/x", "example.com/en/", "block"),
        "HTTP://WWW.Example.com/en/?q": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "x://b.net/es/a#/en/": ("b.net", "/es/a", "net/es/", "block"),
        "x://b.net/es": ("b.net", "/es", None, "allow"),
        "http://b.org/a?u=http://c.com/": ("b.org", "/a", None, "allow"),
        "no host": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "mine") for u in cases], "url string, html string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in link_trust.judge_urls(pages, RULES).collect()}
    assert got == cases
    assert link_trust.judge_urls(pages.limit(0), RULES).count() == 0


def test_distrust_runs_against_links_and_trust_along_them(spark):
    link = lambda *hosts: "".join(f'<a HREF="https://{h}/x">x</a>' for h in hosts)
    pages = spark.createDataFrame([
        ("http://bad.net/es/1", None), ("http://good.com/1", link("fine.org", "fine.org")), ("http://fan.org/", link("bad.net")),
        ("http://fine.org/", link("bad.net", "fine.org", "other.org", "more.org", "most.org")), ("http://far.org/a", link("fan.org")),
        ("http://lone.org/a", '<a href="/b">')], "url string, html string")
    got = {r.host: r.verdict for r in link_trust.judge_urls(pages, RULES).collect()}
    assert got == {"bad.net": "block", "good.com": "allow", "fan.org": "block", "fine.org": "allow", "far.org": "block", "lone.org": "allow"}


def test_hosts_with_few_blocked_pages_spread_distrust(spark):
    pages = spark.createDataFrame(
        [("http://part.net/es/1", None)] + [(f"http://part.net/en/{i}", None) for i in range(3)] + [("http://fan.org/", '<a href="//part.net/">')],
        "url string, html string")
    got = {r.url: r.verdict for r in link_trust.judge_urls(pages, RULES).collect()}
    assert got.pop("http://part.net/es/1") == got.pop("http://fan.org/") == "block"
    assert set(got.values()) == {"allow"}  # its other pages aren't judged by the few


def test_one_link_counts_among_many_seeds(spark):
    pages = spark.createDataFrame([(f"http://n{i}.net/es/", None) for i in range(400)] + [("http://fan.org/", '<a href="//n7.net/">')], "url string, html string")
    assert {r.verdict for r in link_trust.judge_urls(pages, RULES).collect()} == {"block"}
    # one seed with a chain of links among many without links
    edges = spark.createDataFrame([("t", f"c{i}", f"c{i + 1}", 1.0) for i in range(12)], "kind string, source string, target string, share double")
    seeds = spark.createDataFrame([("t", f"c{-i}", 1 / 5000) for i in range(5000)], "kind string, host string, seed double")
    got = {r.host: r["rank"] for r in link_trust.spread(edges, seeds).where("received > 0").collect()}
    assert set(got) == {f"c{i}" for i in range(1, 13)} and abs(got["c12"] * 5000 - 0.15 * 0.85**12) < 1e-9


def test_ranks_equal_power_iteration(spark):
    edges = [("a", "b", 0.5), ("a", "c", 0.5), ("b", "c", 1.0), ("c", "a", 1.0), ("d", "c", 1.0)]
    frame = spark.createDataFrame([("t", *e) for e in edges], "kind string, source string, target string, share double")
    seeds = spark.createDataFrame([("t", "a", 0.5), ("t", "d", 0.5)], "kind string, host string, seed double")
    rank, seed = dict.fromkeys("abcd", 0.0), {"a": 0.5, "d": 0.5}
    for _ in range(200):
        rank = {h: 0.5 * seed.get(h, 0) + 0.5 * sum(rank[s] * w for s, t, w in edges if t == h) for h in rank}
    got = {r.host: r["rank"] for r in link_trust.spread(frame, seeds, damping=0.5).collect()}
    assert all(abs(got[h] - rank[h]) < 1e-3 for h in rank)


def test_licenses_are_found_whole_or_nearly(spark):
    cases = {
        "Some text. Released under the MIT License. More text here": ["MIT"],
        "LICENSED under the Apache\nLicense; version 2.0": ["Apache-2.0"],
        "a b c Licensed under CC BY-NC 4.0 and this work is licensed under the GNU general public license version 3": ["CC-BY-NC-4.0", "GPL-3.0"],
        "This work is openly licensed under a Creative Commons license": [],
        "Released under the": [], "": [], None: [],
        ("word " * 30_000) + "released under the mit license": ["MIT"],
    }
    docs = spark.createDataFrame([(t, "x") for t in cases], "text string, starts string")
    got = {r.text: sorted(m.license for m in r.licenses) for r in license_scan.find_licenses(docs).collect()}
    assert got == cases
    changed = {"L": "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty"}
    near = spark.createDataFrame([("zero " + changed["L"].replace("twenty", "20"),), (changed["L"].replace("ten", "10"),)], "text string")
    assert [[round(m.containment, 2) for m in r.licenses] for r in license_scan.find_licenses(near, changed).collect()] == [[0.94], []]


def test_notices_of_five_words_are_found_among_any_neighbours(spark):
    # made-up words around the notice
    docs = spark.range(3000).select(F.concat_ws(
        " ", *[F.concat(F.lit(f"a{k}x"), "id") for k in range(5)], F.lit("Released under the MIT License"), *[F.concat(F.lit(f"b{k}x"), "id") for k in range(5)]).alias("text"))
    assert license_scan.find_licenses(docs).where("licenses.license = array('MIT') and licenses[0].start = 5").count() == 3000


def test_short_notices_and_license_texts_are_found(spark):
    isc, bsd, mit = (license_scan.LICENSES[k][-1] for k in ("ISC", "BSD", "MIT"))
    gpl = "it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version 3"
    cases = {
        "All rights reserved.": ["All-Rights-Reserved"], "(c) A. All Rights\nReserved": ["All-Rights-Reserved"], "all rights": [],
        f"Copyright A\n{isc}": ["ISC"], f"Copyright A. All rights reserved. {bsd} 3. Neither the name": ["All-Rights-Reserved", "BSD"],
        f"MIT License\n{mit} THE SOFTWARE IS PROVIDED": ["MIT"], f"Released under the MIT License. {mit}": ["MIT"],
        gpl.format(""): ["GPL"], gpl.format("Lesser "): ["LGPL"], gpl.format("Affero "): ["AGPL"],
        "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": ["GPL-3.0"], "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": ["LGPL-3.0"],
    }
    docs = spark.createDataFrame([(t,) for t in cases], "text string")
    assert {r.text: sorted(m.license for m in r.licenses) for r in license_scan.find_licenses(docs).collect()} == cases
    assert license_scan.find_licenses(docs, {"none": "..."}).where("size(licenses) > 0").count() == 0
    assert license_scan.find_licenses(docs, {"short": "All rights"}).where("size(licenses) > 0").count() == 4


def test_bands_pick_shingles_independently(spark):
    pairs = spark.range(2000).select(F.array(F.xxhash64("id"), F.xxhash64(F.col("id") + 5000)).alias("s"))
    picks = pairs.select(F.array(*[low == F.xxhash64(F.lit(b), F.col("s")[0]) for b, low in enumerate(license_scan._min_hashes(license_scan._mixed(F.col("s")), F.lit(0)))]).alias("p"))
    alike = picks.where(F.size(F.array_distinct("p")) == 1).count()
    assert alike < 50  # 2 ** -7 of them by chance


def _word(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_base_score_equals_smoothed_counts_and_model_is_better(spark, monkeypatch):
    docs = corpus(spark, n=200)
    # two made-up languages, whose words never follow each other
    docs = docs.unionByName(spark.createDataFrame([
        (1000 + i, " ".join(f"w{(i * 7 + k * k) % 40}{'on' if i % 2 else 'et'}" for k in range(200)), "x", "s", 1) for i in range(40)], DOCS))
    monkeypatch.setattr(language_model, "FREQUENT", 30)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    got = rows(language_model.score_texts(docs, ~held_out))
    texts = {r.doc_id: r.text for r in docs.collect()}
    out = {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = {}
    for i, t in texts.items():
        for w in [] if i in out else [*_word(t), None]:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, t in texts.items():
        tokens = [*_word(t), None]
        base = sum(np.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        assert abs(got[i].base_score - base) < 1e-6 * max(1, -base)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
    assert sum(got[i].score - got[i].base_score for i in out) > 100


def test_token_probabilities_add_up_to_one(spark):
    words = ["a b", "b c c", "d"]
    docs = spark.createDataFrame([(t, True) for t in words] + [(t, False) for t in ["", "a", "b", "c", "d", "unseen"]], "text string, training boolean")
    scores = {r.text: r.score for r in language_model.score_texts(docs, F.col("training")).where("not training").collect()}
    # P(end) and P(word, end) of one-word texts: the words' shares are below one, as texts may go on
    assert sum(10**s for s in scores.values()) < 1
    counts = np.random.default_rng(1).integers(0, 9, (3, 5, 40))
    assert np.allclose((10 ** language_model.train(counts)).sum(axis=1), 1)
    assert np.isfinite(language_model.train(counts * 10**9)).all()
    assert language_model.score_texts(docs.limit(0), F.col("training")).count() == 0


def test_scores_equal_those_added_up_token_by_token(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(language_model, "FREQUENT", 150)
    more = [(f"of the {' '.join(f'w{(i * i + 7 * k) % 331}{k % 2}on' for k in range(331))}", i % 4 != 1) for i in range(60)]
    docs = corpus(spark, n=60).select("text", (F.col("doc_id") % 4 != 1).alias("training")).unionByName(
        spark.createDataFrame(more, "text string, training boolean"))
    model = language_model.learn(docs.where("training").select("text"), str(tmp_path / "model"))
    words, counts = model.words, {bytes(r.word): r.n for r in model.counts.collect()}
    assert words.n_classes == 12 and len(words.number) == 150
    others = {}
    for word, n in counts.items():
        if word not in words.number:
            others.setdefault(words.ending(word), []).append(n)
    # the words of each class, with its other words as one, are all that can follow
    for c in range(words.own, words.n_classes):
        assert np.allclose((10.0 ** model.word_logs[words.classes == c]).sum(axis=0), 1, atol=1e-4)
    assert np.allclose((10.0 ** model.class_logs).sum(axis=1), 1, atol=1e-4)
    for row in language_model.score_texts(docs, F.col("training")).collect():
        score, last, previous = 0.0, 0, 0
        for word in [*(w.encode() for w in _word(row.text)), b""]:
            number = words.number.get(word)
            c = words.ending(word) if number is None else words.classes[number]
            score += model.class_logs[last * words.n_classes + previous, c]
            score += model.word_logs[len(words.number) + c if number is None else number, last]
            if number is None:
                seen = others.get(c, [])
                score += np.log10((counts.get(word, 0) + 0.5) / (sum(seen) + 0.5 * (len(seen) + 1)))
            last, previous = c if 0 < c < words.own else last, c
        assert abs(score - row.score) < 1e-4 * max(1, -score)
