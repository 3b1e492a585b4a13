"""Substring matches equal a plain comparison of every pattern with every text."""

import re

from indicus.operators.search import lexical_matches
from indicus.tables import Tables


def like(pattern, text):
    """LIKE '%pattern%' without regard to case."""
    out, i = "", 0
    while i < len(pattern):
        c = pattern[i]
        if c == "\\":
            if i + 1 == len(pattern):
                return False
            i += 1
            out += re.escape(pattern[i])
        else:
            out += {"%": ".*", "_": "."}.get(c, re.escape(c))
        i += 1
    return text is not None and re.search(out, text, re.DOTALL) is not None


def test_matches_equal_a_plain_comparison(spark, sf001):
    catalogue = Tables(spark, sf001).indicator_seed
    rows = catalogue.collect()
    names = [r.indicator_name for r in rows]
    patterns = [names[0], names[1][3:9].upper(), names[2][:2], names[3][:4] + "%" + names[3][-4:], names[4][:3] + "_" + names[4][4:7], "%", "_", "ab",
                r"100\%", r"\%", "x\\", "no such text", "a%b_c", names[5][2:5], "", (rows[6].description or "gdp")[5:12], names[0], "é", "a\\bc"]
    queries = spark.createDataFrame(list(enumerate(patterns)), "request_id long, q string")
    got = {(r.request_id, r.indicator_code) for r in lexical_matches(queries, catalogue, cap=None).collect()}
    expected = {(i, r.indicator_code) for i, p in enumerate(patterns) for r in rows
                if any(like(p.lower(), t and t.lower()) for t in (r.indicator_name, r.description))}
    assert got == expected
    capped = lexical_matches(queries.where("q = '%'"), catalogue).orderBy("rank").collect()
    assert [r.indicator_code for r in capped] == sorted(r.indicator_code for r in rows)[:50]


def test_patterns_meet_only_texts_with_their_rarest_trigram(spark, sf001, capsys):
    t = Tables(spark, sf001)
    lexical_matches(t.api_requests.where("length(q) > 2").select("request_id", "q"), t.indicator_seed).explain("formatted")
    assert capsys.readouterr().out.count("NestedLoopJoin") <= 3  # the node, its line and its heading: only for short patterns
