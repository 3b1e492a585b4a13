"""Jobs over small rows, with the expected rows written by hand."""

import datetime as dt
import json
import math
import random
import statistics

import numpy as np
from indicus.functions.text import chunk_embedding_text
from indicus.operators import analytics, quality, replies, serving, text
from indicus.sources import jdbc

DAY = [dt.datetime(2024, 5, d, tzinfo=dt.timezone.utc) for d in range(1, 9)]
COUNTRIES = [("AAA", "Aland", "North", "High"), ("BBB", "Bland", "North", "Low"), ("CCC", "Cland ", "South", "High")]


def lookup(spark):
    return spark.createDataFrame(COUNTRIES, "country_code string, country_name string, region string, income_group string")


def facts(spark, rows):
    return spark.createDataFrame([(*r, "s") for r in rows], "country_code string, indicator_code string, year long, value double, source string")


def test_summary_by_region_and_income_group(spark):
    rows = [("AAA", "X", 2000, 1.0), ("BBB", "X", 2000, 4.0), ("CCC", "X", 2000, 10.0), ("AAA", "X", 2001, None), ("BBB", "X", 2001, float("nan")),
            ("CCC", "X", 2001, float("-inf")), ("CCC", "Y", 2000, -2.0)]
    got = {tuple(r) for r in analytics.regional_summary(facts(spark, rows), lookup(spark)).collect()}
    x, y = ("X", 2000), ("Y", 2000)
    assert got == {
        (*x, "North", "High", 1, 1.0, 1.0, 1.0, 1.0), (*x, "North", "Low", 1, 4.0, 4.0, 4.0, 4.0), (*x, "South", "High", 1, 10.0, 10.0, 10.0, 10.0),
        (*x, "North", None, 2, 2.5, 2.5, 1.0, 4.0), (*x, "South", None, 1, 10.0, 10.0, 10.0, 10.0), (*x, None, "High", 2, 5.5, 5.5, 1.0, 10.0),
        (*x, None, "Low", 1, 4.0, 4.0, 4.0, 4.0), (*x, None, None, 3, 5.0, 4.0, 1.0, 10.0),
        *((*y, a, b, 1, -2.0, -2.0, -2.0, -2.0) for a in ("South", None) for b in ("High", None))}


def test_unmet_requests_name_what_has_no_value(spark):
    rows = [(1, "timeseries", "AAA", ["X", "Y", "Y", None], [2000, None], DAY[0]), (2, "timeseries", "AAA", ["X", "Y"], [2001, 2000], DAY[2]),
            (3, "timeseries", "AAA", ["Y", "x"], None, DAY[1]), (4, "timeseries", None, ["Y"], [], DAY[1]), (5, "search", "AAA", ["Y"], [], DAY[1]),
            (6, "timeseries", "AAA", ["X"], [], DAY[3])]
    requests = spark.createDataFrame(rows, "request_id long, route string, country_code string, indicator_codes array<string>, years array<int>, "
                                           "requested_at timestamp")
    known = facts(spark, [("AAA", "X", 2000, None), ("AAA", "X", 2001, 3.0), ("BBB", "Y", 2000, 1.0)])
    indicators = spark.createDataFrame([("X",), ("Y",)], "indicator_code string")
    unmet = serving.unmet_requests(requests, known, lookup(spark), indicators).orderBy("indicator_code").collect()
    got = [(r.country_code, r.indicator_code, r.requests, r.last_requested_at.day, r.years, r.in_catalogue) for r in unmet]
    assert got == [("AAA", "X", 1, 1, [2000], True), ("AAA", "Y", 3, 3, [2000, 2001], True), ("AAA", "x", 1, 2, [], False)]


def test_facts_after_a_year_are_counted(spark):
    rows = facts(spark, [("AAA", "X", 2024, 1.0), ("AAA", "X", 2025, None), ("AAA", "Y", 2030, 1.0), ("BBB", "X", 2020, 1.0)])
    assert [tuple(r) for r in quality.future_year_check(rows, 2024).collect()] == [("AAA", 2)]


def test_citations_get_names(spark):
    cited = spark.createDataFrame([(1, ["Q", "X"]), (2, [])], "question_id long, sources array<string>")
    names = spark.createDataFrame([("X", "Exports")], "indicator_code string, indicator_name string")
    assert sorted(map(tuple, replies.resolve_citations(cited, names).collect())) == [(1, 0, "Q", "Q"), (1, 1, "X", "Exports")]


def test_the_latest_fetch_gives_a_document_its_text(spark):
    rows = [("a", "u", 200, DAY[0], "old"), ("a", "u", 200, DAY[1], "new"), ("b", "u", 200, DAY[0], "text"), ("b", "u", 404, DAY[1], "gone"),
            ("c", None, 200, DAY[0], "text"), ("d", "u", 200, DAY[0], " \n"), ("e", "u", 200, DAY[0], "x"), ("e", "u", 503, DAY[0], "y")]
    frame = spark.createDataFrame(rows, "doc_id string, txt_url string, status int, fetched_at timestamp, body string")
    assert {tuple(r) for r in text.latest_texts(frame).collect()} == {("a", "new"), ("b", None), ("c", None), ("d", None), ("e", "x")}


def test_chunk_text_names_document_and_place(spark):
    rows = spark.createDataFrame([("d", 1, 3, "body"), (None, None, None, None)], "doc_id string, chunk_index int, total_chunks int, text string")
    assert [r[0] for r in rows.select(chunk_embedding_text()).collect()] == [
        "Document ID: d\nChunk: 2/3\nContent: body", "Document ID: unknown\nChunk: 1/1\nContent: "]


def test_export_report_maps_column_types(spark):
    frame = spark.sql("select 1 as a, 1L as b, 1.5D as c, true as d, timestamp'2020-01-01' as e, date'2020-01-01' as f, 'x' as g, array(1) as h, 1.5 as i")
    report = jdbc.export_report(spark, {"t": frame}, {"t": 7}).orderBy("pos").collect()
    assert [r.sql_type for r in report] == ["BIGINT", "BIGINT", "DOUBLE PRECISION", "BOOLEAN", "TIMESTAMP", "DATE", "TEXT", "TEXT", "TEXT"]
    assert [tuple(r)[:3] for r in report][:2] == [("t", 1, "a"), ("t", 2, "b")] and {r.rows for r in report} == {7}
    assert jdbc.export_casts(frame).select("h", "i").first()[:] == ("[1]", "1.5")


def test_forecasts_know_nothing_of_the_year_they_are_judged_by(spark):
    draw = random.Random(4)
    series = {f"I{k}": [(2000 + y + (y > 6), 50 + k * y + draw.gauss(0, 9)) for y in range(9 + k % 4)] for k in range(40)}
    rows = [("AAA", code, y, v) for code, values in series.items() for y, v in values]
    odd = [("BBB", "huge", 1990 + y, 1.7e308 * (-1) ** (y // 2)) for y in range(11)] + [("BBB", "gaps", 1990 + 2 * y, float(y)) for y in range(10)]
    odd += [("BBB", "gaps", 2011, float("nan")), ("BBB", "gaps", 2012, None), ("BBB", "few", 2000, 1.0)]
    read = lambda rows: {(r.indicator_code, r.year): (r.actual, r.forecast) for r in analytics.forecast_series(facts(spark, rows)).collect()}
    got = read(rows + odd)
    long = {code: values for code, values in series.items() if len(values) >= 10}
    assert got.keys() == {(c, v[-1][0] + k) for c, v in long.items() for k in range(6)} | {(c, y + k) for c, y in (("huge", 2000), ("gaps", 2008)) for k in range(6)}
    assert all(math.isfinite(f) for _, f in got.values())
    assert [got["gaps", 2008 + k] for k in range(6)] == [(9.0, 9.0), *((None, 9 + k / 2) for k in range(1, 6))]
    last = {c: v[-1][0] for c, v in long.items()}
    assert all(got[c, y][0] == long[c][-1][1] for c, y in last.items())
    missed = statistics.median(abs(got[c, y][1] - got[c, y][0]) for c, y in last.items())
    assert missed <= statistics.median(abs(v[-2][1] - v[-1][1]) for v in long.values())
    changed = read([(a, c, y, v + 1000 if last.get(c) == y else v) for a, c, y, v in rows])
    assert all(changed[c, y][1] == got[c, y][1] for c, y in last.items())


def test_correlations_equal_those_of_each_pair(spark):
    draw = random.Random(5)
    table = {f"I{k:02}": {y: draw.gauss(0, 1) * 10 ** (k % 5) for y in range(1990, 2020) if draw.random() < 0.93} for k in range(14)}
    table |= {"same": {y: 3.0 * y for y in range(1990, 2020)}, "twin": {y: -2 * v for y, v in table["I00"].items()}, "short": {2000: 1.0},
              "wild": {y: v * 1e99 / 1e5 for y, v in table["I03"].items()}}
    rows = [("AAA", c, y, v) for c, values in table.items() for y, v in values.items()] + [("AAA", "I01", 2030, float("nan")), ("BBB", "I01", 2000, 1.0)]
    got = {}
    for r in analytics.correlated_indicators(facts(spark, rows)).orderBy("indicator_code", "rank").collect():
        got.setdefault(r.indicator_code, []).append((r.related_code, r.correlation, r.years))
    change = {c: {y: v - values[y - 1] for y, v in values.items() if y - 1 in values} for c, values in table.items()}
    for a in table:
        expected = []
        for b in table:
            years = sorted(change[a].keys() & change[b].keys())
            x, y = [change[a][t] for t in years], [change[b][t] for t in years]
            if a != b and len(years) >= 10 and len(set(x)) > 1 and len(set(y)) > 1:
                expected.append((b, np.corrcoef(np.array(x) / max(map(abs, x)), np.array(y) / max(map(abs, y)))[0, 1], len(years)))
        expected = sorted(expected, key=lambda e: (-round(abs(e[1]), 9), e[0]))[:10]
        assert [(b, n) for b, _, n in got.get(a, [])] == [(b, n) for b, _, n in expected]
        assert np.allclose([r for _, r, _ in got.get(a, [])], [r for _, r, _ in expected], atol=2e-9)
    assert got["I00"][0][:2] == ("twin", -1.0) and not {"same", "short"} & got.keys()
