"""Versions of observations, series still to fetch, and the paged fetch with a made-up remote API."""

import datetime as dt
import json

from indicus.operators import warehouse
from indicus.sources import remote

DAY = [dt.datetime(2020, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 9)]


def test_versions_follow_the_value_in_force(spark):
    nan = float("nan")
    landed = [(" aaa", 1.0, 0), ("AAA", 1.0, 1), ("AAA", 2.0, 2), ("AAA", 3.0, 2), ("AAA", None, 3), ("AAA", None, 3), ("AAA", 1.0, 4),
              ("BBB", nan, 0), ("BBB", nan, 1), ("BBB", None, 1)]
    obs = spark.createDataFrame([(c, "a", "X", "x", 2000, v, DAY[d], "s") for c, v, d in landed],
                                "country_code string, country_name string, indicator_code string, indicator_name string, year int, "
                                "value double, ingested_at timestamp, source string")
    got = [(r.country_code, r.version, str(r.value), r.valid_from.day, r.valid_to and r.valid_to.day)
           for r in warehouse.observation_history(obs.unionByName(obs)).orderBy("country_code", "version").collect()]
    assert got == [("AAA", 1, "1.0", 1, 3), ("AAA", 2, "3.0", 3, 4), ("AAA", 3, "None", 4, 5), ("AAA", 4, "1.0", 5, None), ("BBB", 1, "nan", 1, None)]


class TwoPages:
    """Answers every series with two pages."""

    def get(self, path, params):
        return 200, json.dumps([{"pages": 2, "path": path}, []])


def test_every_page_of_a_series_is_fetched(spark):
    plan = spark.createDataFrame([("AAA", "X"), ("BBB", "X")], "country_code string, indicator_code string")
    pages = remote.fetch_observation_pages(plan, TwoPages, total_rate=1000.0, concurrent_tasks=2)
    assert sorted((r.country_code, r.page, r.status) for r in pages.collect()) == [("AAA", 1, 200), ("AAA", 2, 200), ("BBB", 1, 200), ("BBB", 2, 200)]


class OneFails(TwoPages):
    def get(self, path, params):
        return (404, "unknown") if "AAA" in path else super().get(path, params)


def test_a_failing_series_leaves_the_others_whole(spark):
    plan = spark.createDataFrame([("AAA", "X"), ("BBB", "X"), ("CCC", "X")], "country_code string, indicator_code string")
    pages = remote.fetch_observation_pages(plan, OneFails, total_rate=1000.0, concurrent_tasks=1).collect()
    assert sorted((r.country_code, r.page, r.status, r.error) for r in pages) == [
        ("AAA", 1, 404, "http 404"), ("BBB", 1, 200, None), ("BBB", 2, 200, None), ("CCC", 1, 200, None), ("CCC", 2, 200, None)]
