"""The stream of document pages, against a made-up API whose lists grow between runs."""

import json
import os
import tempfile

import pytest

from indicus.plans.ingest import fetch_document_pages
from indicus.sources import remote
from indicus.sources.document_stream import Query


class Growing:
    """A country has as many documents as the file named after it says, and fails if that says -1."""

    def __init__(self, folder):
        self.folder = folder

    def get(self, path, params):
        try:
            with open(os.path.join(self.folder, params["count_exact"])) as file:
                total = int(file.read())
        except FileNotFoundError:
            total = 0
        if total < 0:
            return 404, "gone"
        first = params["os"]
        return 200, json.dumps({"total": total, "documents": {str(i): {} for i in range(first, min(total, first + params["rows"]))}})


def test_a_second_run_fetches_new_pages_only(spark, sf0001):
    counts, out = tempfile.mkdtemp(prefix="indicus-api-"), tempfile.mkdtemp(prefix="indicus-pages-")
    countries = [r[0] for r in spark.read.parquet(f"{sf0001}/country_seed.parquet").select("country_code").orderBy("country_code").take(2)]

    def run(a, b, folder=out, query=Query()):
        for name, n in zip(countries, (a, b)):
            with open(os.path.join(counts, name), "w") as file:
                file.write(str(n))
        pages = fetch_document_pages(spark, sf0001, lambda: Growing(counts), folder, query, total_rate=float("inf")).collect()
        return sorted((countries.index(p.country_code), p.offset, len(json.loads(p.body)["documents"])) for p in pages)

    first = [(0, 0, 100), (0, 100, 100), (0, 200, 30), (1, 0, 7)]
    assert run(230, 7) == first
    assert run(230, 7) == first
    with pytest.raises(Exception, match="gone|404"):
        run(-1, 9)
    assert run(350, 8) == sorted([*first, (0, 230, 100), (0, 330, 20), (1, 7, 1)])
    assert run(350, 8, f"{out}/limited", Query(max_pages=1)) == [(0, 0, 100), (1, 0, 8)]


class Pages:
    """Answers in turn with the given document counts, of ``total`` in all."""

    def __init__(self, total, *answers):
        self.total, self.answers, self.asked = total, list(answers), []

    def get(self, path, params):
        self.asked.append((params["os"], params["rows"]))
        n = self.answers.pop(0)
        return (200, json.dumps({"total": self.total, "documents": dict.fromkeys(map(str, range(n)))})) if n is not None else (404, None)


def test_each_rule_ends_a_country():
    def offsets(api, **options):
        assert len(remote.fetch_documents(api, "AAA", **options)) == len(api.asked)
        return api.asked

    assert offsets(Pages(150, 100, 50)) == [(0, 100), (100, 100)]  # the total is reached
    assert offsets(Pages(900, 100, 0)) == [(0, 100), (100, 100)]  # a page is empty
    assert offsets(Pages(900, 100, None)) == [(0, 100), (100, 100)]  # a page fails
    assert offsets(Pages(900, 100, 100), max_pages=2) == [(0, 100), (100, 100)]
    assert offsets(Pages(900, 100, 20), start=30, stop=150) == [(30, 100), (130, 20)]
