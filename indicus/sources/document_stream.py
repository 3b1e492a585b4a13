"""The remote document metadata API as a stream source that keeps an offset per country.

The API lists the documents of a country in the order in which they were added. So a run only has to fetch
what comes after the offsets that the last one reached, which the stream's checkpoint holds.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from indicus.sources import remote


@dataclass
class Query:
    """What to list: all documents, or those of a topic or between two dates; at most ``max_pages`` a country."""

    topic: str | None = None
    start_date: str | None = None
    end_date: str | None = None
    max_pages: int | None = None


@dataclass
class CountryPages(InputPartition):
    country: str
    start: int
    stop: int


class DocumentReader(DataSourceStreamReader):
    """Each country with new documents is one partition.

    A page that can't be fetched, after the usual retries, stops the stream, so no document is passed
    over: the next run takes up from the offsets reached before.
    """

    def __init__(self, countries: list[str], transport_factory: Callable[[], object], query: Query, rate: float, tasks: int):
        self.countries, self.transport_factory, self.query, self.rate, self.tasks = countries, transport_factory, query, rate, tasks

    def initialOffset(self) -> dict:
        return {c: 0 for c in self.countries}

    def latestOffset(self) -> dict:
        """How many documents each country has, or as many as the query lets through."""
        transport, limiter, out = self.transport_factory(), remote.RateLimiter(self.rate), {}
        for country in self.countries:
            params = remote.document_params(country, self.query.topic, self.query.start_date, self.query.end_date)
            status, body, error = remote.get_with_retries(transport, "documents", {**params, "rows": 0, "os": 0}, limiter)
            if error or status != 200:
                raise ConnectionError(f"{country}: {error}")
            total = int(json.loads(body).get("total") or 0)
            out[country] = total if self.query.max_pages is None else min(total, self.query.max_pages * remote.DOC_ROWS)
        return out

    def partitions(self, start: dict, end: dict) -> list[CountryPages]:
        return [CountryPages(c, start.get(c, 0), n) for c, n in end.items() if n > start.get(c, 0)]

    def read(self, partition: CountryPages) -> Iterator[tuple]:
        limiter = remote.RateLimiter(self.rate / self.tasks)
        for page in remote.fetch_documents(self.transport_factory(), partition.country, self.query.topic, self.query.start_date,
                                           self.query.end_date, limiter=limiter, start=partition.start, stop=partition.stop):
            if page[-1]:
                raise ConnectionError(f"{partition.country}, offset {page[1]}: {page[-1]}")
            yield page


def read_document_stream(spark: SparkSession, countries: list[str], transport_factory: Callable[[], object], query: Query = Query(),
                         total_rate: float = 10.0) -> DataFrame:
    """A stream of raw metadata pages. ``transport_factory`` makes the transport, on the driver and in each task."""
    tasks = spark.sparkContext.defaultParallelism

    class DocumentPages(DataSource):
        @classmethod
        def name(cls) -> str:
            return "document_pages"

        def schema(self):
            return remote.FETCHED_DOC_PAGE

        def streamReader(self, schema) -> DataSourceStreamReader:
            return DocumentReader(countries, transport_factory, query, total_rate, tasks)

    spark.dataSource.register(DocumentPages)
    return spark.readStream.format("document_pages").load()
