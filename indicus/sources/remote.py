"""Paged remote APIs read on the executors, one series or country per unit of work.

A transport is any object with ``get(path, params) -> (status, body)`` that raises
``ConnectionError`` on network failure. It is built on the executor by a factory, so live
HTTP clients never need to be pickled. The retry rule: up to 3 retries, waiting 1, 2 and 4
seconds, on 429, 5xx and network errors; other statuses are final. The request rate is
divided evenly among the tasks that run at once.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

RETRY_DELAYS = (1.0, 2.0, 4.0)
OBS_PER_PAGE = 50
DOC_ROWS = 100
PAGES_PER_BATCH = 200

FETCHED_OBS_PAGE = StructType([
    StructField("country_code", StringType()), StructField("indicator_code", StringType()),
    StructField("page", IntegerType()), StructField("status", IntegerType()),
    StructField("fetched_at", TimestampType()), StructField("body", StringType()), StructField("error", StringType()),
])
FETCHED_DOC_PAGE = StructType([
    StructField("country_code", StringType()), StructField("offset", IntegerType()),
    StructField("status", IntegerType()), StructField("fetched_at", TimestampType()),
    StructField("body", StringType()), StructField("error", StringType()),
])


class RateLimiter:
    """At most ``rate`` calls per second from this task."""

    def __init__(self, rate: float, clock: Callable[[], float] = time.monotonic, sleep=time.sleep):
        self.interval = 1.0 / rate if rate > 0 else 0.0
        self.clock, self.sleep = clock, sleep
        self.next_at = 0.0

    def wait(self) -> None:
        now = self.clock()
        if now < self.next_at:
            self.sleep(self.next_at - now)
            now = self.next_at
        self.next_at = now + self.interval


def _retryable(status: int) -> bool:
    return status == 429 or 500 <= status < 600


def get_with_retries(transport, path: str, params: dict, limiter: RateLimiter | None = None,
                     delays: tuple[float, ...] = RETRY_DELAYS, sleep=time.sleep) -> tuple[int | None, str | None, str | None]:
    """(status, body, error) after the retry rule; the error names the final failure."""
    last_error = None
    for attempt in range(len(delays) + 1):
        if limiter:
            limiter.wait()
        try:
            status, body = transport.get(path, params)
        except ConnectionError as exc:
            status, body, last_error = None, None, f"network: {exc}"
        else:
            if not _retryable(status):
                return status, body, None if status == 200 else f"http {status}"
            last_error = f"http {status}"
        if attempt < len(delays):
            sleep(delays[attempt])
    return status, body, last_error


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def year_param(start_year: int | None, end_year: int | None) -> str | None:
    """The API's date filter; each bound is independent and inclusive."""
    if start_year is None and end_year is None:
        return None
    return f"{start_year if start_year is not None else 1900}:{end_year if end_year is not None else 2100}"


def fetch_series(transport, country: str, indicator: str, start_year: int | None = None,
                 end_year: int | None = None, limiter: RateLimiter | None = None, sleep=time.sleep) -> list[tuple]:
    """Every page of one series, following the ``pages`` count of the first page."""
    params = {"format": "json", "per_page": OBS_PER_PAGE}
    date = year_param(start_year, end_year)
    if date:
        params["date"] = date
    out, page, pages = [], 1, 1
    while page <= pages:
        status, body, error = get_with_retries(
            transport, f"country/{country}/indicator/{indicator}", {**params, "page": page}, limiter, sleep=sleep)
        out.append((country, indicator, page, status, _now(), body, error))
        if status != 200 or body is None:
            break
        try:
            meta = json.loads(body)[0]
            pages = int(meta.get("pages") or 1)
        except (ValueError, TypeError, KeyError, IndexError, AttributeError):
            break
        page += 1
    return out


def document_params(country: str, topic: str | None = None, start_date: str | None = None, end_date: str | None = None) -> dict:
    """The request for a country's documents, without its offset."""
    params = {"format": "json", "rows": DOC_ROWS, "count_exact": country,
              "fl": "id,display_title,docdt,docty,pdfurl,txturl,count,theme,lang,abstract,docna"}
    filters = {"teratopic_exact": topic, "strdate": start_date, "enddate": end_date}
    return params | {k: v for k, v in filters.items() if v}


def fetch_documents(transport, country: str, topic: str | None = None, start_date: str | None = None,
                    end_date: str | None = None, max_pages: int | None = None, limiter: RateLimiter | None = None,
                    sleep=time.sleep, start: int = 0, stop: int | None = None) -> list[tuple]:
    """Document metadata pages of one country from offset ``start``. Ends after an empty or failed page, at
    ``total`` or ``stop``, or after ``max_pages`` pages."""
    params = document_params(country, topic, start_date, end_date)
    out, offset = [], start
    while max_pages is None or len(out) < max_pages:
        rows = DOC_ROWS if stop is None else min(DOC_ROWS, stop - offset)
        status, body, error = get_with_retries(transport, "documents", {**params, "rows": rows, "os": offset}, limiter, sleep=sleep)
        out.append((country, offset, status, _now(), body, error))
        if status != 200 or body is None:
            break
        try:
            doc = json.loads(body)
            n = len(doc["documents"])
            total = int(doc.get("total") or 0)
        except (ValueError, TypeError, KeyError, AttributeError):
            break
        offset += rows
        if n == 0 or offset >= (total if stop is None else min(total, stop)):
            break
    return out


def fetch_observation_pages(plan: DataFrame, transport_factory: Callable[[], object], start_year: int | None = None,
                            end_year: int | None = None, total_rate: float = 10.0, concurrent_tasks: int = 1) -> DataFrame:
    """Raw pages of every planned (country_code, indicator_code) series, fetched on executors.

    A series that fails leaves a row with its error, and the others whole. Store the result before using it
    more than once, as each use fetches again.
    """
    per_task = total_rate / max(1, concurrent_tasks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport, limiter = transport_factory(), RateLimiter(per_task)
        pages: list[tuple] = []
        for pdf in batches:
            for c, i in zip(pdf["country_code"], pdf["indicator_code"]):
                pages += fetch_series(transport, c, i, start_year, end_year, limiter)
                if len(pages) >= PAGES_PER_BATCH:
                    yield pd.DataFrame(pages, columns=FETCHED_OBS_PAGE.fieldNames())
                    pages = []
        yield pd.DataFrame(pages, columns=FETCHED_OBS_PAGE.fieldNames())

    return plan.select("country_code", "indicator_code").repartition(concurrent_tasks).mapInPandas(run, FETCHED_OBS_PAGE)
