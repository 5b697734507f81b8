"""Crawl the paginated catalogue API from the executors.

A crawl is split into page ranges that are fetched in parallel. Each range stops at the first page with
no next page, so ranges past the end of the listing usually cost one request each. Raw responses,
including errors, are written to the landing directory and validated later by `pages.crawl_outcomes`.
"""

import http.client
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playledger.files import FileSystem
from playledger.operators.joins import lookup
from playledger.session import shuffle_partitions
from playledger.sources.pages import (
    MAX_PAGES,
    PAGE_SIZE,
    crawl_outcomes,
    get_latest_responses,
)
from playledger.sources.tables import schema_of

# Pickle this module by value so that the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGES_PER_RANGE = 50
RETRY_PAUSES_SECONDS = (1, 4)

_RANGE = ["run_id", "first_page"]
_LANDED_SCHEMA = schema_of("api_pages")


@dataclass(frozen=True)
class Request:
    url: str
    params: Mapping[str, str | int] = field(repr=False)
    timeout_seconds: float


@dataclass(frozen=True)
class Answer:
    """An API response. Status and body are None after a timeout; `fetch_id` increases with each attempt."""

    fetch_id: int
    http_status: int | None
    body: str | None


Fetcher = Callable[[Request], Answer | None]


@dataclass(frozen=True)
class Service:
    """Configuration for the catalogue listing endpoint, sorted by descending rating by default."""

    url: str
    key: str = field(repr=False)
    page_size: int = PAGE_SIZE
    ordering: str = "-rating"
    timeout_seconds: float = 30
    max_pages: int = MAX_PAGES

    def request(self, page_no: int) -> Request:
        params = {
            "key": self.key,
            "page": page_no,
            "page_size": self.page_size,
            "ordering": self.ordering,
        }
        return Request(self.url, params, self.timeout_seconds)

    def without_key(self, body: str | None) -> str | None:
        """Redact the API key from a response body, since the service echoes it in pagination links."""
        return body and body.replace(
            urllib.parse.urlencode({"key": self.key}), "key=hidden"
        )


def fetch_over_http(request: Request) -> Answer:
    """Send a request, retrying with backoff on timeouts, rate limiting and server errors."""
    for backoff_seconds in RETRY_PAUSES_SECONDS:
        response = _get(request)
        if (
            response.http_status is not None
            and response.http_status != 429
            and response.http_status < 500
        ):
            return response
        time.sleep(backoff_seconds)
    return _get(request)


def _get(request: Request) -> Answer:
    # Return failures as responses. Raising would leak the URL, including the API key, into the logs.
    url = f"{request.url}?{urllib.parse.urlencode(request.params)}"
    try:
        with urllib.request.urlopen(url, timeout=request.timeout_seconds) as response:
            status, body = response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        status, body = error.code, None
    except (OSError, ValueError, http.client.HTTPException):
        status, body = None, None
    return Answer(time.time_ns(), status, body)


def live(page_range: pa.Table) -> Fetcher:
    """Return the fetcher that calls the live API."""
    return fetch_over_http


def replay(page_range: pa.Table) -> Fetcher:
    """Return a fetcher that replays the responses of one range from `recorded_ranges`."""
    rows = page_range.to_pylist()
    responses = {
        row["page_no"]: Answer(row["fetch_id"], row["http_status"], row["body"])
        for row in rows
    }
    return lambda request: responses.get(request.params["page"])


def iter_pages(
    service: Service, fetch: Fetcher, first_page: int = 1
) -> Iterator[tuple[int, Answer | None]]:
    """Fetch pages sequentially until there is no next page, yielding each page number and response."""
    for page_no in range(first_page, service.max_pages + 1):
        response = fetch(service.request(page_no))
        yield page_no, response
        if not _may_have_next_page(response):
            return


def _may_have_next_page(response: Answer | None) -> bool:
    """Check leniently for a next page, only to save requests. `crawl_outcomes` determines where a crawl ends."""
    if response is None or response.http_status is None or response.http_status >= 400:
        return False
    try:
        page = json.loads(response.body or "")
    except (ValueError, RecursionError):
        return False
    match page:
        case {"results": [_, *_], "next": next_url}:
            return next_url not in (None, "")
    return False


def page_ranges(runs_df: DataFrame, service: Service) -> DataFrame:
    """Return one row per `run_id` and page range, identified by its `first_page`."""
    first_pages = F.lit(list(range(1, service.max_pages + 1, PAGES_PER_RANGE)))
    return (
        runs_df.select("run_id")
        .distinct()
        .withColumn("first_page", F.explode(first_pages))
    )


def recorded_ranges(pages: DataFrame, service: Service) -> DataFrame:
    """Join the `page_ranges` of past crawls to the latest response for each page, for use with `replay`."""
    page_no = F.col("page_no")
    responses_df = get_latest_responses(pages, service.max_pages)
    with_range_df = responses_df.withColumn(
        "first_page", page_no - (page_no - 1) % PAGES_PER_RANGE
    )
    return page_ranges(pages, service).join(with_range_df.hint("merge"), _RANGE, "left")


def crawl(
    ranges_df: DataFrame,
    service: Service,
    landing: str,
    connect: Callable[[pa.Table], Fetcher] = live,
    parallel_requests: int | None = None,
) -> DataFrame:
    """Fetch the page ranges of runs not yet in the landing directory, then return all landed rows.

    `connect` creates a fetcher from the rows of a range. `parallel_requests` limits the load on the service.
    """
    spark = ranges_df.sparkSession
    schema = StructType.fromDDL(_LANDED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fetch_range(page_range: pa.Table) -> pa.Table:
        run_id, first_page = (page_range[name][0].as_py() for name in _RANGE)
        rows = []
        for page_no, response in islice(
            iter_pages(service, connect(page_range), first_page), PAGES_PER_RANGE
        ):
            row = {
                "run_id": run_id,
                "page_no": page_no,
                "fetched_at": datetime.now(UTC),
            }
            if response:
                row |= {**vars(response), "body": service.without_key(response.body)}
            rows.append(row)
        return pa.Table.from_pylist(rows, arrow_schema)

    if FileSystem(spark, landing).exists(landing):
        ranges_df = ranges_df.join(read_landed(spark, landing), "run_id", "left_anti")
    by_range = ranges_df.repartition(
        parallel_requests or shuffle_partitions(spark), *_RANGE
    ).groupBy(*_RANGE)
    by_range.applyInArrow(fetch_range, schema).write.mode("append").parquet(landing)
    return read_landed(spark, landing)


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    """Read all requests from the landing directory. Requests with no response have a null `fetch_id`."""
    return spark.read.schema(_LANDED_SCHEMA).parquet(landing)


def truncate_at_crawl_stop(landed_df: DataFrame) -> DataFrame:
    """Keep the requests up to and including each run's stop page, matching a sequential crawl."""
    stops_df = crawl_outcomes(landed_df).select("run_id", "stop_page")
    return (
        lookup(landed_df, stops_df, "run_id")
        .where(F.col("page_no") <= F.col("stop_page"))
        .select(landed_df.columns)
    )
