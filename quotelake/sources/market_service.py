"""Spark source for the paginated market API. Executors fetch pages and log each request as a row."""

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.parse import urlencode

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from quotelake.operators.scratch import checkpoint
from quotelake.schemas import API_RESPONSES

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The public endpoint that lists coins with their market data, and the config key that overrides it.
DEFAULT_URL = "https://api.coingecko.com/api/v3/coins/markets"
URL_CONFIG_KEY = "spark.quotelake.marketUrl"
# Query parameters for every request: maximum page size, descending market cap, no sparkline data.
PAGE_PARAMETERS = {"order": "market_cap_desc", "per_page": 250, "sparkline": "false"}
# Retryable HTTP status codes.
TRANSIENT_STATUSES = (408, 429, 500, 502, 503, 504)

_FETCH_RESULT_SCHEMA = StructType(
    [field for field in API_RESPONSES if field.name != "response_id"]
).add("error", StringType())

Transport = Callable[[str, float], tuple[int, str]]
"""Takes a URL and a timeout in seconds; returns status and body, or raises ``OSError`` if there is no response."""


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    """Send a GET request (the default transport). HTTP error statuses are returned rather than raised."""
    request = urllib.request.Request(
        url, headers={"Accept": "application/json", "User-Agent": "quotelake"}
    )
    try:
        response = urllib.request.urlopen(request, timeout=timeout_seconds)
    except urllib.error.HTTPError as error_response:
        response = error_response
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class MarketService:
    """Market API client with endpoint, timeout and retry settings. ``connections`` limits concurrent requests."""

    url: str = DEFAULT_URL
    timeout_seconds: float = 10.0
    retries: int = 3
    backoff_seconds: float = 2.0
    connections: int = 4
    transport: Transport = http_get

    def calls_for_page(self, vs_currency: str, page: int) -> Iterator[dict]:
        """Request a page, retrying transient failures with exponential backoff, and yield a log entry per attempt."""
        for attempt in range(1, self.retries + 2):
            if attempt > 1:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 2))
            log_entry = {
                "requested_at": datetime.now(UTC),
                "vs_currency": vs_currency,
                "page": page,
                "attempt": attempt,
            }
            log_entry |= self._call(
                {"vs_currency": vs_currency, "page": page, **PAGE_PARAMETERS}
            )
            yield log_entry
            if (
                "error" not in log_entry
                and log_entry["http_status"] not in TRANSIENT_STATUSES
            ):
                return

    def _call(self, parameters: dict) -> dict:
        url = f"{self.url}{'&' if '?' in self.url else '?'}{urlencode(parameters)}"
        start_time = time.monotonic()
        try:
            status, body = self.transport(url, self.timeout_seconds)
            result = {"http_status": status, "body": body}
        except (OSError, HTTPException) as error:
            result = {"error": f"{type(error).__name__}: {error}"}
        return result | {"elapsed_ms": round((time.monotonic() - start_time) * 1000)}


def get_configured_url(spark: SparkSession) -> str:
    """Return the API URL from the session config, falling back to ``DEFAULT_URL``."""
    return spark.conf.get(URL_CONFIG_KEY, None) or DEFAULT_URL


def build_page_requests(
    spark: SparkSession, pages: int = 1, currencies: Sequence[str] = ("usd",)
) -> DataFrame:
    """Return a (``vs_currency``, ``page``) row for each of the first ``pages`` pages in each currency."""
    return spark.range(1, pages + 1).select(
        F.explode(F.lit(list(currencies))).alias("vs_currency"),
        F.col("id").cast("int").alias("page"),
    )


def fetch_pages(requests: DataFrame, service: MarketService) -> DataFrame:
    """Fetch each distinct ``vs_currency`` and ``page``; return the response log with an added ``error`` column.

    A failed page does not stop the others, but retries are disabled while the service is unreachable. The log is
    checkpointed, so reading it never calls the service again.
    """
    arrow_schema = to_arrow_schema(_FETCH_RESULT_SCHEMA)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_reachable = True
        for batch in batches:
            for request in batch.to_pylist():
                log_entries = list(
                    (
                        service if is_reachable else replace(service, retries=0)
                    ).calls_for_page(**request)
                )
                is_reachable = "http_status" in log_entries[-1]
                yield pa.RecordBatch.from_pylist(log_entries, schema=arrow_schema)

    pages = (
        requests.select("vs_currency", "page")
        .distinct()
        .repartition(service.connections, "vs_currency", "page")
    )
    response_id = F.xxhash64("requested_at", "vs_currency", "page", "attempt")
    return checkpoint(
        pages.mapInArrow(fetch_partition, _FETCH_RESULT_SCHEMA).select(
            response_id.alias("response_id"), "*"
        )
    )
