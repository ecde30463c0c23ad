"""Tests for paginated market API requests. All responses are stubbed, so no test uses the network."""

import io
import time
import urllib.error
import urllib.request
from urllib.parse import parse_qsl, urlsplit

from quotelake.bronze import queries
from quotelake.bronze.responses import classify_responses
from quotelake.sources.market_service import (
    DEFAULT_URL,
    URL_CONFIG_KEY,
    MarketService,
    fetch_pages,
    http_get,
    build_page_requests,
)
from tests.builders import response, collect_sorted_tuples, values, write_dataset

URL = "https://markets.example.invalid/list"


def test_requests_full_page_ordered_by_market_cap_with_ten_second_timeout():
    sent_requests = []

    def transport(url, timeout_seconds):
        sent_requests.append((dict(parse_qsl(urlsplit(url).query)), timeout_seconds))
        return 200, "[]"

    list(
        MarketService(f"{URL}?tier=free", transport=transport).calls_for_page("usd", 3)
    )
    fixed_params = {"order": "market_cap_desc", "per_page": "250", "sparkline": "false"}
    assert sent_requests == [
        ({"tier": "free", "vs_currency": "usd", "page": "3"} | fixed_params, 10.0)
    ]


def test_transient_failures_are_retried_with_backoff(monkeypatch):
    delays = []
    responses = iter([(429, ""), (503, ""), (200, "[{}]")])
    monkeypatch.setattr(time, "sleep", delays.append)
    calls = list(
        MarketService(URL, transport=lambda *_: next(responses)).calls_for_page(
            "usd", 1
        )
    )
    assert [(call["attempt"], call["http_status"]) for call in calls] == [
        (1, 429),
        (2, 503),
        (3, 200),
    ]
    assert delays == [2.0, 4.0]


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, 429, "Too Many Requests", None, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get(URL, 1) == (429, "slow down")


def test_failed_page_does_not_abort_other_pages(spark):
    def transport(url, _timeout_seconds):
        page = dict(parse_qsl(urlsplit(url).query))["page"]
        if page == "2":
            raise ConnectionResetError("reset")
        return {
            "1": (200, "[{}, {}]"),
            "3": (404, "gone"),
            "4": (200, "[]"),
            "5": (200, "[{"),
        }[page]

    service = MarketService(URL, retries=1, backoff_seconds=0, transport=transport)
    calls_df = classify_responses(
        fetch_pages(build_page_requests(spark, pages=5), service)
    )
    assert collect_sorted_tuples(calls_df, "page", "attempt", "outcome", "records") == [
        (1, 1, "ok", 2),
        (2, 1, "connection_error", 0),
        (2, 2, "connection_error", 0),
        (3, 1, "http_error", 0),
        (4, 1, "empty", 0),
        (5, 1, "malformed", 0),
    ]
    assert values(calls_df, "requested_at") == values(
        calls_df, "requested_at"
    ), "reading the log must not fetch again"


def test_remaining_pages_are_not_retried_when_service_is_unreachable(spark):
    def transport(*_):
        raise ConnectionRefusedError("refused")

    service = MarketService(
        URL, retries=2, backoff_seconds=0, connections=1, transport=transport
    )
    calls_df = classify_responses(
        fetch_pages(build_page_requests(spark, pages=3), service)
    )
    assert collect_sorted_tuples(calls_df, "attempt", "outcome") == [
        (attempt, "connection_error") for attempt in (1, 1, 1, 2, 3)
    ]


def test_live_fetch_requests_each_logged_usd_page_once_from_configured_url(
    spark, tmp_path
):
    log = [response(i, "2024-12-30", [], page=page) for i, page in enumerate([1, 1, 2])]
    dataset_dir = write_dataset(
        tmp_path,
        api_responses=[*log, response(9, "2024-12-30", [], page=3, vs_currency="eur")],
    )
    default_url_df = queries.live_market_fetch(
        spark, dataset_dir, transport=lambda url, _: (200, url.split("?")[0])
    )
    assert collect_sorted_tuples(default_url_df, "page", "body") == [
        (1, DEFAULT_URL),
        (2, DEFAULT_URL),
    ]

    # A data URL exercises the real transport without a server and echoes the query string as the response body.
    configured_spark = spark.newSession()
    configured_spark.conf.set(URL_CONFIG_KEY, "data:,")
    fetched_pages = collect_sorted_tuples(
        queries.live_market_fetch(configured_spark, dataset_dir), "page", "body"
    )
    assert [(page, body.split("&")[:2]) for page, body in fetched_pages] == [
        (page, ["?vs_currency=usd", f"page={page}"]) for page in (1, 2)
    ]
