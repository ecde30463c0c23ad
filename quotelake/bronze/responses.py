"""Classify logged market API responses and select the latest usable response for each day and page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.instants import utc_date
from quotelake.functions.json_text import parse_array
from quotelake.functions.numbers import parse_number
from quotelake.operators.dedupe import keep_last
from quotelake.operators.frames import with_pushdown_barrier

TIMEOUT_MS = 10_000

_LISTING_FIELDS = [
    "id",
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "last_updated",
]


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``request_date``, ``records`` (the record count) and ``outcome`` to each response.

    The outcome is ``timeout``, ``connection_error``, ``http_error``, ``malformed``, ``empty`` or ``ok``.
    """
    status = F.col("http_status")
    record_count = F.when(
        status == 200, F.array_size(parse_array("body", "struct<id: string>"))
    )
    outcome = (
        F.when(status.isNull() & (F.col("elapsed_ms") >= TIMEOUT_MS), "timeout")
        .when(status.isNull(), "connection_error")
        .when(status != 200, "http_error")
        .when(F.col("records").isNull(), "malformed")
        .when(F.col("records") == 0, "empty")
        .otherwise("ok")
    )
    return responses.withColumns(
        {"request_date": utc_date("requested_at"), "records": record_count}
    ).withColumns({"outcome": outcome, "records": F.coalesce("records", F.lit(0))})


def summarize_daily_outcomes(responses: DataFrame) -> DataFrame:
    """Count calls, retries, distinct pages and records per day, currency and outcome, ignoring duplicate log rows."""
    group_cols = ["request_date", "vs_currency", "outcome"]
    calls = (
        classify_responses(responses)
        .select(*group_cols, "response_id", "attempt", "page", "records")
        .distinct()
    )
    return calls.groupBy(*group_cols).agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.count_distinct("page").alias("pages"),
        F.sum("records").alias("records"),
    )


def get_latest_calls(responses: DataFrame) -> DataFrame:
    """Return the latest call per day, currency, page and outcome, with the group's log row count as ``logged``.

    ``body`` is null unless the outcome is ``ok``.
    """
    calls = classify_responses(responses).withColumn(
        "body", F.when(F.col("outcome") == "ok", F.col("body"))
    )
    return keep_last(
        with_pushdown_barrier(calls),
        keys=["request_date", "vs_currency", "page", "outcome"],
        order=["requested_at", "response_id"],
        columns=["requested_at", "records", "body"],
        logged=F.count("*"),
    )


def get_latest_usable_pages(responses: DataFrame) -> DataFrame:
    """Return the latest usable response per day, currency and page, ignoring any later failures."""
    return get_latest_calls(responses.where(F.col("http_status") == 200)).where(
        F.col("outcome") == "ok"
    )


def explode_page_listings(responses: DataFrame) -> DataFrame:
    """Explode the latest usable pages into one row per listed asset, with its position on the page."""
    record_schema = (
        f"struct<{', '.join(f'{name}: string' for name in _LISTING_FIELDS)}>"
    )
    page_keys = ["request_date", "vs_currency", "page"]
    return (
        get_latest_usable_pages(responses)
        .select(
            *page_keys,
            F.posexplode(parse_array("body", record_schema)).alias("src_pos", "record"),
        )
        .select(*page_keys, "src_pos", "record.*")
        .withColumns(
            {name: parse_number(name) for name in ("current_price", "market_cap")}
        )
    )
