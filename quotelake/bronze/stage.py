"""Bronze stage: ingest each day's usable market API pages."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.bronze.lake import BronzeLake
from quotelake.bronze.responses import get_latest_calls
from quotelake.errors import EmptyInputError
from quotelake.operators.scratch import checkpoint, scratch_path

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BronzeReport:
    """Counts of ingested documents and records, and of skipped log rows per outcome."""

    documents: int
    records: int
    skipped: dict[str, int]


def run_bronze_stage(
    responses: DataFrame, lake: BronzeLake, vs_currency: str = "usd"
) -> BronzeReport:
    """Ingest the latest usable response per day and page. Raise ``EmptyInputError`` before writing if there is none."""
    calls = checkpoint(
        get_latest_calls(responses.where(F.col("vs_currency") == vs_currency))
    )
    totals = calls.groupBy("outcome").agg(
        F.count("*").alias("pages"),
        F.sum("records").alias("records"),
        F.sum("logged").alias("logged"),
    )
    totals_by_outcome = {row.outcome: row for row in totals.collect()}
    usable_totals = totals_by_outcome.pop("ok", None)
    skipped_counts = {
        outcome: row.logged for outcome, row in sorted(totals_by_outcome.items())
    }
    if usable_totals is None:
        raise EmptyInputError(
            f"Found no usable {vs_currency} response; skipped {skipped_counts}"
        )

    lake.land(calls.where(F.col("outcome") == "ok"))
    report = BronzeReport(usable_totals.pages, usable_totals.records, skipped_counts)
    logger.info("%s", report)
    return report


def land_in_scratch(responses: DataFrame) -> BronzeLake:
    """Run the bronze stage in a new scratch location, for test runs that must not modify the production lake."""
    lake = BronzeLake(
        responses.sparkSession, scratch_path(responses.sparkSession, "bronze")
    )
    run_bronze_stage(responses, lake)
    return lake
