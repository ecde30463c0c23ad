"""The gold stage: build the star schema from silver and write it under the run date."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quotelake.gold import star
from quotelake.gold.runs import GoldLake
from quotelake.operators.guards import require_non_empty
from quotelake.operators.parallel import run_concurrently
from quotelake.schemas import (
    DIM_CRYPTO_COLUMNS,
    DIM_DATE_COLUMNS,
    FACT_COLUMNS,
    FACT_KEYS,
)
from quotelake.sources.run_table import RunTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class GoldReport:
    """Run metrics: row and column counts per table, dropped row counts per unresolved key, and the dates covered."""

    shapes: dict[str, tuple[int, int]]
    unresolved: dict[str, int]
    dates_covered: list[date]


def write_dimensions(
    silver: DataFrame, lake: GoldLake, run_date: date
) -> list[tuple[DataFrame, dict]]:
    """Write both dimensions and return each stored table with the metrics observed during its write.

    The run is considered incomplete until its facts are written.
    """

    def write_with_metrics(
        table: RunTable, dimension: DataFrame, *metrics: Column
    ) -> tuple[DataFrame, dict]:
        observation = Observation()
        return (
            table.write(
                dimension.observe(observation, F.count("*").alias("rows"), *metrics),
                run_date,
            ),
            observation.get,
        )

    require_non_empty(silver, "silver rows")
    if run_date in lake.facts.run_dates():
        # Clear the facts from an earlier build for this date so they are never joined to the new surrogate keys.
        lake.facts.write(lake.facts.read([]), run_date)
    return run_concurrently(
        silver.sparkSession,
        lambda: write_with_metrics(lake.dim_crypto, star.build_dim_crypto(silver)),
        lambda: write_with_metrics(
            lake.dim_date,
            star.build_dim_date(silver),
            F.collect_set("date").alias("dates"),
        ),
    )


def run_gold_stage(
    silver: DataFrame, lake: GoldLake, run_date: date, lossless: bool = False
) -> GoldReport:
    """Write the dimensions and then the facts, overwriting only the run for ``run_date``. Fails if silver is empty."""
    (dim_crypto, crypto_metrics), (dim_date, date_metrics) = write_dimensions(
        silver, lake, run_date
    )
    observation = Observation()
    resolved = star.resolve_keys(silver, dim_crypto, dim_date, lossless).observe(
        observation, *star.resolution_counts()
    )
    lake.facts.write(star.to_facts(resolved), run_date)

    fact_metrics = observation.get
    row_counts = (
        crypto_metrics["rows"],
        date_metrics["rows"],
        fact_metrics["fact_rows"],
    )
    column_counts = map(len, (DIM_CRYPTO_COLUMNS, DIM_DATE_COLUMNS, FACT_COLUMNS))
    report = GoldReport(
        shapes=dict(
            zip(
                star.TABLE_NAMES,
                zip(row_counts, column_counts, strict=True),
                strict=True,
            )
        ),
        unresolved={key: fact_metrics[f"null_{key}"] for key in FACT_KEYS},
        dates_covered=sorted(date_metrics["dates"]),
    )
    logger.info("%s", report)
    return report
