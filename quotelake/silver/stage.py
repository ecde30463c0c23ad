"""Silver stage: cast and clean the full bronze history and write it as the daily run.

The full history is reprocessed because new data can shift the median, which changes the value imputed for older records.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quotelake.bronze.documents import (
    field_census,
    add_first_record_ids,
    extract_raw_records,
)
from quotelake.errors import MissingFieldError
from quotelake.functions.instants import as_utc
from quotelake.operators.guards import require_non_empty
from quotelake.operators.parallel import run_concurrently
from quotelake.operators.scratch import scratch_table
from quotelake.schemas import RECORD_FIELDS
from quotelake.silver import cleaning
from quotelake.silver.profiling import TimeCoverage, skewness_by_measure, time_coverage
from quotelake.sources.run_table import RunTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverReport:
    """Data quality metrics for a run's input records, and the results of cleaning them."""

    records: int
    missing_values: dict[str, int]
    max_supply_skewness: float | None
    fill_advice: str
    fill_value: float | None
    rows_dropped: int
    times: TimeCoverage
    documents: int = 0
    unreadable_documents: int = 0


def parse_typed_records(
    documents: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Parse documents into typed records. Parsing happens map-side, so no JSON is shuffled."""
    return cleaning.cast_records(extract_raw_records(documents, observation))


def parse_records_with_ids(documents: DataFrame) -> DataFrame:
    """Parse documents into typed records with a ``record_id`` ordered by document name and position.

    The records are materialized as Parquet because most downstream passes read a single column.
    """
    return _assign_record_ids(scratch_table(parse_typed_records(documents), "records"))


def run_silver_stage(
    documents: DataFrame, table: RunTable, run_time: datetime
) -> SilverReport:
    """Build the silver run for ``run_time`` from bronze documents.

    Fails before writing if there are no documents, or if any of the 15 fields is absent from every record.
    """
    observation = Observation()
    records, report = _materialize_and_profile(
        parse_typed_records(
            require_non_empty(documents, "bronze documents"), observation
        ),
        _assign_record_ids,
    )
    all_null_fields = [
        name
        for name in RECORD_FIELDS
        if report.missing_values.get(name, 0) == report.records
    ]
    if all_null_fields:
        _require_fields(documents, all_null_fields)
    report = replace(
        report,
        documents=observation.get["documents"],
        unreadable_documents=observation.get["unreadable"],
    )
    return _write_silver_run(records, report, table, run_time)


def run_silver_stage_on_records(
    raw_df: DataFrame, table: RunTable, run_time: datetime
) -> SilverReport:
    """Build the silver run for ``run_time`` from records that are already flattened and have a ``record_id``."""
    records, report = _materialize_and_profile(
        cleaning.cast_records(require_non_empty(raw_df, "market records")),
        lambda typed: typed,
    )
    return _write_silver_run(records, report, table, run_time)


def _assign_record_ids(typed: DataFrame) -> DataFrame:
    """Add ``record_id``, sorting only one row per document. Non-record array elements leave gaps in the IDs."""
    document_sizes = typed.groupBy("src_file").agg(
        (F.max("src_pos") + 1).alias("records")
    )
    id_offsets = scratch_table(
        add_first_record_ids(document_sizes).drop("records"), "first-ids"
    )
    return (
        typed.join(id_offsets, "src_file")
        .withColumn("record_id", F.col("first_id") + F.col("src_pos"))
        .drop("first_id")
    )


def _materialize_and_profile(
    typed: DataFrame, assign_ids: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, SilverReport]:
    """Materialize the records, collecting counts during the write, then assign IDs and profile them concurrently."""
    observation = Observation()
    has_required_fields = cleaning.all_not_null(cleaning.REQUIRED_FIELDS)
    non_null_counts = [F.count(name).alias(name) for name in RECORD_FIELDS]
    observed_df = typed.observe(
        observation,
        F.count("*").alias("records"),
        F.count_if(has_required_fields).alias("fillable"),
        *non_null_counts,
    )
    materialized_df = scratch_table(observed_df, "records")
    counts = observation.get

    # If max_supply is entirely null there is no median to impute, so every record is incomplete.
    has_median = counts[cleaning.IMPUTED_FIELD] > 0
    records_with_ids, fill_value, supply_stats, coverage = run_concurrently(
        materialized_df.sparkSession,
        lambda: assign_ids(materialized_df),
        lambda: cleaning.median_fill_value(materialized_df),
        lambda: skewness_by_measure(materialized_df, [cleaning.IMPUTED_FIELD]).first(),
        lambda: time_coverage(materialized_df, has_required_fields & F.lit(has_median)),
    )
    record_count = counts["records"]
    return records_with_ids, SilverReport(
        records=record_count,
        missing_values={
            name: record_count - counts[name]
            for name in RECORD_FIELDS
            if counts[name] < record_count
        },
        max_supply_skewness=supply_stats.skewness,
        fill_advice=supply_stats.advice,
        fill_value=fill_value,
        rows_dropped=record_count - (counts["fillable"] if has_median else 0),
        times=coverage,
    )


def _require_fields(documents: DataFrame, fields: list[str]) -> None:
    """Raise if a field is absent from every record. An all-null field is bad data; an absent one is schema drift."""
    present_fields = (
        field_census(documents).where("kept").select("normalized_name").distinct()
    )
    missing_fields = set(fields) - {
        row.normalized_name for row in present_fields.collect()
    }
    if missing_fields:
        raise MissingFieldError(
            f"No bronze record has the field(s) {', '.join(sorted(missing_fields))}"
        )


def _write_silver_run(
    typed: DataFrame, report: SilverReport, table: RunTable, run_time: datetime
) -> SilverReport:
    table.write(
        cleaning.to_stored_run(typed, report.fill_value, run_time),
        as_utc(run_time).date(),
    )
    logger.info("%s", report)
    return report
