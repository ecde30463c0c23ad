"""Replay raw history to backfill past silver runs and measure drift in their fill value."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.instants import SECONDS_PER_DAY, folder_date, utc_date
from quotelake.operators.frames import named
from quotelake.operators.guards import require_non_empty
from quotelake.operators.parallel import run_concurrently
from quotelake.operators.quantiles import cumulative_medians, exact_medians
from quotelake.operators.scratch import checkpoint
from quotelake.silver.cleaning import IMPUTED_FIELD, to_stored_run, cast_records
from quotelake.silver.stage import parse_records_with_ids
from quotelake.sources.run_table import RunTable


def backfill(typed: DataFrame, table: RunTable, run_dates: Sequence[date]) -> None:
    """Rebuild each given run from the typed records ingested on or before its date, imputing with their median.

    Other runs are not modified. Records are parsed once, and all medians are computed in the same passes.
    """
    if not run_dates:
        return
    as_of_filters = {
        day: F.col("ingestion_time") <= F.lit(datetime.combine(day, time.max, UTC))
        for day in run_dates
    }
    typed = checkpoint(typed.where(as_of_filters[max(run_dates)]))
    supply_cols = {
        day.isoformat(): F.when(condition, F.col(IMPUTED_FIELD))
        for day, condition in as_of_filters.items()
    }
    medians = exact_medians(typed.select(*named(supply_cols)), list(supply_cols))
    fill_values = {row.measure: row.median for row in medians.collect()}

    def rebuild_run(day: date) -> None:
        run_time = datetime.combine(day, time.min, UTC)
        table.write(
            to_stored_run(
                typed.where(as_of_filters[day]), fill_values[day.isoformat()], run_time
            ),
            day,
        )

    run_concurrently(table.spark, *[partial(rebuild_run, day) for day in as_of_filters])


def backfill_from_bronze(
    documents: DataFrame, table: RunTable, run_dates: Sequence[date]
) -> None:
    """Run :func:`backfill` on bronze documents. A null ingestion time falls back to the source directory's date."""
    fallback_time = F.timestamp_seconds(
        F.unix_date(folder_date("src_file")).cast("long") * SECONDS_PER_DAY
    )
    typed = parse_records_with_ids(require_non_empty(documents, "bronze documents"))
    backfill(
        typed.withColumn("ingestion_time", F.coalesce("ingestion_time", fallback_time)),
        table,
        run_dates,
    )


def fill_value_drift(raw: DataFrame) -> DataFrame:
    """Return the cumulative median ``max_supply`` per ingestion date.

    ``refilled_records`` counts the older records whose imputed value changes in that date's run.
    """
    typed = cast_records(raw, [IMPUTED_FIELD])
    counts = checkpoint(
        typed.groupBy(
            utc_date("ingestion_time").alias("run_date"), IMPUTED_FIELD
        ).count()
    )

    # The daily aggregate has one row per day, so it is small enough for unpartitioned windows and a broadcast join.
    window = Window.orderBy("run_date")
    non_null_count = F.sum(
        F.when(F.col(IMPUTED_FIELD).isNotNull(), F.col("count")).otherwise(0)
    )
    daily = checkpoint(
        counts.groupBy("run_date")
        .agg(
            non_null_count.alias("values"),
            (F.sum("count") - non_null_count).alias("missing"),
        )
        .select(
            "run_date",
            F.row_number().over(window).alias("day"),
            F.sum("values").over(window).alias("value_count"),
            (F.sum("missing").over(window) - F.col("missing")).alias("missing_before"),
        )
    )
    medians = cumulative_medians(
        counts.join(F.broadcast(daily), "run_date"), IMPUTED_FIELD, "day", daily.count()
    )

    median_changed = ~F.col("median").eqNullSafe(F.lag("median").over(window))
    return daily.join(medians, "day", "left").select(
        "run_date",
        "value_count",
        "median",
        F.when(median_changed, F.col("missing_before"))
        .otherwise(0)
        .alias("refilled_records"),
    )
