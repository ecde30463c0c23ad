"""Profile typed records before cleaning, and the distributions and time coverage of silver rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.instants import utc_date, utc_hour, utc_minute
from quotelake.functions.statistics import sum_or_zero
from quotelake.operators.frames import aggregate_each, named
from quotelake.operators.ordering import OrderedGroups, row_number
from quotelake.operators.quantiles import approximate_quantiles
from quotelake.operators.scratch import checkpoint
from quotelake.schemas import CALENDAR_COLUMNS, MEASURES, RECORD_FIELDS
from quotelake.silver.cleaning import IMPUTED_FIELD, is_complete_after_fill

# Above this absolute skewness, the mean is too far from typical values to use for imputation.
SKEWNESS_LIMIT = 1.0
SAFE_EXPONENT = 30
PERCENTILES = (1, 25, 50, 75, 99)
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14


@dataclass(frozen=True)
class TimeCoverage:
    """Quote timestamp statistics for all records, and the UTC dates, hours and minutes of those that pass cleaning."""

    first_quote: datetime | None
    last_quote: datetime | None
    distinct_quotes: int
    dates: list[date]
    hours: list[int]
    minutes: list[int]
    slots: int
    """Number of distinct (date, hour, minute) combinations."""


def time_coverage(typed: DataFrame, is_valid: Column) -> TimeCoverage:
    """Compute time coverage in one pass by aggregating records by timestamp and then by minute."""
    ts = F.col("last_updated")
    timestamps = (
        typed.where(ts.isNotNull()).groupBy(ts).agg(F.max(is_valid).alias("kept"))
    )
    time_parts = {
        "dates": utc_date(ts),
        "hours": utc_hour(ts),
        "minutes": utc_minute(ts),
    }
    slots = timestamps.groupBy(*named(time_parts)).agg(
        *named(
            {
                "first": F.min(ts),
                "last": F.max(ts),
                "instants": F.count("*"),
                "kept": F.max("kept"),
            }
        )
    )
    metrics = {
        "first_quote": F.min("first"),
        "last_quote": F.max("last"),
        "distinct_quotes": sum_or_zero("instants"),
        **{
            name: F.sort_array(F.collect_set(F.when(F.col("kept"), F.col(name))))
            for name in time_parts
        },
        "slots": F.count_if("kept"),
    }
    return TimeCoverage(**slots.agg(*named(metrics)).toArrow().to_pylist()[0])


def missing_values(typed: DataFrame) -> DataFrame:
    """Return ``column_name`` and ``missing_count`` for each silver column with at least one null."""
    sources = {name: name for name in RECORD_FIELDS} | dict.fromkeys(
        ["timestamp", *CALENDAR_COLUMNS], "last_updated"
    )
    null_counts = {
        name: {"missing_count": F.count("*") - F.count(source)}
        for name, source in sources.items()
    }
    return aggregate_each(typed, "column_name", null_counts).where(
        F.col("missing_count") > 0
    )


def quote_time_range(typed: DataFrame) -> DataFrame:
    """Return one row with the minimum, maximum, distinct count and null count of the quote timestamp."""
    timestamp_counts = typed.groupBy("last_updated").count()
    return timestamp_counts.agg(
        F.min("last_updated").alias("min_timestamp"),
        F.max("last_updated").alias("max_timestamp"),
        F.count("last_updated").alias("distinct_timestamps"),
        _count_records_where(F.col("last_updated").isNull()).alias(
            "missing_timestamps"
        ),
    )


def skewness_by_measure(
    typed: DataFrame, measures: Sequence[str] = tuple(MEASURES)
) -> DataFrame:
    """Return each measure's ``value_count``, bias-corrected ``skewness`` and imputation ``advice`` (median or mean).

    Skewness is null for fewer than three values and 0 if all are equal. Cleaning uses the median regardless of advice.
    """
    moments = checkpoint(_compute_moments(typed, measures))
    # Spark's skewness uses sixth powers, so one extreme outlier can make it 0. Rescaling does not change skewness.
    out_of_range = moments.where(
        ~F.log10("magnitude").between(-SAFE_EXPONENT, SAFE_EXPONENT)
    ).collect()
    if out_of_range:
        rescaled = {
            row.measure: F.col(row.measure) / row.magnitude for row in out_of_range
        }
        moments = _compute_moments(typed.withColumns(rescaled), measures)

    n = F.col("value_count").cast("double")
    sample_skewness = F.col("population_skewness") * F.sqrt(n * (n - 1)) / (n - 2)
    skewness = F.when(
        n >= 3,
        F.when(F.col("lowest") < F.col("highest"), sample_skewness).otherwise(0.0),
    )
    strategy = F.when(F.abs(skewness) > SKEWNESS_LIMIT, "median").otherwise("mean")
    return moments.select(
        "measure", "value_count", skewness.alias("skewness"), strategy.alias("advice")
    )


def summarize_cleaning(typed: DataFrame, fill_value: float | None) -> DataFrame:
    """Return one row counting the records dropped, retained and imputed when cleaning with ``fill_value``."""
    return (
        typed.groupBy(
            is_complete_after_fill(fill_value).alias("remains"),
            F.col(IMPUTED_FIELD).isNull().alias("filled"),
        )
        .count()
        .agg(
            _count_records_where(F.lit(True)).alias("rows_before"),
            _count_records_where(~F.col("remains")).alias("rows_dropped"),
            _count_records_where(F.col("remains")).alias("rows_remaining"),
            _count_records_where(F.col("remains") & F.col("filled")).alias(
                "rows_filled"
            ),
            F.lit(fill_value).cast("double").alias("fill_value"),
        )
    )


def measure_percentiles(
    silver: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of every measure in one pass."""
    quantiles = approximate_quantiles(
        silver, MEASURES, [percentile / 100 for percentile in percentiles]
    )
    return quantiles.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percentile")
    ).select(
        "measure",
        "percentile",
        "value_count",
        F.get("quantiles", "index").alias("value"),
    )


def dimension_growth(quotes: DataFrame) -> DataFrame:
    """Estimate per-run and cumulative distinct counts of assets and timestamps.

    ``quotes`` must have normalised IDs. Cumulative counts merge one HLL sketch per run, so history is scanned once.
    """
    sketches = quotes.groupBy("run_date").agg(
        F.count("*").alias("row_count"),
        # Hash the ID because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("id"), HLL_PRECISION).alias("assets"),
        F.hll_sketch_agg(F.unix_micros("last_updated"), HLL_PRECISION).alias(
            "instants"
        ),
    )
    sketch_cols = ("assets", "instants")
    # An unpartitioned window is safe here because there is only one row per daily run.
    window = Window.orderBy("run_date")
    return sketches.select(
        "run_date",
        "row_count",
        *[F.hll_sketch_estimate(name).alias(name) for name in sketch_cols],
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name).over(window)).alias(
                f"{name}_to_date"
            )
            for name in sketch_cols
        ],
    )


def calendar_coverage(silver: DataFrame) -> DataFrame:
    """Count the distinct dates, hours of the day and minutes of the hour in each run's quote timestamps."""
    # Hours and minutes each fit in a 64-bit mask, which avoids two distinct aggregations.
    daily_masks = silver.groupBy(
        "run_date", utc_date("last_updated").alias("date")
    ).agg(
        F.bit_or(_bit_mask(utc_hour("last_updated"))).alias("hours"),
        F.bit_or(_bit_mask(utc_minute("last_updated"))).alias("minutes"),
    )
    return daily_masks.groupBy("run_date").agg(
        F.count("date").alias("distinct_dates"),
        *[
            F.coalesce(F.bit_count(F.bit_or(unit)), F.lit(0))
            .cast("long")
            .alias(f"distinct_{unit}")
            for unit in ("hours", "minutes")
        ],
    )


def time_slots(silver: DataFrame) -> DataFrame:
    """Return the distinct (date, hour, minute) slots that contain a quote, numbered by time of day and then date."""
    by_hour = OrderedGroups.sliced_by(
        _distinct_slots(silver), F.col("hour"), 24, ["hour", "minute", "date"]
    )
    return by_hour.add(position=row_number()).to_frame()


def calendar_values(silver: DataFrame) -> DataFrame:
    """Return the distinct dates, hours and minutes as strings, numbered chronologically within each unit."""
    sort_keys = {
        "date": F.unix_date("date"),
        "hour": F.col("hour"),
        "minute": F.col("minute"),
    }
    unit_structs = [
        F.struct(
            *named(
                {
                    "unit": F.lit(unit),
                    "sort_key": sort_key,
                    "value": F.col(unit).cast("string"),
                }
            )
        )
        for unit, sort_key in sort_keys.items()
    ]
    distinct_values = (
        _distinct_slots(silver).select(F.inline(F.array(*unit_structs))).distinct()
    )
    position = F.row_number().over(Window.partitionBy("unit").orderBy("sort_key"))
    return distinct_values.select("unit", position.alias("position"), "value")


def _compute_moments(typed: DataFrame, measures: Sequence[str]) -> DataFrame:
    agg_funcs = {
        "value_count": F.count,
        "population_skewness": F.skewness,
        "lowest": F.min,
        "highest": F.max,
    }
    aggregates = {
        name: {metric: func(name) for metric, func in agg_funcs.items()}
        for name in measures
    }
    magnitude = F.greatest(F.abs("lowest"), F.abs("highest"))
    return aggregate_each(typed, "measure", aggregates).withColumn(
        "magnitude", magnitude
    )


def _distinct_slots(silver: DataFrame) -> DataFrame:
    columns = {
        "date": utc_date("last_updated"),
        "hour": utc_hour("last_updated"),
        "minute": utc_minute("last_updated"),
    }
    return (
        silver.where(F.col("last_updated").isNotNull())
        .select(*named(columns))
        .distinct()
    )


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def _count_records_where(condition: Column) -> Column:
    """Sum the ``count`` column over the groups that match ``condition``."""
    return sum_or_zero(F.when(condition, F.col("count")))
