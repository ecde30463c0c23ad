"""DuckDB reference SQL for testing the silver queries. Names ending in ``_CTE`` are reusable CTEs."""

from quotelake.bronze.sql import RAW_RECORDS_CTE, STORED_DOCUMENTS_CTE
from quotelake.functions.sql import (
    calendar,
    render_per_column,
    instant,
    key,
    number,
    strip,
    utc,
)
from quotelake.schemas import CALENDAR_COLUMNS, MEASURES, RECORD_FIELDS

FIELDS = render_per_column("#", RECORD_FIELDS)
TRUNCATE_RANK = "try_cast(trunc(market_cap_rank) AS INT) AS market_cap_rank"
HAS_REQUIRED_FIELDS = render_per_column(
    "# IS NOT NULL", (name for name in RECORD_FIELDS if name != "max_supply"), " AND "
)

_RUN_STAMP = "TIMESTAMPTZ '2025-02-14 00:00:00Z' AS collection_date"
_SILVER_COLUMNS = (
    f"{FIELDS}, last_updated AS timestamp, {calendar('last_updated')}, {_RUN_STAMP}"
)

# The next two CTEs require a preceding CTE named `raw`.
TYPED_CTE = f"""typed AS (
    SELECT * REPLACE ({render_per_column(number("#") + " AS #", MEASURES)}, {instant("last_updated")} AS last_updated) FROM raw)"""

CLEANED_CTE = f"""{TYPED_CTE}, filled AS (
    SELECT * REPLACE (coalesce(max_supply, median(max_supply) OVER ()) AS max_supply) FROM typed),
uncut AS (FROM filled WHERE {HAS_REQUIRED_FIELDS} AND max_supply IS NOT NULL),
cleaned AS (SELECT * REPLACE ({TRUNCATE_RANK}) FROM uncut)"""

MARKET_RECORDS_CTE = f"raw AS (FROM market_records), {CLEANED_CTE}"
BRONZE_RECORDS_CTE = f"{STORED_DOCUMENTS_CTE}, {RAW_RECORDS_CTE}, {CLEANED_CTE}"

QUOTES_CTE = f"""quotes AS (
    SELECT * REPLACE ({key("id")} AS id), {utc("last_updated")}::DATE AS date
    FROM silver_snapshots WHERE id IS NOT NULL AND last_updated IS NOT NULL)"""

IDENTIFIED_CTE = f"""{QUOTES_CTE}, identified AS (
    SELECT * REPLACE ({key("symbol")} AS symbol, {strip("name")} AS name)
    FROM quotes WHERE symbol IS NOT NULL AND name IS NOT NULL)"""

QUALIFY_LATEST_SNAPSHOT = (
    "QUALIFY row_id = max(row_id) OVER (PARTITION BY id, last_updated)"
)

_SLOTS_CTE = (
    f"slots AS (SELECT run_date, {calendar('last_updated')} FROM silver_snapshots)"
)

SILVER_STAGE = f"WITH {BRONZE_RECORDS_CTE} SELECT src_file, src_pos, {_SILVER_COLUMNS} FROM cleaned"

SILVER_RUN_REPORT = f"""WITH {BRONZE_RECORDS_CTE}
SELECT documents, unreadable_documents, rows_before, min_timestamp, max_timestamp, distinct_timestamps, fill_value,
    skewness, rows_before - rows_remaining AS rows_dropped, remaining.*
FROM (SELECT count(*) AS documents, count(*) - count(document) AS unreadable_documents FROM documents),
    (SELECT count(*) AS rows_before, min(last_updated) AS min_timestamp, max(last_updated) AS max_timestamp,
        count(DISTINCT last_updated) AS distinct_timestamps, median(max_supply) AS fill_value,
        if(count(max_supply) >= 3, coalesce(skewness(max_supply), 0), NULL) AS skewness
    FROM typed),
    (SELECT count(*) AS rows_remaining, count(DISTINCT date) AS distinct_dates, count(DISTINCT hour) AS distinct_hours,
        count(DISTINCT minute) AS distinct_minutes, count(DISTINCT (date, hour, minute)) AS time_slots
    FROM (SELECT {calendar("last_updated")} FROM cleaned)) remaining"""

SILVER_SNAPSHOT = (
    f"WITH {MARKET_RECORDS_CTE} SELECT record_id, {_SILVER_COLUMNS} FROM cleaned"
)

SILVER_BACKFILL = " UNION ALL ".join(
    f"""(WITH raw AS (FROM market_records WHERE {utc("ingestion_time")}::DATE <= '{run_date}'), {CLEANED_CTE}
    SELECT DATE '{run_date}' AS run_date, record_id, {FIELDS} FROM cleaned)"""
    for run_date in ("2024-11-30", "2024-12-31", "2025-01-31")
)

SILVER_UPSERT = f"""WITH {MARKET_RECORDS_CTE}, {QUOTES_CTE}, candidates AS (
    SELECT {FIELDS}, false AS is_record, row_id AS position FROM quotes
    UNION ALL BY NAME
    SELECT * REPLACE ({key("id")} AS id), true AS is_record, record_id AS position FROM cleaned)
SELECT id, last_updated, current_price, market_cap, total_volume, max_supply,
    CASE WHEN NOT is_record THEN 'kept' WHEN bool_and(is_record) OVER snapshot THEN 'inserted'
        ELSE 'updated' END AS action
FROM candidates
WINDOW snapshot AS (PARTITION BY id, last_updated)
QUALIFY row_number() OVER (snapshot ORDER BY is_record DESC, position DESC) = 1"""

SILVER_QUARANTINE = f"""WITH {MARKET_RECORDS_CTE}
SELECT record_id, raw.id,
    concat_ws(',', {render_per_column("if(filled.# IS NULL AND raw.# IS NULL, '#', NULL)", RECORD_FIELDS)}) AS null_fields,
    concat_ws(',', {render_per_column("if(filled.# IS NULL AND raw.# IS NOT NULL, '#', NULL)", RECORD_FIELDS)}) AS malformed_fields,
    {render_per_column("(filled.# IS NULL)::INT", RECORD_FIELDS, " + ")} AS fault_count
FROM raw JOIN filled USING (record_id) ANTI JOIN cleaned USING (record_id)"""

UNION_SILVER_RUNS = "SELECT * FROM silver_snapshots"

TIMESTAMP_PROFILE = f"""WITH {MARKET_RECORDS_CTE}
SELECT min(last_updated) AS min_timestamp, max(last_updated) AS max_timestamp,
    count(DISTINCT last_updated) AS distinct_timestamps, count(*) - count(last_updated) AS missing_timestamps
FROM typed"""

NULL_PROFILE = f"""WITH {MARKET_RECORDS_CTE}, counts AS (
    SELECT {render_per_column("count(*) - count(#) AS #", [*RECORD_FIELDS, "timestamp", *CALENDAR_COLUMNS])}
    FROM (SELECT *, last_updated AS timestamp, {calendar("last_updated")} FROM typed))
SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE missing_count) WHERE missing_count > 0"""

_SKEWNESS = """
    SELECT '#' AS measure, count(*) AS value_count,
        CASE WHEN count(*) < 3 THEN NULL WHEN min(d) = max(d) THEN 0
            ELSE sqrt(count(*) * (count(*) - 1)) / (count(*) - 2) * avg(d ^ 3) / avg(d ^ 2) ^ 1.5 END AS skewness
    FROM (SELECT # - avg(#) OVER () AS d FROM typed WHERE # IS NOT NULL)"""

IMPUTATION_ADVICE = f"""WITH {MARKET_RECORDS_CTE}
SELECT *, if(abs(skewness) > 1, 'median', 'mean') AS advice FROM ({render_per_column(_SKEWNESS, MEASURES, " UNION ALL ")})"""

CLEANING_SUMMARY = f"""WITH {MARKET_RECORDS_CTE}
SELECT count(*) AS rows_before, count(*) - count(cleaned.id) AS rows_dropped, count(cleaned.id) AS rows_remaining,
    count(cleaned.id) FILTER (typed.max_supply IS NULL) AS rows_filled, median(typed.max_supply) AS fill_value
FROM typed LEFT JOIN cleaned USING (record_id)"""

MEDIAN_DRIFT_BY_DAY = f"""WITH {MARKET_RECORDS_CTE},
supplies AS (SELECT {utc("ingestion_time")}::DATE AS ingested, max_supply FROM typed),
runs AS (
    SELECT run_date, count(max_supply) AS value_count, median(max_supply) AS median,
        count(*) FILTER (max_supply IS NULL AND ingested < run_date) AS missing_before
    FROM (SELECT DISTINCT ingested AS run_date FROM supplies) JOIN supplies ON ingested <= run_date GROUP BY run_date)
SELECT run_date, value_count, median,
    if(median IS DISTINCT FROM lag(median) OVER (ORDER BY run_date), missing_before, 0) AS refilled_records
FROM runs"""

EXACT_MEDIAN = render_per_column(
    "SELECT '#' AS measure, count(#) AS value_count, median(#::DOUBLE) AS median FROM silver_snapshots",
    MEASURES,
    " UNION ALL ",
)

CALENDAR_CARDINALITY = f"""WITH {_SLOTS_CTE}
SELECT run_date, {render_per_column("count(DISTINCT #) AS distinct_#s", ["date", "hour", "minute"])} FROM slots GROUP BY run_date"""

SORTED_DISTINCT_VALUES = f"WITH {_SLOTS_CTE}" + render_per_column(
    """
    SELECT '#' AS unit, (row_number() OVER (ORDER BY #))::INT AS position, #::VARCHAR AS value
    FROM slots WHERE # IS NOT NULL GROUP BY #""",
    ["date", "hour", "minute"],
    " UNION ALL ",
)

DISTINCT_TIME_SLOTS = f"""WITH {_SLOTS_CTE}
SELECT date, hour, minute, row_number() OVER (ORDER BY hour, minute, date) AS position
FROM slots WHERE date IS NOT NULL GROUP BY date, hour, minute"""

DEDUPE_ROWS = "SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM silver_snapshots GROUP BY ALL"

DEDUPE_SNAPSHOTS = f"""WITH {QUOTES_CTE}
SELECT * EXCLUDE (date), count(*) OVER snapshot AS copies FROM quotes
WINDOW snapshot AS (PARTITION BY id, last_updated)
QUALIFY row_number() OVER (snapshot ORDER BY run_date DESC, row_id DESC) = 1"""

SILVER_RUN_OVERLAP = f"""WITH {QUOTES_CTE}
SELECT run_date, count(*) AS row_count, count(DISTINCT snapshot) AS snapshots,
    count(DISTINCT snapshot) FILTER (run_date = first_run) AS new_snapshots,
    count(DISTINCT snapshot) FILTER (run_date > first_run) AS carried_snapshots,
    count(DISTINCT snapshot) FILTER (run_date = first_run AND run_date - date >= 2) AS late_snapshots
FROM (
    SELECT *, (id, last_updated) AS snapshot, min(run_date) OVER (PARTITION BY id, last_updated) AS first_run
    FROM quotes)
GROUP BY run_date"""

QUOTE_CONSISTENCY_CHECKS = """WITH tests AS (
    SELECT run_date, current_price <= 0 AS price_positive, total_volume < 0 AS volume_not_negative,
        low_24h > high_24h AS low_within_high,
        (current_price < low_24h)::INT + (current_price > high_24h)::INT > 0 AS price_within_range,
        current_price > ath AS price_within_ath, circulating_supply > max_supply AS supply_within_max,
        last_updated > collection_date AS quote_not_future
    FROM silver_snapshots)
SELECT run_date, rule, count(fails) AS checked, count(*) FILTER (fails) AS failed
FROM tests UNPIVOT INCLUDE NULLS (fails FOR rule IN (COLUMNS(* EXCLUDE (run_date)))) GROUP BY run_date, rule"""

UNION_BRONZE_BATCHES = (
    f"WITH {BRONZE_RECORDS_CTE} SELECT * REPLACE ({TRUNCATE_RANK}) FROM typed"
)

SOURCE_ORDER = f"""WITH {BRONZE_RECORDS_CTE}
SELECT row_number() OVER (ORDER BY src_file, src_pos) AS record_id, src_file, src_pos FROM records"""

CAST_IDENTITY_STRINGS = "SELECT record_id, id, symbol, name FROM market_records"

COERCE_NUMERIC = f"WITH {MARKET_RECORDS_CTE} SELECT record_id, {render_per_column('#', MEASURES)} FROM typed"

COERCE_TIMESTAMP = (
    f"WITH {MARKET_RECORDS_CTE} SELECT record_id, last_updated FROM typed"
)

CALENDAR_PARTS = f"""WITH {MARKET_RECORDS_CTE}
SELECT record_id, last_updated AS timestamp, {calendar("last_updated")} FROM typed"""

ISO_WEEK = f"SELECT record_id, date, year, isoyear(date)::INT AS iso_year, week FROM ({CALENDAR_PARTS})"

SAMPLE_SKEWNESS = (
    f"WITH {MARKET_RECORDS_CTE} {render_per_column(_SKEWNESS, ['max_supply'])}"
)

IMPUTE_MEDIAN = f"WITH {MARKET_RECORDS_CTE} SELECT record_id, max_supply FROM filled"

DROP_INCOMPLETE_ROWS = (
    f"WITH {MARKET_RECORDS_CTE} SELECT record_id, {FIELDS} FROM cleaned"
)

STAMP_COLLECTION_DATE = (
    f"SELECT record_id, ingestion_time, {_RUN_STAMP} FROM market_records"
)

SILVER_PARQUET_SINK = (
    f"SELECT DATE '2025-02-14' AS run_date, * FROM ({SILVER_SNAPSHOT})"
)

SILVER_PARQUET_SCAN = """
SELECT run_date, count(*) AS row_count, min(last_updated) AS first_quote, max(last_updated) AS last_quote
FROM silver_snapshots GROUP BY run_date"""
