"""DuckDB reference queries for testing the streaming jobs' output after all available data is processed."""

from quotelake.analytics.sql import PRICES_CTE
from quotelake.functions.sql import render_per_column, key, strip
from quotelake.gold.sql import LATEST_ASSETS_CTE
from quotelake.schemas import MEASURES
from quotelake.silver.sql import (
    BRONZE_RECORDS_CTE,
    FIELDS,
    TRUNCATE_RANK,
    HAS_REQUIRED_FIELDS,
    IDENTIFIED_CTE,
    MARKET_RECORDS_CTE,
    QUOTES_CTE,
    UNION_BRONZE_BATCHES,
)

INCREMENTAL_BRONZE = UNION_BRONZE_BATCHES

STREAM_WAREHOUSE_LOAD = f"""WITH {BRONZE_RECORDS_CTE}, complete AS (
    SELECT * REPLACE ({key("id")} AS id, {key("symbol")} AS symbol, {strip("name")} AS name, {TRUNCATE_RANK})
    FROM typed WHERE {HAS_REQUIRED_FIELDS})
SELECT id, symbol, name, last_updated AS timestamp, {render_per_column("#", MEASURES)} FROM complete
QUALIFY row_number() OVER (PARTITION BY id, last_updated ORDER BY src_file DESC, src_pos DESC) = 1"""

STREAM_QUALITY_MONITOR = f"""WITH {MARKET_RECORDS_CTE}
SELECT time_bucket(INTERVAL 1 HOUR, ingestion_time, 'UTC') AS window_start, count(*) AS records,
    count(*) FILTER (NOT ({HAS_REQUIRED_FIELDS})) AS incomplete, count(*) - count(max_supply) AS missing_max_supply,
    count(*) FILTER (last_updated < ingestion_time - INTERVAL 24 HOUR) AS late,
    count(*) FILTER (last_updated > ingestion_time) AS future
FROM typed GROUP BY window_start"""

STREAM_DEDUPE_SNAPSHOTS = f"""WITH {QUOTES_CTE}
SELECT DISTINCT id, last_updated, {render_per_column("#", (name for name in MEASURES if name != "max_supply"))} FROM quotes"""

STREAM_LATEST_QUOTE = f"""WITH {QUOTES_CTE}
SELECT {FIELDS}, row_id FROM quotes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, row_id DESC) = 1"""

STREAM_DAILY_CANDLES = f"""WITH {PRICES_CTE}
SELECT id, date, first(current_price ORDER BY last_updated) AS open_price, max(current_price) AS high_price,
    min(current_price) AS low_price, last(current_price ORDER BY last_updated) AS close_price, count(*) AS snapshots
FROM prices GROUP BY id, date"""

STREAM_FACT_LOOKUP = f"""WITH {IDENTIFIED_CTE}, {LATEST_ASSETS_CTE}
SELECT row_id, id, last_updated, current_price, min(crypto_key) AS crypto_key,
    if(count(crypto_key) > 0, 'resolved', 'orphan') AS status
FROM identified LEFT JOIN newest_assets USING (id, symbol, name) GROUP BY row_id, id, last_updated, current_price"""
