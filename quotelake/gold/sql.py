"""Reference DuckDB SQL used to test the gold queries. Names ending in ``_CTE`` are shared building blocks."""

from quotelake.functions.sql import calendar, render_per_column, key, strip
from quotelake.schemas import FACT_COLUMNS, MEASURES
from quotelake.silver.sql import (
    BRONZE_RECORDS_CTE,
    FIELDS,
    IDENTIFIED_CTE,
    QUALIFY_LATEST_SNAPSHOT,
    MARKET_RECORDS_CTE,
)

_FACT_COLUMNS = render_per_column("#", FACT_COLUMNS)

DROP_NULL_KEYS = """SELECT * FROM silver_snapshots
WHERE id IS NOT NULL AND symbol IS NOT NULL AND name IS NOT NULL AND last_updated IS NOT NULL"""

_BUILD_CTE = f"""{IDENTIFIED_CTE},
assets AS (
    SELECT id, symbol, name, min(row_id) AS first_row, row_number() OVER (ORDER BY min(row_id)) AS crypto_key
    FROM identified GROUP BY id, symbol, name),
instants AS (
    SELECT last_updated, min(row_id) AS first_row, row_number() OVER (ORDER BY min(row_id)) AS date_key
    FROM identified GROUP BY last_updated),
candidates AS (
    SELECT * REPLACE ({key("id")} AS id, {key("symbol")} AS symbol)
    FROM (SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM ({DROP_NULL_KEYS}) GROUP BY ALL)),
resolved AS (FROM candidates LEFT JOIN assets USING (id, symbol, name) LEFT JOIN instants USING (last_updated)),
facts AS (FROM resolved WHERE crypto_key IS NOT NULL AND date_key IS NOT NULL)"""

RUNS_CTE = """complete_runs AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date DESC) AS age FROM (
        SELECT run_date FROM gold_facts
        INTERSECT SELECT run_date FROM gold_dim_crypto
        INTERSECT SELECT run_date FROM gold_dim_date)),
latest_run AS (SELECT run_date FROM complete_runs WHERE age = 1),
latest_assets AS (FROM gold_dim_crypto JOIN latest_run USING (run_date)),
latest_instants AS (FROM gold_dim_date JOIN latest_run USING (run_date)),
latest_facts AS (FROM gold_facts JOIN latest_run USING (run_date)),
run_snapshots AS (
    FROM gold_facts JOIN gold_dim_crypto USING (run_date, crypto_key) JOIN gold_dim_date USING (run_date, date_key)
        JOIN complete_runs USING (run_date)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY run_date, id, timestamp)),
snapshots AS (FROM run_snapshots WHERE age = 1)"""

GOLD_STAR = f"WITH {_BUILD_CTE} SELECT {_FACT_COLUMNS}, id, symbol, name, last_updated AS timestamp FROM facts"

DIM_CRYPTO = f"WITH {_BUILD_CTE} SELECT id, symbol, name, crypto_key FROM assets"

DIM_DATE = f"WITH {_BUILD_CTE} SELECT last_updated AS timestamp, {calendar('last_updated')}, date_key FROM instants"

FACT_SNAPSHOT_LOSSLESS = f"""WITH {_BUILD_CTE}
SELECT {_FACT_COLUMNS} FROM identified JOIN assets USING (id, symbol, name) JOIN instants USING (last_updated)
QUALIFY row_number() OVER (PARTITION BY id, last_updated ORDER BY run_date DESC, row_id DESC) = 1"""

DOCUMENTED_STAR = f"""WITH {IDENTIFIED_CTE}
SELECT id AS coin_id, last_updated AS collected_at, date AS date_id, current_price, high_24h, low_24h, total_volume,
    market_cap, price_change_24h, price_change_percentage_24h,
    {render_per_column("first(#) OVER (PARTITION BY id ORDER BY last_updated DESC) AS #", ["name", "symbol", "market_cap_rank"])},
    {render_per_column("#(date)::INT AS #", ["year", "month", "week", "day"])}
FROM (FROM identified {QUALIFY_LATEST_SNAPSHOT})"""

LATEST_ASSETS_CTE = (
    "newest_assets AS (FROM gold_dim_crypto QUALIFY run_date = max(run_date) OVER ())"
)

DIM_CRYPTO_UPSERT = f"""WITH {_BUILD_CTE}, {LATEST_ASSETS_CTE}
SELECT crypto_key, id, symbol, name, false AS is_new FROM newest_assets
UNION ALL
SELECT (SELECT coalesce(max(crypto_key), 0) FROM newest_assets) + row_number() OVER (ORDER BY first_row),
    id, symbol, name, true
FROM assets ANTI JOIN newest_assets USING (id, symbol, name)"""

ORPHAN_KEY_AUDIT = f"""WITH {_BUILD_CTE}
SELECT run_date, count(*) AS checked_rows, count(*) - count(crypto_key) AS null_crypto_key,
    count(*) - count(date_key) AS null_date_key, count(crypto_key + date_key) AS fact_rows
FROM resolved GROUP BY run_date"""

STAGE_SHAPES = f"""WITH {MARKET_RECORDS_CTE}, gold_input AS (SELECT DISTINCT {FIELDS} FROM uncut)
SELECT 'raw' AS stage, count(*) AS row_count, 15 AS column_count FROM raw
UNION ALL SELECT 'silver', count(*), 25 FROM cleaned
UNION ALL SELECT 'gold_input', count(*), 25 FROM gold_input
UNION ALL SELECT 'dim_crypto', count(DISTINCT ({key("id")}, {key("symbol")}, {strip("name")})), 4 FROM gold_input
UNION ALL SELECT 'dim_date', count(DISTINCT last_updated), 10 FROM gold_input
UNION ALL SELECT 'fact_crypto_snapshot', count(*), 13 FROM gold_input WHERE name = {strip("name")}"""

BRONZE_TO_GOLD_TRACE = f"""WITH {BRONZE_RECORDS_CTE},
numbered AS (SELECT *, row_number() OVER (ORDER BY src_file, src_pos) AS n FROM uncut),
firsts AS (
    SELECT *, min(n) OVER (PARTITION BY {FIELDS}) AS first_copy, min(n) OVER (PARTITION BY last_updated) AS first_time,
        min(n) OVER (PARTITION BY {key("id")}, {key("symbol")}, {strip("name")}) AS first_asset
    FROM numbered)
SELECT src_file, src_pos,
    CASE WHEN n > first_copy THEN 'repeat' WHEN name <> {strip("name")} THEN 'orphan' ELSE 'fact' END AS fate,
    dense_rank() OVER (ORDER BY first_asset) AS crypto_key, dense_rank() OVER (ORDER BY first_time) AS date_key
FROM firsts
UNION ALL SELECT src_file, src_pos, 'incomplete', NULL, NULL FROM typed ANTI JOIN uncut USING (src_file, src_pos)"""

GOLD_LATEST_SCAN = f"""WITH {RUNS_CTE}
SELECT run_date, coalesce(assets.n, 0) AS dim_crypto_rows, coalesce(instants.n, 0) AS dim_date_rows,
    coalesce(facts.n, 0) AS fact_rows, age IS NOT NULL AS complete, coalesce(age = 1, false) AS chosen
FROM (SELECT run_date, count(*) AS n FROM gold_dim_crypto GROUP BY run_date) assets
FULL JOIN (SELECT run_date, count(*) AS n FROM gold_dim_date GROUP BY run_date) instants USING (run_date)
FULL JOIN (SELECT run_date, count(*) AS n FROM gold_facts GROUP BY run_date) facts USING (run_date)
LEFT JOIN complete_runs USING (run_date)"""


def _unmatched_count_sql(left_table: str, right_table: str, join_key: str) -> str:
    return f"""(SELECT count(*) FROM {left_table} t ANTI JOIN {right_table} USING (run_date, {join_key})
        WHERE t.run_date = r.run_date)"""


GOLD_INTEGRITY_CHECK = f"""
SELECT run_date, fact_rows,
    {_unmatched_count_sql("gold_facts", "gold_dim_crypto", "crypto_key")} AS unknown_crypto_key,
    {_unmatched_count_sql("gold_facts", "gold_dim_date", "date_key")} AS unknown_date_key,
    fact_rows - (SELECT count(DISTINCT (crypto_key, date_key)) FROM gold_facts WHERE run_date = r.run_date)
        AS repeated_facts,
    {_unmatched_count_sql("gold_dim_crypto", "gold_facts", "crypto_key")} AS unused_assets,
    {_unmatched_count_sql("gold_dim_date", "gold_facts", "date_key")} AS unused_instants
FROM ({GOLD_LATEST_SCAN}) r"""

GOLD_KEY_DRIFT = """
SELECT id, symbol, name, min(crypto_key) FILTER (age = 2) AS old_key, min(crypto_key) FILTER (age = 1) AS new_key,
    CASE WHEN old_key IS NULL THEN 'added' WHEN new_key IS NULL THEN 'removed'
        WHEN old_key = new_key THEN 'stable' ELSE 'moved' END AS status
FROM (SELECT *, dense_rank() OVER (ORDER BY run_date DESC) AS age FROM gold_dim_crypto)
WHERE age <= 2 GROUP BY id, symbol, name"""

_REVISED = render_per_column(
    "older.# IS DISTINCT FROM newer.#",
    (name for name in MEASURES if name != "max_supply"),
    " OR ",
)

GOLD_RUN_DIFF = f"""WITH {RUNS_CTE}, changes AS (
    SELECT id, CASE WHEN older.row_id IS NULL THEN 'added' WHEN newer.row_id IS NULL THEN 'removed'
        WHEN {_REVISED} THEN 'revised'
        WHEN older.max_supply IS DISTINCT FROM newer.max_supply THEN 'refilled' ELSE 'unchanged' END AS change
    FROM (FROM run_snapshots WHERE age = 2) older FULL JOIN snapshots newer USING (id, timestamp))
SELECT id, {render_per_column("count(*) FILTER (change = '#') AS #", ["added", "removed", "revised", "refilled", "unchanged"])}
FROM changes GROUP BY id"""

TABLE_PREVIEW = f"""WITH {RUNS_CTE}
SELECT 'dim_date' AS table_name, (row_number() OVER (ORDER BY date_key))::INT AS position, date_key, timestamp, date
FROM latest_instants QUALIFY position <= 5
UNION ALL BY NAME
SELECT 'fact_crypto_snapshot' AS table_name, (row_number() OVER (ORDER BY row_id))::INT AS position, date_key,
    crypto_key, current_price, market_cap, total_volume
FROM latest_facts QUALIFY position <= 5"""

NORMALIZE_KEYS = (
    f"SELECT row_id, {key('id')} AS id, {key('symbol')} AS symbol FROM silver_snapshots"
)

STRIP_NAME = f"SELECT row_id, {strip('s.name')} AS name, s.name <> {strip('s.name')} AS padded FROM silver_snapshots s"

DISTINCT_MEMBERS = f"""WITH {_BUILD_CTE}
SELECT 'dim_crypto' AS dimension, id, symbol, name, first_row FROM assets
UNION ALL BY NAME SELECT 'dim_date' AS dimension, last_updated AS timestamp, first_row FROM instants"""

SURROGATE_KEYS = f"""WITH {_BUILD_CTE}
SELECT 'dim_crypto' AS dimension, id, symbol, name, crypto_key AS member_key FROM assets
UNION ALL BY NAME SELECT 'dim_date' AS dimension, last_updated AS timestamp, date_key AS member_key FROM instants"""

LOOKUP_CRYPTO_KEY = (
    f"WITH {_BUILD_CTE} SELECT row_id, id, symbol, name, crypto_key FROM resolved"
)

LOOKUP_DATE_KEY = (
    f"WITH {_BUILD_CTE} SELECT row_id, last_updated, date_key FROM resolved"
)

DROP_ORPHAN_FACTS = f"""WITH {_BUILD_CTE}
SELECT row_id, run_date, id, symbol, name, last_updated, crypto_key, date_key FROM facts"""

PROJECT_FACT_COLUMNS = f"WITH {_BUILD_CTE} SELECT {_FACT_COLUMNS}, row_id FROM facts"

FACT_SNAPSHOT = f"WITH {_BUILD_CTE} SELECT {_FACT_COLUMNS} FROM facts"

GOLD_PARQUET_SINK = f"""WITH {_BUILD_CTE}
SELECT DATE '2025-02-14' AS run_date, (SELECT count(*) FROM assets) AS dim_crypto_rows,
    (SELECT count(*) FROM instants) AS dim_date_rows, count(*) AS fact_rows,
    count(*) > 0 AS complete, count(*) > 0 AS chosen
FROM facts HAVING EXISTS (FROM assets)"""
