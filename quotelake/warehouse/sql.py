"""DuckDB reference queries for testing the warehouse jobs' output."""

from quotelake.functions.sql import render_per_column
from quotelake.gold.sql import RUNS_CTE
from quotelake.schemas import CALENDAR_COLUMNS, FACT_COLUMNS, IDENTITY_COLUMNS, MEASURES
from quotelake.silver.sql import IDENTIFIED_CTE, QUALIFY_LATEST_SNAPSHOT

_SOURCES = {
    "DIM_CRYPTO": ("latest_assets", ["crypto_key", *IDENTITY_COLUMNS]),
    "DIM_DATE": ("latest_instants", ["date_key", *CALENDAR_COLUMNS]),
    "FACT_CRYPTO_SNAPSHOT": ("latest_facts", FACT_COLUMNS),
}


def _build_loaded_table_sql(table: str) -> str:
    source, columns = _SOURCES[table]
    return f"WITH {RUNS_CTE} SELECT {render_per_column('# AS #', map(str.upper, columns))} FROM {source}"


WAREHOUSE_PUBLISH = f"""WITH {RUNS_CTE}
SELECT 'DIM_CRYPTO' AS table_name, run_date, count(*) AS source_rows, count(*) AS loaded_rows, 4 AS column_count,
    count(DISTINCT crypto_key) AS distinct_keys, NULL AS date_count
FROM latest_assets GROUP BY run_date
UNION ALL
SELECT 'DIM_DATE', run_date, count(*), count(*), 9, count(DISTINCT date_key), count(DISTINCT date)
FROM latest_instants GROUP BY run_date
UNION ALL
SELECT 'FACT_CRYPTO_SNAPSHOT', run_date, count(*), count(*), 13, count(DISTINCT (crypto_key, date_key)), NULL
FROM latest_facts GROUP BY run_date"""

WAREHOUSE_DISTINCT_DATES = f"""WITH {RUNS_CTE}
SELECT date, count(*) AS date_keys, (row_number() OVER (ORDER BY date))::INT AS position
FROM latest_instants GROUP BY date"""

WAREHOUSE_INCREMENTAL_LOAD = f"""WITH {RUNS_CTE}, {IDENTIFIED_CTE},
stored AS (FROM latest_facts JOIN latest_assets USING (crypto_key) JOIN latest_instants USING (date_key)),
offered AS (SELECT *, last_updated AS timestamp FROM identified {QUALIFY_LATEST_SNAPSHOT})
SELECT id, symbol, name, timestamp, {render_per_column("#", MEASURES)}, false AS appended FROM stored
UNION ALL
SELECT id, symbol, name, timestamp, {render_per_column("#", MEASURES)}, true FROM offered ANTI JOIN stored USING (id, timestamp)"""

UPPERCASE_COLUMNS = _build_loaded_table_sql("DIM_CRYPTO")

CONFORM_DIM_DATE = _build_loaded_table_sql("DIM_DATE")

WAREHOUSE_LOAD_TABLE = _build_loaded_table_sql("DIM_CRYPTO")

WAREHOUSE_FULL_REFRESH = _build_loaded_table_sql("FACT_CRYPTO_SNAPSHOT")

WAREHOUSE_CREATE_TABLES = f"WITH {RUNS_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column.upper()}' AS column_name,
        replace(replace(lower(typeof(min({column}))), 'varchar', 'string'), 'integer', 'int') AS data_type,
        count({column}) AS source_values
    FROM {source}"""
    for table, (source, columns) in _SOURCES.items()
    for column in columns
)

WAREHOUSE_ROW_COUNTS = f"WITH {RUNS_CTE} " + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {source}"
    for table, (source, _) in _SOURCES.items()
)
