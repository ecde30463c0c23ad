"""DuckDB reference SQL that gives tests the expected results of the daily pipeline queries."""

from quotelake.bronze.sql import CALLS_CTE, LANDED_DOCUMENTS_CTE, RAW_RECORDS_CTE
from quotelake.functions.sql import calendar, render_per_column, key, strip
from quotelake.gold.sql import STAGE_SHAPES
from quotelake.schemas import MEASURES
from quotelake.silver.sql import CLEANED_CTE, FIELDS, TRUNCATE_RANK

MEDALLION_DAILY_RUN = f"""WITH {LANDED_DOCUMENTS_CTE}, {RAW_RECORDS_CTE}, {CLEANED_CTE}
SELECT {key("id")} AS id, {key("symbol")} AS symbol, name, date, hour, minute, {render_per_column("#", MEASURES)}
FROM (SELECT * REPLACE ({TRUNCATE_RANK}), {calendar("last_updated")} FROM (SELECT DISTINCT {FIELDS} FROM uncut))
WHERE name = {strip("name")}"""

MEDALLION_RESUME = f"""WITH shapes AS ({STAGE_SHAPES}),
star AS (SELECT stage AS table_name, row_count FROM shapes WHERE stage SIMILAR TO '(dim|fact)_.*')
SELECT stage, 'snapshots' AS table_name, 1 AS attempts, row_count FROM shapes WHERE stage = 'silver'
UNION ALL SELECT 'gold', table_name, 2, row_count FROM star
UNION ALL SELECT 'warehouse', table_name, 1, row_count FROM star"""

EMPTY_INPUT_GUARD = f"""WITH {CALLS_CTE}
SELECT 'bronze' AS stage, count(*) AS row_count
FROM api_responses SEMI JOIN (FROM calls WHERE outcome = 'ok' AND vs_currency = 'usd') USING (response_id)
UNION ALL SELECT 'silver', count(*) FROM bronze_documents
UNION ALL SELECT 'gold', count(*) FROM silver_snapshots"""
