"""DuckDB reference SQL for testing the bronze queries. Names ending in ``_CTE`` are shared building blocks."""

from quotelake.functions.sql import render_per_column, instant, number, utc
from quotelake.schemas import RECORD_FIELDS

CALLS_CTE = f"""calls AS (
    SELECT DISTINCT *, {utc("requested_at")}::DATE AS request_date,
        CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY' THEN body::JSON END AS data,
        CASE WHEN http_status IS NULL AND elapsed_ms >= 10000 THEN 'timeout'
            WHEN http_status IS NULL THEN 'connection_error'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN data IS NULL THEN 'malformed'
            WHEN json_array_length(data) = 0 THEN 'empty'
            ELSE 'ok' END AS outcome
    FROM api_responses)"""

_PAGES_CTE = f"""{CALLS_CTE}, pages AS (
    SELECT * FROM calls WHERE outcome = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY request_date, vs_currency, page ORDER BY requested_at DESC, response_id DESC) = 1)"""

# Two alternative sources for `documents`: the pages as they would be ingested, and the stored bronze documents.
LANDED_DOCUMENTS_CTE = rf"""{_PAGES_CTE}, documents AS (
    SELECT strftime(request_date, '%Y/%m/%d') AS day_path, page, requested_at AS ingestion_time, data,
        printf('%s/page-%010d', day_path, page) AS object_name,
        printf('{{"ingestion_time":"%s","data":%s}}',
            strftime({utc("requested_at")}, '%Y-%m-%dT%H:%M:%S.%fZ'), regexp_replace(body, '[\r\n]', ' ', 'g')
        ) AS content
    FROM pages WHERE vs_currency = 'usd')"""

STORED_DOCUMENTS_CTE = rf"""documents AS (
    SELECT *, {instant("(document ->> 'ingestion_time')")} AS ingestion_time,
        CASE WHEN json_type(document, 'data') = 'ARRAY' THEN json_extract(document, 'data') END AS data,
        try_strptime(regexp_extract(object_name, '^\d{{4}}/\d\d/\d\d/'), '%Y/%m/%d/')::DATE AS folder_date
    FROM (
        SELECT *, CASE WHEN json_type(try_cast(content AS JSON)) = 'OBJECT' THEN content::JSON END AS document
        FROM bronze_documents))"""

_FIELDS_CTE = """records AS (
    SELECT * FROM (
        SELECT object_name AS src_file, ingestion_time, unnest(range(json_array_length(data)::INT))::INT AS src_pos,
            unnest(json_extract(data, '$[*]')) AS record
        FROM documents)
    WHERE json_type(record) = 'OBJECT'),
fields AS (
    SELECT *, replace(lower(raw_name), ' ', '_') AS normalized_name FROM (
        SELECT src_file, src_pos, unnest(json_keys(record)) AS raw_name, unnest(record ->> '$.*') AS value,
            generate_subscripts(json_keys(record), 1) AS field_pos
        FROM records))"""

RAW_RECORDS_CTE = f"""{_FIELDS_CTE}, raw AS (
    SELECT src_file, src_pos, ingestion_time,
        {render_per_column("arg_max_null(value, field_pos) FILTER (normalized_name = '#') AS #", RECORD_FIELDS)}
    FROM records LEFT JOIN fields USING (src_file, src_pos) GROUP BY ALL)"""

PAGED_MARKET_SOURCE = f"""WITH {_PAGES_CTE}
SELECT request_date, vs_currency, page, src_pos, {render_per_column("record ->> '#' AS #", ["id", "symbol", "name"])},
    {render_per_column(number("(record ->> '#')") + " AS #", ["current_price", "market_cap"])},
    record ->> 'last_updated' AS last_updated
FROM (
    SELECT *, unnest(range(json_array_length(data)::INT))::INT AS src_pos, unnest(json_extract(data, '$[*]')) AS record
    FROM pages)"""

API_FETCH_OUTCOMES = f"""WITH {CALLS_CTE}
SELECT request_date, vs_currency, outcome, count(*) AS calls, count(*) FILTER (attempt > 1) AS retries,
    count(DISTINCT page) AS pages, sum(if(outcome = 'ok', json_array_length(data), 0))::BIGINT AS records
FROM calls GROUP BY request_date, vs_currency, outcome"""

BRONZE_ENVELOPE = (
    f"WITH {LANDED_DOCUMENTS_CTE} SELECT day_path, page, content FROM documents"
)

BRONZE_INGEST = f"""WITH {LANDED_DOCUMENTS_CTE}
SELECT day_path, page, ingestion_time, json_array_length(data)::BIGINT AS record_count,
    data ->> '$[0].id' AS first_id, data ->> '$[#-1].id' AS last_id
FROM documents"""

BRONZE_JSON_SINK = f"""WITH {LANDED_DOCUMENTS_CTE}
SELECT day_path, count(*) AS documents, sum(strlen(content))::BIGINT AS bytes FROM documents GROUP BY day_path"""

BRONZE_JSON_SCAN = f"""WITH {LANDED_DOCUMENTS_CTE}, {RAW_RECORDS_CTE}
SELECT src_file, src_pos, ingestion_time, id, last_updated FROM raw"""

BRONZE_LATEST_FILE = f"""WITH {STORED_DOCUMENTS_CTE}
SELECT object_name, last_modified, coalesce(json_array_length(data), 0)::BIGINT AS record_count
FROM documents ORDER BY last_modified DESC, object_name DESC LIMIT 1"""

BRONZE_FILE_AUDIT = f"""WITH {STORED_DOCUMENTS_CTE}
SELECT object_name,
    CASE WHEN document IS NULL THEN 'unreadable' WHEN data IS NULL THEN 'no_data'
        WHEN json_array_length(data) = 0 THEN 'empty' ELSE 'ok' END AS status,
    coalesce(json_array_length(data), 0)::BIGINT AS record_count, folder_date, ingestion_time,
    strftime({utc("ingestion_time")}, '%Y/%m/%d') AS expected_folder,
    NOT starts_with(object_name, expected_folder || '/') AS misfiled
FROM documents"""

BRONZE_FIELD_CENSUS = f"""WITH {STORED_DOCUMENTS_CTE}, {_FIELDS_CTE}
SELECT raw_name, normalized_name, normalized_name IN ({render_per_column("'#'", RECORD_FIELDS)}) AS kept, count(*) AS records,
    count(*) FILTER (value IS NULL) AS null_values, count(DISTINCT src_file) AS documents
FROM (FROM fields QUALIFY field_pos = max(field_pos) OVER (PARTITION BY src_file, src_pos, raw_name))
GROUP BY raw_name, normalized_name"""

PARTITION_PATH = f"""WITH {STORED_DOCUMENTS_CTE}
SELECT object_name, folder_date, strftime({utc("last_modified")}, '%Y/%m/%d') AS modified_path,
    ({utc("last_modified")}::DATE - folder_date)::INT AS days_late
FROM documents"""

BRONZE_UNNEST = f"""WITH {STORED_DOCUMENTS_CTE}, {_FIELDS_CTE}
SELECT src_file, src_pos, coalesce(array_to_string(json_keys(record), ','), '') AS field_names FROM records"""

NORMALIZE_COLUMN_NAMES = f"""
SELECT src_file, src_pos, replace(lower(field_names), ' ', '_') AS field_names FROM ({BRONZE_UNNEST})"""
