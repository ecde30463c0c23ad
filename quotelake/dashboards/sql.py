"""DuckDB reference SQL for the dashboard queries, used by the tests."""

from quotelake.functions.sql import render_per_column, key
from quotelake.gold.sql import RUNS_CTE
from quotelake.schemas import MEASURES

_LATEST_CTE = f"{RUNS_CTE}, latest AS (FROM snapshots QUALIFY timestamp = max(timestamp) OVER (PARTITION BY id))"
_LAST_OF_DAY = "QUALIFY timestamp = max(timestamp) OVER (PARTITION BY id, date)"

MARKET_KPIS = f"""WITH {_LATEST_CTE}
SELECT count(*) AS asset_count, sum(market_cap) AS total_market_cap, sum(total_volume) AS total_volume,
    avg(price_change_percentage_24h) AS mean_change_pct
FROM latest"""

TOP_BY_VOLUME = f"""WITH {_LATEST_CTE}
SELECT (row_number() OVER (ORDER BY total_volume DESC, id))::INT AS position, id, symbol, name, timestamp, total_volume
FROM latest WHERE total_volume IS NOT NULL QUALIFY position <= 10"""

VOLUME_PRICE_SCATTER = f"""WITH {_LATEST_CTE}
SELECT id, symbol, name, total_volume, current_price, market_cap
FROM latest WHERE total_volume IS NOT NULL AND current_price IS NOT NULL"""

PRICE_EVOLUTION = f"""WITH {RUNS_CTE}
SELECT id, date, last(current_price ORDER BY timestamp) AS last_price, min(current_price) AS low_price,
    max(current_price) AS high_price, avg(current_price) AS mean_price, count(*) AS snapshots
FROM snapshots WHERE current_price IS NOT NULL GROUP BY id, date"""

PERFORMANCE_HEATMAP = f"""WITH {RUNS_CTE}
SELECT id, date, if(abs(mean) <= 1e-9, 0, mean) AS mean_change_pct, value_count FROM (
    SELECT id, date, avg(price_change_percentage_24h) AS mean, count(price_change_percentage_24h) AS value_count
    FROM snapshots GROUP BY id, date)"""

PERFORMANCE_GRID = f"""SELECT id, date_trunc('month', date)::DATE AS month,
    {render_per_column("max(mean_change_pct) FILTER (day(date) = #) AS day_#", (f"{day:02}" for day in range(1, 32)))}
FROM ({PERFORMANCE_HEATMAP}) GROUP BY id, month"""

CALENDAR_ROLLUP = f"""WITH {RUNS_CTE}
SELECT level, period, count(*) AS snapshots, count(DISTINCT id) AS asset_count, avg(total_volume) AS mean_volume,
    avg(price_change_percentage_24h) AS mean_change_pct
FROM (
    SELECT *, unnest(['date', 'month', 'quarter', 'year', 'all']) AS level,
        unnest([date::VARCHAR, strftime(date, '%Y-%m'), strftime(date, '%Y-Q') || quarter(date), strftime(date, '%Y'),
            'all']) AS period
    FROM snapshots)
GROUP BY level, period"""

GLOBAL_FILTERS = f"""WITH {RUNS_CTE}, passing AS (
    SELECT *, timestamp = max(timestamp) OVER (PARTITION BY filter_id, id) AS is_latest
    FROM dashboard_filters JOIN snapshots
        ON (asset_ids IS NULL OR list_contains([{key("entry")} FOR entry IN asset_ids], id))
        AND (start_date IS NULL OR date >= start_date) AND (end_date IS NULL OR date <= end_date)
        AND (max_rank IS NULL OR market_cap_rank <= max_rank))
SELECT filter_id, count(id) AS snapshots, count(DISTINCT id) AS asset_count,
    sum(market_cap) FILTER (is_latest) AS total_market_cap, sum(total_volume) FILTER (is_latest) AS total_volume,
    avg(price_change_percentage_24h) FILTER (is_latest) AS mean_change_pct
FROM dashboard_filters LEFT JOIN passing USING (filter_id) GROUP BY filter_id"""

PRICE_HISTORY = f"""WITH {RUNS_CTE}
SELECT id, timestamp, row_number() OVER (PARTITION BY id ORDER BY timestamp) AS position,
    current_price, high_24h, low_24h
FROM snapshots"""

VOLUME_HISTORY = f"""WITH {RUNS_CTE}
SELECT id, date, timestamp, total_volume FROM snapshots WHERE total_volume IS NOT NULL {_LAST_OF_DAY}"""

MARKET_CAP_HISTORY = f"""WITH {RUNS_CTE}
SELECT id, date, market_cap, market_cap_rank FROM snapshots WHERE market_cap IS NOT NULL {_LAST_OF_DAY}"""

CHANGE_24H = f"WITH {RUNS_CTE} SELECT id, timestamp, price_change_24h, price_change_percentage_24h FROM snapshots"

ASSET_PROFILE = f"""WITH {RUNS_CTE}
SELECT id, symbol, name, {render_per_column("#", MEASURES)},
    min(timestamp) OVER asset AS first_seen, max(timestamp) OVER asset AS last_seen, count(*) OVER asset AS snapshots
FROM snapshots WINDOW asset AS (PARTITION BY id) QUALIFY timestamp = last_seen"""

DRILL_THROUGH = f"""WITH {RUNS_CTE}
SELECT id, timestamp, symbol, name, current_price, total_volume, market_cap, price_change_percentage_24h
FROM snapshots WHERE id IN (SELECT {key("id")} FROM asset_selections)"""

DASHBOARD_EXTRACTS = " UNION ALL ".join(
    f"SELECT '{view}' AS view, count(*) AS row_count FROM ({sql})"
    for view, sql in {
        "market_kpis": MARKET_KPIS,
        "top_by_volume": TOP_BY_VOLUME,
        "volume_price_scatter": VOLUME_PRICE_SCATTER,
        "price_evolution": PRICE_EVOLUTION,
        "performance_heatmap": PERFORMANCE_HEATMAP,
        "performance_grid": PERFORMANCE_GRID,
        "calendar_rollup": CALENDAR_ROLLUP,
        "price_history": PRICE_HISTORY,
        "volume_history": VOLUME_HISTORY,
        "market_cap_history": MARKET_CAP_HISTORY,
        "change_24h": CHANGE_24H,
        "asset_profile": ASSET_PROFILE,
    }.items()
)
