"""DuckDB reference queries that produce the expected analytics results for the tests."""

from quotelake.functions.sql import key, strip
from quotelake.silver.sql import IDENTIFIED_CTE, QUALIFY_LATEST_SNAPSHOT, QUOTES_CTE


def _closes_cte(condition: str) -> str:
    return f"""{QUOTES_CTE}, closes AS (
    FROM quotes WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY last_updated DESC, row_id DESC) = 1)"""


_RETURNS_CTE = f"""{_closes_cte("current_price > 0")}, returns AS (
    SELECT today.id, today.date, today.current_price / yesterday.current_price - 1 AS daily_return,
        yesterday.market_cap AS weight
    FROM closes today JOIN closes yesterday ON yesterday.id = today.id AND yesterday.date = today.date - 1)"""

PRICES_CTE = f"{QUOTES_CTE}, prices AS (FROM quotes WHERE current_price > 0 {QUALIFY_LATEST_SNAPSHOT})"

DAILY_RETURNS = f"""WITH {_RETURNS_CTE}, days AS (
    SELECT id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM closes GROUP BY id)
SELECT days.id, days.date, current_price AS close_price, closes.date < days.date AS carried,
    current_price / lag(current_price) OVER (PARTITION BY days.id ORDER BY days.date) - 1 AS daily_return
FROM days ASOF JOIN closes ON days.id = closes.id AND days.date >= closes.date"""

ROLLING_PRICE_STATS = f"""WITH {_RETURNS_CTE}
SELECT today.id, today.date, today.current_price AS close_price,
    avg(past.current_price) FILTER (today.date - past.date < 7) AS mean_7d, avg(past.current_price) AS mean_30d,
    stddev_samp(daily_return) AS volatility_30d
FROM closes today JOIN (FROM closes LEFT JOIN returns USING (id, date)) past
    ON past.id = today.id AND today.date - past.date BETWEEN 0 AND 29
GROUP BY today.id, today.date, today.current_price"""

MAX_DRAWDOWN = f"""WITH {PRICES_CTE}, troughs AS (
    SELECT *, 1 - current_price / peak_price AS max_drawdown
    FROM (SELECT *, max(current_price) OVER (PARTITION BY id ORDER BY last_updated) AS peak_price FROM prices)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY max_drawdown DESC, last_updated) = 1)
SELECT id, max_drawdown,
    (SELECT min(last_updated) FROM prices WHERE id = troughs.id AND current_price = peak_price) AS peak_at,
    peak_price, last_updated AS trough_at, current_price AS trough_price
FROM troughs"""

WEEKLY_PERFORMANCE = f"""WITH {_RETURNS_CTE}, weeks AS (
    SELECT id, date_trunc('week', date)::DATE AS monday, count(*)::INT AS days,
        arg_max(current_price, date) AS close_price
    FROM closes GROUP BY ALL)
SELECT id, isoyear(monday)::INT AS iso_year, week(monday)::INT AS week, days, close_price, weekly_return,
    if(weekly_return IS NULL, NULL, rank() OVER (PARTITION BY monday ORDER BY weekly_return DESC)) AS return_rank
FROM (
    SELECT weeks.*, weeks.close_price / earlier.close_price - 1 AS weekly_return
    FROM weeks LEFT JOIN weeks earlier ON earlier.id = weeks.id AND earlier.monday = weeks.monday - 7)"""

PRICE_AT_SELECTION = f"""WITH {PRICES_CTE},
selections AS (SELECT DISTINCT selection_id, {key("id")} AS id, selected_at FROM asset_selections)
SELECT selections.*, last_updated AS quoted_at, current_price
FROM selections ASOF LEFT JOIN prices ON selections.id = prices.id AND selected_at >= last_updated"""

MARKET_DOMINANCE = f"""WITH {_closes_cte("market_cap > 0")}
SELECT date, id, market_cap, row_number() OVER ranking AS position,
    market_cap / sum(market_cap) OVER (PARTITION BY date) AS share,
    sum(market_cap) OVER ranking / sum(market_cap) OVER (PARTITION BY date) AS cumulative_share
FROM closes WINDOW ranking AS (PARTITION BY date ORDER BY market_cap DESC, id)"""

DAILY_TOP_MOVERS = f"""WITH {_closes_cte("price_change_percentage_24h IS NOT NULL")},
moves AS (SELECT date, id, price_change_percentage_24h AS change_pct FROM closes WHERE change_pct <> 0)
SELECT date, if(change_pct > 0, 'gainer', 'loser') AS side,
    (row_number() OVER (PARTITION BY date, change_pct > 0 ORDER BY abs(change_pct) DESC, id))::INT AS position,
    id, change_pct
FROM moves QUALIFY position <= 10"""

TOP_250_TURNOVER = f"""WITH {_closes_cte("market_cap_rank IS NOT NULL")},
steps AS (
    SELECT date, lag(date) OVER (ORDER BY date) AS previous_date FROM closes GROUP BY date
    QUALIFY previous_date IS NOT NULL),
earlier AS (
    SELECT steps.date, id, market_cap_rank AS previous_rank FROM steps JOIN closes ON closes.date = previous_date),
later AS (SELECT date, id, market_cap_rank AS current_rank FROM steps JOIN closes USING (date))
SELECT date, id, if(current_rank BETWEEN 1 AND 250, 'entered', 'left') AS movement, previous_rank, current_rank
FROM earlier FULL JOIN later USING (date, id)
WHERE coalesce(previous_rank BETWEEN 1 AND 250, false) <> coalesce(current_rank BETWEEN 1 AND 250, false)"""

MARKET_INDEX = f"""WITH {_RETURNS_CTE}
SELECT *, 100 * product(1 + index_return) OVER (ORDER BY date) AS index_level FROM (
    SELECT date, count(*) AS asset_count, sum(daily_return * weight) / sum(weight) AS index_return
    FROM returns WHERE weight > 0 GROUP BY date)"""

VOLUME_PRICE_TREND = f"""WITH {_closes_cte("current_price > 0 AND total_volume > 0")}
SELECT date, count(*) AS points,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) ^ 2 END AS r_squared
FROM (SELECT date, log10(total_volume) AS x, log10(current_price) AS y FROM closes) GROUP BY date"""

RETURN_CORRELATION = f"""WITH {_RETURNS_CTE},
largest AS (
    SELECT id, arg_max_null(market_cap, date) AS final_cap FROM closes GROUP BY id HAVING final_cap IS NOT NULL
    ORDER BY final_cap DESC, id LIMIT 250),
series AS (FROM returns JOIN largest USING (id))
SELECT a.id AS id_a, b.id AS id_b, count(*) AS days,
    CASE WHEN min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
        THEN corr(a.daily_return, b.daily_return) END AS correlation
FROM series a JOIN series b ON a.date = b.date AND a.id < b.id GROUP BY a.id, b.id HAVING count(*) >= 20"""

CHANGE_OUTLIER_CLIPPING = f"""WITH RECURSIVE {QUOTES_CTE}, clipping AS (
    SELECT date, count(*) AS value_count, 0 AS rounds, list(price_change_percentage_24h) AS kept
    FROM (FROM quotes WHERE price_change_percentage_24h IS NOT NULL {QUALIFY_LATEST_SNAPSHOT}) GROUP BY date
    UNION ALL
    SELECT date, value_count, rounds + 1, [change FOR change IN kept IF abs(change - mean) <= 3 * spread] AS remaining
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS spread FROM clipping)
    WHERE list_min(kept) < list_max(kept) AND len(remaining) < len(kept))
SELECT date, value_count, len(kept) AS kept_count, rounds, list_avg(kept) AS mean_change_pct,
    list_stddev_pop(kept) AS stddev_change_pct
FROM clipping QUALIFY rounds = max(rounds) OVER (PARTITION BY date)"""

ASSET_IDENTITY_HISTORY = f"""WITH {IDENTIFIED_CTE},
changes AS (
    SELECT *, [symbol, name] IS DISTINCT FROM lag([symbol, name]) OVER (PARTITION BY id ORDER BY last_updated) AS starts
    FROM (FROM identified {QUALIFY_LATEST_SNAPSHOT})),
versions AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY last_updated) AS version FROM changes)
SELECT id, version, symbol, name, min(last_updated) AS valid_from,
    lead(min(last_updated)) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS snapshots
FROM versions GROUP BY id, version, symbol, name"""

ASSET_LINEAGE = f"""WITH RECURSIVE identities AS (
    SELECT DISTINCT {key("id")} AS id, {key("symbol")} AS symbol, {strip("name")} AS name
    FROM silver_snapshots WHERE id IS NOT NULL AND symbol IS NOT NULL AND name IS NOT NULL),
links AS (
    SELECT a.id AS origin, b.id AS target FROM identities a JOIN identities b USING (symbol, name)
    WHERE symbol <> '' AND name <> ''),
reachable AS (
    SELECT id, id AS other FROM identities UNION SELECT id, target FROM reachable JOIN links ON origin = other)
SELECT id, min(other) AS lineage_id, count(*) AS lineage_size FROM reachable GROUP BY id"""

SNAPSHOT_GAPS = f"""WITH {QUOTES_CTE},
days AS (
    SELECT id, max(date) AS last_covered,
        unnest(generate_series(min(date), (SELECT max(date) FROM quotes), INTERVAL 1 DAY))::DATE AS date
    FROM quotes GROUP BY id),
missing AS (
    SELECT *, date - (row_number() OVER (PARTITION BY id ORDER BY date))::INT AS stretch
    FROM days ANTI JOIN quotes USING (id, date))
SELECT id, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS missing_days,
    min(date) > last_covered AS ongoing
FROM missing GROUP BY id, stretch, last_covered"""

MARKET_BETA = f"""WITH {_RETURNS_CTE}, market AS ({MARKET_INDEX})
SELECT id, count(*) AS days,
    if(count(DISTINCT index_return) > 1, regr_slope(daily_return, index_return), NULL) AS beta,
    if(least(count(DISTINCT index_return), count(DISTINCT daily_return)) > 1, corr(daily_return, index_return), NULL)
        AS correlation
FROM returns JOIN market USING (date) GROUP BY id HAVING days >= 20"""
