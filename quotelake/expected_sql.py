"""Plain SQL statements of what the named queries return, for checking them.

Each constant is a self-contained DuckDB query over the lake tables
registered as views under their own names (``landed_responses``,
``market_quotes``, ``price_points``), with the queries' default parameters.
They restate the rules in the most direct way, as row_number windows and
joins, with no regard for scale; the Spark queries compute the same rows
with plans that scale.  Queries whose result SQL cannot state well have no
entry.
"""

from __future__ import annotations

# Cleaned market rows: newest (loaded_at, src_pos) per coin and UTC day.
_CLEANED_MARKET = """
cleaned_market AS (
  SELECT coin_id, symbol, name, price_usd, market_cap, volume_24h, high_24h, low_24h,
         change_24h_pct, price_date, loaded_at
  FROM (
    SELECT id AS coin_id, symbol, name, current_price AS price_usd, market_cap,
           total_volume AS volume_24h, high_24h, low_24h,
           price_change_percentage_24h AS change_24h_pct,
           CAST(last_updated AT TIME ZONE 'UTC' AS DATE) AS price_date, loaded_at,
           row_number() OVER (
             PARTITION BY id, CAST(last_updated AT TIME ZONE 'UTC' AS DATE)
             ORDER BY loaded_at DESC, src_pos DESC) AS rn
    FROM market_quotes)
  WHERE rn = 1)"""

# Cleaned history rows: newest (loaded_at, src_pos) per coin and date.
_CLEANED_HISTORY = """
cleaned_history AS (
  SELECT coin_id, date, price, loaded_at
  FROM (
    SELECT coin_id, date, price, loaded_at,
           row_number() OVER (PARTITION BY coin_id, date ORDER BY loaded_at DESC, src_pos DESC) AS rn
    FROM price_points)
  WHERE rn = 1)"""

# Each coin's cleaned row on its own latest day.
_LATEST = """
latest AS (
  SELECT c.* FROM cleaned_market c
  JOIN (SELECT coin_id, max(price_date) AS price_date FROM cleaned_market GROUP BY coin_id) m
  USING (coin_id, price_date))"""

_CLEANED_COLUMNS = (
    "coin_id, symbol, name, price_usd, market_cap, volume_24h, high_24h, low_24h, change_24h_pct, price_date, loaded_at"
)

_RUN_TS = "TIMESTAMPTZ '2026-10-31 23:59:59+00'"


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


DEDUP_MARKET_SQL = _with(_CLEANED_MARKET) + "SELECT * FROM cleaned_market"

DEDUP_HISTORY_SQL = _with(_CLEANED_HISTORY) + "SELECT * FROM cleaned_history"

CLEAN_MARKET_SQL = """
SELECT id AS coin_id, symbol, name, current_price AS price_usd, market_cap, total_volume AS volume_24h,
       high_24h, low_24h, price_change_percentage_24h AS change_24h_pct,
       CAST(last_updated AT TIME ZONE 'UTC' AS DATE) AS price_date, loaded_at, src_pos
FROM market_quotes"""

CLEAN_HISTORY_SQL = "SELECT coin_id, date, price, loaded_at, src_pos FROM price_points"

FILTER_AS_OF_DAY_SQL = """
SELECT * FROM market_quotes WHERE CAST(last_updated AT TIME ZONE 'UTC' AS DATE) = DATE '2026-10-31'"""

FILTER_WATCHLIST_SQL = _with(_CLEANED_MARKET) + """
SELECT * FROM cleaned_market WHERE coin_id IN ('bitcoin', 'ethereum', 'solana', 'cardano', 'polkadot')"""

FILTER_TRAILING_DAYS_SQL = _with(_CLEANED_HISTORY) + """
SELECT * FROM cleaned_history WHERE date BETWEEN DATE '2026-10-01' AND DATE '2026-10-31'"""

FILTER_DATE_RANGE_SQL = _with(_CLEANED_HISTORY) + """
SELECT * FROM cleaned_history WHERE date BETWEEN DATE '2026-10-01' AND DATE '2026-10-15'"""

FILTER_COINS_SQL = _with(_CLEANED_HISTORY) + """
SELECT * FROM cleaned_history WHERE coin_id IN ('bitcoin', 'solana')"""

MAX_DATE_PER_COIN_SQL = """
SELECT id AS coin_id, max(CAST(last_updated AT TIME ZONE 'UTC' AS DATE)) AS price_date
FROM market_quotes GROUP BY id"""

LATEST_PER_COIN_SQL = _with(_CLEANED_MARKET, _LATEST) + "SELECT * FROM latest"

WINDOW_MIN_PRICE_SQL = _with(_CLEANED_HISTORY) + """
SELECT coin_id, date, price, min(price) OVER (PARTITION BY coin_id) AS min_price FROM cleaned_history"""

WINDOW_FIRST_PRICE_SQL = _with(_CLEANED_HISTORY) + """
SELECT coin_id, date, price,
       first_value(price) OVER (PARTITION BY coin_id ORDER BY date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_price
FROM cleaned_history"""

SUM_CAP_AND_VOLUME_SQL = _with(_CLEANED_MARKET) + """
SELECT CAST(coalesce(sum(market_cap), 0) AS BIGINT) AS total_market_cap,
       CAST(coalesce(sum(volume_24h), 0) AS BIGINT) AS total_volume_24h
FROM cleaned_market WHERE price_date = DATE '2026-10-31'"""

COUNT_DISTINCT_COINS_SQL = """
SELECT CAST(count(DISTINCT id) AS BIGINT) AS total_coins FROM market_quotes
WHERE CAST(last_updated AT TIME ZONE 'UTC' AS DATE) = DATE '2026-10-31'"""

TOP_K_BY_CAP_SQL = _with(_CLEANED_MARKET) + """
SELECT CAST(row_number() OVER (ORDER BY market_cap DESC, coin_id) AS INTEGER) AS rank, coin_id, market_cap
FROM cleaned_market WHERE price_date = DATE '2026-10-31'
ORDER BY market_cap DESC, coin_id LIMIT 10"""

SORT_BY_CAP_SQL = _with(_CLEANED_MARKET, _LATEST) + """
SELECT CAST(row_number() OVER (ORDER BY market_cap DESC, coin_id) AS INTEGER) AS rank, coin_id, market_cap, price_date
FROM latest"""

PAGE_BY_CAP_SQL = _with(_CLEANED_MARKET) + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY market_cap DESC, coin_id) AS INTEGER) AS rank, coin_id, market_cap, price_usd
  FROM cleaned_market WHERE price_date = DATE '2026-10-31')
WHERE rank BETWEEN 1 AND 50"""

COINS_LEFT_FEED_SQL = _with(_CLEANED_MARKET, _LATEST) + """
SELECT coin_id, price_date AS last_price_date,
       CAST(DATE '2026-10-31' - price_date AS INTEGER) AS days_absent
FROM latest WHERE price_date < DATE '2026-10-31'"""

RAW_LOAD_COUNTS_SQL = """
SELECT 'market_quotes' AS table_name, loaded_at, count(*) AS row_count FROM market_quotes GROUP BY loaded_at
UNION ALL
SELECT 'price_points' AS table_name, loaded_at, count(*) AS row_count FROM price_points GROUP BY loaded_at"""

TIMESTAMP_TO_DATE_SQL = """
SELECT DISTINCT src_pos, CAST(last_updated AT TIME ZONE 'UTC' AS DATE) AS price_date FROM market_quotes"""

RELATIVE_CHANGE_SQL = """
SELECT DISTINCT src_pos, CASE WHEN low_24h = 0 THEN NULL ELSE current_price / low_24h - 1 END AS rel_change
FROM market_quotes"""

MART_TOP_COINS_SQL = _with(_CLEANED_MARKET, _LATEST) + """
SELECT * FROM latest ORDER BY market_cap DESC, coin_id LIMIT 10"""

MART_PORTFOLIO_SQL = _with(_CLEANED_MARKET, _LATEST) + """
SELECT coin_id, symbol, name, price_usd, market_cap, volume_24h, change_24h_pct, price_date, loaded_at
FROM latest WHERE coin_id IN ('bitcoin', 'ethereum', 'solana', 'cardano', 'polkadot')"""

MART_PRICE_CHANGE_SQL = _with(_CLEANED_HISTORY) + f"""
SELECT coin_id, date, price,
       CASE WHEN m = 0 THEN NULL ELSE price / m - 1 END AS change_pct,
       {_RUN_TS} AS loaded_at
FROM (SELECT *, min(price) OVER (PARTITION BY coin_id) AS m FROM cleaned_history)"""

MART_CHANGE_FROM_START_SQL = _with(_CLEANED_HISTORY) + f"""
SELECT coin_id, date, price,
       CASE WHEN f = 0 THEN NULL ELSE price / f - 1 END AS change_pct,
       {_RUN_TS} AS loaded_at
FROM (SELECT *, first_value(price) OVER (PARTITION BY coin_id ORDER BY date
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS f
      FROM cleaned_history)"""

MART_MARKET_OVERVIEW_SQL = _with(_CLEANED_MARKET) + f"""
SELECT CAST(coalesce(sum(market_cap), 0) AS BIGINT) AS total_market_cap,
       CAST(coalesce(sum(volume_24h), 0) AS BIGINT) AS total_volume_24h,
       CAST(count(DISTINCT coin_id) AS BIGINT) AS total_coins,
       {_RUN_TS} AS loaded_at
FROM cleaned_market WHERE price_date = DATE '2026-10-31'"""

DASH_KPIS_SQL = _with(_CLEANED_MARKET) + """
SELECT CAST(coalesce(sum(market_cap), 0) AS BIGINT) AS total_market_cap,
       CAST(coalesce(sum(volume_24h), 0) AS BIGINT) AS total_volume_24h,
       CAST(count(DISTINCT coin_id) AS BIGINT) AS total_coins
FROM cleaned_market WHERE price_date = DATE '2026-10-31'"""

DASH_TOP_BAR_SQL = _with(_CLEANED_MARKET, _LATEST) + """
SELECT CAST(row_number() OVER (ORDER BY market_cap DESC, coin_id) AS INTEGER) AS rank, coin_id, name, market_cap
FROM latest ORDER BY market_cap DESC, coin_id LIMIT 10"""

DASH_DETAILS_SQL = _with(_CLEANED_MARKET, _LATEST) + """
SELECT coin_id, name, price_usd, market_cap, volume_24h, change_24h_pct, price_date
FROM latest WHERE coin_id IN ('bitcoin', 'ethereum', 'solana', 'cardano', 'polkadot')"""


def _trend(start: str, end: str) -> str:
    return _with(_CLEANED_HISTORY) + f"""
SELECT coin_id, date, price, CASE WHEN f = 0 THEN NULL ELSE 100 * (price / f - 1) END AS change_pct
FROM (
  SELECT *, first_value(price) OVER (PARTITION BY coin_id ORDER BY date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS f
  FROM cleaned_history
  WHERE coin_id IN ('bitcoin', 'ethereum', 'solana', 'cardano', 'polkadot')
    AND date BETWEEN DATE '{start}' AND DATE '{end}')"""


DASH_TREND_SQL = _trend("2026-10-01", "2026-10-31")

DASH_TREND_RANGE_SQL = _trend("2026-10-01", "2026-10-15")

# Landed responses: acceptance and the shapes of the bodies.
_CLASSIFIED = """
classified AS (
  SELECT DISTINCT response_id, endpoint, coin_id, status,
    CASE
      WHEN status <> 200 THEN 'http_status'
      WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed_body'
      WHEN endpoint = 'markets' AND json_type(body) <> 'ARRAY' THEN 'malformed_body'
      WHEN endpoint = 'market_chart' AND json_type(body) <> 'OBJECT' THEN 'malformed_body'
      WHEN endpoint = 'market_chart' AND coalesce(json_type(body, '$.prices'), '') <> 'ARRAY' THEN 'no_prices'
    END AS reason
  FROM landed_responses)"""

SPLIT_FAILED_RESPONSES_SQL = _with(_CLASSIFIED) + """
SELECT response_id, endpoint, coin_id, status, reason FROM classified WHERE reason IS NOT NULL"""

DECODE_JSON_BODIES_SQL = """
SELECT DISTINCT response_id, endpoint, decoded,
       CAST(CASE WHEN endpoint = 'markets' THEN json_array_length(good_body)
                 ELSE json_array_length(good_body, '$.prices') END AS INTEGER) AS elements
FROM (
  SELECT *, CASE WHEN decoded THEN valid_body END AS good_body
  FROM (
    SELECT *, coalesce(
             (endpoint = 'markets' AND json_type(valid_body) = 'ARRAY') OR
             (endpoint = 'market_chart' AND json_type(valid_body) = 'OBJECT'
              AND coalesce(json_type(valid_body, '$.prices'), '') = 'ARRAY'), false) AS decoded
    FROM (
      SELECT response_id, endpoint, CASE WHEN json_valid(body) THEN body END AS valid_body
      FROM landed_responses WHERE status = 200)))"""

SCAN_PRICE_HISTORY_SQL = """
SELECT DISTINCT response_id, fetched_at, CAST(json_array_length(body, '$.prices') AS INTEGER) AS points
FROM landed_responses
WHERE endpoint = 'market_chart' AND status = 200 AND coin_id = 'bitcoin' AND body IS NOT NULL
  AND json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.prices'), '') = 'ARRAY'"""

SCAN_MARKET_SNAPSHOTS_SQL = """
WITH accepted AS (
  SELECT DISTINCT response_id, fetched_at, body FROM landed_responses
  WHERE endpoint = 'markets' AND status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'ARRAY'),
elements AS (
  SELECT response_id, fetched_at, CAST(i AS INTEGER) AS position, json_extract(body, '$[' || i || ']') AS element
  FROM accepted, range(CAST(json_array_length(body) AS BIGINT)) AS r(i))
SELECT response_id, position,
       CASE WHEN json_type(element) = 'OBJECT' AND json_type(element, '$.id') NOT IN ('NULL')
            THEN json_extract_string(element, '$.id') END AS id,
       fetched_at
FROM elements"""

STAMP_LOADED_AT_SQL = """
SELECT DISTINCT response_id, date_trunc('second', fetched_at) AS loaded_at FROM landed_responses"""

SCAN_LAYER_TABLE_SQL = "SELECT * FROM market_quotes"

DEFAULT_LOADED_AT_SQL = f"""
SELECT id, symbol, name, image, current_price, market_cap, total_volume, high_24h, low_24h, price_change_24h,
       price_change_percentage_24h, last_updated, {_RUN_TS} AS loaded_at, src_pos
FROM market_quotes"""

WRITE_SORTED_SQL = DEDUP_MARKET_SQL

OVERWRITE_MART_SQL = MART_TOP_COINS_SQL

REBUILD_RANGE_SQL = _with(_CLEANED_MARKET) + """
SELECT * FROM cleaned_market WHERE price_date BETWEEN DATE '2026-08-03' AND DATE '2026-10-31'"""

REBUILD_HISTORY_RANGE_SQL = _with(_CLEANED_HISTORY) + """
SELECT * FROM cleaned_history WHERE date BETWEEN DATE '2026-08-03' AND DATE '2026-10-31'"""

REFRESH_MARTS_SQL = _with(_CLEANED_MARKET, _CLEANED_HISTORY, _LATEST) + """
SELECT 'top_coins' AS mart_name, CAST(least(count(*), 10) AS BIGINT) AS row_count FROM latest
UNION ALL
SELECT 'portfolio_5', count(*) FROM latest WHERE coin_id IN ('bitcoin', 'ethereum', 'solana', 'cardano', 'polkadot')
UNION ALL
SELECT 'price_change_pct', count(*) FROM cleaned_history
UNION ALL
SELECT 'market_overview', CAST(1 AS BIGINT)"""

DAILY_RETURNS_SQL = _with(_CLEANED_HISTORY) + """
SELECT coin_id, date, price, prev_date, prev_price, CAST(date - prev_date AS INTEGER) AS gap_days,
       CASE WHEN prev_price = 0 THEN NULL ELSE price / prev_price - 1 END AS daily_return
FROM (
  SELECT *, lag(date) OVER w AS prev_date, lag(price) OVER w AS prev_price
  FROM cleaned_history
  WINDOW w AS (PARTITION BY coin_id ORDER BY date))"""

PRICE_RETURN_STATS_SQL = _with(_CLEANED_HISTORY) + """,
steps AS (
  SELECT coin_id, date, CAST(date - lag(date) OVER w AS INTEGER) AS gap_days,
         CASE WHEN lag(price) OVER w = 0 THEN NULL ELSE price / lag(price) OVER w - 1 END AS r
  FROM cleaned_history
  WHERE date BETWEEN DATE '2026-10-01' AND DATE '2026-10-31'
  WINDOW w AS (PARTITION BY coin_id ORDER BY date))
SELECT coin_id, min(date) AS first_date, max(date) AS last_date, count(r) AS returns,
       avg(r) AS mean_return, stddev_samp(r) AS return_stddev, min(r) AS min_return,
       max(r) AS max_return, max(gap_days) AS max_gap_days
FROM steps GROUP BY coin_id"""

CAP_DOMINANCE_SQL = _with(_CLEANED_MARKET) + """
SELECT price_date, coin_id, market_cap, day_market_cap,
       CASE WHEN day_market_cap <> 0 THEN market_cap / CAST(day_market_cap AS DOUBLE) END AS cap_share
FROM (
  SELECT price_date, coin_id, market_cap,
         CAST(sum(CAST(market_cap AS HUGEINT)) OVER (PARTITION BY price_date) AS DECIMAL(38,0)) AS day_market_cap
  FROM cleaned_market)"""

DAILY_CAP_RANK_SQL = _with(_CLEANED_MARKET) + """
SELECT price_date,
       CAST(row_number() OVER (PARTITION BY price_date ORDER BY market_cap DESC, coin_id) AS INTEGER) AS rank,
       coin_id, market_cap
FROM cleaned_market"""

RANK_MOVES_SQL = _with(_CLEANED_MARKET) + """,
ranks AS (
  SELECT price_date, coin_id,
         CAST(row_number() OVER (PARTITION BY price_date ORDER BY market_cap DESC, coin_id) AS INTEGER) AS rank
  FROM cleaned_market)
SELECT price_date, coin_id, rank, prev_date, prev_rank, CAST(prev_rank - rank AS INTEGER) AS rank_change
FROM (
  SELECT *, lag(price_date) OVER w AS prev_date, lag(rank) OVER w AS prev_rank
  FROM ranks WINDOW w AS (PARTITION BY coin_id ORDER BY price_date))"""

LATE_QUOTES_SQL = """
SELECT load_date, count(*) AS late_quotes, count(DISTINCT id) AS coins,
       CAST(max(load_date - quote_date) AS INTEGER) AS max_days_late
FROM (
  SELECT DISTINCT src_pos, id, CAST(last_updated AT TIME ZONE 'UTC' AS DATE) AS quote_date,
         CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date
  FROM market_quotes)
WHERE quote_date < load_date
GROUP BY load_date"""

FETCH_DAY_COVERAGE_SQL = _with(_CLASSIFIED) + """,
responses AS (
  SELECT DISTINCT l.response_id, l.endpoint, l.coin_id,
         CAST(l.fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date, c.reason IS NULL AS accepted
  FROM landed_responses l JOIN classified c USING (response_id)),
per_day AS (
  SELECT fetch_date,
         count(*) FILTER (WHERE accepted AND endpoint = 'markets') AS snapshots,
         count(*) FILTER (WHERE accepted AND endpoint = 'market_chart') AS histories,
         count(DISTINCT coin_id) FILTER (WHERE accepted AND endpoint = 'market_chart') AS history_coins,
         count(*) FILTER (WHERE NOT accepted) AS rejected
  FROM responses GROUP BY fetch_date),
calendar AS (
  SELECT CAST(d AS DATE) AS fetch_date
  FROM (SELECT min(fetch_date) AS lo, max(fetch_date) AS hi FROM per_day),
       generate_series(lo, hi, INTERVAL 1 DAY) AS g(d))
SELECT fetch_date, coalesce(snapshots, 0) AS snapshots, coalesce(histories, 0) AS histories,
       coalesce(history_coins, 0) AS history_coins, coalesce(rejected, 0) AS rejected,
       coalesce(snapshots, 0) = 0 AS missed_run
FROM calendar LEFT JOIN per_day USING (fetch_date)"""

# Query name -> statement, for every query SQL states.
DAILY_CANDLES_SQL = """
SELECT id AS coin_id, CAST(last_updated AT TIME ZONE 'UTC' AS DATE) AS date,
       first(current_price ORDER BY last_updated, loaded_at, src_pos) AS open, max(current_price) AS high,
       min(current_price) AS low, last(current_price ORDER BY last_updated, loaded_at, src_pos) AS close, count(*) AS quotes
FROM (SELECT DISTINCT id, last_updated, loaded_at, src_pos, current_price FROM market_quotes)
WHERE current_price > 0 AND isfinite(current_price)
GROUP BY ALL"""

MAX_DRAWDOWN_SQL = _with(_CLEANED_HISTORY) + """,
usable AS (SELECT * FROM cleaned_history WHERE price > 0 AND isfinite(price)),
falls AS (
  SELECT h.coin_id, h.date, h.price, max(e.price) AS peak, h.price / max(e.price) - 1 AS fall
  FROM usable h JOIN usable e ON e.coin_id IS NOT DISTINCT FROM h.coin_id AND e.date <= h.date
  GROUP BY h.coin_id, h.date, h.price),
troughs AS (SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY fall, date) = 1)
SELECT coin_id, fall,
       (SELECT max(date) FROM usable u WHERE u.coin_id IS NOT DISTINCT FROM t.coin_id AND u.date <= t.date AND u.price = t.peak),
       peak, date, price,
       (SELECT min(date) FROM usable u WHERE u.coin_id IS NOT DISTINCT FROM t.coin_id AND u.date > t.date AND u.price >= t.peak AND t.fall < 0)
FROM troughs t"""

PRICE_REVISIONS_SQL = """
WITH versions AS (
  SELECT coin_id, date, loaded_at, arg_max(price, src_pos) AS price FROM price_points GROUP BY ALL),
steps AS (
  SELECT coin_id, date, loaded_at, lag(price) OVER (PARTITION BY coin_id, date ORDER BY loaded_at) AS old_price, price AS new_price
  FROM versions)
SELECT *, CASE WHEN old_price <> 0 THEN new_price / old_price - 1 END FROM steps WHERE old_price <> new_price"""

SUSPECT_MARKET_CAPS_SQL = _with(_CLEANED_MARKET) + """,
usable AS (SELECT * FROM cleaned_market WHERE price_usd > 0 AND isfinite(price_usd)),
supplies AS (SELECT coin_id, median(market_cap / price_usd) AS supply FROM usable WHERE market_cap > 0 GROUP BY coin_id)
SELECT coin_id, price_date, price_usd, market_cap, price_usd * supply AS expected_cap
FROM usable JOIN supplies USING (coin_id)
WHERE market_cap > 2 * price_usd * supply OR market_cap < price_usd * supply / 2"""

BITCOIN_CORRELATION_SQL = _with(_CLEANED_MARKET) + """,
usable AS (
  SELECT coin_id, price_date, price_usd FROM cleaned_market
  WHERE price_usd > 0 AND isfinite(price_usd) AND price_date BETWEEN DATE '2026-10-01' AND DATE '2026-10-31'),
steps AS (
  SELECT a.coin_id, a.price_date, a.price_usd / b.price_usd - 1 AS r
  FROM usable a JOIN usable b ON a.coin_id = b.coin_id AND a.price_date = b.price_date + 1)
SELECT s.coin_id, count(*), CASE WHEN min(s.r) < max(s.r) AND min(m.r) < max(m.r) THEN corr(s.r, m.r) END,
       CASE WHEN min(m.r) < max(m.r) THEN covar_pop(s.r, m.r) / var_pop(m.r) END
FROM steps s JOIN steps m ON m.coin_id = 'bitcoin' AND m.price_date = s.price_date
WHERE s.coin_id <> 'bitcoin' GROUP BY s.coin_id HAVING count(*) >= 2"""

MARKET_INDEX_SQL = SUSPECT_MARKET_CAPS_SQL.replace("SELECT coin_id, price_date, price_usd, market_cap, price_usd * supply", """, suspect AS (
SELECT coin_id, price_date, price_usd, market_cap, price_usd * supply""") + """),
good AS (SELECT * FROM usable u WHERE market_cap > 0 AND NOT EXISTS (FROM suspect s WHERE s.coin_id = u.coin_id AND s.price_date = u.price_date)),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-08-02', DATE '2026-10-31', INTERVAL 1 DAY)) AS DATE) AS date),
present AS (
  SELECT d.date, g.coin_id, arg_max(g.price_usd, g.price_date) AS price, arg_max(g.market_cap, g.price_date) AS cap
  FROM days d JOIN good g ON g.price_date BETWEEN d.date - 6 AND d.date GROUP BY ALL),
steps AS (
  SELECT b.date, count(*) AS coins, sum(a.cap * (b.price / a.price)) / sum(a.cap) AS growth
  FROM present a JOIN present b ON a.coin_id = b.coin_id AND a.date = b.date - 1 GROUP BY ALL)
SELECT date, coalesce(coins, 0),
       100 * product(CASE WHEN date > DATE '2026-08-03' THEN coalesce(growth, 1) ELSE 1 END) OVER (ORDER BY date)
FROM days LEFT JOIN steps USING (date) WHERE date >= DATE '2026-08-03'"""

PRICE_KNOWN_AT_QUOTE_SQL = """
WITH quotes AS (SELECT DISTINCT src_pos, id, last_updated, current_price FROM market_quotes),
known AS (
  SELECT q.src_pos, arg_max({'date': p.date, 'price': p.price}, (p.date, p.loaded_at, p.src_pos)) AS last
  FROM quotes q JOIN price_points p ON p.coin_id = q.id AND p.loaded_at <= q.last_updated
  WHERE p.price > 0 AND isfinite(p.price) GROUP BY q.src_pos)
SELECT src_pos, id, last_updated, current_price, last.date, last.price,
       CASE WHEN isfinite(current_price) AND current_price <> 0 THEN current_price / last.price - 1 END
FROM quotes LEFT JOIN known USING (src_pos)"""

CLEANED_AS_KNOWN_SQL = """
WITH versions AS (
  SELECT *, CAST(last_updated AT TIME ZONE 'UTC' AS DATE) AS price_date FROM market_quotes
  QUALIFY row_number() OVER (PARTITION BY id, price_date, loaded_at ORDER BY src_pos DESC) = 1)
SELECT id, symbol, name, current_price, market_cap, total_volume, high_24h, low_24h, price_change_percentage_24h, price_date,
       loaded_at, lead(loaded_at) OVER (PARTITION BY id, price_date ORDER BY loaded_at)
FROM versions"""

PERIOD_CANDLES_SQL = """
WITH quotes AS (
  SELECT DISTINCT id, current_price, last_updated, loaded_at, src_pos, CAST(last_updated AT TIME ZONE 'UTC' AS DATE) AS day
  FROM market_quotes WHERE current_price > 0 AND isfinite(current_price)),
periods AS (
  SELECT *, 'day' AS period, day AS start FROM quotes
  UNION ALL SELECT *, 'week', date_trunc('week', day) FROM quotes
  UNION ALL SELECT *, 'month', date_trunc('month', day) FROM quotes)
SELECT id, period, CAST(start AS DATE), arg_min(current_price, (last_updated, loaded_at, src_pos)), max(current_price), min(current_price),
       arg_max(current_price, (last_updated, loaded_at, src_pos)), count(*)
FROM periods GROUP BY id, period, start"""

EXPECTED_SQL = {
    "period_candles": PERIOD_CANDLES_SQL,
    "market_index": MARKET_INDEX_SQL,
    "price_known_at_quote": PRICE_KNOWN_AT_QUOTE_SQL,
    "cleaned_as_known": CLEANED_AS_KNOWN_SQL,
    "daily_returns": DAILY_RETURNS_SQL,
    "dedup_market": DEDUP_MARKET_SQL,
    "dedup_history": DEDUP_HISTORY_SQL,
    "clean_market": CLEAN_MARKET_SQL,
    "clean_history": CLEAN_HISTORY_SQL,
    "filter_as_of_day": FILTER_AS_OF_DAY_SQL,
    "filter_watchlist": FILTER_WATCHLIST_SQL,
    "filter_trailing_days": FILTER_TRAILING_DAYS_SQL,
    "filter_date_range": FILTER_DATE_RANGE_SQL,
    "filter_coins": FILTER_COINS_SQL,
    "max_date_per_coin": MAX_DATE_PER_COIN_SQL,
    "latest_per_coin": LATEST_PER_COIN_SQL,
    "window_min_price": WINDOW_MIN_PRICE_SQL,
    "window_first_price": WINDOW_FIRST_PRICE_SQL,
    "sum_cap_and_volume": SUM_CAP_AND_VOLUME_SQL,
    "count_distinct_coins": COUNT_DISTINCT_COINS_SQL,
    "top_k_by_cap": TOP_K_BY_CAP_SQL,
    "sort_by_cap": SORT_BY_CAP_SQL,
    "page_by_cap": PAGE_BY_CAP_SQL,
    "coins_left_feed": COINS_LEFT_FEED_SQL,
    "raw_load_counts": RAW_LOAD_COUNTS_SQL,
    "timestamp_to_date": TIMESTAMP_TO_DATE_SQL,
    "relative_change": RELATIVE_CHANGE_SQL,
    "mart_top_coins": MART_TOP_COINS_SQL,
    "mart_portfolio": MART_PORTFOLIO_SQL,
    "mart_price_change": MART_PRICE_CHANGE_SQL,
    "mart_change_from_start": MART_CHANGE_FROM_START_SQL,
    "mart_market_overview": MART_MARKET_OVERVIEW_SQL,
    "dash_kpis": DASH_KPIS_SQL,
    "dash_top_bar": DASH_TOP_BAR_SQL,
    "dash_details": DASH_DETAILS_SQL,
    "dash_trend": DASH_TREND_SQL,
    "dash_trend_range": DASH_TREND_RANGE_SQL,
    "split_failed_responses": SPLIT_FAILED_RESPONSES_SQL,
    "decode_json_bodies": DECODE_JSON_BODIES_SQL,
    "scan_price_history": SCAN_PRICE_HISTORY_SQL,
    "scan_market_snapshots": SCAN_MARKET_SNAPSHOTS_SQL,
    "stamp_loaded_at": STAMP_LOADED_AT_SQL,
    "scan_layer_table": SCAN_LAYER_TABLE_SQL,
    "default_loaded_at": DEFAULT_LOADED_AT_SQL,
    "write_sorted": WRITE_SORTED_SQL,
    "overwrite_mart": OVERWRITE_MART_SQL,
    "rebuild_range": REBUILD_RANGE_SQL,
    "rebuild_history_range": REBUILD_HISTORY_RANGE_SQL,
    "refresh_marts": REFRESH_MARTS_SQL,
    "late_quotes": LATE_QUOTES_SQL,
    "fetch_day_coverage": FETCH_DAY_COVERAGE_SQL,
    "price_return_stats": PRICE_RETURN_STATS_SQL,
    "cap_dominance": CAP_DOMINANCE_SQL,
    "daily_cap_rank": DAILY_CAP_RANK_SQL,
    "rank_moves": RANK_MOVES_SQL,
}
