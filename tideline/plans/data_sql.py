"""Reference SQL (DuckDB dialect) of the raw-table jobs in ``data_jobs``.

Each constant states, over views named like the raw tables, what the job of
the same name returns; the tests run both and compare.
"""

# Current version of every (symbol, bar_date): latest fetched_at, then the larger fetch_id; NaN as NULL.
CURRENT_BARS_CTE = """
cur AS (
  SELECT symbol, bar_date AS date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         volume, fetch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, bar_date
                                     ORDER BY fetched_at DESC, fetch_id DESC) AS rk
        FROM fetched_bars)
  WHERE rk = 1
),
clean AS (
  SELECT symbol, date, open, high, low, close, adj_close, volume, fetch_id FROM cur
  WHERE open IS NOT NULL AND close IS NOT NULL AND open > 0 AND close > 0
)"""

INGEST_BARS_SQL = "WITH " + CURRENT_BARS_CTE + "\nSELECT * FROM clean"

MISSING_PRICE_ROWS_SQL = "WITH " + CURRENT_BARS_CTE + """
SELECT symbol, date, open, close, open IS NULL AS missing_open, close IS NULL AS missing_close
FROM cur WHERE open IS NULL OR close IS NULL"""

BAD_PRICE_ROWS_SQL = "WITH " + CURRENT_BARS_CTE + """
SELECT symbol, date, open, high, low, close,
       CASE WHEN open <= 0 OR close <= 0 THEN 'non_positive' ELSE 'high_below_low' END AS reason
FROM cur
WHERE open IS NOT NULL AND close IS NOT NULL
  AND (open <= 0 OR close <= 0 OR (high IS NOT NULL AND low IS NOT NULL AND high < low))"""

BAR_QUALITY_REPORT_SQL = "WITH " + CURRENT_BARS_CTE + """
SELECT symbol, count(*) AS total_rows,
       count_if(open IS NULL OR close IS NULL) AS missing_rows,
       count_if(open IS NOT NULL AND close IS NOT NULL AND (open <= 0 OR close <= 0)) AS non_positive_rows,
       count_if(open IS NOT NULL AND close IS NOT NULL AND open > 0 AND close > 0) AS clean_rows
FROM cur GROUP BY symbol"""

BAR_REVISIONS_SQL = """
WITH r AS (
  SELECT DISTINCT fetch_id, symbol, bar_date, fetched_at,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM fetched_bars
), agg AS (
  SELECT symbol, bar_date, count(DISTINCT fetch_id) AS deliveries,
         count(DISTINCT close) AS close_values, count(DISTINCT open) AS open_values
  FROM r GROUP BY symbol, bar_date
), ranked AS (
  SELECT symbol, bar_date, close,
         row_number() OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at, fetch_id) AS first_rk,
         row_number() OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at DESC, fetch_id DESC) AS last_rk
  FROM r
)
SELECT a.symbol, a.bar_date AS date, a.deliveries, a.close_values, a.open_values,
       f.close AS first_close, l.close AS current_close
FROM agg a
JOIN ranked f ON f.symbol = a.symbol AND f.bar_date = a.bar_date AND f.first_rk = 1
JOIN ranked l ON l.symbol = a.symbol AND l.bar_date = a.bar_date AND l.last_rk = 1
WHERE a.close_values > 1 OR a.open_values > 1"""

BAR_COVERAGE_SQL = "WITH " + CURRENT_BARS_CTE + """,
n AS (SELECT symbol, date, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn FROM clean)
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS clean_rows,
       count_if(date BETWEEN DATE '2014-01-01' AND DATE '2021-12-31') AS standard_rows,
       min(CASE WHEN rn = 50 THEN date END) AS first_signal_date
FROM n GROUP BY symbol"""

FETCH_DELIVERY_CHECK_SQL = """
WITH d AS (
  SELECT fetch_id, count(*) AS rows_delivered, count(DISTINCT bar_date) AS distinct_days
  FROM fetched_bars GROUP BY fetch_id
), ids AS (SELECT fetch_id FROM fetch_log UNION SELECT fetch_id FROM d)
SELECT ids.fetch_id, l.status,
       coalesce(d.rows_delivered, 0) AS rows_delivered,
       coalesce(d.distinct_days, 0) AS distinct_days,
       coalesce(d.rows_delivered, 0) - coalesce(d.distinct_days, 0) AS repeated_rows,
       l.rows_returned AS rows_logged,
       CASE WHEN l.fetch_id IS NULL THEN true
            WHEN l.rows_returned IS NOT NULL AND l.rows_returned <> coalesce(d.rows_delivered, 0) THEN true
            ELSE false END AS mismatch
FROM ids LEFT JOIN fetch_log l ON l.fetch_id = ids.fetch_id LEFT JOIN d ON d.fetch_id = ids.fetch_id"""

FETCH_FAILURE_SUMMARY_SQL = """
SELECT symbol, feed, CAST(date_trunc('month', timezone('UTC', requested_at)) AS DATE) AS month,
       count(*) AS downloads, count_if(status = 'ok') AS ok, count_if(status = 'partial') AS partial,
       count_if(status IN ('error', 'timeout')) AS failed,
       count(*) - count_if(status = 'ok') - count_if(status = 'partial')
         - count_if(status IN ('error', 'timeout')) AS other,
       count_if(status IN ('error', 'timeout')) / count(*) AS failure_rate
FROM fetch_log GROUP BY ALL"""

LATE_DELIVERIES_SQL = """
SELECT fetch_id, min(symbol) AS symbol, min(fetched_at) AS fetched_at,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       (epoch_us(max(landed_at)) - epoch_us(min(fetched_at))) / 3600000000.0 AS delay_hours,
       count(*) AS rows
FROM fetched_bars GROUP BY fetch_id
HAVING (epoch_us(max(landed_at)) - epoch_us(min(fetched_at))) / 3600000000.0 > 24"""

CURRENT_INSTRUMENTS_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY updated_at DESC) AS rk FROM instruments
), n AS (SELECT symbol, count(DISTINCT updated_at) AS versions FROM instruments GROUP BY symbol)
SELECT v.symbol,
       regexp_replace(regexp_replace(v.name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS name,
       exchange, currency, asset_class, leverage, listed_on, delisted_on, updated_at, n.versions
FROM v JOIN n ON n.symbol = v.symbol WHERE v.rk = 1"""

SMA_SERIES_SQL = "WITH " + CURRENT_BARS_CTE + """
SELECT symbol, date, close,
       CASE WHEN count(*) OVER w = 50 THEN avg(close) OVER w END AS sma
FROM clean
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)"""

SMA_MULTI_WINDOW_SQL = "WITH " + CURRENT_BARS_CTE + """
SELECT symbol, date, close,
       CASE WHEN count(*) OVER w10 = 10 THEN avg(close) OVER w10 END AS sma_10,
       CASE WHEN count(*) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
       CASE WHEN count(*) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50,
       CASE WHEN count(*) OVER w100 = 100 THEN avg(close) OVER w100 END AS sma_100,
       CASE WHEN count(*) OVER w200 = 200 THEN avg(close) OVER w200 END AS sma_200
FROM clean
WINDOW w10 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
       w100 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 99 PRECEDING AND CURRENT ROW),
       w200 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)"""

DELIVERY_REVISION_RATE_SQL = """
WITH delivered AS (
  SELECT DISTINCT fetch_id, symbol, bar_date, fetched_at,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM fetched_bars
),
compared AS (
  SELECT d.fetch_id, d.fetched_at, d.open, d.close,
         (SELECT count(*) FROM delivered e WHERE e.symbol = d.symbol AND e.bar_date = d.bar_date
            AND (e.fetched_at, e.fetch_id) < (d.fetched_at, d.fetch_id)) AS earlier,
         (SELECT arg_max(e.open, (e.fetched_at, e.fetch_id)) FROM delivered e WHERE e.symbol = d.symbol AND e.bar_date = d.bar_date
            AND e.open IS NOT NULL AND (e.fetched_at, e.fetch_id) < (d.fetched_at, d.fetch_id)) AS known_open,
         (SELECT arg_max(e.close, (e.fetched_at, e.fetch_id)) FROM delivered e WHERE e.symbol = d.symbol AND e.bar_date = d.bar_date
            AND e.close IS NOT NULL AND (e.fetched_at, e.fetch_id) < (d.fetched_at, d.fetch_id)) AS known_close
  FROM delivered d
)
SELECT feed, CAST(date_trunc('month', fetched_at) AS DATE) AS month, count(*) AS bars, count_if(earlier > 0) AS redelivered,
       count_if(coalesce(open <> known_open, false) OR coalesce(close <> known_close, false)) AS revising,
       count_if(coalesce(open <> known_open, false) OR coalesce(close <> known_close, false)) / count(*) AS revision_rate
FROM compared LEFT JOIN (SELECT fetch_id, feed FROM fetch_log) USING (fetch_id)
GROUP BY feed, month"""

# Every symbol beside every trading day of its span.
REDOWNLOAD_PLAN_SQL = "WITH " + CURRENT_BARS_CTE + """,
days AS (SELECT date, row_number() OVER (ORDER BY date) AS day FROM (SELECT DISTINCT date FROM clean)),
inst AS (
  SELECT symbol, listed_on, delisted_on
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY updated_at DESC) AS k FROM instruments) WHERE k = 1
),
spans AS (
  SELECT symbol, coalesce(listed_on, first) AS first, coalesce(delisted_on, (SELECT max(date) FROM days)) AS last
  FROM inst FULL JOIN (SELECT symbol, min(date) AS first FROM clean GROUP BY symbol) USING (symbol)
),
missing AS (
  SELECT s.symbol, d.date, d.day, d.day - row_number() OVER (PARTITION BY s.symbol ORDER BY d.day) AS run,
         EXISTS (SELECT 1 FROM cur WHERE cur.symbol = s.symbol AND cur.date = d.date) AS bad
  FROM spans s JOIN days d ON d.date BETWEEN s.first AND s.last
  WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.symbol = s.symbol AND c.date = d.date)
)
SELECT symbol, min(date) AS first_day, max(date) AS last_day, count(*) AS missing_days, count_if(bad) AS bad_days
FROM missing GROUP BY symbol, run"""
