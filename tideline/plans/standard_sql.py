"""Reference SQL (DuckDB dialect) of the standard-run jobs in ``standard_jobs``.

The EMAs and the account are written as recursive CTEs that step one row at
a time, exactly as the rules are stated, so they check the grouped pandas
pass and the transition-row fold of the Spark plans independently.
"""

from tideline.plans.data_sql import CURRENT_BARS_CTE

# Indicators over the whole clean history: row numbers, SMA 50, EMA 12/26, MACD and its
# span-9 signal line seeded at row 26.
INDICATOR_CTES = CURRENT_BARS_CTE + """,
n AS (
  SELECT symbol, date, open, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn,
         CASE WHEN count(*) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma
  FROM clean
  WINDOW w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
e(symbol, rn, f, s, g) AS (
  SELECT symbol, rn, close, close, CAST(NULL AS DOUBLE) FROM n WHERE rn = 1
  UNION ALL
  SELECT n.symbol, n.rn,
         e.f + (2.0 / 13.0) * (n.close - e.f),
         e.s + (2.0 / 27.0) * (n.close - e.s),
         CASE WHEN n.rn = 26 THEN (e.f + (2.0 / 13.0) * (n.close - e.f)) - (e.s + (2.0 / 27.0) * (n.close - e.s))
              WHEN n.rn > 26 THEN e.g + 0.2 * (((e.f + (2.0 / 13.0) * (n.close - e.f))
                                               - (e.s + (2.0 / 27.0) * (n.close - e.s))) - e.g)
         END
  FROM e JOIN n ON n.symbol = e.symbol AND n.rn = e.rn + 1
),
ind AS (
  SELECT n.symbol, n.date, n.open, n.close, n.rn, n.sma,
         CASE WHEN n.rn >= 12 THEN e.f END AS ema_fast,
         CASE WHEN n.rn >= 26 THEN e.s END AS ema_slow,
         CASE WHEN n.rn >= 26 THEN e.f - e.s END AS macd,
         CASE WHEN n.rn >= 34 THEN e.g END AS macd_ema
  FROM n JOIN e ON e.symbol = n.symbol AND e.rn = n.rn
)"""

# The standard run: rows from 50 on, dated 2014-01-01 to 2021-12-31, capital 100000.
STANDARD_CTES = INDICATOR_CTES + """,
sg AS (
  SELECT *, CASE WHEN abs(macd - macd_ema) <= 1e-9 * close THEN 'no signal'
                 WHEN macd > macd_ema THEN 'long' ELSE 'short' END AS macd_signal
  FROM ind WHERE rn >= 50 AND date BETWEEN DATE '2014-01-01' AND DATE '2021-12-31'
),
k AS (
  SELECT *, CASE exposure WHEN 'long' THEN 1 WHEN 'short' THEN -1 ELSE 0 END AS side,
         row_number() OVER (PARTITION BY symbol ORDER BY date) AS k
  FROM (SELECT *, CASE WHEN close - sma > 1e-9 * close THEN 'long'
                       WHEN sma - close > 1e-9 * close AND macd_signal = 'short' THEN 'short'
                       ELSE 'cash' END AS exposure FROM sg)
),
acct(symbol, k, side, entry, held, cum, qty, pnl, bal) AS (
  SELECT symbol, k, side,
         CAST(CASE WHEN side <> 0 THEN close ELSE 0.0 END AS DOUBLE),
         CASE WHEN side <> 0 THEN CAST(round_even(100000.0 / close, 0) AS BIGINT) ELSE CAST(0 AS BIGINT) END,
         CAST(0.0 AS DOUBLE),
         CASE WHEN side <> 0 THEN CAST(round_even(100000.0 / close, 0) AS BIGINT) ELSE CAST(0 AS BIGINT) END,
         CAST(0.0 AS DOUBLE), CAST(100000.0 AS DOUBLE)
  FROM k WHERE k = 1
  UNION ALL
  SELECT r.symbol, r.k, r.side,
         CASE WHEN r.side <> a.side THEN CASE WHEN r.side <> 0 THEN r.close ELSE 0.0 END
              WHEN r.side = 0 THEN 0.0 ELSE a.entry END,
         CASE WHEN r.side <> a.side THEN
                CASE WHEN r.side <> 0 THEN CAST(round_even((100000.0 + (a.cum + a.side * (r.close - a.entry) * a.held))
                                                           / r.close, 0) AS BIGINT) ELSE 0 END
              ELSE a.held END,
         a.cum + CASE WHEN r.side <> a.side THEN a.side * (r.close - a.entry) * a.held ELSE 0.0 END,
         CASE WHEN r.side <> a.side THEN
                CASE WHEN r.side <> 0 THEN CAST(round_even((100000.0 + (a.cum + a.side * (r.close - a.entry) * a.held))
                                                           / r.close, 0) AS BIGINT) ELSE 0 END
              WHEN r.side = 0 THEN 0 ELSE NULL END,
         CASE WHEN r.side <> a.side THEN a.side * (r.close - a.entry) * a.held ELSE 0.0 END,
         CASE WHEN r.side <> a.side OR r.side = 0
              THEN 100000.0 + (a.cum + CASE WHEN r.side <> a.side THEN a.side * (r.close - a.entry) * a.held ELSE 0.0 END)
         END
  FROM acct a JOIN k r ON r.symbol = a.symbol AND r.k = a.k + 1
),
d AS (
  SELECT k.symbol, k.date, k.close, k.sma, k.macd, k.macd_ema, k.macd_signal, k.exposure, k.side, k.k,
         a.entry AS entry_price, a.qty AS trade_qty, a.pnl AS realised_pnl, a.bal AS balance,
         a.cum AS cumulative_pnl, a.held,
         100000.0 + a.cum + k.side * a.held * (k.close - a.entry) AS strategy_value
  FROM k JOIN acct a ON a.symbol = k.symbol AND a.k = k.k
),
dd AS (
  SELECT *,
         100000.0 * close / first_value(close) OVER w AS hold_value,
         CASE WHEN lag(close) OVER w > 0 THEN ln(close / lag(close) OVER w) END AS hold_log_return,
         CASE WHEN strategy_value > 0 AND lag(strategy_value) OVER w > 0
              THEN ln(strategy_value / lag(strategy_value) OVER w) END AS strategy_log_return,
         side * held AS position,
         side * held - coalesce(lag(side * held) OVER w, 0) AS trade,
         coalesce(lag(side) OVER w, 0) AS prev_side,
         coalesce(lag(entry_price) OVER w, 0.0) AS prev_entry,
         coalesce(lag(exposure) OVER w, 'cash') AS prev_exposure
  FROM d WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
tot AS (
  SELECT symbol, count(*) AS rows,
         arg_min(strategy_value, date) AS s_first, arg_max(strategy_value, date) AS s_last,
         arg_min(hold_value, date) AS h_first, arg_max(hold_value, date) AS h_last,
         stddev_samp(strategy_log_return) AS s_vol, stddev_samp(hold_log_return) AS h_vol,
         stddev_samp(CASE WHEN strategy_log_return < 0 THEN strategy_log_return END) AS s_down,
         stddev_samp(CASE WHEN hold_log_return < 0 THEN hold_log_return END) AS h_down
  FROM dd GROUP BY symbol
),
totals AS (
  SELECT symbol, 'strategy' AS portfolio, s_first AS first_value, s_last AS last_value,
         s_last / NULLIF(s_first, 0) - 1 AS total_return, rows, s_vol AS vol, s_down AS down FROM tot
  UNION ALL
  SELECT symbol, 'hold', h_first, h_last, h_last / NULLIF(h_first, 0) - 1, rows, h_vol, h_down FROM tot
),
cg AS (
  SELECT *, rows / 252.0 AS years,
         CASE WHEN total_return IS NOT NULL AND last_value > 0
              THEN pow(1 + total_return, 252.0 / rows) - 1 END AS cagr
  FROM totals
),
rr AS (
  SELECT symbol, date,
         CASE WHEN count(strategy_log_return) OVER r = 252 AND count(hold_log_return) OVER r = 252
              THEN exp(sum(strategy_log_return) OVER r) - 1 END AS strategy_return,
         CASE WHEN count(strategy_log_return) OVER r = 252 AND count(hold_log_return) OVER r = 252
              THEN exp(sum(hold_log_return) OVER r) - 1 END AS hold_return
  FROM dd WINDOW r AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
),
yr AS (
  SELECT symbol, year(date) AS y, sum(strategy_log_return) AS s, sum(hold_log_return) AS h
  FROM dd GROUP BY symbol, year(date)
),
yrs AS (
  SELECT symbol, unnest(range(lo, hi + 1)) AS y
  FROM (SELECT symbol, min(y) AS lo, max(y) AS hi FROM yr GROUP BY symbol)
),
annual AS (
  SELECT yrs.symbol, CAST(yrs.y AS VARCHAR) AS year,
         exp(coalesce(yr.s, 0.0)) - 1 AS strategy_return, exp(coalesce(yr.h, 0.0)) - 1 AS hold_return
  FROM yrs LEFT JOIN yr ON yr.symbol = yrs.symbol AND yr.y = yrs.y
),
stats_cagr AS (
  SELECT symbol, 'cagr' AS basis, portfolio, cagr AS ret, vol * sqrt(252) AS volatility,
         down * sqrt(252) AS downside_volatility
  FROM cg
),
stats_rolling AS (
  SELECT symbol, 'rolling' AS basis, 'strategy' AS portfolio, avg(strategy_return) AS ret,
         stddev_samp(strategy_return) AS volatility,
         stddev_samp(CASE WHEN strategy_return < 0 THEN strategy_return END) AS downside_volatility
  FROM rr GROUP BY symbol
  UNION ALL
  SELECT symbol, 'rolling', 'hold', avg(hold_return), stddev_samp(hold_return),
         stddev_samp(CASE WHEN hold_return < 0 THEN hold_return END)
  FROM rr GROUP BY symbol
),
stats_annual AS (
  SELECT symbol, 'annual' AS basis, 'strategy' AS portfolio, avg(strategy_return) AS ret,
         stddev_samp(strategy_return) AS volatility,
         stddev_samp(CASE WHEN strategy_return < 0 THEN strategy_return END) AS downside_volatility
  FROM annual GROUP BY symbol
  UNION ALL
  SELECT symbol, 'annual', 'hold', avg(hold_return), stddev_samp(hold_return),
         stddev_samp(CASE WHEN hold_return < 0 THEN hold_return END)
  FROM annual GROUP BY symbol
),
stats AS (
  SELECT *, ret / NULLIF(volatility, 0) AS sharpe, ret / NULLIF(downside_volatility, 0) AS sortino
  FROM (SELECT * FROM stats_rolling UNION ALL SELECT * FROM stats_annual UNION ALL SELECT * FROM stats_cagr)
)"""

_WITH = "WITH RECURSIVE " + STANDARD_CTES

EMA_SERIES_SQL = "WITH RECURSIVE " + INDICATOR_CTES + "\nSELECT symbol, date, close, ema_fast, ema_slow FROM ind"

MACD_SERIES_SQL = "WITH RECURSIVE " + INDICATOR_CTES + "\nSELECT symbol, date, macd, macd_ema FROM ind"

INDICATORS_SQL = "WITH RECURSIVE " + INDICATOR_CTES + """
SELECT symbol, date, open, close, sma, ema_fast, ema_slow, macd, macd_ema FROM ind WHERE rn >= 50"""

MACD_SIGNAL_SQL = "WITH RECURSIVE " + INDICATOR_CTES + """
SELECT symbol, date, macd, macd_ema,
       CASE WHEN abs(macd - macd_ema) <= 1e-9 * close THEN 'no signal'
            WHEN macd > macd_ema THEN 'long' ELSE 'short' END AS macd_signal
FROM ind WHERE rn >= 50"""

EXPOSURE_SIGNALS_SQL = _WITH + """
SELECT symbol, date, close, sma, macd, macd_ema, macd_signal, exposure, side FROM k"""

NO_SIGNAL_ROWS_SQL = _WITH + """
SELECT symbol, date, close, macd, macd_ema, exposure FROM k WHERE macd_signal = 'no signal'"""

EXPOSURE_COUNTS_SQL = _WITH + """
SELECT symbol, count(*) AS rows, count_if(exposure = 'long') AS long_rows,
       count_if(exposure = 'short') AS short_rows, count_if(exposure = 'cash') AS cash_rows,
       count_if(macd_signal = 'no signal') AS no_signal_rows
FROM k GROUP BY symbol"""

POSITION_CHANGES_SQL = _WITH + """
SELECT symbol, date, prev_exposure AS from_exposure, exposure AS to_exposure,
       CASE WHEN prev_exposure = 'cash' THEN 'entry' WHEN exposure = 'cash' THEN 'exit' ELSE 'reversal' END AS kind,
       close
FROM dd WHERE exposure <> prev_exposure"""

ENTRY_PRICES_SQL = _WITH + """
SELECT symbol, date, exposure, close, side <> 0 AND side <> prev_side AS is_entry, entry_price FROM dd"""

UNIT_PNL_SQL = _WITH + """
SELECT symbol, date, close,
       CASE WHEN side <> prev_side AND prev_side <> 0 THEN prev_side * (close - prev_entry) ELSE 0.0 END AS unit_pnl
FROM dd"""

LEDGER_SQL = _WITH + """
SELECT symbol, date, close, sma, macd, macd_ema, macd_signal, exposure, entry_price, trade_qty,
       realised_pnl, balance
FROM dd"""

REALISED_PNL_RUNNING_SQL = _WITH + """
SELECT symbol, date, realised_pnl, cumulative_pnl, 100000.0 + cumulative_pnl AS settled_cash FROM dd"""

STRATEGY_VALUE_SQL = _WITH + "\nSELECT symbol, date, close, exposure, strategy_value FROM dd"

SIGNED_POSITION_SQL = _WITH + "\nSELECT symbol, date, exposure, position, trade FROM dd"

TRADE_LIST_SQL = _WITH + """,
marks AS (
  SELECT symbol, date, exposure, entry_price, trade_qty, k,
         lead(date) OVER m AS exit_date, lead(close) OVER m AS exit_price,
         lead(realised_pnl) OVER m AS exit_pnl, lead(k) OVER m AS exit_k
  FROM dd WHERE exposure <> prev_exposure
  WINDOW m AS (PARTITION BY symbol ORDER BY date)
),
n_rows AS (SELECT symbol, count(*) AS n FROM dd GROUP BY symbol)
SELECT marks.symbol, date AS entry_date, exposure AS side, entry_price, trade_qty AS qty, exit_date, exit_price,
       exit_pnl AS pnl, coalesce(exit_k, n + 1) - k AS holding_rows
FROM marks JOIN n_rows ON n_rows.symbol = marks.symbol WHERE exposure <> 'cash'"""

YEARLY_TRADES_SQL = _WITH + """
SELECT symbol, CAST(year(date) AS VARCHAR) AS year, count_if(trade <> 0) AS trades, count_if(trade > 0) AS buys,
       count_if(trade < 0) AS sells, count_if(trade > 0) - count_if(trade < 0) AS net
FROM dd GROUP BY symbol, year(date)"""

DATE_BOUNDS_SQL = _WITH + """
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS rows FROM dd GROUP BY symbol"""

DAILY_RETURNS_SQL = _WITH + """
SELECT symbol, date, close, exposure, trade_qty, balance, hold_value, strategy_value, hold_log_return,
       strategy_log_return
FROM dd"""

ROLLING_RETURNS_SQL = _WITH + "\nSELECT symbol, date, strategy_return, hold_return FROM rr WHERE strategy_return IS NOT NULL"

ANNUAL_RETURNS_SQL = _WITH + "\nSELECT symbol, year, strategy_return, hold_return FROM annual"

TOTAL_RETURN_SQL = _WITH + "\nSELECT symbol, portfolio, first_value, last_value, total_return, rows FROM totals"

CAGR_SQL = _WITH + "\nSELECT symbol, portfolio, total_return, years, cagr FROM cg"

STATS_ROLLING_SQL = _WITH + "\nSELECT * FROM stats WHERE basis = 'rolling'"

STATS_ANNUAL_SQL = _WITH + "\nSELECT * FROM stats WHERE basis = 'annual'"

STATS_CAGR_SQL = _WITH + "\nSELECT * FROM stats WHERE basis = 'cagr'"

FILTER_RESULTS_SQL = _WITH + """
SELECT symbol, date, close, exposure, strategy_value, strategy_log_return FROM dd
WHERE exposure = 'short' AND date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31' AND strategy_log_return < 0"""

SORT_RESULTS_SQL = _WITH + """
SELECT row_number() OVER (ORDER BY strategy_log_return DESC NULLS LAST, symbol, date) AS position,
       symbol, date, strategy_log_return, exposure
FROM dd"""

PAGE_RESULTS_SQL = _WITH + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY strategy_log_return DESC NULLS LAST, symbol, date) AS position,
         symbol, date, strategy_log_return, exposure
  FROM dd)
WHERE position BETWEEN 51 AND 75"""

PANEL_SERIES_SQL = _WITH + """
SELECT symbol, date, 'price' AS panel, 'close' AS series, close AS value FROM dd
UNION ALL SELECT symbol, date, 'price', 'sma', sma FROM dd
UNION ALL SELECT symbol, date, 'macd', 'macd', macd FROM dd
UNION ALL SELECT symbol, date, 'macd', 'macd_ema', macd_ema FROM dd
UNION ALL SELECT symbol, date, 'exposure', 'position', CAST(position AS DOUBLE) FROM dd
UNION ALL SELECT symbol, date, 'daily_log_return', 'hold', hold_log_return FROM dd
UNION ALL SELECT symbol, date, 'daily_log_return', 'strategy', strategy_log_return FROM dd
UNION ALL SELECT symbol, date, 'portfolio_value', 'hold', hold_value FROM dd
UNION ALL SELECT symbol, date, 'portfolio_value', 'strategy', strategy_value FROM dd"""

STRATEGY_LEADERBOARD_SQL = _WITH + """,
w AS (
  SELECT symbol, max(CASE WHEN portfolio = 'strategy' THEN cagr END) AS strategy_cagr,
         max(CASE WHEN portfolio = 'hold' THEN cagr END) AS hold_cagr
  FROM cg GROUP BY symbol
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY strategy_cagr - hold_cagr DESC, symbol) AS INTEGER) AS rank,
         symbol, strategy_cagr, hold_cagr, strategy_cagr - hold_cagr AS excess
  FROM w WHERE strategy_cagr IS NOT NULL AND hold_cagr IS NOT NULL)
WHERE rank <= 20"""

DEFAULT_BACKTEST_SQL = _WITH + """
SELECT date, close, exposure, trade_qty, balance, hold_value, strategy_value, hold_log_return, strategy_log_return
FROM dd WHERE symbol = 'QLX'"""

EXPORT_RESULTS_CSV_SQL = DAILY_RETURNS_SQL

EXPORT_RECORDS_SQL = ANNUAL_RETURNS_SQL

STATS_REPORT_SQL = _WITH + """,
w AS (
  SELECT symbol, basis,
         max(CASE WHEN portfolio = 'strategy' THEN ret END) AS s1, max(CASE WHEN portfolio = 'hold' THEN ret END) AS h1,
         max(CASE WHEN portfolio = 'strategy' THEN volatility END) AS s2,
         max(CASE WHEN portfolio = 'hold' THEN volatility END) AS h2,
         max(CASE WHEN portfolio = 'strategy' THEN downside_volatility END) AS s3,
         max(CASE WHEN portfolio = 'hold' THEN downside_volatility END) AS h3,
         max(CASE WHEN portfolio = 'strategy' THEN sharpe END) AS s4, max(CASE WHEN portfolio = 'hold' THEN sharpe END) AS h4,
         max(CASE WHEN portfolio = 'strategy' THEN sortino END) AS s5, max(CASE WHEN portfolio = 'hold' THEN sortino END) AS h5
  FROM stats GROUP BY symbol, basis
)
SELECT symbol, basis, 1 AS position, CASE WHEN basis = 'cagr' THEN 'CAGR' ELSE 'Avg. Return' END AS metric,
       printf('%.2f', s1 * 100) || '%' AS strategy, printf('%.2f', h1 * 100) || '%' AS hold FROM w
UNION ALL SELECT symbol, basis, 2, 'Vol.', printf('%.2f', s2 * 100) || '%', printf('%.2f', h2 * 100) || '%' FROM w
UNION ALL SELECT symbol, basis, 3, 'Vol. -ve Return', printf('%.2f', s3 * 100) || '%', printf('%.2f', h3 * 100) || '%' FROM w
UNION ALL SELECT symbol, basis, 4, 'Sharpe', printf('%.4f', s4), printf('%.4f', h4) FROM w
UNION ALL SELECT symbol, basis, 5, 'Sortino', printf('%.4f', s5), printf('%.4f', h5) FROM w"""

STATS_BY_EXCHANGE_SQL = _WITH + """,
ci AS (
  SELECT symbol, exchange, asset_class
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY updated_at DESC) AS rk FROM instruments)
  WHERE rk = 1
),
w AS (
  SELECT symbol, max(CASE WHEN portfolio = 'strategy' THEN cagr END) AS s,
         max(CASE WHEN portfolio = 'hold' THEN cagr END) AS h
  FROM cg GROUP BY symbol
)
SELECT ci.exchange, ci.asset_class, count(*) AS symbols, avg(w.s) AS mean_strategy_cagr,
       avg(w.h) AS mean_hold_cagr,
       count_if(w.s IS NOT NULL AND w.h IS NOT NULL AND w.s > w.h)
         / NULLIF(count_if(w.s IS NOT NULL AND w.h IS NOT NULL), 0) AS beat_share
FROM w LEFT JOIN ci ON ci.symbol = w.symbol
GROUP BY ci.exchange, ci.asset_class"""

YEARLY_EXPOSURE_MIX_SQL = _WITH + """
SELECT symbol, CAST(year(date) AS VARCHAR) AS year, count(*) AS rows,
       count_if(exposure = 'long') / count(*) AS long_share,
       count_if(exposure = 'short') / count(*) AS short_share,
       count_if(exposure = 'cash') / count(*) AS cash_share
FROM k GROUP BY symbol, year(date)"""

# Every symbol beside every date, each account at its latest value.
EQUAL_STAKE_PORTFOLIO_SQL = _WITH + """,
days AS (SELECT date, count(*) AS active_symbols FROM dd GROUP BY date),
latest AS (
  SELECT days.date, days.active_symbols,
         last_value(dd.strategy_value IGNORE NULLS) OVER w AS strategy, last_value(dd.hold_value IGNORE NULLS) OVER w AS hold
  FROM days CROSS JOIN (SELECT DISTINCT symbol FROM dd) s LEFT JOIN dd ON dd.symbol = s.symbol AND dd.date = days.date
  WINDOW w AS (PARTITION BY s.symbol ORDER BY days.date)
)
SELECT date, active_symbols, avg(coalesce(strategy, 100000.0)) AS strategy_value, avg(coalesce(hold, 100000.0)) AS hold_value
FROM latest GROUP BY date, active_symbols"""

WINNER_PERSISTENCE_SQL = _WITH + """,
pairs AS (
  SELECT a.year, a.symbol, b.strategy_return AS past, a.strategy_return AS next, a.hold_return AS hold
  FROM annual a JOIN annual b ON b.symbol = a.symbol AND CAST(b.year AS INT) + 1 = CAST(a.year AS INT)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY round(past, 9) DESC, symbol) AS k, count(*) OVER (PARTITION BY year) AS m
  FROM pairs
)
SELECT year, CAST((5 * (k - 1)) // m + 1 AS INT) AS fifth, count(*) AS symbols, avg(past) AS past_return,
       avg(next) AS next_return, avg(hold) AS next_hold_return
FROM ranked GROUP BY ALL"""
