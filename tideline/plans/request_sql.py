"""Reference SQL (DuckDB dialect) of request jobs that need no ticker normalization."""

# Requests repeating an earlier request of the same session, same raw parameters, within 2 s.
DOUBLE_SUBMISSIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM run_requests WHERE session_id IS NOT NULL),
pairs AS (
  SELECT a.request_id, a.session_id, b.request_id AS original_request_id,
         CAST(floor((epoch_us(a.requested_at) - epoch_us(b.requested_at)) / 1000) AS BIGINT) AS gap_ms,
         row_number() OVER (PARTITION BY a.request_id ORDER BY b.requested_at DESC, b.request_id) AS rk
  FROM r a JOIN r b
    ON a.session_id = b.session_id AND a.request_id <> b.request_id
   AND a.ticker IS NOT DISTINCT FROM b.ticker AND a.price_col IS NOT DISTINCT FROM b.price_col
   AND a.start_date IS NOT DISTINCT FROM b.start_date AND a.end_date IS NOT DISTINCT FROM b.end_date
   AND a.sma_window IS NOT DISTINCT FROM b.sma_window
   AND a.starting_capital IS NOT DISTINCT FROM b.starting_capital
   AND b.requested_at < a.requested_at
   AND epoch_us(a.requested_at) - epoch_us(b.requested_at) <= 2000000
)
SELECT request_id, session_id, original_request_id, gap_ms FROM pairs WHERE rk = 1"""
