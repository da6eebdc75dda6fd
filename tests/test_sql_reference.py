"""Each job against its reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from tideline.plans import data_jobs as dj
from tideline.plans import data_sql as dq
from tideline.plans import request_jobs as rj
from tideline.plans import request_sql as rq
from tideline.plans import standard_jobs as sj
from tideline.plans import standard_sql as sq

TABLES = ["fetched_bars", "fetch_log", "instruments", "run_requests"]

CASES = {
    "ingest_bars": (dj.ingest_bars, dq.INGEST_BARS_SQL, ["symbol", "date"]),
    "missing_price_rows": (dj.missing_price_rows, dq.MISSING_PRICE_ROWS_SQL, ["symbol", "date"]),
    "bad_price_rows": (dj.bad_price_rows, dq.BAD_PRICE_ROWS_SQL, ["symbol", "date"]),
    "bar_quality_report": (dj.bar_quality_report, dq.BAR_QUALITY_REPORT_SQL, ["symbol"]),
    "bar_revisions": (dj.bar_revisions, dq.BAR_REVISIONS_SQL, ["symbol", "date"]),
    "bar_coverage": (dj.bar_coverage, dq.BAR_COVERAGE_SQL, ["symbol"]),
    "fetch_delivery_check": (dj.fetch_delivery_check, dq.FETCH_DELIVERY_CHECK_SQL, ["fetch_id"]),
    "fetch_failure_summary": (dj.fetch_failure_summary, dq.FETCH_FAILURE_SUMMARY_SQL, ["symbol", "feed", "month"]),
    "late_deliveries": (dj.late_deliveries, dq.LATE_DELIVERIES_SQL, ["fetch_id"]),
    "current_instruments": (dj.current_instruments, dq.CURRENT_INSTRUMENTS_SQL, ["symbol"]),
    "delivery_revision_rate": (dj.delivery_revision_rate, dq.DELIVERY_REVISION_RATE_SQL, ["feed", "month"]),
    "redownload_plan": (dj.redownload_plan, dq.REDOWNLOAD_PLAN_SQL, ["symbol", "first_day"]),
    "sma_series": (sj.sma_series, dq.SMA_SERIES_SQL, ["symbol", "date"]),
    "sma_multi_window": (sj.sma_multi_window, dq.SMA_MULTI_WINDOW_SQL, ["symbol", "date"]),
    "ema_series": (sj.ema_series, sq.EMA_SERIES_SQL, ["symbol", "date"]),
    "macd_series": (sj.macd_series, sq.MACD_SERIES_SQL, ["symbol", "date"]),
    "indicators": (sj.indicators, sq.INDICATORS_SQL, ["symbol", "date"]),
    "macd_signal": (sj.macd_signal, sq.MACD_SIGNAL_SQL, ["symbol", "date"]),
    "exposure_signals": (sj.exposure_signals, sq.EXPOSURE_SIGNALS_SQL, ["symbol", "date"]),
    "no_signal_rows": (sj.no_signal_rows, sq.NO_SIGNAL_ROWS_SQL, ["symbol", "date"]),
    "exposure_counts": (sj.exposure_counts, sq.EXPOSURE_COUNTS_SQL, ["symbol"]),
    "position_changes": (sj.position_changes, sq.POSITION_CHANGES_SQL, ["symbol", "date"]),
    "entry_prices": (sj.entry_prices, sq.ENTRY_PRICES_SQL, ["symbol", "date"]),
    "unit_pnl": (sj.unit_pnl, sq.UNIT_PNL_SQL, ["symbol", "date"]),
    "ledger": (sj.ledger, sq.LEDGER_SQL, ["symbol", "date"]),
    "realised_pnl_running": (sj.realised_pnl_running, sq.REALISED_PNL_RUNNING_SQL, ["symbol", "date"]),
    "strategy_value": (sj.strategy_value, sq.STRATEGY_VALUE_SQL, ["symbol", "date"]),
    "signed_position": (sj.signed_position, sq.SIGNED_POSITION_SQL, ["symbol", "date"]),
    "trade_list": (sj.trade_list, sq.TRADE_LIST_SQL, ["symbol", "entry_date"]),
    "yearly_trades": (sj.yearly_trades, sq.YEARLY_TRADES_SQL, ["symbol", "year"]),
    "date_bounds": (sj.date_bounds, sq.DATE_BOUNDS_SQL, ["symbol"]),
    "daily_returns": (sj.daily_returns, sq.DAILY_RETURNS_SQL, ["symbol", "date"]),
    "rolling_returns": (sj.rolling_returns, sq.ROLLING_RETURNS_SQL, ["symbol", "date"]),
    "annual_returns": (sj.annual_returns, sq.ANNUAL_RETURNS_SQL, ["symbol", "year"]),
    "total_return": (sj.total_return, sq.TOTAL_RETURN_SQL, ["symbol", "portfolio"]),
    "cagr": (sj.cagr, sq.CAGR_SQL, ["symbol", "portfolio"]),
    "stats_rolling": (sj.stats_rolling, sq.STATS_ROLLING_SQL, ["symbol", "basis", "portfolio"]),
    "stats_annual": (sj.stats_annual, sq.STATS_ANNUAL_SQL, ["symbol", "basis", "portfolio"]),
    "stats_cagr": (sj.stats_cagr, sq.STATS_CAGR_SQL, ["symbol", "basis", "portfolio"]),
    "filter_results": (sj.filter_results, sq.FILTER_RESULTS_SQL, ["symbol", "date"]),
    "sort_results": (sj.sort_results, sq.SORT_RESULTS_SQL, ["position"]),
    "page_results": (sj.page_results, sq.PAGE_RESULTS_SQL, ["position"]),
    "panel_series": (sj.panel_series, sq.PANEL_SERIES_SQL, ["symbol", "date", "panel", "series"]),
    "equal_stake_portfolio": (sj.equal_stake_portfolio, sq.EQUAL_STAKE_PORTFOLIO_SQL, ["date"]),
    "winner_persistence": (sj.winner_persistence, sq.WINNER_PERSISTENCE_SQL, ["year", "fifth"]),
    "strategy_leaderboard": (sj.strategy_leaderboard, sq.STRATEGY_LEADERBOARD_SQL, ["rank"]),
    "default_backtest": (sj.default_backtest, sq.DEFAULT_BACKTEST_SQL, ["date"]),
    "export_results_csv": (sj.export_results_csv, sq.EXPORT_RESULTS_CSV_SQL, ["symbol", "date"]),
    "export_records": (sj.export_records, sq.EXPORT_RECORDS_SQL, ["symbol", "year"]),
    "double_submissions": (rj.double_submissions, rq.DOUBLE_SUBMISSIONS_SQL, ["request_id"]),
    "stats_report": (sj.stats_report, sq.STATS_REPORT_SQL, ["symbol", "basis", "position"]),
    "stats_by_exchange": (sj.stats_by_exchange, sq.STATS_BY_EXCHANGE_SQL, ["exchange", "asset_class"]),
    "yearly_exposure_mix": (sj.yearly_exposure_mix, sq.YEARLY_EXPOSURE_MIX_SQL, ["symbol", "year"]),
}


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    root = os.path.join(data_dir, "sf0.01")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def sort_key(values):
    """Sortable form of a key that may hold NULL (NULL groups sort first)."""
    return tuple((v is not None, "" if v is None else v) for v in values)


def same(a, b):
    a, b = norm(a), norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= 1e-9 * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, data_dir, name):
    job, sql, key = CASES[name]
    got = job(spark, os.path.join(data_dir, "sf0.01"))
    cols = got.columns
    mine = sorted(((tuple(r[c] for c in key), r) for r in got.collect()), key=lambda x: sort_key(x[0]))
    cur = duck.execute(sql)
    names = [d[0] for d in cur.description]
    ref = sorted(((tuple(norm(row[names.index(c)]) for c in key), row) for row in cur.fetchall()),
                 key=lambda x: sort_key(x[0]))
    assert len(mine) == len(ref), (name, len(mine), len(ref))
    for (k1, r1), (k2, r2) in zip(mine, ref):
        assert tuple(norm(x) for x in k1) == k2, (name, k1, k2)
        for c in cols:
            assert same(r1[c], r2[names.index(c)]), (name, k1, c, r1[c], r2[names.index(c)])
