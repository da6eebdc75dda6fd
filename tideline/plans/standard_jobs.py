"""Jobs of the standard run: every symbol, price close, SMA 50, 2014-01-01 to 2021-12-31.

Indicators use each symbol's whole clean history; the range applies after
them.  All jobs share ``standard_daily``, the per-symbol, per-day plan of
signals, account and returns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import settings
from tideline.operators import costs
from tideline.operators import indicators as ind
from tideline.operators import ledger as led
from tideline.operators import results as res
from tideline.operators import returns as ret
from tideline.operators import signals as sig
from tideline.operators import stats as st
from tideline.operators.instruments import current_instruments
from tideline.operators.luck import timing_luck
from tideline.operators.portfolio import equal_stakes
from tideline.plans import backtest as bt
from tideline.plans.data_jobs import load_clean_bars
from tideline.session import materialize, run_dir
from tideline.sources import sinks
from tideline.sources.tables import read_instruments

KEY = ["symbol"]


# --- indicators over the whole history -------------------------------------------------------

def sma_series(spark: SparkSession, root: str) -> DataFrame:
    """SMA 50 of close for every clean bar (NULL for the first 49 rows of a symbol)."""
    clean = load_clean_bars(spark, root)
    return clean.select("symbol", "date", "close", ind.sma_column("close", settings.DEFAULT_SMA).alias("sma"))


def sma_multi_window(spark: SparkSession, root: str, windows=(10, 20, 50, 100, 200)) -> DataFrame:
    """SMA 10, 20, 50, 100 and 200 of close for every clean bar, in one pass."""
    clean = load_clean_bars(spark, root)
    return clean.select("symbol", "date", "close",
                        *[ind.sma_column("close", n).alias(f"sma_{n}") for n in windows])


def _macd_table(spark: SparkSession, root: str) -> DataFrame:
    clean = load_clean_bars(spark, root).select("symbol", "date", "close")
    return ind.add_macd(clean, prices=("close",))


def ema_series(spark: SparkSession, root: str) -> DataFrame:
    """EMA 12 and 26 of close per clean bar, seeded with the first close, warm-up masked."""
    return _macd_table(spark, root).select("symbol", "date", "close", "ema_fast", "ema_slow")


def macd_series(spark: SparkSession, root: str) -> DataFrame:
    """MACD line and its span-9 signal line per clean bar."""
    return _macd_table(spark, root).select("symbol", "date", "macd", "macd_ema")


def _trimmed_indicators(spark: SparkSession, root: str) -> DataFrame:
    return ind.trim_warmup(bt.whole_history_indicators(load_clean_bars(spark, root)))


def indicators(spark: SparkSession, root: str) -> DataFrame:
    """The default indicator table (SMA 50, both EMAs, MACD, signal line), warm-up removed."""
    return _trimmed_indicators(spark, root).select(
        "symbol", "date", "open", "close", "sma", "ema_fast", "ema_slow", "macd", "macd_ema")


def macd_signal(spark: SparkSession, root: str) -> DataFrame:
    """Each indicator row labelled long, short or no signal by MACD against its signal line."""
    df = _trimmed_indicators(spark, root)
    return df.select("symbol", "date", "macd", "macd_ema", sig.macd_signal_column().alias("macd_signal"))


# --- signals of the standard run -------------------------------------------------------------

def _signals(spark: SparkSession, root: str) -> DataFrame:
    return sig.add_signals(bt.signal_rows(load_clean_bars(spark, root)))


def exposure_signals(spark: SparkSession, root: str) -> DataFrame:
    """Daily long, short or cash exposure of every symbol in the standard run."""
    return _signals(spark, root).select("symbol", "date", "close", "sma", "macd", "macd_ema",
                                        "macd_signal", "exposure", "side")


def no_signal_rows(spark: SparkSession, root: str) -> DataFrame:
    """Standard-run rows where MACD equals its signal line."""
    return (_signals(spark, root).where(F.col("macd_signal") == "no signal")
            .select("symbol", "date", "close", "macd", "macd_ema", "exposure"))


def exposure_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: standard-run days long, short, in cash and without signal."""
    e = F.col("exposure")
    return _signals(spark, root).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(e == "long").alias("long_rows"),
        F.count_if(e == "short").alias("short_rows"),
        F.count_if(e == "cash").alias("cash_rows"),
        F.count_if(F.col("macd_signal") == "no signal").alias("no_signal_rows"),
    )


def yearly_exposure_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and calendar year of the standard run: days, and the share long, short and in cash.

    Shows how the rule's stance drifts from one market regime to the next.
    """
    from tideline.functions.columns import year_text

    e = F.col("exposure")
    agg = _signals(spark, root).groupBy("symbol", year_text("date").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(e == "long").alias("_l"),
        F.count_if(e == "short").alias("_s"), F.count_if(e == "cash").alias("_c"))
    return agg.select("symbol", "year", "rows", *[(F.col(c) / F.col("rows")).alias(n) for c, n in
                                                  [("_l", "long_share"), ("_s", "short_share"), ("_c", "cash_share")]])


def position_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every entry, exit and reversal of the standard run."""
    return sig.position_changes(_signals(spark, root), KEY)


def _flags(spark: SparkSession, root: str) -> DataFrame:
    return sig.add_position_flags(_signals(spark, root), KEY)


def entry_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price at which the position held each day was opened (0 in cash)."""
    return _flags(spark, root).select("symbol", "date", "exposure", "close", "is_entry", "entry_price")


def unit_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Per-share profit realised on each day that closes a position."""
    return _flags(spark, root).select("symbol", "date", "close", "unit_pnl")


# --- account of the standard run -------------------------------------------------------------

def _daily(spark: SparkSession, root: str) -> DataFrame:
    return bt.standard_daily(load_clean_bars(spark, root))


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """Position accounting per symbol and day: entry price, shares traded, realised profit, balance."""
    return _daily(spark, root).select(*bt.LEDGER_COLS)


def realised_pnl_running(spark: SparkSession, root: str) -> DataFrame:
    """Running realised profit and settled cash per symbol."""
    return _daily(spark, root).select("symbol", "date", "realised_pnl", "cum_pnl",
                                      (F.col("capital") + F.col("cum_pnl")).alias("settled_cash")
                                      ).withColumnRenamed("cum_pnl", "cumulative_pnl")


def strategy_value(spark: SparkSession, root: str) -> DataFrame:
    """The strategy account marked to market every day."""
    return _daily(spark, root).select("symbol", "date", "close", "exposure", "strategy_value")


def signed_position(spark: SparkSession, root: str) -> DataFrame:
    """Shares held at each close (negative when short) and the trade that day."""
    return _daily(spark, root).select("symbol", "date", "exposure", "position", "trade")


def trade_list(spark: SparkSession, root: str) -> DataFrame:
    """One row per position: entry, exit, size, profit and holding length."""
    return led.trade_list(_daily(spark, root), KEY)


def yearly_trades(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and year: trades, buys, sells and buys minus sells."""
    return led.yearly_trades(_daily(spark, root), KEY)


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last evaluated day and row count per symbol."""
    return _signals(spark, root).groupBy("symbol").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"))


# --- returns and statistics ------------------------------------------------------------------

def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily values and log returns of the strategy and of buy-and-hold."""
    return _daily(spark, root).select(*bt.DAILY_COLS)


def rolling_returns(spark: SparkSession, root: str) -> DataFrame:
    """Compounded 252-row returns of both portfolios on days with a complete window."""
    return ret.rolling_returns(ret.add_rolling_returns(_daily(spark, root), KEY), KEY)


def annual_returns(spark: SparkSession, root: str) -> DataFrame:
    """Compounded return per calendar year of both portfolios, empty years as zero."""
    return ret.annual_returns(_daily(spark, root), KEY)


def winner_persistence(spark: SparkSession, root: str) -> DataFrame:
    """How each fifth of last year's symbols, by strategy return, did in the following year."""
    return ret.winner_persistence(materialize(annual_returns(spark, root)))


def total_return(spark: SparkSession, root: str) -> DataFrame:
    """First and last value and total return per symbol and portfolio."""
    return st.total_returns(_daily(spark, root), KEY)


def cagr(spark: SparkSession, root: str) -> DataFrame:
    """Compound annual growth rate per symbol and portfolio (years counted as rows over 252)."""
    return st.cagr(st.total_returns(_daily(spark, root), KEY), KEY)


def stats_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Mean, volatility, downside volatility, Sharpe and Sortino of the 252-row returns."""
    return st.stats_rolling(ret.add_rolling_returns(_daily(spark, root), KEY), KEY)


def stats_annual(spark: SparkSession, root: str) -> DataFrame:
    """The same statistics over the calendar-year returns."""
    return st.stats_annual(ret.annual_returns(_daily(spark, root), KEY), KEY)


def stats_cagr(spark: SparkSession, root: str) -> DataFrame:
    """CAGR with annualised volatility figures of the daily log returns."""
    return st.stats_cagr(_daily(spark, root), KEY)


def all_stats(daily: DataFrame, key=KEY) -> DataFrame:
    """The three statistics tables of one daily plan, stacked."""
    rolling = st.stats_rolling(ret.add_rolling_returns(daily, key), key)
    annual = st.stats_annual(ret.annual_returns(daily, key), key)
    return rolling.unionByName(annual).unionByName(st.stats_cagr(daily, key))


def stats_report(spark: SparkSession, root: str) -> DataFrame:
    """The three statistics tables as text; the daily plan feeding all three is written once."""
    return st.report(all_stats(materialize(_daily(spark, root))), KEY)


def return_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 1%, 5%, 50% and 95% quantiles of the daily log returns."""
    return st.return_quantiles(_daily(spark, root), KEY)


def strategy_leaderboard(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Top symbols by strategy CAGR in excess of buy-and-hold."""
    c = cagr(spark, root)
    wide = c.groupBy("symbol").agg(
        F.max(F.when(F.col("portfolio") == "strategy", F.col("cagr"))).alias("strategy_cagr"),
        F.max(F.when(F.col("portfolio") == "hold", F.col("cagr"))).alias("hold_cagr"),
    ).where(F.col("strategy_cagr").isNotNull() & F.col("hold_cagr").isNotNull())
    wide = wide.withColumn("excess", F.col("strategy_cagr") - F.col("hold_cagr"))
    order = [F.col("excess").desc(), F.col("symbol").asc()]
    top_rows = res.page(wide, order, 1, top)
    return top_rows.select(F.col("position").cast("int").alias("rank"), "symbol", "strategy_cagr",
                           "hold_cagr", "excess")


def stats_by_exchange(spark: SparkSession, root: str) -> DataFrame:
    """Strategy against buy-and-hold growth per exchange and asset class."""
    c = cagr(spark, root)
    wide = c.groupBy("symbol").agg(
        F.max(F.when(F.col("portfolio") == "strategy", F.col("cagr"))).alias("s"),
        F.max(F.when(F.col("portfolio") == "hold", F.col("cagr"))).alias("h"),
    )
    inst = current_instruments(read_instruments(spark, root)).select("symbol", "exchange", "asset_class")
    both = F.col("s").isNotNull() & F.col("h").isNotNull()
    return (wide.join(inst, "symbol", "left")
            .groupBy("exchange", "asset_class").agg(
                F.count(F.lit(1)).alias("symbols"),
                F.avg("s").alias("mean_strategy_cagr"),
                F.avg("h").alias("mean_hold_cagr"),
                F.try_divide(F.count_if(both & (F.col("s") > F.col("h"))).cast("double"),
                             F.count_if(both).cast("double")).alias("beat_share"),
            ))


# --- browsing and exporting results ----------------------------------------------------------

def panel_series(spark: SparkSession, root: str) -> DataFrame:
    """The data behind the five chart panels as long rows."""
    return res.panel_series(_daily(spark, root), KEY)


def filter_results(spark: SparkSession, root: str) -> DataFrame:
    """Short days of 2020 that lost money."""
    d = daily_returns(spark, root)
    return res.filter_rows(
        d, F.col("exposure") == "short",
        F.col("date").between(F.lit("2020-01-01").cast("date"), F.lit("2020-12-31").cast("date")),
        F.col("strategy_log_return") < 0,
    ).select("symbol", "date", "close", "exposure", "strategy_value", "strategy_log_return")


def sort_order():
    """Best strategy days first, NULL returns last, then symbol and date."""
    return [F.col("strategy_log_return").desc_nulls_last(), F.col("symbol").asc(), F.col("date").asc()]


def sort_results(spark: SparkSession, root: str) -> DataFrame:
    """Daily table in order of strategy return with a gapless position per row."""
    d = daily_returns(spark, root).select("symbol", "date", "strategy_log_return", "exposure")
    return res.with_positions(d, sort_order()).select("position", "symbol", "date",
                                                    "strategy_log_return", "exposure")


def page_results(spark: SparkSession, root: str, page_number: int = 3, page_size: int = 25) -> DataFrame:
    """One page (default: page 3 of 25 rows) of the sorted daily table."""
    d = daily_returns(spark, root).select("symbol", "date", "strategy_log_return", "exposure")
    return res.page(d, sort_order(), page_number, page_size).select(
        "position", "symbol", "date", "strategy_log_return", "exposure")


def export_results_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily table written as CSV with a header line, returned as read back."""
    out = out or run_dir(spark, "export_results_csv")
    d = daily_returns(spark, root)
    sinks.export_csv(d, out)
    return sinks.read_csv(spark, out, d)


def export_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Annual table written as JSON records with NULL fields kept, returned as read back."""
    out = out or run_dir(spark, "export_records")
    a = annual_returns(spark, root)
    sinks.export_json(a, out)
    return sinks.read_json(spark, out, a)


# --- the dashboard's start-up run ------------------------------------------------------------

def default_backtest(spark: SparkSession, root: str, out: str | None = None,
                     symbol: str = settings.DEFAULT_SYMBOL) -> DataFrame:
    """The start-up run of one symbol with all its outputs written; returns its daily table.

    The symbol filter sits on the bar scan, so only that symbol's deliveries
    are read and cleaned.
    """
    from tideline.operators import bars
    from tideline.sources.tables import read_fetched_bars

    out = out or run_dir(spark, "default_backtest")
    raw = read_fetched_bars(spark, root).where(F.col("symbol") == symbol)
    cur = bars.current_bars(raw)
    sinks.write_table(bars.quality_report(cur), f"{out}/quality")
    clean = bars.clean_bars(cur)
    inds = ind.trim_warmup(bt.whole_history_indicators(clean))
    sinks.write_table(inds, f"{out}/indicators")
    daily = bt.standard_daily(clean).persist()
    sinks.write_table(daily.select(*bt.LEDGER_COLS), f"{out}/ledger")
    sinks.write_table(daily.select(*bt.DAILY_COLS), f"{out}/daily")
    with_rolling = ret.add_rolling_returns(daily, KEY)
    sinks.write_table(ret.rolling_returns(with_rolling, KEY), f"{out}/rolling")
    sinks.write_table(ret.annual_returns(daily, KEY), f"{out}/annual")
    stats = all_stats(daily)
    sinks.write_table(stats, f"{out}/stats")
    sinks.write_table(st.report(stats, KEY), f"{out}/report")
    result = daily.select("date", "close", "exposure", "trade_qty", "balance", "hold_value",
                          "strategy_value", "hold_log_return", "strategy_log_return")
    written = f"{out}/result"
    sinks.write_table(result, written)
    daily.unpersist()
    return sinks.read_back(spark, written, result)


def drawdown_report(spark: SparkSession, root: str) -> DataFrame:
    """How deep strategy and buy-and-hold fell in the standard run, when, and when they recovered."""
    return st.drawdowns(daily_returns(spark, root))


def trading_cost_sweep(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each symbol's strategy return at several levels of trading costs."""
    rows = sig.add_sides(bt.signal_rows(load_clean_bars(spark, root)))
    return costs.cost_sweep(sig.add_position_flags(rows, KEY), KEY)


def timing_luck_test(spark: SparkSession, root: str) -> DataFrame:
    """How often each symbol's positions would have done as well had they begun on another day."""
    return timing_luck(_signals(spark, root), KEY)


def equal_stake_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Daily value of an equal stake in every symbol's strategy, beside holding all symbols."""
    return equal_stakes(bt.account_rows(bt.signal_rows(load_clean_bars(spark, root)), KEY))


#: A long-horizon setting on opening prices, beside the standard run.
LONG_RUN = bt.StandardRun(sma_window=200, start=dt.date(2005, 1, 1), end=dt.date(2024, 12, 31), capital=25_000.0, price="open")


def backtest(spark: SparkSession, root: str, run: bt.StandardRun = LONG_RUN, out: str | None = None) -> DataFrame:
    """Run one setting over every symbol: write its six tables under ``out`` and return the daily one."""
    out = out or run_dir(spark, "backtest")
    bt.write_tables(load_clean_bars(spark, root), run, out)
    return spark.read.parquet(f"{out}/daily")
