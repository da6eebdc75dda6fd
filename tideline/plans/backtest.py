"""Backtests as Spark plans: one parameter set over many symbols, or a table of runs.

``evaluate`` is the shared tail: given per-key rows carrying a price, its
moving average and MACD, it derives signals, positions, the account and the
daily returns, all keyed by ``key`` (``symbol`` for the standard run,
``run_key`` for a sweep).  Windows partition by the key and order by date;
the only Python is the account fold over transition rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline import settings
from tideline.operators import indicators as ind
from tideline.operators import ledger as led
from tideline.operators import returns as ret
from tideline.operators import signals as sig
from tideline.session import materialize
from tideline.sources import sinks


def evaluate(rows: DataFrame, key: Sequence[str], price: str = "close") -> DataFrame:
    """Signals, positions, account and daily returns of date-ordered rows per key.

    ``rows`` needs ``date``, ``close``, ``price``, ``sma``, ``macd``, ``macd_ema`` and
    ``capital``.  Fills, valuation and buy-and-hold always use ``close``.
    """
    df = sig.add_labels(account_rows(rows, key, price))
    return ret.add_daily_returns(led.add_trades(df))


def account_rows(rows: DataFrame, key: Sequence[str], price: str = "close") -> DataFrame:
    """The settled account of ``evaluate``'s rows, each with the values of the row before."""
    return led.settle(sig.add_position_flags(sig.add_sides(rows, price=price), key), key)


@dataclass(frozen=True)
class StandardRun:
    """Parameters of one rule setting applied to every symbol."""

    sma_window: int = settings.DEFAULT_SMA
    start: dt.date = settings.STANDARD_START
    end: dt.date = settings.STANDARD_END
    capital: float = settings.DEFAULT_CAPITAL
    price: str = "close"

    @property
    def first_row(self) -> int:
        return max(self.sma_window, settings.MACD_WARMUP)


STANDARD = StandardRun()


def whole_history_indicators(clean: DataFrame, run: StandardRun = STANDARD) -> DataFrame:
    """Indicators per symbol over the whole clean history (warm-up rows included)."""
    return ind.indicators(clean, run.sma_window, run.price)


def signal_rows(clean: DataFrame, run: StandardRun = STANDARD) -> DataFrame:
    """Rows of the run's date range with defined indicators, ready for ``evaluate``.

    Bars after the range end cannot influence any row in the range, so they
    are dropped before the indicator pass; the start is applied afterwards,
    because every earlier bar feeds the averages.
    """
    history = clean.where(F.col("date") <= F.lit(run.end))
    return in_range(ind.trim_warmup(whole_history_indicators(history, run), run.sma_window), run)


def in_range(indicators: DataFrame, run: StandardRun) -> DataFrame:
    """The rows of ``indicators`` in the run's date range, with its capital."""
    return indicators.where(F.col("date").between(F.lit(run.start), F.lit(run.end))).withColumn("capital", F.lit(float(run.capital)))


def standard_daily(clean: DataFrame, run: StandardRun = STANDARD) -> DataFrame:
    """The full per-symbol, per-day table of a standard run (all intermediate columns)."""
    return evaluate(signal_rows(clean, run), ["symbol"], price=run.price)


LEDGER_COLS = ["symbol", "date", "close", "sma", "macd", "macd_ema", "macd_signal", "exposure",
               "entry_price", "trade_qty", "realised_pnl", "balance"]
DAILY_COLS = ["symbol", "date", "close", "exposure", "trade_qty", "balance", "hold_value",
              "strategy_value", "hold_log_return", "strategy_log_return"]


def write_tables(clean: DataFrame, run: StandardRun, out: str) -> None:
    """Run one parameter set over every symbol of ``clean`` and write its six tables under ``out``.

    They are bars, indicators, ledger, daily, rolling and annual.  Each step starts from the table
    that the step before has written, so no step is computed twice, and what only picks columns
    or rows of a table stays in the order that the table has: symbol by symbol.
    """
    spark = clean.sparkSession
    sinks.write_table(clean, f"{out}/bars", key=["symbol"])
    history = whole_history_indicators(spark.read.parquet(f"{out}/bars"), run)
    sinks.write_table(ind.trim_warmup(history, run.sma_window), f"{out}/indicators")
    rows = in_range(spark.read.parquet(f"{out}/indicators"), run)
    days = ret.add_earlier_values(evaluate(rows, ["symbol"], price=run.price), ["symbol"])
    whole = materialize(ret.rolling_from_earlier(days), "backtest-days")
    sinks.write_table(whole.select(*LEDGER_COLS), f"{out}/ledger")
    sinks.write_table(whole.select(*DAILY_COLS), f"{out}/daily")
    sinks.write_table(ret.rolling_returns(whole, ["symbol"]), f"{out}/rolling")
    sinks.write_table(ret.annual_returns(whole, ["symbol"]), f"{out}/annual")
