"""Default parameters of the trading rule and its evaluation.

These are the values the dashboard starts with; every operator takes them as
arguments so that a sweep can vary them.
"""

from __future__ import annotations

import datetime as _dt

# EMA spans of the MACD indicator: fast line, slow line, signal line.
FAST_SPAN = 12
SLOW_SPAN = 26
SIGNAL_SPAN = 9

# First row (1-based) on which the MACD signal line exists: slow span plus signal span minus one.
MACD_WARMUP = SLOW_SPAN + SIGNAL_SPAN - 1

# Default simple-moving-average length and starting capital of a backtest.
DEFAULT_SMA = 50
DEFAULT_CAPITAL = 100_000.0

# Trading periods per year used to annualise figures.
PERIODS_PER_YEAR = 252

# Length in rows of the rolling-return window.
ROLLING_ROWS = 252

# Inclusive date range of the standard run.
STANDARD_START = _dt.date(2014, 1, 1)
STANDARD_END = _dt.date(2021, 12, 31)

# Symbol the dashboard opens with.
DEFAULT_SYMBOL = "QLX"

# Relative tolerance under which two prices or indicator values count as equal.
EQUALITY_TOLERANCE = 1e-9

# Moving-average lengths the request form accepts.
MIN_SMA = 1
MAX_SMA = 500
