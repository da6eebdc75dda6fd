"""tideline: trading-rule backtests as Spark DataFrame jobs.

Raw price deliveries are cleaned into daily bars; moving averages and MACD
drive a long/short/cash rule; positions, profit and account value are kept
per symbol or per requested run; returns and risk statistics compare the
strategy with buy-and-hold.  Every operator is a ``DataFrame -> DataFrame``
function keyed by its partition columns, so one job evaluates many symbols
and many parameter sets at once.
"""
