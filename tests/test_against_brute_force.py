"""The Spark plans against slow row-by-row versions of the same rules, on the shipped tables."""

import datetime as dt
import math
import os

import pandas as pd
import pytest

import brute
from tideline.operators import bars
from tideline.plans import backtest as bt
from tideline.plans import request_jobs as rj
from tideline.sources.tables import read_fetched_bars


def table_sets(data_dir):
    return [os.path.join(data_dir, "sf0.001"), os.path.join(data_dir, "odd")]


def pandas_raw(root):
    return pd.read_parquet(os.path.join(root, "fetched_bars.parquet"))


def close_enough(a, b, tol=1e-7):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, str) or isinstance(b, str):
        return a == b
    return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))


@pytest.mark.parametrize("which", [0, 1])
def test_clean_bars_match(spark, data_dir, which):
    root = table_sets(data_dir)[which]
    expected = brute.clean_bars(brute.current_bars(pandas_raw(root)))
    got = bars.ingest(read_fetched_bars(spark, root)).toPandas()
    assert len(got) == len(expected)
    e = expected.set_index(["symbol", "date"]).sort_index()
    g = got.set_index(["symbol", "date"]).sort_index()
    assert list(e.index) == list(g.index)
    for c in ["open", "close", "high", "low", "adj_close", "fetch_id"]:
        assert all(close_enough(x, y, 0) for x, y in zip(e[c].tolist(), g[c].tolist())), c


@pytest.mark.parametrize("which", [0, 1])
def test_standard_run_matches(spark, data_dir, which):
    root = table_sets(data_dir)[which]
    clean_pd = brute.clean_bars(brute.current_bars(pandas_raw(root)))
    expected = brute.standard_daily(clean_pd)
    clean = bars.ingest(read_fetched_bars(spark, root))
    got = bt.standard_daily(clean).toPandas()
    assert len(got) == len(expected) > 0
    e = expected.set_index(["symbol", "date"]).sort_index()
    g = got.set_index(["symbol", "date"]).sort_index()
    assert list(e.index) == list(g.index)
    for c in ["sma", "macd", "macd_ema", "macd_signal", "exposure", "entry_price", "trade_qty",
              "realised_pnl", "balance", "strategy_value", "hold_value", "hold_log_return",
              "strategy_log_return", "position"]:
        bad = [(i, x, y) for i, x, y in zip(e.index, e[c].tolist(), g[c].tolist()) if not close_enough(x, y)]
        assert not bad, (c, bad[:3])


def test_request_sweep_laws(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    runs = rj.runs_table(spark, root)
    summary = rj.backtest_requests(spark, root)
    empty = rj.runs_without_data(spark, root)
    run_ids = {r.run_id for r in runs.collect()}
    answered = {r.run_id for r in summary.collect()}
    unanswered = {r.run_id for r in empty.collect()}
    assert answered.isdisjoint(unanswered)
    assert answered | unanswered == run_ids
    assert summary.count() == 2 * len(answered)
