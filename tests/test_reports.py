"""Drawdowns, run summaries and the backtest of any setting against plain loops over the same rows."""

import datetime as dt
import os

import brute
import pandas as pd
import pytest

from tideline.plans import backtest as bt
from tideline.plans import request_jobs as rj
from tideline.plans import standard_jobs as sj

TOLERANCE = 1e-9


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def clean(root):
    return brute.clean_bars(brute.current_bars(pd.read_parquet(os.path.join(root, "fetched_bars.parquet"))))


def plain_drawdown(days):
    """(depth, peak, trough, recovery) of (date, value) rows: the first deepest point, looked at from both sides."""
    peak, falls = float("-inf"), []
    for _, value in days:
        peak = max(peak, value)
        falls.append((1 - value / peak, peak))
    depth = max(fall for fall, _ in falls)
    if depth <= TOLERANCE:
        return 0.0, None, None, None
    trough = next(i for i, (fall, _) in enumerate(falls) if fall >= depth - TOLERANCE)
    level = falls[trough][1] * (1 - TOLERANCE)
    before = [date for date, value in days[:trough] if value >= level]
    after = [date for date, value in days[trough + 1:] if value >= level]
    return depth, before[-1], days[trough][0], after[0] if after else None


def test_drawdowns_equal_a_plain_loop(spark, root, clean):
    daily = brute.standard_daily(clean)
    got = {(r.symbol, r.portfolio): r for r in sj.drawdown_report(spark, root).collect()}
    assert len(got) == 2 * daily["symbol"].nunique() > 0
    for symbol, days in daily.groupby("symbol"):
        for portfolio in ("strategy", "hold"):
            depth, *dates = plain_drawdown(list(zip(days["date"], days[f"{portfolio}_value"])))
            row = got[symbol, portfolio]
            assert row.max_drawdown == pytest.approx(depth, abs=1e-8)
            assert [row.peak_date, row.trough_date, row.recovery_date] == dates


def test_a_backtest_of_any_setting_equals_a_plain_run(spark, root, clean, tmp_path):
    run = bt.StandardRun(sma_window=20, start=dt.date(2015, 3, 1), end=dt.date(2018, 6, 30), capital=5_000)
    expected = brute.standard_daily(clean, 20, run.start, run.end, 5_000.0).set_index(["symbol", "date"]).sort_index()
    got = sj.backtest(spark, root, run, str(tmp_path / "out")).toPandas().set_index(["symbol", "date"]).sort_index()
    assert list(got.index) == list(expected.index) and len(got)
    for column in ("strategy_value", "hold_value"):
        assert got[column].tolist() == pytest.approx(expected[column].tolist(), rel=1e-8)
    assert sorted(os.listdir(tmp_path / "out")) == ["annual", "bars", "daily", "indicators", "ledger", "rolling"]


def test_run_summaries_equal_runs_taken_alone(spark, root, clean):
    got = {r.run_id: r for r in rj.run_summary(spark, root).collect()}
    series = {symbol: days.sort_values("date") for symbol, days in clean.groupby("symbol")}
    answered = 0
    for run in rj.build_runs(spark, root).collect():
        days = series.get(run.symbol)
        rows = [] if days is None else brute.backtest(
            list(days["date"]), list(days[run.price_col]), list(days["close"]), run.sma_window, run.start_date, run.end_date,
            float(run.starting_capital))
        if not rows:
            assert run.run_id not in got
            continue
        answered += 1
        row, held = got[run.run_id], [0, *[r["position"] for r in rows]]
        assert (row.first_date, row.last_date, row.rows) == (rows[0]["date"], rows[-1]["date"], len(rows))
        assert row.trades == sum(a != b for a, b in zip(held, held[1:])) and row.final_exposure == rows[-1]["exposure"]
        assert row.final_strategy_value == pytest.approx(rows[-1]["strategy_value"], rel=1e-8)
        assert row.final_hold_value == pytest.approx(rows[-1]["hold_value"], rel=1e-8)
    assert answered == len(got) > 0
