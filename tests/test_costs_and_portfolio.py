"""Trading costs, the equal-stake portfolio, revising deliveries and cache hits, against plain loops and their laws."""

import datetime as dt
import os

import brute
import pandas as pd
import pytest

from tideline.operators import deliveries
from tideline.plans import data_jobs as dj
from tideline.plans import standard_jobs as sj
from tideline.sources.tables import FETCH_LOG, FETCHED_BARS

ROOTS = ["sf0.001", "odd"]
SIDES = {"long": 1, "short": -1, "cash": 0}


def plain_account(days, bps, balance=100_000.0):
    """Fills, costs and final value of one symbol, trade by trade."""
    held, side, entry, fills, costs = 0, 0, 0.0, 0, 0.0
    for close, exposure in days:
        if SIDES[exposure] != side:
            if side:
                balance += side * held * (close - entry)
                cost = abs(held) * close * bps / 10_000
                balance, costs, fills = balance - cost, costs + cost, fills + 1
            side, entry, held = SIDES[exposure], close, 0
            if side:
                held = round(balance / close)
                cost = abs(held) * close * bps / 10_000
                balance, costs, fills = balance - cost, costs + cost, fills + 1
    return fills, costs, balance + side * held * (days[-1][0] - entry)


@pytest.mark.parametrize("which", ROOTS)
def test_costs_equal_a_plain_account(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    raw = pd.read_parquet(os.path.join(root, "fetched_bars.parquet"))
    daily = brute.standard_daily(brute.clean_bars(brute.current_bars(raw)))
    got = {(r.symbol, r.cost_bps): r for r in sj.trading_cost_sweep(spark, root).collect()}
    assert len(got) == 5 * daily.symbol.nunique() > 0
    for symbol, rows in daily.groupby("symbol"):
        for bps in (0, 5, 10, 25, 50):
            fills, costs, value = plain_account(list(zip(rows.close, rows.exposure)), bps)
            r = got[symbol, bps]
            assert r.fills == fills
            assert r.total_cost == pytest.approx(costs, rel=1e-9) and r.final_value == pytest.approx(value, rel=1e-9)
            assert r.total_return == pytest.approx(value / 100_000 - 1, rel=1e-9, abs=1e-12)
    free = {r.symbol: r.total_return for r in sj.total_return(spark, root).where("portfolio = 'strategy'").collect()}
    assert all(got[s, 0].total_return == pytest.approx(x, rel=1e-12, abs=1e-12) for s, x in free.items())


@pytest.mark.parametrize("which", ROOTS)
def test_portfolio_starts_at_the_capital_and_ends_at_the_mean(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    days = sj.equal_stake_portfolio(spark, root).orderBy("date").collect()
    totals = sj.total_return(spark, root).groupBy("portfolio").avg("last_value").collect()
    last = {r.portfolio: r["avg(last_value)"] for r in totals}
    assert days[0].strategy_value == days[0].hold_value == 100_000
    assert (days[-1].strategy_value, days[-1].hold_value) == pytest.approx((last["strategy"], last["hold"]), rel=1e-9)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_every_revised_day_has_a_revising_bar(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    raw = spark.read.parquet(os.path.join(root, "fetched_bars.parquet"))
    log = spark.read.parquet(os.path.join(root, "fetch_log.parquet"))
    revised = {(r.symbol, r.date) for r in dj.bar_revisions(spark, root).collect()}
    found = dj.delivery_revision_rate(spark, root).selectExpr("sum(bars)", "sum(revising)").first()
    assert found[0] == raw.select("fetch_id", "bar_date").distinct().count() and found[1] >= len(revised) > 0
    without = raw.join(spark.createDataFrame(list(revised), "symbol string, bar_date date"), ["symbol", "bar_date"], "left_anti")
    assert deliveries.revision_rate(log, without).where("revising > 0").count() == 0


def test_revisions_follow_the_order_of_downloads(spark):
    # Deliveries of one bar made up for the test: (download, hour, open, close); each lands before the one in front of it.
    nan = float("nan")
    rows = [(1, 1, 5.0, 7.0), (2, 2, None, nan), (3, 3, 5.0, 7.0), (4, 4, 5.0, 8.0), (4, 4, 5.0, 8.0), (5, 5, 6.0, nan), (6, 5, 6.0, 8.0)]
    bars = [(i, "AAA", dt.date(2024, 1, 2), o, 1.0, 1.0, c, c, 1, dt.datetime(2025, 1, 1, h), dt.datetime(2025, 1, 2, 23 - h)) for i, h, o, c in rows]
    log = [(i, "AAA", None, None, None, feed, "ok", 200, 1, 1, None) for i, feed in ((1, "a"), (2, "a"), (3, "b"), (4, "b"), (5, None))]
    got = deliveries.revision_rate(spark.createDataFrame(log, FETCH_LOG), spark.createDataFrame(bars, FETCHED_BARS)).collect()
    assert {r.feed: (r.bars, r.redelivered, r.revising) for r in got} == {"a": (2, 1, 0), "b": (2, 2, 1), None: (2, 2, 1)}
