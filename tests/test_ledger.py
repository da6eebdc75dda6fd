import datetime as dt
import random

import pytest

from conftest import days
from tideline.operators import ledger as led
from tideline.operators import returns as ret
from tideline.operators import signals as sig
from tideline.operators import stats as st

KEY = ["symbol"]


def account(spark, rows, capital=1000.0, dates=None, shuffle=True):
    """Run the account operators on given (close, exposure) rows of one symbol."""
    dates = dates or days(len(rows))
    data = [("A", d, float(c), e, capital) for d, (c, e) in zip(dates, rows)]
    if shuffle:
        random.Random(3).shuffle(data)
    df = spark.createDataFrame(data, "symbol string, date date, close double, exposure string, capital double")
    df = df.withColumn("side", sig.side_column())
    df = sig.add_position_flags(df, KEY)
    df = led.add_trades(led.settle(df, KEY))
    return ret.add_daily_returns(df)


NINE = [(100, "long"), (110, "long"), (120, "short"), (114, "short"), (110, "cash"), (105, "cash"),
        (104, "long"), (100, "cash"), (80, "short"), (85, "long"), (90, "long")]


def test_all_nine_transitions(spark):
    out = account(spark, NINE).orderBy("date").collect()
    assert [r.entry_price for r in out] == [100, 100, 120, 120, 0, 0, 104, 0, 80, 85, 85]
    assert [r.trade_qty for r in out] == [10, None, 10, None, 0, 0, 12, 0, 16, 14, None]
    assert [r.realised_pnl for r in out] == [0, 0, 200, 0, 100, 0, 0, -48, 0, -80, 0]
    assert [r.balance for r in out] == [1000, None, 1200, None, 1300, 1300, 1300, 1252, 1252, 1172, None]
    assert [r.strategy_value for r in out] == [1000, 1100, 1200, 1260, 1300, 1300, 1300, 1252, 1252, 1172, 1242]
    assert [r.hold_value for r in out] == pytest.approx([1000, 1100, 1200, 1140, 1100, 1050, 1040, 1000, 800, 850, 900])
    assert [r.position for r in out] == [10, 10, -10, -10, 0, 0, 12, 0, -16, 14, 14]
    trades = [r.trade for r in out]
    assert sum(t != 0 for t in trades) == 7
    assert sum(t > 0 for t in trades) == 4 and sum(t < 0 for t in trades) == 3


def test_trade_list_pairs_entries_and_exits(spark):
    daily = account(spark, NINE)
    trades = led.trade_list(daily, KEY).orderBy("entry_date").collect()
    assert [(t.side, t.entry_price, t.qty, t.exit_price, t.pnl, t.holding_rows) for t in trades] == [
        ("long", 100, 10, 120, 200, 2), ("short", 120, 10, 110, 100, 2), ("long", 104, 12, 100, -48, 1),
        ("short", 80, 16, 85, -80, 1), ("long", 85, 14, None, None, 2)]


def test_break_even_exit_keeps_balance(spark):
    out = account(spark, [(100, "long"), (100, "cash"), (50, "long")]).orderBy("date").collect()
    assert [r.balance for r in out] == [1000, 1000, 1000]
    assert [r.trade_qty for r in out] == [10, 0, 20]


def test_zero_share_reversal_is_resized(spark):
    out = account(spark, [(4000, "long"), (500, "short")]).orderBy("date").collect()
    assert [r.trade_qty for r in out] == [0, 2]
    assert [r.balance for r in out] == [1000, 1000]


def test_bankrupt_account_has_no_log_return_or_cagr(spark):
    daily = account(spark, [(100, "short"), (250, "cash")])
    out = daily.orderBy("date").collect()
    assert [r.balance for r in out] == [1000, -500]
    assert out[1].strategy_log_return is None
    c = st.cagr(st.total_returns(daily, KEY), KEY).where("portfolio = 'strategy'").collect()[0]
    assert c.cagr is None


def test_cagr_basis_on_nine_transitions(spark):
    daily = account(spark, NINE)
    stats = {r.portfolio: r for r in st.stats_cagr(daily, KEY).collect()}
    totals = {r.portfolio: r for r in st.total_returns(daily, KEY).collect()}
    assert totals["strategy"].total_return == pytest.approx(0.242)
    assert totals["hold"].total_return == pytest.approx(-0.1)
    s, h = stats["strategy"], stats["hold"]
    assert (s.ret, s.volatility, s.downside_volatility, s.sharpe, s.sortino) == pytest.approx(
        (142.298022, 0.827509, 0.318886, 171.959569, 446.235293), abs=1e-5)
    assert (h.ret, h.volatility, h.downside_volatility, h.sharpe, h.sortino) == pytest.approx(
        (-0.910518, 1.496486, 1.231548, -0.608437, -0.739328), abs=1e-5)


def test_yearly_trades_on_nine_transitions(spark):
    daily = account(spark, NINE)
    row = led.yearly_trades(daily, KEY).collect()[0]
    assert (row.trades, row.buys, row.sells, row.net) == (7, 4, 3, 1)


def test_rolling_returns_need_full_windows(spark):
    import math
    closes = [100 * math.exp(0.001 * i) for i in range(254)]
    daily = account(spark, [(c, "cash") for c in closes], dates=days(254))
    rolled = ret.rolling_returns(ret.add_rolling_returns(daily, KEY), KEY).collect()
    assert len(rolled) == 2
    assert [r.hold_return for r in rolled] == pytest.approx([0.286596] * 2, abs=1e-6)
    short = account(spark, [(c, "cash") for c in closes[:252]], dates=days(252))
    stats = st.stats_rolling(ret.add_rolling_returns(short, KEY), KEY).collect()
    assert len(stats) == 2 and all(r.ret is None and r.volatility is None for r in stats)


def test_rolling_returns_from_earlier_values_equal_summed_ones(spark):
    daily = account(spark, [(100 + i % 7, ("cash", "long", "short")[i % 3]) for i in range(300)], dates=days(300))
    looked_up, summed = (ret.rolling_returns(df, KEY).orderBy("date").collect() for df in (
        ret.rolling_from_earlier(ret.add_earlier_values(daily, KEY)), ret.add_rolling_returns(daily, KEY)))
    assert [r.date for r in looked_up] == [r.date for r in summed] and len(summed) == 48
    for a, b in zip(looked_up, summed):
        assert (a.strategy_return, a.hold_return) == pytest.approx((b.strategy_return, b.hold_return), rel=1e-9, abs=1e-12)


def test_annual_returns_fill_empty_years(spark):
    daily = account(spark, [(100, "cash"), (110, "cash")],
                    dates=[dt.date(2019, 12, 31), dt.date(2021, 1, 4)])
    rows = ret.annual_returns(daily, KEY).orderBy("year").collect()
    assert [r.year for r in rows] == ["2019", "2020", "2021"]
    assert [r.hold_return for r in rows] == pytest.approx([0, 0, 0.1])


def test_statistics_of_given_returns(spark):
    df = spark.createDataFrame([("A", 2000 + i, v, v) for i, v in enumerate([0.10, -0.05, 0.20, -0.15])],
                               "symbol string, y int, strategy_return double, hold_return double")
    row = st.stats_annual(df, KEY).where("portfolio = 'strategy'").collect()[0]
    assert (row.ret, row.volatility, row.downside_volatility, row.sharpe, row.sortino) == pytest.approx(
        (0.025, 0.155456, 0.070711, 0.160817, 0.353553), abs=1e-6)
    two = spark.createDataFrame([("A", 0.10, 0.10), ("A", -0.05, -0.05)],
                                "symbol string, strategy_return double, hold_return double")
    row = st.stats_annual(two, KEY).where("portfolio = 'strategy'").collect()[0]
    assert row.downside_volatility is None and row.sortino is None


def test_report_formats_text(spark):
    df = spark.createDataFrame([("A", "cagr", "strategy", 0.1234, -0.05, None, 1.23456, -2.0),
                                ("A", "cagr", "hold", 0.125, 0.0, 0.5, None, 0.00005)],
                               "symbol string, basis string, portfolio string, ret double, volatility double,"
                               " downside_volatility double, sharpe double, sortino double")
    rows = {r.position: r for r in st.report(df, KEY).collect()}
    assert rows[1].metric == "CAGR" and rows[1].strategy == "12.34%" and rows[1].hold == "12.50%"
    assert rows[2].strategy == "-5.00%" and rows[3].strategy is None and rows[3].hold == "50.00%"
    assert rows[4].strategy == "1.2346" and rows[4].hold is None and rows[5].strategy == "-2.0000"
    assert [rows[i].metric for i in range(2, 6)] == ["Vol.", "Vol. -ve Return", "Sharpe", "Sortino"]
