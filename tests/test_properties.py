"""Laws the backtest must obey whatever the data."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tideline.operators import bars
from tideline.operators import returns as ret
from tideline.operators import stats as st
from tideline.plans import backtest as bt
from tideline.sources.tables import read_fetched_bars

COLS = ["symbol", "date", "exposure", "trade_qty", "balance", "strategy_value", "hold_value"]


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    return bars.ingest(read_fetched_bars(spark, os.path.join(data_dir, "sf0.001"))).cache()


def rows(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


def test_partition_count_does_not_matter(spark, clean):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows(bt.standard_daily(clean.repartition(5)))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = rows(bt.standard_daily(clean.repartition(2)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_later_bars_leave_earlier_rows_unchanged(clean):
    cut = F.lit("2018-06-30").cast("date")
    early = bt.standard_daily(clean.where(F.col("date") <= cut))
    full = bt.standard_daily(clean).where(F.col("date") <= cut)
    assert rows(early) == rows(full)


def test_other_symbols_do_not_change_a_symbol(clean):
    alone = bt.standard_daily(clean.where(F.col("symbol") == "QLX"))
    together = bt.standard_daily(clean).where(F.col("symbol") == "QLX")
    assert rows(alone) == rows(together)


def test_annual_hold_returns_compound_to_the_total(clean):
    daily = bt.standard_daily(clean)
    annual = ret.annual_returns(daily, ["symbol"]).collect()
    totals = {r.symbol: r.total_return for r in st.total_returns(daily, ["symbol"]).collect()
              if r.portfolio == "hold"}
    compounded = {}
    for r in annual:
        compounded[r.symbol] = compounded.get(r.symbol, 1.0) * (1 + r.hold_return)
    assert compounded.keys() == totals.keys()
    for s, c in compounded.items():
        assert math.isclose(c - 1, totals[s], rel_tol=1e-9, abs_tol=1e-12)


def test_final_cash_balance_is_capital_plus_realised_profit(clean):
    daily = bt.standard_daily(clean)
    last = daily.groupBy("symbol").agg(F.max_by(F.struct("exposure", "balance"), "date").alias("l"),
                                       F.sum("realised_pnl").alias("pnl")).collect()
    cash = [r for r in last if r.l.exposure == "cash"]
    assert cash
    for r in cash:
        assert math.isclose(r.l.balance, 100000.0 + r.pnl, rel_tol=1e-12)


def test_value_equals_balance_where_settled(clean):
    daily = bt.standard_daily(clean)
    bad = daily.where(F.col("balance").isNotNull()
                      & (F.abs(F.col("balance") - F.col("strategy_value")) > 1e-6)).count()
    assert bad == 0
