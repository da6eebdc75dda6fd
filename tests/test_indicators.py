import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import days
from tideline.operators import indicators as ind
from tideline.operators import signals as sig
from tideline.plans import backtest as bt


def clean_frame(spark, closes, symbol="A", shuffle=True):
    rows = [(symbol, d, float(c), float(c)) for d, c in zip(days(len(closes)), closes)]
    if shuffle:
        random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, "symbol string, date date, open double, close double")


def test_sma_masks_warmup(spark):
    df = clean_frame(spark, [10, 12, 14, 10, 8])
    out = df.select("date", ind.sma_column("close", 3).alias("sma")).orderBy("date").collect()
    got = [r.sma for r in out]
    assert got[:2] == [None, None]
    assert got[2:] == pytest.approx([12.0, 12.0, 10.666667], abs=1e-6)


def test_ema_seeded_with_first_value():
    e = ind.ema_values(np.array([10, 12, 14, 10, 8], dtype=float), 3)
    assert e[2:] == pytest.approx([12.5, 11.25, 9.625])


def test_macd_on_linear_prices(spark):
    closes = list(range(100, 160))
    ind_df = bt.whole_history_indicators(clean_frame(spark, closes), bt.StandardRun(sma_window=5))
    rows = {r.rn: r for r in ind_df.collect()}
    assert rows[25].macd is None and rows[26].macd == pytest.approx(5.259225, abs=1e-6)
    assert rows[33].macd_ema is None
    assert rows[34].macd == pytest.approx(6.036080, abs=1e-6)
    assert rows[34].macd_ema == pytest.approx(5.737528, abs=1e-6)
    assert rows[11].ema_fast is None and rows[12].ema_fast is not None
    assert rows[25].ema_slow is None and rows[26].ema_slow is not None
    trimmed = sig.add_signals(ind.trim_warmup(ind_df, 5))
    assert trimmed.count() == 27
    assert {r.exposure for r in trimmed.collect()} == {"long"}
    assert ind.trim_warmup(bt.whole_history_indicators(clean_frame(spark, closes)), 50).count() == 11


def test_flat_prices_give_no_signal_and_cash(spark):
    df = sig.add_signals(ind.trim_warmup(
        bt.whole_history_indicators(clean_frame(spark, [100] * 60), bt.StandardRun(sma_window=5)), 5))
    rows = df.collect()
    assert len(rows) == 27
    assert all(r.macd == 0 and r.macd_signal == "no signal" and r.exposure == "cash" for r in rows)


def test_short_history_gives_no_rows(spark):
    assert ind.trim_warmup(bt.whole_history_indicators(clean_frame(spark, range(1, 34)))).count() == 0


def test_symbols_are_independent(spark):
    a = clean_frame(spark, [100 + (i % 7) for i in range(80)], "A")
    b = clean_frame(spark, [50 + (i % 5) for i in range(80)], "B")
    alone = {(r.date, r.macd) for r in bt.whole_history_indicators(a).collect()}
    both = bt.whole_history_indicators(a.unionByName(b)).where(F.col("symbol") == "A")
    assert {(r.date, r.macd) for r in both.collect()} == alone
