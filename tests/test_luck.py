"""The timing test against plain loops over all shifts."""

import datetime as dt
import os

import pytest

from tideline.operators.luck import timing_luck
from tideline.plans import standard_jobs as sj


def test_scores_equal_plain_loops(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = {}
    for r in sj.exposure_signals(spark, root).orderBy("symbol", "date").collect():
        rows.setdefault(r.symbol, []).append(r)
    got = {r.symbol: r for r in sj.timing_luck_test(spark, root).collect()}
    assert set(got) == {s for s, days in rows.items() if len(days) > 1}
    for symbol in sorted(got, key=lambda s: len(rows[s]))[:6]:
        days = rows[symbol]
        m = len(days) - 1
        side, change = [r.side for r in days[:-1]], [b.close / a.close - 1 for a, b in zip(days, days[1:])]
        scores = [sum(side[(i + k) % m] * change[i] for i in range(m)) / m for k in range(m)]
        band = 1e-9 * sum(map(abs, change)) / m
        as_good = sum(x >= scores[0] - band for x in scores)
        r = got[symbol]
        assert (r.days, r.as_good, r.p_value) == (m, as_good, as_good / m)
        assert (r.actual_score, r.chance_score) == pytest.approx((scores[0], sum(scores) / m), rel=1e-9, abs=1e-15)


def test_a_single_day_has_no_score_and_harms_no_other_symbol(spark):
    day = dt.date(2020, 1, 1)
    rows = [("NEW", day, 10.0, 1), ("OLD", day, 10.0, 1), ("OLD", day + dt.timedelta(days=1), 11.0, 1)]
    signals = spark.createDataFrame(rows, "symbol string, date date, close double, side int")
    (only,) = timing_luck(signals).collect()
    assert (only.symbol, only.days, only.as_good) == ("OLD", 1, 1)
