"""Scans, price-file normalization and sinks."""

import os

from tideline.operators import bars
from tideline.session import run_dir
from tideline.sources.tables import read_fetched_bars, read_price_csv


def test_symbol_scan_pushes_the_filter(spark, data_dir):
    raw = read_fetched_bars(spark, os.path.join(data_dir, "sf0.001"))
    only = bars.scan_bars(raw, ["QLX"])
    assert {r.symbol for r in only.select("symbol").distinct().collect()} == {"QLX"}
    plan = only._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "QLX" in plan
    assert bars.scan_bars(raw).count() == raw.count()


def test_price_file_is_mapped_by_name(spark):
    folder = run_dir(spark, "test_price_csv")
    os.makedirs(folder, exist_ok=True)
    # A small price file made up for the test, with columns in an unusual order.
    with open(os.path.join(folder, "prices.csv"), "w") as f:
        f.write("Date,Close,Open\n2020-01-02,11,10\n2020-01-03,,12\n2020-01-06,NaN,12\n2020-01-07,14,13\n")
    raw = read_price_csv(spark, folder, "Date DATE, Close DOUBLE, Open DOUBLE")
    norm = bars.normalize_bars(raw, {"open": "Open", "close": "Close"}, date_col="Date", symbol="ABC")
    rows = norm.orderBy("date").collect()
    assert [(r.open, r.close) for r in rows] == [(10, 11), (12, None), (12, None), (13, 14)]
    assert [r.symbol for r in rows] == ["ABC"] * 4
    assert bars.clean_normalized(norm).count() == 2
