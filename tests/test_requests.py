"""Request validation and demand reports against plain-Python versions of the rules."""

import datetime as dt
import math
import os
import unicodedata

import pandas as pd
import pytest
from tideline.plans import request_jobs as rj
from tideline.plans import standard_jobs as sj

REASONS = ["unknown_ticker", "bad_price_col", "bad_date", "bad_range", "bad_sma", "bad_capital"]


def parse_date(s):
    if s is None:
        return None
    s = s.strip()
    if len(s) != 10 or s[4] != "-" or s[7] != "-" or not (s[:4] + s[5:7] + s[8:]).isdigit():
        return None
    try:
        return dt.date(int(s[:4]), int(s[5:7]), int(s[8:]))
    except ValueError:
        return None


def outcome(row, symbols):
    t = unicodedata.normalize("NFKC", row.ticker).strip().upper() if row.ticker is not None else None
    if t not in symbols:
        return "unknown_ticker"
    if row.price_col is not None and row.price_col.strip().lower() not in ("close", "open"):
        return "bad_price_col"
    s, e = parse_date(row.start_date), parse_date(row.end_date)
    if s is None or e is None:
        return "bad_date"
    if s > e:
        return "bad_range"
    if row.sma_window is None or pd.isna(row.sma_window) or not 1 <= row.sma_window <= 500:
        return "bad_sma"
    cap = row.starting_capital
    if cap is not None and not pd.isna(cap) and cap <= 0:
        return "bad_capital"
    return "valid"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    reqs = pd.read_parquet(os.path.join(root, "run_requests.parquet"))
    reqs = reqs.astype(object).where(reqs.notna(), None).drop_duplicates("request_id")
    symbols = set(pd.read_parquet(os.path.join(root, "instruments.parquet"))["symbol"].dropna())
    reqs["outcome"] = [outcome(r, symbols) for r in reqs.itertuples()]
    return root, reqs


def test_outcomes_match(spark, tables):
    root, reqs = tables
    expected = dict(zip(reqs.request_id, reqs.outcome))
    got = {r.request_id: r.outcome for r in rj.validated_requests(spark, root).collect()}
    assert got == expected
    rejected = {r.request_id: r.reason for r in rj.rejected_requests(spark, root).collect()}
    assert rejected == {k: v for k, v in expected.items() if v != "valid"}
    runs = rj.runs_table(spark, root)
    assert {r.run_id for r in runs.collect()} == {k for k, v in expected.items() if v == "valid"}


def test_runs_are_typed_with_defaults(spark, tables):
    root, reqs = tables
    runs = {r.run_id: r for r in rj.runs_table(spark, root).collect()}
    for r in reqs[reqs.outcome == "valid"].itertuples():
        run = runs[r.request_id]
        assert run.symbol == unicodedata.normalize("NFKC", r.ticker).strip().upper()
        assert run.price_col == (r.price_col.strip().lower() if r.price_col is not None else "close")
        assert run.start_date == parse_date(r.start_date) and run.end_date == parse_date(r.end_date)
        cap = r.starting_capital
        assert run.starting_capital == (100000.0 if cap is None or pd.isna(cap) else cap)


def test_rejection_summary_shares(spark, tables):
    root, reqs = tables
    rows = {r.outcome: r for r in rj.rejection_summary(spark, root).collect()}
    counts = reqs.outcome.value_counts()
    assert {k: r.requests for k, r in rows.items()} == counts.to_dict()
    assert math.isclose(sum(r.share for r in rows.values()), 1.0)


def test_distinct_parameters_sum_to_runs(spark, tables):
    root, _ = tables
    params = rj.distinct_run_parameters(spark, root)
    assert params.agg({"runs": "sum"}).collect()[0][0] == rj.runs_table(spark, root).count()


def test_ticker_demand_and_sessions(spark, tables):
    root, reqs = tables
    reqs = reqs.copy()
    reqs["t"] = [unicodedata.normalize("NFKC", x).strip().upper() for x in reqs.ticker]
    reqs["month"] = [dt.date(ts.year, ts.month, 1) for ts in pd.to_datetime(reqs.requested_at, utc=True)]
    exp = reqs.groupby(["t", "month"]).agg(requests=("request_id", "count"), sessions=("session_id", "nunique"))
    got = {(r.ticker, r.month): (r.requests, r.sessions) for r in rj.ticker_demand(spark, root).collect()}
    assert got == {k: (v.requests, v.sessions) for k, v in exp.iterrows()}
    exact = reqs.groupby("t").agg(requests=("request_id", "count"), sessions=("session_id", "nunique"))
    for r in rj.sessions_per_ticker_approx(spark, root).collect():
        e = exact.loc[r.ticker]
        assert r.requests == e.requests
        assert abs(r.sessions_estimate - e.sessions) <= 0.05 * e.sessions


def test_double_submissions_brute_force(spark, tables):
    root, reqs = tables
    cols = ["ticker", "price_col", "start_date", "end_date", "sma_window", "starting_capital"]
    rows = [r for r in reqs.itertuples() if r.session_id is not None]
    ts = {r.request_id: pd.Timestamp(r.requested_at).value // 1000 for r in rows}
    expected = {}
    for a in rows:
        best = None
        for b in rows:
            if b.session_id != a.session_id or b.request_id == a.request_id:
                continue
            if any(getattr(a, c) != getattr(b, c) for c in cols):
                continue
            gap = ts[a.request_id] - ts[b.request_id]
            if 0 < gap <= 2_000_000:
                cand = (-gap, -b.request_id)
                if best is None or cand > best[0]:
                    best = (cand, b.request_id, gap // 1000)
        if best:
            expected[a.request_id] = (best[1], best[2])
    got = {r.request_id: (r.original_request_id, r.gap_ms) for r in rj.double_submissions(spark, root).collect()}
    assert got == expected


def test_quantiles_within_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    daily = sj.daily_returns(spark, root).toPandas()
    q = sj.return_quantiles_approx(spark, root).collect()
    assert q
    for r in q:
        col = "strategy_log_return" if r.portfolio == "strategy" else "hold_log_return"
        vals = sorted(daily[daily.symbol == r.symbol][col].dropna())
        assert r.n == len(vals)
        for p, v in [(0.01, r.q01), (0.05, r.q05), (0.5, r.q50), (0.95, r.q95)]:
            target = math.ceil(p * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1


def test_each_reason_for_a_run_without_data(spark):
    bars = spark.sql("SELECT 'AAA' AS symbol, explode(sequence(date'2020-01-01', date'2020-06-30')) AS date")
    asked = [("whole", "AAA", "2020-01-01", "2020-06-30", 50), ("last day", "AAA", "2020-06-30", "2021-01-01", 182),
             ("one short", "AAA", "2020-01-01", "2020-06-30", 183), ("early", "AAA", "2019-01-01", "2020-01-05", 1),
             ("before", "AAA", "2018-01-01", "2019-12-31", 1), ("after", "AAA", "2020-07-01", "2021-01-01", 1),
             ("unknown", "BBB", "2020-01-01", "2020-06-30", 1)]
    runs = spark.createDataFrame(asked, "run_id string, symbol string, s string, e string, sma_window int").selectExpr(
        "run_id", "symbol", "date(s) AS start_date", "date(e) AS end_date", "sma_window")
    got = {r.run_id: r.reason for r in rj.missing_data_reasons(runs, bars).collect()}
    assert got == {"one short": "before_warmup", "early": "before_warmup", "before": "outside_history",
                   "after": "outside_history", "unknown": "no_bars"}


def test_a_run_that_outgrows_share_counts_is_listed_and_stops_no_other(spark, tmp_path):
    # Made-up prices: a slow rise, so that every run holds a long position.
    bars = spark.sql("SELECT 'AAA' AS symbol, date_add(date'2020-01-01', i) AS date, 10 + i / 10D AS open, 10 + i / 10D AS close"
                     " FROM (SELECT explode(sequence(0, 199)) AS i)")
    runs = spark.createDataFrame([(1, "AAA", 1000.0), (2, "AAA", 1e23), (3, "BBB", 1000.0), (4, "AAA", 1000.0)],
                                 "run_id long, symbol string, starting_capital double").selectExpr(
        "run_id", "symbol", "'close' AS price_col", "date'2020-01-01' AS start_date", "date'2020-12-31' AS end_date",
        "50 AS sma_window", "starting_capital")
    together = rj.run_sweep(spark, bars, runs, str(tmp_path / "all"))
    alone = rj.run_sweep(spark, bars, runs.where("run_id in (1, 4)"), str(tmp_path / "some"))
    assert sorted(together.collect()) == sorted(alone.collect()) and alone.count() == 4
    reasons = {r.run_id: r.reason for r in spark.read.parquet(str(tmp_path / "all" / "unanswered")).collect()}
    assert reasons == {2: "too_many_shares", 3: "no_bars"}
