"""The per-request answer carries every result table of the request's own backtest."""

import json
import os

from pyspark.sql import functions as F

from tideline.plans import request_jobs as rj


def test_answers_hold_each_requests_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    answer = rj.request_response(spark, root).cache()
    summary = {(r.run_id, r.portfolio): r for r in rj.backtest_requests(spark, root).collect()}
    answered = {r.run_id for r in answer.select("run_id").distinct().collect()}
    assert answered == {k[0] for k in summary}
    parts = {(r.run_id, r.part): r["count"] for r in answer.groupBy("run_id", "part").count().collect()}
    for run_id in answered:
        rows = summary[(run_id, "strategy")].rows
        assert parts[(run_id, "daily")] == rows
        assert parts[(run_id, "chart")] == 9 * rows
        for basis in ("rolling", "annual", "cagr"):
            assert parts[(run_id, f"stats_{basis}")] == 5
    one = sorted(answered)[0]
    daily = [json.loads(r.record) for r in answer.where((F.col("run_id") == one) & (F.col("part") == "daily"))
             .orderBy("seq").collect()]
    assert daily[0]["hold_log_return"] is None and "strategy_value" in daily[0]
    last = summary[(one, "strategy")]
    assert str(last.last_date) == daily[-1]["date"]
    seqs = [r.seq for r in answer.where((F.col("run_id") == one) & (F.col("part") == "daily")).collect()]
    assert sorted(seqs) == list(range(1, len(seqs) + 1))


def test_the_days_of_requests_are_not_stored(spark, data_dir, monkeypatch):
    stored = []

    def store(df, *job):
        stored.append(materialize(df, *job))
        return stored[-1]

    materialize = rj.materialize
    monkeypatch.setattr(rj, "materialize", store)
    answer = rj.request_response(spark, os.path.join(data_dir, "sf0.001"))
    days = answer.where("part = 'daily'").count()
    assert stored and days > 10 * max(df.where("run_id IS NOT NULL").count() for df in stored if "run_id" in df.columns)
