"""Physical plans of the main jobs: no row-at-a-time Python, no single-partition steps, pushed filters."""

import os

import pytest

from tideline.operators import bars
from tideline.plans import data_jobs as dj
from tideline.plans import request_jobs as rj
from tideline.plans import standard_jobs as sj
from tideline.plans.bar_store import newest_versions
from tideline.sources.tables import read_fetched_bars


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "ingest": lambda s, r: dj.load_clean_bars(s, r),
    "daily": sj.daily_returns,
    "stats": sj.stats_cagr,
    "trade_list": sj.trade_list,
    "revisions": dj.bar_revisions,
    "runs": rj.runs_table,
    "double_submissions": rj.double_submissions,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_is_distributed_and_vectorized(spark, data_dir, name):
    text = plan_text(JOBS[name](spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in text
    assert "SinglePartition" not in text


def test_bar_scan_reads_only_needed_columns_and_pushes_dates(spark, data_dir):
    text = plan_text(sj.daily_returns(spark, os.path.join(data_dir, "sf0.001")))
    assert "LessThanOrEqual(bar_date,2021-12-31)" in text
    assert "landed_at" not in text and "adj_close" not in text


def test_current_bar_choice_is_a_hash_aggregate(spark, data_dir):
    text = plan_text(dj.load_clean_bars(spark, os.path.join(data_dir, "sf0.001")))
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_positions_account_and_returns_share_one_shuffle(spark, data_dir):
    daily = plan_text(sj.daily_returns(spark, os.path.join(data_dir, "sf0.001")))
    signals = plan_text(sj.exposure_signals(spark, os.path.join(data_dir, "sf0.001")))
    assert daily.count("Exchange hashpartitioning") == signals.count("Exchange hashpartitioning") + 1


def test_whole_bars_are_chosen_row_by_row(spark, data_dir):
    raw = read_fetched_bars(spark, os.path.join(data_dir, "sf0.001"))
    for choice in (bars.current_bars(raw), newest_versions(raw)):
        assert "max_by" not in plan_text(choice)  # one comparison for the row, not one for each column


def test_gaps_are_found_from_prices_alone(spark, data_dir):
    text = plan_text(dj.load_current_prices(spark, os.path.join(data_dir, "sf0.001")))
    assert "volume" not in text and "adj_close" not in text
