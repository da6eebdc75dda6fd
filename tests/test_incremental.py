"""Merges, incremental refresh, resumable sweeps and streams equal their one-shot versions."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tideline.operators import bars
from tideline.plans import backtest as bt
from tideline.plans import bar_store
from tideline.plans import maintenance_jobs as mj
from tideline.plans import request_jobs as rj
from tideline.plans.bar_store import BarStore
from tideline.session import materialize, run_dir
from tideline.sources.tables import read_fetched_bars, read_instruments, read_run_requests
from tideline.streaming import jobs as stj


def rows(df, order):
    return sorted(tuple(r) for r in df.select(*order).collect())


def test_merges_equal_full_ingest_in_any_order(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    raw = read_fetched_bars(spark, root)
    expected = rows(bars.ingest(raw), bars.BAR_COLS)
    cutoff = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    store = BarStore(spark, run_dir(spark, "test_merge") + "/bars", buckets=8)
    store.initialize(raw.where(F.col("landed_at") < cutoff))
    late = mj.landing_batches(raw.where(F.col("landed_at") >= cutoff), 4)
    for batch in [late[2], late[0], late[3], late[0], late[1]]:
        store.merge(batch)
    assert rows(store.clean(), bars.BAR_COLS) == expected
    store.merge(late[1])
    assert rows(store.clean(), bars.BAR_COLS) == expected
    quarantine = rows(bars.quarantined_bars(bars.current_bars(raw)), bars.BAR_COLS + ["reason"])
    assert rows(store.quarantined(), bars.BAR_COLS + ["reason"]) == quarantine


def test_merge_reports_only_changed_symbols(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    raw = read_fetched_bars(spark, root)
    store = BarStore(spark, run_dir(spark, "test_changed") + "/bars", buckets=4)
    store.initialize(raw)
    assert store.merge(raw).count() == 0
    one = raw.where(F.col("symbol") == "QLX").limit(5).withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 3650 DAYS"))
    one = one.withColumn("close", F.col("close") + 1.0)
    changed = {r.symbol for r in store.merge(one).collect()}
    assert changed <= {"QLX"}


def test_a_merge_compares_its_versions_only_when_asked(spark, data_dir, monkeypatch):
    raw = read_fetched_bars(spark, os.path.join(data_dir, "sf0.001"))
    store = BarStore(spark, run_dir(spark, "test_on_demand") + "/bars", buckets=4)
    stored = []
    monkeypatch.setattr(bar_store, "materialize", lambda df, *job: stored.append(materialize(df, *job)) or stored[-1])
    changed = store.merge(raw)
    assert len(stored) == 1 and "_order" in stored[0].columns  # the arriving bars
    assert changed.count() == store.clean().select("symbol").distinct().count() > 0


def test_incremental_refresh_equals_full_recompute(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    clean = bars.ingest(read_fetched_bars(spark, root))
    expected = rows(bt.standard_daily(clean), bt.DAILY_COLS)
    got = mj.incremental_refresh(spark, root, buckets=4,
                                 cutoff=dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc))
    assert rows(got, bt.DAILY_COLS) == expected


def test_resumed_sweep_equals_uninterrupted(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = run_dir(spark, "test_resume")
    partial = mj.resume_request_backtests(spark, root, out=out, chunks=3, stop_after=1)
    full = rj.backtest_requests(spark, root)
    done = mj.resume_request_backtests(spark, root, out=out, chunks=3)
    assert partial.count() < full.count()
    assert rows(done, rj.SUMMARY_COLS) == rows(full, rj.SUMMARY_COLS)
    again = mj.resume_request_backtests(spark, root, out=out, chunks=3)
    assert rows(again, rj.SUMMARY_COLS) == rows(full, rj.SUMMARY_COLS)


def test_a_restart_finds_its_folder_until_the_inputs_change(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    names = ["instruments", "run_requests"]
    assert mj.input_state(spark, root, names) == mj.input_state(spark, root, names[::-1])
    spark.range(3).write.parquet(f"{tmp_path}/few.parquet")
    before = mj.input_state(spark, str(tmp_path), ["few"])
    spark.range(3).write.mode("append").parquet(f"{tmp_path}/few.parquet")
    assert mj.input_state(spark, str(tmp_path), ["few"]) != before


def test_a_stopped_write_is_neither_read_nor_removed(spark, tmp_path):
    half = tmp_path / "table" / "0-stopped"
    half.mkdir(parents=True)
    (half / "part-0.parquet").write_text("cut short")
    assert mj.written_once(spark, f"{tmp_path}/table", None) is None
    first = mj.written_once(spark, f"{tmp_path}/table", lambda: spark.range(5))
    assert spark.read.parquet(first).count() == 5
    assert mj.written_once(spark, f"{tmp_path}/table", lambda: spark.range(9)).endswith(first.rsplit("/", 1)[1])
    assert (half / "part-0.parquet").exists()


def landing_folder(spark, raw, order_col, parts):
    """Copy a table into ``parts`` files by arrival order, as a landing folder receives them."""
    folder = run_dir(spark, "test_landing")
    # The test tables are small, so one ordered window over them is fine here.
    ranked = raw.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part-{i:03d}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return folder, paths


def test_streaming_ingest_survives_restart(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    raw = read_fetched_bars(spark, root)
    folder, paths = landing_folder(spark, raw, "landed_at", 3)
    landing = run_dir(spark, "test_landing_live")
    out = run_dir(spark, "test_stream_ingest")
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(landing))

    def land(i):
        for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(paths[i])):
            name = st.getPath().getName()
            if name.endswith(".parquet"):
                jvm.org.apache.hadoop.fs.FileUtil.copy(fs, st.getPath(), fs,
                                                       jvm.org.apache.hadoop.fs.Path(f"{landing}/{i}-{name}"),
                                                       False, spark.sparkContext._jsc.hadoopConfiguration())

    land(0)
    land(1)
    stj.start_bar_ingest(spark, landing, out, files_per_batch=1).awaitTermination()
    land(2)
    stj.start_bar_ingest(spark, landing, out, files_per_batch=1).awaitTermination()
    stj.start_bar_ingest(spark, landing, out, files_per_batch=1).awaitTermination()
    got = stj.finish_bar_ingest(spark, out)
    assert rows(got, bars.BAR_COLS) == rows(bars.ingest(raw), bars.BAR_COLS)


def test_latest_exposure_stream_matches_batch(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = stj.streaming_latest_exposure(spark, root)
    expected = stj.latest_exposure(bars.ingest(read_fetched_bars(spark, root)))
    assert rows(got, stj.LATEST_COLS) == rows(expected, stj.LATEST_COLS)


def test_request_stream_answers_each_request_once(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = stj.streaming_request_backtests(spark, root)
    full = rj.backtest_requests(spark, root)
    assert rows(got, rj.SUMMARY_COLS) == rows(full, rj.SUMMARY_COLS)
    assert read_run_requests(spark, root).count() > read_run_requests(spark, root).select("request_id").distinct().count()
    assert read_instruments(spark, root).count() > 0
