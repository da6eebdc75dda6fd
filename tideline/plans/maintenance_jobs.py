"""Keeping stored results current as deliveries land, and restartable sweeps.

``merge_new_deliveries`` maintains the clean bars table by upserts;
``incremental_refresh`` maintains the standard run's daily table by
recomputing only symbols whose clean bars changed; ``resume_request_backtests``
runs the request sweep in chunks that are committed one by one, so a restart
skips finished chunks and never exposes a partial one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.columns import utc_month
from tideline.plans import backtest as bt
from tideline.plans import request_jobs as rj
from tideline.plans import sweep
from tideline.plans.bar_store import BarStore, BucketedTable, bucket_of
from tideline.plans.data_jobs import load_clean_bars
from tideline.session import materialize, run_dir, shared_dir
from tideline.sources.tables import read_fetched_bars

CUTOFF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _before(raw: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return raw.where(F.col("landed_at") < F.lit(cutoff))


def _after(raw: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return raw.where(F.col("landed_at") >= F.lit(cutoff))


def landing_batches(raw: DataFrame, batches: int) -> list[DataFrame]:
    """Split late rows into ``batches`` arrival batches by delivery (a stand-in for landing order)."""
    part = F.pmod(F.xxhash64("fetch_id"), F.lit(batches))
    return [raw.where(part == i) for i in range(batches)]


def merge_new_deliveries(spark: SparkSession, root: str, out: str | None = None,
                         cutoff: dt.datetime = CUTOFF, batches: int = 3) -> DataFrame:
    """Build the clean bars store from rows landed before ``cutoff``, merge the rest in batches.

    Also writes the bars that are not clean to ``quarantined_bars``.  Returns the
    clean table after all merges, which equals a full ingest.
    """
    out = out or run_dir(spark, "merge_new_deliveries")
    raw = read_fetched_bars(spark, root)
    store = BarStore(spark, f"{out}/bars")
    store.initialize(_before(raw, cutoff))
    for batch in landing_batches(_after(raw, cutoff), batches):
        store.merge(batch)
    store.quarantined().write.mode("overwrite").parquet(f"{out}/quarantined_bars")
    return store.clean()


def expire_bar_versions(spark: SparkSession, root: str, out: str | None = None, keep: int = 3, buckets: int = 16) -> DataFrame:
    """Merge deliveries month by month, each as a new version of the clean bars, and keep the newest ``keep`` of them.

    One row per UTC month in which rows landed: the version's bars, how many were added,
    removed and changed since the version before, and whether it can still be read at the end.
    """
    raw = read_fetched_bars(spark, root)
    store = BarStore(spark, f"{out or run_dir(spark, 'expire_bar_versions')}/bars", buckets)
    months = [r.month for r in raw.select(utc_month("landed_at").alias("month")).distinct().orderBy("month").collect()]
    rows, bars, previous = [], 0, None
    for month in months:
        start = dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc)
        end = (start + dt.timedelta(days=31)).replace(day=1)
        store.merge(_before(_after(raw, start), end))
        version = store.versions()[-1]
        changes = store.changes(version, previous)
        bars += changes["added"] - changes["removed"]
        rows.append((version, month, bars, changes["added"], changes["removed"], changes["changed"]))
        store.expire(keep)
        previous = version
    readable = set(store.versions())
    return spark.createDataFrame([(*row, version in readable) for version, *row in rows],
                                 "month date, bars long, added long, removed long, changed long, readable boolean")


def _daily_for(clean: DataFrame) -> DataFrame:
    return bt.standard_daily(clean).select(*bt.DAILY_COLS)


def refresh_daily(store: BarStore, daily: BucketedTable, symbols: DataFrame) -> None:
    """Recompute the daily rows of ``symbols`` and replace them in the stored table.

    Only the buckets holding these symbols are rewritten; rows of other
    symbols in those buckets are carried over unchanged.
    """
    symbols = materialize(symbols)
    replace_symbols(daily, symbols, _daily_for(store.clean().join(symbols, "symbol", "left_semi")), bt.DAILY_COLS)


def replace_symbols(table: BucketedTable, symbols: DataFrame, fresh: DataFrame, columns: list[str]) -> None:
    """Replace the rows of ``symbols`` in a stored table by ``fresh``."""
    symbols = materialize(symbols.select("symbol", bucket_of("symbol", table.buckets).alias("bucket")).distinct())
    touched = [r.bucket for r in symbols.select("bucket").distinct().collect()]
    if not touched:
        return
    stored = table.read(touched)
    if stored is not None:
        fresh = stored.select(*columns).join(symbols.select("symbol"), "symbol", "left_anti").unionByName(fresh.select(*columns))
    table.replace(fresh.select(*columns), touched)


def incremental_refresh(spark: SparkSession, root: str, out: str | None = None,
                        cutoff: dt.datetime = CUTOFF, buckets: int = 64) -> DataFrame:
    """Stored standard-run daily table, kept current by recomputing changed symbols only."""
    out = out or run_dir(spark, "incremental_refresh")
    raw = read_fetched_bars(spark, root)
    store = BarStore(spark, f"{out}/bars", buckets)
    store.initialize(_before(raw, cutoff))
    daily = BucketedTable(spark, f"{out}/daily", buckets)
    daily.replace(_daily_for(store.clean()).select(*bt.DAILY_COLS))
    refresh_daily(store, daily, store.merge(_after(raw, cutoff)))
    return daily.read().select(*bt.DAILY_COLS)


def input_state(spark: SparkSession, root: str, names: list[str]) -> str:
    """A key of the files of some tables: their paths, sizes and times of change."""
    files = spark.read.format("binaryFile").load([f"{root}/{n}.parquet" for n in names])
    count, total = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h")).agg(
        F.count("h"), F.sum("h")).first()
    return f"{count}-{int(total or 0) % 2**64:016x}"


def written_once(spark: SparkSession, folder: str, make: Callable[[], DataFrame] | None) -> str | None:
    """Path of the finished table under ``folder``, written from ``make()`` if there is none yet.

    Every attempt has a folder of its own, so what a stopped one left is neither read
    nor removed.  Without ``make`` a missing table is None.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    attempts = sorted(f.getPath().toString() for f in fs.listStatus(path)) if fs.exists(path) else []
    finished = next((a for a in attempts if fs.exists(hadoop.Path(f"{a}/_SUCCESS"))), None)
    if finished is None and make is not None:
        finished = f"{folder}/{uuid.uuid4().hex}"
        make().write.parquet(finished)
    return finished


def resume_request_backtests(spark: SparkSession, root: str, out: str | None = None, chunks: int = 4,
                             stop_after: int | None = None) -> DataFrame:
    """The request sweep in ``chunks`` committed pieces; rerunning resumes where it stopped.

    Runs are split by a hash of their parameter key, so equal parameters fall
    in one chunk.  A chunk is complete when its ``_SUCCESS`` marker exists
    (written by Spark's output committer after all files are in place);
    complete chunks are skipped, others are computed from scratch.  Without ``out``
    the folder follows from the input files and ``chunks``: a restart over the same
    files finds its chunks, and changed files start a new sweep; after a change of the
    rules themselves, pass a new ``out``.  ``stop_after`` stops after that many chunks
    were computed in this call, as an interrupted job would.
    The result reads complete chunks only.  After the last one, the runs without an answer
    are listed under ``unanswered`` with the reason.
    """
    if out is None:
        state = input_state(spark, root, ["fetched_bars", "instruments", "run_requests"])
        out = f"{shared_dir(spark)}/tideline/resume_request_backtests/{state}-{chunks}"
    runs = rj.runs_table(spark, root).withColumn("_chunk", F.pmod(F.xxhash64(rj.parameter_key()), F.lit(chunks)))
    base = spark.read.parquet(written_once(
        spark, f"{out}/indicator_base", lambda: sweep.indicator_base(load_clean_bars(spark, root))))
    complete, computed = [], 0
    for k in range(chunks):
        folder = f"{out}/chunks/chunk={k}"
        path = written_once(spark, folder, None)
        if path is None and (stop_after is None or computed < stop_after):
            path = written_once(spark, folder, lambda: rj.sweep_summary(base, runs.where(F.col("_chunk") == k).drop("_chunk")))
            computed += 1
        complete += [path] if path else []
    if not complete:
        return spark.createDataFrame([], rj.summary_schema())
    answers = spark.read.schema(rj.summary_schema()).parquet(*complete).select(*rj.SUMMARY_COLS)
    if len(complete) == chunks:
        written_once(spark, f"{out}/unanswered", lambda: rj.unanswered_runs(runs.drop("_chunk"), answers, base))
    return answers
