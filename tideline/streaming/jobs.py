"""Structured Streaming jobs: bars as they land, requests as they arrive.

Every job reads its source as a file stream with a declared schema and
handles each micro-batch in ``foreachBatch``.  Progress is checkpointed in the
shared folder, and every batch's effect is idempotent (a newest-version merge,
or a write that overwrites the batch's own folder), so a restart that replays
a batch changes nothing and a stop loses nothing.

Late rows need no watermark: a merge keeps the newest version of each bar by
delivery order, whatever the arrival order, so a row arriving twenty days
late still wins if its delivery is newer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.operators import indicators as ind
from tideline.operators import requests as rq
from tideline.operators import signals as sig
from tideline.operators.instruments import known_symbols
from tideline.plans import backtest as bt
from tideline.plans import request_jobs as rj
from tideline.plans import sweep
from tideline.plans.bar_store import BarStore, BucketedTable
from tideline.plans.maintenance_jobs import replace_symbols
from tideline.session import materialize, run_dir
from tideline.sources.tables import FETCHED_BARS, RUN_REQUESTS, read_instruments, table_path

LATEST_COLS = ["symbol", "date", "close", "sma", "macd", "macd_ema", "exposure"]


def stream_source(root: str, name: str) -> str:
    """Streamable location of table ``name``: a landing folder or a single file."""
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"  # a pattern, as a stream needs, that only this path matches


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --- clean bars as deliveries land ---------------------------------------------------------

def start_bar_ingest(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Merge landing bar deliveries into the bar store under ``out``."""
    store = BarStore(spark, f"{out}/bars")

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch)

    return _run(read_stream(spark, source, FETCHED_BARS, files_per_batch), handle,
                f"{out}/checkpoint", available_now)


def finish_bar_ingest(spark: SparkSession, out: str) -> DataFrame:
    """Write the quarantine of the store and return its clean table."""
    store = BarStore(spark, f"{out}/bars")
    store.quarantined().write.mode("overwrite").parquet(f"{out}/quarantined_bars")
    return store.clean()


def streaming_bar_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "streaming_bar_ingest")
    q = start_bar_ingest(spark, stream_source(root, "fetched_bars"), out)
    q.awaitTermination()
    return finish_bar_ingest(spark, out)


# --- latest signal per symbol --------------------------------------------------------------

def latest_exposure(clean: DataFrame) -> DataFrame:
    """Indicators and exposure of each symbol's latest clean bar (at least 50 bars of history)."""
    df = sig.add_signals(ind.trim_warmup(bt.whole_history_indicators(clean)))
    last = df.groupBy("symbol").agg(F.max_by(F.struct(*LATEST_COLS[1:]), "date").alias("_l"))
    return last.select("symbol", "_l.*")


def start_latest_exposure(spark: SparkSession, source: str, out: str, buckets: int = 64,
                          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep ``out/latest`` equal to ``latest_exposure`` of the bars landed so far."""
    store = BarStore(spark, f"{out}/bars", buckets)
    latest = BucketedTable(spark, f"{out}/latest", buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # All symbols of the batch, not only changed ones: a batch that runs again after a
        # stop finds its bars merged already, but the latest signals perhaps not.
        symbols = materialize(batch.select("symbol").distinct())
        store.merge(batch)
        fresh = latest_exposure(store.clean().join(symbols, "symbol", "left_semi"))
        replace_symbols(latest, symbols, fresh, LATEST_COLS)

    return _run(read_stream(spark, source, FETCHED_BARS, files_per_batch), handle,
                f"{out}/checkpoint", available_now)


def streaming_latest_exposure(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "streaming_latest_exposure")
    start_latest_exposure(spark, stream_source(root, "fetched_bars"), out).awaitTermination()
    return BucketedTable(spark, f"{out}/latest").read().select(*LATEST_COLS)


# --- requests as they arrive ---------------------------------------------------------------

def new_requests(batch: DataFrame, taken: str, batch_id: int) -> DataFrame:
    """Requests of a batch whose id no earlier batch has under ``taken``.

    Ids grow with time and are stored in order, so the range of the batch's ids spares
    reading most of the older ones.  What an earlier try of the same batch stored doesn't count.
    """
    if not batch_id:
        return batch
    low, high = batch.agg(F.min("request_id"), F.max("request_id")).first()
    earlier = batch.sparkSession.read.schema("request_id long, batch long").parquet(taken).where(
        (F.col("batch") < batch_id) & F.col("request_id").between(F.lit(low), F.lit(high)))
    return batch.join(earlier, "request_id", "left_anti")


def start_request_backtests(spark: SparkSession, source: str, instruments: DataFrame, base: DataFrame,
                            out: str, files_per_batch: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Validate and evaluate arriving requests; each request id is answered once.

    ``base`` is the static indicator base of the clean bars.  Each batch writes the ids that it
    takes on, its rejections, its answers and the runs without one to folders named by batch
    id.  An id that an earlier batch took on is left out, so the stream itself keeps no state.
    """
    symbols = known_symbols(instruments)
    stream = read_stream(spark, source, RUN_REQUESTS, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(new_requests(batch.dropDuplicates(["request_id"]), f"{out}/taken", batch_id))
        batch.select("request_id").sort("request_id").write.mode("overwrite").parquet(f"{out}/taken/batch={batch_id}")
        v = materialize(rq.validate(batch, symbols))
        rq.rejected_from(v).write.mode("overwrite").parquet(f"{out}/rejected/batch={batch_id}")
        runs = rq.runs_from(v)
        path = f"{out}/answers/batch={batch_id}"
        rj.sweep_summary(base, runs).write.mode("overwrite").parquet(path)
        answers = batch.sparkSession.read.schema(rj.summary_schema()).parquet(path)
        rj.unanswered_runs(runs, answers, base).write.mode("overwrite").parquet(f"{out}/unanswered/batch={batch_id}")

    return _run(stream, handle, f"{out}/checkpoint", available_now)


def streaming_request_backtests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from tideline.plans.data_jobs import load_clean_bars

    out = out or run_dir(spark, "streaming_request_backtests")
    base_path = f"{out}/indicator_base"
    sweep.indicator_base(load_clean_bars(spark, root)).write.mode("overwrite").parquet(base_path)
    q = start_request_backtests(spark, stream_source(root, "run_requests"), read_instruments(spark, root),
                                spark.read.parquet(base_path), out)
    q.awaitTermination()
    return (spark.read.schema(rj.summary_schema().add("batch", "long")).parquet(f"{out}/answers")
            .select(*rj.SUMMARY_COLS))
