"""Jobs over dashboard requests: validation, demand, and the request sweep.

The sweep evaluates every valid request as its own backtest in one job.
Requests with identical parameters (double submissions, the popular default
settings) are computed once: runs are grouped by their parameters, each
group is evaluated under the key ``run_key`` (its smallest run id), and the
figures are joined back to every run of the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline import settings
from tideline.operators import ledger as led
from tideline.operators import requests as rq
from tideline.operators import returns as ret
from tideline.operators import signals as sig
from tideline.operators import stats as st
from tideline.operators.instruments import known_symbols
from tideline.plans import sweep
from tideline.plans.data_jobs import load_clean_bars
from tideline.session import materialize, run_dir
from tideline.sources import sinks
from tideline.sources.tables import read_instruments, read_run_requests

SWEEP_KEY = ["run_key"]
SUMMARY_COLS = ["run_id", "portfolio", "symbol", "rows", "first_date", "last_date", "total_return", "ret",
                "volatility", "downside_volatility", "sharpe", "sortino"]


def summary_schema() -> T.StructType:
    """Schema of the per-run summary (one row per run and portfolio)."""
    types = {"run_id": T.LongType(), "portfolio": T.StringType(), "symbol": T.StringType(),
             "rows": T.LongType(), "first_date": T.DateType(), "last_date": T.DateType()}
    return T.StructType([T.StructField(c, types.get(c, T.DoubleType())) for c in SUMMARY_COLS])


def validated_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct request with normalized parameters and its validation outcome."""
    return rq.validate(read_run_requests(spark, root), known_symbols(read_instruments(spark, root)))


def runs_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed runs of the valid requests."""
    return rq.runs_from(validated_requests(spark, root))


def build_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the runs table and the quarantined requests; return the runs."""
    out = out or run_dir(spark, "build_runs")
    v = validated_requests(spark, root).persist()
    runs = rq.runs_from(v)
    sinks.write_table(runs, f"{out}/runs", key=["run_id"])
    sinks.write_table(rq.rejected_from(v), f"{out}/rejected_requests", key=["request_id"])
    v.unpersist()
    written = sinks.read_back(spark, f"{out}/runs", runs)
    sinks.assert_unique(written, ["run_id"], "runs")
    return written


def rejected_requests(spark: SparkSession, root: str) -> DataFrame:
    """Invalid requests with their raw values and the first broken rule."""
    return rq.rejected_from(validated_requests(spark, root))


def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Requests per validation outcome and their share."""
    return rq.outcome_summary(validated_requests(spark, root))


def distinct_run_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Runs grouped by identical parameters, with counts and first run."""
    return rq.distinct_parameters(runs_table(spark, root))


def sweep_request_cache_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how many runs a cache of computed parameter sets would have answered, and its size."""
    return rq.cache_hits(runs_table(spark, root))


def ticker_demand(spark: SparkSession, root: str) -> DataFrame:
    """Monthly requests and distinct sessions per normalized ticker."""
    return rq.ticker_demand(read_run_requests(spark, root))


def sessions_per_ticker_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct sessions and exact requests per normalized ticker."""
    return rq.sessions_per_ticker(read_run_requests(spark, root))


def double_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Requests repeating an earlier identical request of the same session within 2 s."""
    return rq.double_submissions(read_run_requests(spark, root))


# --- the request sweep -----------------------------------------------------------------------

def parameter_key() -> Column:
    """Digest of a run's parameters, which every row of the run carries; equal parameters give equal keys."""
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in rq.PARAM_COLS])))


def grouped_runs(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct parameter sets keyed by ``run_key``, and the run-to-key map.

    The key is computed row by row, so the map needs no shuffle; the distinct
    sets are a hash aggregate whose map side already collapses a popular
    setting, however many requests share it.
    """
    mapped = runs.withColumn("run_key", parameter_key())
    params = mapped.groupBy("run_key").agg(
        *[F.first(c).alias(c) for c in ["symbol", "price_col", "start_date", "end_date", "sma_window"]],
        F.first("starting_capital").alias("capital"))
    return params, mapped.select("run_id", "run_key", "symbol")


def fan_out(per_key: DataFrame, run_map: DataFrame, salts: int = 16,
            runs_per_bucket: int | None = None) -> DataFrame:
    """Join per-group rows back to every run of the group.

    A popular group holds many runs, so the run side is spread over salt
    buckets by run id and the per-group side is copied into each bucket; no
    task receives all runs of one group.  With ``runs_per_bucket`` the number
    of buckets follows each group's run count (for large per-group sides,
    where copying every group a fixed number of times would cost too much);
    otherwise every group gets ``salts`` buckets.
    """
    per_key = per_key.drop("symbol") if "symbol" in per_key.columns else per_key
    if runs_per_bucket is None:
        left = run_map.withColumn("_salt", F.pmod(F.xxhash64("run_id"), F.lit(salts)).cast("int"))
        right = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        return left.join(right, ["run_key", "_salt"]).drop("_salt")
    sizes = (run_map.groupBy("run_key").agg(F.count(F.lit(1)).alias("_runs"))
             .select("run_key", F.ceil(F.col("_runs") / runs_per_bucket).cast("int").alias("_buckets")))
    left = (fan_out(sizes, run_map, salts)
            .withColumn("_salt", F.pmod(F.xxhash64("run_id"), F.col("_buckets")).cast("int")))
    right = (per_key.join(sizes, "run_key")
             .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1))))
    return left.drop("_buckets").join(right.drop("_buckets"), ["run_key", "_salt"]).drop("_salt")


def without_failed(daily: DataFrame) -> DataFrame:
    """Daily rows of the runs whose account could be kept; one that outgrew whole share counts yields no rows."""
    return daily.where("NOT failed").drop("failed")


def request_summary(summary: DataFrame, run_map: DataFrame) -> DataFrame:
    """Per-group figures joined back to every run of the group."""
    return fan_out(summary, run_map).select(*SUMMARY_COLS)


RUN_DAILY_COLS = ["run_key", "symbol", "date", "close", "sma", "macd", "macd_ema", "macd_signal",
                  "exposure", "entry_price", "trade_qty", "realised_pnl", "balance", "position",
                  "hold_value", "strategy_value", "hold_log_return", "strategy_log_return"]


def run_sweep(spark: SparkSession, clean: DataFrame, runs: DataFrame, out: str) -> DataFrame:
    """Evaluate runs and write their tables under ``out``; return the written summary.

    The daily table is written once, run by run as the sweep yields it, and every later
    table is derived from the written copy, so the run-days are never shuffled.  Tables
    are keyed by ``run_key``; ``run_map`` ties every ``run_id`` to its key, and
    ``unanswered`` lists the runs without rows and why.
    """
    params, run_map = grouped_runs(runs)
    sinks.write_table(run_map, f"{out}/run_map", key=["run_id"])
    run_map = spark.read.parquet(f"{out}/run_map")
    params = materialize(params)
    base = materialize(sweep.indicator_base(clean))
    daily = without_failed(sweep.sweep_daily(base, params))
    sinks.write_table(daily.select(*RUN_DAILY_COLS, "capital", "rolling_strategy", "rolling_hold"), f"{out}/daily")
    daily = spark.read.parquet(f"{out}/daily")
    sinks.write_table(ret.rolling_returns(daily, SWEEP_KEY), f"{out}/rolling")
    annual = ret.annual_returns(daily, SWEEP_KEY)
    sinks.write_table(annual, f"{out}/annual", key=SWEEP_KEY)
    stats = (st.stats_rolling(daily, SWEEP_KEY)
             .unionByName(st.stats_annual(spark.read.parquet(f"{out}/annual"), SWEEP_KEY))
             .unionByName(st.stats_cagr(daily, SWEEP_KEY)))
    sinks.write_table(stats, f"{out}/stats", key=SWEEP_KEY)
    summary = request_summary(st.stats_and_totals(daily, SWEEP_KEY), run_map)
    sinks.write_table(summary, f"{out}/summary", key=["run_id"])
    summary = sinks.read_back(spark, f"{out}/summary", summary)
    sinks.write_table(unanswered_runs(runs, summary, base), f"{out}/unanswered", key=["run_id"])
    return summary


def sweep_summary(base: DataFrame, runs: DataFrame) -> DataFrame:
    """Per-run summary of a set of runs over an indicator base, without writing per-run tables."""
    params, run_map = grouped_runs(runs)
    daily = without_failed(sweep.sweep_values(base, materialize(params)))
    return request_summary(st.stats_and_totals(daily, SWEEP_KEY), run_map)


def backtest_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every valid request as its own backtest; per-run tables written, summary returned."""
    out = out or run_dir(spark, "backtest_requests")
    return run_sweep(spark, load_clean_bars(spark, root), runs_table(spark, root), out)


def request_runs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The indicator base, the parameter groups of all valid requests, and the run-to-group map."""
    params, run_map = grouped_runs(materialize(runs_table(spark, root)))
    base = materialize(sweep.indicator_base(load_clean_bars(spark, root)))
    return base, materialize(params), run_map


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures per evaluated request: range, days, trades, final values and exposure."""
    base, params, run_map = request_runs(spark, root)
    days = led.add_trades(sweep.run_days(base, params, columns=[*sweep.VALUE_COLS, "side", "position", "previous_position"]))
    per = ret.add_daily_returns(without_failed(days)).groupBy("run_key").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("trade") != 0).alias("trades"),
        F.max_by("strategy_value", "date").alias("final_strategy_value"),
        F.max_by("hold_value", "date").alias("final_hold_value"),
        F.max_by("side", "date").alias("side"), F.lit(0).alias("signal_side"),
    )
    return fan_out(sig.add_labels(per).withColumnRenamed("exposure", "final_exposure"), run_map).select(
        "run_id", "symbol", "first_date", "last_date", "rows", "trades", "final_strategy_value",
        "final_hold_value", "final_exposure")


def runs_without_data(spark: SparkSession, root: str) -> DataFrame:
    """Valid runs that yield no rows, with the reason."""
    runs = runs_table(spark, root).select("run_id", "symbol", "start_date", "end_date", "sma_window")
    return missing_data_reasons(materialize(runs), load_clean_bars(spark, root))


def missing_data_reasons(runs: DataFrame, clean: DataFrame) -> DataFrame:
    """The ``runs`` for which ``clean`` has no usable bar, and why.

    ``reason`` is ``no_bars`` for a symbol without any, ``outside_history`` where none
    lies in the range, and ``before_warmup`` where the range ends before the indicators
    begin.  The last bar up to a run's end date and its place in the history decide, so
    they are looked up once per symbol and end date, and no run meets its single bars.
    """
    ends = runs.select("symbol", F.col("end_date").alias("date")).distinct()
    days = clean.select("symbol", "date", F.col("date").alias("bar")).unionByName(ends, allowMissingColumns=True)
    until = Window.partitionBy("symbol").orderBy("date")  # includes a bar of the end date itself
    place = lambda: F.concat_ws(" ", "symbol", "end_date")
    known = days.select(
        "symbol", F.col("date").alias("end_date"), "bar", F.max("bar").over(until).alias("_last"),
        F.count("bar").over(until).alias("_rows"), F.count("bar").over(Window.partitionBy("symbol")).alias("_all"),
    ).where("bar IS NULL").select(place().alias("run_key"), "_last", "_rows", "_all")
    reason = (F.when(F.col("_all") == 0, "no_bars")
              .when(F.col("_last").isNull() | (F.col("_last") < F.col("start_date")), "outside_history")
              .when(F.col("_rows") < F.greatest("sma_window", F.lit(settings.MACD_WARMUP)), "before_warmup"))
    return (fan_out(known, runs.withColumn("run_key", place())).withColumn("reason", reason).where("reason IS NOT NULL")
            .select("run_id", "symbol", "start_date", "end_date", "sma_window", "reason"))


def unanswered_runs(runs: DataFrame, answers: DataFrame, bars: DataFrame) -> DataFrame:
    """The ``runs`` without a row in ``answers``, and why: run_id, symbol and ``reason``.

    ``reason`` is one of ``missing_data_reasons``, or ``too_many_shares`` where the account
    came to buy more shares than can be counted.
    """
    left = materialize(runs.join(answers.select("run_id").distinct(), "run_id", "left_anti"), "unanswered-runs")
    without_data = missing_data_reasons(left, bars).select("run_id", "reason")
    return left.join(without_data, "run_id", "left").select(
        "run_id", "symbol", F.coalesce("reason", F.lit("too_many_shares")).alias("reason"))


def request_response(spark: SparkSession, root: str) -> DataFrame:
    """Each request answered as the dashboard does: its result tables as JSON records.

    One row per request, table and record: ``part`` names the table (daily,
    rolling, annual, the three statistics bases, and chart), ``seq`` orders the
    records of a part, ``record`` is the row as a JSON object with NULL fields
    kept.  Parameter groups are fanned out to their requests before the sweep, and the sweep
    numbers the days, so the many records are never shuffled.  Nor are the days stored: a day's
    records leave the sweep together, and the yearly returns and statistics come from sweeps of
    their own, which cost less than the disk for every day of every request.
    """
    from tideline.operators import results as res

    base, params, run_map = request_runs(spark, root)
    key = ["run_id"]
    runs = materialize(fan_out(params, run_map))

    def record(part: str | Column, seq: Column, *fields: str | Column) -> Column:
        return F.struct(F.lit(part).alias("part"), seq.cast("bigint").alias("seq"),
                        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("record"))

    def records(df: DataFrame, part: str | Column, cols: list[str], seq: Column) -> DataFrame:
        return df.select(*key, record(part, seq, *cols).alias("_r")).select(*key, "_r.*")

    rolling = record("rolling", F.col("rolling_row"), "date", F.col("rolling_strategy").alias("strategy_return"),
                     F.col("rolling_hold").alias("hold_return"))
    of_day = [
        record("daily", F.col("row"), "date", "close", "exposure", "trade_qty", "balance", "hold_value", "strategy_value",
               "hold_log_return", "strategy_log_return"),
        F.when(F.col("rolling_strategy").isNotNull(), rolling),
        *[record("chart", (F.col("row") - 1) * len(res.PANELS) + place, "date", F.lit(panel).alias("panel"),
                 F.lit(series).alias("series"), F.col(column).cast("double").alias("value"))
          for place, (panel, series, column) in enumerate(sorted(res.PANELS), start=1)]]
    days = without_failed(sweep.sweep_daily(base, runs, key=key))
    answer = days.select(*key, F.explode(F.array(*of_day)).alias("_r")).where("_r IS NOT NULL").select(*key, "_r.*")

    values = without_failed(sweep.sweep_values(base, runs, key, rolling=True))
    annual = materialize(ret.annual_returns(values, key))
    stats = (st.stats_rolling(values, key).unionByName(st.stats_annual(annual, key))
             .unionByName(st.stats_cagr(values, key)))
    report = st.report(stats, key)
    answer = answer.unionByName(
        records(annual, "annual", ["year", "strategy_return", "hold_return"], F.row_number().over(Window.partitionBy(*key).orderBy("year"))))
    return answer.unionByName(
        records(report, F.concat(F.lit("stats_"), "basis"), ["metric", "strategy", "hold"], F.col("position")))
