"""Jobs over the raw tables: bar ingest, data-quality reports, downloads and instruments.

Each job takes a session and the folder holding the raw tables and returns a
DataFrame; jobs that persist tables write them under the session's shared
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline import settings
from tideline.operators import bars, deliveries, gaps, instruments
from tideline.session import materialize, run_dir
from tideline.sources import sinks
from tideline.sources.tables import read_fetch_log, read_fetched_bars, read_instruments


def load_current_bars(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every (symbol, date), clean or not."""
    return bars.current_bars(read_fetched_bars(spark, root))


def load_current_prices(spark: SparkSession, root: str) -> DataFrame:
    """Open and close of the current version of every (symbol, date), clean or not."""
    return bars.current_prices(read_fetched_bars(spark, root))


def load_clean_bars(spark: SparkSession, root: str) -> DataFrame:
    """Open and close of every clean daily bar: the input of every backtest."""
    return bars.clean_bars(load_current_prices(spark, root))


def ingest_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the clean bars table and the quarantine, check the key, return the clean table."""
    out = out or run_dir(spark, "ingest_bars")
    cur = load_current_bars(spark, root).persist()
    clean = bars.clean_bars(cur)
    sinks.write_table(clean, f"{out}/clean_bars", key=["symbol"])
    sinks.write_table(bars.quarantined_bars(cur), f"{out}/quarantined_bars", key=["symbol"])
    cur.unpersist()
    written = sinks.read_back(spark, f"{out}/clean_bars", clean)
    sinks.assert_unique(written, ["symbol", "date"], "clean bars")
    return written


def missing_price_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current bars whose open or close is missing, with flags saying which."""
    return bars.missing_price_rows(load_current_prices(spark, root))


def bad_price_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current bars with both prices present but a non-positive price or a high below the low."""
    return bars.bad_price_rows(load_current_bars(spark, root))


def bar_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: current, missing, non-positive and clean bar counts."""
    return bars.quality_report(load_current_prices(spark, root))


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Revised trading days; the small set of revised days is written once and used twice."""
    raw = read_fetched_bars(spark, root)
    return bars.revisions(raw, materialize(bars.revised_days(raw)))


def bar_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: span and size of the clean history, rows in the standard range, first signal day."""
    warmup = max(settings.DEFAULT_SMA, settings.MACD_WARMUP)
    return bars.coverage(load_clean_bars(spark, root), settings.STANDARD_START,
                         settings.STANDARD_END, warmup)


def redownload_plan(spark: SparkSession, root: str) -> DataFrame:
    """The stretches of trading days missing from each symbol's clean history, as ranges to download again."""
    return gaps.missing_stretches(materialize(load_current_prices(spark, root)), current_instruments(spark, root))


def fetch_delivery_check(spark: SparkSession, root: str) -> DataFrame:
    """Per download: logged against delivered rows, repeated rows, and whether they disagree."""
    return deliveries.delivery_check(read_fetch_log(spark, root), read_fetched_bars(spark, root))


def fetch_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly download outcomes per symbol and feed, with the failure rate."""
    return deliveries.failure_summary(read_fetch_log(spark, root))


def late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries whose rows reached storage more than a day after the download."""
    return deliveries.late_deliveries(read_fetched_bars(spark, root))


def delivery_revision_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and month: the share of delivered bars that revise an earlier delivery."""
    return deliveries.revision_rate(read_fetch_log(spark, root), read_fetched_bars(spark, root))


def current_instruments(spark: SparkSession, root: str) -> DataFrame:
    """One current instrument row per symbol, names tidied, with its version count."""
    return instruments.current_instruments(read_instruments(spark, root))
