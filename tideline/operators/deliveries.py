"""Download bookkeeping: logged counts against delivered rows, failures and late landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.columns import utc_month
from tideline.operators.bars import normalize_raw


def delivery_check(fetch_log: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per fetch id found in either table, reconciling logged and delivered rows.

    Delivered rows are first reduced per fetch id (map-side combined), so the
    full outer join only sees one row per download on each side.
    """
    delivered = raw.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("rows_delivered"),
        F.countDistinct("bar_date").alias("distinct_days"),
    )
    logged = fetch_log.select("fetch_id", "status", F.col("rows_returned").alias("rows_logged"),
                              F.lit(True).alias("_logged"))
    joined = logged.join(delivered, "fetch_id", "full_outer")
    rows_delivered = F.coalesce(F.col("rows_delivered"), F.lit(0).cast("bigint"))
    distinct_days = F.coalesce(F.col("distinct_days"), F.lit(0).cast("bigint"))
    mismatch = (F.col("_logged").isNull()
                | (F.col("rows_logged").isNotNull() & (F.col("rows_logged") != rows_delivered)))
    return joined.select(
        "fetch_id", "status",
        rows_delivered.alias("rows_delivered"),
        distinct_days.alias("distinct_days"),
        (rows_delivered - distinct_days).alias("repeated_rows"),
        "rows_logged",
        F.coalesce(mismatch, F.lit(False)).alias("mismatch"),
    )


def failure_summary(fetch_log: DataFrame) -> DataFrame:
    """Monthly download outcomes per symbol and feed."""
    status = F.col("status")
    agg = fetch_log.groupBy("symbol", "feed", utc_month("requested_at").alias("month")).agg(
        F.count(F.lit(1)).alias("downloads"),
        F.count_if(status == "ok").alias("ok"),
        F.count_if(status == "partial").alias("partial"),
        F.count_if(status.isin("error", "timeout")).alias("failed"),
    )
    return agg.select(
        "symbol", "feed", "month", "downloads", "ok", "partial", "failed",
        (F.col("downloads") - F.col("ok") - F.col("partial") - F.col("failed")).alias("other"),
        (F.col("failed") / F.col("downloads")).alias("failure_rate"),
    )


def late_deliveries(raw: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Deliveries whose rows reached storage more than ``max_delay_hours`` after the download."""
    per_fetch = raw.groupBy("fetch_id").agg(
        F.min("symbol").alias("symbol"),
        F.min("fetched_at").alias("fetched_at"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count(F.lit(1)).alias("rows"),
    )
    delay = (F.unix_micros("last_landed_at") - F.unix_micros("fetched_at")) / 3.6e9
    return (per_fetch.withColumn("delay_hours", delay)
            .where(F.col("delay_hours") > max_delay_hours)
            .select("fetch_id", "symbol", "fetched_at", "first_landed_at", "last_landed_at",
                    "delay_hours", "rows"))


def revision_rate(fetch_log: DataFrame, raw: DataFrame) -> DataFrame:
    """Per feed and month: delivered bars, and how many revise what an earlier delivery said.

    A bar revises if its open or close differs from the latest one delivered before, from any
    feed; missing prices neither revise nor count as delivered prices.  Deliveries are taken in
    the order of their downloads, whenever they landed.  Repeated rows follow their original in
    that order and are left out there.  Counts are added up per download before the log
    is joined, so each side has one row a download.
    """
    order = Window.partitionBy("symbol", "bar_date").orderBy("_order")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = normalize_raw(raw).select("symbol", "bar_date", "fetch_id", utc_month("fetched_at").alias("month"), "open", "close", "_order",
                                     F.lag("_order").over(order).alias("_previous"))
    revises = lambda price: F.coalesce(F.col(price) != F.last(price, ignorenulls=True).over(before), F.lit(False))
    bars = (rows.withColumn("_revises", revises("open") | revises("close"))
            .where(F.col("_previous").isNull() | (F.col("_previous") != F.col("_order"))))
    per_fetch = bars.groupBy("fetch_id", "month").agg(
        F.count(F.lit(1)).alias("bars"), F.count("_previous").alias("redelivered"), F.count_if("_revises").alias("revising"))
    totals = per_fetch.join(fetch_log.select("fetch_id", "feed"), "fetch_id", "left").groupBy("feed", "month").agg(
        *[F.sum(c).alias(c) for c in ("bars", "redelivered", "revising")])
    return totals.withColumn("revision_rate", F.col("revising") / F.col("bars"))
