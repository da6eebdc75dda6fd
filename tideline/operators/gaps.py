"""Stretches of trading days that a symbol's clean history lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators.bars import missing_flag, non_positive_flag


def missing_stretches(cur: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per symbol, the longest runs of trading days without a clean bar: ``first_day, last_day, missing_days, bad_days``.

    ``cur`` are current bars, clean or not, and ``instruments`` has one row per symbol.  Trading
    days are the dates on which any symbol has a clean bar.  A symbol is expected from its
    listing, or else its first clean bar, to its delisting, or else the last trading day.
    ``bad_days`` are missing days whose current bar was delivered but isn't clean.

    Trading days are numbered, so a gap is what lies between the numbers of two clean bars in a
    row, or between one and the end of the span, and no symbol meets all days.  The numbered
    days are broadcast: there is one row a date, about 10,000 in 40 years.
    """
    bars = cur.select("symbol", "date", F.coalesce(~(missing_flag() | non_positive_flag()), F.lit(False)).alias("clean"))
    days = bars.where("clean").select("date").distinct().select("date", F.row_number().over(Window.orderBy("date")).alias("day"))
    calendar = days.agg(F.array_sort(F.collect_list("date")).alias("dates"))
    up_to = lambda date: F.size(F.filter("dates", lambda d: d <= date))  # trading days

    first = bars.where("clean").groupBy("symbol").agg(F.min("date").alias("first"))
    spans = (first.join(instruments.select("symbol", "listed_on", "delisted_on"), "symbol", "full_outer")
             .withColumn("first", F.coalesce("listed_on", "first")).where("first IS NOT NULL").join(F.broadcast(calendar))
             .select("symbol", (up_to(F.date_sub("first", 1)) + 1).alias("from"),
                     F.when(F.col("delisted_on").isNull(), F.size("dates")).otherwise(up_to(F.col("delisted_on"))).alias("to"))
             .where("to >= from"))
    inside = (bars.join(F.broadcast(days), "date").join(spans, "symbol").where("day BETWEEN from AND to").select("symbol", "day", "clean"))
    ends = spans.select("symbol", F.explode(F.array(F.col("from") - 1, F.col("to") + 1)).alias("day"), F.lit(True).alias("clean"))

    before = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    bad = F.coalesce(F.count_if(~F.col("clean")).over(before), F.lit(0))
    marked = inside.unionByName(ends).withColumn("bad", bad)
    last = F.last(F.when(F.col("clean"), F.struct("day", "bad")), ignorenulls=True).over(before)
    gaps = marked.withColumn("last", last).where("clean AND day > last.day + 1").select(
        "symbol", (F.col("last.day") + 1).alias("first_no"), (F.col("day") - 1).alias("last_no"), (F.col("bad") - F.col("last.bad")).alias("bad_days"))
    named = lambda name: F.broadcast(days.select(F.col("day").alias(f"{name}_no"), F.col("date").alias(f"{name}_day")))
    return gaps.join(named("first"), "first_no").join(named("last"), "last_no").select(
        "symbol", "first_day", "last_day", (F.col("last_no") - F.col("first_no") + 1).cast("long").alias("missing_days"), "bad_days")
