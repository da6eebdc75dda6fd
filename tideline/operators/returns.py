"""Daily, rolling and calendar-year returns of the strategy and of buy-and-hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline import settings
from tideline.functions.columns import log_ratio


def add_daily_returns(df: DataFrame) -> DataFrame:
    """Attach buy-and-hold value and both daily log returns to a settled account.

    Buy-and-hold buys fractional shares with the capital at the first close.
    A log return is NULL on a key's first row and wherever a value is not positive.
    """
    return (df.withColumn("hold_value", F.col("capital") * F.col("close") / F.col("first_close"))
            .withColumn("hold_log_return", log_ratio(F.col("close"), F.col("previous_close")))
            .withColumn("strategy_log_return", log_ratio(F.col("strategy_value"), F.col("previous_value")))
            .drop("first_close", "previous_close", "previous_position", "previous_value"))


def add_rolling_returns(df: DataFrame, key: Sequence[str], rows: int = settings.ROLLING_ROWS) -> DataFrame:
    """Attach compounded returns over the last ``rows`` rows where both windows are complete.

    ``rolling_strategy``/``rolling_hold`` are NULL unless all ``rows`` returns in
    the window are present for both portfolios.
    """
    frame = Window.partitionBy(*key).orderBy("date").rowsBetween(1 - rows, 0)
    complete = ((F.count("strategy_log_return").over(frame) == rows)
                & (F.count("hold_log_return").over(frame) == rows))
    return (df.withColumn("_complete", complete)
            .withColumn("rolling_strategy",
                        F.when(F.col("_complete"), F.exp(F.sum("strategy_log_return").over(frame)) - 1))
            .withColumn("rolling_hold",
                        F.when(F.col("_complete"), F.exp(F.sum("hold_log_return").over(frame)) - 1))
            .drop("_complete"))


def add_earlier_values(df: DataFrame, key: Sequence[str], rows: int = settings.ROLLING_ROWS) -> DataFrame:
    """Attach what ``rolling_from_earlier`` needs: the value and close from which each row's window starts.

    They are looked up, so a row costs the same however long the window is, where
    ``add_rolling_returns`` adds up a window for every row.
    """
    by_date = Window.partitionBy(*key).orderBy("date")
    present = F.col("strategy_log_return").isNotNull() & F.col("hold_log_return").isNotNull()
    df = df.withColumn("_returns", F.count_if(present).over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
    earlier = lambda column: F.lag(column, rows).over(by_date)
    complete = F.col("_returns") - earlier("_returns") == rows
    return df.withColumns({"earlier_value": F.when(complete, earlier("strategy_value")),
                           "earlier_close": F.when(complete, earlier("close"))}).drop("_returns")


def rolling_from_earlier(df: DataFrame) -> DataFrame:
    """``add_rolling_returns`` for rows that carry the value and close from which their window starts.

    ``earlier_value`` and ``earlier_close`` are NULL where a window isn't complete.
    """
    return (df.withColumn("rolling_strategy", F.col("strategy_value") / F.col("earlier_value") - 1)
            .withColumn("rolling_hold", F.col("close") / F.col("earlier_close") - 1).drop("earlier_value", "earlier_close"))


def rolling_returns(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return (df.where(F.col("rolling_strategy").isNotNull())
            .select(*key, "date", F.col("rolling_strategy").alias("strategy_return"),
                    F.col("rolling_hold").alias("hold_return")))


def annual_returns(daily: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compounded return per calendar year, years without rows included as zero.

    Log returns are summed per key and year; a window over the yearly rows
    then emits each missing year between two present ones, so no join is
    needed to fill the gaps.
    """
    yearly = daily.groupBy(*key, F.year("date").alias("_y")).agg(
        F.sum("strategy_log_return").alias("_s"), F.sum("hold_log_return").alias("_h"))
    w = Window.partitionBy(*key).orderBy("_y")
    nxt = F.lead("_y").over(w)
    filled = yearly.withColumn("_next", nxt).select(
        *key, "_y", "_s", "_h",
        F.explode(F.sequence(F.col("_y"), F.coalesce(F.col("_next") - 1, F.col("_y")))).alias("year"))
    own = F.col("year") == F.col("_y")
    return filled.select(
        *key,
        F.lpad(F.col("year").cast("string"), 4, "0").alias("year"),
        (F.exp(F.when(own, F.coalesce(F.col("_s"), F.lit(0.0))).otherwise(0.0)) - 1).alias("strategy_return"),
        (F.exp(F.when(own, F.coalesce(F.col("_h"), F.lit(0.0))).otherwise(0.0)) - 1).alias("hold_return"),
    )

def winner_persistence(annual: DataFrame, groups: int = 5) -> DataFrame:
    """Whether a year's best symbols stay the best: symbols grouped by last year's return, and how they did this year.

    ``annual`` has one row per symbol and year.  Group 1 (of ``groups``, as equal in size as ranks allow) holds
    last year's best.  Returns are compared after rounding to 9 decimals, ties by symbol.
    Ranks count within a year, so a task orders one return per symbol.
    """
    before = annual.select("symbol", F.lpad((F.col("year").cast("int") + 1).cast("string"), 4, "0").alias("year"),
                           F.col("strategy_return").alias("past"))
    both = annual.join(before, ["symbol", "year"])
    year = Window.partitionBy("year")
    rank = F.row_number().over(year.orderBy(F.round("past", 9).desc(), "symbol"))
    group = F.floor(groups * (rank - 1) / F.count(F.lit(1)).over(year)) + 1
    return both.withColumn("fifth", group.cast("int")).groupBy("year", "fifth").agg(
        F.count(F.lit(1)).alias("symbols"), F.avg("past").alias("past_return"),
        F.avg("strategy_return").alias("next_return"), F.avg("hold_return").alias("next_hold_return"))
