"""Many accounts as one portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline import settings


def equal_stakes(accounts: DataFrame, capital: float = settings.DEFAULT_CAPITAL) -> DataFrame:
    """Daily mean value of all accounts, for the strategy and for buy-and-hold: ``date, active_symbols, ...``.

    ``accounts`` comes from ``account_rows``: one row per symbol and day on which it trades,
    with the values of the symbol's row before.  An account stands at ``capital`` before its
    first row and keeps its last value after its last.  So a day's total is the day before's
    plus the changes of the accounts that have a row, and no account needs a row for every day.
    Only these daily sums, one row a date, are put in order in one task.
    """
    strategy = F.col("strategy_value") - F.coalesce("previous_value", F.col("capital"))
    hold = F.col("capital") * (F.col("close") - F.coalesce("previous_close", F.col("close"))) / F.col("first_close")
    by_date = accounts.groupBy("date").agg(
        F.count(F.lit(1)).alias("active_symbols"), F.count_if("is_first").alias("_new"),
        F.sum(strategy).alias("_strategy"), F.sum(hold).alias("_hold"))
    until = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    accounts_in_all = F.sum("_new").over(Window.partitionBy())
    mean = lambda change: F.lit(capital) + F.sum(change).over(until) / accounts_in_all
    return by_date.select("date", "active_symbols", mean("_strategy").alias("strategy_value"), mean("_hold").alias("hold_value"))
