"""The trading rule: MACD signal, exposure, and the position flags derived from it.

The rule is long above the moving average, short below it when MACD agrees,
otherwise cash.  Two values count as equal when they differ by at most
``1e-9`` times the price, so a flat stretch of prices reads as "no signal"
and "cash" whatever the rounding of the averages.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline import settings


def macd_signal_column(price: str = "close", tol: float = settings.EQUALITY_TOLERANCE) -> Column:
    diff = F.col("macd") - F.col("macd_ema")
    return (F.when(F.abs(diff) <= tol * F.col(price), F.lit("no signal"))
            .when(diff > 0, F.lit("long"))
            .otherwise(F.lit("short")))


def side_column(exposure: str = "exposure") -> Column:
    e = F.col(exposure)
    return F.when(e == "long", 1).when(e == "short", -1).otherwise(0).cast("int")


def add_signals(df: DataFrame, price: str = "close") -> DataFrame:
    """Attach ``macd_signal``, ``exposure`` and ``side`` (1, -1, 0)."""
    return add_labels(add_sides(df, price))


def add_sides(df: DataFrame, price: str = "close", tol: float = settings.EQUALITY_TOLERANCE) -> DataFrame:
    """Attach the rule as numbers: ``signal_side`` (MACD: 1, -1, 0 for no signal) and ``side``."""
    p, sma = F.col(price), F.col("sma")
    diff = F.col("macd") - F.col("macd_ema")
    band = tol * p
    signal = F.when(F.abs(diff) <= band, 0).when(diff > 0, 1).otherwise(-1).cast("int")
    side = (F.when(p - sma > band, 1).when((sma - p > band) & (F.col("signal_side") == -1), -1)
            .otherwise(0).cast("int"))
    return df.withColumn("signal_side", signal).withColumn("side", side)


def side_values(price: np.ndarray, sma: np.ndarray, macd: np.ndarray, macd_ema: np.ndarray,
                tol: float = settings.EQUALITY_TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """``signal_side`` and ``side`` of ``add_sides`` for the rows that a task holds as arrays."""
    band, diff = tol * price, macd - macd_ema
    signal = np.where(np.abs(diff) <= band, 0, np.where(diff > 0, 1, -1))
    side = np.where(price - sma > band, 1, np.where((sma - price > band) & (signal == -1), -1, 0))
    return signal, side


def add_labels(df: DataFrame) -> DataFrame:
    """Name the numeric rule: ``macd_signal`` from ``signal_side``, ``exposure`` from ``side``."""
    s, x = F.col("signal_side"), F.col("side")
    return (df.withColumn("macd_signal", F.when(s == 1, F.lit("long")).when(s == -1, F.lit("short"))
                          .otherwise(F.lit("no signal")))
            .withColumn("exposure", F.when(x == 1, F.lit("long")).when(x == -1, F.lit("short"))
                        .otherwise(F.lit("cash"))))


def add_position_flags(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Attach transition flags, entry price and per-share realised profit.

    The row before a key's first row counts as cash.  ``entry_price`` is the
    close of the bar that opened the position held (0 in cash); ``unit_pnl`` is
    the per-share profit realised on a bar that closes a position.
    """
    w = Window.partitionBy(*key).orderBy("date")
    cum = w.rowsBetween(Window.unboundedPreceding, 0)
    prev_side = F.lag("side", 1, 0).over(w)
    df = df.withColumn("prev_side", prev_side)
    changed = F.col("side") != F.col("prev_side")
    df = (df.withColumn("changed", changed)
          .withColumn("is_entry", changed & (F.col("side") != 0))
          .withColumn("is_first", F.lag("date").over(w).isNull()))
    entry = F.when(F.col("side") == 0, F.lit(0.0)).otherwise(
        F.last(F.when(F.col("is_entry"), F.col("close")), ignorenulls=True).over(cum))
    df = df.withColumn("entry_price", entry)
    prev_entry = F.lag("entry_price", 1, 0.0).over(w)
    unit = F.when(F.col("changed") & (F.col("prev_side") != 0),
                  F.col("prev_side") * (F.col("close") - prev_entry)).otherwise(F.lit(0.0))
    return df.withColumn("unit_pnl", unit)


def position_values(side: np.ndarray, close: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """``changed``, ``entry_price`` and ``unit_pnl`` of ``add_position_flags`` for runs that follow each other in arrays.

    ``first`` marks the first row of each run.
    """
    before = np.where(first, 0, np.roll(side, 1))
    changed = side != before
    opened = np.maximum.accumulate(np.where(changed & (side != 0), np.arange(len(side)), 0))
    entry = np.where(side == 0, 0.0, close[opened])
    closes = changed & (before != 0)
    return {"changed": changed, "entry_price": entry,
            "unit_pnl": np.where(closes, before * (close - np.roll(entry, 1)), 0.0)}


def position_changes(flags: DataFrame, key: Sequence[str] = ("symbol",)) -> DataFrame:
    """Every entry, exit and reversal: rows whose exposure differs from the previous row's."""
    w = Window.partitionBy(*key).orderBy("date")
    prev = F.coalesce(F.lag("exposure").over(w), F.lit("cash"))
    df = flags.withColumn("from_exposure", prev).where(F.col("exposure") != F.col("from_exposure"))
    kind = (F.when(F.col("from_exposure") == "cash", F.lit("entry"))
            .when(F.col("exposure") == "cash", F.lit("exit"))
            .otherwise(F.lit("reversal")))
    return df.select(*key, "date", "from_exposure", F.col("exposure").alias("to_exposure"),
                     kind.alias("kind"), "close")
