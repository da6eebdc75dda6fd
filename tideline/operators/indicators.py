"""Moving averages and MACD over each symbol's whole clean history.

Windows count rows, not calendar days.  The simple moving average is a
sliding-frame window; the exponential averages are recursive (each value needs
the previous output), which no window function expresses, so they run in one
grouped pandas pass per symbol.  A symbol's clean history holds one row per
trading day, so a group is bounded by the calendar (about 25,000 rows per
century) however many times the symbol was downloaded.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline import settings


def series_window(key: Sequence[str] = ("symbol",), order: str = "date"):
    return Window.partitionBy(*key).orderBy(order)


def with_row_number(df: DataFrame, key: Sequence[str] = ("symbol",)) -> DataFrame:
    """Number rows from 1 in date order within each key."""
    return df.withColumn("rn", F.row_number().over(series_window(key)))


def sma_column(price: str, n: int, key: Sequence[str] = ("symbol",)) -> Column:
    """Mean of ``price`` over the last ``n`` rows; NULL until ``n`` rows exist."""
    frame = series_window(key).rowsBetween(1 - n, 0)
    return F.when(F.count(price).over(frame) == n, F.avg(price).over(frame))



def ema_values(x: np.ndarray, span: int) -> np.ndarray:
    """``e(1) = x(1)``, ``e(t) = e(t-1) + alpha * (x(t) - e(t-1))``, ``alpha = 2 / (span + 1)``."""
    return pd.Series(x, dtype="float64").ewm(alpha=2.0 / (span + 1.0), adjust=False).mean().to_numpy()


def macd_values(x: np.ndarray, fast: int = settings.FAST_SPAN, slow: int = settings.SLOW_SPAN,
                signal: int = settings.SIGNAL_SPAN) -> dict[str, np.ndarray]:
    """EMAs, MACD and signal line of one date-ordered series, warm-up masked as NaN.

    The recursions start at row 1; only the outputs are masked.  The signal
    line is seeded with the first defined MACD value (row ``slow``).
    """
    n = len(x)
    fast_e = ema_values(x, fast)
    slow_e = ema_values(x, slow)
    macd = fast_e - slow_e
    sig = np.full(n, np.nan)
    if n >= slow:
        sig[slow - 1:] = ema_values(macd[slow - 1:], signal)
    fast_e[: fast - 1] = np.nan
    slow_e[: slow - 1] = np.nan
    macd[: slow - 1] = np.nan
    sig[: slow + signal - 2] = np.nan
    return {"ema_fast": fast_e, "ema_slow": slow_e, "macd": macd, "macd_ema": sig}


def add_macd(df: DataFrame, prices: Sequence[str] = ("close",), key: Sequence[str] = ("symbol",),
             suffix_prices: bool = False) -> DataFrame:
    """Attach EMAs, MACD and signal line of each price column, per key, in one grouped pass.

    Every input column is passed through, so nothing has to be joined back;
    dates travel as day numbers.  With ``suffix_prices`` the new columns are
    named ``<name>_<price>``.
    """
    names = ["ema_fast", "ema_slow", "macd", "macd_ema"]
    out_cols = [f"{n}_{p}" if suffix_prices else n for p in prices for n in names]
    df = df.withColumn("_day", F.unix_date("date")).drop("date")
    schema = T.StructType(list(df.schema.fields) + [T.StructField(c, T.DoubleType()) for c in out_cols])

    def per_key(pdf: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(pdf["_day"].to_numpy(), kind="stable")
        for p in prices:
            vals = macd_values(pdf[p].to_numpy(dtype="float64")[order])
            for n in names:
                col = np.empty(len(pdf))
                col[order] = vals[n]
                pdf[f"{n}_{p}" if suffix_prices else n] = col
        return pdf

    out = df.groupBy(*key).applyInPandas(per_key, schema)
    return out.withColumn("date", F.date_from_unix_date("_day")).drop("_day")


def indicators(clean: DataFrame, sma_window: int = settings.DEFAULT_SMA, price: str = "close") -> DataFrame:
    """Whole-history indicators per symbol, before warm-up removal.

    Columns: symbol, date, open, close, rn, sma, ema_fast, ema_slow, macd, macd_ema.
    """
    base = clean.select("symbol", "date", "open", "close")
    w = series_window()
    base = base.select("*", F.row_number().over(w).alias("rn"), sma_column(price, sma_window).alias("sma"))
    return add_macd(base, prices=(price,))


def trim_warmup(df: DataFrame, sma_window: int = settings.DEFAULT_SMA) -> DataFrame:
    """Drop the rows on which some indicator is still undefined."""
    return df.where(F.col("rn") >= max(sma_window, settings.MACD_WARMUP))
