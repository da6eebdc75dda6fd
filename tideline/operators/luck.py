"""Whether a strategy's timing beats chance: its positions against the same positions at every other start."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shifted_scores(sides: np.ndarray, returns: np.ndarray) -> np.ndarray:
    """Mean of ``sides`` times ``returns`` for every shift of the sides; those pushed past the end continue at the start."""
    return np.correlate(np.concatenate([sides, sides[:-1]]), returns, "valid") / len(returns)


def timing_luck(signals: DataFrame, key: Sequence[str] = ("symbol",)) -> DataFrame:
    """Per key with two rows or more: ``days, actual_score, chance_score, as_good, p_value``.

    ``signals`` has ``date``, ``side`` and ``close``.  A score is the mean of a day's side times the price change to
    the next day.  ``as_good`` counts the shifts, the real one included, that score at least as
    much; scores closer than 1e-9 of the mean size of a change count as equal.  A key's rows
    are its trading days, so one task can hold them.
    """
    key = list(key)

    def test(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_day")
        close, sides = rows["close"].to_numpy(), rows["side"].to_numpy("float64")[:-1]
        if not len(sides):
            return pd.DataFrame()
        returns = close[1:] / close[:-1] - 1
        scores = shifted_scores(sides, returns)
        as_good = int((scores >= scores[0] - 1e-9 * np.abs(returns).mean()).sum())
        return rows[key].head(1).assign(days=len(sides), actual_score=scores[0], chance_score=sides.mean() * returns.mean(),
                                        as_good=as_good, p_value=as_good / len(sides))

    rows = signals.select(*key, F.unix_date("date").alias("_day"), "close", "side")
    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in key)
    return rows.groupBy(*key).applyInPandas(
        test, f"{kinds}, days long, actual_score double, chance_score double, as_good long, p_value double")
