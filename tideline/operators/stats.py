"""Performance statistics: total return, CAGR, volatility, Sharpe and Sortino.

Every statistic is one grouped aggregate per key, computed for both
portfolios side by side and then unpivoted into ``portfolio`` rows, so the
data is read once.  Undefined figures (no values, a single value for a
deviation, a zero divisor, a bankrupt account) are NULL.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline import settings
from tideline.functions.columns import fixed_text, percent_text

PORTFOLIOS = {"strategy": ("strategy_value", "strategy_log_return"),
              "hold": ("hold_value", "hold_log_return")}
STAT_COLS = ["ret", "volatility", "downside_volatility", "sharpe", "sortino"]


def _unpivot(df: DataFrame, key: Sequence[str], fields: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Rows ``<portfolio>_<field>`` of one wide row become two ``portfolio`` rows."""
    structs = [F.struct(F.lit(p).alias("portfolio"), *[F.col(f"{p}_{f}").alias(f) for f in fields])
               for p in PORTFOLIOS]
    return df.select(*key, *extra, F.explode(F.array(*structs)).alias("_p")).select(
        *key, *extra, "_p.*")


def _dispersion(values: Column, scale: float = 1.0) -> tuple[Column, Column]:
    vol = F.stddev_samp(values) * scale
    down = F.stddev_samp(F.when(values < 0, values)) * scale
    return vol, down


def total_returns(daily: DataFrame, key: Sequence[str]) -> DataFrame:
    """First and last value, total return and row count per key and portfolio."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for p, (value, _) in PORTFOLIOS.items():
        aggs += [F.min_by(value, "date").alias(f"{p}_first_value"),
                 F.max_by(value, "date").alias(f"{p}_last_value")]
    wide = daily.groupBy(*key).agg(*aggs)
    long = _unpivot(wide, key, ["first_value", "last_value"], extra=["rows"])
    tr = F.try_divide(F.col("last_value"), F.col("first_value")) - 1
    return long.select(*key, "portfolio", "first_value", "last_value", tr.alias("total_return"), "rows")


def cagr_column(total_return: str = "total_return", rows: str = "rows", last_value: str = "last_value",
                periods: int = settings.PERIODS_PER_YEAR) -> Column:
    """Annual growth with years counted as rows over ``periods``; NULL for a bankrupt account."""
    tr = F.col(total_return)
    return F.when(tr.isNotNull() & (F.col(last_value) > 0),
                  F.pow(1 + tr, F.lit(float(periods)) / F.col(rows)) - 1)


def cagr(totals: DataFrame, key: Sequence[str]) -> DataFrame:
    return totals.select(*key, "portfolio", "total_return",
                         (F.col("rows") / float(settings.PERIODS_PER_YEAR)).alias("years"),
                         cagr_column().alias("cagr"))


def _stats_over(df: DataFrame, key: Sequence[str], columns: dict[str, str], basis: str,
                scale: float = 1.0) -> DataFrame:
    aggs = []
    for p, c in columns.items():
        vol, down = _dispersion(F.col(c), scale)
        aggs += [F.avg(c).alias(f"{p}_ret"), vol.alias(f"{p}_volatility"),
                 down.alias(f"{p}_downside_volatility")]
    wide = df.groupBy(*key).agg(*aggs)
    long = _unpivot(wide, key, ["ret", "volatility", "downside_volatility"])
    return _ratios(long.withColumn("basis", F.lit(basis)), key)


def _ratios(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.select(
        *key, "basis", "portfolio", "ret", "volatility", "downside_volatility",
        F.try_divide(F.col("ret"), F.col("volatility")).alias("sharpe"),
        F.try_divide(F.col("ret"), F.col("downside_volatility")).alias("sortino"),
    )


def stats_rolling(daily_with_rolling: DataFrame, key: Sequence[str]) -> DataFrame:
    """Statistics of the 252-row returns; keys without complete windows get NULLs."""
    return _stats_over(daily_with_rolling, key,
                       {"strategy": "rolling_strategy", "hold": "rolling_hold"}, "rolling")


def stats_annual(annual: DataFrame, key: Sequence[str]) -> DataFrame:
    """Statistics of the calendar-year returns, empty years included."""
    return _stats_over(annual, key, {"strategy": "strategy_return", "hold": "hold_return"}, "annual")


def stats_cagr(daily: DataFrame, key: Sequence[str], periods: int = settings.PERIODS_PER_YEAR) -> DataFrame:
    """CAGR with annualised volatility figures of the daily log returns.

    One aggregate computes the totals and the deviations of both portfolios.
    """
    scale = math.sqrt(periods)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for p, (value, ret) in PORTFOLIOS.items():
        vol, down = _dispersion(F.col(ret), scale)
        aggs += [F.min_by(value, "date").alias(f"{p}_first_value"),
                 F.max_by(value, "date").alias(f"{p}_last_value"),
                 vol.alias(f"{p}_volatility"), down.alias(f"{p}_downside_volatility")]
    wide = daily.groupBy(*key).agg(*aggs)
    long = _unpivot(wide, key, ["first_value", "last_value", "volatility", "downside_volatility"],
                    extra=["rows"])
    tr = F.try_divide(F.col("last_value"), F.col("first_value")) - 1
    long = long.withColumn("total_return", tr).withColumn("ret", cagr_column(periods=periods))
    return _ratios(long.withColumn("basis", F.lit("cagr")), key)


def stats_and_totals(daily: DataFrame, key: Sequence[str]) -> DataFrame:
    """The cagr-basis statistics with rows, date bounds and total return, per key and portfolio."""
    scale = math.sqrt(settings.PERIODS_PER_YEAR)
    aggs = [F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
            F.max("date").alias("last_date")]
    for p, (value, ret) in PORTFOLIOS.items():
        vol, down = _dispersion(F.col(ret), scale)
        aggs += [F.min_by(value, "date").alias(f"{p}_first_value"),
                 F.max_by(value, "date").alias(f"{p}_last_value"),
                 vol.alias(f"{p}_volatility"), down.alias(f"{p}_downside_volatility")]
    wide = daily.groupBy(*key).agg(*aggs)
    long = _unpivot(wide, key, ["first_value", "last_value", "volatility", "downside_volatility"],
                    extra=["rows", "first_date", "last_date"])
    tr = F.try_divide(F.col("last_value"), F.col("first_value")) - 1
    long = long.withColumn("total_return", tr).withColumn("ret", cagr_column())
    return long.select(
        *key, "portfolio", "rows", "first_date", "last_date", "total_return", "ret", "volatility",
        "downside_volatility",
        F.try_divide(F.col("ret"), F.col("volatility")).alias("sharpe"),
        F.try_divide(F.col("ret"), F.col("downside_volatility")).alias("sortino"),
    )


# Metric labels of the statistics report, in display order; the first label
# is replaced by "CAGR" on the cagr basis.
REPORT_LABELS = ["Avg. Return", "Vol.", "Vol. -ve Return", "Sharpe", "Sortino"]


def report(stats: DataFrame, key: Sequence[str]) -> DataFrame:
    """Five labelled text rows per key and basis, strategy beside buy-and-hold."""
    aggs = []
    for p in PORTFOLIOS:
        for c in STAT_COLS:
            aggs.append(F.max(F.when(F.col("portfolio") == p, F.col(c))).alias(f"{p}_{c}"))
    wide = stats.groupBy(*key, "basis").agg(*aggs)
    rows = []
    for i, (label, c) in enumerate(zip(REPORT_LABELS, STAT_COLS), start=1):
        fmt = percent_text if i <= 3 else fixed_text
        metric = (F.when(F.col("basis") == "cagr", F.lit("CAGR")).otherwise(F.lit(label))
                  if i == 1 else F.lit(label))
        rows.append(F.struct(F.lit(i).alias("position"), metric.alias("metric"),
                             fmt(F.col(f"strategy_{c}")).alias("strategy"),
                             fmt(F.col(f"hold_{c}")).alias("hold")))
    return wide.select(*key, "basis", F.explode(F.array(*rows)).alias("_r")).select(*key, "basis", "_r.*")


def return_quantiles(daily: DataFrame, key: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate 1%, 5%, 50% and 95% quantiles of the daily log returns per portfolio.

    ``percentile_approx`` keeps a bounded sketch per group, so a long series
    never has to be sorted in one task.
    """
    probs = F.array(*[F.lit(q) for q in (0.01, 0.05, 0.5, 0.95)])
    aggs = []
    for p, (_, ret) in PORTFOLIOS.items():
        aggs += [F.count(ret).alias(f"{p}_n"), F.percentile_approx(ret, probs, accuracy).alias(f"{p}_q")]
    wide = daily.groupBy(*key).agg(*aggs)
    long = _unpivot(wide, key, ["n", "q"])
    return long.where(F.col("n") > 0).select(
        *key, "portfolio", "n", *[F.col("q")[i].alias(name) for i, name in
                                  enumerate(["q01", "q05", "q50", "q95"])])


def drawdowns(daily: DataFrame, key: Sequence[str] = ("symbol",), tolerance: float = 1e-9) -> DataFrame:
    """Maximum drawdown of strategy and buy-and-hold per key, with its peak, trough and recovery dates.

    A drawdown is the loss from the highest value so far, as a fraction of it.  The
    dates are those of the first deepest point, of the last day at the peak before it,
    and of the first day back at that peak, NULL while there is none.  Values within
    the relative and drawdowns within the absolute ``tolerance`` count as equal.
    """
    key = list(key)
    values = daily.select(*key, "date", F.explode(F.create_map(
        F.lit("strategy"), F.col("strategy_value"), F.lit("hold"), F.col("hold_value"))).alias("portfolio", "value"))
    group = [*key, "portfolio"]
    by_date = Window.partitionBy(*group).orderBy("date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group)
    at = (values.withColumn("peak", F.max("value").over(so_far))
          .withColumn("down", 1 - F.col("value") / F.col("peak"))
          .withColumn("deepest", F.max("down").over(whole))
          .withColumn("trough", F.min(F.when(F.col("down") >= F.col("deepest") - tolerance, F.struct("date", "peak"))).over(whole)))
    level = F.col("value") >= F.col("trough.peak") * (1 - tolerance)
    found = at.groupBy(*group).agg(
        F.max("deepest").alias("max_drawdown"), F.min("trough.date").alias("trough_date"),
        F.max(F.when(level & (F.col("date") < F.col("trough.date")), F.col("date"))).alias("peak_date"),
        F.min(F.when(level & (F.col("date") > F.col("trough.date")), F.col("date"))).alias("recovery_date"))
    fell = F.col("max_drawdown") > tolerance
    return found.select(*group, F.when(fell, F.col("max_drawdown")).otherwise(0.0).alias("max_drawdown"),
                        *[F.when(fell, F.col(c)).alias(c) for c in ("peak_date", "trough_date", "recovery_date")])
