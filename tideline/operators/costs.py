"""What trading costs leave of a strategy.

Costs reduce the balance and so the size of every later position.  The account of each cost
level is therefore a fold of its own over the rows on which the side changes.  One pass
gathers these rows for each key, at most one a trading day, and folds them once per level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cost levels of the standard sweep, in hundredths of a percent of the traded value.
COST_BPS = (0, 5, 10, 25, 50)


def _settle(account: Column, row: Column, capital: Column, rate: Column) -> Column:
    """The account after a row on which the side changes.

    The old position is closed and its cost paid; the remaining balance buys the new
    position, rounded half to even, whose cost is paid last.
    """
    profit = account["profit"] + row["unit_pnl"] * account["held"]
    closed = account["cost"] + F.abs(account["held"]) * row["close"] * rate
    shares = F.when(row["side"] != 0, F.bround((capital + profit - closed) / row["close"], 0)).otherwise(F.lit(0.0))
    return F.struct(shares.alias("held"), profit.alias("profit"), (closed + F.abs(shares) * row["close"] * rate).alias("cost"))


def cost_sweep(flags: DataFrame, key: Sequence[str] = ("symbol",), cost_bps: Sequence[int] = COST_BPS) -> DataFrame:
    """One row per key and cost level: ``fills, total_cost, final_value, total_return``.

    ``flags`` comes from ``add_position_flags`` and carries ``capital``.  Trading n shares costs
    ``|n| * close * cost_bps / 10000``.  A fill is a position opened or closed, so a reversal
    counts twice.  A position open on the last row is valued at its close, without a cost
    of closing.
    """
    side, changed = F.col("side"), F.col("changed")
    closes, opens = changed & (F.col("prev_side") != 0), changed & (side != 0)
    runs = flags.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.when(changed, F.struct("date", "side", "close", "unit_pnl")))).alias("_rows"),
        F.max_by(side * (F.col("close") - F.col("entry_price")), "date").alias("_gain"), F.first("capital").alias("capital"),
        (F.count_if(closes) + F.count_if(opens)).alias("fills"))
    start = F.struct(F.lit(0.0).alias("held"), F.lit(0.0).alias("profit"), F.lit(0.0).alias("cost"))
    rate = F.col("cost_bps") / 10_000
    account = F.aggregate("_rows", start, lambda a, row: _settle(a, row, F.col("capital"), rate))
    return (runs.withColumn("cost_bps", F.explode(F.array(*map(F.lit, cost_bps)))).withColumn("_account", account)
            .withColumn("final_value", F.col("capital") + F.col("_account.profit") - F.col("_account.cost")
                        + F.col("_account.held") * F.col("_gain"))
            .select(*key, "cost_bps", "fills", F.col("_account.cost").alias("total_cost"), "final_value",
                    (F.col("final_value") / F.col("capital") - 1).alias("total_return")))
