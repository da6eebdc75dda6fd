"""Position accounting: shares, realised profit, balance and marked-to-market value.

Each position's size is the whole balance divided by the entry price, rounded
half to even, and each balance depends on the previous size, so the account
is an ordered fold that no window function can express.  The fold visits
transition rows only (the first row and rows whose side changes); everything
between transitions follows from the latest one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Share counts are bigints.
MAX_SHARES = 2.0 ** 63


def settle_values(side, close, unit_pnl, capital, first, held: int = 0, cum: float = 0.0):
    """Fold date-ordered transition rows of one or more keys, in order.

    ``first`` marks the first row of a key, where the account restarts from
    its ``capital``; ``held`` and ``cum`` carry the account of a key whose
    rows continue from an earlier call.  Profit is the per-share profit times
    the quantity held coming into the row; the balance is the capital plus all
    realised profit so far; a new position takes ``balance / close`` shares
    rounded half to even (Python's ``round``), cash takes 0.  An account that would
    buy more shares than a bigint counts has failed: its profit is NaN from there on.  Returns
    the quantities, the profits and the running profits.
    """
    qty, pnl, total = [], [], []
    for s, c, u, k, f in zip(side, close, unit_pnl, capital, first):
        if f:
            held, cum = 0, 0.0
        p = u * held
        cum += p
        shares = (k + cum) / c if s != 0 else 0.0
        if abs(shares) < MAX_SHARES:
            held = round(shares)
        else:
            p, cum, held = float("nan"), float("nan"), 0
        qty.append(held)
        pnl.append(p)
        total.append(cum)
    return qty, pnl, total


#: Columns that the fold adds.  The previous value and position are those of the key's row before.
ACCOUNT = T.StructType([
    T.StructField("_qty", T.LongType()), T.StructField("realised_pnl", T.DoubleType()),
    T.StructField("cum_pnl", T.DoubleType()), T.StructField("held_qty", T.LongType()),
    T.StructField("position", T.LongType()), T.StructField("strategy_value", T.DoubleType()),
    T.StructField("previous_position", T.LongType()), T.StructField("previous_value", T.DoubleType())])


#: Shares, running profit, position and value before the first row.
NO_ACCOUNT = (0, 0.0, 0, 0.0)


def account_values(side, close, unit_pnl, capital, entry, first, changed, state=NO_ACCOUNT):
    """The ``ACCOUNT`` columns of date-ordered rows by name, and the account's state after them.

    Only the settled rows are visited one by one: the first row of a key, where
    the account restarts, and rows whose side changes.
    """
    held, cum, position, value = state
    settled = first | changed
    qty, pnl, total = settle_values(*(x[settled].tolist() for x in (side, close, unit_pnl, capital, first)), held, cum)
    latest = np.cumsum(settled)  # 0 where a row continues the account of the state
    helds, cums = np.array([held, *qty], "int64")[latest], np.array([cum, *total])[latest]
    profits = np.zeros(len(side))
    profits[settled] = pnl
    positions = side * helds
    values = capital + cums + positions * (close - entry)
    before = np.where(first, 0, np.append(position, positions[:-1]))
    columns = [pa.array(helds, mask=~settled), profits, cums, helds, positions, values, before,
               pa.array(np.append(value, values[:-1]), mask=first)]
    return dict(zip(ACCOUNT.names, columns)), (int(helds[-1]), float(cums[-1]), positions[-1], values[-1])


def _fold(key: Sequence[str], df: DataFrame) -> DataFrame:
    """Attach the ``ACCOUNT`` columns to every row; non-NULL ``_qty`` marks a settled row.

    The rows are clustered by key and sorted by date within each partition
    (the windows that produced them already are, so the guards below cost
    nothing), and one pass per partition walks them in order, batch after
    batch.  What later steps need of the row before is attached here too, because Spark
    no longer knows the order of the result.
    """
    df = df.repartition(*key).sortWithinPartitions(*key, "date")

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = NO_ACCOUNT
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = (batch.column(c).to_numpy(zero_copy_only=False)
                    for c in ("side", "close", "unit_pnl", "capital", "entry_price", "is_first", "changed"))
            account, state = account_values(*rows, state)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, account.values())], [*batch.schema.names, *account])

    return df.mapInArrow(per_partition, T.StructType([*df.schema.fields, *ACCOUNT.fields]))


def settle(flags: DataFrame, key: Sequence[str]) -> DataFrame:
    """Attach ``trade_qty``, ``realised_pnl``, ``balance`` and the running account columns.

    ``flags`` comes from ``add_position_flags`` and carries ``capital``.
    Adds ``cum_pnl`` (running realised profit), ``held_qty`` (last non-NULL
    quantity), ``position`` (signed shares) and ``strategy_value``, and for the steps that
    compare rows ``first_close``, ``previous_close``, ``previous_position`` and
    ``previous_value``, so that these need no window, and no shuffle, of their own.
    """
    w = Window.partitionBy(*key).orderBy("date")
    df = flags.drop("is_entry", "prev_side", "open", "rn").withColumns({
        "first_close": F.first("close").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "previous_close": F.lag("close").over(w)})
    return with_balances(_fold(key, df))


def with_balances(df: DataFrame) -> DataFrame:
    """Turn the settled rows' ``_qty`` into ``trade_qty`` and ``balance``, which days in cash have too."""
    in_cash = F.col("side") == 0
    return (df.withColumn("trade_qty", F.when(F.col("_qty").isNotNull() | in_cash, F.col("held_qty")))
            .withColumn("balance", F.when(F.col("_qty").isNotNull() | in_cash, F.col("capital") + F.col("cum_pnl")))
            .drop("_qty"))


def add_trades(df: DataFrame) -> DataFrame:
    """Attach ``trade``: the change in signed position, from 0 before the first row."""
    return df.withColumn("trade", F.col("position") - F.col("previous_position"))


def trade_list(ledger: DataFrame, key: Sequence[str] = ("symbol",)) -> DataFrame:
    """One row per position: entry, exit, size, realised profit and holding length.

    Rows are numbered per key; a position runs from its entry row to the next
    transition, so the pairing windows run over transition rows only.
    """
    w = Window.partitionBy(*key).orderBy("date")
    df = ledger.select(*key, "date", "close", "exposure", "entry_price", "trade_qty", "realised_pnl",
                       "changed", F.row_number().over(w).alias("_rn"),
                       F.count(F.lit(1)).over(Window.partitionBy(*key)).alias("_n"))
    marks = df.where(F.col("changed"))
    wt = Window.partitionBy(*key).orderBy("date")
    nxt = (marks.withColumn("_exit_date", F.lead("date").over(wt))
           .withColumn("_exit_price", F.lead("close").over(wt))
           .withColumn("_exit_pnl", F.lead("realised_pnl").over(wt))
           .withColumn("_exit_rn", F.lead("_rn").over(wt)))
    pos = nxt.where(F.col("exposure") != "cash")
    holding = F.coalesce(F.col("_exit_rn"), F.col("_n") + 1) - F.col("_rn")
    return pos.select(
        *key, F.col("date").alias("entry_date"), F.col("exposure").alias("side"),
        "entry_price", F.col("trade_qty").alias("qty"),
        F.col("_exit_date").alias("exit_date"), F.col("_exit_price").alias("exit_price"),
        F.col("_exit_pnl").alias("pnl"), holding.cast("bigint").alias("holding_rows"),
    )


def yearly_trades(positions: DataFrame, key: Sequence[str] = ("symbol",)) -> DataFrame:
    """Per key and calendar year: trades, buys, sells and buys minus sells."""
    from tideline.functions.columns import year_text

    agg = positions.groupBy(*key, year_text("date").alias("year")).agg(
        F.count_if(F.col("trade") != 0).alias("trades"),
        F.count_if(F.col("trade") > 0).alias("buys"),
        F.count_if(F.col("trade") < 0).alias("sells"),
    )
    return agg.withColumn("net", F.col("buys") - F.col("sells"))
