"""From raw deliveries to one clean daily bar per symbol and trading day.

Each download repeats the whole requested history, so a trading day arrives
many times.  The current bar of a ``(symbol, date)`` is the row of the delivery
with the latest ``(fetched_at, fetch_id)``.  The choice is an aggregate keyed by
``(symbol, bar_date)`` whose map side already collapses the repeats, so a
symbol that is downloaded far more often than others (a third of all rows, say)
shrinks to one row per day and partition before anything is shuffled.  Where all values
are needed it compares whole rows, as a value and its delivery for each column
would take twice the memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import nan_to_null

PRICE_COLS = ["open", "high", "low", "close", "adj_close"]
VALUE_COLS = [*PRICE_COLS, "volume"]
BAR_COLS = ["symbol", "date", "open", "high", "low", "close", "adj_close", "volume", "fetch_id"]

# Offset that turns a signed 64-bit id into a non-negative one below 10**20.
_ID_OFFSET = 2**63


def delivery_order(fetched_at: str = "fetched_at", fetch_id: str = "fetch_id") -> Column:
    """One sortable number per delivery: ``fetched_at`` first, then ``fetch_id``.

    A 38-digit decimal holds both exactly, and unlike a struct it fits the
    fixed-width buffers of hash aggregation, so ``max_by`` keeps map-side
    combining.
    """
    micros = F.unix_micros(F.col(fetched_at)).cast("decimal(38,0)")
    ident = (F.col(fetch_id).cast("decimal(38,0)") + F.lit(str(_ID_OFFSET)).cast("decimal(38,0)"))
    return (micros * F.lit(str(10**20)).cast("decimal(38,0)") + ident).cast("decimal(38,0)")


def scan_bars(raw: DataFrame, symbols=None) -> DataFrame:
    """Deliveries of the requested symbols only (all symbols when ``symbols`` is None).

    The filter is a plain column predicate, so it reaches the Parquet scan.
    """
    if symbols is None:
        return raw
    return raw.where(F.col("symbol").isin(list(symbols)))


def normalize_bars(df: DataFrame, columns: dict[str, str] | None = None, date_col: str = "date",
                   symbol: str | None = None) -> DataFrame:
    """Bring a price table from another source to ``symbol, date, open, close``.

    ``columns`` maps our names to the source's, by name (for example
    ``{"open": "Open", "close": "Close"}``), so a swap is only ever
    deliberate.  The date is cast to a date and NaN prices become NULL;
    ``symbol`` supplies the symbol when the source holds one instrument.
    """
    columns = {"open": "open", "close": "close", **(columns or {})}
    sym = F.lit(symbol) if symbol is not None else F.col("symbol")
    return df.select(sym.alias("symbol"), F.to_date(F.col(date_col)).alias("date"),
                     *[nan_to_null(F.col(src).cast("double")).alias(dst) for dst, src in columns.items()])


def clean_normalized(df: DataFrame) -> DataFrame:
    """Rows of a normalized price table with both prices present and positive."""
    return df.where(F.col("open").isNotNull() & F.col("close").isNotNull()
                    & (F.col("open") > 0) & (F.col("close") > 0))


def normalize_raw(raw: DataFrame, *more: str) -> DataFrame:
    """Raw deliveries with NaN prices as NULL and the delivery order attached, and the columns ``more``."""
    return raw.select(
        "symbol", "bar_date", "fetch_id", "fetched_at", *more,
        *[nan_to_null(c).alias(c) for c in PRICE_COLS], "volume",
        delivery_order().alias("_order"),
    )


def newest_rows(rows: DataFrame, date_col: str = "date") -> DataFrame:
    """The row of the latest delivery for every symbol and date: symbol, date, ``VALUE_COLS``, fetch_id, fetched_at."""
    delivered = F.col("fetched_at").isNotNull() & F.col("fetch_id").isNotNull()
    newest = F.max(F.when(delivered, F.struct("fetched_at", "fetch_id", *VALUE_COLS)))
    return rows.groupBy("symbol", F.col(date_col).alias("date")).agg(newest.alias("_newest")).select(
        "symbol", "date", *[F.col(f"_newest.{c}").alias(c) for c in [*VALUE_COLS, "fetch_id", "fetched_at"]])


def current_bars(raw: DataFrame) -> DataFrame:
    """The current version of every ``(symbol, date)``, whether clean or not.

    Columns: symbol, date, open, high, low, close, adj_close, volume, fetch_id,
    fetched_at.  Older deliveries never fill gaps: every value comes from the
    chosen row.
    """
    return newest_rows(normalize_raw(raw), "bar_date")


def current_prices(raw: DataFrame) -> DataFrame:
    """Symbol, date, open and close of the current bars, for jobs that need no more.

    Two values of fixed width fit a hash aggregate, which spares sorting the deliveries.
    """
    return normalize_raw(raw).groupBy("symbol", F.col("bar_date").alias("date")).agg(
        *[F.max_by(c, "_order").alias(c) for c in ("open", "close")])


def missing_flag() -> Column:
    return F.col("open").isNull() | F.col("close").isNull()


def non_positive_flag() -> Column:
    return ~missing_flag() & ((F.col("open") <= 0) | (F.col("close") <= 0))


def with_quality(cur: DataFrame) -> DataFrame:
    """Attach ``reason``: NULL for a clean bar, else ``missing`` or ``non_positive``."""
    return cur.withColumn(
        "reason",
        F.when(missing_flag(), F.lit("missing")).when(non_positive_flag(), F.lit("non_positive")),
    )


def clean_bars(cur: DataFrame) -> DataFrame:
    """Current bars with both prices present and positive, with those of ``BAR_COLS`` that ``cur`` has."""
    return cur.where(F.col("open").isNotNull() & F.col("close").isNotNull()
                     & (F.col("open") > 0) & (F.col("close") > 0)).select(*[c for c in BAR_COLS if c in cur.columns])


def quarantined_bars(cur: DataFrame) -> DataFrame:
    """Current bars that are not clean, with their reason."""
    return with_quality(cur).where(F.col("reason").isNotNull()).select(*BAR_COLS, "reason")


def ingest(raw: DataFrame) -> DataFrame:
    """Clean bars straight from raw deliveries."""
    return clean_bars(current_bars(raw))


def missing_price_rows(cur: DataFrame) -> DataFrame:
    """Current bars whose open or close is missing."""
    return (cur.where(missing_flag())
            .select("symbol", "date", "open", "close",
                    F.col("open").isNull().alias("missing_open"),
                    F.col("close").isNull().alias("missing_close")))


def bad_price_rows(cur: DataFrame) -> DataFrame:
    """Current bars with both prices present but impossible values."""
    non_pos = non_positive_flag()
    swapped = ~missing_flag() & F.col("high").isNotNull() & F.col("low").isNotNull() & (F.col("high") < F.col("low"))
    return (cur.where(non_pos | swapped)
            .select("symbol", "date", "open", "high", "low", "close",
                    F.when(non_pos, F.lit("non_positive")).otherwise(F.lit("high_below_low")).alias("reason")))


def quality_report(cur: DataFrame) -> DataFrame:
    """Per symbol: current, missing, non-positive and clean bar counts."""
    missing = missing_flag()
    non_pos = non_positive_flag()
    return cur.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(missing).alias("missing_rows"),
        F.count_if(non_pos).alias("non_positive_rows"),
        F.count_if(~missing & ~non_pos).alias("clean_rows"),
    )


def revised_days(raw: DataFrame) -> DataFrame:
    """``(symbol, bar_date)`` whose prices differ between deliveries, with first and current close.

    One aggregate keyed by ``(symbol, bar_date)`` finds them with min/max
    comparisons only (hash aggregation, combined map-side).
    """
    rows = normalize_raw(raw)
    return (
        rows.groupBy("symbol", "bar_date").agg(
            F.min("close").alias("_min_c"), F.max("close").alias("_max_c"),
            F.min("open").alias("_min_o"), F.max("open").alias("_max_o"),
            F.min_by("close", "_order").alias("first_close"),
            F.max_by("close", "_order").alias("current_close"),
        )
        .where((F.col("_min_c") != F.col("_max_c")) | (F.col("_min_o") != F.col("_max_o")))
        .select("symbol", "bar_date", "first_close", "current_close")
    )


def revisions(raw: DataFrame, revised: DataFrame | None = None) -> DataFrame:
    """Trading days whose prices differ between deliveries.

    ``revised`` is ``revised_days(raw)``, possibly already written.  Distinct
    counts are taken over the rows of the revised days alone, a small fraction
    of the deliveries.  Exact repeats do not change distinct counts.
    """
    revised = revised if revised is not None else revised_days(raw)
    rows = normalize_raw(raw)
    counts = (
        rows.select("symbol", "bar_date", "fetch_id", "open", "close")
        .join(revised.select("symbol", "bar_date"), ["symbol", "bar_date"], "left_semi")
        .groupBy("symbol", "bar_date").agg(
            F.countDistinct("fetch_id").alias("deliveries"),
            F.countDistinct("close").alias("close_values"),
            F.countDistinct("open").alias("open_values"),
        )
    )
    return (revised.join(counts, ["symbol", "bar_date"])
            .select("symbol", F.col("bar_date").alias("date"), "deliveries", "close_values",
                    "open_values", "first_close", "current_close"))


def coverage(clean: DataFrame, start, end, warmup_row: int) -> DataFrame:
    """Per symbol: span and size of the clean history and its first signal day."""
    from pyspark.sql import Window

    w = Window.partitionBy("symbol").orderBy("date")
    numbered = clean.select("symbol", "date", F.row_number().over(w).alias("rn"))
    return numbered.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(F.col("date").between(F.lit(start), F.lit(end))).alias("standard_rows"),
        F.min(F.when(F.col("rn") == warmup_row, F.col("date"))).alias("first_signal_date"),
    )
