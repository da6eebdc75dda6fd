"""Declared schemas and readers of the service's raw tables.

Every table is read with its schema declared, so a scan never infers types and
column pruning and filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INSTRUMENTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("leverage", T.IntegerType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
    T.StructField("description", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

FETCH_LOG = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("feed", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("rows_returned", T.LongType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("error_message", T.StringType()),
])

FETCHED_BARS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
])

RUN_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("price_col", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("sma_window", T.IntegerType()),
    T.StructField("starting_capital", T.DoubleType()),
])

SCHEMAS = {
    "instruments": INSTRUMENTS,
    "fetch_log": FETCH_LOG,
    "fetched_bars": FETCHED_BARS,
    "run_requests": RUN_REQUESTS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_instruments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "instruments")


def read_fetch_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetch_log")


def read_fetched_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetched_bars")


def read_run_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_requests")


def read_price_csv(spark: SparkSession, path: str, schema: str = "Date DATE, Open DOUBLE, Close DOUBLE") -> DataFrame:
    """Read a downloaded daily price file (header line, declared schema), as price sites export them.

    Combine with ``operators.bars.normalize_bars`` to map its columns by name.
    """
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
