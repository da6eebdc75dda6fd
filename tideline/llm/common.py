"""Small helpers shared by the text operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_of(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """A 64-bit key of a document row: the hash of its id and its text.

    Rows that repeat share a key and are treated as one document; rows that share
    only the id, or have none, stay apart.  Two given documents get the same key
    with a chance of 2**-64.
    """
    return F.xxhash64(F.col(id_column), F.col(text_column))


def tokenizer_json(file_name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file; ``folder`` defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as f:
        return f.read()
