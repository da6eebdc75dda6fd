"""Labelled documents for fitting classifiers, with a fold held out for measuring them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document's label is kept from fitting: a third of all ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents that are not held out.

    The sample follows the hashes of the ids and comes in their order, so it does not
    depend on the order of rows.  Null labels are ignored; of several labels for one id
    the largest counts, and of several texts the one with the least hash.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(chosen), "doc_id")  # at most ``rows`` small rows are broadcast
    return (texts.groupBy("doc_id", "label").agg(F.min_by("text", F.xxhash64("text")).alias("text"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "label"))
