"""Clean a corpus and tokenize it: the text operators in a row, each on what the one before kept.

``STAGES`` lists (name, function); every function takes the session, the documents and
the folder with the other tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import bpe_automaton, decontaminate, near_dup, quality_rules, secrets
from tideline.llm.common import read_table, tokenizer_json
from tideline.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules, fitted to the folder's labels, score at 0.5 or more."""
    model = quality_rules.fit_on(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.with_score(docs, model, "__score").where("__score >= 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return near_dup.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a substantial part of a benchmark item."""
    return decontaminate.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every credential in their texts replaced by a mark, and ``n_chars`` brought up to date."""
    found = secrets.find_secrets(docs, secrets.REDACTED)
    changed = F.size("secrets") > 0
    text = F.when(changed, secrets.redact(F.col("text"), F.col("secrets"))).otherwise(F.col("text"))
    clean = found.withColumn("text", text)
    chars = F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", chars).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, the corpus as a model reads it."""
    return bpe_automaton.encode_documents(docs, tokenizer_json("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
