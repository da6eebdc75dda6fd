"""Jobs over the tables of a folder: each applies one text operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import (bpe_automaton, decontaminate, filter_audit, near_dup, piece_prefixes, quality_rules, secrets,
                          token_counts, token_files, toxicity, vector_codes)
from tideline.llm.common import read_table, tokenizer_json
from tideline.llm.labelled import held_out
from tideline.session import materialize


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per kind and the spans themselves, for review or redaction."""
    found = secrets.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and whether it should leave the training set."""
    found = decontaminate.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    near = F.array_join(F.transform("near", lambda m: F.concat_ws(":", m["item_id"], m["first"], m["last"])), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
                        F.size("near").cast("long").alias("n_near"), near.alias("near"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids and list them from the files: place, length and checksum of each."""
    blocks = token_files.token_blocks(read_table(spark, folder, "documents"), tokenizer_json("word_bpe_49k.json"), end_token=1)
    return token_files.read_documents(materialize(blocks, "token-files"))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it outgrows a context of ``limit`` tokens."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_json("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and give digests of both for comparison with other encoders."""
    return bpe_automaton.round_trip(read_table(spark, folder, "documents"), tokenizer_json("byte_bpe_50k.json"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document, named by its least doc_id, and which row to keep."""
    return near_dup.near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "class_id", "kept")


def quality_scores(spark: SparkSession, folder: str, good: float = 0.5) -> DataFrame:
    """Quality of every document, from a model fitted to the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality_rules.fit_on(docs, read_table(spark, folder, "labels"))
    return quality_rules.with_score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= good).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str, toxic: float = 0.7) -> DataFrame:
    """Toxicity of every document, from a model fitted to the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit_on(docs, read_table(spark, folder, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= toxic).cast("int").alias("predicted"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into SentencePiece ids, decode it again, and give digests of both."""
    return piece_prefixes.round_trip(read_table(spark, folder, "documents"), piece_prefixes.model_bytes("piece_bpe_32k.model"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes from each language, in every order of applying them."""
    cells = filter_audit.filter_cells(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return filter_audit.filter_interactions(cells)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A code of eight bytes for every embedding, with its error and that of its label."""
    return vector_codes.vector_codes(read_table(spark, folder, "embeddings"))
