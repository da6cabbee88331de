"""The corpus operators over the tables of a data folder, with production parameters.

Each function takes ``(spark, folder)`` and returns one row per document or page.
The classifiers learn only from rows outside a held-out fold that a checksum of the
id picks, so their results on that fold measure them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import (
    decontamination, language_id, language_model, licenses, line_quality, mixing, near_duplicates, sharding,
    toxicity)

TOXIC_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int, held_out: int) -> Column:
    """Whether a row's id falls in the held-out fold; a null id never does."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document: ``doc_id``, ``held_out``, ``lang_pred``, ``score``."""
    docs, held_out = _table(spark, folder, "documents"), _fold(4, 2)
    samples = language_id.language_samples(docs, ~held_out)
    found = language_id.identify_languages(docs.select("doc_id", "text"), samples)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Line rules and repetition measures of each document, and whether it is kept."""
    cleaned = line_quality.clean_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          "base_failed", "kept", "lost_share")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document, at five-word shingles and a similarity of 0.75."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names, and the places of the base phrases."""
    found = licenses.detect_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels",
                        F.col("license_score").alias("score"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under the automaton and under word frequencies."""
    return language_model.score_texts(_table(spark, folder, "documents"), _fold(5, 1))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of each document: ``doc_id``, ``shard``, ``shard_depth``, ``shard_bytes``."""
    return sharding.shard_documents(_table(spark, folder, "documents")).select(
        "doc_id", "shard", "shard_depth", "shard_bytes")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document: ``doc_id``, ``held_out``, ``score``, ``predicted``."""
    docs, held_out = _table(spark, folder, "documents").select("doc_id", "text"), _fold(4, 2)
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels"), ~held_out)
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's size and target."""
    sized = _table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(sized)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "copies", "rate")
