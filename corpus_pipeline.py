"""Prepares a corpus for language-model training, stage by stage.

``run`` writes every stage's documents as Parquet in the shared folder and reads them
again for the next one, so a lost executor or a restart costs one stage at most.
Apart from the last, which adds the shard, stages return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.decontamination import decontaminate
from tillcast.llm.language_id import UNDETERMINED, identify_languages, language_samples
from tillcast.llm.mixing import mix_documents
from tillcast.llm.near_duplicates import drop_near_duplicates
from tillcast.llm.sharding import shard_documents
from tillcast.session import new_work_dir


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the language found into ``lang``; documents without one go: null and empty texts, and texts without letters.

    Repeated rows stay, each with the same language.
    """
    found = identify_languages(docs, language_samples(docs)).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, so one of repeated rows too; texts without words stay."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold a benchmark item; null and empty texts hold none, repeated rows go or stay together."""
    return decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until each source meets its target of words.

    A null source is a source of its own.  Texts without words add nothing to a target and go.
    """
    return mix_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of each document, its depth and its bytes; every row has one, whatever is null."""
    return shard_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; an empty table gives an empty result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        out = stage(spark, docs, folder)
        out.write.parquet(f"{work}/{name}")
        docs = spark.read.schema(out.schema).parquet(f"{work}/{name}")
    return docs
