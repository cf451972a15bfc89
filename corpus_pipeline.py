"""Prepares a training corpus from a table of documents, stage by stage.

Each stage takes (spark, docs, folder of the input tables) and returns what it keeps; ``run`` writes
every stage's result and reads it again before the next, so a stage restarts from finished files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.llm import decontaminate, mixing, near_duplicates, quality, repeated_text
from marthouse.llm.storage import table, written


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    model = quality.train(docs, table(spark, folder, "labels"))
    return quality.accepted(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts stretches of text that occur earlier in the corpus."""
    return repeated_text.without_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold passages of the benchmark."""
    return decontaminate.clean(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts the documents in an order that keeps every source at its weight."""
    return mixing.mixed(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeated_text),
    ("benchmark", drop_benchmark_text),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
