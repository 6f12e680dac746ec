"""From raw documents to packed training sequences, in stored stages.

Each stage is a function of ``(spark, docs, source_dir)`` that works on all
documents its predecessor kept. Its result is written to shared storage and
read back, so a failed run loses one stage at most.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cohortlab.llm import decontamination, language, packing, simhash, substrings
from cohortlab.llm.corpus import read_table, stored


BATCH_ROWS = 1_000
"""Documents that Spark hands to a Python worker at once; its default of
10,000 would hold tens of megabytes of text several times over."""


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents written in a language of the corpus, labelled with it."""
    _small_batches(spark)
    return language.keep_known_languages(docs, language.train(docs.select("doc_id", "text", "lang")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    _small_batches(spark)
    return simhash.keep_one_of_each(docs)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without strings of 200 bytes that others hold too."""
    _small_batches(spark)
    return substrings.remove_repeats(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages of the benchmark, if most of them is their own."""
    _small_batches(spark)
    return decontamination.remove_contamination(docs, read_table(spark, source_dir, "benchmark").select("item_id", "text"))


def training_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where each piece of the remaining documents stands in the training sequences."""
    _small_batches(spark)
    return packing.pack_documents(docs.select("doc_id", "text"), os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", known_languages),
    ("near_duplicates", without_near_duplicates),
    ("repeated_strings", without_repeated_strings),
    ("benchmark_passages", without_benchmark_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents in ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    return reduce(lambda kept, stage: stored(stage[1](spark, kept, source_dir), stage[0]), STAGES, docs)
