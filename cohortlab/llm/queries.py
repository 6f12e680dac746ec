"""Corpus jobs: each applies one operator to its whole table in ``source_dir``.

The operators return texts, spans and groups; these jobs report one compact
row per document (or page, or piece), with digests instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import (
    alignment,
    decontamination,
    language,
    likelihood,
    minhash,
    overlap,
    packing,
    passages,
    periodic,
    simhash,
    substrings,
    toxicity,
)
from cohortlab.llm.corpus import fold, read_table


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that repeat ten words of a benchmark item."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    items = read_table(spark, source_dir, "benchmark").select("item_id", "text")
    n_hit = _covered("spans")
    return decontamination.contamination(docs, items).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of each document; every third fold is held out of training."""
    docs = read_table(spark, source_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    model = language.train(docs.where(~held_out).select("doc_id", "text", "lang"))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of each document's pieces in training sequences of 1024 tokens."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"]).withColumn("length", F.col("length").cast("long"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of each document; every fifth fold is held out of training."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").select("doc_id", "toxic")
    held_out = fold("doc_id", 5) == 0
    model = toxicity.train(docs.join(labels, "doc_id").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near duplicates it is in."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """MinHash fingerprint of each document, and its likeness to the next
    document and to an edited copy whose second half begins the next one."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    prints = minhash.with_fingerprint(docs, "text", "fingerprint")
    rows = minhash.with_next(prints, "doc_id", {"next_text": "text", "next_fingerprint": "fingerprint"})
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited"))
    return minhash.with_fingerprint(rows, "edited", "edited_fingerprint").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        minhash.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        minhash.likeness("fingerprint", "next_fingerprint").alias("near_next"))


def documents_without_repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes of each document that lie in strings of 200 bytes found elsewhere too."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return substrings.repeated_substrings(docs).select(
        "doc_id", "n_bytes", _covered("spans").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of each document; every seventh fold is held out of training."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 7) == 2
    model, words = likelihood.train(docs.where(~held_out).select("text"))
    return likelihood.score(docs, model, words).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that lie in passages of 35 words found elsewhere too."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return passages.repeated_passages(docs).select(
        "doc_id", "n_words", _covered("spans").alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of each document whose runs of four words overlap by 80%, and the one document to keep of it."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return overlap.near_copies(docs).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How two tokenizers cut each document, and how usual its links between their ids are."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return alignment.align(docs, os.environ["TOKENIZER_DIR"]).withColumnRenamed("digest", "groups_sha256")


def periodic_documents(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each document (``doc_id``, ``text``): their
    number, the one with the most periods, and digests of all runs and of the
    text without the repeats."""
    longest = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run.length * best.period > best.length * run.period, run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period))
    return (periodic.periodic_runs(docs.select("doc_id", "text")).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                    F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def _covered(spans: str) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])
