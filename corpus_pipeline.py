"""From raw documents to packed training sequences.

Four stages run in order: quality rules, the quality classifier, near-duplicate
removal and packing.  Each stage's result is written as Parquet and read again
by the next one, so a lost executor costs no finished stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.llm import neardup, packing, quality_classifier, quality_rules
from coldtrace.plans.workspace import new_work_dir

# Ids of removed documents are broadcast up to this number, and joined by a shuffle beyond it.
BROADCAST_IDS = 1_000_000


def drop_rule_failures(spark: SparkSession, docs: DataFrame, raw_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.rule_ledger(docs).where(~quality_rules.rejected(quality_rules.FULL_POLICY)).select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, raw_dir: str) -> DataFrame:
    """Documents that the classifier takes for good.

    It is fitted on all documents under ``raw_dir``: those that earlier stages
    removed show it what bad text looks like.
    """
    model = quality_classifier.fit_quality(*(spark.read.parquet(f"{raw_dir}/{name}.parquet") for name in ("documents", "labels")))
    return docs.where(model.score(F.col("text")) >= quality_classifier.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, raw_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id.

    Documents without an id stay.  Of identical rows, as a repeated delivery leaves
    them, one stays.
    """
    gone = neardup.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct().checkpoint()
    kept = docs.join(F.broadcast(gone) if gone.count() <= BROADCAST_IDS else gone, "doc_id", "left_anti").select(docs.columns)
    again = kept.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id").checkpoint()
    if again.isEmpty():
        return kept
    # only documents whose id occurs again are compared as whole rows
    once = kept.join(again, "doc_id", "left_anti")
    return once.unionByName(kept.join(again, "doc_id", "left_semi").dropDuplicates()).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, raw_dir: str) -> DataFrame:
    """The documents' tokens in training windows, each beside the documents most like it."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", drop_rule_failures),
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``raw_dir``; returns the last stage's result."""
    docs, folder = spark.read.parquet(f"{raw_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, raw_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
