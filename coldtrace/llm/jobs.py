"""Training-data jobs: each takes ``(spark, raw_dir)`` and returns one row per document, page or piece.

Tokenizer files are taken from the folder in the environment variable
``TOKENIZER_DIR`` unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.llm import (
    fingerprints,
    licenses,
    neardup,
    packing,
    phrases,
    pieces,
    quality_classifier,
    quality_rules,
    secrets,
    sharding,
    token_counts,
    warc,
)
from coldtrace.plans.workspace import new_work_dir

SHARDS = 40
TOKEN_LIMIT = 512


def _table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{raw_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, raw_dir: str, shards: int = SHARDS) -> DataFrame:
    """Deal documents to shards of equal row counts that change little when shards are added."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, raw_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law")
    )
    return sharding.assign_shards(rows, shards, "doc_id", "text_crc32").withColumn("grown_shard", F.lit(None).cast("int"))


def near_duplicate_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Group near-duplicate documents and name the one of each group to keep."""
    return neardup.near_duplicates(_table(spark, raw_dir, "documents"))


def document_licenses(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find the licenses that documents name or quote."""
    return licenses.license_labels(_table(spark, raw_dir, "documents"))


def document_token_counts(spark: SparkSession, raw_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Count every document's tokens and mark those over the context limit."""
    docs = _table(spark, raw_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer or _tokenizer("byte_bpe_50k.json"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def packed_sequences(spark: SparkSession, raw_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into training windows beside the documents most like them."""
    packed = packing.pack_documents(_table(spark, raw_dir, "documents"), tokenizer or _tokenizer("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_fingerprints(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fingerprint every document, an edited version of it, and compare both with its neighbour.

    The edited text ends with the beginning of the next document instead of its own second half.
    """
    return fingerprints.compare_edited(spark, _table(spark, raw_dir, "documents"))


def document_quality_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Measure every document, and apply the base policy and the full one."""
    docs = _table(spark, raw_dir, "documents").select("doc_id", "text")
    measures = [f"ledger.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return quality_rules.rule_ledger(docs).select(
        "doc_id",
        *measures,
        quality_rules.rejected(quality_rules.BASE_POLICY).alias("base_failed"),
        (~quality_rules.rejected(quality_rules.FULL_POLICY)).alias("kept"),
        "ledger.failed_bits",
    )


def document_pieces(spark: SparkSession, raw_dir: str, model: str | None = None) -> DataFrame:
    """Encode every document to piece ids, and tell whether decoding them restores the text."""
    model = model or _tokenizer("piece_bpe_32k.model")
    text = F.coalesce("text", F.lit(""))
    encoded = _table(spark, raw_dir, "documents").select("doc_id", text.alias("text"), pieces.encode(text, model).alias("ids"))
    restored = pieces.decode(F.col("ids"), model) == F.col("text")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", restored.alias("restored"))


def page_archives(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    archives = warc.write_archives(_table(spark, raw_dir, "pages"), new_work_dir(spark, "archives"))
    return warc.read_archives(archives, payloads=False).drop("url")


def document_quality_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Score every document's quality with a classifier fitted on the labelled ones."""
    docs = _table(spark, raw_dir, "documents").select("doc_id", "text")
    model = quality_classifier.fit_quality(docs, _table(spark, raw_dir, "labels"))
    scored = docs.select("doc_id", quality_classifier.held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_classifier.THRESHOLD).cast("int"))


def document_secrets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find passwords, access keys and tokens in every document, as counts, a digest and spans.

    The counts and the digest cover the base rules, ``spans`` all of them.
    """
    found = _table(spark, raw_dir, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    kinds = [rule.kind for rule in secrets.BASE_RULES]

    def of_kinds(*chosen: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*chosen))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(listed(of_kinds(*kinds)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def language_phrases(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most firmly."""
    return phrases.collocations(_table(spark, raw_dir, "documents"))
