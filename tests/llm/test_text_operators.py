"""Rules, licenses, fingerprints, tokens and pieces against plain Python on whole texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from coldtrace.llm import fingerprints, licenses, pieces, quality_rules, token_counts


def _texts(docs):
    return Counter((r.doc_id, r.text) for r in docs.collect())


def _measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated))


def test_rule_ledger_matches_plain_python(docs, no_docs):
    rows = quality_rules.rule_ledger(docs).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == _texts(docs)
    for r in rows:
        assert tuple(r.ledger)[:6] == _measures(r.text or ""), r.text
        assert r.shard == "old"
        assert bool(r.ledger.failed_bits & 1) == (r.ledger.n_words < 50)
    assert quality_rules.rule_ledger(no_docs).count() == 0


def test_ablations_count_documents_that_one_rule_rejects(spark, docs):
    ledger = quality_rules.rule_ledger(docs).select("ledger").collect()
    bits = [r.ledger.failed_bits for r in ledger]
    got = {r.rule: r for r in quality_rules.ablations(quality_rules.rule_ledger(docs), quality_rules.FULL_POLICY).collect()}
    for place, rule in enumerate(quality_rules.RULES):
        assert got[rule.name].failing == sum(b >> place & 1 for b in bits)
        assert got[rule.name].only_this_rule == sum(b == 1 << place for b in bits)


def test_licenses_find_phrases_and_quoted_notices(spark, docs, no_docs):
    notice = licenses.NOTICES[0].text
    changed = notice.replace("free of charge", "free of any charge").replace("without restriction, ", "")
    rows = [
        (1, "Under the MIT license. CC-BY-NC cc by nc under the mit licenses"),
        (2, f"Intro words. {notice} And more."),
        (3, changed),
        (4, "permission is hereby granted to nobody"),
        (5, "apache license\nversion 2 apache license 2"),
        (6, None),
    ]
    got = {r.doc_id: r for r in licenses.license_labels(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (3, 0, 7, "cc-by-nc,mit")
    assert (got[2].labels, got[2].base_labels, got[2].score) == ("mit", "", 1.0)
    assert got[3].labels == "mit" and 0.6 <= got[3].score < 1
    assert (got[4].labels, got[4].n_base, got[4].first_word) == ("", 0, None)
    assert (got[5].n_base, got[5].labels) == (1, "apache-2")
    assert (got[6].n_words, got[6].labels, got[6].score) == (0, "", 0.0)
    assert Counter(r.doc_id for r in licenses.license_labels(docs).collect()) == Counter(k for k, n in _texts(docs).items() for k in [k[0]] * n)
    assert licenses.license_labels(no_docs).count() == 0


def test_fingerprints_add_up_in_any_order(spark):
    one, two = "red oak tree\nsmall green leaf", "old grey stone\nwide blue sky"
    rows = [(one, two, f"{one}\n{two}", "wide blue sky\nred oak tree\nold grey stone\nsmall green leaf", None)]
    f = fingerprints
    df = spark.createDataFrame(rows, "one string, two string, both string, mixed string, nothing string")
    df = df.select(*[f.fingerprint(F.col(c)).alias(c) for c in df.columns])
    got = df.select(
        (F.col("both") == F.col("mixed")).alias("order"),
        (f.with_paragraphs(F.col("one"), F.col("two")) == F.col("both")).alias("added"),
        (f.without_paragraphs(F.col("both"), F.col("two")) == F.col("one")).alias("removed"),
        f.likeness(F.col("one"), F.col("both")).alias("part"),
        f.likeness(F.col("one"), F.col("mixed")).alias("same_part"),
        (F.col("one") == F.col("two")).alias("equal"),
        "nothing",
    ).first()
    assert got.order and got.added and got.removed and not got.equal
    assert 0.3 < got.part < 1 and got.part == got.same_part
    assert set(got.nothing) == {"0"}


def test_fingerprints_of_one_word_repeated_very_often_are_alike(spark):
    long, half = (F.expr(f"repeat('w ', {n})") for n in (80_000, 40_000))
    f = fingerprints
    assert spark.range(1).select(f.likeness(f.fingerprint(long), f.fingerprint(half)).alias("s")).first().s > 0.99


def test_next_text_follows_descending_keys(spark, no_docs):
    rows = [(i * i, f"text {i}") for i in range(57)]
    df = spark.createDataFrame(rows, "k long, t string").repartition(5)
    got = {r.k: r.next for r in fingerprints.with_next_text(spark, df, "k", "t", "next").collect()}
    assert got == {i * i: f"text {(i - 1) % 57}" for i in range(57)}
    edited = {r.k: r for r in fingerprints.compare_edited(spark, df, "k", "t").collect()}
    for i in range(57):
        text, after = f"text {i}", f"text {(i - 1) % 57}"
        half = len(text) // 2
        assert edited[i * i].edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
        assert 0 <= edited[i * i].near_next <= 1
    assert fingerprints.compare_edited(spark, no_docs).count() == 0
    assert fingerprints.with_next_text(spark, no_docs, "doc_id", "text", "next").count() == 0


def test_token_counts_equal_the_library_in_one_piece_and_in_chunks(docs, tokenizers_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected = Counter()
    for (key, text), n in _texts(docs).items():
        expected[key, len(library.encode(text or "", add_special_tokens=False).ids)] += n
    for chunk_chars in (4_000_000, 50):
        got = token_counts.count_tokens(docs, path, chunk_chars=chunk_chars)
        assert Counter((r.doc_id, r.n_tokens) for r in got.collect()) == expected


def test_pieces_equal_the_library_and_restore_the_text(docs, tokenizers_dir):
    import sentencepiece

    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    coded = docs.select("text", pieces.encode(F.col("text"), path).alias("ids"))
    for r in coded.withColumn("back", pieces.decode(F.col("ids"), path)).collect():
        assert r.ids == library.encode(r.text or "")
        assert r.back == (r.text or "")


def test_pieces_of_texts_that_hold_the_sign_for_a_space(spark, tokenizers_dir):
    import sentencepiece

    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(2)
    texts = ["".join(rng.choices(["▁", " ", "the", "a", "  ", "é", "\n"], k=rng.randint(1, 9))) for _ in range(500)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", pieces.encode(F.col("text"), path).alias("ids")).collect()
    assert [r.ids for r in rows] == [library.encode(r.text) for r in rows]
