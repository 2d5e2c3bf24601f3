"""Deduplication, sharding, packing, archives, the classifier and the pipeline."""

from __future__ import annotations

import io
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from coldtrace.llm import components, neardup, packing, quality_classifier, sharding, termgroups, warc


def _shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _components(rows: list[tuple]) -> dict:
    """Smallest reachable id per id, by comparing all pairs."""
    sets = [(key, _shingles(text)) for key, text in rows]
    label = {key: key for key, _ in sets}
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    rows = []
    for group in range(12):  # chains of edits: neighbours are alike, the ends of a chain may not be
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice((6, 60, 150)))]
        for _ in range(rng.choice((1, 3, 12))):
            rows.append((len(rows), " ".join(words)))
            words[rng.randrange(len(words))] = f"n{rng.randrange(400)}"
    rows += [(len(rows), None), (len(rows) + 1, ""), (len(rows) + 2, "A b"), (len(rows) + 3, "a B"), (len(rows) + 4, " ")]
    expected = _components(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for block_nodes in (neardup.BLOCK_NODES, 4):  # large clusters are compared in blocks
        monkeypatch.setattr(neardup, "BLOCK_NODES", block_nodes)
        got = {r.doc_id: r for r in neardup.near_duplicates(df).collect()}
        assert {k: r.component_id for k, r in got.items()} == expected
        assert {k: r.n_shingles for k, r in got.items()} == {k: len(_shingles(t)) for k, t in rows}
        assert all(r.kept == (k == r.component_id) for k, r in got.items())


def test_near_duplicates_of_odd_rows(docs, no_docs):
    assert neardup.near_duplicates(docs).count() == docs.count()
    assert neardup.near_duplicates(no_docs).count() == 0


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, 3), (3, 5), (7, 7), (9, 5)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {3: 3, 5: 3, 9: 3}


def test_shards_are_even_gapless_and_move_little(spark, docs, no_docs):
    rows = spark.range(5000).select(F.when(F.col("id") > 1500, F.col("id")).alias("k"), F.col("id").alias("t"))
    before, after = (sharding.assign_shards(rows, n, "k", "t").collect() for n in (10, 11))
    slots = defaultdict(list)
    for r in before:
        slots[r.shard].append(r.slot)
    assert len(slots) == 10 and all(sorted(s) == list(range(500)) for s in slots.values())
    home = {r.t: r.shard for r in before if r.k is not None}
    moved = sum(home[r.t] != r.shard for r in after if r.k is not None)
    assert moved < 0.5 * len(home)
    got = sharding.assign_shards(docs, 3).collect()
    counts = Counter(r.shard for r in got)
    assert len(got) == docs.count() and max(counts.values()) - min(counts.values()) <= 1
    assert sharding.assign_shards(no_docs, 3).count() == 0


def test_packed_pieces_hold_every_token_once(docs, no_docs, tokenizers_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs.where("doc_id <> 3"), path, window=64, shard_bytes=20_000).collect()
    texts, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        texts[r.doc_id][r.start] = np.frombuffer(r.ids, "<i4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in docs.where("doc_id <> 3").collect():
        ids = [i for _, part in sorted(texts[r.doc_id].items()) for i in part]
        assert ids == library.encode(r.text or "", add_special_tokens=False).ids + [2]
    filled = [sum(n for _, n in s) for s in sequences.values()]
    assert all(sorted(s)[i][0] == sum(n for _, n in sorted(s)[:i]) for s in sequences.values() for i in range(len(s)))
    assert max(filled) == 64 and sum(n < 64 for n in filled) <= len({k >> 32 for k in sequences})
    assert packing.pack_documents(no_docs, path).count() == 0


def test_packing_finds_neighbours_by_all_terms_of_a_document():
    seed = np.concatenate((np.arange(100, 160), np.arange(20)))  # most of its terms are in no other document
    others = [np.arange(1000 + 30 * i, 1030 + 30 * i) for i in range(6)]
    docs = [seed, *others, np.arange(20)]
    stats = termgroups.TermStats(np.bincount(np.concatenate(docs)), len(docs), 35)
    first = [doc for doc, _, _, sequence, _ in packing.pack(docs, stats, window=100) if sequence == 0]
    assert first == [0, 7]


def test_packing_puts_documents_on_one_subject_together(spark, tokenizers_dir):
    rng = random.Random(11)
    subjects = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40)] for _ in range(8)]
    rows = [(i, " ".join(rng.choices(subjects[i % 8], k=60))) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    packed = packing.pack_documents(df, os.path.join(tokenizers_dir, "word_bpe_49k.json"), window=1024, shard_bytes=25_000).collect()
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append(r.doc_id % 8)
    assert len({k >> 32 for k in sequences}) > 4
    same = sum(max(Counter(s).values()) for s in sequences.values())
    assert same > 0.8 * len(packed)


def test_archives_return_the_pages_written(spark, tmp_path):
    page = "<p>é\r\n\r\n</p>" * 30
    rows = [(1, "http://a/\n", page), (2, None, page), (3, "http://b", "short"), (4, "http://c", "short"), (5, "u", None), (None, "n", page), (6, "v", "WARC/1.1\r\n" * 40000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    archives = warc.write_archives(pages, f"{tmp_path}/archives", archive_bytes=600)
    got = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items() if r.record_type == "revisit"} == {2: ("revisit", 1), None: ("revisit", 1)}
    assert all(got[k].html == (html or "") for k, _, html in rows if got[k].record_type == "response")
    assert got[2].payload_bytes == len(page.encode()) and got[2].payload_digest == got[1].payload_digest
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"{tmp_path}/none")).count() == 0


def test_damaged_archives_are_refused():
    record = warc.record_bytes("1", "u", b"payload", "0" * 64, "2025-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="wrong payload"):
        list(warc.read_records(io.BytesIO(record)))
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_records(io.BytesIO(record[:-20])))


def test_classifier_ranks_held_out_documents(spark, sf01, docs, no_docs):
    tables = [spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels")]
    model = quality_classifier.fit_quality(*tables)
    held = tables[0].join(tables[1], "doc_id").where(quality_classifier.held_out(F.col("doc_id")))
    rows = held.select("quality", model.score(F.col("text")).alias("score")).collect()
    right = sum((r.score >= quality_classifier.THRESHOLD) == (r.quality == 1) for r in rows)
    assert right >= 0.95 * len(rows)
    assert all(0 <= r.s <= 1 for r in docs.select(model.score(F.col("text")).alias("s")).collect())
    blank = quality_classifier.fit_quality(no_docs, tables[1])
    assert {r.s for r in docs.select(blank.score(F.col("text")).alias("s")).collect()} == {0.5}


def test_too_few_good_labels_are_an_error(spark, docs):
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 0), (None, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        with pytest.raises(ValueError, match="labelled good"):
            quality_classifier.fit_quality(docs, known)


def test_pipeline_keeps_one_of_identical_rows(spark):
    import corpus_pipeline

    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (3, "another text"), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a b c d e f"), (3, "another text"), (None, "no id"), (None, "no id")]


def test_classifier_learns_bad_text_without_bad_labels(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    model = quality_classifier.fit_quality(docs, labels.where("quality = 1"))
    held = docs.join(labels, "doc_id").where(quality_classifier.held_out(F.col("doc_id")))
    rows = held.select("quality", (model.score(F.col("text")) >= quality_classifier.THRESHOLD).cast("int").alias("predicted")).collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_pipeline_classifier_removes_bad_text_that_passes_the_rules(spark, sf001):
    import corpus_pipeline

    # made up for the test: shouted nonsense without repeats, few symbols and words of common length
    rng = random.Random(5)
    shouted = " ".join("".join(rng.choices(("TH", "ER", "AN", "OU", "RE"), k=3)) + "!!" for _ in range(200))
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    bad = docs.limit(1).withColumns({"doc_id": F.lit(-1).cast(docs.schema["doc_id"].dataType), "text": F.lit(shouted)})
    passed = corpus_pipeline.drop_rule_failures(spark, docs.unionByName(bad), sf001).checkpoint()
    kept = corpus_pipeline.drop_low_quality(spark, passed, sf001).checkpoint()
    assert passed.where("doc_id = -1").count() == 1 and kept.where("doc_id = -1").count() == 0
    assert kept.count() > 0.9 * passed.count()


def test_pipeline_stages_keep_columns_and_clean_documents(spark, sf001, tokenizers_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001).checkpoint()
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), sf001).count() == 0
        docs = kept
    assert {r.doc_id for r in corpus_pipeline.run(spark, sf001).select("doc_id").distinct().collect()} == {r.doc_id for r in docs.collect()}
