"""License scans by diagonal voting.

Documents and license templates are read as word sequences.  Every run of
three words in a document is joined to the places where the same run stands
in a template.  Hits of one quotation share the difference between the two
positions (a diagonal); words put in or left out move the rest to a
neighbouring one.  Hits are counted per diagonal, neighbouring diagonals are
merged, and a merged span counts when it covers enough of its template.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldtrace.llm.textarrays import LETTERS_DIGITS, hash_spans, text_blocks

GRAM = 3


@dataclass(frozen=True)
class Template:
    """A license text.  A phrase (``cover`` 1) must stand word for word; others may differ in places."""

    label: str
    text: str
    cover: float = 0.6
    base: bool = False


# Phrases that name a license outright.
PHRASES = (
    Template("mit", "under the mit license", 1.0, True),
    Template("apache-2", "apache license version 2", 1.0, True),
    Template("cc-by-nc", "cc by nc", 1.0, True),
    Template("gpl-3", "gnu general public license version 3", 1.0),
    Template("gpl-2", "gnu general public license version 2", 1.0),
    Template("cc-by-sa", "cc by sa", 1.0),
)

# Standard notices of the licenses, quoted from their published texts.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "apache-2",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
        "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
)
TEMPLATES = PHRASES + NOTICES
# Words that may be put in or left out between two hits of one quotation.
DRIFT = 6


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word count and text hash per row; hash and row of every run of ``GRAM`` words, in order."""
    counts, keys, grams, owners = [], [], [], []
    for block in text_blocks(texts):
        words = block.words(LETTERS_DIGITS)
        hashes, first = words.ngrams(GRAM)
        counts.append(np.diff(words.row_words))
        keys.append(hash_spans(block.data, block.offsets[:-1], block.offsets[1:]))
        grams.append(hashes)
        owners.append(np.repeat(np.arange(block.rows) + block.first_row, np.diff(first)))
    if not counts:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(part) for part in (counts, keys, grams, owners))


def _gram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per word run (gram, position), and a header row per document (gram 0, word count)."""
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            counts, keys, grams, owners = _grams(batch.column(1))
            runs = np.bincount(owners.astype(np.int64), minlength=len(counts))
            positions = np.arange(len(owners)) - np.repeat(np.cumsum(runs) - runs, runs)
            rows = np.concatenate((np.arange(len(counts)), owners)).astype(np.int64)
            columns = [
                batch.column(0).take(pa.array(rows)),
                pa.array(keys.astype(np.uint64)[rows].view(np.int64)),
                pa.array(np.concatenate((np.zeros(len(counts), np.int64), grams.astype(np.uint64).view(np.int64)))),
                pa.array(np.concatenate((counts, positions)).astype(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text_key", "gram", "place"])


def template_grams(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """Every word run of every template with its place; template -1 receives the documents' header rows."""
    _, _, grams, owners = _grams(pa.array([t.text for t in templates]))
    rows, place = [(0, -1, 0, 1)], dict.fromkeys(range(len(templates)), 0)
    totals = np.bincount(owners, minlength=len(templates))
    for gram, owner in zip(grams.view(np.int64).tolist(), owners.tolist()):
        rows.append((gram, owner, place[owner], int(totals[owner])))
        place[owner] += 1
    return spark.createDataFrame(rows, "gram long, template int, template_place long, template_runs long")


def license_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Quotations of license texts: one row per verified span, and one with template -1 per document.

    Columns: ``id``, ``text_key`` (tells documents with one id apart),
    ``template`` (position in ``templates``), ``first_word``, ``cover`` (share
    of the template's word runs found) and ``copies``.  In the rows of template
    -1 ``first_word`` is the number of words and ``copies`` how many equal
    rows there are.  Texts with fewer than three words have no spans.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()
    grams = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        _gram_rows, f"id {kind}, text_key long, gram long, place long"
    )
    quote = ["id", "text_key", "template"]
    diagonals = (
        grams.join(F.broadcast(template_grams(spark, templates)), "gram")
        .groupBy(*quote, "template_runs", (F.col("place") - F.col("template_place")).alias("diagonal"))
        .agg(F.collect_set("template_place").alias("places"), F.count("*").alias("copies"))
    )
    loose = F.col("template").isin([i for i, t in enumerate(templates) if t.cover < 1])
    order = Window.partitionBy(*quote).orderBy("diagonal")
    apart = ~loose | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT, F.lit(True))
    least = F.element_at(F.array(*[F.lit(float(t.cover)) for t in templates]), F.greatest(F.col("template"), F.lit(0)) + 1)
    return (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(order))
        .groupBy(*quote, "template_runs", "span")
        .agg(
            F.min(F.col("diagonal") + F.array_min("places")).alias("first_word"),
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
            F.max("copies").alias("copies"),
        )
        .withColumn("cover", F.col("found") / F.col("template_runs"))
        .where((F.col("template") == -1) | (F.col("cover") >= least))
        .select(*quote, "first_word", "cover", "copies")
    )


def license_labels(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """One row per document: its word count, the places of base phrases, and the labels found.

    Labels are distinct, sorted and joined by commas, empty if there are none.
    ``score`` is the largest share of any template found.  A null text counts
    as empty; equal rows are returned as often as they occur.
    """
    spans = license_spans(docs, key, text, templates)
    info = F.array(*[F.struct(F.lit(t.label).alias("label"), F.lit(t.base).alias("base")) for t in templates])
    found = F.col("template") >= 0
    known = spans.withColumn("t", F.when(found, F.element_at(info, F.greatest(F.col("template"), F.lit(0)) + 1)))
    based = F.coalesce(F.col("t.base"), F.lit(False))
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    return (
        known.groupBy("id", "text_key")
        .agg(
            F.max(F.when(~found, F.col("first_word"))).alias("n_words"),
            F.count(F.when(based, 1)).alias("n_base"),
            F.min(F.when(based, F.col("first_word"))).alias("first_word"),
            F.max(F.when(based, F.col("first_word"))).alias("last_word"),
            joined(F.when(based, F.col("t.label"))).alias("base_labels"),
            joined(F.col("t.label")).alias("labels"),
            F.coalesce(F.max(F.when(found, F.col("cover"))), F.lit(0.0)).alias("score"),
            F.max(F.when(~found, F.col("copies"))).alias("copies"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select(F.col("id").alias(key), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    )
