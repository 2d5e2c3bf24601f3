"""Near-duplicate documents by MinHash with sequential Bayesian verification.

A document is its set of distinct word shingles.  Equal sets are one node from
the start, however many copies there are.  Banded MinHash keys join nodes into
clusters of candidates.  Within a cluster, signatures are compared batch by
batch: after each batch a pair is dropped when, given the matches so far, the
chance that it reaches the threshold is below ``miss``.  The surviving pairs
are checked on their full shingle sets, and only links that connect something
new leave the task, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.llm.components import connected_components
from coldtrace.llm.textarrays import NOT_SPACE, TextBlock, mix, text_blocks

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
BANDS, BAND_HASHES = 40, 6
HASHES = BANDS * BAND_HASHES
BATCH = 40
MISS = 1e-5
# A cluster is compared in blocks of at most about so many shingles and nodes.
BLOCK_SHINGLES, BLOCK_NODES = 1_500_000, 4_000
# Ids of candidate documents are broadcast up to this number, and joined by a shuffle beyond it.
BROADCAST_IDS = 500_000

_SEEDS = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).astype(np.uint32)
_FACTORS, _SHIFTS = _SEEDS[:HASHES] | np.uint32(1), _SEEDS[HASHES:]


def _shingle_sets(block: TextBlock) -> Iterator[np.ndarray]:
    """Per row the sorted distinct shingle hashes; a text of fewer words is one shingle, one without words none."""
    words = block.words(NOT_SPACE)
    grams, first = words.ngrams(SHINGLE_WORDS)
    for row in range(block.rows):
        own = grams[first[row] : first[row + 1]]
        if not len(own):
            few = words.hashes[words.row_words[row] : words.row_words[row + 1]]
            weights = np.arange(1, 2 * len(few), 2, dtype=np.uint64)
            own = mix(np.array([(few * weights).sum(dtype=np.uint64) + np.uint64(len(few))])) if len(few) else own
        yield np.unique(own)


def _set_key(shingles: np.ndarray) -> int:
    total = mix(shingles + np.uint64(1)).sum(dtype=np.uint64)
    return int(mix(np.array([total ^ np.uint64(len(shingles))])).view(np.int64)[0])


def _signature(shingles: np.ndarray) -> np.ndarray:
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 256):
        hashed = values[at : at + 256, None] * _FACTORS
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        hashed += _SHIFTS
        np.minimum(least, hashed.min(0), out=least)
    return least


_SKETCH = "n_shingles bigint, node bigint, bands array<bigint>"


def _sketch(texts: pa.Array) -> pa.Array:
    sizes, nodes, bands = [], [], []
    band_seeds = mix(np.arange(BANDS, dtype=np.uint64))
    powers = _SEEDS[:BAND_HASHES].astype(np.uint64) | np.uint64(1)
    for block in text_blocks(texts):
        for shingles in _shingle_sets(block):
            sizes.append(len(shingles))
            nodes.append(_set_key(shingles) if len(shingles) else None)
            rows = mix(_signature(shingles).astype(np.uint64)).reshape(BANDS, BAND_HASHES)
            bands.append(mix((rows * powers).sum(1, dtype=np.uint64) ^ band_seeds).view(np.int64) if len(shingles) else np.zeros(0, np.int64))
    offsets = np.concatenate(([0], np.cumsum([len(b) for b in bands]))).astype(np.int32)
    values = pa.array(np.concatenate(bands) if bands else np.zeros(0, np.int64))
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), values)],
        ["n_shingles", "node", "bands"],
    )


def _nodes_and_sets(texts: pa.Array) -> pa.Array:
    sets = [shingles for block in text_blocks(texts) for shingles in _shingle_sets(block)]
    return pa.StructArray.from_arrays(
        [pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
        ["node", "shingles"],
    )


def least_matches(threshold: float, miss: float = MISS) -> list[tuple[int, int]]:
    """After how many compared hashes a pair needs how many matches to stay.

    With a uniform prior on the similarity, the posterior chance that it is at
    least ``threshold`` after ``m`` matches in ``n`` hashes is the chance of at
    most ``m`` successes in ``n + 1`` trials of probability ``threshold``.
    """
    needed = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed.append((n, m))
    return needed


def _links(nodes: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[list[int], list[int]]:
    """Links that connect the nodes of one comparison; with two blocks, only pairs across them are compared."""
    sizes = np.array([len(s) for s in sets])
    first = np.concatenate(([0], np.cumsum(sizes)))
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    signatures = np.stack([_signature(s) for s in sets]) if len(sets) > 2 else None
    needed = least_matches(percent / 100)
    across = blocks.min() != blocks.max()
    label, marked = np.arange(len(nodes)), np.zeros(ids.max() + 1, bool)
    ends: tuple[list[int], list[int]] = ([], [])
    for row in range(len(nodes) - 1):
        rest = np.arange(row + 1, len(nodes))
        rest = rest[label[rest] != label[row]]
        if across:
            rest = rest[blocks[rest] != blocks[row]]
        if signatures is not None:
            matches = np.zeros(len(rest), np.int64)
            for upto, least in needed:
                batch = slice(upto - BATCH, upto)
                matches += (signatures[rest, batch] == signatures[row, batch]).sum(1)
                stay = matches >= least
                rest, matches = rest[stay], matches[stay]
        if not len(rest):
            continue
        own = ids[first[row] : first[row + 1]]
        marked[own] = True
        lengths = sizes[rest]
        upto = np.cumsum(lengths)
        common = marked[ids[np.arange(upto[-1]) + np.repeat(first[rest] - upto + lengths, lengths)]]
        shared = np.add.reduceat(common.astype(np.int64), upto - lengths)
        marked[own] = False
        for other in rest[100 * shared >= percent * (sizes[row] + lengths - shared)]:
            if label[other] != label[row]:
                ends[0].append(int(nodes[row]))
                ends[1].append(int(nodes[other]))
                label[label == label[other]] = label[row]
    return ends


def _verify(percent: int):
    """Compare the sorted rows (cluster, low, high, node, block, shingles) of each comparison."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []

        def finish() -> pa.RecordBatch:
            a, b = _links(np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), [r[2] for r in rows], percent)
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            cluster, low, high, node, block = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(5))
            for i in range(batch.num_rows):
                now = (cluster[i], low[i], high[i])
                if now != key:
                    if len(rows) > 1:
                        yield finish()
                    key, rows = now, []
                rows.append((node[i], block[i], np.frombuffer(batch.column(5)[i].as_py(), np.uint64)))
        if len(rows) > 1:
            yield finish()

    return run


def _candidate_clusters(sketches: DataFrame) -> DataFrame:
    """(node, cluster) for every node that shares a band key with another."""
    keys = sketches.where("node is not null").groupBy("node").agg(F.first("bands").alias("bands")).select("node", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    return connected_components(keys.join(shared, "band").select(F.col("node").alias("a"), F.col("least").alias("b"))).withColumnRenamed("component", "cluster")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Per row of ``docs``: key, ``n_shingles``, ``component_id`` (smallest key reachable by links) and ``kept``.

    Two documents are linked when 100 * common shingles >= ``percent`` * all
    shingles of both.  Texts are split at ASCII white space with A-Z read as
    a-z.  Nulls and texts without words have no shingles, link to nothing and
    are kept.  Equal texts are linked.  Rows with a null key belong to their
    component but never name it; ``kept`` is true for them only if no row of
    the component has a key.
    """
    sketch = F.arrow_udf(_sketch, _SKETCH).asNondeterministic()
    sketches = docs.select(F.col(key).alias("id"), sketch(F.col(text)).alias("s")).select("id", "s.*").checkpoint()
    clusters = _candidate_clusters(sketches).checkpoint()
    members = sketches.select("id", "node", "n_shingles").join(clusters, "node").groupBy("node", "cluster").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles")
    )
    sizes = members.groupBy("cluster").agg(F.sum("n_shingles").alias("all_shingles"), F.count("*").alias("all_nodes"))
    members = members.join(sizes, "cluster").checkpoint()
    wanted = members.select("id").distinct()
    if members.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts = docs.select(F.col(key).alias("own_id"), F.col(text).alias("text")).join(wanted, F.expr("own_id <=> id"), "left_semi")
    read = F.arrow_udf(_nodes_and_sets, "node bigint, shingles binary").asNondeterministic()
    sets = texts.select("own_id", read(F.col("text")).alias("s")).select("own_id", "s.*")
    blocks = F.ceil(F.greatest(F.col("all_shingles") / BLOCK_SHINGLES, F.col("all_nodes") / BLOCK_NODES)).cast("int")
    placed = (
        members.withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .join(sets, "node")
        .where(F.expr("id <=> own_id"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "block", "shingles")
    )
    order = ["cluster", "low", "high"]
    links = placed.repartition(*order).sortWithinPartitions(*order).mapInArrow(_verify(percent), "a bigint, b bigint")
    labels = connected_components(links)
    placed_docs = sketches.select("id", "n_shingles", "node").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = placed_docs.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    named = placed_docs.join(names, "component", "left")
    component = F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("least"))
    return named.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"), F.expr("id <=> least or component is null").alias("kept"))
