"""Groups of similar documents of about equal size, by the rare terms that documents share.

A document's weighted terms are added up to a short vector, so documents with
many telling terms in common have vectors that point the same way.  A tree of
cuts, each across the direction in which a sample of the vectors differs most,
deals all documents to groups.  Equal vectors are told apart by a hash, so a
large number of copies is spread over as many groups as it fills.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.llm.textarrays import mix

K1, B = 1.2, 0.75
DIMENSIONS = 64
# Documents in the sample for each group.
SAMPLE = 64
_TIE = 1e-5


@dataclass(frozen=True)
class TermStats:
    """How rare each term is among all documents, and how long documents are."""

    documents: np.ndarray
    total: int
    mean_size: float

    def weights(self, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """BM25 weights of terms that occur ``counts`` times in documents of ``sizes`` tokens."""
        found = self.documents[terms]
        rarity = np.log(1 + (self.total - found + 0.5) / (found + 0.5))
        return rarity * counts * (K1 + 1) / (counts + K1 * (1 - B + B * sizes / self.mean_size))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    documents, rows, tokens = np.zeros(1, np.int64), 0, 0
    for batch in batches:
        for raw in batch.column(0):
            ids = np.frombuffer(raw.as_buffer(), "<i4")
            found = np.unique(ids)
            if found[-1] >= len(documents):
                documents = np.pad(documents, (0, int(found[-1]) + 1))
            documents[found] += 1
            rows, tokens = rows + 1, tokens + len(ids)
    terms = np.flatnonzero(documents)
    columns = [np.concatenate(([-2, -1], terms)), np.concatenate(([tokens, rows], documents[terms]))]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["term", "n"])


def term_stats(tokens: DataFrame) -> TermStats:
    """Count over all rows of ``tokens``, whose ``ids`` are little-endian 32-bit integers, at least one a row."""
    counted = tokens.select("ids").mapInArrow(_count_terms, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = dict(zip(counted.column("term").to_pylist(), counted.column("n").to_pylist()))
    size, total = counts.pop(-2, 0), counts.pop(-1, 0)
    documents = np.zeros(max(counts, default=0) + 1, np.int64)
    documents[list(counts)] = list(counts.values())
    return TermStats(documents, total, size / max(total, 1))


def _vectors(rows: pa.Array, stats: TermStats, signs: np.ndarray) -> np.ndarray:
    out = np.zeros((len(rows), DIMENSIONS), np.float32)
    for row, raw in enumerate(rows):
        ids = np.frombuffer(raw.as_buffer(), "<i4")
        terms, counts = np.unique(ids, return_counts=True)
        shared = stats.documents[terms] > 1
        terms, counts = terms[shared], counts[shared]
        vector = stats.weights(terms, counts, len(ids)).astype(np.float32) @ signs[terms]
        out[row] = vector / max(float(np.sqrt(vector @ vector)), 1e-9)
    return out


def _signs(stats: TermStats) -> np.ndarray:
    places = np.arange(len(stats.documents) * DIMENSIONS, dtype=np.uint64)
    return ((mix(places + np.uint64(1)) >> np.uint64(63)).astype(np.float32) * 2 - 1).reshape(-1, DIMENSIONS)


def _along(vectors: np.ndarray, ties: np.ndarray, axis: np.ndarray, first: int, groups: int) -> np.ndarray:
    """Places of documents along an axis; documents at one place are ordered by hash, anew in each node."""
    noise = mix(ties.view(np.uint64) + np.uint64((first << 32) + groups))
    return vectors.astype(np.float64) @ axis + noise / 2.0**64 * _TIE


def _grow(vectors: np.ndarray, ties: np.ndarray, sizes: np.ndarray, first: int, groups: int, cuts: dict) -> dict:
    if groups == 1:
        return cuts
    share = (groups // 2) / groups
    axis, cut = np.zeros(DIMENSIONS), share * _TIE
    if len(vectors):
        axis = np.linalg.eigh(np.cov(vectors.T, bias=True))[1][:, -1]
        places = _along(vectors, ties, axis, first, groups)
        order = np.argsort(places)
        filled = np.cumsum(sizes[order])
        cut = places[order[np.searchsorted(filled, share * filled[-1])]]
        low = places < cut
    else:
        low = np.zeros(0, bool)
    cuts[first, groups] = axis, cut
    _grow(vectors[low], ties[low], sizes[low], first, groups // 2, cuts)
    return _grow(vectors[~low], ties[~low], sizes[~low], first + groups // 2, groups - groups // 2, cuts)


def _descend(vectors: np.ndarray, ties: np.ndarray, groups: int, cuts: dict) -> np.ndarray:
    out, open_nodes = np.zeros(len(vectors), np.int32), [(np.arange(len(vectors)), 0, groups)]
    while open_nodes:
        rows, first, groups = open_nodes.pop()
        if groups == 1 or not len(rows):
            out[rows] = first
            continue
        axis, cut = cuts[first, groups]
        low = _along(vectors[rows], ties[rows], axis, first, groups) < cut
        open_nodes += [(rows[low], first, groups // 2), (rows[~low], first + groups // 2, groups - groups // 2)]
    return out


def deal_by_terms(tokens: DataFrame, stats: TermStats, groups: int) -> DataFrame:
    """``tokens`` (id, tie, ids) as (id, shard, ids), with documents that share telling terms in one shard of ``groups``.

    ``tie`` is a hash that differs between documents.
    """
    if groups == 1:
        return tokens.select("id", F.lit(0).alias("shard"), "ids")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = _signs(stats)
        for batch in batches:
            rows = [v.tobytes() for v in _vectors(batch.column(1), stats, signs)]
            sizes = [len(raw.as_buffer()) for raw in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary()), pa.array(sizes, pa.int64())], ["tie", "vector", "size"])

    share = min(1.0, SAMPLE * groups / max(stats.total, 1))
    chosen = tokens.where(F.pmod("tie", F.lit(1 << 30)) < int(share * (1 << 30)) + 1).select("tie", "ids")
    got = chosen.mapInArrow(sample, "tie long, vector binary, size long").toArrow()
    vectors = np.frombuffer(b"".join(got.column("vector").to_pylist()), np.float32).reshape(-1, DIMENSIONS)
    cuts = _grow(vectors, got.column("tie").to_numpy(), got.column("size").to_numpy(), 0, groups, {})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = _signs(stats)
        for batch in batches:
            shards = _descend(_vectors(batch.column(2), stats, signs), batch.column(1).to_numpy(), groups, cuts)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shards, pa.int32()), batch.column(2)], ["id", "shard", "ids"])

    return tokens.select("id", "tie", "ids").mapInArrow(deal, f"id {tokens.schema['id'].dataType.simpleString()}, shard int, ids binary")
