"""Packing documents into fixed token windows with the documents most like them.

Documents are tokenized and dealt to index shards of bounded size, those that
share telling terms to the same one.  In a shard, an inverted index holds each
document's BM25 term weights, with term frequencies of all documents.  A seed
document queries it with all its terms, and its unused neighbours fill the
seed's window in the order of their scores.  The last one is cut where the
window ends, and its rest stays in the index.  So only a shard's last window
is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.llm.spans import span_table
from coldtrace.llm.termgroups import TermStats, deal_by_terms, term_stats
from coldtrace.llm.textarrays import text_blocks
from coldtrace.plans.workspace import new_work_dir

WINDOW = 4096
# Bytes of text in an index shard, of which a fifth is left free for uneven ones; its tokens and index fit one task's memory.
SHARD_BYTES = 8_000_000
# Neighbours that are ranked at first; most windows are full before they run out.
FEW_NEIGHBOURS = 16
SORTED_TOKENS = 250_000


class _Index:
    """BM25 weights of a shard's documents: lists by term, and a table of the terms that a quarter of them hold."""

    def __init__(self, docs: list[np.ndarray], stats: TermStats):
        sizes = np.array([len(d) for d in docs], np.int64)
        # a few documents at a time, as sorting all tokens at once takes much memory
        upto, begin, parts = np.cumsum(sizes), 0, []
        while begin < len(docs):
            end = max(begin + 1, int(np.searchsorted(upto, upto[begin] + SORTED_TOKENS)))
            pairs = np.repeat(np.arange(begin, end) << 32, sizes[begin:end])
            pairs += np.concatenate(docs[begin:end])
            parts.append(np.unique(pairs, return_counts=True))
            begin = end
        pairs, counts = (np.concatenate(column) for column in zip(*parts))
        owners, terms = pairs >> 32, pairs & 0xFFFFFFFF
        weights = stats.weights(terms, counts, sizes[owners])
        _, terms, documents = np.unique(terms, return_inverse=True, return_counts=True)
        self.doc_first = np.searchsorted(owners, np.arange(len(docs) + 1))
        self.doc_terms = terms
        common = 4 * documents >= len(docs)
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.table = np.zeros((int(common.sum()), len(docs)), np.float32)
        rows = self.row[terms]
        self.table[rows[rows >= 0], owners[rows >= 0]] = weights[rows >= 0]
        order = np.argsort(terms, kind="stable")
        order = order[rows[order] < 0]
        self.term_first = np.concatenate(([0], np.cumsum(np.where(common, 0, documents))))
        self.owners, self.weights, self.docs = owners[order], weights[order], len(docs)

    def scores(self, doc: int) -> np.ndarray:
        """The BM25 score of every document for all terms of ``doc``."""
        terms = self.doc_terms[self.doc_first[doc] : self.doc_first[doc + 1]]
        rows = self.row[terms]
        asked = np.zeros(len(self.table), np.float32)
        asked[rows[rows >= 0]] = 1
        terms = terms[rows < 0]
        spans = [slice(a, b) for a, b in zip(self.term_first[terms].tolist(), self.term_first[terms + 1].tolist())]
        # single precision, so that equal documents stay equal whatever the order of the sums
        scores = (asked @ self.table).astype(np.float64)
        if spans:
            scores += np.bincount(np.concatenate([self.owners[s] for s in spans]), np.concatenate([self.weights[s] for s in spans]), self.docs)
        return scores.astype(np.float32)


def _best_first(scores: np.ndarray, wanted: int) -> np.ndarray:
    """Places of the ``wanted`` highest scores and of all that tie with the last of them, the highest first."""
    if wanted < len(scores):
        least = np.partition(scores, len(scores) - wanted)[len(scores) - wanted]
        chosen = np.flatnonzero(scores >= least)
        return chosen[np.argsort(-scores[chosen], kind="stable")]
    return np.argsort(-scores, kind="stable")


def pack(docs: list[np.ndarray], stats: TermStats, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold each token once; all windows but the last are full."""
    pieces, sequence = [], 0
    sizes = np.array([len(d) for d in docs], np.int64)
    used = sizes // window * window
    for doc in np.flatnonzero(used):
        for start in range(0, int(used[doc]), window):
            pieces.append((int(doc), start, window, sequence, 0))
            sequence += 1
    index = _Index(docs, stats)
    for seed in np.argsort(used - sizes, kind="stable"):
        filled = 0
        ranked, neighbours = None, FEW_NEIGHBOURS
        while used[seed] < sizes[seed] or filled:
            if ranked is None:
                ranked, at = np.array([seed]), 0
            elif at == len(ranked):
                open_docs = np.flatnonzero(used < sizes)
                if not len(open_docs):
                    break
                ranked, at = open_docs[_best_first(index.scores(seed)[open_docs], neighbours)], 0
                neighbours *= 16
            doc = int(ranked[at])
            at += 1
            length = int(min(sizes[doc] - used[doc], window - filled))
            pieces.append((doc, int(used[doc]), length, sequence, filled))
            used[doc] += length
            filled += length
            if filled == window:
                break
        sequence += filled > 0
    return pieces


def _tokenize(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], np.int32).tobytes()
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                ids, first = span_table(tokenizer).encode(block)
                raw = ids.astype("<i4").tobytes()
                rows = [raw[4 * a : 4 * b] + end for a, b in zip(first[:-1], first[1:])]
                own = batch.slice(block.first_row, block.rows)
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), pa.array(rows, pa.binary())], ["id", "tie", "ids"])

    return run


def _pack_shards(stats: TermStats, window: int):
    """Pack the sorted rows (id, shard, ids) of each shard."""

    def finish(shard: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        docs = [np.frombuffer(ids, "<i4") for ids in rows.column(2).to_pylist()]
        pieces = pack(docs, stats, window)
        doc, start, length, sequence, offset = (np.array(column, np.int64) for column in zip(*pieces))
        columns = [
            rows.column(0).combine_chunks().take(pa.array(doc)),
            pa.array(start),
            pa.array(length),
            pa.array(np.array([len(d) for d in docs], np.int64)[doc]),
            pa.array(sequence + (int(shard) << 32)),
            pa.array(offset),
            pa.array([docs[d][s : s + n].tobytes() for d, s, n, _, _ in pieces], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts = None, []
        for batch in batches:
            shards = batch.column(1).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
            for begin, end in zip(edges[:-1], edges[1:]):
                if begin == end:
                    continue
                if parts and shards[begin] != shard:
                    yield finish(shard, parts)
                    parts = []
                shard = shards[begin]
                parts.append(batch.slice(begin, end - begin))
        if parts:
            yield finish(shard, parts)

    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", window: int = WINDOW, end_id: int = 2, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """The pieces of all documents, packed into sequences of ``window`` tokens.

    A document's tokens are those of its whole text and ``end_id``; a null text
    counts as empty and has that one token.  Per piece: key, ``start`` (tokens
    of the document before it), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (in the sequence) and ``ids`` (little-endian 32-bit integers).
    Every token lies in one piece.  Rows with equal or null keys are documents
    of their own.
    """
    kind = docs.schema[key].dataType.simpleString()
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 16)).first()[0] or 0
    folder = new_work_dir(docs.sparkSession, "packing")
    docs.select(F.col(key).alias("id"), F.xxhash64(key, text).alias("tie"), F.col(text).alias("text")).mapInArrow(
        _tokenize(tokenizer, end_id), f"id {kind}, tie long, ids binary"
    ).write.parquet(folder)
    tokens = docs.sparkSession.read.parquet(folder)
    stats = term_stats(tokens)
    dealt = deal_by_terms(tokens, stats, -(-5 * int(total) // (4 * shard_bytes)) or 1)
    packed = dealt.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        _pack_shards(stats, window), f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
    return packed.withColumnRenamed("id", key)
