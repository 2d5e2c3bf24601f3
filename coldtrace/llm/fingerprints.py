"""Document fingerprints as homomorphic sums over paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is
the sum of its paragraphs' vectors, lane by lane, modulo a power of two.  The
order of paragraphs doesn't matter, and a paragraph is added or taken away by
adding or subtracting its own vector, without reading the rest of the text.

A vector has two parts.  Eight 64-bit lanes of uniform hash values decide
equality.  128 32-bit lanes hold +1 or -1 for each word pair (and for the
paragraph as a whole), so the cosine of two fingerprints estimates how much
text two documents share.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldtrace.llm.textarrays import NOT_SPACE, TextBlock, hash_spans, mix, text_blocks

EQUAL_LANES = 8
LIKE_LANES = 128
_WIDTH = EQUAL_LANES * 8 + LIKE_LANES * 4


def _block_vectors(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, row_paragraphs = block.runs(block.data != 0x0A)
    hashes = hash_spans(block.data, starts, ends)
    equal = np.zeros((block.rows, EQUAL_LANES), np.uint64)
    for lane in range(EQUAL_LANES):
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(lane + 1)), dtype=np.uint64)))
        equal[:, lane] = sums[row_paragraphs[1:]] - sums[row_paragraphs[:-1]]
    paragraphs = TextBlock(0, block.data, np.append(starts, len(block.data)))
    pairs, first = paragraphs.words(NOT_SPACE, lower=False).ngrams(2)
    rows = np.repeat(np.arange(block.rows), np.diff(row_paragraphs))
    features = np.concatenate((pairs, hashes))
    owners = np.concatenate((np.repeat(rows, np.diff(first)), rows))
    lanes = owners * LIKE_LANES + (features % np.uint64(LIKE_LANES)).astype(np.int64)
    signs = ((features >> np.uint64(40)) & np.uint64(1)).astype(np.float64) * 2 - 1
    like = np.bincount(lanes, signs, block.rows * LIKE_LANES).astype(np.int64)
    return equal, like.reshape(block.rows, LIKE_LANES).astype(np.uint32)


def _vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = [_block_vectors(block) for block in text_blocks(texts)]
    if not parts:
        return np.zeros((0, EQUAL_LANES), np.uint64), np.zeros((0, LIKE_LANES), np.uint32)
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _to_hex(equal: np.ndarray, like: np.ndarray) -> pa.Array:
    rows = np.hstack((equal.astype("<u8").view(np.uint8), like.astype("<u4").view(np.uint8))) if len(equal) else []
    return pa.array([row.tobytes().hex() for row in rows], pa.string())


def _from_hex(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(column.fill_null("00" * _WIDTH).to_pylist())), np.uint8)
    raw = raw.reshape(len(column), _WIDTH)
    split = EQUAL_LANES * 8
    return raw[:, :split].copy().view("<u8"), raw[:, split:].copy().view("<u4")


def _fingerprint(texts: pa.Array) -> pa.Array:
    return _to_hex(*_vectors(texts))


def _likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(_compare(_from_hex(left), _from_hex(right)), pa.float64())


def _compare(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    (equal_a, like_a), (equal_b, like_b) = left, right
    a, b = like_a.view(np.int32).astype(np.float64), like_b.view(np.int32).astype(np.float64)
    norms = np.sqrt((a * a).sum(1) * (b * b).sum(1))
    cosine = np.clip((a * b).sum(1) / np.where(norms == 0, 1, norms), 0, 1)
    return np.where((equal_a == equal_b).all(1), 1.0, cosine)


def _add(left: pa.Array, right: pa.Array) -> pa.Array:
    return _to_hex(*(a + b for a, b in zip(_from_hex(left), _from_hex(right))))


def _subtract(left: pa.Array, right: pa.Array) -> pa.Array:
    return _to_hex(*(a - b for a, b in zip(_from_hex(left), _from_hex(right))))


def fingerprint(text: Column) -> Column:
    """The text's fingerprint in hex; a null or blank-line-only text has all zeros."""
    return F.arrow_udf(_fingerprint, "string")(text)


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of common text of two fingerprints: 1 for equal multisets of paragraphs, near 0 for unrelated ones."""
    return F.arrow_udf(_likeness, "double")(left, right)


def with_paragraphs(old: Column, added: Column) -> Column:
    """The fingerprint after inserting the paragraphs whose fingerprint is ``added``."""
    return F.arrow_udf(_add, "string")(old, added)


def without_paragraphs(old: Column, removed: Column) -> Column:
    """The fingerprint after deleting the paragraphs whose fingerprint is ``removed``."""
    return F.arrow_udf(_subtract, "string")(old, removed)


def _compress(texts: pa.Array) -> pa.Array:
    press = zstandard.ZstdCompressor(level=1)
    return pa.array([press.compress((text.as_py() or "").encode("utf-8")) for text in texts], pa.binary())


def _restore(rows: pa.Array) -> pa.Array:
    press = zstandard.ZstdDecompressor()
    return pa.array([None if row is None else press.decompress(row).decode("utf-8") for row in rows.to_pylist()], pa.string())


_EDITED = "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
# Rows whose texts are held whole at a time.
_ROWS = 256


def _compare_edited(texts: pa.Array, following: pa.Array) -> pa.Array:
    parts = []
    for at in range(0, len(texts), _ROWS):
        own, after = (_restore(column.slice(at, _ROWS)).to_pylist() for column in (texts, following))
        edited = [text[: len(text) - len(text) // 2] + other[: len(text) // 2] for text, other in zip(own, after)]
        vectors, changed, others = (_vectors(pa.array(column, pa.string())) for column in (own, edited, after))
        columns = [
            pa.array([len(text) for text in own], pa.int64()),
            pa.array([hashlib.sha256(text.encode("utf-8")).hexdigest() for text in edited], pa.string()),
            _to_hex(*vectors),
            _to_hex(*changed),
            pa.array(_compare(vectors, changed), pa.float64()),
            pa.array(_compare(vectors, others), pa.float64()),
        ]
        parts.append(pa.StructArray.from_arrays(columns, [field.split()[0] for field in _EDITED.split(", ")]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))


def compare_edited(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare both with the next text.

    The edited text ends with the beginning of the next text (in descending
    key order) in place of its own last ``floor(n_chars / 2)`` characters.
    """
    paired = _with_next(spark, docs.select(key, text), key, text)
    compared = F.arrow_udf(_compare_edited, _EDITED).asNondeterministic()
    return paired.select(key, compared(F.col(text), F.col("_next")).alias("c")).select(key, "c.*")


def with_next_text(spark: SparkSession, docs: DataFrame, key: str, text: str, out: str) -> DataFrame:
    """``docs`` with the text of the next row in descending ``key`` order; the last row gets the first row's.

    Null texts become empty.  Null keys come last; rows of equal keys are
    ordered by a hash of their text.
    """
    restored = F.arrow_udf(_restore, "string")
    paired = _with_next(spark, docs, key, text)
    return paired.withColumn(text, restored(F.col(text))).withColumn(out, restored(F.col("_next"))).select(*docs.columns, out)


def _with_next(spark: SparkSession, docs: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` with ``text`` compressed, and the next row's compressed text as ``_next``.

    Rows are cut into key ranges at approximate quantiles and each range is
    ordered by itself; only the first text of each range crosses over.  Texts
    are compressed one by one before they move, which halves what is shuffled.
    """
    place = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(place, [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0] or []
    cuts = F.array(*[F.lit(cut).cast("long") for cut in sorted(set(cuts))])
    squeezed = F.arrow_udf(_compress, "binary")
    ranged = docs.withColumn("_place", place).withColumn("_tie", F.xxhash64(text)).withColumn("_range", F.size(F.filter(cuts, lambda cut: cut >= F.col("_place"))))
    heads = [tuple(r) for r in ranged.groupBy("_range").agg(F.max("_place")).orderBy("_range").collect()]
    if not heads:
        return docs.withColumns({text: F.col(text).cast("binary"), "_next": F.lit(None).cast("binary")})
    before = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}
    crossing = (
        ranged.where(F.col("_place").isin(list(before)))
        .groupBy("_place")
        .agg(squeezed(F.max_by(text, "_tie")).alias("_first"))
        .select(F.create_map(*[F.lit(x).cast("long") for pair in before.items() for x in pair])[F.col("_place")].cast("int").alias("_range"), "_first")
    )
    order = Window.partitionBy("_range").orderBy(F.desc("_place"), F.desc("_tie"))
    following = ranged.withColumn(text, squeezed(F.col(text))).withColumn("_next", F.lead(text).over(order))
    return following.join(F.broadcast(crossing), "_range", "left").select(*docs.columns, F.coalesce("_next", "_first").alias("_next"))
