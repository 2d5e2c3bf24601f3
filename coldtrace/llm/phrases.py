"""Phrases whose words stand together more often than chance: collocations per language.

Phrases are counted length by length.  A phrase can only be frequent if the two
phrases one word shorter inside it are, so each pass over the texts counts just
those.  Which shorter ones are frequent is told by a bitmap of fixed size: a clash
in it costs a needless count, never a phrase.

In a task, phrases are counted in hash tables below a shallow trie of word ids.  A
table that grows large bursts into one for each next byte of the ids, and when the
task's share of memory is full, the largest subtrees leave it whole, as sorted runs.  The
runs are merged by the phrases' first two words.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.llm.textarrays import TextBlock, byte_class, mix, text_blocks
from coldtrace.plans.workspace import new_work_dir

LEAST_COUNT, LONGEST, BEST = 30, 4, 2000
# A phrase counts as part of a longer one that has at least so many hundredths of its occurrences.
PART_PERCENT = 80
SCALE = 2_000_000
# Phrases that a task holds, and those at which a table bursts.
TRIE_PHRASES, TABLE_PHRASES = 1_000_000, 50_000
BITMAP_BITS = 26
_BUCKET = 32_768
_KEY = 8
_BREAKS = byte_class(*((ord(c), ord(c)) for c in ".,;:!?"), (0x0A, 0x0D))
_WORD = ~(_BREAKS | byte_class((0x20, 0x20), (0x09, 0x09)))
_PLACES = np.array([pow(0xD1342543DE82EF95, k + 1, 1 << 64) | 1 for k in range(16)], np.uint64)


class PhraseTrie:
    """Counts phrases given as rows of word keys, in hash tables under a trie over the keys' bytes."""

    def __init__(self, words: int, room: int = TRIE_PHRASES, table: int = TABLE_PHRASES):
        self.width, self.room, self.table = _KEY * words, room, table
        self.tables: dict[bytes, Counter[bytes]] = {b"": Counter()}
        self.size = 0

    def add(self, phrases: np.ndarray, head: bytes = b"") -> None:
        """Count rows of big-endian keys, all of which begin with ``head``."""
        if (table := self.tables.get(head)) is None:
            following = phrases.view(np.uint8)[:, len(head)]
            order = np.argsort(following, kind="stable")
            values, first = np.unique(following[order], return_index=True)
            for value, rows in zip(values.tolist(), np.split(order, first[1:])):
                self.add(phrases[rows], head + bytes([value]))
            return
        self.size -= len(table)
        table.update(phrases.view(f"V{self.width}").ravel().tolist())
        self.size += len(table)
        if len(table) > self.table and len(head) < self.width - 1:
            self._burst(head)

    def _burst(self, head: bytes) -> None:
        """Split the table below ``head`` by the next byte of its phrases."""
        table, depth = self.tables.pop(head), len(head) + 1
        for value in range(256):
            self.tables[head + bytes([value])] = Counter()
        for phrase, count in table.items():
            self.tables[phrase[:depth]][phrase] = count

    def spill(self, keep: int) -> tuple[list[bytes], list[int]]:
        """Remove the largest subtrees until at most ``keep`` phrases are left, and return them as one sorted run."""
        heads = []
        for head in sorted(self.tables, key=lambda h: len(self.tables[h]), reverse=True):
            if self.size <= keep:
                break
            heads.append(head)
            self.size -= len(self.tables[head])
        phrases, counts = [], []
        for head in sorted(heads):
            table, self.tables[head] = self.tables[head], Counter()
            own = sorted(table)
            phrases += own
            counts += map(table.__getitem__, own)
        return phrases, counts


class _Words:
    """The words of a block as keys that differ between languages, and the piece of text each stands in."""

    def __init__(self, block: TextBlock, languages: np.ndarray):
        self.words = block.words(_WORD)
        counts = np.diff(self.words.row_words)
        self.keys = mix(self.words.hashes ^ np.repeat(languages, counts))
        breaks = np.cumsum(_BREAKS[block.data])
        self.pieces = (breaks[self.words.starts] if len(self.keys) else np.zeros(0, np.int64)) + np.repeat(np.arange(block.rows), counts)


def _language_keys(languages: pa.Array) -> np.ndarray:
    names = languages.dictionary_encode()
    keys = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in names.dictionary.to_pylist()]
    return np.array(keys, np.uint64)[names.indices.to_numpy()]


def _worded(batch: pa.RecordBatch) -> Iterator[tuple[int, TextBlock, _Words]]:
    """The blocks of rows (language, text) with their first row and their words."""
    languages = _language_keys(batch.column(0))
    for block in text_blocks(batch.column(1)):
        yield block.first_row, block, _Words(block, languages[block.first_row : block.first_row + block.rows])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[int, list] = {}

    def rows() -> pa.RecordBatch:
        keys = np.fromiter(known, np.uint64, len(known)).astype(">u8").tobytes()
        columns = [[keys[i : i + _KEY] for i in range(0, len(keys), _KEY)], *zip(*known.values())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.string(), pa.string(), pa.int64()))], ["phrase", "lang", "word", "n"])

    def learn(blocks: list[tuple]) -> None:
        """Count the words of some blocks, given with the languages of their rows; each distinct word is looked at once."""
        first = np.cumsum([0, *(len(own.keys) for _, _, own in blocks)])
        keys, example, counts = np.unique(np.concatenate([own.keys for _, _, own in blocks]), return_index=True, return_counts=True)
        in_order = np.argsort(example)
        keys, example, counts = keys[in_order], example[in_order], counts[in_order]
        edges = np.searchsorted(example, first)
        for (languages, block, own), begin, low, high in zip(blocks, first, edges, edges[1:]):
            places, names, raw = example[low:high] - begin, languages.to_pylist(), block.data.tobytes()
            rows = np.searchsorted(own.words.row_words, places, "right") - 1
            spans = zip(own.words.starts[places].tolist(), own.words.ends[places].tolist(), rows.tolist())
            for key, count, (start, end, row) in zip(keys[low:high].tolist(), counts[low:high].tolist(), spans):
                if key in known:
                    known[key][2] += count
                else:
                    known[key] = [names[row], raw[start:end].lower().decode("utf-8", "replace"), count]

    waiting, size = [], 0
    for batch in batches:
        for first_row, block, own in _worded(batch):
            waiting.append((batch.column(0).slice(first_row, block.rows), block, own))
            size += len(own.keys)
            if size > TRIE_PHRASES:
                learn(waiting)
                waiting, size = [], 0
                if len(known) > TRIE_PHRASES:
                    yield rows()
                    known.clear()
    if size:
        learn(waiting)
    if known:
        yield rows()


def _slots(columns: list[np.ndarray]) -> np.ndarray:
    """The bit of each phrase, given the keys of its first words, its second words and so on."""
    return mix(sum(keys * place for keys, place in zip(columns, _PLACES))) >> np.uint64(64 - BITMAP_BITS)


def _count_phrases(size: int, bitmap: np.ndarray):
    """Count phrases of ``size`` words whose parts one word shorter are in ``bitmap``."""

    def row_batch(phrases: list[bytes], counts: list[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(phrases, pa.binary()), pa.array(counts, pa.int64())], ["phrase", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie(size)
        for batch in batches:
            for _, _, own in _worded(batch):
                places = len(own.keys) - size + 1
                if places < 1:
                    continue
                slots = _slots([own.keys[k : k + places + 1] for k in range(size - 1)])
                frequent = (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
                chosen = frequent[:-1] & frequent[1:] & (own.pieces[:places] == own.pieces[size - 1 :])
                windows = np.lib.stride_tricks.sliding_window_view(own.keys.astype(">u8"), size)[chosen]
                trie.add(np.ascontiguousarray(windows))
                if trie.size > trie.room:
                    yield row_batch(*trie.spill(trie.room // 2))
        yield row_batch(*trie.spill(0))

    return run


def _bitmap(frequent: DataFrame, size: int) -> np.ndarray:
    """One bit for each slot that holds a frequent phrase; Spark builds it in parts of 4 kB."""

    def slots(phrases: pa.Array) -> pa.Array:
        keys = np.frombuffer(b"".join(phrases.to_pylist()), ">u8").astype(np.uint64).reshape(-1, size)
        return pa.array(_slots(list(keys.T)).astype(np.int64) + 1)

    slot = frequent.select(F.arrow_udf(slots, "long")(F.col("phrase")).alias("slot"))
    parts = slot.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bitmap = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for part, bits in parts.collect():
        begin = (part - 1) * _BUCKET // 8
        bitmap[begin : begin + _BUCKET // 8] = np.frombuffer(bits, np.uint8)
    return bitmap


def _part(phrase: str, first: Column, words: Column) -> Column:
    return F.substring(phrase, first * _KEY + 1, words * _KEY)


def _scored(counts: DataFrame) -> DataFrame:
    """Every phrase of two words or more with the cut that scores lowest."""
    cuts = counts.where("size > 1").select("phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("left", _part("phrase", F.lit(0), F.col("k"))).withColumn("right", _part("phrase", F.col("k"), F.col("size") - F.col("k")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select(F.col("phrase").alias(side), F.col("n").alias(name)), side)
    # decimals, as the product may pass 64 bits
    score = F.expr(f"cast(a as decimal(20)) * {SCALE} div (cast(l as decimal(20)) + r)").cast("long")
    return cuts.groupBy("phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def _without_parts(scored: DataFrame) -> DataFrame:
    """Drop phrases that mostly occur inside one longer phrase."""
    inner = scored.where("size > 2").select(
        "phrase", "size", "a", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("words")
    ).select("phrase", "a", "words", F.explode(F.sequence(F.lit(0), F.col("size") - F.col("words"))).alias("first"))
    longest = inner.groupBy(_part("phrase", F.col("first"), F.col("words")).alias("phrase")).agg(F.max("a").alias("longer"))
    share = F.col("longer").cast("decimal(20)") * 100 >= F.col("a").cast("decimal(20)") * PART_PERCENT
    return scored.join(longest, "phrase", "left").where(~F.coalesce(share, F.lit(False))).drop("longer")


def _spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Replace the keys by the language and the words."""
    keys = phrases.select("phrase", F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("at"))
    named = keys.withColumn("key", _part("phrase", F.col("at"), F.lit(1))).join(words.select(F.col("phrase").alias("key"), "lang", "word"), "key")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
    spelled = named.groupBy("phrase").agg(F.first("lang").alias("lang"), text.alias("text"))
    return phrases.join(spelled, "phrase").drop("phrase").withColumnRenamed("text", "phrase")


def collocations(docs: DataFrame, text: str = "text", language: str = "lang", least_count: int = LEAST_COUNT, longest: int = LONGEST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language by how firmly their words belong together.

    Texts are read whole, A-Z as a-z, and split at ``.,;:!?`` and line breaks; words
    are what spaces and tabs separate.  Phrases have 2 to ``longest`` words and occur
    ``least_count`` times or more, overlaps included (``a``).  A phrase is cut where
    that scores lowest: ``score`` is 2000000 a / (l + r), rounded down, with the
    counts ``l`` and ``r`` of its two parts; ties go to the first cut.  Phrases with
    80% or more of their occurrences inside one longer phrase are left out.  ``n``
    counts all words of the language.  Ties in score go to the more frequent phrase,
    then the alphabetically first by bytes.

    A null text is empty and a null language is ``und``; repeated rows count each time.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "phrases")
    rows = docs.select(F.coalesce(language, F.lit("und")).alias("lang"), F.col(text).alias("text"))

    counted = rows.mapInArrow(_count_words, "phrase binary, lang string, word string, n long").groupBy("phrase").agg(
        F.sum("n").alias("n"), F.min(F.struct("lang", "word")).alias("word"), F.max(F.struct("lang", "word")).alias("other")
    )
    clash = F.raise_error(F.lit("two words share one 64-bit hash")).cast("long")
    counted.select("phrase", "word.*", F.when(F.col("word") == F.col("other"), F.col("n")).otherwise(clash).alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))

    frequent = words.where(F.col("n") >= least_count)
    levels = [frequent.select("phrase", "n", F.lit(1).alias("size"))]
    for size in range(2, longest + 1):
        runs = rows.mapInArrow(_count_phrases(size, _bitmap(levels[-1], size - 1)), "phrase binary, n long")
        prefix = F.substring("phrase", 1, 2 * _KEY)
        merged = runs.withColumn("prefix", prefix).repartition("prefix").groupBy("prefix", "phrase").agg(F.sum("n").alias("n"))
        merged.where(F.col("n") >= least_count).select("phrase", "n", F.lit(size).alias("size")).write.parquet(f"{folder}/{size}")
        levels.append(spark.read.parquet(f"{folder}/{size}"))
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.unionByName(level)

    ranked = _spelled(_without_parts(_scored(counts)), frequent)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    chosen = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return chosen.join(F.broadcast(totals) if totals.count() <= 100_000 else totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
