"""Token counts of whole texts by a tokenizer compiled to a span transducer.

Between two places that no token crosses, reading a span always emits the
same number of tokens.  The tokenizer is compiled, as spans are met, to a table
of such transitions with their counts (see ``spans``), and a text's count is
the sum over its spans.  A long text is cut into chunks at any character.  A
chunk's state map is what stands before its first safe place, the tokens
emitted up to the last one, and what remains open after it.  Maps compose
associatively, so chunks are read in parallel and then folded per text.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.llm.spans import span_table
from coldtrace.llm.textarrays import text_blocks

# Texts of more characters than this are counted as several chunks, in parallel.
CHUNK_CHARS = 4_000_000
_SAFE = re.compile(r"(?<=\S)(?= \S)")
_MAP = "struct<head: string, tokens: bigint, tail: string>"
StateMap = tuple[str, int, str | None]


def _count(path: str, texts: pa.Array) -> np.ndarray:
    parts = [span_table(path).count(block) for block in text_blocks(texts)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _count_after(path: str, spans: str) -> int:
    """Tokens of a text that begins at a safe place: those it adds to a text before it."""
    before, both = _count(path, pa.array(["x", "x" + spans]))
    return int(both - before)


def state_map(path: str, chunk: str) -> StateMap:
    """(head, tokens, tail) of a chunk; a chunk without a safe place is all head, and its tail is None."""
    first = _SAFE.search(chunk)
    if not first:
        return chunk, 0, None
    last = first.start()
    for at in range(len(chunk) - 2, last, -1):
        if chunk[at] == " " and not chunk[at - 1].isspace() and not chunk[at + 1].isspace():
            last = at
            break
    return chunk[: first.start()], _count_after(path, chunk[first.start() : last]), chunk[last:]


def compose(path: str, left: StateMap, right: StateMap) -> StateMap:
    """The state map of two neighbouring chunks read as one."""
    if left[2] is None:
        return left[0] + right[0], right[1], right[2]
    if right[2] is None:
        return left[0], left[1], left[2] + right[0]
    return left[0], left[1] + _count_after(path, left[2] + right[0]) + right[1], right[2]


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", out: str = "n_tokens", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``docs`` with the number of tokens that the library of the file ``tokenizer`` gives each whole text.

    No begin, end or padding tokens are counted, and nothing is truncated.
    Nulls and empty texts have 0 tokens.  Rows are kept as they come; an older
    column named ``out`` is replaced.
    """
    kept = [c for c in docs.columns if c != out]
    count = F.arrow_udf(lambda texts: pa.array(_count(tokenizer, texts), pa.int64()), "bigint")
    long = F.coalesce(F.length(text), F.lit(0)) > chunk_chars
    short = docs.where(~long).select(*kept, count(F.col(text)).alias(out))

    def read(chunks: pa.Array) -> pa.Array:
        maps = [state_map(tokenizer, chunk) for chunk in chunks.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([m[i] for m in maps], t) for i, t in enumerate((pa.string(), pa.int64(), pa.string()))], ["head", "tokens", "tail"])

    def fold(texts: pa.Array) -> pa.Array:
        totals = []
        for maps in texts.to_pylist():
            head, tokens, tail = reduce(lambda a, b: compose(tokenizer, a, b), [(m["head"], m["tokens"], m["tail"]) for m in maps])
            totals.append(int(_count(tokenizer, pa.array([head]))[0]) + tokens + (_count_after(tokenizer, tail) if tail else 0))
        return pa.array(totals, pa.int64())

    places = F.sequence(F.lit(0), F.floor((F.length(text) - 1) / chunk_chars).cast("int"))
    first = F.when(F.col("_at") == 0, F.col("_row"))
    chunks = (
        docs.where(long)
        .withColumn("_text", F.monotonically_increasing_id())
        .select(F.struct(*kept).alias("_row"), "_text", F.explode(places).alias("_at"))
        .select(first.alias("_row"), "_text", "_at", F.substring(F.col(f"_row.{text}"), F.col("_at") * chunk_chars + 1, F.lit(chunk_chars)).alias("_chunk"))
    )
    counted = (
        chunks.repartition("_text", "_at")
        .select("_text", "_row", F.struct("_at", F.arrow_udf(read, _MAP)(F.col("_chunk")).alias("m")).alias("part"))
        .groupBy("_text")
        .agg(F.first("_row", True).alias("_row"), F.sort_array(F.collect_list("part")).alias("parts"))
        .select("_row.*", F.arrow_udf(fold, "bigint")(F.col("parts.m")).alias(out))
    )
    return short.unionByName(counted)
