"""SentencePiece encoding and decoding of whole texts.

The pieces are those that the ``sentencepiece`` library gives for the model.
A best-path search over piece scores gives them only for unigram models.  A
byte-pair model merges neighbours by rank instead, so texts are cut at places
that no merge crosses, the spans between are encoded independently, and their
pieces follow each other in the text's order (see ``spans``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from coldtrace.llm.spans import span_table
from coldtrace.llm.textarrays import text_blocks


def encode(text: Column, model: str) -> Column:
    """The text's piece ids; a null or empty text has none."""

    def run(texts: pa.Array) -> pa.Array:
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for block in text_blocks(texts):
            own, first = span_table(model).encode(block)
            ids.append(own)
            sizes.append(np.diff(first))
        offsets = np.cumsum(np.concatenate(sizes)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids), pa.int32()))

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column, model: str) -> Column:
    """The text of piece ids; null for null.

    It equals the encoded text except where the model itself changes texts: its
    own word mark is read as a space, and characters may be normalized.
    """

    def run(rows: pa.Array) -> pa.Array:
        library = span_table(model).library
        flat, edges = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_pylist()
        known = rows.is_valid().to_pylist()
        # one row's ids at a time become Python integers
        texts = (library.decode(flat[a:b].tolist()) if valid else None for a, b, valid in zip(edges[:-1], edges[1:], known))
        return pa.array(texts, pa.string())

    return F.arrow_udf(run, "string")(ids)
