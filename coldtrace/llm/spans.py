"""Tokenizing whole Arrow columns through a compiled table of spans.

No token crosses a single space between two characters that aren't white
space: what follows is tokenized alike whatever stood before.  Texts are cut
there.  Every distinct span is tokenized once by the tokenizer's own library,
and its tokens are then looked up, many spans at a time.  A text with other
white space around a space goes to the library whole.  So the ids are always
those that the library gives for the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np

from coldtrace.llm.bpe_ranks import MergeRanks
from coldtrace.llm.textarrays import TextBlock, hash_spans

# The table starts anew beyond so many spans or tokens, which bounds its memory.
TABLE_SPANS, TABLE_TOKENS = 1_000_000, 6_000_000
_NOT_FIRST = np.uint64(0x5851F42D4C957F2D)


def _is_space(char: str) -> bool:
    """White space, or the sign that sentencepiece writes for a space."""
    return char.isspace() or char == "\u2581"


class Library:
    """A tokenizer file read by its own library, and how it treats white space.

    ``lead`` is what stands before a span that follows a space; ``spaces_count``
    tells whether further white space gives tokens.
    """

    def __init__(self, path: str):
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            # sentencepiece puts a space before every text by itself
            self.lead, self.spaces_count, self.decode = "", True, model.decode
            self.ranks = None
            self.tokenize: Callable[[list[str]], list[list[int]]] = lambda texts: model.encode(texts, num_threads=1)
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenize = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        self.decode = tokenizer.decode_batch
        self.spaces_count = bool(self.tokenize([" "])[0])
        self.lead = " " if self.spaces_count else ""
        self.ranks = MergeRanks(path)


class SpanTable:
    """Looks up the tokens of spans by their hash; unknown spans are tokenized first."""

    def __init__(self, path: str):
        self.library = Library(path)
        self._clear()

    def _clear(self) -> None:
        self.keys, self.first = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sizes, self.tokens = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, spans: list[str], leads: np.ndarray) -> None:
        """Add spans in key order; size -1 marks those that only a whole text shows how to tokenize."""
        edge = np.array([self.library.spaces_count and (_is_space(span[0]) or _is_space(span[-1])) for span in spans], bool)
        ranks = self.library.ranks
        fast = np.array([ranks is not None and bool(lead) and ranks.fits(span) for span, lead in zip(spans, leads)], bool)
        sizes, tokens = np.zeros(len(spans), np.int64), []
        if fast.any():
            ids, sizes[fast] = ranks.tokenize([span for span, own in zip(spans, fast) if own])
            tokens.append(ids)
        slow = [self.library.lead + span if lead else span for span, lead, own in zip(spans, leads, fast) if not own]
        found = self.library.tokenize(slow) if slow else []
        sizes[~fast] = [len(ids) for ids in found]
        tokens.append(np.fromiter((i for ids in found for i in ids), np.int32))
        tokens, order = np.concatenate(tokens), np.argsort(~fast, kind="stable")
        first = np.empty(len(spans), np.int64)
        first[order] = len(self.tokens) + np.cumsum(sizes[order]) - sizes[order]
        places = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, places, keys)
        self.first = np.insert(self.first, places, first)
        self.sizes = np.insert(self.sizes, places, np.where(edge, -1, sizes))
        self.tokens = np.concatenate((self.tokens, tokens))

    def _look_up(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each span's place in the table, the rows' first spans, and the rows that the library must read whole."""
        starts, ends, row_spans = block.runs(block.data != 0x20)
        hashes = hash_spans(block.data, starts, ends)
        leads = np.ones(len(starts), bool)
        if self.library.lead:
            leads[row_spans[:-1][np.diff(row_spans) > 0]] = False
            hashes[leads] ^= _NOT_FIRST
        distinct, example, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > TABLE_SPANS or len(self.tokens) > TABLE_TOKENS:
            self._clear()
        known = np.zeros(len(distinct), bool)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, distinct), len(self.keys) - 1)
            known = self.keys[at] == distinct
        if not known.all():
            fresh = example[~known]
            raw = block.data.tobytes()
            self._learn(distinct[~known], [raw[starts[i] : ends[i]].decode("utf-8", "replace") for i in fresh], leads[fresh])
        places = np.searchsorted(self.keys, distinct)[inverse] if len(distinct) else np.zeros(0, np.int64)
        odd = np.zeros(block.rows, bool)
        if self.library.spaces_count:
            # all spaces of a row are single ones between its spans
            spaces = np.diff(block.offsets) - np.diff(np.concatenate(([0], np.cumsum(ends - starts)))[row_spans])
            odd = spaces != np.maximum(np.diff(row_spans) - 1, 0)
            edge = np.concatenate(([0], np.cumsum(self.sizes[places] < 0)))
            odd |= edge[row_spans[1:]] > edge[row_spans[:-1]]
        return places, row_spans, odd

    def _whole(self, block: TextBlock, rows: np.ndarray) -> list[list[int]]:
        texts = [block.data[block.offsets[i] : block.offsets[i + 1]].tobytes().decode("utf-8", "replace") for i in rows]
        return self.library.tokenize(texts) if texts else []

    def count(self, block: TextBlock) -> np.ndarray:
        """The number of tokens of each row."""
        places, row_spans, odd = self._look_up(block)
        sums = np.concatenate(([0], np.cumsum(self.sizes[places])))
        counts = sums[row_spans[1:]] - sums[row_spans[:-1]]
        whole = np.flatnonzero(odd)
        counts[whole] = [len(ids) for ids in self._whole(block, whole)]
        return counts

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """All rows' token ids in one array, and where each row begins (one entry more than rows)."""
        places, row_spans, odd = self._look_up(block)
        sizes = np.maximum(self.sizes[places], 0)
        upto = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.tokens[np.arange(upto[-1]) + np.repeat(self.first[places] - upto[:-1], sizes)]
        first = upto[row_spans]
        whole = np.flatnonzero(odd)
        if len(whole):
            rows = np.split(ids, first[1:-1])
            for row, found in zip(whole, self._whole(block, whole)):
                rows[row] = np.array(found, np.int32)
            ids, first = np.concatenate(rows), np.concatenate(([0], np.cumsum([len(r) for r in rows])))
        return ids, first


_TABLES: dict[str, SpanTable] = {}


def span_table(path: str) -> SpanTable:
    """This process's table for a tokenizer file."""
    if path not in _TABLES:
        _TABLES[path] = SpanTable(path)
    return _TABLES[path]
