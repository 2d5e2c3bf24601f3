"""Merge tables of byte-level BPE tokenizer files, compiled for fast tokenizing of single spans.

The vocabulary of such a file lists tokens in merge order, so a token's place
is its merge rank.  Many spans are joined by spaces, tokenized in one call,
and told apart by the tokens that begin with a space.  Vocabularies that mark
the end of a word get a marker character after each word for it.
"""

from __future__ import annotations

import json

import numpy as np
import regex
import tiktoken

_MARK = "\ue000"
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeRanks:
    """Tokenizes spans without spaces by the merge ranks of a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        self.suffix = spec["model"].get("end_of_word_suffix") or ""
        special = {token["content"] for token in spec["added_tokens"]}
        mark = _MARK.encode()
        tokens = []
        for token, number in sorted(spec["model"]["vocab"].items(), key=lambda item: item[1]):
            if token not in special:
                ends = bool(self.suffix) and token.endswith(self.suffix)
                stem = token[: len(token) - len(self.suffix)] if ends else token
                tokens.append((bytes(letters[c] for c in stem) + (mark if ends else b""), number))
        if self.suffix:
            # the marker joins a word's last byte before anything else is merged
            first = [(t, n) for t, n in tokens if t.endswith(mark) and len(t) == len(mark) + 1]
            own = {*first} | {(t, n) for t, n in tokens if t == mark[:2]}
            tokens = [(mark[:2], -1), (mark, -1), *first, *[t for t in tokens if t not in own]]
        self.numbers = np.array([number for _, number in tokens], np.int32)
        self.opens = np.array([token.startswith(b" ") for token, _ in tokens])
        pattern = rf"[^\s{_MARK}]+{_MARK}| " if self.suffix else _BYTE_LEVEL
        ranks = {token: rank for rank, (token, _) in enumerate(tokens)}
        self.encoding = tiktoken.Encoding("merge-ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        split = next((p["pattern"]["Regex"] for p in spec["pre_tokenizer"].get("pretokenizers", []) if p["type"] == "Split"), None)
        self.words = regex.compile(split) if split else None
        # Beyond these characters case and composition rules differ between libraries.
        safe = "[\x21-\x7e\xa1-\xac\xae-\xff\n]+" if self.suffix else r"(?s).*\S"
        self.safe = regex.compile(safe)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def fits(self, span: str) -> bool:
        """Whether the span can be tokenized here with the library's result."""
        return bool(self.safe.fullmatch(span)) and not span[0].isspace() and not ("<" in span and self.special and self.special.search(span))

    def tokenize(self, spans: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all spans, each as it stands after a space, and the number of tokens of each."""
        text = " " + " ".join(spans)
        if self.suffix:
            text = self.words.sub(rf"\g<0>{_MARK}", text.lower())
        ranks = np.array(self.encoding.encode_ordinary(text), np.int64)
        begins = np.flatnonzero(self.opens[ranks])
        sizes = np.diff(np.append(begins, len(ranks)))
        if self.suffix:  # here the space is a token of its own, and not one of the text's
            sizes, ranks = sizes - 1, np.delete(ranks, begins)
        return self.numbers[ranks], sizes
