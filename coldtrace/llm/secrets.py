"""Secrets in texts: passwords, access keys, tokens and long hexadecimal strings.

All rules are compiled to one deterministic automaton, which reads each text once
and tells where matches can begin (``coldtrace.llm.automata``).  Only there does a
rule's own expression measure the match.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from coldtrace.llm.automata import MatchStarts

SPANS = "array<struct<kind:string,start:long,end:long>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class SecretRule:
    """A pattern over bytes; matches whose group (the whole match without one) is shorter than ``shortest`` don't count."""

    kind: str
    pattern: str
    shortest: int = 1


BASE_RULES = (
    SecretRule("assign", "(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", 12),
    SecretRule("access", "AKIA[A-Z0-9]+", 18),
    # with the length in the pattern, the short runs found in ordinary words never leave the automaton
    SecretRule("hex", "[0-9a-f]{16,}"),
)
RULES = BASE_RULES + (
    SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", "gh[oprsu]_[A-Za-z0-9]+", 40),
    SecretRule("slack", "xox[abeoprs]-[A-Za-z0-9-]+", 20),
    SecretRule("google", "AIza[A-Za-z0-9_-]+", 39),
    SecretRule("jwt", "eyJ[A-Za-z0-9_-]+[.]eyJ[A-Za-z0-9_-]+[.][A-Za-z0-9_-]+"),
    SecretRule("url_login", "://[A-Za-z0-9._~%-]+:([A-Za-z0-9._~%!$&*+=-]+)@", 6),
)


class SecretScanner:
    """Finds the matches of all rules in a text."""

    def __init__(self, rules: tuple[SecretRule, ...] = RULES):
        self.rules = rules
        self.starts = MatchStarts([rule.pattern for rule in rules])
        self.patterns = [re.compile(rule.pattern.encode()) for rule in rules]

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule, end) of every secret, in that order; offsets count code points."""
        found = self.starts.find(data)
        if found is None:
            return []
        spans = []
        for number, (rule, pattern, starts) in enumerate(zip(self.rules, self.patterns, found)):
            at = 0
            while at < len(starts):
                match = pattern.match(data, starts[at])
                if len(match[match.lastindex or 0]) >= rule.shortest:
                    spans.append((match.start(), number, match.end()))
                # a match that is too short also covers its text
                at = np.searchsorted(starts, match.end())
        if spans and not data.isascii():
            chars = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
            spans = [(int(np.searchsorted(chars, a)), rule, int(np.searchsorted(chars, b))) for a, rule, b in spans]
        return sorted(spans)


def secret_spans(text: Column, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """The secrets in a text as (kind, start, end), by start, then in the order of ``rules``.

    A rule's matches are the leftmost ones that don't overlap; those of different
    rules may.  ``start`` and ``end`` (exclusive) count code points.  A null or
    empty text has none.
    """
    scanner = SecretScanner(rules)

    def scan(texts: pa.Array) -> pa.Array:
        rows = pc.fill_null(texts.cast(pa.large_binary()), b"").to_pylist()
        found = [[{"kind": rules[r].kind, "start": a, "end": b} for a, r, b in scanner.scan(row)] for row in rows]
        return pa.array(found, _ARROW_SPANS)

    return F.arrow_udf(scan, SPANS)(text)
