"""Secret scans against plain regular expressions.  All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from coldtrace.llm import secrets
from coldtrace.llm.automata import MatchStarts

PARTS = ["password", "TOKEN", "token=", "api_key", ":", "=", "'", '"', " ", "AKIA", "ABCDEF0123456789", "deadbeef", "0123", "é", "x",
         "\n", "==", "eyJabc.", "ghp_" + "a1" * 20, "://user:pw12345@host", "AIza" + "b-" * 18, "xoxb-" + "1a" * 9, "-----BEGIN PRIVATE KEY-----"]


def by_regex(text: str) -> list[tuple[int, int, int]]:
    data, found = text.encode(), []
    for number, rule in enumerate(secrets.RULES):
        for match in re.finditer(rule.pattern.encode(), data):
            if len(match[match.lastindex or 0]) >= rule.shortest:
                found.append((len(data[: match.start()].decode()), number, len(data[: match.end()].decode())))
    return sorted(found)


def test_spans_equal_those_of_each_regex():
    rng, scanner = random.Random(5), secrets.SecretScanner()
    for _ in range(3000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 14)))
        assert scanner.scan(text.encode()) == by_regex(text), text


def test_a_match_that_is_too_short_hides_what_it_covers():
    # the first match takes "password" for a short value, so nothing is left to name the second one
    assert secrets.SecretScanner().scan(b"token=password: abcdefghijklmnop") == []
    assert [s[1] for s in secrets.SecretScanner().scan(b"token= password: abcdefghijklmnop")] == []
    assert [s[1] for s in secrets.SecretScanner().scan(b"token=, password: abcdefghijklmnop")] == [0]


def test_repeats_and_groups_compile():
    starts = MatchStarts(["a{2,3}b", "(?i:x|yz)+[0-9-]", "c?d\\+"])
    found = starts.find(b"aaaab XyZ- cd+ d+")
    assert [f.tolist() for f in found] == [[1, 2], [6, 7], [11, 12, 15]]
    assert starts.find(b"nothing") is None


def test_odd_rows_and_long_texts(spark):
    texts = [None, "", "none", "f" * 100_000, "é password = 'abcdefghijkl'", "é password = 'abcdefghijkl'"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r.id: [tuple(s) for s in r.found] for r in rows.select("id", secrets.secret_spans(F.col("text")).alias("found")).collect()}
    assert got == {0: [], 1: [], 2: [], 3: [("hex", 0, 100_000)], 4: [("assign", 2, 26)], 5: [("assign", 2, 26)]}
    assert rows.limit(0).select(secrets.secret_spans(F.col("text"))).count() == 0
