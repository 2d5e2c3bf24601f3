"""Phrase mining against counts in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from coldtrace.llm.phrases import PhraseTrie, collocations


def counted(rows: list[tuple], least: int, best: int) -> list[tuple]:
    """The phrases of each language, from a count of all phrases."""
    counts: dict[str, Counter] = {}
    for _, text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = tuple(re.findall("[^ \t]+", piece))
            own.update(words[i : i + size] for size in range(1, 5) for i in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        total = sum(n for phrase, n in own.items() if len(phrase) == 1)
        frequent = {phrase: n for phrase, n in own.items() if len(phrase) > 1 and n >= least}
        parts = {phrase[i : i + size] for phrase, n in frequent.items() for size in range(2, len(phrase))
                 for i in range(len(phrase) - size + 1) if 100 * n >= 80 * own[phrase[i : i + size]]}
        ranked = []
        for phrase, a in frequent.items():
            if phrase not in parts:
                score, k = min((2_000_000 * a // (own[phrase[:k]] + own[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        found += [(lang, rank, text.decode(), -a, left, right, total, -score)
                  for rank, (score, a, text, left, right) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(found)


def test_phrases_equal_a_plain_count(spark):
    rng = random.Random(3)
    words = ["new", "York", "city", "of", "the", "the", "élan", "in", "a-b", "x"]
    rows = [(i, " ".join(rng.choice(words) + rng.choice(["", "", "", ",", ".\n", " \t"]) for _ in range(rng.randint(0, 60))),
             rng.choice(["en", "de", None])) for i in range(80)]
    rows += [(90, None, "en"), (91, "", "fr"), (92, "w " * 5000, "en"), (93, "only one", "es"), *[(94, "in the new York city", "de")] * 12]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, n int").repartition(3)
    got = sorted(map(tuple, collocations(docs, least_count=8, best=40).collect()))
    assert got == counted(rows, 8, 40)
    assert len({row[0] for row in got}) == 3
    assert collocations(docs.limit(0)).count() == 0


def test_bursting_and_spilling_lose_no_count():
    rng = np.random.default_rng(4)
    phrases = rng.integers(1, 4, (2000, 3)).astype(">u8")
    phrases[:1000, 0] += np.uint64(1 << 60)
    trie, total = PhraseTrie(3, room=10, table=2), Counter()
    for begin in range(0, len(phrases), 100):
        trie.add(phrases[begin : begin + 100])
        keep = begin // 100 % 3 * 5
        run, counts = trie.spill(keep)
        assert run == sorted(run) and trie.size <= keep
        total.update(dict(zip(run, counts)))
    total.update(dict(zip(*trie.spill(0))))
    assert total == Counter(row.tobytes() for row in phrases) and len(trie.tables) > 256
