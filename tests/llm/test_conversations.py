"""Conversation repair against all possible edits.  The damaged chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from coldtrace.llm import conversations
from coldtrace.llm.conversations import Repair, repair_conversations

INSERTED = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]


def all_edits(turns: list[tuple]) -> tuple[int, str, str]:
    """The cheapest repair by trying every edit of every turn, and every insertion around them."""
    best = None
    choices = []
    for role, text, must_go, truncated in turns:
        stay = [("K", role, 0), ("R", "user", 2), ("R", "assistant", 2)]
        choices.append([("D", None, 3)] + [(letter, (r, text), cost + truncated) for letter, r, cost in stay if not must_go])
    for edits in product(*choices):
        for gaps in product(INSERTED, repeat=len(turns) + 1):
            letters, cost, lines = "", 0, []
            for gap, edit in zip(gaps, [*edits, None]):
                letters, cost, lines = letters + "I" * len(gap), cost + 2 * len(gap), lines + [(r, "") for r in gap]
                if edit:
                    letters, cost, lines = letters + edit[0], cost + edit[2], lines + ([edit[1]] if edit[1] else [])
            if re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in lines)) and (best is None or (cost, letters) < best[:2]):
                best = cost, letters, hashlib.sha256("\n".join(map(":".join, lines)).encode()).hexdigest()
    return best


def random_turns(rng: random.Random, size: int) -> list[tuple]:
    roles = ["user", "assistant", "user", "assistant", "system", " ", "tool"]
    return [(rng.choice(roles), rng.choice("abc"), rng.random() < 0.15, rng.random() < 0.3) for _ in range(size)]


def repaired(turns: list[tuple]) -> tuple[int, str, str]:
    repair = Repair()
    for turn in turns:
        repair.add(*turn)
    return repair.result()


def test_repair_is_the_best_of_all_edits():
    rng = random.Random(11)
    for size in [0, 1, 1, 1, *[2] * 30, *[3] * 12]:
        turns = random_turns(rng, size)
        assert repaired(turns) == all_edits(turns), turns


def test_writing_out_shared_letters_changes_nothing(monkeypatch):
    rng = random.Random(12)
    cases = [random_turns(rng, size) for size in (5, 40, 300, 1000)]
    whole = [repaired(turns) for turns in cases]
    monkeypatch.setattr(conversations, "_TRIM", 3)
    assert [repaired(turns) for turns in cases] == whole


def test_equal_hashes_are_verified(monkeypatch):
    rng = random.Random(13)
    cases = [random_turns(rng, 60) for _ in range(20)]
    right = [repaired(turns) for turns in cases]
    # with so small a hash, different beginnings clash all the time
    monkeypatch.setattr(conversations, "_HASH_PRIME", 3)
    assert [repaired(turns) for turns in cases] == right


def test_faults_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 4, "user", "Hello."), (1, 5, "assistant", "And the"),
        (2, None, None, None), (2, None, "user", "Why?"),
        (3, 7, "user", " \t\n"),
        (None, 0, "user", "Who?"), (None, 1, "assistant", "Me."),
    ]
    turns = spark.createDataFrame([(*r, "old") for r in rows], "conv_id long, turn int, role string, text string, cost string").repartition(3)
    got = {r.conv_id: tuple(r)[1:8] for r in repair_conversations(turns).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {
        1: (2, 0, 1, 1, 0, 6, "KKDD"),
        2: (0, 1, 0, 0, 1, 5, "DKI"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    assert repair_conversations(turns.limit(0)).count() == 0
