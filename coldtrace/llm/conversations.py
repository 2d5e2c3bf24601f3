"""Repair of chat conversations whose turns are damaged or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  For each conversation, a dynamic program over its
turns finds the cheapest edits that make it sound.  Its states are the roles that
the repaired conversation may end in.

The edits that lead to a state are a chain of linked nodes, one letter each, whose
beginnings the states share.  Among equally cheap edits the alphabetically least
letters win: binary lifting over hashes of whole prefixes finds where two chains
first differ.  Each state also carries a running digest of the repaired text, so
turns are read once, in order, and none is held back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
WHITE_SPACE = " \t\n\x0b\x0c\r"
_HASH_BASE, _HASH_PRIME = 1_000_003, (1 << 61) - 1
# What a repaired conversation ends in: nothing yet, or a turn of this role.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_BEFORE = {_SYSTEM: (_EMPTY,), _USER: (_EMPTY, _SYSTEM, _ASSISTANT), _ASSISTANT: (_USER,)}
_INITIALS = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_ROLES = {_USER: b"user", _ASSISTANT: b"assistant"}
_LEGAL = {"su", "ua", "au"}
# Letters in a chain before the part that all states share is written out.
_TRIM = 4096

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


class Edit:
    """The last letter of a chain of edits; ``up[k]`` is the node ``2**k`` letters before."""

    __slots__ = ("letter", "depth", "hash", "up")

    def __init__(self, before: Edit | None, letter: str):
        self.letter = letter
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * _HASH_BASE + ord(letter)) % _HASH_PRIME if before else 0
        up = [before] if before else []
        while up and len(up) <= len(up[-1].up):
            up.append(up[-1].up[len(up) - 1])
        self.up = up

    def ancestor(self, depth: int) -> Edit:
        """The node of this chain with ``depth`` letters before it."""
        node = self
        while (rest := node.depth - depth) > 0:
            node = node.up[rest.bit_length() - 1]
        return node


def first_difference(one: Edit, other: Edit) -> tuple[str, str] | None:
    """The letters at the first place where two chains differ; None where one begins with the other."""
    depth = min(one.depth, other.depth)
    one, other = one.ancestor(depth), other.ancestor(depth)
    below = None
    if one.hash != other.hash:
        for k in reversed(range(len(one.up))):
            if k < len(one.up) and one.up[k].hash != other.up[k].hash:
                one, other = one.up[k], other.up[k]
        below = one.letter, other.letter
        one, other = one.up[0], other.up[0]
    # equal hashes are no proof: compare the letters until the chains share a node
    while one is not other:
        if one.letter != other.letter:
            below = one.letter, other.letter
        one, other = one.up[0], other.up[0]
    return below


class Path:
    """The cheapest edits that lead to a state: their cost, their chain, and the digest of the repaired turns."""

    __slots__ = ("cost", "edits", "digest")

    def __init__(self, cost: int, edits: Edit, digest):
        self.cost, self.edits, self.digest = cost, edits, digest

    def beats(self, cost: int, before: Edit, letter: str) -> bool:
        """Whether this path stays the best one beside another with one more letter."""
        if self.cost != cost:
            return self.cost < cost
        differ = first_difference(self.edits, Edit(before, letter))
        return differ is None or differ[0] < differ[1]


def _with_turn(path: Path, state: int, turn: bytes):
    digest = path.digest.copy()
    digest.update(turn if state == _EMPTY else b"\n" + turn)
    return digest


class Repair:
    """Finds the cheapest repair of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.paths: dict[int, Path] = {_EMPTY: Path(0, Edit(None, ""), hashlib.sha256())}
        self.settled: list[str] = []
        self.trim_at = _TRIM
        self._insert()

    def _best(self, options: list[tuple[int, int, str, int, bytes | None]]) -> Path | None:
        """The best of the options (cost, state before, letter, state, turn added)."""
        best = chosen = None
        for option in options:
            cost, before, letter = option[:3]
            edits = self.paths[before].edits
            if best is None or not best.beats(cost, edits, letter):
                best, chosen = Path(cost, Edit(edits, letter), None), option
        if best:
            _, before, _, _, turn = chosen
            path = self.paths[before]
            best.digest = path.digest if turn is None else _with_turn(path, before, turn)
        return best

    def _insert(self) -> None:
        """Consider an empty turn at this place: a user's, then an assistant's."""
        for state in (_USER, _ASSISTANT):
            options = [(self.paths[b].cost + INSERT_COST, b, INSERT, state, _ROLES[state] + b":")
                       for b in _BEFORE[state] if b in self.paths]
            now = self.paths.get(state)
            options = [o for o in options if now is None or not now.beats(o[0], self.paths[o[1]].edits, INSERT)]
            if options:
                self.paths[state] = self._best(options)

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        """Read the next turn; ``must_go`` turns can only be deleted."""
        paths = self.paths
        options: dict[int, list] = {s: [(p.cost + DELETE_COST, s, DELETE, s, None)] for s, p in paths.items()}
        if not must_go:
            body, own = b":" + text.encode("utf-8", "replace"), _INITIALS.get(role[:1])
            for state, befores in _BEFORE.items():
                for before in befores:
                    if before not in paths:
                        continue
                    cost = paths[before].cost + TRUNCATED_COST * truncated
                    if state == own:
                        options.setdefault(state, []).append((cost, before, KEEP, state, role.encode("utf-8", "replace") + body))
                    elif state in _ROLES:
                        options.setdefault(state, []).append((cost + REROLE_COST, before, REROLE, state, _ROLES[state] + body))
        self.paths = {state: self._best(found) for state, found in options.items()}
        self._insert()
        if self.paths[_EMPTY].edits.depth >= self.trim_at:
            self._trim()

    def _trim(self) -> None:
        """Write out the letters that all states share, and link the rest anew."""
        shared = min((path.edits for path in self.paths.values()), key=lambda e: e.depth)
        for path in self.paths.values():
            one = path.edits.ancestor(shared.depth)
            while one is not shared:
                one, shared = one.up[0], shared.up[0]
        chains = [_letters(path.edits, shared) for path in self.paths.values()]
        self.settled.append("".join(_letters(shared, shared.ancestor(0))))
        root, linked = Edit(None, ""), {}
        for path, letters in zip(self.paths.values(), chains):
            path.edits = root
            for letter in letters:
                place = id(path.edits), letter
                if place not in linked:
                    linked[place] = Edit(path.edits, letter)
                path.edits = linked[place]
        self.trim_at = _TRIM + 2 * max(map(len, chains))

    def result(self) -> tuple[int, str, str]:
        """The cost, the edits' letters and the digest of the repaired conversation."""
        best = self.paths[_EMPTY]
        other = self.paths[_ASSISTANT]
        if other.cost < best.cost or other.cost == best.cost and (d := first_difference(other.edits, best.edits)) and d[0] < d[1]:
            best = other
        letters = "".join(_letters(best.edits, best.edits.ancestor(0)))
        return best.cost, "".join(self.settled) + letters, best.digest.hexdigest()


def _letters(edits: Edit, upto: Edit) -> list[str]:
    letters = []
    while edits is not upto:
        letters.append(edits.letter)
        edits = edits.up[0]
    return letters[::-1]


class _Conversation:
    """Counts the faults of one conversation's turns, given in order, and repairs them."""

    def __init__(self, key) -> None:
        self.key, self.repair = key, Repair()
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = self.initial = None

    def add(self, turn: int | None, role: str, text: str, copy: int) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        if self.initial is not None and self.initial + role[:1] not in _LEGAL:
            self.illegal += 1
        self.initial = role[:1]
        words = text.rstrip(WHITE_SPACE)
        blank = not words
        duplicate = not blank and copy > 1
        truncated = not blank and not duplicate and words[-1] not in ".!?"
        self.blank, self.duplicate, self.truncated = self.blank + blank, self.duplicate + duplicate, self.truncated + truncated
        self.repair.add(role, text, blank or duplicate, truncated)

    def row(self) -> tuple:
        cost, audit, digest = self.repair.result()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.key, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, audit, digest


def _repair_sorted(key: str, key_type: pa.DataType):
    """Repair the conversations of sorted rows (key, turn, role, text, copy)."""
    fields = [(key, key_type), *((name, pa.int64()) for name in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(zip(*rows), fields)], [name for name, _ in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for rows in batches:
            for owner, *turn in zip(*(column.to_pylist() for column in rows.columns)):
                if current is None or owner != current.key:
                    if current:
                        done.append(current.row())
                    current = _Conversation(owner)
                current.add(*turn)
            if done:
                yield batch(done)
                done = []
        if current:
            yield batch([current.row()])

    return run


def repair_conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Per conversation of ``turns`` (key, turn, role, text): its faults and its cheapest repair.

    Turns are read in the order of ``turn``, nulls first; equal ones by role, then
    text.  A null role or text counts as one space; rows with a null key form one
    conversation.  A turn's first fault counts: ``blank`` (white space only),
    ``duplicate`` (role and text seen before) or ``truncated`` (no ``.``, ``!`` or
    ``?`` at its end).  ``gaps`` are missing turn numbers, ``illegal`` the turns
    whose role cannot follow the one before.

    Roles are told by their first letter.  Keeping a turn is free, a new role
    (user or assistant) costs 2, an inserted empty turn 2, a deletion 3; blank and
    duplicate turns must be deleted, and a truncated turn that stays costs 1.
    ``audit`` has the first letter of every edit (Keep, Rerole, Delete, Insert), the
    alphabetically least of the cheapest ones; ``repaired_sha256`` is the digest of
    the repaired ``role:text`` lines.
    """
    rows = turns.select(key, "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    in_order = F.col("turn").asc_nulls_first()
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy(key, "role", "text").orderBy(in_order)))
    rows = rows.select(key, F.col("turn").cast("long").alias("turn"), "role", "text", "copy")
    in_turn = rows.repartition(key).sortWithinPartitions(key, in_order, "role", "text", "copy")
    kind = rows.schema[key].dataType
    counts = ", ".join(f"{name} long" for name in COUNTS)
    return in_turn.mapInArrow(_repair_sorted(key, to_arrow_type(kind)), f"`{key}` {kind.simpleString()}, {counts}, audit string, repaired_sha256 string")
