"""One deterministic automaton for many byte patterns.

Patterns are regular expressions of literals, ``[...]`` classes, groups,
``(?i:...)``, ``|`` and the repeats ``? * + {m} {m,} {m,n}``.  All of them are
compiled together, to be read from the end of a text to its beginning: after each
byte, the state names the patterns that match some text starting at that byte.
So one pass finds where every match of every pattern can begin.
"""

from __future__ import annotations

import numpy as np

_REPEATS = {"?": (0, 1), "*": (0, None), "+": (1, None)}


class _Parser:
    """Reads a pattern into nested tuples ``(kind, ...)``."""

    def __init__(self, pattern: str):
        self.pattern, self.at = pattern, 0

    def _peek(self) -> str:
        return self.pattern[self.at : self.at + 1]

    def _take(self) -> str:
        self.at += 1
        return self.pattern[self.at - 1]

    def alternatives(self, any_case: bool = False) -> tuple:
        options = [self._sequence(any_case)]
        while self._peek() == "|":
            self._take()
            options.append(self._sequence(any_case))
        return ("any", options)

    def _sequence(self, any_case: bool) -> tuple:
        items = []
        while self._peek() not in ("", "|", ")"):
            items.append(self._repeated(self._item(any_case)))
        return ("all", items)

    def _item(self, any_case: bool) -> tuple:
        c = self._take()
        if c == "(":
            if inner := self.pattern.startswith("?i:", self.at):
                self.at += 3
            group = self.alternatives(any_case or inner)
            self._take()
            return group
        chars = self._char_class() if c == "[" else {self._take() if c == "\\" else c}
        return ("byte", frozenset(ord(v) for x in chars for v in ((x.lower(), x.upper()) if any_case else x)))

    def _char_class(self) -> set[str]:
        chars: set[str] = set()
        while (c := self._take()) != "]":
            if self._peek() == "-" and self.pattern[self.at + 1] != "]":
                self._take()
                chars |= {chr(i) for i in range(ord(c), ord(self._take()) + 1)}
            else:
                chars.add(c)
        return chars

    def _repeated(self, item: tuple) -> tuple:
        if self._peek() in _REPEATS and self._peek():
            return ("repeat", item, *_REPEATS[self._take()])
        if self._peek() == "{":
            close = self.pattern.index("}", self.at)
            low, comma, high = self.pattern[self.at + 1 : close].partition(",")
            self.at = close + 1
            return ("repeat", item, int(low), (int(high) if high else None) if comma else int(low))
        return item


class _Steps:
    """A nondeterministic automaton that reads patterns backwards; a step is (bytes, next) or (None, several next)."""

    def __init__(self) -> None:
        self.steps: list[tuple] = []

    def add(self, *step) -> int:
        self.steps.append(step)
        return len(self.steps) - 1

    def build(self, node: tuple, after: int) -> int:
        """The step to begin with so that ``node`` is read and ``after`` follows."""
        kind, inner, *limits = node
        if kind == "byte":
            return self.add(inner, after)
        if kind == "any":
            return self.add(None, [self.build(option, after) for option in inner])
        if kind == "all":
            for item in inner:
                after = self.build(item, after)
            return after
        low, high = limits
        if high is None:
            loop = self.add(None, [after])
            self.steps[loop][1].append(self.build(inner, loop))
            after = loop
        for _ in range((high or low) - low):
            after = self.add(None, [after, self.build(inner, after)])
        for _ in range(low):
            after = self.build(inner, after)
        return after

    def reach(self, begin: set[int]) -> frozenset[int]:
        """The reading steps, and ends, that are reached from ``begin`` without a byte."""
        found, todo = set(), list(begin)
        while todo:
            if (step := todo.pop()) not in found:
                found.add(step)
                if self.steps[step][0] is None:
                    todo += self.steps[step][1]
        return frozenset(s for s in found if self.steps[s][0] is not None)


def _minimal(moves: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The class of each state, equal for states that no text tells apart."""
    groups, count = np.unique(marks, return_inverse=True)[1], 0
    while groups.max() + 1 > count:
        count = groups.max() + 1
        groups = np.unique(np.column_stack((groups, groups[moves])), axis=0, return_inverse=True)[1].reshape(-1)
    return groups


class MatchStarts:
    """Finds where matches of any of ``patterns`` begin, none of which may match the empty text."""

    def __init__(self, patterns: list[str]):
        machine = _Steps()
        ends = [machine.add(frozenset(), -1) for _ in patterns]
        begin = machine.reach({machine.build(_Parser(p).alternatives(), end) for p, end in zip(patterns, ends)})
        sets = {step[0] for step in machine.steps if step[0]}
        member = np.array([[b in chars for chars in sets] for b in range(256)])
        _, example, classes = np.unique(member, axis=0, return_index=True, return_inverse=True)
        self.classes = classes.reshape(-1).astype(np.uint8).tobytes()

        states, moves = {begin: 0}, []
        for state in (order := [begin]):
            row = []
            for byte in example.tolist():
                after = machine.reach({machine.steps[s][1] for s in state if byte in machine.steps[s][0]}) | begin
                if after not in states:
                    states[after] = len(states)
                    order.append(after)
                row.append(states[after])
            moves.append(row)
        begins = [tuple(i for i, end in enumerate(ends) if end in state) for state in order]
        kinds = sorted(set(begins))
        marks = np.array([kinds.index(b) for b in begins])
        groups = _minimal(np.array(moves), marks)
        first = np.unique(groups, return_index=True)[1]
        # states in which no pattern begins come first, so one comparison tells them from the others
        first = first[np.argsort(marks[first], kind="stable")]
        place = np.argsort(groups[first])
        self.moves, self.begin = place[groups[np.array(moves)[first]]].tolist(), int(place[groups[0]])
        self.quiet = int((marks[first] == 0).sum())
        self.begins = np.array([[i in kinds[mark] for mark in marks[first]] for i in range(len(patterns))])

    def find(self, data: bytes) -> list[np.ndarray] | None:
        """For each pattern, the ascending offsets at which a match begins; None if there is none at all."""
        moves, state, quiet, places, states = self.moves, self.begin, self.quiet, [], []
        backwards = iter(data.translate(self.classes)[::-1])
        for byte_class in backwards:
            state = moves[state][byte_class]
            if state >= quiet:
                # as many bytes are left as stand before this one
                places.append(backwards.__length_hint__())
                states.append(state)
        if not places:
            return None
        offsets = np.array(places[::-1])
        return [offsets[begins[states[::-1]]] for begins in self.begins]
