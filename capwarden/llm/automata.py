"""Byte automata compiled from regular expressions by subset construction and minimisation."""

from __future__ import annotations

import re
from itertools import count

ALL = frozenset(range(256))


class _Graph:
    """A nondeterministic automaton: byte sets and free moves between numbered states."""

    def __init__(self):
        self.new = count().__next__
        self.moves: dict[int, list[tuple[frozenset[int], int]]] = {}
        self.free: dict[int, list[int]] = {}

    def add(self, parsed, start: int, backwards: bool, any_case: bool = False) -> int:
        """Adds a parsed expression from ``start`` on; returns the state at its end."""
        for op, arg in reversed(list(parsed)) if backwards else parsed:
            name = str(op)
            if name in ("LITERAL", "NOT_LITERAL", "IN", "ANY"):
                self.moves.setdefault(start, []).append((_bytes(name, arg, any_case), end := self.new()))
            elif name == "SUBPATTERN":
                end = self.add(arg[3], start, backwards, any_case or bool(arg[1] & re.IGNORECASE))
            elif name == "BRANCH":
                end = self.new()
                for choice in arg[1]:
                    self.join(self.add(choice, start, backwards, any_case), end)
            elif name == "MAX_REPEAT":
                least, most, what = arg
                end = start
                for _ in range(least):
                    end = self.add(what, end, backwards, any_case)
                if str(most) == "MAXREPEAT":
                    self.join(end, again := self.new())
                    self.join(self.add(what, again, backwards, any_case), again)
                    end = again
                else:
                    self.join(end, last := self.new())
                    for _ in range(most - least):
                        end = self.add(what, end, backwards, any_case)
                        self.join(end, last)
                    end = last
            else:
                raise ValueError(f"{name} has no place in an automaton")
            start = end
        return start

    def join(self, a: int, b: int) -> None:
        self.free.setdefault(a, []).append(b)

    def closed(self, states) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in self.free.get(todo.pop(), ()):
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)


def _bytes(name: str, arg, any_case: bool) -> frozenset[int]:
    if name == "ANY":
        return ALL - {10}
    parts = arg if name == "IN" else [(name.removeprefix("NOT_"), arg)]
    found: set[int] = set()
    for op, x in parts:
        if str(op) == "CATEGORY":
            raise ValueError("write classes as ranges of bytes")
        if str(op) != "NEGATE":
            found |= {x} if str(op) == "LITERAL" else set(range(x[0], x[1] + 1))
    if any_case:
        found |= {ord(f(chr(b))) for b in found if b < 128 for f in (str.lower, str.upper)}
    return ALL - found if name == "NOT_LITERAL" or str(parts[0][0]) == "NEGATE" else frozenset(found)


def compiled(expressions: list[bytes], backwards: bool = False, anywhere: bool = False) -> list[list]:
    """The start row of the smallest automaton that follows all expressions at once.

    A row has the next row for each byte, and at 256 the tuple of expressions
    (by position) that end there, or None if no match can follow any more.  ``backwards`` reads from a match's last byte to
    its first; ``anywhere`` lets a match begin at every byte, otherwise at the first only.
    """
    graph = _Graph()
    starts, ends = [], {}
    for i, e in enumerate(expressions):
        starts.append(graph.new())
        ends[graph.add(re._parser.parse(e), starts[-1], backwards)] = i
    first = graph.closed(starts)
    alike: dict[tuple, int] = {}
    sets = {chars for moves in graph.moves.values() for chars, _ in moves}
    kinds = [alike.setdefault(tuple(b in s for s in sets), len(alike)) for b in range(256)]
    samples = [kinds.index(k) for k in range(len(alike))]
    numbers, table = {first: 0}, []
    for states in (queue := [first]):
        row = []
        for b in samples:
            reached = graph.closed({to for s in states for chars, to in graph.moves.get(s, ()) if b in chars})
            reached = reached | first if anywhere else reached
            if reached not in numbers:
                numbers[reached] = len(numbers)
                queue.append(reached)
            row.append(numbers[reached])
        table.append(row)
    accepts = [tuple(sorted(ends[s] for s in states if s in ends)) for states in queue]

    group, many = accepts, 0
    while len(set(group)) > many:
        many = len(set(group))
        signs: dict[tuple, int] = {}
        group = [signs.setdefault((group[s], *(group[t] for t in table[s])), len(signs)) for s in range(len(table))]
    rows: dict[int, list] = {g: [] for g in group}
    for s, g in enumerate(group):
        if not rows[g]:
            stuck = not accepts[s] and all(group[t] == g for t in table[s])
            rows[g].extend([rows[group[table[s][k]]] for k in kinds] + [None if stuck else accepts[s]])
    return rows[group[0]]
