"""Deterministic automata over bytes, compiled from regular expressions.

Patterns may use literals, classes, groups, alternatives and repeats.  They are
turned into one automaton by subset construction, and states that no
continuation can tell apart are merged.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from re import _constants as op
from re import _parser as parser

import numpy as np

MAX_STATES = 50_000


class _Graph:
    """Nondeterministic steps: ``step[s]`` holds (bytes, next), ``free[s]`` the states reached without a byte."""

    def __init__(self) -> None:
        self.step: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.step.append([])
        self.free.append([])
        return len(self.step) - 1

    def add(self, items: object, start: int, any_case: bool) -> int:
        """Append a parsed pattern after ``start``; returns its last state."""
        for kind, value in items:
            if kind in (op.LITERAL, op.IN):
                allowed = {value} if kind is op.LITERAL else _members(value)
                if any_case:
                    allowed |= {ord(c) for b in allowed for c in (chr(b).lower(), chr(b).upper()) if len(c) == 1}
                end = self.state()
                self.step[start].append((frozenset(b for b in allowed if b < 128), end))
            elif kind is op.SUBPATTERN:
                end = self.add(value[3], start, any_case or bool(value[1] & re.IGNORECASE))
            elif kind is op.BRANCH:
                end = self.state()
                for choice in value[1]:
                    self.free[self.add(choice, start, any_case)].append(end)
            elif kind is op.MAX_REPEAT:
                low, high, body = value
                for _ in range(low):
                    start = self.add(body, start, any_case)
                end = self.state()
                self.free[start].append(end)
                if high is op.MAXREPEAT:
                    self.free[self.add(body, end, any_case)].append(end)
                else:
                    for _ in range(high - low):
                        start = self.add(body, start, any_case)
                        self.free[start].append(end)
            else:
                raise ValueError(f"patterns may not use {kind}")
            start = end
        return start

    def closure(self, states: set[int]) -> frozenset[int]:
        found, waiting = set(states), list(states)
        while waiting:
            for s in self.free[waiting.pop()]:
                if s not in found:
                    found.add(s)
                    waiting.append(s)
        return frozenset(found)


def _members(parts: Sequence[tuple[object, object]]) -> set[int]:
    found: set[int] = set()
    for kind, value in parts:
        if kind is op.LITERAL:
            found.add(value)
        elif kind is op.RANGE:
            found.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"classes may not use {kind}")
    return found


def compile_patterns(patterns: Sequence[str], search: bool) -> tuple[np.ndarray, np.ndarray]:
    """Transition array ``[state, byte]`` and, per state, a bit for each pattern that ends there.

    State 0 is the start.  With ``search`` a match may begin at every byte;
    without, only at the first, and state 1 is where no match is left.
    """
    graph = _Graph()
    start = graph.state()
    ends = {}
    for i, pattern in enumerate(patterns):
        first = graph.state()
        graph.free[start].append(first)
        ends[graph.add(parser.parse(pattern), first, False)] = 1 << i
    begin = graph.closure({start})
    # Bytes that every step treats alike share one column until the end.
    used = {allowed for steps in graph.step for allowed, _ in steps}
    kinds: dict[tuple[bool, ...], int] = {}
    column = [kinds.setdefault(tuple(b in allowed for allowed in used), len(kinds)) for b in range(256)]
    sample = [column.index(k) for k in range(len(kinds))]

    states = {begin: 0, frozenset(): 1} if not search else {begin: 0}
    order, table = list(states), []
    for current in order:
        row = []
        for byte in sample:
            reached = {after for s in current for allowed, after in graph.step[s] if byte in allowed}
            target = graph.closure(reached) | (begin if search else frozenset())
            if target not in states:
                if len(states) >= MAX_STATES:
                    raise ValueError("the patterns need too many states")
                states[target] = len(states)
                order.append(target)
            row.append(states[target])
        table.append(row)
    accept = np.array([sum(bit for s, bit in ends.items() if s in current) for current in order])
    return _merge(np.array(table), accept, column)


def _merge(table: np.ndarray, accept: np.ndarray, column: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Merge states with equal futures: split classes until no byte tells their members apart."""
    group = np.unique(accept, return_inverse=True)[1]
    while True:
        split = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
        if split.max() == group.max():
            break
        group = split
    first = np.sort(np.unique(group, return_index=True)[1])  # the start stays first
    number = np.empty(len(first), np.int64)
    number[group[first]] = np.arange(len(first))
    return number[group[table[first]]][:, column], accept[first]


def linked_rows(table: np.ndarray, accept: np.ndarray) -> list:
    """The start state as a list of its 256 next states, each such a list; item 256 holds the accept bits."""
    rows: list[list] = [[] for _ in accept]
    for row, following, bits in zip(rows, table.tolist(), accept.tolist(), strict=True):
        row.extend([rows[s] for s in following])
        row.append(bits)
    return rows
