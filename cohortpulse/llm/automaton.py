"""One deterministic automaton for many byte patterns.

Patterns are compiled together: to a nondeterministic automaton, by subset
construction to a deterministic one, then to the smallest equivalent one,
kept as a flat transition array.  Patterns are read from right to left, so a
single backward pass over a text marks every position where a match of any
pattern begins.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

SEPARATOR = 0xFF  # never part of UTF-8, so no match crosses it
WARM_UP = 32
LANE_BYTES = 1024


class _Graph:
    """States joined by byte sets (``steps``) and by empty moves (``free``)."""

    def __init__(self) -> None:
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, parts: Sequence, start: int, fold: bool = False) -> int:
        """Append a parsed pattern, last part first, and return its end state."""
        for kind, value in reversed(list(parts)):
            kind = str(kind)
            if kind in ("LITERAL", "IN"):
                end = self.state()
                self.steps[start].append((_byte_set(kind, value, fold), end))
            elif kind == "SUBPATTERN":
                _, added, _, inner = value
                end = self.add(inner, start, fold or bool(added & re.IGNORECASE))
            elif kind == "BRANCH":
                end = self.state()
                for option in value[1]:
                    self.free[self.add(option, start, fold)].append(end)
            elif kind == "MAX_REPEAT":
                end = self._repeat(*value, start, fold)
            else:
                raise ValueError(f"unsupported part of a pattern: {kind}")
            start = end
        return start

    def _repeat(self, least: int, most: int, inner: Sequence, start: int, fold: bool) -> int:
        for _ in range(least):
            start = self.add(inner, start, fold)
        if str(most) == "MAXREPEAT":
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(inner, loop, fold)].append(loop)
            return loop
        end = self.state()
        self.free[start].append(end)
        for _ in range(most - least):
            start = self.add(inner, start, fold)
            self.free[start].append(end)
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for other in self.free[todo.pop()]:
                if other not in seen:
                    seen.add(other)
                    todo.append(other)
        return frozenset(seen)


def _byte_set(kind: str, value: object, fold: bool) -> frozenset[int]:
    if kind == "LITERAL":
        found = {value}
    else:
        found = set()
        for part, item in value:
            if str(part) == "LITERAL":
                found.add(item)
            elif str(part) == "RANGE":
                found.update(range(item[0], item[1] + 1))
            else:
                raise ValueError(f"unsupported part of a character class: {part}")
    if fold:
        found |= {ord(x) for byte in found for x in (chr(byte).lower(), chr(byte).upper())}
    if max(found) >= 0x80:
        raise ValueError("patterns are limited to ASCII characters")
    return frozenset(found)


@dataclass(frozen=True)
class StartFinder:
    """Transition arrays; states from ``first_hit`` on mark the start of a match.

    ``moves[state + code]`` is the next state, where states are multiples of
    the number of byte codes; ``hits[state // codes]`` has bit r set if a match
    of pattern r starts at the byte just read.
    """

    codes: np.ndarray
    moves: np.ndarray
    hits: np.ndarray
    first_hit: int

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions (ascending) in ``data`` where matches start, and their pattern bits.

        ``offsets`` are the bounds of the texts in ``data``.  The bytes are cut
        into lanes that advance together.  A lane starts in the state reached
        over the bytes just before it; a lane whose start proves wrong, because
        a long run reaches across it, is read again.
        """
        size = len(data) + len(offsets) - 1
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        stream = np.full(-(-size // LANE_BYTES) * LANE_BYTES, self.codes[SEPARATOR], np.uint8)
        places = np.arange(len(data)) + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        stream[places] = self.codes[data]
        steps = np.ascontiguousarray(stream[::-1].reshape(-1, LANE_BYTES).T)
        lanes = steps.shape[1]

        entry = np.zeros(lanes, np.int32)
        for codes in steps[-WARM_UP:]:
            entry[1:] = self.moves[entry[1:] + codes[:-1]]
        leave, todo = np.zeros(lanes, np.int32), np.arange(lanes)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        while todo.size:
            found = [(lane[keep], where[keep], state[keep]) for lane, where, state in found
                     for keep in [~np.isin(lane, todo)]]
            states = entry[todo]
            for step, codes in enumerate(steps if todo.size == lanes else steps[:, todo]):
                states = self.moves[states + codes]
                hit = states >= self.first_hit
                if hit.any():
                    lane = todo[hit]
                    found.append((lane, lane * LANE_BYTES + step, states[hit]))
            leave[todo] = states
            before = np.concatenate([entry[:1], leave[:-1]])
            todo = np.flatnonzero(before != entry)
            entry = before
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        where = len(stream) - 1 - np.concatenate([x[1] for x in found])
        bits = self.hits[np.concatenate([x[2] for x in found]) // self.width]
        order = np.argsort(where)
        return np.searchsorted(places, where[order]), bits[order]

    @property
    def width(self) -> int:
        return int(self.codes.max()) + 1


def compile_starts(patterns: Sequence[str]) -> StartFinder:
    """Compile patterns into one smallest deterministic automaton."""
    graph, root = _Graph(), 0
    graph.state()
    ends = []
    for pattern in patterns:
        first = graph.state()
        graph.free[root].append(first)
        ends.append(graph.add(re._parser.parse(pattern), first))

    sets = {bytes_ for steps in graph.steps for bytes_, _ in steps}
    kinds: dict[tuple[bool, ...], int] = {}
    codes = np.array([kinds.setdefault(tuple(byte in x for x in sets), len(kinds)) for byte in range(256)], np.uint8)
    samples = [int(np.flatnonzero(codes == code)[0]) for code in range(len(kinds))]

    known = {graph.closure({root}): 0}
    rows, todo = [], list(known)
    for current in todo:
        row = []
        for byte in samples:
            reached = graph.closure({root} | {end for x in current for bytes_, end in graph.steps[x] if byte in bytes_})
            if reached not in known:
                known[reached] = len(known)
                todo.append(reached)
            row.append(known[reached])
        rows.append(row)
    moves = np.array(rows)
    hits = np.array([sum(1 << rule for rule, end in enumerate(ends) if end in states) for states in known])
    return _smallest(codes, moves, hits)


def _smallest(codes: np.ndarray, moves: np.ndarray, hits: np.ndarray) -> StartFinder:
    """Merge states that no further input can tell apart; states without a hit come first."""
    groups = np.unique(hits, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([groups, groups[moves]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == groups.max():
            break
        groups = finer
    members = np.unique(groups, return_index=True)[1]
    order = sorted(range(len(members)), key=lambda g: (hits[members[g]] > 0, g != groups[0]))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    kept = members[order]
    width = moves.shape[1]
    return StartFinder(codes, (rank[groups[moves[kept]]] * width).astype(np.int32).ravel(), hits[kept],
                       int((hits[kept] == 0).sum()) * width)
