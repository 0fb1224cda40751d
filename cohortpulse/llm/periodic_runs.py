"""Stretches of a text in which the same words come round again and again.

A run has a period: each word equals the one that many places before.  Runs
are found by a suffix automaton that grows word by word.  Its states, joined by
their suffix links, form a tree, and each state knows where its strings
occurred last.  A new word makes all states from its own up to the root end here;
a link-cut tree recolours them piece by piece, each piece being states of one last
occurrence.  If that lies no further back than the longest string of the
piece, the string follows upon itself: a square, whose period is that distance.
The squares of one period and start make up a run.

A run repeats six words in a row at least, so the automaton reads only the
stretches of a text in which every word belongs to six that occur there twice.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortpulse.llm.arrow import text_slices

LEAST_WORDS = 12
_REPEATED = LEAST_WORDS // 2
RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def word_runs(words: Sequence[int], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of ``least`` or more words, by start and period.

    State 0 is none and state 1 the empty string.  ``left``, ``right`` and ``up`` hold the
    link-cut tree, in which ``left`` leads to shorter strings; the top state of each
    piece has its colour, the place of the last occurrence.
    """
    steps: list[dict[int, int]] = [{}, {}]
    link, size = [0, 0], [0, 0]
    left, right, up, colour = [-1, 0], [-1, 0], [0, 0], [-1, -1]

    def new_state(length: int, moves: dict[int, int], suffix: int) -> int:
        for column, value in ((steps, moves), (link, suffix), (size, length), (left, 0), (right, 0), (up, 0), (colour, -1)):
            column.append(value)
        return len(size) - 1

    def lift(x: int) -> None:
        """Move ``x`` one place up within its piece."""
        y = up[x]
        z = up[y]
        if left[z] == y:
            left[z] = x
        elif right[z] == y:
            right[z] = x
        else:
            colour[x] = colour[y]
        if left[y] == x:
            inner = left[y] = right[x]
            right[x] = y
        else:
            inner = right[y] = left[x]
            left[x] = y
        if inner:
            up[inner] = y
        up[y], up[x] = x, z

    def to_top(x: int) -> None:
        """Make ``x`` the top state of its piece."""
        while left[y := up[x]] == x or right[y] == x:
            z = up[y]
            if left[z] == y:
                lift(y if left[y] == x else x)
            elif right[z] == y:
                lift(y if right[y] == x else x)
            lift(x)

    ends: dict[tuple[int, int], int] = {}
    last = 1
    for place, word in enumerate(words):
        state, shorter = new_state(size[last] + 1, {}, 1), last
        while shorter and word not in steps[shorter]:
            steps[shorter][word] = state
            shorter = link[shorter]
        if shorter:
            known = steps[shorter][word]
            if size[known] > size[shorter] + 1:
                split = new_state(size[shorter] + 1, dict(steps[known]), link[known])
                while shorter and steps[shorter].get(word) == known:
                    steps[shorter][word] = split
                    shorter = link[shorter]
                link[known] = split
                # The new state has occurred where the known one has, so it joins its piece.
                to_top(known)
                if left[known]:
                    up[left[known]] = split
                left[split], left[known], up[split] = left[known], split, known
                known = split
            link[state] = known
        up[state] = link[state]
        last = x = state
        below = 0
        while x:
            to_top(x)
            period = place - colour[x]
            if colour[x] >= 0 and period <= size[x]:
                ends[place - period - size[x] + 1, period] = place
            if right[x]:
                colour[right[x]] = colour[x]
            right[x] = below
            below, x = x, up[x]
        colour[below] = place
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items() if end - start + 1 >= least)


def repetitive_stretches(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int]]:
    """First and past-last places of the stretches that can hold a run.

    ``words`` are the numbers of all words of some texts, ``text`` the number of
    each word's text.  Whatever stretches remain are searched again on their own.
    """
    random = np.random.default_rng(12).integers(1, 1 << 62, _REPEATED + 1, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    count = len(words) - _REPEATED + 1
    if count < 2:
        return []
    with np.errstate(over="ignore"):
        hashes = sum(words[i:count + i].astype(np.uint64) * random[i] for i in range(_REPEATED))
        hashes ^= hashes >> np.uint64(31)
        places, stretch, before = np.arange(count), text.astype(np.int64), None
        while len(places):
            places = places[stretch[places] == stretch[places + _REPEATED - 1]]
            keys = hashes[places] + stretch[places].astype(np.uint64) * random[-1]
            order = np.argsort(keys)
            same = keys[order[1:]] == keys[order[:-1]]
            places = np.sort(places[order[np.append(same, False) | np.insert(same, 0, False)]])
            if len(places) == before:
                break
            before = len(places)
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, places, 1)
            np.add.at(edges, places + _REPEATED, -1)
            covered = np.cumsum(edges[:-1]) > 0
            starts = covered & (np.insert(~covered[:-1], 0, True) | np.insert(stretch[1:] != stretch[:-1], 0, True))
            stretch = np.where(covered, np.cumsum(starts), 0)
    if not len(places):
        return []
    inside = np.flatnonzero(stretch)
    breaks = np.flatnonzero(np.diff(stretch[inside])) + 1
    return [(int(part[0]), int(part[-1]) + 1) for part in np.split(inside, breaks) if len(part) >= LEAST_WORDS]


def find_runs(documents: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``carry``, ``runs`` and ``collapsed`` for all ``documents`` (text).

    Words are divided by spaces and the control characters from tab to carriage
    return.  ``runs`` holds start, length (12 words at least, and twice the period) and
    period of each run, by start and period.  ``collapsed`` is the text's words joined by single
    spaces, without those that a run repeats: all but its first period.
    A null text counts as empty; repeated rows are each read.  The words of a text are held in
    memory at once, which takes about ten times its size.
    """
    schema = T.StructType([*(documents.schema[name] for name in carry), T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, -1):
            texts = [(text or "").encode().split() for text in batch.column(-1).to_pylist()]
            numbers: dict[bytes, int] = {}
            words = np.fromiter((numbers.setdefault(word, len(numbers)) for text in texts for word in text), np.int64)
            sizes = np.array([len(text) for text in texts], np.int64)
            first = np.cumsum(sizes) - sizes
            owner = np.repeat(np.arange(len(texts)), sizes)
            runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for start, stop in repetitive_stretches(words, owner):
                text = owner[start]
                runs[text] += [(at + start - int(first[text]), length, period) for at, length, period in word_runs(words[start:stop].tolist())]
            for text, found in zip(texts, runs):
                if found:
                    kept = np.ones(len(text), bool)
                    for start, length, period in found:
                        kept[start + period:start + length] = False
                    text[:] = [text[i] for i in np.flatnonzero(kept)]
            fields = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(fields, pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))),
                 pa.array([b" ".join(text).decode() for text in texts], pa.string())], [*carry, "runs", "collapsed"])

    return documents.select(*carry, documents["text"].alias("_text")).mapInArrow(read, schema)
