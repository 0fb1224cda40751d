"""Find benchmark passages in documents by spaced seeds.

A seed is the hash of some words of a short window; fixed masks say which, so
a changed word in an ignored position does not matter.  Seeds of documents are
matched with those of the benchmark, and around each match the two texts are
compared word by word.

Words are compared without case, punctuation and layout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortpulse.llm.arrow import text_bytes, text_slices

#: Words of a window that a seed takes in, for each kind of seed.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 6, 9), (0, 1, 4, 6, 8, 9))
#: As well for items of six words or more that are shorter than ``WINDOW``; there the masks above miss some overlaps.
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 4, 5))
LEAST_WORDS = 6
WINDOW = 13
LEAST_EQUAL = 0.8
BLOCK_WORDS = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LETTER = np.zeros(256, np.uint8)
_LETTER[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
_LETTER[0x80:] = np.arange(0x80, 0x100)
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with a letter or digit, and the row each is from."""
    data, offsets = text_bytes(texts)
    letters = _LETTER[data]
    kept = np.flatnonzero(letters)
    if not len(kept):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    breaks = _SPACE[data]
    breaks[offsets[:-1][offsets[:-1] < len(data)]] = True
    word = np.cumsum(breaks, dtype=np.int32)[kept]
    starts = np.concatenate([[0], np.flatnonzero(word[1:] != word[:-1]) + 1])
    lengths = np.diff(np.append(starts, len(kept)))
    powers = np.cumprod(np.full(int(lengths.max()), _ODD))
    hashes = np.add.reduceat(letters[kept] * powers[np.arange(len(kept)) - np.repeat(starts, lengths)], starts)
    return hashes ^ (hashes >> np.uint64(29)), np.searchsorted(offsets, kept[starts], side="right") - 1


def _seeds(hashes: np.ndarray, rows: np.ndarray, masks: tuple[tuple[int, ...], ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the positions of windows inside one text and their seeds."""
    for number, mask in enumerate(masks):
        places = np.arange(max(0, len(hashes) - mask[-1]))
        places = places[rows[places] == rows[places + mask[-1]]]
        seeds = np.full(len(places), number, np.uint64)
        for offset in mask:
            seeds = (seeds + hashes[places + offset]) * _ODD
        yield places, seeds ^ (seeds >> np.uint64(31))


class _Benchmark:
    """Words and seeds of benchmark items, ready for look-ups."""

    def __init__(self, items: pa.Table) -> None:
        texts = items.column("text").combine_chunks()
        self.ids = items.column("item_id").to_pylist()
        self.words, self.rows = word_hashes(texts)
        self.bounds = np.searchsorted(self.rows, np.arange(len(texts) + 1))
        sizes = np.diff(self.bounds)
        short = (sizes >= LEAST_WORDS) & (sizes < WINDOW)
        self.masks = MASKS + SHORT_MASKS if short.any() else MASKS
        found = []
        for number, (places, seeds) in enumerate(_seeds(self.words, self.rows, self.masks)):
            chosen = short[self.rows[places]] | (number < len(MASKS))
            found.append((places[chosen], seeds[chosen]))
        seeds, places = (np.concatenate([x[i] for x in found]) for i in (1, 0))
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.places = seeds[order], places[order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.seeds >> np.uint64(42)] = True

    def matches(self, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Distinct (text row, item row, shift) where the two share a seed; shift is document minus item position."""
        found = []
        for places, seeds in _seeds(hashes, rows, self.masks):
            likely = np.flatnonzero(self.maybe[seeds >> np.uint64(42)])
            low, high = (np.searchsorted(self.seeds, seeds[likely], side=side) for side in ("left", "right"))
            counts = high - low
            place = np.repeat(places[likely], counts)
            own = self.places[np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)]
            found.append(np.unique(np.column_stack([rows[place], self.rows[own], place - own]), axis=0))
        return np.unique(np.concatenate(found), axis=0)

    def overlap(self, item: int, shift: int, hashes: np.ndarray, first: int, last: int) -> tuple[int, int, float]:
        """Best run of the item's words at this shift: its start and end in ``hashes``, and the share of equal words.

        A run is a window of ``WINDOW`` words (or the whole item, if shorter)
        with enough equal words, and the windows like it next to it.
        """
        begin, end = self.bounds[item], self.bounds[item + 1]
        low, high = max(begin, first - shift), min(end, last - shift)
        size = min(WINDOW, end - begin)
        if high - low < size:
            return 0, 0, 0.0
        equal = np.concatenate([[0], np.cumsum(self.words[low:high] == hashes[low + shift:high + shift])])
        good = np.flatnonzero(equal[size:] - equal[:-size] >= LEAST_EQUAL * size)
        if not len(good):
            return 0, 0, 0.0
        start, stop = int(good[0]), int(good[-1]) + size
        return low + shift + start, low + shift + stop, float(equal[stop] - equal[start]) / (stop - start)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (doc_id, item_id, start_word, end_word, equal) where a document (doc_id, text) repeats a benchmark item (item_id, text).

    Words count from 0, the end excluded; ``equal`` is the share of equal
    words there.  A passage counts if 80 % of 13 words in a row are equal, or
    of the whole item if that is shorter; items of fewer than six words are
    too short to tell.  The benchmark is held in memory in blocks of about
    ``BLOCK_WORDS`` words, one pass over the documents for each; null and
    empty texts match nothing.  Each document and item gives at most one row,
    for its longest match.
    """
    schema = T.StructType([documents.schema["doc_id"], benchmark.schema["item_id"], T.StructField("start_word", T.LongType()),
                           T.StructField("end_word", T.LongType()), T.StructField("equal", T.DoubleType())])
    words = benchmark.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = -(-words // BLOCK_WORDS) or 1
    parts = []
    for block in range(blocks):
        items = benchmark.select("item_id", "text").where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        parts.append(documents.select("doc_id", "text").mapInArrow(_search(items, schema.names), schema))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def _search(items: pa.Table, names: list[str]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Benchmark(items)
        for batch in text_slices(batches, "text", 4 << 20):
            hashes, rows = word_hashes(batch.column("text"))
            bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            best: dict[tuple[int, int], tuple[int, int, float]] = {}
            for row, item, shift in known.matches(hashes, rows) if len(hashes) else ():
                start, end, equal = known.overlap(item, shift, hashes, bounds[row], bounds[row + 1])
                if end - start > (best[row, item][1] - best[row, item][0] if (row, item) in best else 0):
                    best[row, item] = (start - bounds[row], end - bounds[row], equal)
            spans = list(zip(*best.values())) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array([row for row, _ in best], pa.int64())),
                items.column("item_id").combine_chunks().take(pa.array([item for _, item in best], pa.int64())),
                pa.array(spans[0], pa.int64()), pa.array(spans[1], pa.int64()), pa.array(spans[2], pa.float64())], names)
    return search
