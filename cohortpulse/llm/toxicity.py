"""Toxicity scores from a subsequence string kernel.

Sentences are compared piece by piece, where a piece is a word without its
punctuation, or a run of single letters ("i d i o t").  Two pieces are alike
as far as they share four-letter subsequences, the start of a piece counting
as a letter; letters may lie apart, at a price that grows with the gap, so
inserted characters do not hide an insult.

A support vector machine is trained on the kernel's values at a few landmark
pieces (Nystroem's approximation).  Its decision is linear in the
subsequences, so it folds into one weight per subsequence, and scoring a text
costs a few table look-ups per letter.  A document's score follows from its
most toxic piece and from the number of toxic pieces.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortpulse.llm.arrow import text_bytes, text_slices

REACH = 5  # the last letter of a subsequence lies at most this far behind the first
DECAY = 0.6
SYMBOLS = 32
_START = 31
#: Offsets of the second to fourth letter of a subsequence.
_GAPS = [gaps for gaps in combinations(range(1, REACH + 1), 3)]

#: Symbol of each byte: 1-26 letters of either case, 27 digits, 28-30 bytes of other letters, 0 for all the rest.
_SYMBOL = np.zeros(256, np.uint8)
_SYMBOL[ord("a"):ord("z") + 1] = _SYMBOL[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_SYMBOL[ord("0"):ord("9") + 1] = 27
_SYMBOL[0x80:0xC0] = 28 + np.arange(0x80, 0xC0) % 3
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


@dataclass(frozen=True)
class Pieces:
    """Letters of all pieces end to end, where each piece starts, and the text it belongs to."""

    letters: np.ndarray
    starts: np.ndarray
    texts: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(np.append(self.starts, len(self.letters)))


def pieces_of(data: np.ndarray, offsets: np.ndarray) -> Pieces:
    """Cut texts (bytes and their offsets) into pieces."""
    breaks = _SPACE[data]
    breaks[offsets[:-1][offsets[:-1] < len(data)]] = True
    symbols = _SYMBOL[data]
    kept = np.flatnonzero(symbols)
    if not len(kept):
        return Pieces(np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64))
    word = np.cumsum(breaks, dtype=np.int32)[kept]
    starts = np.concatenate([[0], np.flatnonzero(word[1:] != word[:-1]) + 1])
    texts = np.searchsorted(offsets, kept[starts], side="right") - 1
    single = np.diff(np.append(starts, len(kept))) == 1
    joined = np.concatenate([[False], single[1:] & single[:-1] & (texts[1:] == texts[:-1])])
    starts = starts[~joined]
    return Pieces(np.insert(symbols[kept], starts, _START), starts + np.arange(len(starts)), texts[~joined])


def _subsequences(pieces: Pieces) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern of gaps: the first letters' positions, the subsequences' numbers, their value."""
    letters = pieces.letters.astype(np.int32)
    left = np.repeat(pieces.starts + pieces.lengths, pieces.lengths) - np.arange(len(letters))
    for last in range(3, REACH + 1):
        first = np.flatnonzero(left > last)
        ends = letters[first] * SYMBOLS ** 3 + letters[first + last]
        for second, third, fourth in _GAPS:
            if fourth == last:
                yield (first, ends + letters[first + second] * SYMBOLS ** 2 + letters[first + third] * SYMBOLS, DECAY ** (last - 3))


def _scale(lengths: np.ndarray) -> np.ndarray:
    """Divisor that makes pieces of different lengths comparable."""
    total = sum(DECAY ** (2 * gaps[-1] - 6) * np.maximum(lengths - gaps[-1], 0) for gaps in _GAPS)
    return np.sqrt(np.maximum(total, 1.0))


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per subsequence and a constant; then the weights of a document's evidence."""

    weights: np.ndarray
    bias: float
    evidence: tuple[float, float, float] = (-1.0, 4.0, 0.0)

    def margins(self, pieces: Pieces) -> np.ndarray:
        """Signed distance of each piece from the boundary; above 0 is toxic."""
        values = np.zeros(len(pieces.letters), np.float32)
        for first, numbers, value in _subsequences(pieces):
            values[first] += self.weights[numbers] * np.float32(value)
        return np.add.reduceat(values, pieces.starts) / _scale(pieces.lengths) + self.bias if len(values) else values

    def signs(self, texts: pa.Array) -> np.ndarray:
        """For each text 1, its highest margin (at least -1) and the logarithm of 1 + its toxic pieces."""
        data, offsets = text_bytes(texts)
        pieces = pieces_of(data, offsets)
        margins = self.margins(pieces)
        worst = np.full(len(texts), -1.0)
        np.maximum.at(worst, pieces.texts, margins)
        return np.column_stack([np.ones(len(texts)), worst, np.log1p(np.bincount(pieces.texts[margins > 0], minlength=len(texts)))])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability from 0 to 1 that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.signs(texts) @ np.array(self.evidence), -50, 50)))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text",
                   carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``carry`` and ``score`` (0 to 1) for every row; null and empty texts get the lowest score."""
    schema = T.StructType([*(documents.schema[name] for name in carry), T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, -1, 1 << 20):
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(model.scores(batch.column(-1)))], [*carry, "score"])

    return documents.select(*carry, documents[text].alias("_text")).mapInArrow(score, schema)


def train_toxicity(documents: DataFrame, labels: DataFrame, max_documents: int = 3000, landmarks: int = 400) -> ToxicityModel:
    """Train on ``labels`` (doc_id, toxic 0 or 1) of ``documents`` (doc_id, text).

    At most ``max_documents`` of each label are read, and the different pieces
    of those reach the driver.  As a label holds for a document, not for its
    words, toxic examples are the pieces that turn up in several toxic
    documents and hardly in clean ones.  A piece with the same neighbours as in
    an earlier document doesn't count again, so copied passages don't look like
    evidence.  Without any such piece the model finds nothing toxic.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    sample = documents.select("doc_id", "text").join(F.broadcast(
        known.where("toxic = 1").orderBy(order, "doc_id").limit(max_documents)
        .unionByName(known.where("toxic = 0").orderBy(order, "doc_id").limit(max_documents))), "doc_id")
    seen = (sample.mapInArrow(_surroundings, "piece binary, around long, toxic int, doc_id long")
            .groupBy("piece", "around", "toxic").agg(F.min("doc_id").alias("doc_id")))
    counts = (seen.groupBy("piece").agg(F.approx_count_distinct(F.when(F.col("toxic") == 1, F.col("doc_id"))).alias("toxic"),
                                        F.approx_count_distinct(F.when(F.col("toxic") == 0, F.col("doc_id"))).alias("clean"))
              .orderBy(F.col("toxic").desc(), F.xxhash64("piece"), "piece").toArrow())
    toxic, clean = (counts.column(name).to_numpy() for name in ("toxic", "clean"))
    words = counts.column("piece").combine_chunks()
    marked = np.flatnonzero((toxic >= 4) & (toxic > 20 * clean))
    if not len(marked):
        return ToxicityModel(np.zeros(SYMBOLS ** 4, np.float32), -1.0, (-9.0, 0.0, 0.0))
    model = _fit(_as_pieces(words.take(pa.array(marked)).to_pylist()),
                 _as_pieces(words.take(pa.array(np.flatnonzero(toxic <= 4 * clean))).to_pylist()), landmarks)

    def signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 20):
            _, worst, many = model.signs(batch.column("text")).T
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(worst), pa.array(many)], ["toxic", "worst", "many"])

    shares = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    found = sample.mapInArrow(signs, "toxic int, worst double, many double").toArrow().to_pandas()
    weight = found.toxic.map(shares) / found.toxic.map(found.toxic.value_counts())
    evidence = _logistic(np.column_stack([np.ones(len(found)), found.worst, found.many]), found.toxic.to_numpy(), weight.to_numpy())
    return ToxicityModel(model.weights, model.bias, tuple(map(float, evidence)))


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece of three letters or more with a hash of itself and its neighbours."""
    for batch in text_slices(batches, "text", 1 << 20):
        pieces = pieces_of(*text_bytes(batch.column("text")))
        if not len(pieces.starts):
            continue
        powers = np.cumprod(np.full(int(pieces.lengths.max()), 0x9E3779B97F4A7C15, np.uint64))
        own = np.add.reduceat(pieces.letters * powers[np.arange(len(pieces.letters)) - np.repeat(pieces.starts, pieces.lengths)], pieces.starts)
        sides = np.pad(own, 1)
        around = (own * np.uint64(31) + sides[:-2]) * np.uint64(0xC2B2AE3D27D4EB4F) + sides[2:]
        content, starts, long = pieces.letters.tobytes(), pieces.starts, np.flatnonzero(pieces.lengths > 3)
        ends = starts + pieces.lengths
        rows = pa.array(pieces.texts[long])
        yield pa.RecordBatch.from_arrays([
            pa.array([content[starts[i]:ends[i]] for i in long], pa.binary()), pa.array(around[long].view(np.int64)),
            batch.column("toxic").take(rows), batch.column("doc_id").take(rows)], ["piece", "around", "toxic", "doc_id"])


def _as_pieces(words: Sequence[bytes]) -> Pieces:
    lengths = np.array([len(word) for word in words], np.int64)
    return Pieces(np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths, np.arange(len(words)))


def _words(pieces: Pieces, chosen: np.ndarray | None = None) -> list[bytes]:
    content, ends = pieces.letters.tobytes(), pieces.starts + pieces.lengths
    return [content[pieces.starts[i]:ends[i]] for i in (range(len(ends)) if chosen is None else chosen)]


def _fit(toxic: Pieces, clean: Pieces, landmarks: int) -> ToxicityModel:
    """Train on toxic pieces against random clean ones, then also against the clean ones it mistakes.

    Each toxic piece also takes part with one foreign letter inserted.
    """
    random = np.random.default_rng(7)
    words = _words(toxic)
    places = [random.integers(2, len(word)) for word in words]
    positive = words + [word[:i] + bytes([random.integers(1, 27)]) + word[i:] for word, i in zip(words, places)]
    pool = random.permutation(len(clean.starts))[:6000]
    anchors = _as_pieces([words[i] for i in random.permutation(len(words))[:landmarks // 2]] + _words(clean, pool[:landmarks // 2]))
    numbers, table = _features(anchors)
    values, vectors = np.linalg.eigh(_kernel(anchors, numbers, table))
    basis = vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
    for _ in range(5):
        inputs = _kernel(_as_pieces(positive + _words(clean, pool)), numbers, table) @ basis
        truth = np.where(np.arange(len(inputs)) < len(positive), 1.0, -1.0)
        solution = _separate(np.column_stack([inputs, np.ones(len(inputs))]), truth)
        weights = np.zeros(SYMBOLS ** 4, np.float32)
        weights[numbers] = table[:-1] @ (basis @ solution[:-1])
        model = ToxicityModel(weights, float(solution[-1]))
        pool = np.union1d(pool, np.argsort(-model.margins(clean))[:1000])
    return model


def _features(pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the subsequences in ``pieces``, and their scaled values with one column per piece and a last row of 0."""
    owner = np.repeat(np.arange(len(pieces.starts)), pieces.lengths)
    found = [(numbers, owner[first], value) for first, numbers, value in _subsequences(pieces)]
    known = np.unique(np.concatenate([numbers for numbers, _, _ in found]))
    table = np.zeros((len(known) + 1, len(pieces.starts)), np.float32)
    for numbers, owners, value in found:
        np.add.at(table, (np.searchsorted(known, numbers), owners), value)
    return known, table / _scale(pieces.lengths).astype(np.float32)


def _kernel(pieces: Pieces, known: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Kernel values between pieces and the pieces behind the columns of ``table``."""
    rows = np.full(SYMBOLS ** 4, len(known), np.int32)
    rows[known] = np.arange(len(known))
    found = np.zeros((len(pieces.starts), table.shape[1]), np.float32)
    owner = np.repeat(np.arange(len(pieces.starts)), pieces.lengths)
    for first, numbers, value in _subsequences(pieces):
        shared = np.flatnonzero(rows[numbers] < len(known))
        for part in np.array_split(shared, len(shared) // 20_000 + 1):
            if len(part):
                owners, begins = np.unique(owner[first[part]], return_index=True)
                found[owners] += np.float32(value) * np.add.reduceat(table[rows[numbers[part]]], begins, axis=0)
    return found / _scale(pieces.lengths)[:, None]


def _separate(inputs: np.ndarray, truth: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps on its support vectors."""
    solution = np.zeros(inputs.shape[1])
    ridge = penalty * np.eye(inputs.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        own = inputs[support := truth * (inputs @ solution) < 1]
        new = np.linalg.solve(own.T @ own + ridge, own.T @ truth[support])
        if np.allclose(new, solution, atol=1e-6):
            break
        solution = new
    return solution


def _logistic(inputs: np.ndarray, truth: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a small penalty."""
    solution = np.zeros(inputs.shape[1])
    for _ in range(40):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ solution, -50, 50)))
        slope = inputs.T @ (weight * (truth - chance)) - 0.01 * solution
        curve = (inputs * (weight * chance * (1 - chance) + 1e-9)[:, None]).T @ inputs + 0.01 * np.eye(len(solution))
        solution = solution + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return solution
