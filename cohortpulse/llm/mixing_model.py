"""Language-model scores by logistic context mixing, beside a plain word model.

The mixing model predicts a text bit by bit.  Several predictors each look at
a different context (one to three bytes before, the word so far, or that with
the word before it) and count how often each byte followed there in the
training documents.  Their predictions are joined in the logistic domain with
weights that a gate selects; the weights are learned online, in small steps
over the training texts in their order, and a last table refines the joint
prediction by what it turned out to be worth.  A text ends with a byte that
UTF-8 never uses; it is predicted like any other, so the probabilities of all
texts add up to one.

Counts are kept by a 55-bit hash of the context and the byte that follows.
Each block of text sends its different contexts to the tasks that add them up,
dealt by hash, and gets back what was counted for them; so no task holds all
counts, however many there are.  Sorted hashes are sent as differences, which
are shorter.  The answers are kept with the text, so that the weights can be
learned and the texts scored from one exchange.  The word model's counts are
gathered in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortpulse.llm.arrow import text_bytes, text_slices
from cohortpulse.session import saved

PREDICTORS = 5  # one to three bytes before, the word so far, and that with the word before it
BLOCK_BYTES = 2 << 20
LEVELS = 24
STEP = 0.2
_LEAST = np.float32(0.02)  # added to each count
_KEY_BITS = 63  # a context's hash and the byte that follows
_PART_BITS = 24  # the first bits of a key, by which contexts are dealt to tasks
_TABLE = 1 << 24  # more different codes than this are sorted, not looked up
_ODD = np.uint64(0x9E3779B97F4A7C15)
_END = 255  # follows the last byte of each text
_SEEDS = np.cumprod(np.full(PREDICTORS, np.uint64(0xD6E8FEB86659FD93)))
_SPACE = np.isin(np.arange(256), [*b" \t\n\r\x0b\x0c", _END])
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_ONES = np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1
_NODES = (1 << np.arange(8)) | (np.arange(256)[:, None] >> np.arange(8, 0, -1))
_HEAD = np.dtype([("doc_id", "<i8"), ("numbered", "<i8"), ("held_out", "<i8"), ("bytes", "<i8")])
_TEXT, _WORDS, _CONTEXTS = range(3)  # parts of a block, in their order


def _hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each stretch of ``data`` that begins at ``starts``."""
    lengths = np.diff(np.append(starts, len(data)))
    powers = np.cumprod(np.full(int(lengths.max()), _ODD))
    found = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * powers[np.arange(len(data)) - np.repeat(starts, lengths)], starts)
    return (found ^ (found >> np.uint64(32))) * _ODD


def _numbered(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """One place of each different code below ``size``, and for each code the number of its place."""
    if size > _TABLE:
        return np.unique(codes, return_index=True, return_inverse=True)[1:]
    table = np.full(size, -1, np.int32)
    table[codes] = np.arange(len(codes), dtype=np.int32)
    found = np.flatnonzero(table >= 0)
    places = table[found]
    table[found] = np.arange(len(found), dtype=np.int32)
    return places, table[codes]


def _mixed(keys: np.ndarray, predictor: int, followed: np.ndarray) -> np.ndarray:
    """The hashes of contexts, spread evenly, with the byte that follows in the last 8 of 63 bits."""
    keys = keys + _SEEDS[predictor]
    keys ^= keys >> np.uint64(32)
    keys *= _ODD
    keys ^= keys >> np.uint64(29)
    keys *= np.uint64(0xC2B2AE3D27D4EB4F)
    return (keys >> np.uint64(9) << np.uint64(8)) | followed


def _keys(data: np.ndarray, offsets: np.ndarray, trained: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different contexts of a block with the bytes that follow, as keys in ascending order.

    Also how often each occurs in ``trained`` documents, and for each
    predictor and byte the place of its key.  Words are spelled out once for
    each different word, or word and word before it, not once for each
    occurrence.
    """
    lengths = np.diff(offsets)
    firsts = offsets[:-1][lengths > 0]
    learned = np.repeat(trained, lengths)
    content = data.astype(np.uint64) + np.uint64(2)
    which = np.empty((PREDICTORS, len(data)), np.int32)
    keys, times, size = [], [], 0

    text = np.repeat(firsts, np.diff(np.append(firsts, len(data))))
    earlier, different = np.append(0, data[:-1].astype(np.int64) + 1), 257
    for back in range(1, 4):
        earlier[firsts] = 0
        places, numbers = _numbered(earlier * 256 + data, different * 256)
        context = np.zeros(len(places), np.uint64)
        for step in range(1, back + 1):
            context = (context + np.where(places - text[places] >= step, content[np.maximum(places - step, 0)], np.uint64(1))) * _ODD
        keys.append(_mixed(context, back - 1, data[places]))
        times.append(np.bincount(numbers[learned], minlength=len(places)))
        which[back - 1] = numbers + size
        size += len(places)
        earlier, different = np.append(0, numbers[:-1].astype(np.int64) + 1), len(places) + 1

    space = _SPACE[data]
    fresh = np.append(True, space[:-1] & ~space[1:])
    fresh[firsts] = True
    starts = np.flatnonzero(fresh)
    lengths = np.diff(np.append(starts, len(data)))
    words = _hashes(data, starts)
    before = np.append(np.uint64(0), words[:-1])
    before[np.searchsorted(starts, firsts)] = 1
    powers = np.cumprod(np.full(int(lengths.max()), _ODD))
    for predictor, names in ((3, words), (4, (words ^ (words >> np.uint64(29))) * _ODD + before)):
        _, some, numbers = np.unique(names, return_index=True, return_inverse=True)
        sizes = lengths[some]
        begins = np.cumsum(sizes) - sizes
        inside = np.arange(sizes.sum()) - np.repeat(begins, sizes)
        places = np.repeat(starts[some], sizes) + inside
        terms = content[places] * powers[inside]
        context = np.cumsum(terms) - terms
        context -= np.repeat(context[begins], sizes)
        if predictor == 4:
            context = (context ^ (context >> np.uint64(31))) * _ODD + np.repeat(before[some], sizes)
        keys.append(_mixed(context, predictor, data[places]))
        times.append(np.repeat(np.bincount(numbers[learned[starts]], minlength=len(some)), sizes))
        which[predictor] = np.repeat(begins[numbers] - starts + size, lengths) + np.arange(len(data))
        size += len(places)

    keys = np.concatenate(keys)
    order = _order(keys)
    keys = keys[order]
    fresh = _fresh(keys)
    moved = np.empty(size, np.int32)
    moved[order] = np.cumsum(fresh, dtype=np.int32) - 1
    return keys[fresh], np.add.reduceat(np.concatenate(times)[order], np.flatnonzero(fresh)).astype(np.uint32), moved[which]


def _order(keys: np.ndarray) -> np.ndarray:
    """The order of 63-bit keys: by their first bits with the place, which sorts fastest, then the few ties by all bits."""
    bits = np.uint64(len(keys).bit_length())
    order = (keys >> bits << bits) | np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order = (order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return order[np.argsort(keys[order], kind="stable")]


def _fresh(ordered: np.ndarray) -> np.ndarray:
    """Where a new value begins in an ordered array."""
    return np.append(np.ones(min(len(ordered), 1), bool), ordered[1:] != ordered[:-1])


def _squeezed(content: bytes) -> bytes:
    """Compressed bytes, after their former length."""
    return np.int64(len(content)).tobytes() + pa.compress(content, "zstd", asbytes=True)


def _restored(content: bytes) -> bytes:
    return pa.decompress(content[8:], int(np.frombuffer(content, np.int64, 1)[0]), "zstd", asbytes=True)


def _planes(numbers: np.ndarray) -> np.ndarray:
    """The lowest bytes of all numbers, then the next, and so on, as small numbers compress best that way."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T


def _listed(keys: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending keys and how often each occurs, as bytes: each context by its distance from the one before, and what follows.

    The last four bytes of a distance between hashes are random, so only the others are compressed.
    """
    contexts = keys >> np.uint64(8)
    fresh = _fresh(contexts)
    steps = _planes(np.diff(contexts[fresh], prepend=np.uint64(0)))
    rest = _squeezed(b"".join([steps[4:].tobytes(), np.packbits(fresh).tobytes(), _planes(times).tobytes()]))
    return b"".join([np.array([len(keys), steps.shape[1], len(rest)]).tobytes(), steps[:4].tobytes(), rest, _squeezed(keys.astype(np.uint8).tobytes())])


def _unlisted(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    size, different, length = np.frombuffer(content, np.int64, 3)
    start = 24 + 4 * different
    high, fresh, times = np.split(np.frombuffer(_restored(content[start:start + length]), np.uint8), np.cumsum([4 * different, -(-size // 8)]))
    steps = np.concatenate([np.frombuffer(content[24:start], np.uint8), high]).reshape(8, -1).T.copy().view(np.uint64).ravel()
    contexts = np.cumsum(steps)[np.cumsum(np.unpackbits(fresh, count=size), dtype=np.int64) - 1]
    followed = np.frombuffer(_restored(content[start + length:]), np.uint8)
    return contexts << np.uint64(8) | followed, times.reshape(4, -1).T.copy().view(np.uint32).ravel()


@dataclass
class _Block:
    """Some documents, each with its end, and what was counted for their words and contexts.

    ``different`` adds up over all blocks to the number of different words in training documents.
    """

    head: np.ndarray
    data: np.ndarray
    words: list[bytes] = field(default_factory=list)
    counts: list[bytes] = field(default_factory=list)
    different: int = 0

    @property
    def offsets(self) -> np.ndarray:
        return np.append(0, np.cumsum(self.head["bytes"]))

    @property
    def trained(self) -> np.ndarray:
        return self.head["held_out"] == 0

    def contexts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return _keys(self.data, self.offsets, self.trained)

    def tokens(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the different words in lower case, and how often training documents hold each; each token's word and text."""
        space = _SPACE[self.data]
        fresh = ~space
        fresh[1:] &= space[:-1]
        starts = np.flatnonzero(fresh)
        hashes, texts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if len(starts):
            word = np.cumsum(fresh)[~space] - 1
            hashes = _hashes(_LOWER[self.data[~space]], np.append(0, np.flatnonzero(np.diff(word)) + 1)) >> np.uint64(64 - _KEY_BITS)
            texts = np.searchsorted(self.offsets, starts, side="right") - 1
        hashes, texts = np.append(hashes, np.zeros(len(self.head), np.uint64)), np.append(texts, np.arange(len(self.head)))  # the ends
        words, which = np.unique(hashes, return_inverse=True)
        return words, np.bincount(which, self.trained[texts]).astype(np.uint32), which, texts

    def word_sums(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text its tokens, those that training documents hold, and the sum of log10(count + 1)."""
        _, _, which, texts = self.tokens()
        counts = np.concatenate([np.frombuffer(_restored(x), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel() for x in self.words])[which]
        rows = len(self.head)
        return np.bincount(texts, minlength=rows), np.bincount(texts[counts > 0], minlength=rows), np.bincount(texts, np.log10(counts + 1.0), rows)

    def votes(self, training: bool = False, step: int = 1 << 10) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For stretches of text their bytes' places, each predictor's vote for the bits as they are, and their gates.

        For ``training``, texts that are held out are passed over, and one occurrence of each bit doesn't count: its own.
        A gate is the number of predictors that know the context.
        """
        which = self.contexts()[2]
        followed, several, others = (np.concatenate(x) for x in zip(*map(_unpacked, self.counts)))
        own = np.maximum(followed - training, 0)
        votes = np.repeat(np.log((own + _LEAST) / _LEAST), 8).reshape(-1, 8)
        known = np.repeat((own > 1).view(np.int8), 8).reshape(-1, 8)
        same = followed[several][:, None] + np.cumsum(others[:, ::-1], 1)[:, ::-1] - others
        own = np.maximum(same - training, 0)
        votes[several], known[several] = np.log((own + _LEAST) / (others + _LEAST)), own + others > 1
        known = known.view(np.int64).ravel()
        places = np.flatnonzero(np.repeat(self.trained, self.head["bytes"])) if training else np.arange(len(self.data))
        for start in range(0, len(places), step):
            part = places[start:start + step]
            asked = which[:, part]
            yield part, votes.take(asked, 0), known.take(asked).sum(0).view(np.int8).reshape(-1, 8)


def _packed(followed: np.ndarray, others: np.ndarray) -> bytes:
    """Counts of contexts as bytes; where nothing else ever followed, only one number is kept.

    Most counts are small and take one byte; the others follow in full.
    """
    several = others.any(1)
    counts = np.concatenate([followed, others[several].T.ravel()])
    return _squeezed(b"".join([np.array([len(followed), len(counts)]).tobytes(), np.packbits(several).tobytes(),
                               np.minimum(counts, 255).astype(np.uint8).tobytes(), _planes(counts[counts >= 255]).tobytes()]))


def _unpacked(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each byte followed, where others did too, and only for those how often, by the first bit that differs."""
    content = np.frombuffer(_restored(content), np.uint8)
    size, stored = content[:16].view(np.int64)
    bits, small, large = np.split(content[16:], np.cumsum([-(-size // 8), stored]))
    counts = small.astype(np.float32)
    counts[small == 255] = large.reshape(4, -1).T.copy().view(np.float32).ravel()
    return counts[:size], np.unpackbits(bits, count=size).astype(bool), counts[size:].reshape(8, -1).T


@dataclass(frozen=True)
class MixingModel:
    """``weights`` of the predictors by gate, and the last table, ``refined``."""

    weights: np.ndarray
    refined: np.ndarray

    @classmethod
    def fresh(cls) -> MixingModel:
        start = 1 / (1 + np.exp(-(np.arange(LEVELS) - 11.5)))
        return cls(np.full((PREDICTORS + 1, PREDICTORS), 0.3, np.float32), np.tile(start, (256, 1)))

    def _joint(self, votes: np.ndarray, gates: np.ndarray) -> np.ndarray:
        joint = np.zeros(gates.shape, np.float32)
        for vote, weight in zip(votes, self.weights.T):
            joint += vote * weight.take(gates)
        return np.clip(joint, -12, 12)

    def scores(self, block: _Block) -> np.ndarray:
        """Base-10 logarithm of the probability of each text."""
        if not len(block.data):
            return np.zeros(len(block.head))
        values = np.empty(len(block.data))
        for part, votes, gates in block.votes():
            joint, data = self._joint(votes, gates), block.data[part]
            ones = _ONES[data]
            refined = self.refined.take(_NODES[data] * LEVELS + _levels(joint, ones))
            values[part] = np.log10(((1 / (1 + np.exp(-joint)) + np.where(ones, refined, 1 - refined)) / 2).prod(1))
        return np.bincount(np.repeat(np.arange(len(block.head)), block.head["bytes"]), values, len(block.head))

    def learn(self, block: _Block, seen: np.ndarray) -> None:
        """Adapt the weights to training texts in their order; count in ``seen`` what joint predictions were worth."""
        for part, votes, gates in block.votes(training=True):
            joint, data = self._joint(votes, gates), block.data[part]
            error = STEP / joint.size / (1 + np.exp(joint))
            errors = np.where(gates.ravel() == np.arange(PREDICTORS + 1)[:, None], error.ravel(), np.float32(0))
            self.weights[:] += errors @ votes.reshape(PREDICTORS, -1).T
            ones = _ONES[data]
            cells = (_NODES[data] * LEVELS + _levels(joint, ones)) * 2 + ones
            seen += np.bincount(cells.ravel(), minlength=len(seen))


def _levels(joint: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.minimum((np.where(ones, joint, -joint) + 12).astype(np.int16), LEVELS - 1)


def train_model(documents: DataFrame) -> MixingModel:
    """Learn the weights on all ``documents`` (doc_id, text).

    Each task learns from its own texts; the weights are their mean by length
    of text, and the last table holds the counts of all.
    """
    blocks = _blocks(documents.withColumn("held_out", F.lit(False)))
    return _learned(_by_block(_texts(blocks).unionByName(_counts(blocks))))


def _learned(counted: DataFrame) -> MixingModel:
    """The weights learned on blocks of text and their counts, without the texts that are held out."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen, size = MixingModel.fresh(), np.zeros(256 * LEVELS * 2), 0
        for block in _gathered(batches):
            trained = int(block.head["bytes"][block.trained].sum())
            if trained:
                model.learn(block, seen)
                size += trained
        values = np.concatenate([[size], size * model.weights.ravel().astype(float), seen])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], ["place", "value"])

    sums = counted.mapInArrow(learn, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    model = MixingModel.fresh()
    values = np.zeros(1 + model.weights.size + 2 * model.refined.size)
    values[sums.column("place").to_numpy()] = sums.column("value").to_numpy()
    if not values[0]:
        return model
    weights, seen = np.split(values[1:], [model.weights.size])
    zeros, ones = seen.reshape(256, LEVELS, 2).transpose(2, 0, 1)
    return MixingModel((weights / values[0]).reshape(model.weights.shape).astype(np.float32), (ones + 20 * model.refined) / (zeros + ones + 20))


def score_documents(documents: DataFrame, model: MixingModel | None = None) -> DataFrame:
    """Scores of ``documents`` (doc_id, text, held_out): the mixing model's, and those of a word model with add-one smoothing.

    Returns doc_id, held_out, n_tokens, n_known (tokens that training documents
    hold), train_tokens, base_score, score and bits_per_byte (null for an
    empty text).  Tokens are words in lower case, and one end per document.
    Both models count all documents that are not held out.  Without a
    ``model`` its weights are learned on these too, from the same counts.
    Words are counted by 63-bit hashes, first within blocks of text, so a
    frequent word is sent once per block.  Null texts count as empty, and
    documents whose held_out is null as held out.
    """
    blocks = _blocks(documents.withColumn("held_out", F.coalesce("held_out", F.lit(True))))
    counted = _by_block(_texts(blocks).unionByName(_words(blocks)).unionByName(_counts(blocks)))
    if model is None:
        counted = saved(counted)
        model = _learned(counted)
    texts = saved(counted.mapInArrow(
        lambda batches: _scores(batches, model),
        "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, bytes long, words long, score double"))
    tokens, words = texts.agg(F.coalesce(F.sum(F.when(~F.col("held_out"), F.col("n_tokens"))), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    return texts.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                        (F.col("logs") - F.col("n_tokens") * float(np.log10(tokens + words + 1))).alias("base_score"), "score",
                        F.when(F.col("bytes") > 0, -F.col("score") * float(np.log2(10)) / F.col("bytes")).alias("bits_per_byte"))


def _blocks(documents: DataFrame) -> DataFrame:
    """Documents (doc_id, text, held_out) in blocks of text, kept so that a block stays the same wherever it is read."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        for number, batch in enumerate(text_slices(batches, "text", BLOCK_BYTES)):
            data, offsets = text_bytes(batch.column("text"))
            data, offsets = np.insert(data, offsets[1:], _END), offsets + np.arange(len(offsets))
            head = np.zeros(batch.num_rows, _HEAD)
            numbers = batch.column("doc_id")
            head["doc_id"], head["numbered"] = numbers.fill_null(0).to_numpy(), numbers.is_valid().to_numpy(zero_copy_only=False)
            head["held_out"], head["bytes"] = batch.column("held_out").to_numpy(zero_copy_only=False), np.diff(offsets)
            block = (TaskContext.get().partitionId() << 32) + number
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([head.tobytes()], pa.binary()), pa.array([_squeezed(data.tobytes())], pa.binary())], ["block", "content", "data"])

    return saved(documents.select("doc_id", "text", "held_out").mapInArrow(gather, "block long, content binary, data binary"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, _Block]]:
    for batch in batches:
        for number, head, data in zip(*(batch.column(x) for x in ("block", "content", "data"))):
            yield number.as_py(), _Block(np.frombuffer(head.as_py(), _HEAD), np.frombuffer(_restored(data.as_py()), np.uint8))


def _texts(blocks: DataFrame) -> DataFrame:
    return blocks.select("block", F.lit(_TEXT).alias("part"), F.lit(0).alias("range"), "content", "data", F.lit(0).cast("long").alias("different"))


def _words(blocks: DataFrame) -> DataFrame:
    """For the different words of each block, in the order of their hashes, how often training documents hold them."""
    return _asked(blocks, _WORDS, lambda block: block.tokens()[:2], lambda _, times: lambda own: _squeezed(_planes(times[own]).tobytes()))


def _counts(blocks: DataFrame) -> DataFrame:
    """For the contexts of each block, in the order of their hashes, what followed them in documents that are not held out."""
    return _asked(blocks, _CONTEXTS, lambda block: block.contexts()[:2], _followers)


def _by_block(rows: DataFrame) -> DataFrame:
    return rows.repartition("block").sortWithinPartitions("block", "part", "range")


def _asked(blocks: DataFrame, part: int, keys_of: Callable[[_Block], tuple[np.ndarray, np.ndarray]],
           answers: Callable[[np.ndarray, np.ndarray], Callable[[np.ndarray], bytes]]) -> DataFrame:
    """Add up over all blocks how often their keys occur, and give each block the ``answers`` to its own keys, range by range."""
    size = blocks.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    bits = min(max((size // (BLOCK_BYTES // 2)).bit_length(), 8), _PART_BITS) - 2 * (part == _WORDS)  # there are fewer words than contexts

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in _read(batches):
            keys, times = keys_of(block)
            ranges = (keys >> np.uint64(_KEY_BITS - bits)).astype(np.int32)
            bounds = np.append(np.flatnonzero(_fresh(ranges)), len(ranges))
            listed = [_listed(keys[start:stop], times[start:stop]) for start, stop in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(listed), number)), pa.array(ranges[bounds[:-1]]), pa.array(listed, pa.binary())], ["block", "range", "keys"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for number, block, keys in zip(*(batch.column(x) for x in ("range", "block", "keys"))):
                if current != number.as_py():
                    yield from _added(current, rows, answers)
                    current, rows = number.as_py(), []
                rows.append((block.as_py(), *_unlisted(keys.as_py())))
        yield from _added(current, rows, answers)

    return (blocks.mapInArrow(ask, "block long, range int, keys binary").repartition("range").sortWithinPartitions("range")
            .mapInArrow(answer, "block long, range int, content binary, different long")
            .withColumns({"part": F.lit(part), "data": F.lit(None).cast("binary")}))


def _added(number: int | None, rows: list[tuple[int, np.ndarray, np.ndarray]],
           answers: Callable[[np.ndarray, np.ndarray], Callable[[np.ndarray], bytes]]) -> Iterator[pa.RecordBatch]:
    """Add up how often all blocks have the keys of a range, and give each block the answers to those it asked for."""
    if not rows:
        return
    keys = np.concatenate([x[1] for x in rows])
    order = _order(keys)
    keys = keys[order]
    fresh = _fresh(keys)
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(fresh) - 1
    times = np.add.reduceat(np.concatenate([x[2] for x in rows])[order].astype(np.int64), np.flatnonzero(fresh))
    answered, start, different = answers(keys[fresh], times), 0, np.count_nonzero(times)
    for block, asked, _ in rows:
        content = answered(which[start:start + len(asked)])
        start += len(asked)
        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([number], pa.int32()), pa.array([content], pa.binary()), pa.array([different])],
                                         ["block", "range", "content", "different"])
        different = 0  # told once


def _followers(keys: np.ndarray, followed: np.ndarray) -> Callable[[np.ndarray], bytes]:
    """How often each byte followed its context, and how often others did, by the first bit that differs."""
    total = np.append(0, np.cumsum(followed))
    others, same = np.empty((len(keys), 8), np.float32), followed
    for bit in range(7, -1, -1):
        begins = _fresh(keys >> np.uint64(8 - bit))
        wider = np.diff(total[np.append(np.flatnonzero(begins), len(keys))])[np.cumsum(begins) - 1]
        others[:, bit], same = wider - same, wider
    followed = followed.astype(np.float32)
    return lambda own: _packed(followed[own], others[own])


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    """Whole blocks from rows that come block by block, the text of each first."""
    block = None
    for batch in batches:
        for part, content, data, different in zip(*(batch.column(x) for x in ("part", "content", "data", "different"))):
            if part.as_py() == _TEXT:
                if block:
                    yield block
                block = _Block(np.frombuffer(content.as_py(), _HEAD), np.frombuffer(_restored(data.as_py()), np.uint8))
            elif part.as_py() == _WORDS:
                block.words.append(content.as_py())
                block.different += different.as_py()
            else:
                block.counts.append(content.as_py())
    if block:
        yield block


def _scores(batches: Iterator[pa.RecordBatch], model: MixingModel) -> Iterator[pa.RecordBatch]:
    """The mixing model's score of each document, and the word model's sums."""
    for block in _gathered(batches):
        head, first = block.head, np.arange(len(block.head)) == 0
        numbers = pa.array(head["doc_id"], mask=head["numbered"] == 0)
        yield pa.RecordBatch.from_arrays(
            [numbers, *(pa.array(x) for x in (~block.trained, *block.word_sums(), head["bytes"] - 1, first * block.different, model.scores(block)))],
            ["doc_id", "held_out", "n_tokens", "n_known", "logs", "bytes", "words", "score"])
