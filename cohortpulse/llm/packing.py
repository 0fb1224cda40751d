"""Pack tokenized documents into sequences of a fixed capacity.

A document is cut into full sequences and a rest, and the rest into pieces of
at most a quarter of a sequence.  These are dealt into windows by multiway
differencing: each piece starts as a partition of its own;
the two partitions with the largest imbalance are merged so that the fullest
windows of one meet the emptiest of the other, until one partition is left.
If a window then exceeds the capacity, the same is done with one window more.

Pieces are packed in groups as they come, inside the tasks that read the
documents, so tokens are never shuffled.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortpulse.llm.arrow import text_slices

GROUP_PIECES = 512
_KEPT_WORDS = 400_000
#: The vocabulary's one token that stands for a string as a whole, wherever a text holds it.
END_OF_TEXT = ("<|endoftext|>", 50256)

#: How the vocabulary's tokenizer cuts a text into words before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _Words(dict):
    """Token ids (little-endian bytes) of a space and the word after it.

    Tokens never reach across a single space, and texts repeat their words, so
    most words are looked up.  The first words seen are kept, up to a limit.
    """

    def __init__(self, path: str) -> None:
        import tiktoken

        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(self) < _KEPT_WORDS:
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if END_OF_TEXT[0] in text:
            return array("I", [END_OF_TEXT[1]]).tobytes().join(map(self.ids, text.split(END_OF_TEXT[0])))
        if not text:
            return b""
        if "  " in text or text.endswith(" "):
            return self.encode(text)
        first, *rest = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def _words(path: str) -> _Words:
    return _Words(path)


def deal(sizes: Sequence[int], windows: int) -> list[tuple[int, list[int]]]:
    """Deal items into ``windows`` of near-equal total size by differencing; returns (total, items) of those that hold any."""
    heap = [(-size, number, [(size, [number])]) for number, size in enumerate(sizes)]
    heapq.heapify(heap)
    number = len(heap)
    while len(heap) > 1:
        left, right = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        alone = max(0, windows - len(right))  # the fullest windows on the left meet empty ones
        opposed = right[::-1]
        merged = left[:alone] + opposed[max(0, len(left) - alone):]
        merged += [(a + b, x + y) for (a, x), (b, y) in zip(left[alone:], opposed)]
        merged.sort(key=lambda window: -window[0])
        low = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (low - merged[0][0], number, merged))
        number += 1
    return heap[0][2] if heap else []


def pack(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Items dealt into as few near-equal windows as differencing keeps within ``capacity``."""
    windows = max(1, -(-sum(sizes) // capacity))
    while sizes:
        dealt = deal(sizes, windows)
        if dealt[0][0] <= capacity:
            return [items for _, items in dealt]
        windows += 1
    return []


def pack_documents(documents: DataFrame, tokenizer_folder: str, capacity: int = 1024, end: int = 0,
                   vocabulary: str = "byte_bpe_50k.tiktoken") -> DataFrame:
    """One row for each piece of a document (doc_id, text), with its place in a sequence.

    ``vocabulary`` is a file of ranked tokens in ``tokenizer_folder``.  ``ids``
    holds the piece's token ids as little-endian unsigned 32-bit numbers, ``start`` the document's tokens before it, ``doc_tokens`` all its
    tokens, the id ``end`` that closes each document included.  So a null or
    empty text is one token.  A sequence (``sequence_id``) holds at most
    ``capacity`` tokens; ``offset`` counts those before the piece.
    """
    path = os.path.join(tokenizer_folder, vocabulary)
    schema = T.StructType([documents.schema["doc_id"], T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType()),
                           T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, closing = _words(path), np.array([end], "<u4").tobytes()
        sequence = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 40
        pieces: list[tuple] = []
        part = max(1, capacity // 4)
        for batch in text_slices(batches, "text", 1 << 20):
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = words.ids(text or "") + closing
                tokens = len(ids) // 4
                full = tokens // capacity * capacity
                for start in range(0, full, capacity):
                    rows.append((doc_id, start, ids[4 * start:4 * (start + capacity)], tokens, sequence, 0))
                    sequence += 1
                for start in range(full, tokens, part):
                    pieces.append((doc_id, start, ids[4 * start:4 * (start + part)], tokens))
                if len(pieces) >= GROUP_PIECES:
                    rows += _placed(pieces, capacity, sequence)
                    sequence, pieces = rows[-1][4] + 1, []
            yield _batch(rows, schema)
        yield _batch(list(_placed(pieces, capacity, sequence)), schema)

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _placed(pieces: list[tuple], capacity: int, sequence: int) -> Iterable[tuple]:
    for window in pack([len(piece[2]) // 4 for piece in pieces], capacity):
        offset = 0
        for item in window:
            yield *pieces[item], sequence, offset
            offset += len(pieces[item][2]) // 4
        sequence += 1


def _batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_schema

    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, to_arrow_schema(schema))], schema.names)
