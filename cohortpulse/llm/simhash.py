"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint of 64 bits is cut into three segments.  If two fingerprints
differ in at most four bits, then some segment differs in at most one.  So
each fingerprint is filed under its own segments, and looks under the segments
one bit below its own; whatever it meets there is compared in full.

Documents of equal fingerprints are searched for as one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortpulse.llm.arrow import text_slices
from cohortpulse.llm.components import component_labels, local_roots

#: First bit and number of bits of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MOST_BITS = 4
_LOWER = bytes(range(256)).lower()
_PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: str | None, words: int = 4) -> int:
    """Majority of the bits of the hashes of all runs of ``words`` words; 0 for a text without words."""
    found = (text or "").encode().translate(_LOWER).split()
    if not found:
        return 0
    runs = zip(*(found[i:] for i in range(words))) if len(found) > words else [found]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, words: int = 4, text: str = "text", carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``carry`` and ``fingerprint``, the 64 bits as a signed number."""
    schema = T.StructType([*(documents.schema[name] for name in carry), T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, -1):
            bits = np.array([fingerprint(x, words) for x in batch.column(-1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(bits.view(np.int64))], [*carry, "fingerprint"])

    return documents.select(*carry, documents[text].alias("_text")).mapInArrow(run, schema)


def near_duplicates(documents: DataFrame, words: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id) for all ``documents`` (doc_id, text).

    Documents are linked if their fingerprints differ in at most ``most_bits``
    (up to five) bits; ``component_id`` is the smallest doc_id reachable by links,
    a document's own included.  Texts without words share the fingerprint 0.
    Rows without a doc_id have no place in a group and are left out.
    """
    if most_bits >= 2 * len(SEGMENTS):
        raise ValueError("three segments find differences of at most five bits")
    from cohortpulse.session import saved

    found = saved(fingerprints(documents.where("doc_id is not null"), words))
    classes = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    filed = classes.select("fingerprint", "first", F.explode(F.concat(*(_places(*x, number) for number, x in enumerate(SEGMENTS)))).alias("place"))
    links = (filed.select("place.bucket", "place.looks", "fingerprint", "first").repartition("bucket")
             .sortWithinPartitions("bucket", "looks").mapInArrow(lambda batches: _links(batches, most_bits), "a long, b long"))
    labels = component_labels(links)
    named = classes.join(labels, classes["first"] == labels["item"], "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _places(first: int, bits: int, number: int) -> Column:
    """Buckets of a segment: its own value, where it is filed, and each value with one of its set bits cleared, where it looks."""
    value = F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << bits) - 1)) + F.lit(number << 32)
    ones = F.filter(F.array(*(F.lit(1 << bit) for bit in range(bits))), lambda one: value.bitwiseAND(one) != 0)
    return F.concat(F.array(F.struct(value.alias("bucket"), F.lit(0).alias("looks"))),
                    F.transform(ones, lambda one: F.struct((value - one).alias("bucket"), F.lit(1).alias("looks"))))


def _links(batches: Iterator[pa.RecordBatch], most_bits: int) -> Iterator[pa.RecordBatch]:
    """Compare, bucket by bucket, what is filed there with itself and with what looks there.

    Rows come sorted by bucket, filed ones first.  Instead of all links, each
    connected item gives one link to the smallest item connected to it here.
    """
    held = None
    for batch in batches:
        rows = np.column_stack([batch.column(name).to_numpy() for name in ("bucket", "looks", "fingerprint", "first")])
        fresh = 0 if held is None else len(held)
        if fresh:
            rows = np.concatenate([held, rows])
        bucket, looks, bits, first = rows.T
        begin = np.searchsorted(bucket, bucket)
        filed = np.where(looks == 1, np.searchsorted(bucket * 2 + looks, bucket * 2 + 1) - begin, np.arange(len(rows)) - begin)
        filed[:fresh] = 0
        ends = np.cumsum(filed)
        at = 0
        while at < len(rows) and ends[-1] > (ends[at - 1] if at else 0):
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + _PAIRS_AT_ONCE, side="right")))
            left = np.repeat(np.arange(at, stop), filed[at:stop])
            right = begin[left] + np.arange(len(left)) - (ends[left] - filed[left] - done)
            near = np.bitwise_count((bits[left] ^ bits[right]).view(np.uint64)) <= most_bits
            if near.any():
                items, roots = local_roots(first[left[near]], first[right[near]])
                yield pa.RecordBatch.from_arrays([pa.array(items[items != roots]), pa.array(roots[items != roots])], ["a", "b"])
            at = stop
        held = rows[(bucket == bucket[-1]) & (looks == 0)] if len(rows) else held
