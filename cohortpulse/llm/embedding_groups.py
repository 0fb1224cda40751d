"""Near-duplicate vectors by p-stable hashing for the Euclidean distance.

Unit vectors of cosine c lie sqrt(2 - 2c) apart.  A table projects them on a
few random directions and cuts each projection into steps, so close vectors
often fall into the same bucket; with several tables nearly every close pair
meets at least once.  Pairs that meet are checked by their exact cosine.

Equal vectors are searched for as one.  A bucket with many vectors is cut into
blocks, and each pair of blocks is compared on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortpulse.llm.components import component_labels, local_roots
from cohortpulse.session import saved

TABLES = 28
DIRECTIONS = 14
STEP = 8.0  # in multiples of the distance at the threshold
BLOCK_VECTORS = 1000


class Buckets:
    """Seeded random projections of unit vectors into the buckets of all tables."""

    def __init__(self, size: int, threshold: float, seed: int = 5) -> None:
        random = np.random.default_rng(seed)
        step = STEP * np.sqrt(2 - 2 * threshold)
        self.directions = random.standard_normal((size, TABLES * DIRECTIONS)) / step
        self.shifts = random.random(TABLES * DIRECTIONS)
        self.mix = random.integers(1, 2 ** 62, DIRECTIONS, dtype=np.int64) * 2 + 1

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """One bucket number for each vector and table."""
        steps = np.floor(vectors @ self.directions + self.shifts).astype(np.int64)
        return (steps.reshape(-1, TABLES, DIRECTIONS) * self.mix).sum(2)


def _unit(vectors: list | np.ndarray) -> np.ndarray:
    vectors = np.array(list(vectors), np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_vectors(embeddings: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept) for all ``embeddings`` (vec_id, embedding, label).

    Vectors of one label are linked if their cosine, in double precision, is
    at least ``threshold``.  ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest vec_id reachable, and ``kept``
    marks that vector.  A vector links with nothing if it or its label is
    null, or if it is empty, all zero, or holds null or non-finite numbers.
    """
    usable = (F.col("label").isNotNull() & (F.size("embedding") > 0) & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.withColumn("embedding", F.when(F.coalesce(usable, F.lit(False)), F.col("embedding")))
    classes = saved(rows.where("embedding is not null").groupBy("label", "embedding")
                    .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    filed = classes.select("first", "label", "embedding").mapInPandas(lambda frames: _file(frames, threshold), "first long, table int, bucket long")
    crowd = filed.groupBy("bucket").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK_VECTORS).cast("int")
    met = (filed.join(crowd, "bucket").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("first"), "blocks").cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("first", "table", "bucket", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    compared = saved(met.join(classes, "first").repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "first")
                     .mapInPandas(lambda frames: _compare(frames, threshold), "item long, links long, root long"))
    labels = component_labels(compared.select(F.col("item").alias("a"), F.col("root").alias("b")))
    named = (classes.join(compared.groupBy(F.col("item").alias("first")).agg(F.sum("links").alias("links")), "first", "left")
             .join(labels.withColumnRenamed("item", "first"), "first", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    return (rows.join(named, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _file(frames: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """Each vector's buckets; vectors of another label or size never share one, but for rare clashes that the comparison sorts out."""
    for frame in frames:
        for (label, size), group in frame.groupby(["label", frame["embedding"].str.len()]):
            places = Buckets(size, threshold).of(_unit(group["embedding"])) + np.arange(TABLES) * 0x5851F42D4C957F2D
            places = places * 31 + int(pd.util.hash_array(np.array([f"{label}/{size}"], object))[0].view(np.int64))
            yield pd.DataFrame({"first": np.repeat(group["first"].to_numpy(), TABLES), "table": np.tile(np.arange(TABLES), len(group)), "bucket": places.ravel()})


def _compare(frames: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """Exact cosines within each pair of blocks, whose rows come one after another."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        key = frame[["bucket", "low", "high"]]
        done = len(frame) - int((key == key.iloc[-1]).all(axis=1)[::-1].cumprod().sum())
        rest = frame.iloc[done:]
        yield from _links(frame.iloc[:done], threshold)
    if rest is not None:
        yield from _links(rest, threshold)


def _links(frame: pd.DataFrame, threshold: float) -> Iterator[pd.DataFrame]:
    """Linked vectors with the number of vectors linked and the smallest one connected.

    A pair that already met in an earlier table is left to that one.
    """
    for (_, low, high), group in frame.groupby(["bucket", "low", "high"]):
        for _, same in group.groupby(["label", "table", group["embedding"].str.len()]):
            vectors = _unit(same["embedding"])
            left, right = np.nonzero(np.triu(vectors @ vectors.T >= threshold, 1))
            block = same["block"].to_numpy()
            apart = (block[left] != block[right]) | (low == high)
            left, right = left[apart], right[apart]
            if not len(left):
                continue
            places = Buckets(vectors.shape[1], threshold).of(vectors)
            table = same["table"].iloc[0]
            new = ~(places[left, :table] == places[right, :table]).any(1)
            left, right = left[new], right[new]
            if len(left):
                first, copies = same["first"].to_numpy(), same["copies"].to_numpy()
                links = np.bincount(left, copies[right], len(same)) + np.bincount(right, copies[left], len(same))
                items, roots = local_roots(first[left], first[right])
                yield pd.DataFrame({"item": items, "links": links[np.searchsorted(first, items)].astype(np.int64), "root": roots})
