"""Centroid clustering of vectors in exact integer arithmetic.

Each round files the few centroids in a vantage-point tree, which every task
gets as a broadcast.  A node of the tree is a centroid; the other centroids below
it are split into those near it and those further away.  For a vector, the
tree is searched best first: the node that could hold the nearest centroid is
opened next, until no node can hold one as near as the best found.

Only sums per cluster and task leave the tasks, never vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortpulse.session import saved

#: Components times ``scale`` must be below this, so that squared distances of 64 components fit in 64 bits.
MOST = 1 << 27


class CentroidTree:
    """Vantage-point tree over the rows of ``centroids``."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.number, self.near, self.far, self.radius, self.edge = [], [], [], [], []
        self._add(np.arange(len(centroids)))
        self.number, self.near, self.far = (np.array(x, np.int64) for x in (self.number, self.near, self.far))
        self.radius, self.edge = np.array(self.radius), np.array(self.edge)

    def _add(self, numbers: np.ndarray) -> int:
        """Add a node for ``numbers``; its place, or -1 if there are none."""
        if not len(numbers):
            return -1
        place, first = len(self.number), numbers[0]
        gaps = self.centroids[numbers[1:]] - self.centroids[first]
        distance = np.sqrt((gaps * gaps).sum(1))
        order = np.argsort(distance, kind="stable")
        near, far = np.array_split(order, 2)
        self.number.append(first)
        self.radius.append(distance[near[-1]] if len(near) else 0.0)
        self.edge.append(distance[far[0]] if len(far) else 0.0)
        self.near.append(-1)
        self.far.append(-1)
        self.near[place], self.far[place] = self._add(numbers[1:][near]), self._add(numbers[1:][far])
        return place

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest centroid of each vector (the smallest of equally near ones) and its squared distance.

        All vectors search at the same time, each in its own order.  ``least``
        holds what distance the centroids of a node must have at least; a node
        that might hold an equally near one is opened too.
        """
        least = np.full((len(vectors), len(self.number)), np.inf)
        least[:, 0] = 0
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        cluster = np.full(len(vectors), len(self.number))
        open_ = np.arange(len(vectors))
        while len(open_):
            node = least[open_].argmin(1)
            bound = least[open_, node]
            promising = bound <= np.sqrt(best[open_])
            open_, node, bound = open_[promising], node[promising], bound[promising]
            least[open_, node] = np.inf
            number = self.number[node]
            gaps = vectors[open_] - self.centroids[number]
            squared = np.einsum("ij,ij->i", gaps, gaps)
            better = (squared < best[open_]) | ((squared == best[open_]) & (number < cluster[open_]))
            best[open_[better]], cluster[open_[better]] = squared[better], number[better]
            distance = np.sqrt(squared)
            for child, gap in ((self.near[node], distance - self.radius[node]), (self.far[node], self.edge[node] - distance)):
                # The roots are rounded, so bounds are lowered by more than their error.
                gap = gap - 1e-9 * (distance + self.radius[node] + self.edge[node])
                has = child >= 0
                least[open_[has], child[has]] = np.maximum(bound, gap)[has]
        return cluster, best


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def cluster_vectors(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64) -> DataFrame:
    """Rows (vec_id, cluster, distance, cluster_inertia, inertia, centroid) for the usable ``embeddings`` (vec_id, embedding).

    A vector is usable if it has ``size`` components, none of them null, not
    finite or, times ``scale``, 2^27 or more in size; the others are left out.  Components
    become the integers floor(scale * x).  The first centroids are the vectors with the smallest SHA-256 of
    ``1:<vec_id>``, in that order.  In each round every vector joins
    the nearest centroid (squared Euclidean distance; of equally near ones the smaller
    number), then centroids become the floors of their vectors' means; a centroid without
    vectors stays.  ``distance`` is squared; inertias are its sums over the cluster and over all.

    Repeated rows count each time and a null vec_id is hashed as an empty one.  With
    fewer vectors than ``clusters``, each starts a cluster; without any, there are no rows.
    """
    spark = embeddings.sparkSession
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    usable = (F.size("embedding") == size) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < MOST))
    vectors = embeddings.where(F.coalesce(usable, F.lit(False))).select("vec_id", whole.alias("vector"))

    order = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = vectors.orderBy(order, "vec_id", "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, size)
    if not len(centroids):
        return vectors.selectExpr("vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "vector as centroid")

    for _ in range(rounds):
        tree = spark.sparkContext.broadcast(CentroidTree(centroids))

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals, members = np.zeros(tree.value.centroids.shape, np.int64), np.zeros(len(tree.value.centroids), np.int64)
            for batch in batches:
                found = _matrix(batch.column(0), size)
                cluster, _ = tree.value.nearest(found)
                for number in np.unique(cluster):
                    totals[number] += found[cluster == number].sum(0)
                members += np.bincount(cluster, minlength=len(members))
            yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(members)), "members": members, "totals": list(totals)})

        parts = vectors.select("vector").mapInArrow(add_up, "cluster long, members long, totals array<long>")
        sums = (parts.select("cluster", "members", F.posexplode("totals").alias("place", "total")).groupBy("cluster", "place")
                .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members")))
        # One row for each component of a centroid.
        for row in sums.where("members > 0").collect():
            centroids[row.cluster, row.place] = int(row.total) // row.members

    tree = spark.sparkContext.broadcast(CentroidTree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = tree.value.nearest(_matrix(batch.column(1), size))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = saved(vectors.mapInArrow(assign, f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"))
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    summary = spark.createDataFrame([(number, total, sum(inertia.values()), centroids[number].tolist()) for number, total in inertia.items()],
                                    "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
