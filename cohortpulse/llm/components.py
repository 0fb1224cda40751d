"""Connected components of links between numbered items."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortpulse.session import saved


def component_labels(links: DataFrame) -> DataFrame:
    """Rows (item, component) for every item in ``links`` (a, b); a component is named by its smallest item.

    Each round merges every item into its smallest neighbour and goes on with
    the links between merged items, so the links shrink quickly.  Links of an
    item with itself count: the item gets a row.
    """
    links = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels = links.select(F.col("a").alias("item")).union(links.select("b")).distinct().withColumn("component", F.col("item"))
    while not (links := links.where("a < b")).isEmpty():
        both = links.union(links.select("b", "a"))
        merged = saved(both.groupBy(F.col("a").alias("from")).agg(F.min("b").alias("to")).withColumn("to", F.least("from", "to")))
        labels = saved(labels.join(merged, F.col("component") == F.col("from"), "left")
                       .select("item", F.coalesce("to", "component").alias("component")))
        left, right = merged.toDF("a", "c"), merged.toDF("b", "d")
        links = saved(links.join(left, "a").join(right, "b")
                      .select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct())
    return labels


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct items of some links, each with the smallest item it is connected to through them."""
    items, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = places[:len(a)], places[len(a):]
    roots = np.arange(len(items))
    while True:
        lower = np.minimum(roots[left], roots[right])
        new = roots.copy()
        np.minimum.at(new, roots[left], lower)
        np.minimum.at(new, roots[right], lower)
        new = new[new]
        if np.array_equal(new, roots):
            return items, items[roots]
        roots = new
