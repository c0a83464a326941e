"""Connected components of a graph whose links are spread over a cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onhand.session import ensure_checkpoint_dir


def forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest node it is linked with over (left, right)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(before, root):
            return root


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of links by links to the smallest node of each local component."""
    for batch in batches:
        links = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        nodes, at = np.unique(links, return_inverse=True)
        at = at.reshape(links.shape)
        root = forest(len(nodes), at[0], at[1])
        moved = root != np.arange(len(nodes))
        yield pa.record_batch([pa.array(nodes[moved]), pa.array(nodes[root[moved]])],
                              names=["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (two long columns) that has a smaller partner.

    ``component`` is the smallest id reachable. Ids missing from the result are the smallest of
    their component, or alone. Links are contracted within each batch and then by alternating
    large-star and small-star steps, each checkpointed, until every node points straight to
    its component. The number of steps grows with the logarithm of the longest path.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    stars = (links.where(f"{a} is not null and {b} is not null and {a} <> {b}")
             .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .mapInArrow(_contract, "a long, b long").distinct().checkpoint())
    state = lambda s: s.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    seen = state(stars)
    while seen[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = (both.join(low, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        stars = (large.join(low, "a").where("b <> low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.withColumnRenamed("low", "b")).distinct().checkpoint())
        now = state(stars)
        if now == seen:
            break
        seen = now
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
