"""Connected components of a link table that fits no single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.session import materialize


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over the links of one batch: each node with the smallest node of its tree."""
    for links in batches:
        nodes, ends = np.unique(links[["a", "b"]].to_numpy(), return_inverse=True)
        parent = list(range(len(nodes)))
        for x, y in ends.reshape(-1, 2).tolist():
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            while parent[y] != y:
                parent[y] = y = parent[parent[y]]
            parent[max(x, y)] = min(x, y)
        for i, up in enumerate(parent):  # a parent is never larger, so it is final already
            parent[i] = parent[up]
        root = np.asarray(parent, dtype=np.int64)
        linked = root != np.arange(len(nodes))
        yield pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]})


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node that it can reach.

    ``links`` has two long columns ``a`` and ``b``.  Returns ``node`` and
    ``root``, one row per node that has a link to another node.

    Each batch of links is first thinned to a forest by union-find.  Then two
    steps alternate until nothing changes: every node hands its larger, then its
    smaller neighbours to the smallest node it knows.  This takes a number of
    steps about logarithmic in the longest chain, and no step gathers a
    component in one place.  The links are checkpointed after each step.
    """
    links = links.select("a", "b").where("a != b").mapInPandas(_forest, "a long, b long")
    links = materialize(links.distinct())
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(small.where("a != b").union(least.select("a", F.col("m").alias("b"))).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
