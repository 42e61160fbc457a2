"""Groups of linked rows, and work on all pairs of a group in bounded tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; the component is
    its smallest node.

    Each round hangs every node's larger neighbours on its smallest one, then its
    smaller neighbours likewise, until all nodes hang on their component's
    smallest node. That takes about the logarithm of the longest path in rounds;
    each is written to the checkpoint folder.
    """
    a, b = F.col("a"), F.col("b")
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter(a != b).distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        links = both.join(least, "a").filter(b > a).select(b.alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(least, "a").filter(b != F.col("least")).select(b.alias("a"), F.col("least").alias("b"))
        links = smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if state == before:
            break
        before = state
    tops = links.select(b.alias("node"), b.alias("component")).distinct()
    return links.select(a.alias("node"), b.alias("component")).unionByName(tops)


def parts(group_size: Column, part_size: int) -> Column:
    """Into how many parts a group is cut so that they hold ``part_size`` on average."""
    return F.greatest(F.ceil(group_size / part_size), F.lit(1)).cast("int")


def part_of(key: Column, n_parts: Column) -> Column:
    return F.pmod(F.xxhash64(key), n_parts).cast("int")


def tiles(part: Column, n_parts: Column) -> Column:
    """The pairs of parts in which a row meets all others of its group: as many
    structs ``i, j`` as there are parts, with ``i <= j``."""
    return F.transform(F.sequence(F.lit(0), n_parts - 1), lambda other: F.struct(
        F.least(part, other).alias("i"), F.greatest(part, other).alias("j")))


class Forest:
    """Keeps those links of one task that join two groups: fewer than its nodes."""

    def __init__(self, n: int):
        self.group = np.arange(n)
        self.links: list[tuple[int, int]] = []

    def link(self, node: int, others: np.ndarray) -> None:
        groups, example = np.unique(self.group[others], return_index=True)
        new = groups != self.group[node]
        if new.any():
            self.links += [(node, int(others[i])) for i in example[new]]
            self.group[np.isin(self.group, groups[new])] = self.group[node]
