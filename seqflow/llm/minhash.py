"""Near-duplicate documents by an inverted join of MinHash signatures.

A document is the set of its 5-word shingles. The share of equal coordinates of
two signatures estimates how similar the sets are. Documents are posted under
their coordinate values, but only under the rarest: two documents that agree in
``t`` of their shared-by-anyone values agree in one of the rarest ``m - t + 1``,
so the lists of frequent values are skipped. Within a list the collisions of two
signatures are counted, and pairs above the threshold group the documents whose
full sets are then compared.

Documents with equal sets are compared once. Tasks return a spanning forest of
what they link, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqflow.llm.components import Forest, connected_components, part_of, parts, tiles
from seqflow.llm.text import Piece, PrefixHashes, mix, pieces, words

SHINGLE = 5
SIMILARITY = (85, 100)
COORDINATES = 48
MISSED = 1e-6
LIST_PART = 1_500
SHINGLES_PART = 1_000_000

_SCALES = np.random.default_rng(7).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def match_threshold(coordinates: int, similarity: float, missed: float) -> int:
    """The most equal coordinates that a pair of this similarity falls short of
    with at most the probability ``missed``."""
    below, t = 0.0, 0
    while True:
        below += comb(coordinates, t) * similarity ** t * (1 - similarity) ** (coordinates - t)
        if below > missed:
            return t
        t += 1


def shingle_sets(piece: Piece) -> list[np.ndarray]:
    """Sorted fingerprints of the distinct shingles of every text; a text of fewer
    words has one, of all its words, and one without words none."""
    found = words(piece, lower=True)
    prefix = PrefixHashes(found.codes)
    sets = []
    start = np.arange(len(found.codes))
    hashes = prefix.spans(start, np.minimum(start + SHINGLE, len(found.codes)))
    for a, b in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True):
        if b - a > SHINGLE:
            sets.append(np.unique(hashes[a:b - SHINGLE + 1]))
        else:
            sets.append(prefix.spans(np.array([a]), np.array([b])) if b > a else np.empty(0, np.uint64))
    return sets


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch.column(1)):
            sets = shingle_sets(piece)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            digest = np.zeros((2, len(sets)), np.int64)
            signature = np.zeros((len(sets), COORDINATES), np.uint64)
            if len(full):
                every = np.concatenate(sets)
                first = (np.cumsum(sizes) - sizes)[full]
                digest[0, full] = np.add.reduceat(every, first).view(np.int64)
                digest[1, full] = np.add.reduceat(mix(every), first).view(np.int64)
                for i, scale in enumerate(_SCALES):
                    signature[full, i] = mix(np.minimum.reduceat(every * scale, first) + np.uint64(i))
            values = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES), pa.array(signature.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(piece.first, piece.n_texts), pa.array(sizes), pa.array(digest[0]), pa.array(digest[1]), values],
                ["key", "n_shingles", "digest1", "digest2", "signature"])


def _collide(threshold: int):
    """Links of documents of one list, or of two of its parts, by equal values."""
    def collide(table: pa.Table) -> pa.Table:
        keys, part = table.column("key").to_numpy(), table.column("part").to_numpy()
        values = table.column("values").combine_chunks()
        width = np.diff(values.offsets.to_numpy())
        grid = np.zeros((len(keys), COORDINATES), np.int64)
        grid[np.repeat(np.arange(len(keys)), width), table.column("places").combine_chunks().flatten().to_numpy()] = values.flatten().to_numpy()
        forest = Forest(len(keys))
        across = part.min() != part.max()
        for i in range(len(keys)):
            others = np.flatnonzero((forest.group != forest.group[i]) & ((part != part[i]) if across else True))
            others = others[others > i]
            equal = ((grid[others] == grid[i]) & (grid[i] != 0)).sum(axis=1)
            if (equal >= threshold).any():
                forest.link(i, others[equal >= threshold])
        a, b = np.array(forest.links, np.int64).reshape(-1, 2).T
        return pa.table({"a": keys[a], "b": keys[b]})
    return collide


def _confirm(share: int, of: int):
    """Links of documents of one group, or of two of its parts, by their full sets."""
    def confirm(table: pa.Table) -> pa.Table:
        keys, part = table.column("key").to_numpy(), table.column("part").to_numpy()
        sets = [s for piece in pieces(table.column("text").combine_chunks()) for s in shingle_sets(piece)]
        sizes = np.array([len(s) for s in sets])
        order = np.argsort(sizes, kind="stable")
        keys, part, sizes = keys[order], part[order], sizes[order]
        ids = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        mine = np.zeros(int(ids.max()) + 1, np.int64)
        forest = Forest(len(keys))
        across = part.min() != part.max()
        for i in range(len(keys)):
            # Only sets of up to size * of / share can be similar enough.
            last = int(np.searchsorted(sizes, sizes[i] * of // share, "right"))
            others = np.arange(i + 1, last)
            others = others[(forest.group[others] != forest.group[i]) & ((part[others] != part[i]) if across else True)]
            if not len(others):
                continue
            own = ids[starts[i]:ends[i]]
            mine[own] = 1
            if 2 * len(others) > last - i - 1:
                shared = np.add.reduceat(mine[ids[starts[i + 1]:ends[last - 1]]], starts[i + 1:last] - starts[i + 1])[others - i - 1]
            else:
                shared = np.array([mine[ids[starts[j]:ends[j]]].sum() for j in others])
            mine[own] = 0
            linked = others[of * shared >= share * (sizes[i] + sizes[others] - shared)]
            if len(linked):
                forest.link(i, linked)
        a, b = np.array(forest.links, np.int64).reshape(-1, 2).T
        return pa.table({"a": keys[a], "b": keys[b]})
    return confirm


def _candidate_groups(sets: DataFrame, threshold: int) -> DataFrame:
    """``node, component`` of documents whose signatures collide often enough.
    Takes ``key, signature`` of documents with different sets."""
    posted = sets.select("key", F.posexplode("signature").alias("place", "value"))
    shared = posted.groupBy("value").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    mine = (posted.join(shared, "value").groupBy("key").agg(F.array_sort(F.collect_list(F.struct("n", "value", "place"))).alias("shared"))
            .filter(F.size("shared") >= threshold).checkpoint())
    rare = F.slice("shared", F.lit(1), F.size("shared") - threshold + 1)
    lists = mine.select("key", F.explode(rare).alias("under"), F.col("shared.value").alias("values"), F.col("shared.place").alias("places"))
    n_parts = parts(F.col("under.n"), LIST_PART)
    part = part_of(F.col("key"), n_parts)
    dealt = lists.select(F.col("under.value").alias("value"), "key", "values", "places", part.alias("part"), F.explode(tiles(part, n_parts)).alias("tile"))
    return connected_components(dealt.groupBy("value", "tile").applyInArrow(_collide(threshold), "a long, b long"))


def near_duplicates(docs: DataFrame, similarity: tuple[int, int] = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row its ``key``, ``n_shingles``, ``component_id`` (smallest key
    reachable by links) and ``kept`` (it is that smallest key).

    Documents link if their sets' intersection is at least ``similarity[0] /
    similarity[1]`` of the union. Those without words and rows with a null key
    link with nothing; their component is their own key.
    """
    share, of = similarity
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    signed = rows.mapInArrow(_sign, "key long, n_shingles long, digest1 long, digest2 long, signature array<long>").checkpoint()
    digest = ["n_shingles", "digest1", "digest2"]
    distinct = (signed.filter("n_shingles > 0 and key is not null").groupBy(*digest)
                .agg(F.min_by("signature", "key").alias("signature"), F.min("key").alias("rep")).checkpoint())
    groups = _candidate_groups(distinct.select(F.col("rep").alias("key"), "signature"), match_threshold(COORDINATES, share / of, MISSED))
    members = groups.join(distinct.select(F.col("rep").alias("node"), "n_shingles"), "node")
    sizes = members.groupBy("component").agg(parts(F.sum("n_shingles"), SHINGLES_PART).alias("n_parts"))
    part = part_of(F.col("node"), F.col("n_parts"))
    dealt = (members.join(sizes, "component").select(F.col("node").alias("key"), "component", part.alias("part"), F.explode(tiles(part, F.col("n_parts"))).alias("tile"))
             .join(rows.dropDuplicates(["key"]) if rows.select("key").distinct().count() < rows.count() else rows, "key"))
    links = connected_components(dealt.groupBy("component", "tile").applyInArrow(_confirm(share, of), "a long, b long"))
    classes = distinct.join(links.withColumnRenamed("node", "rep"), "rep", "left").select(*digest, F.coalesce("component", "rep").alias("component"))
    component = F.coalesce("component", "key")
    return (signed.join(classes, digest, "left").withColumn("component", F.when(F.col("key").isNotNull(), component))
            .select(F.col("key").alias(key), "n_shingles", F.col("component").alias("component_id"),
                    F.coalesce(F.col("key") == F.col("component"), F.lit(True)).alias("kept")))
