"""Near-duplicate embeddings by an exact metric range join.

On the unit sphere a cosine bound is a distance bound. Large labels get pivots of
their own, and every vector is at home in the cell of its nearest pivot. By the
triangle inequality, a neighbour within distance ``r`` can be at home in another
cell only if the vector is at most ``r`` beyond the plane midway between the two
pivots and at most ``r`` outside the ball that holds that cell, so the vector also
visits those cells. Cells then join on their own: each vector is compared with
those at home in the cells it is in, and meets every other vector exactly once.
Large cells are cut into parts that are compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqflow.llm.components import Forest, connected_components, part_of, parts

SIMILARITY = 0.98
CELL_SIZE = 5_000
MOST_PIVOTS = 512
PART_SIZE = 8_000
#: Vectors of a part that are compared with the others at a time.
ROWS_AT_ONCE = 512
ROUNDING = 1e-9


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / largest
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


class Pivots:
    """Pivots of the groups (label and length) that are large enough to be cut."""

    def __init__(self, rows: list, reach: float):
        groups: dict[tuple[str, int], list] = {}
        for label, dims, vector in rows:
            groups.setdefault((label, dims), []).append(vector)
        self.at = {group: _unit(np.array(vectors)) for group, vectors in groups.items()}
        self.apart = {group: _distances(at, at) for group, at in self.at.items()}
        self.radius = {group: np.full(len(at), 2.0) for group, at in self.at.items()}
        self.reach = reach + ROUNDING

    def nearest(self, group: tuple[str, int], unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's distances from all pivots, and which of them is nearest."""
        away = _distances(unit, self.at[group])
        return away, away.argmin(axis=1)

    def visited(self, group: tuple[str, int], away: np.ndarray, nearest: np.ndarray) -> np.ndarray:
        """Which cells can hold a neighbour of each vector."""
        own = away[np.arange(len(away)), nearest][:, None]
        beyond = away ** 2 - own ** 2 <= 2 * self.reach * self.apart[group][nearest] + ROUNDING
        inside = away <= self.radius[group] + self.reach
        beyond &= inside
        beyond[np.arange(len(away)), nearest] = True
        return beyond


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * a @ b.T, 0))


def _by_group(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    names = pa.StructArray.from_arrays([batch.column("label"), batch.column("dims")], ["label", "dims"]).to_pylist()
    rows: dict[tuple[str, int], list[int]] = {}
    for i, name in enumerate(names):
        rows.setdefault((name["label"], name["dims"]), []).append(i)
    for group, some in rows.items():
        yield group, batch.take(pa.array(some))


def _pivots(distinct: DataFrame, similarity: float, cell_size: int) -> Pivots:
    """One pivot for every ``cell_size`` vectors of a group, fewer if that would
    make more than ``MOST_PIVOTS`` in all groups together."""
    group = ["label", "dims"]
    n = distinct.count()
    per_pivot = max(cell_size, -(-n // MOST_PIVOTS))
    large = distinct.groupBy(*group).count().filter(F.col("count") >= 2 * per_pivot)
    # About four candidates for each pivot. A group left without any is one cell.
    drawn = F.pmod(F.xxhash64("rep"), F.lit(1 << 40)) / (1 << 40) < 4 / F.lit(per_pivot)
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64("rep"), "rep"))
    rows = (distinct.filter(drawn).join(F.broadcast(large), group).withColumn("rank", rank)
            .filter(F.col("rank") <= F.floor(F.col("count") / per_pivot)).select(*group, "vector").collect())
    pivots = Pivots(rows, float(np.sqrt(2 - 2 * similarity)))
    if not rows:
        return pivots

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        radius = {group: np.zeros(len(at)) for group, at in pivots.at.items()}
        for batch in batches:
            for group, some in _by_group(batch):
                if group in radius:
                    away, nearest = pivots.nearest(group, _unit(_matrix(some.column("vector"))))
                    np.maximum.at(radius[group], nearest, away.min(axis=1))
        yield pa.RecordBatch.from_pylist(
            [{"label": label, "dims": dims, "cell": i, "radius": r} for (label, dims), all_cells in radius.items() for i, r in enumerate(all_cells.tolist())],
            pa.schema({"label": pa.string(), "dims": pa.int32(), "cell": pa.int32(), "radius": pa.float64()}))

    measured = distinct.select(*group, "vector").mapInArrow(measure, "label string, dims int, cell int, radius double")
    for label, dims, cell, radius in measured.groupBy(*group, "cell").agg(F.max("radius")).collect():
        pivots.radius[label, dims][cell] = radius
    return pivots


def _cells(distinct: DataFrame, similarity: float, cell_size: int) -> DataFrame:
    """A row ``rep, label, size, vector, cell, home`` for each cell a vector is in."""
    pivots = _pivots(distinct, similarity, cell_size)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, some in _by_group(batch):
                row, cell, home = np.arange(len(some)), np.zeros(len(some)), np.ones(len(some), bool)
                if group in pivots.at:
                    away, nearest = pivots.nearest(group, _unit(_matrix(some.column("vector"))))
                    row, cell = np.nonzero(pivots.visited(group, away, nearest))
                    home = cell == nearest[row]
                out = some.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*out.columns, pa.array(cell.astype(np.int32)), pa.array(home)], [*out.schema.names, "cell", "home"])

    return distinct.mapInArrow(deal, "rep long, label string, size long, dims int, vector array<double>, cell int, home boolean")


def _compare(similarity: float):
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        home = table.column("as_home").to_numpy()
        rep, size = table.column("rep").to_numpy(), table.column("size").to_numpy()
        unit = _unit(_matrix(table.column("vector").chunk(0)))
        probes, homes = np.flatnonzero(~home), np.flatnonzero(home)
        links = np.zeros(len(probes), np.int64)
        forest = Forest(len(rep))
        others = np.ascontiguousarray(unit[homes].T)
        for first in range(0, len(probes) if len(homes) else 0, ROWS_AT_ONCE):
            some = probes[first:first + ROWS_AT_ONCE]
            cosines = unit[some] @ others
            i, j = np.nonzero(cosines >= similarity - ROUNDING)
            near = cosines[i, j] >= similarity
            for k in np.flatnonzero(np.abs(cosines[i, j] - similarity) < ROUNDING):
                near[k] = unit[some[i[k]]].dot(unit[homes[j[k]]]) >= similarity
            near &= rep[some[i]] != rep[homes[j]]
            i, j = i[near], homes[j[near]]
            np.add.at(links, first + i, size[j])
            cuts = np.flatnonzero(np.diff(i, prepend=-1))
            for a, b in zip(cuts, np.append(cuts[1:], len(i))):
                forest.link(some[i[a]], j[a:b])
        a, b = np.array(forest.links, np.int64).reshape(-1, 2).T
        none = np.full(len(a), 0)
        return pa.table({"rep": np.concatenate([rep[probes], rep[a]]), "links": np.concatenate([links, none]),
                         "other": pa.array(np.concatenate([links, rep[b]]), mask=np.arange(len(probes) + len(a)) < len(probes))})
    return compare


def near_duplicates(vectors: DataFrame, similarity: float = SIMILARITY, key: str = "vec_id",
                    vector: str = "embedding", label: str = "label", cell_size: int = CELL_SIZE) -> DataFrame:
    """For every row its ``key``, ``n_links`` (other vectors of the same label
    with at least this cosine), ``component_id`` (smallest key reachable by
    links) and ``kept`` (it is that smallest key).

    Rows with a null key or label and vectors that are null, empty, zero or hold
    null or non-finite numbers link with nothing; their component is their own
    key. Vectors of different lengths don't link. Repeated rows link with each
    other like any other copies. ``cell_size`` is about how many vectors of a label
    share a pivot; it changes the work, not the result.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(label).cast("string").alias("label"),
                          F.when(usable, F.transform(vector, lambda x: x.cast("double") + 0.0)).alias("vector"))
    # Copies are compared once, however many there are.
    distinct = (rows.filter(F.col("vector").isNotNull()).groupBy("label", "vector").agg(F.min("key").alias("rep"), F.count("*").alias("size"))
                .select("rep", "label", "size", F.size("vector").alias("dims"), "vector").checkpoint())
    cells = _cells(distinct, similarity, cell_size).checkpoint()
    cell = ["label", "dims", "cell"]
    sizes = cells.groupBy(*cell).agg(parts(F.count_if("home"), PART_SIZE).alias("home_parts"), parts(F.count("*"), PART_SIZE).alias("all_parts"))
    dealt = cells.join(F.broadcast(sizes) if sizes.count() < 100_000 else sizes, cell)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = [*cell, "rep", "size", "vector"]
    probes = dealt.select(*columns, F.lit(False).alias("as_home"), part_of(F.col("rep"), F.col("all_parts")).alias("i"), every("home_parts").alias("j"))
    homes = dealt.filter("home").select(
        *columns, F.lit(True).alias("as_home"), every("all_parts").alias("i"), part_of(F.col("rep"), F.col("home_parts")).alias("j"))
    found = probes.unionByName(homes).groupBy(*cell, "i", "j").applyInArrow(_compare(similarity), "rep long, links long, other long").checkpoint()
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    components = connected_components(found.filter("other is not null").select(F.col("rep").alias("a"), F.col("other").alias("b")))
    classes = (distinct.join(links, "rep", "left").join(components.withColumnRenamed("node", "rep"), "rep", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component")))
    joined = rows.join(classes, ["label", "vector"], "left")
    component = F.coalesce("component", "key")
    return joined.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.coalesce(F.col("key") == component, F.lit(True)).alias("kept"))
