"""What the removal of repeated passages shares, for words and for bytes.

All windows of a fixed length are dealt to anchors: places that depend on a
window's content alone, so equal windows have theirs at the same place. The
windows of one anchor follow each other and make a *stretch*. Whole stretches are
matched by fingerprint, which settles the inside of long repeats without looking
at single windows; only stretches at the ends of repeats stay open.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqflow.llm.text import PrefixHashes, mix
from seqflow.session import store

ROW = ["doc", "twin"]
PLACE = "doc long, twin long, at int, n int, anchor int"
STRETCHES = f"{PLACE}, whole long, core long"


def rows_of(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``doc, twin, text``: ``twin`` tells texts with the same or no key apart."""
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    single = rows.groupBy("doc").count().filter(F.col("doc").isNull() | (F.col("count") > 1)).isEmpty()
    twin = F.lit(0).cast("long") if single else F.xxhash64("text")
    return rows.select(F.coalesce("doc", F.lit(-1 << 62)).alias("doc"), twin.alias("twin"), "text")


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """For every ``i``, where the lowest of ``values[i:i + width]`` is, the first of equals."""
    at, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        ahead = at[np.minimum(np.arange(len(at)) + step, len(at) - 1)]
        at = np.where(values[ahead] < values[at], ahead, at)
        reach += step
    return at


class Stretches(NamedTuple):
    text: np.ndarray
    at: np.ndarray
    n: np.ndarray
    anchor: np.ndarray
    whole: np.ndarray
    core: np.ndarray


def stretches(prefix: PrefixHashes, bounds: np.ndarray, weight: np.ndarray, size: int, margin: int, width: int, core: tuple[int, int]) -> Stretches:
    """Deal the windows of ``size`` symbols of every text to anchors.

    A window's anchor is the place of the lowest weight among the ``width``
    places from its symbol ``margin`` on. ``core`` is the range around an anchor
    that all its windows hold.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.maximum(np.diff(bounds) - size + 1, 0))
    counts = np.bincount(text, minlength=len(bounds) - 1)
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + bounds[text]
    anchor = lowest(weight, width)[start + margin] if len(start) else start
    first = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(text, prepend=-1))
    n = np.diff(np.append(first, len(start)))
    text, at, anchor = text[first], start[first], anchor[first]
    whole = mix(prefix.spans(at, at + n - 1 + size) + n.astype(np.uint64))
    return Stretches(text, at - bounds[text], n, anchor - at, whole.view(np.int64), prefix.spans(anchor + core[0], anchor + core[1]).view(np.int64))


class Settled(NamedTuple):
    repeated: DataFrame  # stretches of which all windows are repeats
    open: DataFrame      # one of each kind of stretch that shares its core with others


def settle(found: DataFrame, keep_first: bool) -> Settled:
    """Match stretches by fingerprint. With ``keep_first``, the first occurrence
    in the order of rows and places is no repeat.

    Stretches are dealt out once, by core; most share theirs with no other and are
    dropped there."""
    core, kind = Window.partitionBy("core"), Window.partitionBy("core", "whole")
    place = ["doc", "twin", "at", "n", "anchor"]
    live = (found.repartition("core")
            .select("*", F.count("*").over(core).alias("sharing"), (F.min("whole").over(core) != F.max("whole").over(core)).alias("differ"))
            .filter("sharing > 1"))
    in_order = kind.orderBy(*place)
    repeated = F.rank().over(in_order) > 1 if keep_first else F.count("*").over(kind) > 1
    marked = live.select("core", *place, repeated.alias("repeated"), (F.col("differ") & (F.row_number().over(in_order) == 1)).alias("open"))
    marked = store(marked.filter("repeated OR open"))
    return Settled(marked.filter("repeated").select("doc", "twin", "at", "n"), marked.filter("open").select("core", *place))


def with_stretches(rows: DataFrame, places: DataFrame, columns: list[str]) -> DataFrame:
    """Each text with the list ``places`` of its open stretches; texts without any are left out."""
    by_row = store(places.groupBy(*ROW).agg(F.collect_list(F.struct(*columns)).alias("places")))
    return _joined(rows, by_row, "inner")


def with_spans(rows: DataFrame, places: DataFrame, size: int) -> DataFrame:
    """Each text with the list ``places`` of the spans ``at, end`` that its
    repeated windows cover; null if it has none."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for places in batch.column(2):
                at, n = np.array([(p["at"].as_py(), p["n"].as_py()) for p in places]).T
                order = np.argsort(at, kind="stable")
                at, end = at[order], np.maximum.accumulate((at + n - 1 + size)[order])
                first = np.append(True, at[1:] > end[:-1])
                last = np.append(first[1:], True)
                spans.append([{"at": a, "end": b} for a, b in zip(at[first].tolist(), end[last].tolist(), strict=True)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(spans, pa.list_(pa.struct({"at": pa.int32(), "end": pa.int32()})))], [*ROW, "places"])

    by_row = places.groupBy(*ROW).agg(F.collect_list(F.struct("at", "n")).alias("places"))
    by_row = store(by_row.mapInArrow(merge, "doc long, twin long, places array<struct<at:int,end:int>>"))
    return _joined(rows, by_row, "left")


def _joined(rows: DataFrame, by_row: DataFrame, how: str) -> DataFrame:
    """Places can be as many as the corpus is large, so they are never sent to every task:
    any corpus is joined in the same way, and the disk that takes is in proportion to it."""
    return rows.join(by_row.hint("merge"), ROW, how).select(*ROW, "text", "places")


def covered(n: int, spans: list[dict] | None) -> np.ndarray:
    """Which of ``n`` symbols the spans cover."""
    gone = np.zeros(n, bool)
    for span in spans or []:
        gone[span["at"]:span["end"]] = True
    return gone
