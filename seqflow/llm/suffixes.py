"""Removal of repeated byte strings with a sorted array of sampled suffixes.

A string of ``size`` bytes that occurs twice has its lowest k-gram at the same
place both times, so it is enough to sort the suffixes that start at such
anchors. Spark groups them by that k-gram. Within a group, mergesort compares
two suffixes by the length of their common prefix, found by binary search over
prefix hashes, in a logarithmic number of steps; equal hashes are verified
against the bytes. Neighbours in the sorted array share the longest prefixes;
hashes of what precedes the anchors extend the matches to the left.

Long repeats are settled before that, by stretches that are equal as a whole
(:mod:`.repeats`), so only the suffixes at the ends of repeats get sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cmp_to_key

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqflow.llm.repeats import STRETCHES, covered, rows_of, settle, stretches, with_spans, with_stretches
from seqflow.llm.text import PrefixHashes, byte_hashes, mix, pieces
from seqflow.session import store

SIZE = 100
GRAM = 32
SORT_BYTES = 1 << 20
CONTEXTS = "core long, doc long, twin long, at int, n int, anchor int, context binary"


def _find(size: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(2)):
                prefix = byte_hashes(piece)
                start = np.arange(len(piece.data))
                weight = prefix.spans(start, np.minimum(start + GRAM, len(start)))
                part = stretches(prefix, piece.bounds, weight, size, 0, size - GRAM + 1, (0, GRAM))
                row = pa.array(part.text + piece.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row), *(pa.array(x.astype(np.int32)) for x in (part.at, part.n, part.anchor)),
                     pa.array(part.whole), pa.array(part.core)], ["doc", "twin", "at", "n", "anchor", "whole", "core"])
    return find


def _cut(size: int):
    """The bytes of every open stretch."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {name.split()[0]: [] for name in CONTEXTS.split(", ")}
            held = 0
            for doc, twin, text, places in zip(*batch.columns, strict=True):
                data = text.as_py().encode()
                for place in places.as_py():
                    context = data[place["at"]:place["at"] + place["n"] - 1 + size]
                    for name, value in {**place, "doc": doc.as_py(), "twin": twin.as_py(), "context": context}.items():
                        out[name].append(value)
                    held += len(context)
                if held > SORT_BYTES:
                    yield _contexts(out)
                    out, held = {name: [] for name in out}, 0
            yield _contexts(out)
    return cut


def _contexts(out: dict[str, list]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(out[name], kinds[kind]) for name, kind in map(str.split, CONTEXTS.split(", "))], list(out))


class SuffixArray:
    """Suffixes of ``data`` from ``starts`` to ``ends``, sorted within their groups."""

    def __init__(self, data: bytes, groups: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data = data
        self.prefix = PrefixHashes(np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1))
        self.starts, self.ends = starts, ends
        group, start, end = groups.tolist(), starts.tolist(), ends.tolist()

        def compare(i: int, j: int) -> int:
            a, b = start[i], start[j]
            most = min(end[i] - a, end[j] - b)
            n = self._common(a, b, most)
            if n == most:
                return (end[i] - a) - (end[j] - b)
            return data[a + n] - data[b + n]

        self.order = np.array([], np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(group)] if group else []
        parts = [sorted(range(a, b), key=cmp_to_key(compare)) if b - a > 1 else [a] for a, b in zip(cuts, cuts[1:])]
        if parts:
            self.order = np.array([i for part in parts for i in part])
        ordered = self.order.tolist()
        #: Common prefix of each suffix with the one before it in the order; -1 where a group begins.
        self.common = np.array([-1 if k == 0 or group[ordered[k - 1]] != group[i] else self._common(
            start[ordered[k - 1]], start[i], min(end[ordered[k - 1]] - start[ordered[k - 1]], end[i] - start[i])) for k, i in enumerate(ordered)], np.int64)

    def _common(self, a: int, b: int, most: int) -> int:
        """Length of the common prefix of the suffixes at ``a`` and ``b``."""
        sums, shift = self._lists
        low, high = 0, most
        while low < high:
            n = (low + high + 1) // 2
            same = ((sums[a + n] - sums[a]) * shift[a] - (sums[b + n] - sums[b]) * shift[b]) & 0xFFFFFFFFFFFFFFFF == 0
            low, high = (n, high) if same else (low, n - 1)
        if self.data[a:a + low] == self.data[b:b + low]:
            return low
        return next(i for i in range(low) if self.data[a + i] != self.data[b + i])  # unequal strings with equal hashes

    @property
    def _lists(self) -> tuple[list[int], list[int]]:
        if not hasattr(self, "_as_lists"):
            self._as_lists = self.prefix.sums.tolist(), self.prefix.shift.tolist()
        return self._as_lists


def repeated_windows(table: dict[str, np.ndarray], contexts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches and offsets of windows that also occur in an earlier stretch of
    their group. Rows are sorted by ``core``, then by place."""
    lengths = np.array([len(c) for c in contexts])
    begin = np.cumsum(lengths) - lengths
    anchor = begin + table["anchor"]
    array = SuffixArray(b"".join(contexts), table["core"], anchor, begin + lengths)
    order, common = array.order, array.common
    following = np.append(common[1:], -1)
    before, n = table["anchor"][order], table["n"][order]
    rows, offsets = [], []
    for left in range(int(before.max(initial=-1)) + 1):
        # Windows that start ``left`` bytes before their anchor: the same run of
        # suffixes gives them the same right part, the hash the same left part.
        run = np.cumsum(common < size - left)
        live = np.flatnonzero((before >= left) & (before - left < n) & (np.maximum(common, following) >= size - left))
        if not len(live):
            continue
        at = anchor[order[live]]
        name = mix(array.prefix.spans(at - left, at) + run[live].astype(np.uint64))
        by_name = np.lexsort((order[live], name))
        again = np.append(False, name[by_name][1:] == name[by_name][:-1])
        found = order[live][by_name]
        first = found[np.maximum.accumulate(np.where(again, 0, np.arange(len(found))))]
        for i, j in zip(found[again].tolist(), first[again].tolist(), strict=True):
            if array.data[anchor[i] - left:anchor[i]] == array.data[anchor[j] - left:anchor[j]]:
                rows.append(i)
                offsets.append(int(table["anchor"][i]) - left)
    return np.array(rows, np.int64), np.array(offsets, np.int64)


def _sort(size: int):
    """Repeated windows among the contexts of a task, which come sorted by group."""
    names = [name.split()[0] for name in CONTEXTS.split(", ")]

    def solve(batch: pa.Table) -> pa.RecordBatch:
        table = {name: batch.column(name).to_numpy().astype(np.int64) for name in names[:-1]}
        row, offset = repeated_windows(table, batch.column("context").to_pylist(), size)
        return pa.RecordBatch.from_arrays(
            [pa.array(table["doc"][row]), pa.array(table["twin"][row]), pa.array((table["at"][row] + offset).astype(np.int32)),
             pa.array(np.ones(len(row), np.int32))], ["doc", "twin", "at", "n"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.column(6).nbytes for b in held) > SORT_BYTES:
                table = pa.Table.from_batches(held)
                core = table.column("core").to_numpy()
                whole_groups = int(np.searchsorted(core, core[-1]))  # the last group may go on
                if whole_groups:
                    yield solve(table.slice(0, whole_groups))
                held = table.slice(whole_groups).combine_chunks().to_batches()
        if held:
            yield solve(pa.Table.from_batches(held))
    return sort


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, kept = np.zeros((3, len(batch)), np.int64), []
        for i, (text, places) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
            data = (text.as_py() or "").encode()
            spans = places.as_py()
            counts[0, i] = len(data)
            if spans:
                gone = covered(len(data), spans)
                counts[1:, i] = gone.sum(), len(spans)
                data = np.frombuffer(data, np.uint8)[~gone].tobytes()
            kept.append(data)
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts), pa.array(kept, pa.binary())], ["key", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(docs: DataFrame, size: int = SIZE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed)
    and ``kept``: its UTF-8 bytes without those covered by a string of ``size``
    bytes that also starts earlier, in a row with a smaller key or before in the
    same row. A cut may fall inside a character, so ``kept`` is binary.

    A null text is empty. Rows with equal keys are ordered by their texts' hashes;
    repeated rows count as one document. Null keys come first.
    """
    if size <= GRAM:
        raise ValueError(f"strings must be longer than {GRAM} bytes")
    rows = rows_of(docs, key, text)
    settled = settle(rows.mapInArrow(_find(size), STRETCHES), keep_first=True)
    contexts = with_stretches(rows, settled.open, ["core", "at", "n", "anchor"]).mapInArrow(_cut(size), CONTEXTS)
    contexts = contexts.repartition("core").distinct()  # repeated rows are one document
    single = store(contexts.sortWithinPartitions("core", "doc", "twin", "at").mapInArrow(_sort(size), "doc long, twin long, at int, n int"))
    left = with_spans(rows, settled.repeated.unionByName(single), size)
    out = left.mapInArrow(_remove, "key long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumn("key", F.when(F.col("key") != -1 << 62, F.col("key"))).withColumnRenamed("key", key)
