"""Removal of long passages that occur more than once, by recompression.

Texts are rewritten in rounds. In each, runs of one symbol and then pairs of
neighbours are replaced by new symbols. Which pairs merge depends on the two
symbols alone, and a new symbol's name is a fingerprint of what it replaces, so
all tasks of the Spark job give equal strings equal names without asking each
other. Two occurrences of a passage are therefore rewritten alike except near
their ends, and the lowest symbol inside a window is an anchor that all its
occurrences share. Spark matches the stretches around anchors and counts single
windows only where stretches differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqflow.llm.repeats import STRETCHES, covered, rows_of, settle, stretches, with_spans, with_stretches
from seqflow.llm.text import PrefixHashes, mix, pieces, words
from seqflow.session import store

WINDOW = 35
#: The most words that a symbol may stand for after each round.
ROUNDS = (2, 3)
#: Words at either end of a window whose symbols may depend on what lies outside:
#: in each round a run that is cut off, and one symbol that may merge with it.
MARGIN = sum(2 * most for most in ROUNDS)


def recompress(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names and first words of the symbols that remain after all rounds."""
    names, at = codes, np.arange(len(codes))
    first = np.zeros(len(codes) + 1, bool)
    first[bounds] = True
    for number, most in enumerate(ROUNDS):
        ends = np.append(at[1:], len(codes))
        # Runs of one symbol.
        new = np.append(True, (names[1:] != names[:-1]) | first[at[1:]])[:len(names)]
        run = np.flatnonzero(new)
        count = np.diff(np.append(run, len(names)))
        merge = (count > 1) & (np.append(at[run[1:]], len(codes))[:len(run)] - at[run] <= most)
        names = names.copy()
        names[run[merge]] = mix(names[run[merge]] * np.uint64(3) + count[merge].astype(np.uint64))
        keep = new | ~np.repeat(merge, count)
        names, at = names[keep], at[keep]
        # Pairs of a left and a right symbol.
        ends = np.append(at[1:], len(codes))
        left = (mix(names + np.uint64(number)) & np.uint64(1)).astype(bool)
        pair = np.flatnonzero(left[:-1] & ~left[1:] & ~first[at[1:]] & (ends[1:] - at[:-1] <= most))
        names[pair] = mix(names[pair] * np.uint64(5) + mix(names[pair + 1]))
        keep = np.ones(len(names), bool)
        keep[pair + 1] = False
        names, at = names[keep], at[keep]
    return names, at


def _find(size: int):
    width = size - 2 * MARGIN - ROUNDS[-1] + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(2)):
                found = words(piece)
                weight = np.full(len(found.codes), ~np.uint64(0))
                names, at = recompress(found.codes, found.bounds)
                weight[at] = names
                part = stretches(PrefixHashes(found.codes), found.bounds, weight, size, MARGIN, width, (-MARGIN, size - MARGIN - width + 1))
                row = pa.array(part.text + piece.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row), *(pa.array(x.astype(np.int32)) for x in (part.at, part.n, part.anchor)),
                     pa.array(part.whole), pa.array(part.core)], ["doc", "twin", "at", "n", "anchor", "whole", "core"])
    return find


def _windows(size: int):
    """Fingerprints of the single windows of open stretches."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(3)
            at, n = (np.asarray(places.flatten().field(i)).astype(np.int64) for i in (0, 1))
            edges = places.offsets.to_numpy() - places.offsets.to_numpy()[0]
            for piece in pieces(batch.column(2)):
                found = words(piece)
                mine = slice(edges[piece.first], edges[piece.first + piece.n_texts])
                text = np.repeat(np.arange(piece.n_texts), np.diff(edges[piece.first:piece.first + piece.n_texts + 1]))
                many = n[mine]
                text = np.repeat(text, many)
                start = np.repeat(at[mine], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                absolute = start + found.bounds[text]
                row = pa.array(text + piece.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row), pa.array(start.astype(np.int32)),
                     pa.array(PrefixHashes(found.codes).spans(absolute, absolute + size).view(np.int64))], ["doc", "twin", "at", "window"])
    return cut


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = batch.column(3)
        out = {"key": [], "n_words": [], "n_removed": [], "text": []}
        for piece in pieces(batch.column(2)):
            found = words(piece)
            for i in range(piece.n_texts):
                a, b = found.bounds[i], found.bounds[i + 1]
                gone = covered(b - a, places[piece.first + i].as_py())
                left = np.flatnonzero(~gone) + a
                out["n_words"].append(b - a)
                out["n_removed"].append(int(gone.sum()))
                data = piece.data[found.start[a]:found.end[b - 1]].tobytes() if b > a else b""
                base = found.start[a] if b > a else 0
                out["text"].append(b" ".join(data[s:e] for s, e in zip((found.start[left] - base).tolist(), (found.end[left] - base).tolist(), strict=True)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(out["n_words"], pa.int64()), pa.array(out["n_removed"], pa.int64()), pa.array(out["text"], pa.binary()).cast(pa.string())],
            ["key", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's ``key``, ``n_words``, ``n_removed`` and ``text`` without the
    words covered by ``size`` consecutive words that also start anywhere else.

    The words left are joined by one space. All occurrences go, the first too. A
    null or empty text has no words; repeated rows are repeats of each other.
    """
    if size < 2 * MARGIN + 2 * ROUNDS[-1]:
        raise ValueError(f"passages of {size} words are too short to have an anchor")
    rows = rows_of(docs, key, text)
    settled = settle(rows.mapInArrow(_find(size), STRETCHES), keep_first=False)
    windows = with_stretches(rows, settled.open, ["at", "n"]).mapInArrow(_windows(size), "doc long, twin long, at int, window long")
    windows = store(windows)
    again = windows.groupBy("window").count().filter("count > 1").select("window")
    single = windows.join(again, "window").select("doc", "twin", "at", F.lit(1).alias("n"))
    left = with_spans(rows, settled.repeated.unionByName(single), size)
    out = left.mapInArrow(_remove, "key long, n_words long, n_removed long, text string")
    return out.select(F.when(F.col("key") != -1 << 62, F.col("key")).alias(key), "n_words", "n_removed", F.col("text").alias(text))
