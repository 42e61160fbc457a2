"""Words and substring fingerprints of many texts at once, with numpy.

Texts arrive as Arrow string columns. Their bytes are handled in pieces of a
few MB (whole texts only), so the arrays of a task stay small however many
rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

PIECE_BYTES = 2 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20260302).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_AS_IS = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_AS_IS >= 65) & (_AS_IS <= 90), _AS_IS + 32, _AS_IS).astype(np.uint8)
_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

_powers = {m: np.ones(1, np.uint64) for m in (_MULTIPLIER, _INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class PrefixHashes:
    """Polynomial hashes of all prefixes of a sequence of 64-bit symbols, from
    which the fingerprint of any span follows in constant time."""

    def __init__(self, symbols: np.ndarray):
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _power(_MULTIPLIER, len(symbols)), out=self.sums[1:])
        self.shift = _power(_INVERSE, len(symbols) + 1)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.shift[start])


class Piece(NamedTuple):
    """Consecutive texts of a column: rows ``first`` to ``first + len(bounds) - 1``,
    row ``i`` of them at bytes ``bounds[i]:bounds[i + 1]`` of ``data``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a string column into pieces of about ``limit`` bytes; null reads as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield Piece(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


class Words(NamedTuple):
    """Words of a piece: byte spans, fingerprints, and the first word of each text
    (``bounds`` as in :class:`Piece`)."""

    start: np.ndarray
    end: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


def words(piece: Piece, lower: bool = False) -> Words:
    """Words ``[^\\x20\\x09-\\x0D]+`` of every text; ``lower`` folds A-Z first."""
    inside = np.zeros(len(piece.data) + 1, bool)
    inside[:-1] = _IN_WORD[piece.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = piece.bounds[:-1]
    begins[cuts] = inside[cuts]
    start = np.flatnonzero(begins)
    ends = np.zeros(len(piece.data) + 1, bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    ends[cuts[1:]] |= inside[cuts[1:] - 1] & (cuts[1:] > 0)
    end = np.flatnonzero(ends)
    data = (_LOWER if lower else _AS_IS)[piece.data[inside[:-1]]]
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    spelt = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
    distinct = spelt.dictionary.to_pylist()
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))[spelt.indices.to_numpy()]
    return Words(start, end, codes, np.searchsorted(start, piece.bounds))


def byte_hashes(piece: Piece) -> PrefixHashes:
    return PrefixHashes(_BYTE_CODES[piece.data])


def owners(bounds: np.ndarray) -> np.ndarray:
    """For every element, the index of the text that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def windows(codes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and fingerprints of all runs of ``size`` symbols inside one text."""
    last = np.repeat(bounds[1:], np.diff(bounds))
    start = np.arange(len(codes))
    start = start[start + size <= last]
    return start, PrefixHashes(codes).spans(start, start + size)
