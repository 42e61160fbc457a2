"""Adaptive context-mixing range coder for blocks of token ids.

A block is cut into lanes that are coded side by side, one id of each lane per
step, under one model that learns from every step. The model mixes three
predictions of the next id: its frequency so far (order 0), the id that last
followed the previous id (order 1) and the one that last followed the previous
two (order 2). How much the two single guesses weigh depends on how often
guesses of the same standing came true. Coder and decoder update the model
alike, so a block needs nothing but itself to be read.

Layout of a block, all little-endian: magic, number of ids, lanes, vocabulary
size and CRC-32 of the ids (five unsigned 32-bit integers), the length of each
lane in words, then the lanes' 32-bit words.
"""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = 0x324B4C42
LANES = 4096
STEPS_AT_LEAST = 64
CONTEXTS = 1 << 18
SEEN_WEIGHT = 32
STANDING = 8
#: Bits of the sum of the order-0 frequencies, and of the total with both guesses.
#: An interval can be little wider than 2 ** 32, and each part of the total needs a share of it.
FREQUENCY_BITS = 23
TOTAL_BITS = 30
INDEX_BITS = 6
_U = np.uint64
_LOW = _U(0xFFFFFFFF)
#: Next standing of a guess, by its standing, and ``STANDING`` more if it came true.
_NEXT_STANDING = np.array([t >> 1 for t in range(STANDING)] + [min(t + 1, STANDING - 1) for t in range(STANDING)], np.uint32)


class _Model:
    """What the ids coded so far tell about the next one, for all lanes at once.

    All weights and sums fit 32 bits, on which NumPy is several times as fast as on 64;
    only what serves as an index is wider."""

    def __init__(self, n_ids: int, lanes: int):
        self.counts = np.ones(n_ids, np.int64)
        # The guess of every context, times ``STANDING``, plus its standing.
        self.guess1 = np.zeros(n_ids, np.uint32)
        self.guess2 = np.zeros(CONTEXTS, np.uint32)
        # For every standing of the two guesses: times both were wrong, order 2 right, order 1 right.
        self.seen = np.full((STANDING * STANDING, 3), [1.6, 0.2, 0.2])
        self.last = np.zeros(lanes, np.int64)
        self.context = np.zeros(lanes, np.int64)
        self.step, self.refresh = 0, 0
        self.uncounted: list[np.ndarray] = []

    def _refresh(self) -> None:
        """Count the latest ids and set the cumulative frequencies."""
        if self.uncounted:
            self.counts += SEEN_WEIGHT * np.bincount(np.concatenate(self.uncounted), minlength=len(self.counts))
            self.uncounted = []
        excess = (int(self.counts.sum()) >> FREQUENCY_BITS).bit_length()
        self.frequency = np.maximum(self.counts >> excess, 1).astype(np.int32)
        self.below = np.concatenate([[0], np.cumsum(self.frequency)]).astype(np.int32)
        self.sum = int(self.below[-1])
        self.index = None
        self.refresh += 1 + self.step // 8

    def predict(self) -> None:
        """Set the weights of the guesses."""
        if self.step == self.refresh:
            self._refresh()
        self.known1, self.known2 = self.guess1[self.last], self.guess2[self.context]
        self.first, self.second = (self.known1 // STANDING).view(np.int32), (self.known2 // STANDING).view(np.int32)
        self.trust1, self.trust2 = self.known1 & (STANDING - 1), self.known2 & (STANDING - 1)
        self.standing = self.trust2 * STANDING + self.trust1
        odds = np.minimum(self.seen[:, 1:] / self.seen[:, :1], 64.0)
        weights = np.minimum((odds * self.sum).astype(np.int64), ((1 << TOTAL_BITS) - self.sum) // 2) + 1
        weight2, weight1 = weights.T.astype(np.int32)
        standing = self.standing.astype(np.int64)
        self.weight2 = weight2[standing]
        self.weight1 = weight1[standing] * (self.first != self.second)
        self.total = self.weight1 + self.weight2 + self.sum

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the ids in the mixed distribution."""
        narrow = ids.astype(np.int32)
        self.right1, self.right2 = self.first == narrow, self.second == narrow
        start = self.below[ids] + self.weight1 * (self.first < narrow) + self.weight2 * (self.second < narrow)
        width = self.frequency[ids] + self.weight1 * self.right1 + self.weight2 * self.right2
        return start, width

    def find(self, value: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold the values."""
        first, second = self.first.astype(np.int64), self.second.astype(np.int64)
        start1 = self.below[first] + self.weight2 * (self.second < self.first)
        start2 = self.below[second] + self.weight1 * (self.first < self.second)
        past1 = value >= start1 + self.frequency[first] + self.weight1
        past2 = value >= start2 + self.frequency[second] + self.weight2
        in2 = (value >= start2) & ~past2
        ids = (self.first + (self.second - self.first) * in2).astype(np.int64)
        other = np.flatnonzero(((value < start1) | past1) & ~in2)
        # Take out the guesses' weights below the value; what is left is order 0.
        rest = value - self.weight1 * past1 - self.weight2 * past2
        ids[other] = self._find_by_frequency(rest[other])
        return ids

    def _find_by_frequency(self, value: np.ndarray) -> np.ndarray:
        """The ids whose order-0 intervals hold the values: a table gives the id at the
        last multiple of ``2 ** INDEX_BITS``, halving steps lead on from there."""
        if self.index is None:
            at = np.bincount((self.below[:-1] + (1 << INDEX_BITS) - 1) >> INDEX_BITS, minlength=(self.sum >> INDEX_BITS) + 2)
            self.index = (np.cumsum(at) - 1).astype(np.int32)
            self.stride = 1 << int(at.max()).bit_length() - 1
            self.starts = np.append(self.below[:-1], np.full(2 * self.stride, self.sum, np.int32))
        ids = self.index[(value >> INDEX_BITS).astype(np.int64)]
        # Frequent ids begin before that multiple; only rare ones are looked for.
        rare = np.flatnonzero(self.starts[ids.astype(np.int64) + 1] <= value)
        value, found, stride = value[rare], ids[rare], self.stride
        while stride:
            found += np.int32(stride) * (self.starts[(found + stride).astype(np.int64)] <= value)
            stride >>= 1
        ids[rare] = found
        return ids

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids for which :meth:`interval` was asked last."""
        only1 = self.right1 > self.right2
        self.seen += np.bincount((self.standing * 3 + self.right2 + only1 + only1).astype(np.int64), minlength=self.seen.size).reshape(-1, 3)
        self.uncounted.append(ids)
        narrow = ids.astype(np.uint32)
        for guess, at, known, trust, right in ((self.guess1, self.last, self.known1, self.trust1, self.right1),
                                               (self.guess2, self.context, self.known2, self.trust2, self.right2)):
            new = narrow * STANDING
            new += (known - trust - new) * (right | (trust > 1))
            # Of lanes with the same context, the last one counts: the same on both sides.
            guess[at] = new + _NEXT_STANDING[(trust + right * np.uint32(STANDING)).astype(np.int64)]
        # Of the sum, bits 7 to 24 count.
        self.context = ((self.last.astype(np.uint32) * 40_503 + narrow * 2_654_435_761 >> 7) & (CONTEXTS - 1)).astype(np.int64)
        self.last = ids
        self.step += 1


def _shape(n: int) -> tuple[int, int]:
    lanes = max(1, min(LANES, n // STEPS_AT_LEAST))
    return lanes, -(-n // lanes)


def compress(ids: np.ndarray, n_ids: int) -> bytes:
    """Code a block of ids below ``n_ids``, of at most 2 ** 24 ids."""
    if n_ids > 1 << TOTAL_BITS - 1:
        raise ValueError(f"a vocabulary of {n_ids} ids is too large")
    if len(ids) and int(ids.max()) >= n_ids:
        raise ValueError(f"id {int(ids.max())} is not below {n_ids}")
    lanes, steps = _shape(len(ids))
    grid = np.zeros(lanes * steps, np.uint32)
    grid[:len(ids)] = ids
    model = _Model(n_ids, lanes)
    words = np.zeros((steps + 3, lanes), _U)
    used = np.zeros(lanes, np.int64)
    low, width = np.zeros(lanes, _U), np.full(lanes, (1 << 64) - 1, _U)
    every = np.arange(lanes)
    for column in grid.reshape(lanes, steps).T:
        row = column.astype(np.int64)
        model.predict()
        start, size = model.interval(row)
        unit = width // model.total.astype(_U)
        sum_ = low + unit * start.astype(_U)
        carry = np.flatnonzero(sum_ < low)
        words[used[carry] - 1, carry] += _U(1)
        low, width = sum_, unit * size.astype(_U)
        out = np.flatnonzero(width <= _LOW)
        words[used[out], out] = low[out] >> _U(32)
        used[out] += 1
        low[out] <<= _U(32)
        width[out] <<= _U(32)
        model.learn(row)
    for _ in range(2):
        words[used, every] = low >> _U(32)
        used += 1
        low <<= _U(32)
    words = words[:used.max()]
    for i in range(len(words) - 1, 0, -1):
        words[i - 1] += words[i] >> _U(32)
    body = (words & _LOW).astype("<u4").T[np.arange(len(words)) < used[:, None]]
    checksum = zlib.crc32(ids.astype("<u4").tobytes())
    header = np.array([MAGIC, len(ids), lanes, n_ids, checksum], "<u4")
    return header.tobytes() + used.astype("<u4").tobytes() + body.tobytes()


def decompress(block: bytes) -> np.ndarray:
    """Ids of a block; raises ValueError if it is damaged."""
    magic, n, lanes, n_ids, checksum = np.frombuffer(block, "<u4", 5).tolist() if len(block) >= 20 else [0] * 5
    if magic != MAGIC or (lanes, -1) != (_shape(n)[0], -1) or len(block) < 20 + 4 * lanes:
        raise ValueError("not a block of token ids")
    used = np.frombuffer(block, "<u4", lanes, 20).astype(np.int64)
    if len(block) != 20 + 4 * (lanes + int(used.sum())):
        raise ValueError("the block is cut short")
    body = np.append(np.frombuffer(block, "<u4", offset=20 + 4 * lanes).astype(_U), np.zeros(2, _U))
    at = np.cumsum(used) - used
    model = _Model(n_ids, lanes)
    steps = _shape(n)[1]
    grid = np.empty((lanes, steps), np.uint32)
    offset, width = (body[at] << _U(32)) | body[at + 1], np.full(lanes, (1 << 64) - 1, _U)
    at += 2
    for step in range(steps):
        model.predict()
        unit = width // model.total.astype(_U)
        value = np.minimum(offset // unit, model.total.astype(_U) - _U(1)).astype(np.int32)
        ids = model.find(value)
        start, size = model.interval(ids)
        offset -= unit * start.astype(_U)
        width = unit * size.astype(_U)
        more = np.flatnonzero(width <= _LOW)
        offset[more] = (offset[more] << _U(32)) | body[np.minimum(at[more], len(body) - 1)]
        at[more] += 1
        width[more] <<= _U(32)
        model.learn(ids)
        grid[:, step] = ids
    ids = grid.reshape(-1)[:n]
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("the block's checksum doesn't match")
    return ids
