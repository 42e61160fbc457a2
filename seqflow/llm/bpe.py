"""Byte-pair encoding and decoding with a byte-level vocabulary.

A text is cut into pieces by the vocabulary's split pattern. The encoding of a
piece is the only sequence of tokens that spells it and whose neighbours are
all compatible, i.e. that merging the joined bytes of two neighbours gives the
same two tokens back. An Aho-Corasick automaton lists the tokens that start at
each byte; the encoder takes the longest that fits and steps back when nothing
fits, never trying a position twice, so its time is linear in the piece.

Encoded documents are binary columns of little-endian unsigned 32-bit ids:
compact, and fit for digests and files as they are.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

CHARS_AT_ONCE = 1 << 18
# Known pieces and pairs of tokens are forgotten beyond these sizes.
CACHE_BYTES = 40 << 20
ENTRY_BYTES = 200
CACHED_PAIRS = 150_000
DECODE_IDS = 1 << 20
SPACE, LETTER, NUMBER, OTHER = range(4)
# Endings that the split pattern sets apart when an apostrophe begins a piece.
ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]


def byte_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character:
    printable Latin-1 as itself, the others from U+0100 on, in byte order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def spellings(spec: dict) -> dict[int, bytes]:
    """Bytes of every token of a tokenizer file, special ones included."""
    alphabet = byte_alphabet()
    words = {i: bytes(alphabet[c] for c in token) for token, i in spec["model"]["vocab"].items()}
    return words | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        self.spelling = spellings(spec)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            self.rank[pair] = rank
            self.parts.setdefault(vocab[left + right], (*pair, rank))
        reachable = [i for t, i in vocab.items() if i in self.parts or len(t) == 1]
        self.automaton = ahocorasick.Automaton()
        for i in reachable:
            word = self.spelling[i].decode("latin-1")
            self.automaton.add_word(word, (len(word), i))
        self.automaton.make_automaton()
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.compatible: dict[int, bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that lie at one edge of ``token`` while it is built, each with
        the rank of the merge that absorbs it."""
        if (token, side) not in self.edges:
            found, part, until = [], token, float("inf")
            while part in self.parts:
                found.append((part, until))
                until = self.parts[part][2]
                part = self.parts[part][side]
            self.edges[token, side] = [*found, (part, until)]
        return self.edges[token, side]

    def fits(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two tokens in place. A merge
        across it happens if it ranks before those that absorb its two sides; of
        equal ranks, the one further left goes first."""
        pair = left << 32 | right
        known = self.compatible.get(pair)
        if known is None:
            known = True
            for a, a_until in self._edge(left, 1):
                for b, b_until in self._edge(right, 0):
                    rank = self.rank.get((a, b))
                    if rank is not None and rank < a_until and rank <= b_until:
                        known = False
            if len(self.compatible) >= CACHED_PAIRS:
                self.compatible.clear()
            self.compatible[pair] = known
        return known

    def encode_piece(self, piece: str) -> list[int]:
        data = piece.encode().decode("latin-1")
        tokens = [token for _, (_, token) in self.automaton.iter_long(data)]
        if all(map(self.fits, tokens, tokens[1:])):
            return tokens  # the longest matches, one after the other
        starting: list[list[int]] = [[] for _ in data]
        for end, (length, token) in self.automaton.iter(data):
            starting[end + 1 - length].append(token)  # shortest first
        tokens = []
        at, dead = 0, set()
        while at < len(data):
            options = starting[at]
            while options:
                token = options.pop()
                end = at + len(self.spelling[token])
                if end not in dead and (not tokens or self.fits(tokens[-1], token)):
                    tokens.append(token)
                    at = end
                    break
            else:
                # Nothing fits after the last token: take it back. Its shorter
                # rivals are still listed at its start.
                dead.add(at)
                at -= len(self.spelling[tokens.pop()])
        return tokens


@lru_cache(1)
def _kinds() -> np.ndarray:
    """Kind of every code point, as the split pattern tells them apart."""
    chars = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "!" for c in range(0x110000))
    kinds = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, chars):
            kinds[run.start():run.end()] = kind
    return kinds


def piece_starts(chars: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """First characters of the pieces of texts joined in ``chars``, text ``i`` at
    ``bounds[i]:bounds[i + 1]``. A piece is a run of letters, numbers or other
    signs with the blank before it, an ending such as 's, or white space."""
    kinds = np.append(_kinds()[chars], np.uint8(255))
    begins = np.ones(len(chars) + 1, bool)
    begins[1:] = kinds[1:] != kinds[:-1]
    first = np.zeros(len(chars) + 1, bool)
    first[bounds] = True
    begins |= first
    before_sign = (kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~first[1:]
    begins[:-1] |= before_sign
    begins[1:] &= ~(before_sign & (chars == ord(" ")))
    quotes = np.flatnonzero(begins[:-1] & (chars == ord("'")))
    following = np.append(chars, [0, 0, 0])
    for ending in ENDINGS:
        hit = quotes
        for i, letter in enumerate(ending, 1):
            hit = hit[(following[hit + i] == ord(letter)) & ~first[np.minimum(hit + i, len(chars))]]
        begins[hit + 1] = False
        begins[hit + 1 + len(ending)] = True
    begins[-1] = False
    return np.flatnonzero(begins)


class Encoder:
    """Texts to token ids. Each distinct piece is encoded once, and its ids are kept
    until the known pieces take ``CACHE_BYTES``."""

    def __init__(self, special: dict[str, int], encode_pieces: Callable[[list[bytes]], list[list[int]]]):
        self.encode_pieces = encode_pieces
        self.special = special
        longest_first = sorted(special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.known_bytes = 0
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)  # of piece i: ids[ends[i]:ends[i + 1]]

    def _learn(self, pieces: list[bytes]) -> None:
        encoded = self.encode_pieces(pieces)
        n, end = len(self.known), self.ends[len(self.known)]
        ends = end + np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)))
        added = int(ends[-1] - end)
        while n + len(pieces) + 1 > len(self.ends):
            self.ends = np.resize(self.ends, 2 * len(self.ends))
        while end + added > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        self.ids[end:end + added] = np.fromiter(chain.from_iterable(encoded), np.uint32, added)
        self.ends[n + 1:n + 1 + len(pieces)] = ends
        self.known.update(zip(pieces, range(n, n + len(pieces)), strict=True))
        self.known_bytes += ENTRY_BYTES * len(pieces) + sum(map(len, pieces)) + 4 * added

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts without special tokens, and where each text's begin."""
        joined = "".join(texts)
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        start = piece_starts(chars, bounds)
        # Bytes before each character in UTF-8, so that pieces are cut from it in place.
        before = np.zeros(len(chars) + 1, np.int64)
        np.cumsum(1 + (chars >= 0x80).astype(np.int8) + (chars >= 0x800) + (chars >= 0x10000), out=before[1:])
        offsets = before[np.append(start, len(chars))]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(joined.encode())])
        pieces = pieces.dictionary_encode()
        if self.known_bytes > CACHE_BYTES:
            self._forget()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False)
        entry = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(entry < 0)
        if len(new):
            entry[new] = np.arange(len(self.known), len(self.known) + len(new))
            self._learn(distinct[new].tolist())
        entry = entry[pieces.indices.to_numpy()]
        size = self.ends[entry + 1] - self.ends[entry]
        done = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(done[-1]) + np.repeat(self.ends[entry] - done[:-1], size)]
        return ids, done[np.searchsorted(start, bounds)]

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row; those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""
        parts, owner, tokens = [], [], []
        for i, text in enumerate(texts):
            cut = self.cut.split(text) if self.special and any(t in text for t in self.special) else [text]
            parts += cut
            owner.append(len(cut))
            tokens += [None if j % 2 == 0 else self.special[part] for j, part in enumerate(cut)]
        if len(parts) == len(texts):
            return self._plain(texts)
        ids, bounds = self._plain([part if token is None else "" for part, token in zip(parts, tokens, strict=True)])
        at = np.array([i for i, token in enumerate(tokens) if token is not None])
        ids = np.insert(ids, bounds[at], [tokens[i] for i in at])
        bounds[1:] += np.cumsum([token is not None for token in tokens])
        return ids, bounds[np.concatenate([[0], np.cumsum(owner)])]

    def batches(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and bounds of a string column, some texts at a time; null reads as empty."""
        some, size = [], 0
        for text in texts:
            some.append(text.as_py() or "")
            size += len(some[-1])
            if size >= CHARS_AT_ONCE:
                yield self(some)
                some, size = [], 0
        if some:
            yield self(some)


    def column(self, texts: pa.Array) -> pa.Array:
        """Packed ids of a string column. Every token spells a byte at least, so the ids
        are written in place into room for that many; pages that stay empty cost nothing."""
        room = np.empty(texts.nbytes, "<u4")
        bounds, done = [np.zeros(1, np.int64)], 0
        for ids, ends in self.batches(texts):
            room[done:done + len(ids)] = ids
            bounds.append(ends[1:] + done)
            done += len(ids)
        return packed(room[:done], np.concatenate(bounds))


class Decoder:
    """Packed ids to text, by the offsets of all tokens in one byte table."""

    def __init__(self, spelling: dict[int, bytes]):
        words = [spelling.get(i, b"") for i in range(max(spelling) + 1)]
        self.table = np.frombuffer(b"".join(words), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(w) for w in words])])

    def __call__(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, "<u4")
        return b"".join(self._bytes(ids[i:i + DECODE_IDS]) for i in range(0, len(ids), DECODE_IDS)).decode(errors="replace")

    def _bytes(self, ids: np.ndarray) -> bytes:
        size = self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(size)
        at = np.arange(ends[-1]) + np.repeat(self.offsets[ids] - (ends - size), size)
        return self.table[at].tobytes()


@lru_cache(1)
def _encoder(tokenizer_json: str) -> Encoder:
    vocabulary = Vocabulary(tokenizer_json)
    return Encoder(vocabulary.special, lambda pieces: [vocabulary.encode_piece(piece.decode()) for piece in pieces])


@lru_cache(1)
def _decoder(tokenizer_json: str) -> Decoder:
    return Decoder(spellings(json.loads(tokenizer_json)))


def packed(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column that holds ``ids[bounds[i]:bounds[i + 1]]`` in row ``i``."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
        None, pa.py_buffer((4 * bounds).astype(np.int64)), pa.py_buffer(ids.astype("<u4", copy=False))]).cast(pa.binary())


def share_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Send a tokenizer file (1 to 2 MB whatever the corpus) to the executors."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, tokenizer: Broadcast) -> Column:
    """Packed token ids of a text column; a null or empty text has none."""

    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(tokenizer.value)
        for batch in batches:
            yield encoder.column(batch)

    return arrow_udf(encoded, "binary")(text)


def decode(ids: Column, tokenizer: Broadcast) -> Column:
    """Text of a column of packed token ids; null reads as no ids."""

    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _decoder(tokenizer.value)
        for batch in batches:
            yield pa.array((decoder(i.as_py() or b"") for i in batch), pa.string())

    return arrow_udf(decoded, "string")(ids)
