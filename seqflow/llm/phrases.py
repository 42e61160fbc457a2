"""Collocations: phrases whose words stand together more often than alone.

Every task counts the phrases of its texts in a trie over word numbers
(:class:`PhraseTrie`): hash tables hold phrases with close beginnings and burst in two
when they grow too large. A full trie gives up its largest subtrees as runs sorted by
beginning; Spark brings the runs of one beginning together and adds them up.

Only the longest phrase from each word on is counted, of three words or up to the end of
its piece of text. A pair's count is then the sum over all phrases that begin with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqflow.llm import text

WORD_BITS = 21
MOST_WORDS = 1 << WORD_BITS
BURST_ENTRIES = 1 << 15
MOST_ENTRIES = 600_000
PIECE_BYTES = 4 << 20
NO_LANGUAGE = "und"

_CODES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
_ENDS_PIECE = np.isin(_CODES, np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_IN_WORD = ~_ENDS_PIECE & (_CODES != 0x20) & (_CODES != 0x09)


class PhraseTrie:
    """Counts of phrases of two and three words, each packed into one number: word by
    word, ``WORD_BITS`` each, every word's number plus one. Phrases with the same
    beginning are neighbours in this order."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.starts = [0]  # least phrase of every hash table
        self.tables: list[dict[int, int]] = [{}]
        self.entries = 0
        self.single = np.zeros(1, np.int64)  # how often each word occurs

    def number(self, words: list[bytes]) -> np.ndarray:
        numbers = self.numbers
        return np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Count different phrases, given in order."""
        cuts = np.searchsorted(phrases, np.array([*self.starts[1:], 1 << 63], np.uint64)).tolist()
        phrases, counts = phrases.tolist(), counts.tolist()
        full, start = [], 0
        for i, end in enumerate(cuts):
            if end > start:
                table = self.tables[i]
                size = len(table)
                known = table.get
                for phrase, count in zip(phrases[start:end], counts[start:end]):
                    table[phrase] = known(phrase, 0) + count
                self.entries += len(table) - size
                if len(table) > BURST_ENTRIES:
                    full.append(i)
            start = end
        for i in reversed(full):
            self._burst(i)

    def _burst(self, i: int) -> None:
        """Deal a table out to as many new ones as leave each half full."""
        table = self.tables[i]
        order = sorted(table)
        starts = order[::BURST_ENTRIES // 2]
        parts = [{phrase: table[phrase] for phrase in order[at:at + BURST_ENTRIES // 2]}
                 for at in range(0, len(order), BURST_ENTRIES // 2)]
        self.starts[i:i + 1] = [self.starts[i], *starts[1:]]
        self.tables[i:i + 1] = parts

    def spill(self, keep: int) -> tuple[np.ndarray, np.ndarray]:
        """Take the largest tables out until ``keep`` entries are left: their phrases,
        in order, and the counts."""
        largest = sorted(range(len(self.tables)), key=lambda i: len(self.tables[i]), reverse=True)
        taken = []
        for i in largest:
            if self.entries <= keep:
                break
            self.entries -= len(self.tables[i])
            taken.append(i)
        phrases, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for i in sorted(taken):
            table, self.tables[i] = self.tables[i], {}
            found = np.fromiter(table.keys(), np.uint64, len(table))
            order = np.argsort(found)
            phrases.append(found[order])
            counts.append(np.fromiter(table.values(), np.int64, len(table))[order])
        return np.concatenate(phrases), np.concatenate(counts)


def _words(piece: text.Piece) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts, and for each the number of words that follow it in its
    piece of text, two at most."""
    data = _LOWER[piece.data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    first = piece.bounds[:-1][np.diff(piece.bounds) > 0]
    begins[first] = inside[first + 1]
    ends[first[1:] - 1] = inside[first[1:]]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    breaks = _ENDS_PIECE[data].astype(np.int32)
    breaks[first] += 1
    part = np.cumsum(breaks)[start]
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    words = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside[1:-1]])])
    follow = np.zeros(len(start), np.int8)
    follow[:-1] += part[1:] == part[:-1]
    follow[:-2] += part[2:] == part[:-2]
    return words, follow


def _count(trie: PhraseTrie, piece: text.Piece) -> int:
    words, follow = _words(piece)
    if not len(words):
        return 0
    encoded = words.dictionary_encode()
    code = (trie.number(encoded.dictionary.to_pylist()) + 1).astype(np.uint64)[encoded.indices.to_numpy()]
    seen = np.bincount(code.astype(np.int64), minlength=len(trie.single))
    seen[:len(trie.single)] += trie.single
    trie.single = seen
    second, third = np.zeros((2, len(code)), np.uint64)
    second[:-1], third[:-2] = code[1:], code[2:]
    third[follow < 2] = 0
    phrases = code << np.uint64(2 * WORD_BITS) | second << np.uint64(WORD_BITS) | third
    trie.add(*np.unique(phrases[follow > 0], return_counts=True))
    return len(words)


def _batch(language: str, head: pa.Array, last: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    columns = [pa.repeat(language, len(n)), head.cast(pa.string()), last.cast(pa.string()), pa.array(n)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "head", "last", "n"])


def _run(trie: PhraseTrie, language: str, keep: int) -> pa.RecordBatch:
    """A sorted run: language, first two words, third word (empty if none), count."""
    phrases, counts = trie.spill(keep)
    spelling = pa.array([b"", *trie.numbers], pa.binary())
    mask = np.uint64(MOST_WORDS - 1)
    spell = lambda shift: spelling.take(pa.array((phrases >> np.uint64(shift) & mask).astype(np.int64)))
    head = pc.binary_join_element_wise(spell(2 * WORD_BITS), spell(WORD_BITS), pa.scalar(b" "))
    return _batch(language, head, spell(0), counts)


def _last_runs(trie: PhraseTrie, language: str) -> Iterator[pa.RecordBatch]:
    """All that a trie still holds, and its single words, which have no third word."""
    yield _run(trie, language, 0)
    words = pa.array(trie.numbers, pa.binary())
    yield _batch(language, words, pa.nulls(len(words)), trie.single[1:])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tries: dict[str, PhraseTrie] = {}
    totals: dict[str, int] = {}
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            trie = tries.setdefault(language, PhraseTrie())
            for piece in text.pieces(batch.filter(pc.equal(batch["lang"], language))["text"], PIECE_BYTES):
                # A piece has at most one word in two bytes.
                if len(trie.numbers) + len(piece.data) // 2 + 2 >= MOST_WORDS and trie.numbers:
                    yield from _last_runs(trie, language)
                    trie = tries[language] = PhraseTrie()
                totals[language] = totals.get(language, 0) + _count(trie, piece)
                while sum(t.entries for t in tries.values()) > MOST_ENTRIES:
                    largest = max(tries, key=lambda name: tries[name].entries)
                    yield _run(tries[largest], largest, tries[largest].entries // 2)
    for language, trie in tries.items():
        yield from _last_runs(trie, language)
        yield _batch(language, pa.array([b""]), pa.nulls(1), np.array([totals[language]]))


def phrase_counts(documents: DataFrame, least: int = 10) -> DataFrame:
    """``lang, phrase, words, n`` of all phrases of up to three words that occur at
    least ``least`` times in a language, and one row with no words for the number of
    all words in it.

    Letters A-Z count as small, words are parted by blanks and tabs, and no phrase goes
    beyond a line or a mark of ``.,;:!?``. Rows without a language are taken as ``und``;
    null and empty texts have no words.
    """
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    runs = texts.mapInArrow(_counted, "lang string, head string, last string, n long").repartition("lang", "head")
    # Single words have no ``last`` to count. Both sums read the same shuffled runs, as long
    # as neither drops rows by a column: Spark would do that before the shuffle.
    heads = runs.groupBy("lang", "head").agg(F.sum("n").alias("n"), F.count("last").alias("pairs"))
    words = F.when(F.col("head") == "", 0).when(F.col("pairs") > 0, 2).otherwise(1)
    triples = runs.groupBy("lang", "head", "last").agg(F.sum("n").alias("n"), F.max(F.length("last")).alias("letters"))
    return (heads.filter((F.col("n") >= least) | (F.col("head") == "")).select("lang", F.col("head").alias("phrase"), words.alias("words"), "n")
            .unionByName(triples.filter((F.col("n") >= least) & (F.col("letters") > 0)).select("lang", F.concat_ws(" ", "head", "last").alias("phrase"), F.lit(3).alias("words"), "n")))


def collocations(documents: DataFrame, least: int = 10, inside: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two and three words in every language.

    A phrase is cut after its first or second word. With ``a`` occurrences of the whole,
    ``l`` and ``r`` of its parts, the score is ``a * a / (l * r)`` in millionths; the cut
    with the lowest score counts, the first of equal ones. A phrase is left out if one
    longer phrase around it makes up ``inside`` percent of its occurrences or more.
    """
    counts = phrase_counts(documents, least).checkpoint()
    parts = counts.filter("words > 0").select("lang", "phrase", "n")
    phrases = counts.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    spell = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    k = F.col("k")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", spell(F.lit(1), k).alias("left"), spell(k + 1, F.col("words") - k).alias("right"))
    cuts = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    # Whole numbers of up to 38 digits: the products pass 64 bits.
    exact = "cast(a as decimal(15)) * cast(a as decimal(15)) * cast(1000000 as decimal(7)) div (cast(l as decimal(15)) * cast(r as decimal(15)))"
    best = (cuts.withColumn("score", F.expr(exact)).groupBy("lang", "phrase", "a")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    longer = phrases.filter("words > 2").select("lang", F.col("a").alias("around"), F.explode(
        F.array(spell(F.lit(1), F.lit(2)), spell(F.lit(2), F.lit(2)))).alias("phrase")).groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    kept = best.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("around") < inside * F.col("a"), F.lit(True)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    totals = counts.filter("words = 0").select("lang", F.col("n").alias("total"))
    return (kept.withColumn("rank", rank).filter(F.col("rank") <= most).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))
