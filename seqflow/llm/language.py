"""Language of a text from the frequencies of its words.

A word that was seen in training scores by its log frequency in each language.
An unseen word backs off: its ending counts first, as character n-grams that
get shorter until one is known. The language with the best mean score wins.

The model is a table of bounded size whatever the corpus: the most frequent
words and n-grams of each language, from up to ``LANGUAGE_TEXTS`` different
texts of every language. A language with few texts leans on what is usual in all
languages, so that it neither wins nor loses by words it has not shown.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

UNKNOWN = "und"
#: Different labelled texts that each language is learnt from, if it has so many.
LANGUAGE_TEXTS = 1_000
#: Words' worth of the mean over all languages that is mixed into each language.
PRIOR = 100
ENTRIES = 30_000
GRAM_SIZES = (5, 4, 3, 2, 1)
CACHED_WORDS = 300_000
# How much the mean score per word must favour a language to give it most of the probability.
SHARPNESS = 8.0
# Words by the faster pattern, which also takes signs such as ½; these alone make no text.
LETTERS = re.compile(r"[^\W\d_]+")
LETTER = regex.compile(r"\p{L}")


class LanguageModel:
    """Log frequencies by word and by n-gram, one column per language."""

    def __init__(self, languages: list[str], words: dict[str, list[float]], grams: dict[str, list[float]]):
        self.languages = languages
        self.words = words
        self.grams = grams

    def word_score(self, word: str) -> list[float]:
        known = self.words.get(word)
        if known is not None:
            return known
        for size in GRAM_SIZES:
            found = [g for g in (self.grams.get(word[i:i + size]) for i in range(len(word) - size + 1)) if g]
            if found:
                return [sum(column) / len(found) for column in zip(*found)]
        return [0.0] * len(self.languages)

    def scorer(self) -> Callable[[str | None], tuple[str, float]]:
        """A function from texts to (language, probability)."""
        scores = WordScores(self)

        def score(text: str | None) -> tuple[str, float]:
            words = LETTERS.findall((text or "").lower())
            if not self.languages or not any(map(LETTER.search, words)):
                return UNKNOWN, 0.0
            mean = scores.mean(words) * SHARPNESS
            odds = np.exp(mean - mean.max())
            best = int(np.argmax(odds))  # of equals, the first in alphabetical order
            return self.languages[best], float(odds[best] / odds.sum())

        return score


class WordScores(dict):
    """Rows of a matrix that holds the scores of the words seen so far."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.matrix = np.zeros((CACHED_WORDS, len(model.languages)))

    def __missing__(self, word: str) -> int:
        if len(self) == len(self.matrix):
            self.matrix = np.resize(self.matrix, (2 * len(self), self.matrix.shape[1]))
        row = self[word] = len(self)
        self.matrix[row] = self.model.word_score(word)
        return row

    def mean(self, words: list[str]) -> np.ndarray:
        if len(self) >= CACHED_WORDS:
            self.clear()
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return self.matrix[rows].mean(axis=0)


def _log_frequencies(counts: DataFrame, languages: list[str]) -> dict[str, list[float]]:
    """The ``ENTRIES`` most frequent terms of each language, as log frequencies
    relative to the mean over languages. Takes ``language, term, n``."""
    if not languages:
        return {}
    totals = dict(counts.groupBy("language").agg(F.sum("n")).collect())
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "term"))
    frequent = counts.withColumn("rank", rank).filter(F.col("rank") <= ENTRIES).select("term").distinct()
    rows = (counts.join(frequent, "term").groupBy("term")
            .agg(F.map_from_entries(F.collect_list(F.struct("language", "n"))).alias("n")).collect())
    total = np.array([totals.get(language, 0) for language in languages])
    logs = {}
    for term, n in rows:
        seen = np.array([n.get(language, 0) for language in languages])
        usual = (seen / np.maximum(total, 1)).mean()
        of = np.log((seen + PRIOR * usual) / (total + PRIOR))
        logs[term] = (of - of.mean()).tolist()
    return logs


def train(labelled: DataFrame, text: str = "text", language: str = "lang", sample: int = LANGUAGE_TEXTS) -> LanguageModel:
    """Fit a model on at most ``sample`` different texts of each language, chosen by hash.

    Copies of a text count once. Rows with a null text or language, or without
    letters, teach nothing. Words and n-grams are counted by Spark; only the
    tables of ``ENTRIES`` terms per language come back.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna().filter(F.col("text").rlike(r"\p{L}"))
    rows = rows.withColumn("print", F.xxhash64("text"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy("print"))
    # Only the hashes are ranked; the texts themselves stay where they are.
    chosen = rows.select("language", "print").distinct().withColumn("rank", rank).filter(F.col("rank") <= sample).drop("rank")
    rows = rows.join(F.broadcast(chosen), ["language", "print"]).select("language", "text").distinct()
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    words = rows.select("language", word.alias("term")).groupBy("language", "term").agg(F.count("*").alias("n")).checkpoint()
    languages = sorted(r[0] for r in words.select("language").distinct().collect())

    def cut(size: int) -> DataFrame:
        starts = F.sequence(F.lit(1), F.length("term") - (size - 1))
        gram = F.explode(F.transform(starts, lambda i: F.substring("term", i, F.lit(size))))
        return words.filter(F.length("term") >= size).select("language", gram.alias("term"), "n")

    grams = [cut(size) for size in GRAM_SIZES]
    grams = reduce(DataFrame.union, grams).groupBy("language", "term").agg(F.sum("n").alias("n"))
    return LanguageModel(languages, _log_frequencies(words, languages), _log_frequencies(grams, languages))


def detect(text: Column, model: LanguageModel, session) -> Column:
    """A struct ``language, score``: the likeliest language of a text and its
    probability. A null text or one without letters is ``und`` with score 0."""
    shared = session.sparkContext.broadcast(model)

    def detected(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = shared.value.scorer()
        for batch in batches:
            found = [score(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["language", "score"])

    return arrow_udf(detected, "language string, score double")(text)
