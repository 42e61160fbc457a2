"""Benchmark questions in a corpus, also with other numbers, names or units.

Words are brought to a template: numbers, names and units of measure become
placeholders, all else is lower-cased without punctuation. Windows of template
words are joined by hash, and so are windows of the plain lower-cased words: a
copy in other letter case has other names, but the same words. A window
that holds word for word is a leak, whatever stands around it. Where a document and
an item only match as templates, the values in the slots along one diagonal must
map one to one, as they do when a question was re-parameterised; a chance match of
placeholders fails.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqflow.llm.columns import broadcast_if_small, let

WINDOW = 8
#: Words of a window that must be more than placeholders, unless all its words agree.
LITERAL = 4
BROADCAST_WINDOWS = 1_000_000
BROADCAST_MATCHES = 100_000

PUNCTUATION = ".,;:!?\"'()[]{}<>*_`|/\\“”‘’«»„¿¡…–—-"
NAME, NUMBER, UNIT = "@", "#", "^"
UNITS = ("mm|cm|m|km|inch|inches|ft|feet|yards?|miles?|mg|g|kg|grams?|kilograms?|tons?|oz|lbs?|pounds?|ml|l|liters?|litres?|gallons?|"
         "seconds?|minutes?|hours?|days?|weeks?|months?|years?|mph|kmh|dollars?|cents?|euros?|usd|eur|gbp|percent|degrees?|meters?|metres?|"
         "kilometers?|kilometres?|centimeters?|centimetres?")


def _marked(text: Column) -> Column:
    """The text without punctuation, in lower case, names marked by ``NAME``.
    Every word with a capital may be a name, also at the beginning of a sentence:
    there, ordinary words are slots that keep their value."""
    text = F.translate(text, PUNCTUATION + NAME + NUMBER + UNIT, "")
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(text, r"(?<!\S)(?=\p{Lu})", NAME)), r"\s+", " "))


def _template(marked: Column) -> Column:
    text = F.regexp_replace(marked, r"@\S+", NAME)
    text = F.regexp_replace(text, r"\S*\p{Nd}\S*", NUMBER)
    return F.regexp_replace(text, rf"(?<=# )(?:{UNITS})(?= |$)", UNIT)


def _plain(marked: Column) -> Column:
    return F.translate(marked, NAME, "")


def _windows(text: Column, size: int = WINDOW) -> Column:
    """Hashes of all runs of ``size`` words; a shorter text is one window."""
    def hashes(words: Column) -> Column:
        last = F.greatest(F.size(words) - size, F.lit(0))
        # Words past the end are null, which the hash leaves out.
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))

    return F.when(text != "", let(F.split(text, " "), hashes))


def _places(rows: DataFrame, key: str, words: str, at: str, short: list[int]) -> DataFrame:
    """``key, at, window`` of all windows, as templates and as plain words; of
    plain words also in the sizes ``short``."""
    plain = _plain(F.col(words))
    kinds = F.array(_windows(_template(F.col(words))), *[_windows(plain, size) for size in (WINDOW, *short)])
    return rows.select(key, F.explode(kinds).alias("windows")).select(key, F.posexplode("windows").alias(at, "window"))


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of documents and the benchmark items they hold: ``key, item,
    n_windows`` (matching windows) and ``verbatim`` (a window holds word for word).

    Null and empty texts match nothing. Of an item of fewer than ``WINDOW`` words, all
    words must stand together in the document, unless it is equally short.
    Repeated keys are told apart by their texts.
    """
    items = benchmark.select(F.col(item).alias("item"), _marked(F.col(item_text)).alias("item_words")).distinct()
    windows = _places(items, "item", "item_words", "item_at", []).distinct().checkpoint()
    n_words = F.size(F.split("item_words", " "))
    short = [r[0] for r in items.filter((F.col("item_words") != "") & (n_words < WINDOW)).select(n_words).distinct().collect()]
    texts = docs.select(F.col(key).alias("key"), _marked(F.col(text)).alias("words"))
    found = (_places(texts, "key", "words", "at", short)
             .join(broadcast_if_small(windows, BROADCAST_WINDOWS), "window")
             .groupBy("key", "item", (F.col("at") - F.col("item_at")).alias("shift"))
             .agg(F.collect_set("item_at").alias("places")).checkpoint())
    # Look at the words themselves, only of the documents found.
    keys = broadcast_if_small(found.select("key").distinct().checkpoint(), BROADCAST_MATCHES)
    held = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(keys, "key").select("key", _marked(F.col("text")).alias("words")).distinct()
    both = held.join(found, "key").join(items, "item")
    offsets = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + (WINDOW - 1)))))
    pairs = let(F.split("words", " "), lambda mine: let(F.split("item_words", " "), lambda theirs: F.transform(
        offsets, lambda i: F.struct(F.get(mine, i + F.col("shift")).alias("mine"), F.get(theirs, i).alias("theirs")))))
    pairs = F.filter(pairs, lambda p: p["mine"].isNotNull() & p["theirs"].isNotNull())
    is_slot = lambda word: word.startswith(NAME) | word.rlike(r"\p{Nd}")
    slots = F.array_distinct(F.filter("pairs", lambda p: is_slot(p["theirs"])))
    n_of = lambda side: F.size(F.array_distinct(F.transform("slots", lambda p: p[side])))
    same = let(F.split(_plain(F.col("words")), " "), lambda mine: let(F.split(_plain(F.col("item_words")), " "), lambda theirs: F.exists(
        "places", lambda p: F.slice(mine, p + F.col("shift") + 1, F.least(F.size(theirs), F.lit(WINDOW))) == F.slice(theirs, p + 1, WINDOW))))
    checked = (both.select("key", "item", F.size("places").alias("n_windows"), pairs.alias("pairs"), same.alias("verbatim"))
               .withColumn("slots", slots)
               .withColumn("literal", F.size(F.filter("pairs", lambda p: ~is_slot(p["theirs"])))))
    consistent = (F.size("slots") == n_of("mine")) & (F.size("slots") == n_of("theirs")) & (F.col("literal") >= LITERAL)
    return (checked.filter(F.col("verbatim") | consistent).groupBy("key", "item")
            .agg(F.max("n_windows").alias("n_windows"), F.max("verbatim").alias("verbatim"))
            .select(F.col("key").alias(key), F.col("item").alias(item), "n_windows", "verbatim"))
