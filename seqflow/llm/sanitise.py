"""Personal data in text: direct identifiers, and the terms that give them away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern. The corpus then tells which other words reveal them: a word that
shares several different documents with one identifier, and hardly stands anywhere
else, identifies its owner as well as the identifier does. Its disclosure is
P(identifier | word), the share of the documents with the word that hold the
identifier. Above ``GENERALISE`` the word is replaced by a placeholder, above
``REMOVE`` it is taken out.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqflow.llm.columns import broadcast_if_small, let

#: Different documents that a word must share with an identifier.
SUPPORT = 3
GENERALISE = 0.5
REMOVE = 0.9
BROADCAST_TERMS = 100_000

KINDS = ["email", "ip", "card", "phone"]
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"
# The patterns start at the first character of a run and never give one back,
# which finds the same matches in time linear in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=[0-9](?:[ -]?[0-9]){13})[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
UP_TO_255 = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the card checksum."""

    def total(reverse: Column) -> Column:
        def add(sum_: Column, i: Column) -> Column:
            digit = F.substring(reverse, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
            return sum_ + digit - F.when(digit > 9, 9).otherwise(0)

        return F.aggregate(F.sequence(F.lit(1), F.length(reverse)), F.lit(0), add)

    return let(F.reverse(_digits(value)), total) % 10 == 0


VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{UP_TO_255}(?:\.{UP_TO_255}){{3}}$"),
    "card": lambda v: F.length(_digits(v)).between(14, 19) & _luhn(v),
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}
# Cheap signs without which a text has no match.
HINTS = {
    "email": lambda t: t.contains("@"), "ip": lambda t: t.rlike(r"[0-9]\.[0-9]"),
    "card": lambda t: t.rlike(r"[0-9](?:[ -]?[0-9]){13}"), "phone": lambda t: t.contains("+"),
}


def _matches(text: Column, pattern: Column, kind: str, rank: int) -> Column:
    """All matches with their places, in characters: what lies between them
    gives the offsets."""
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, pattern, -1)

    def place(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).cast(SPANS).alias("spans"))

    pairs = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(F.slice(pairs, F.lit(1), F.size(values)), start, place)["spans"]


def identifiers(text: Column) -> Column:
    """Direct identifiers of a text as an array of ``start, rank, end, kind,
    value`` in reading order; none in a null text."""
    found = []
    for rank, kind in enumerate(KINDS):
        valid = VALID[kind]
        spans = F.filter(_matches(text, F.lit(PATTERNS[kind]), kind, rank), lambda s: valid(s["value"]))
        found.append(F.when(HINTS[kind](text), spans).otherwise(F.array().cast(SPANS)))
    return F.array_sort(F.concat(*found))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))


def revealing_terms(found: DataFrame) -> DataFrame:
    """Terms that reveal identifiers: ``term, disclosure, action``.

    Takes ``text, spans`` of all documents. Copies of a text count once as support,
    so a much copied page doesn't make its rare words look telling.
    """
    entities = F.array_distinct(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], F.lower(s["value"]))))
    # The parts of an identifier are no words of the text.
    words = _words(redact(F.col("text"), F.transform("spans", lambda s: s.withField("kind", F.lit("")))))
    holders = found.filter(F.size("spans") > 0)
    frequent = (holders.select(F.explode(entities).alias("entity")).groupBy("entity").count()
                .filter(F.col("count") >= SUPPORT).select("entity").checkpoint())
    texts = holders.groupBy("text", "spans").agg(F.count("*").alias("copies"))
    together = (texts.select(words.alias("words"), "copies", F.explode(entities).alias("entity"))
                .join(broadcast_if_small(frequent, BROADCAST_TERMS), "entity")
                .select("entity", "copies", F.explode("words").alias("term")).groupBy("entity", "term")
                .agg(F.count("*").alias("support"), F.sum("copies").alias("n_both")).filter(F.col("support") >= SUPPORT)
                .groupBy("term").agg(F.max("n_both").alias("n_both")).checkpoint())
    with_term = (found.select(F.explode(words).alias("term")).join(broadcast_if_small(together.select("term"), BROADCAST_TERMS), "term")
                 .groupBy("term").agg(F.count("*").alias("n_term")))
    return (together.join(with_term, "term").select("term", (F.col("n_both") / F.col("n_term")).alias("disclosure"))
            .filter(F.col("disclosure") >= GENERALISE)
            .withColumn("action", F.when(F.col("disclosure") >= REMOVE, "remove").otherwise("generalise")))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``: identifiers, then the terms that reveal them, of every text.

    Kinds are those of ``KINDS``, then ``generalise`` and ``remove`` for terms.
    A null or empty text has no spans. Rows keep their other columns; repeated
    rows stay, and an input column ``spans`` is replaced.
    """
    found = docs.withColumn("spans", identifiers(F.col(text))).checkpoint()
    terms = revealing_terms(found.select(F.col(text).alias("text"), "spans")).checkpoint()
    if terms.isEmpty():
        return found
    # Texts with such a term are few; they are told apart by hash, so copies share the work.
    # The columns of the input travel as one, so none of them can clash with those added here.
    rows = found.select(F.struct("*").alias("row"), F.xxhash64(text).alias("print"))
    words, spans = F.col("row")[text], F.col("row")["spans"]
    telling = (rows.select("print", F.explode(_words(words)).alias("term"))
               .join(broadcast_if_small(terms, BROADCAST_TERMS), "term")
               .groupBy("print").pivot("action", ["generalise", "remove"]).agg(F.array_join(F.array_sort(F.collect_set("term")), "|"))).checkpoint()
    rows = rows.join(broadcast_if_small(telling, BROADCAST_TERMS), "print", "left")
    more = []
    for rank, action in enumerate(("generalise", "remove"), len(KINDS)):
        pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.col(action), F.lit(r")(?![\p{L}\p{N}])"))
        known = F.coalesce(F.col(action), F.lit("")) != ""
        more.append(F.when(known, _matches(words, pattern, action, rank)).otherwise(F.array().cast(SPANS)))
    free = F.filter(F.concat(*more), lambda t: ~F.exists(spans, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return rows.select(F.col("row").withField("spans", F.array_sort(F.concat(spans, free))).alias("row")).select("row.*")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind, or left out if it is to be
    removed. Of overlapping spans, the first one stands for the shared part."""

    def cut(done: Column, s: Column) -> Column:
        label = F.when(s["end"] <= done["at"], "").when(s["kind"] == "remove", "").when(
            s["kind"] == "generalise", "<term>").otherwise(F.concat(F.lit("<"), s["kind"], F.lit(">")))
        kept = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["parts"], F.array(kept, label)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    done = F.aggregate(spans, start, cut)
    rest = F.substring(text, done["at"] + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(done["parts"], ""), rest)).otherwise(text)
