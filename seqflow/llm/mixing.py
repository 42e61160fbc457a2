"""Mixing of sources to target weights, with quality-weighted choice of documents.

Each source gets a target from its weight. Full passes over the source come first;
what is then missing is filled with single documents in the order of exponential
random keys: a key is ``-ln(u) / quality``, with a ``u`` between 0 and 1 that hangs on
the document's id alone, so better documents tend to come first and reruns agree.

No source is sorted as a whole. Its keys fall into ``BINS`` bins; sums of the bins
show in which one the target is reached, and only the documents of that bin are put
in order. The document at the edge gives only as many words as are missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqflow.llm.columns import broadcast_if_small

BINS = 1 << 16
FEW_SOURCES = 100_000


def source_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to sources given as ``source_size`` and ``weight``.

    All targets add up to ``share`` of all sizes. They follow the weights, but stop at
    ``most`` times the source's size; what is cut off goes to the others by weight.
    Then every source that is not cut gets its weight times one common level: taking
    the sources by size per weight, the first that the level doesn't fill sets it.
    """
    fill = F.col("source_size") * most
    by_ratio = Window.orderBy(F.col("source_size") / F.col("weight"), "weight")
    everything = Window.partitionBy()
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(fill).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    tried = sources.withColumn("_level", F.struct((F.col("source_size") / F.col("weight")).alias("ratio"), level.alias("value")))
    common = F.min(F.when(F.col("_level.value") * F.col("weight") <= fill, F.col("_level"))).over(everything)["value"]
    return tried.withColumn("target", F.least(fill, F.coalesce(common * F.col("weight"), fill))).drop("_level")


def mix(documents: DataFrame, weigh, quality: DataFrame | None = None, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How many words of every document a mix takes.

    ``documents`` has ``doc_id``, ``source`` and ``text``; further columns are ignored.
    ``weigh`` adds a ``weight`` above 0 to the table of all sources (``source``, null
    for documents without one, and ``source_size``). ``quality`` gives some documents
    (``doc_id``) a ``quality`` above 0; the others have 1.

    Returns ``doc_id, source, size, source_size, target, taken``: size is the number of
    words, none for a null or empty text; ``taken`` counts a repeated word each time.
    Copies of a row are documents of their own.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = documents.select("doc_id", "source", size.alias("size"))
    if quality is None:
        sized = sized.withColumn("quality", F.lit(1.0))
    else:
        known = quality.groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
        sized = sized.join(known, "doc_id", "left").fillna(1.0, "quality")
    # The size also counts, so that documents without an id don't share one key.
    draw = (F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    key = -F.log(draw) / F.col("quality")
    sized = sized.select("*", key.alias("key"), F.floor((1 - F.exp(-key)) * BINS).alias("bin")).checkpoint()

    sources = source_targets(weigh(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), share, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("passes", passes).withColumn(
        "rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")).checkpoint()
    in_order = Window.partitionBy("source").orderBy("bin")
    bins = (sized.groupBy("source", "bin").agg(F.sum("size").alias("words"))
            .withColumn("through", F.sum("words").over(in_order)))
    same = bins["source"].eqNullSafe(sources["source"])
    edges = (bins.join(broadcast_if_small(sources.select("source", "rest"), FEW_SOURCES), same)
             .filter(F.col("through") > F.col("rest")).groupBy(bins["source"])
             .agg(F.min(F.struct("bin", (F.col("through") - F.col("words")).alias("before"))).alias("edge")))
    plan = (sources.join(edges, sources["source"].eqNullSafe(edges["source"]), "left")
            .select(sources["source"].alias("_source"), "source_size", "target", "passes", "rest", "edge").checkpoint())

    planned = sized.join(broadcast_if_small(plan, FEW_SOURCES), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    at_edge = F.coalesce(F.col("bin") == F.col("edge.bin"), F.lit(False))
    whole = F.when(F.col("edge").isNull() | (F.col("bin") < F.col("edge.bin")), F.col("size")).otherwise(0)
    before = F.col("edge.before") + F.coalesce(
        F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    missing = F.least(F.col("size"), F.greatest(F.lit(0), F.col("rest") - before))

    def taken(rows: DataFrame, once: Column) -> DataFrame:
        return rows.select("doc_id", "source", "size", "source_size", "target",
                           (F.col("passes") * F.col("size") + once).cast("long").alias("taken"))

    return taken(planned.filter(~at_edge), whole).unionByName(taken(planned.filter(at_edge), missing))
