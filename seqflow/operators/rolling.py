"""Rolling keyed aggregates in arrival order: one output row per input row.

Built on :func:`seqflow.operators.ordered.ordered_prefix`, so a hot key is
scanned in parallel blocks instead of one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqflow.functions.columns import array_text
from seqflow.operators.ordered import DEFAULT_BLOCKING, Blocking, Prefix, ordered_prefix


def rolling_argmax(rows: DataFrame, key: str, order_col: str, value: str,
                   carry: Sequence[str] = (), *, stats: DataFrame | None = None,
                   dedup: bool = False, blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    """For every row, the key's row with the highest ``value`` so far; among
    equal values the newer one (higher ``order_col``) wins. Adds ``best`` as
    a struct of ``value``, ``order_col`` and ``carry`` columns."""
    best = F.struct(F.col(value), F.col(order_col), *[F.col(c) for c in carry])
    return ordered_prefix(rows, order_col, [Prefix("best", "max", best)], keys=[key],
                          stats=stats, dedup=dedup, blocking=blocking)


def rolling_sum(rows: DataFrame, key: str, order_col: str, value: str, out: str, *,
                stats: DataFrame | None = None, dedup: bool = False,
                blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    """For every row, the key's running total of ``value`` up to and including it."""
    return ordered_prefix(rows, order_col, [Prefix(out, "sum", F.col(value))], keys=[key],
                          stats=stats, dedup=dedup, blocking=blocking)


def rolling_sum_arrays(triples: DataFrame, *, stats: DataFrame | None = None,
                       blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    """Keyed running sum over integer arrays (``seq``, ``key``, ``vals``).

    Element 1 is summed per key as a 64-bit integer; the output array is the
    key's first array with element 1 replaced by the running sum, printed
    as text like ``[1, 9, 2]``.
    """
    prefixes = [
        Prefix("running_sum", "sum", F.get("vals", 1).cast("long")),
        Prefix("_first", "min", F.struct(F.col("seq"), F.col("vals"))),
    ]
    d = ordered_prefix(triples, "seq", prefixes, keys=["key"], stats=stats, blocking=blocking)
    out_vals = F.transform(
        F.col("_first.vals"),
        lambda x, i: F.when(i == 1, F.col("running_sum")).otherwise(x.cast("long")))
    return (d.withColumn("out_vals", out_vals)
            .select("seq", "key", "running_sum", "out_vals", array_text("out_vals").alias("text")))
