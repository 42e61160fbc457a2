"""Rolling aggregates of a stream: one output row for each row.

Between micro-batches one summary row is kept for each key. It enters the next batch's
scan as a row before all others, and the scan itself is the one of the batch jobs
(:func:`seqflow.operators.ordered.ordered_prefix`), so a hot key is cut into blocks and
no task or Python worker holds all rows of a key.

Rows are ordered by ``seq`` within a micro-batch. One that arrives in a later batch than
its successors is folded when it arrives.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqflow.operators.ordered import DEFAULT_BLOCKING, Blocking, Prefix, ordered_prefix
from seqflow.streaming import sinks
from seqflow.streaming.merged import MergedState

MERGE = {"sum": F.sum, "max": F.max, "min": F.min}
BEFORE_ALL = -(1 << 63)


def rolling_batches(key: str, prefixes: Sequence[Prefix], summary_schema: str, shape: Callable[[DataFrame], DataFrame],
                    table: str, state: str, blocking: Blocking = DEFAULT_BLOCKING) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds a column for each prefix (``sum``, ``max``
    or ``min`` up to and including the row) and appends ``shape`` of the rows to ``table``.
    ``summary_schema`` names the key and the prefixes with their types. Keys are not null."""
    names = [p.name for p in prefixes]

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(key).agg(*[MERGE[p.kind](p.name).alias(p.name) for p in prefixes])

    summaries = MergedState(state, summary_schema, merge)

    def run(batch: DataFrame, batch_id: int) -> None:
        new = merge(batch.select(key, *[p.expr.alias(p.name) for p in prefixes])).persist()
        try:
            earlier = merge(summaries.before(batch.sparkSession, batch_id).join(new.select(key), key, "left_semi"))
            rows = batch.select("*", *[p.expr.alias(f"_{p.name}") for p in prefixes], F.lit(False).alias("_summary")).unionByName(
                earlier.select(key, F.lit(BEFORE_ALL).alias("seq"), *[F.col(n).alias(f"_{n}") for n in names], F.lit(True).alias("_summary")),
                allowMissingColumns=True)
            scanned = ordered_prefix(rows, "seq", [Prefix(p.name, p.kind, F.col(f"_{p.name}")) for p in prefixes],
                                     keys=[key], stats=batch, blocking=blocking)
            sinks.write_batch(shape(scanned.filter(~F.col("_summary"))), table, batch_id)
            summaries.add(new, batch_id)
        finally:
            new.unpersist()
    return run
