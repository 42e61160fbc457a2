"""State that spans the whole life of a stream, in tables merged as they age.

A micro-batch adds a few rows to the state (a key's new total, numbers seen for the
first time). Writing the whole state again in every batch costs more the more keys
there are; only appending leaves one more folder to read in every batch. Here the
folder of batch ``b`` also takes in the folders of the batches just before it, in the
manner of a binary counter: it covers the batches from ``b & (b + 1)`` to ``b``. The
state at any moment is then in at most ``log2(b) + 1`` folders, and a row is rewritten
``log2(b)`` times at most.

A batch repeated after a restart reads the folders before it and rewrites its own.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from seqflow.streaming import sinks


def live_versions(batch_id: int) -> list[int]:
    """The batches whose folders together hold all that batches before ``batch_id`` added."""
    ends = []
    while batch_id > 0:
        ends.append(batch_id - 1)
        batch_id &= batch_id - 1
    return ends


class MergedState:
    """A table of state rows; ``merge`` brings rows of several batches together and
    may be applied to any part of them, in any grouping."""

    def __init__(self, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.path = path
        self.schema = schema
        self.merge = merge

    def _read(self, spark: SparkSession, versions: list[int]) -> DataFrame:
        if not versions:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.path}/{sinks.BATCH_COL}={v}" for v in versions])

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Rows added before a batch, not yet merged across folders."""
        return self._read(spark, live_versions(batch_id))

    def add(self, new: DataFrame, batch_id: int) -> None:
        taken_in = [v for v in live_versions(batch_id) if v >= batch_id & (batch_id + 1)]
        rows = self._read(new.sparkSession, taken_in).unionByName(new) if taken_in else new
        sinks.write_batch(self.merge(rows), self.path, batch_id)
