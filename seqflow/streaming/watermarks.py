"""A micro-batch watermark with exact, repeatable semantics.

Spark's built-in watermark filters a micro-batch's rows against the
watermark of the batch before the previous one, so which rows count depends
on how the feed was cut. The jobs' rule is simpler: every row of micro-batch
``k`` sees the highest event time among rows of batches before ``k``, minus
the delay (minus infinity before any row).

The ledger keeps one row per micro-batch, the highest event time up to its
end, in a folder per batch id. A batch reads the row of the one before it as a
scalar subquery, whatever the age of the stream; a replayed batch rewrites its
own row, which keeps restarts exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from seqflow.streaming import sinks

LEDGER_SCHEMA = StructType([StructField("max_ts", LongType()), StructField(sinks.BATCH_COL, LongType())])


class BatchWatermark:
    def __init__(self, path: str, delay_ms: int, ts_col: str = "ts_ms"):
        self.path = path
        self.delay_ms = delay_ms
        self.ts_col = ts_col

    def _highest(self, spark: SparkSession, batch_id: int) -> Column:
        if batch_id < 0:
            return F.lit(None).cast("long")
        return spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.path}/{sinks.BATCH_COL}={batch_id}").select("max_ts").scalar()

    def before(self, spark: SparkSession, batch_id: int) -> Column:
        """The watermark seen by every row of ``batch_id`` (null: none yet)."""
        return self._highest(spark, batch_id - 1) - F.lit(self.delay_ms)

    def after(self, spark: SparkSession, batch_id: int) -> Column:
        """The watermark once ``batch_id`` is recorded."""
        return self._highest(spark, batch_id) - F.lit(self.delay_ms)

    def record(self, batch: DataFrame, batch_id: int) -> None:
        """Write the highest value of the column up to the end of this batch."""
        highest = F.greatest(F.col("max_ts"), self._highest(batch.sparkSession, batch_id - 1))
        sinks.write_batch(batch.agg(F.max(self.ts_col).alias("max_ts")).select(highest.alias("max_ts")), self.path, batch_id)
