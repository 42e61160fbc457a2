"""Event-time windows kept open across micro-batches and emitted when they close.

A window's sums are carried from one micro-batch to the next in a table with one
version per batch, which holds open windows only. Once the watermark passes a
window's end, its row is appended to the output and leaves the state, so no
output row is ever revised. A batch repeated after a restart starts from the
version before it and rewrites the same rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqflow.streaming import sinks

WINDOW = ["sensor_id", "window_end_ms"]


def carried(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The state as the given batch left it; empty before the first batch. A
    missing version is an error: going on without it would lose its rows."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{sinks.BATCH_COL}={batch_id}")


def add_up(before: DataFrame, now: DataFrame, sums: Sequence[str]) -> DataFrame:
    return before.unionByName(now).groupBy(*WINDOW).agg(*[F.sum(c).alias(c) for c in sums])


def is_closed(watermark: Column, lateness_ms: int = 0) -> Column:
    """Whether rows of a window come too late under this watermark."""
    return F.coalesce(watermark >= F.col("window_end_ms") - 1 + lateness_ms, F.lit(False))


def emit_closed(before: DataFrame, now: DataFrame, sums: Sequence[str], watermark: Column,
                closed: str, still_open: str, batch_id: int) -> None:
    """Add a batch's partial sums to the open windows; append those that the
    watermark has passed to ``closed`` and carry the others in ``still_open``."""
    windows = add_up(before, now, sums).withColumn("_closed", is_closed(watermark)).persist()
    try:
        sinks.write_batch(windows.filter("_closed").drop("_closed"), closed, batch_id)
        sinks.write_batch(windows.filter("NOT _closed").drop("_closed"), still_open, batch_id)
    finally:
        windows.unpersist()


def label_firings(fired: DataFrame, known: DataFrame) -> DataFrame:
    """One row per firing from rows with its window's counts ``low`` to ``high``.
    A sensor's earliest firing is ``first`` unless the sensor is ``known`` to
    have fired before; all others are ``update``."""
    earliest = (fired.groupBy("sensor_id").agg(F.min("window_end_ms").alias("_first_end"))
                .join(known, "sensor_id", "left_anti"))
    first = (F.col("window_end_ms") == F.col("_first_end")) & (F.col("cnt") == F.col("low"))
    return (fired.join(earliest, "sensor_id", "left")
            .withColumn("cnt", F.explode(F.sequence("low", "high")))
            .select(*WINDOW, "cnt", F.when(first, "first").otherwise("update").alias("kind")))
