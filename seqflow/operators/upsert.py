"""Idempotent merges of keyed result tables.

A merge takes the table as it stands and a batch of new rows and returns the
new table. Each merge here is built from ``min``/``max`` per key, so applying
the same batch twice, or replaying a batch after a restart, leaves the table
unchanged, and batches may be merged in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_KEY = ["sensor_id", "window_end_ms"]


def merge_window_counts(current: DataFrame | None, firings: DataFrame) -> DataFrame:
    """Latest count per (sensor_id, window_end_ms) and its number of firings.

    A window's firings carry consecutive counts (the on-time count, then one
    more per late row), so the table keeps the largest count and the number
    of firings and recovers the smallest count as ``cnt - revisions + 1``;
    merging by min and max is then replay-safe.
    """
    batch = (firings.groupBy(*WINDOW_KEY)
             .agg(F.min("cnt").alias("lo"), F.max("cnt").alias("hi")))
    if current is not None:
        old = current.select(*WINDOW_KEY, (F.col("cnt") - F.col("revisions") + 1).alias("lo"),
                             F.col("cnt").alias("hi"))
        batch = (old.unionByName(batch).groupBy(*WINDOW_KEY)
                 .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")))
    return batch.select(*WINDOW_KEY, F.col("hi").alias("cnt"),
                        (F.col("hi") - F.col("lo") + 1).alias("revisions"))


def merge_latest_by(current: DataFrame | None, batch: DataFrame, key: str,
                    order_col: str) -> DataFrame:
    """Keep, per ``key``, the row with the highest ``order_col``."""
    rows = batch if current is None else current.unionByName(batch)
    cols = [c for c in rows.columns if c != key]
    best = F.max_by(F.struct(*cols), F.col(order_col))
    return rows.groupBy(key).agg(best.alias("_r")).select(key, *[F.col("_r")[c].alias(c) for c in cols])
