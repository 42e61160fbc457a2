"""Watermarks and late data for event-time tumbling windows, in batch.

The watermark a row sees is the highest event time among all earlier rows
(of every key) in arrival order, minus a fixed delay; before any row it is
minus infinity (null). Against it a row is:

* ``on_time``        when ``wm < end - 1``: counted in the window's one
  regular firing;
* ``late_accepted``  when ``end - 1 <= wm < end - 1 + lateness``: the window
  fires again at once with its cumulative count;
* ``too_late``       otherwise: dropped, or diverted to a side output.

Separately a row is *flagged* by the watermark tap when ``ts < wm``.
The watermark is a keyless prefix maximum, computed with the blocked scan of
:mod:`seqflow.operators.ordered`, so no task ever sorts the whole log.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqflow.functions.columns import window_end_ms
from seqflow.operators.ordered import (DEFAULT_BLOCKING, Blocking, Prefix,
                                       ordered_prefix, prior_max)

ON_TIME = "on_time"
LATE_ACCEPTED = "late_accepted"
TOO_LATE = "too_late"


def with_watermark_ms(df: DataFrame, delay_ms: int, *, ts_col: str = "ts_ms",
                      order_col: str = "seq", out: str = "wm_ms",
                      stats: DataFrame | None = None, dedup: bool = False,
                      blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    """Add ``wm_ms``: highest ``ts_col`` among rows with a smaller ``order_col``,
    minus ``delay_ms``; null for the first row. Never decreases with order."""
    d = prior_max(df, ts_col, "_prior_max_ts", order_col, stats=stats, dedup=dedup,
                  blocking=blocking)
    return d.withColumn(out, F.col("_prior_max_ts") - F.lit(delay_ms)).drop("_prior_max_ts")


def classify_lateness(df: DataFrame, size_ms: int, lateness_ms: int, *,
                      ts_col: str = "ts_ms", wm_col: str = "wm_ms") -> DataFrame:
    """Add ``window_end_ms``, ``status`` and ``flagged`` to rows carrying a watermark."""
    end = window_end_ms(ts_col, size_ms)
    wm = F.col(wm_col)
    status = (F.when(wm.isNull() | (wm < end - F.lit(1)), F.lit(ON_TIME))
              .when(wm < end - F.lit(1) + F.lit(lateness_ms), F.lit(LATE_ACCEPTED))
              .otherwise(F.lit(TOO_LATE)))
    flagged = wm.isNotNull() & (F.col(ts_col) < wm)
    return (df.withColumn("window_end_ms", end)
            .withColumn("status", status)
            .withColumn("flagged", flagged))


def late_tap(df_with_wm: DataFrame, *, ts_col: str = "ts_ms", wm_col: str = "wm_ms") -> dict:
    """The watermark tap: every row stays in ``main``; rows behind the
    watermark are also copied to ``late``."""
    late = df_with_wm.filter(F.col(wm_col).isNotNull() & (F.col(ts_col) < F.col(wm_col)))
    return {"main": df_with_wm, "late": late}


def on_time_counts(classified: DataFrame, key: str = "sensor_id") -> DataFrame:
    """(key, window_end_ms, cnt) over on-time rows only; windows holding only
    late rows give no row. Partial aggregation keeps hot keys map-side."""
    return (classified.filter(F.col("status") == F.lit(ON_TIME))
            .groupBy(key, "window_end_ms").agg(F.count(F.lit(1)).alias("cnt")))


def lateness_counts(classified: DataFrame, key: str = "sensor_id") -> DataFrame:
    """Per key, its rows and how many are of each status or behind the watermark."""
    count_of = lambda status: F.count_if(F.col("status") == F.lit(status)).alias(status)
    return classified.groupBy(key).agg(F.count(F.lit(1)).alias("readings"), count_of(ON_TIME), count_of(LATE_ACCEPTED),
                                       count_of(TOO_LATE), F.count_if("flagged").alias("flagged"))


def window_count_firings(classified: DataFrame, *, key: str = "sensor_id",
                         label_scope: str = "key", stats: DataFrame | None = None,
                         blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    """Every firing of a window count with allowed lateness.

    A window fires once with its on-time count (if it has on-time rows), then
    once per late-accepted row with the cumulative count up to that row in
    arrival order. ``kind`` is ``first`` for the key's firing with the
    smallest ``(window_end_ms, cnt)`` when ``label_scope="key"``, or for each
    window's smallest ``cnt`` when ``label_scope="window"``; else ``update``.
    """
    if label_scope not in ("key", "window"):
        raise ValueError("label_scope must be 'key' or 'window'")
    on_time = on_time_counts(classified, key).withColumnRenamed("cnt", "on_cnt")
    late = classified.filter(F.col("status") == F.lit(LATE_ACCEPTED)).select(key, "window_end_ms", "seq")
    # Late rows are a derived subset: cut every window on the global seq
    # blocks rather than first counting rows per window, which would re-run
    # the classification for one more consumer.
    late_blocking = replace(blocking, hot_keys_only=False)
    late_ranked = ordered_prefix(late, "seq", [Prefix("k", "count", F.lit(1))],
                                 keys=[key, "window_end_ms"], stats=stats, blocking=late_blocking)
    late_firings = (late_ranked.join(on_time, [key, "window_end_ms"], "left")
                    .select(key, "window_end_ms",
                            (F.coalesce(F.col("on_cnt"), F.lit(0)) + F.col("k")).alias("cnt"),
                            (F.col("on_cnt").isNull() & (F.col("k") == 1)).alias("_first_in_window")))
    on_firings = on_time.select(key, "window_end_ms", F.col("on_cnt").alias("cnt"),
                                F.lit(True).alias("_first_in_window"))
    firings = on_firings.unionByName(late_firings)
    if label_scope == "window":
        first = F.col("_first_in_window")
    else:
        first_end = firings.groupBy(key).agg(F.min("window_end_ms").alias("_first_end"))
        firings = firings.join(first_end, key, "left")
        first = F.col("_first_in_window") & (F.col("window_end_ms") == F.col("_first_end"))
    return firings.select(key, "window_end_ms", "cnt",
                          F.when(first, F.lit("first")).otherwise(F.lit("update")).alias("kind"))
