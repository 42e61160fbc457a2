"""Whole windows from a live feed: all readings of a sensor's closed window in one
ordered trace, as it is or handed to a function of the caller.

The readings of open windows are carried from one micro-batch to the next. Once the
watermark passes a window's end its trace is complete and leaves the state, so each
window is emitted once. Every reading is judged by the readings before it in the log,
so neither the cut into micro-batches nor a restart changes a trace.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seqflow.operators.custom import flat_map
from seqflow.operators.lateness import ON_TIME, classify_lateness, with_watermark_ms
from seqflow.plans.sql_common import VALID_READINGS, window_end
from seqflow.sources import tables as t
from seqflow.streaming import jobs, sinks
from seqflow.streaming.open_windows import WINDOW, carried, is_closed
from seqflow.streaming.replays import each_once
from seqflow.streaming.watermarks import BatchWatermark

OPEN_READINGS = "seq long, sensor_id string, ts_ms long, temperature double, window_end_ms long"
TRACES = "sensor_id string, window_end_ms long, times array<long>, temperatures array<double>"


def traces(readings: DataFrame) -> DataFrame:
    """One row for each sensor and window with its times and °F, by time and log offset."""
    in_order = F.array_sort(F.collect_list(F.struct("ts_ms", "seq", "temperature")))
    return readings.groupBy(*WINDOW).agg(in_order.alias("r")).select(
        *WINDOW, F.col("r.ts_ms").alias("times"), F.col("r.temperature").alias("temperatures"))


def build_window_traces(raw: DataFrame, out: str, size_ms: int = 10000, delay_ms: int = 5000,
                        on_window: Callable[[dict], list[dict]] | None = None, schema: StructType | None = None):
    """Append each closed window to ``closed``, and readings that come after their
    window has closed to ``late``.

    ``on_window`` gets each trace as a dict of the fields of ``TRACES``; the rows it
    returns, of the given ``schema``, are written in place of the trace.
    """
    readings = t.valid_reading_rows(raw).select("seq", "sensor_id", "ts_ms", "temperature")
    mark = BatchWatermark(f"{out}/_watermark", delay_ms)
    tables = {name: f"{out}/{name}" for name in ("closed", "open", "late")}

    def emitted(windows: DataFrame) -> DataFrame:
        return traces(windows) if on_window is None else flat_map(traces(windows), on_window, schema)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = with_watermark_ms(batch, delay_ms).withColumn("wm_ms", F.greatest("wm_ms", mark.before(spark, batch_id)))
        judged = classify_lateness(seen, size_ms, 0).persist()
        mark.record(batch, batch_id)
        on_time = judged.filter(F.col("status") == F.lit(ON_TIME)).select("seq", "sensor_id", "ts_ms", "temperature", "window_end_ms")
        windows = carried(spark, tables["open"], batch_id - 1, OPEN_READINGS).unionByName(on_time)
        closed = is_closed(mark.after(spark, batch_id))
        sinks.write_batch(emitted(windows.filter(closed)), tables["closed"], batch_id)
        sinks.write_batch(windows.filter(~closed), tables["open"], batch_id)
        sinks.write_batch(judged.filter(F.col("status") != F.lit(ON_TIME))
                          .select("seq", "sensor_id", "ts_ms", "temperature", "window_end_ms", "wm_ms"), tables["late"], batch_id)
        judged.unpersist()

    writer = readings.writeStream.foreachBatch(each_once(run, f"{out}/_seen")).option("checkpointLocation", f"{out}/_checkpoint")
    return writer, tables | {"emitted": emitted}


def read_window_traces(spark: SparkSession, tables: dict, schema: StructType | str = TRACES) -> DataFrame:
    """What was emitted so far and, the feed being drained, the windows still open."""
    last = sinks.last_batch(spark, tables["open"])
    still_open = tables["emitted"](carried(spark, tables["open"], last, OPEN_READINGS))
    if last < 0:
        return still_open
    return spark.read.schema(schema).parquet(f"{tables['closed']}/{sinks.BATCH_COL}=*").unionByName(still_open)


def window_traces_stream(spark: SparkSession, root: str) -> DataFrame:
    out = sinks.run_folder(spark, "window_traces")
    writer, tables = build_window_traces(jobs.stream_source(spark, root, t.READINGS), out)
    sinks.run_until_drained(writer)
    return read_window_traces(spark, tables)


WINDOW_TRACES_STREAM_SQL = f"""
WITH {VALID_READINGS},
w AS (SELECT *, {window_end('ts_ms', 10000)} AS window_end_ms,
             max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm_ms
      FROM valid)
SELECT sensor_id, window_end_ms, list(ts_ms ORDER BY ts_ms, seq) AS times,
       list(temperature ORDER BY ts_ms, seq) AS temperatures
FROM w WHERE wm_ms IS NULL OR wm_ms < window_end_ms - 1 GROUP BY 1, 2
"""
