"""Event-time tumbling-window jobs over sensor readings.

* ``window_avg_celsius``: mean °C per sensor per 1 s window, stamped with the
  window end, dropping readings that arrive too late for a 5 s watermark.
  Windows are epoch-aligned ``[start, end)``; nothing is emitted for empty
  windows.
* ``window_avg_celsius_all_rows``: the same averages over every reading, for
  batch reprocessing where nothing may be dropped, with the count.
* ``tumbling_window_counts``, ``sensor_window_stats``: whole-input window
  aggregates (no watermark).
* ``distinct_sensors_per_window_approx``, ``temperature_quantiles_per_sensor_approx``:
  sketch-based fleet monitoring (HyperLogLog++ and Greenwald-Khanna), whose
  partial aggregates merge map-side so a hot sensor never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqflow.functions.columns import fahrenheit_to_celsius, window_end_ms
from seqflow.operators.lateness import ON_TIME, classify_lateness, with_watermark_ms
from seqflow.operators.ordered import DEFAULT_BLOCKING, Blocking
from seqflow.plans import inputs
from seqflow.plans.sql_common import CELSIUS, VALID_READINGS, watermark, window_end
from seqflow.sources import tables as t


def windowed_average_celsius(readings: DataFrame, size_ms: int, delay_ms: int, *,
                             stats: DataFrame | None = None, dedup: bool = True,
                             blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    """Per (sensor_id, window_end_ms), the mean °C of the readings that are on
    time for a ``delay_ms`` watermark over arrival (seq) order."""
    rows = readings.select("seq", "sensor_id", "ts_ms", "temperature")
    wm = with_watermark_ms(rows, delay_ms, stats=stats, dedup=dedup, blocking=blocking)
    counted = classify_lateness(wm, size_ms, 0).filter(F.col("status") == F.lit(ON_TIME))
    return (counted.groupBy("sensor_id", "window_end_ms")
            .agg(F.avg(fahrenheit_to_celsius("temperature")).alias("avg_celsius")))


def window_avg_celsius(spark: SparkSession, root: str, size_ms: int = 1000,
                       delay_ms: int = 5000, blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    raw = inputs.raw_readings(spark, root)
    return windowed_average_celsius(t.valid_reading_rows(raw), size_ms, delay_ms,
                                    stats=raw.select("seq"), dedup=True, blocking=blocking)


WINDOW_AVG_CELSIUS_SQL = f"""
WITH {VALID_READINGS},
w AS (
  SELECT sensor_id, temperature, {window_end('ts_ms', 1000)} AS window_end_ms,
         {watermark('ts_ms', 5000)} AS wm_ms
  FROM valid
)
SELECT sensor_id, window_end_ms, avg({CELSIUS}) AS avg_celsius
FROM w
WHERE wm_ms IS NULL OR wm_ms < window_end_ms - 1
GROUP BY sensor_id, window_end_ms
"""


def window_avg_celsius_all_rows(spark: SparkSession, root: str, size_ms: int = 1000) -> DataFrame:
    r = inputs.clean_readings(spark, root)
    return (r.groupBy("sensor_id", window_end_ms("ts_ms", size_ms).alias("window_end_ms"))
            .agg(F.avg(fahrenheit_to_celsius("temperature")).alias("avg_celsius"),
                 F.count(F.lit(1)).alias("cnt")))


WINDOW_AVG_CELSIUS_ALL_ROWS_SQL = f"""
WITH {VALID_READINGS}
SELECT sensor_id, {window_end('ts_ms', 1000)} AS window_end_ms,
       avg({CELSIUS}) AS avg_celsius, count(*) AS cnt
FROM valid GROUP BY 1, 2
"""


def tumbling_window_counts(spark: SparkSession, root: str, size_ms: int = 10000) -> DataFrame:
    r = inputs.clean_readings(spark, root)
    return (r.groupBy("sensor_id", window_end_ms("ts_ms", size_ms).alias("window_end_ms"))
            .agg(F.count(F.lit(1)).alias("cnt")))


TUMBLING_WINDOW_COUNTS_SQL = f"""
WITH {VALID_READINGS}
SELECT sensor_id, {window_end('ts_ms', 10000)} AS window_end_ms, count(*) AS cnt
FROM valid GROUP BY 1, 2
"""


def sensor_window_stats(spark: SparkSession, root: str, size_ms: int = 10000) -> DataFrame:
    r = inputs.clean_readings(spark, root)
    return (r.groupBy("sensor_id", window_end_ms("ts_ms", size_ms).alias("window_end_ms"))
            .agg(F.count(F.lit(1)).alias("cnt"),
                 F.min("temperature").alias("min_f"),
                 F.max("temperature").alias("max_f"),
                 F.avg(fahrenheit_to_celsius("temperature")).alias("avg_celsius")))


SENSOR_WINDOW_STATS_SQL = f"""
WITH {VALID_READINGS}
SELECT sensor_id, {window_end('ts_ms', 10000)} AS window_end_ms, count(*) AS cnt,
       min(temperature) AS min_f, max(temperature) AS max_f, avg({CELSIUS}) AS avg_celsius
FROM valid GROUP BY 1, 2
"""


def distinct_sensors_per_window_approx(spark: SparkSession, root: str, size_ms: int = 60000,
                                       log_buckets: int = 14) -> DataFrame:
    """Readings and a HyperLogLog estimate of distinct sensors per window. With
    2^14 buckets the standard error is under 1%, and the sketch keeps the
    hashes of a small window's sensors as they are, so few sensors are told
    apart exactly. Ids enter with a letter in front: the sketch skips empty texts,
    and the empty id is a sensor as well."""
    r = inputs.clean_readings(spark, root)
    return (r.groupBy(window_end_ms("ts_ms", size_ms).alias("window_end_ms"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("s"), "sensor_id"), F.lit(log_buckets))).cast("double").alias("approx_sensors")))


def temperature_quantiles_per_sensor_approx(spark: SparkSession, root: str,
                                            accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate p50, p90, p99 per sensor. ``accuracy``
    bounds the rank error by ``n / accuracy``; each result is an actual
    reading of the sensor."""
    r = inputs.clean_readings(spark, root)
    q = F.percentile_approx("temperature", [0.5, 0.9, 0.99], accuracy)
    return (r.groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("sensor_id", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))
