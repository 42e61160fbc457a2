"""Jobs built from caller-supplied callbacks, each reproducing one of the
built-in jobs so the hooks can be checked against them:

* ``custom_rolling_fold``: the hottest-reading reduce (the newer reading wins
  ties) folded per sensor; equals ``rolling_max_reading``.
* ``custom_window_function``: a whole-window function giving count, min and
  max °F and mean °C per sensor and 10 s window; equals
  ``sensor_window_stats``.
* ``custom_keyed_process_function``: the sustained-rise detector written as a
  keyed callback with a stored value and timers, run on the readings as a
  stream; equals ``rising_temperature_alerts``.
* ``custom_two_input_function``: the fire rule written as a callback over
  readings and the smoke level they see; equals ``fire_alerts``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField,
                               StructType)

from seqflow.functions.columns import FIRE_ALERT_MESSAGE, RISING_ALERT_TEMPLATE
from seqflow.operators.custom import rolling_fold, two_input_process, window_apply
from seqflow.operators.ordered import DEFAULT_BLOCKING, Blocking
from seqflow.plans import inputs
from seqflow.plans.alerts import RISING_TEMPERATURE_ALERTS_SQL
from seqflow.plans.control import FIRE_ALERTS_SQL
from seqflow.plans.rolling import ROLLING_MAX_READING_SQL
from seqflow.plans.sql_common import CELSIUS, VALID_READINGS, window_end
from seqflow.sources import tables as t
from seqflow.streaming import jobs, sinks
from seqflow.streaming.callbacks import KeyedFunction, keyed_process


def hottest(acc: dict, row: dict) -> dict:
    """Two-row reduce: keep the hotter reading; on a tie the newer one."""
    return acc if acc["temperature"] > row["temperature"] else row


def custom_rolling_fold(spark: SparkSession, root: str, associative: bool = True,
                        blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    raw = inputs.raw_readings(spark, root)
    rows = t.valid_readings(raw).select("seq", "sensor_id", "ts_ms", "temperature")
    folded = rolling_fold(rows, "sensor_id", "seq", hottest, associative=associative,
                          stats=raw.select("seq"), blocking=blocking)
    return folded.select(F.col("emitted_after").alias("seq"), "sensor_id",
                         F.col("seq").alias("best_seq"), F.col("ts_ms").alias("best_ts_ms"),
                         F.col("temperature").alias("best_temperature"))


WINDOW_STATS_SCHEMA = StructType([
    StructField("sensor_id", StringType()),
    StructField("window_start_ms", LongType()),
    StructField("window_end_ms", LongType()),
    StructField("cnt", LongType()),
    StructField("min_f", DoubleType()),
    StructField("max_f", DoubleType()),
    StructField("avg_celsius", DoubleType()),
])


def window_stats(key, start: int, end: int, rows: pd.DataFrame) -> dict:
    """Whole-window function: count, coldest and hottest °F, mean °C."""
    t_f = rows["temperature"].to_numpy(dtype="float64")
    return {"sensor_id": key, "window_start_ms": start, "window_end_ms": end,
            "cnt": len(t_f), "min_f": float(t_f.min()), "max_f": float(t_f.max()),
            "avg_celsius": float(((t_f - 32) * (5.0 / 9.0)).mean())}


def custom_window_function(spark: SparkSession, root: str, size_ms: int = 10000) -> DataFrame:
    rows = inputs.clean_readings(spark, root).select("sensor_id", "ts_ms", "temperature")
    return window_apply(rows, "sensor_id", "ts_ms", size_ms, window_stats, WINDOW_STATS_SCHEMA)


RISE_SCHEMA = StructType([
    StructField("sensor_id", StringType()),
    StructField("fire_ms", LongType()),
    StructField("message", StringType()),
])


class SustainedRise(KeyedFunction):
    """Warn when a sensor goes ``timer_ms`` without a drop after a
    non-falling reading. Value: the previous temperature; one timer."""

    value_schema = "previous double"

    def __init__(self, timer_ms: int = 500):
        self.timer_ms = timer_ms

    def process(self, row: dict, value: tuple | None, timers: set[int]) -> tuple[tuple, list]:
        if value is not None and row["temperature"] < value[0]:
            timers.clear()
        elif value is not None and not timers:
            timers.add(row["recv_ms"] + self.timer_ms)
        return (row["temperature"],), []

    def on_timer(self, key: str, at: int, value: tuple | None, timers: set[int]) -> tuple[tuple | None, list]:
        head, tail = RISING_ALERT_TEMPLATE
        return value, [{"sensor_id": key, "fire_ms": at, "message": head + key + tail}]


def build_custom_keyed_process(raw: DataFrame, out: str, timer_ms: int = 500):
    """The detector over a stream of raw readings, appending to a table in ``out``."""
    rows = jobs.collapse_replays(t.valid_reading_rows(raw)).select("seq", "sensor_id", "recv_ms", "temperature")
    alerts = keyed_process(rows, "sensor_id", "seq", "recv_ms", SustainedRise(timer_ms), RISE_SCHEMA)
    table = f"{out}/alerts"
    writer = alerts.writeStream.foreachBatch(lambda b, i: sinks.write_batch(b, table, i)).option("checkpointLocation", f"{out}/_checkpoint")
    return writer, table


def custom_keyed_process_function(spark: SparkSession, root: str, timer_ms: int = 500) -> DataFrame:
    out = sinks.run_folder(spark, "custom_keyed_process")
    writer, table = build_custom_keyed_process(jobs.stream_source(spark, root, t.READINGS), out, timer_ms)
    sinks.run_until_drained(writer)
    return sinks.read_table(spark, table, RISE_SCHEMA)


FIRE_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("message", StringType()),
    StructField("ts_ms", LongType()),
])


def fire_rule(reading: dict, smoke: dict | None) -> list[dict]:
    """Reading callback: alert when the level in force is HIGH and the
    reading is above 100 °F. Before any smoke row the level is LOW."""
    level = smoke["level"] if smoke else "LOW"
    if level == "HIGH" and reading["temperature"] > 100.0:
        return [{"seq": reading["seq"], "message": FIRE_ALERT_MESSAGE, "ts_ms": reading["ts_ms"]}]
    return []


def custom_two_input_function(spark: SparkSession, root: str,
                              blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    raw = inputs.raw_readings(spark, root)
    raw_smoke = t.read_table(spark, root, t.SMOKE)
    rows = t.valid_reading_rows(raw).select("seq", "sensor_id", "ts_ms", "temperature")
    stats = raw.select("seq").unionByName(raw_smoke.select("seq"))
    return two_input_process(rows, t.smoke_levels(raw_smoke), ["level"], fire_rule, FIRE_SCHEMA,
                             stats=stats, dedup_readings=True, blocking=blocking)


# SQL stating what each callback job returns: the same as its built-in twin.
CUSTOM_ROLLING_FOLD_SQL = ROLLING_MAX_READING_SQL
CUSTOM_KEYED_PROCESS_FUNCTION_SQL = RISING_TEMPERATURE_ALERTS_SQL
CUSTOM_TWO_INPUT_FUNCTION_SQL = FIRE_ALERTS_SQL
CUSTOM_WINDOW_FUNCTION_SQL = f"""
WITH {VALID_READINGS}
SELECT sensor_id, {window_end('ts_ms', 10000)} - 10000 AS window_start_ms,
       {window_end('ts_ms', 10000)} AS window_end_ms, count(*) AS cnt,
       min(temperature) AS min_f, max(temperature) AS max_f, avg({CELSIUS}) AS avg_celsius
FROM valid GROUP BY 1, 2, 3
"""
