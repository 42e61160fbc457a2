"""Reports for those who run the sensor fleet.

* ``sensor_health_report``: what each device sent, and how long it was silent or
  stuck at one value.
* ``fleet_overview_by_minute``: the state of all sensors at the end of every minute,
  silent ones included.
* ``sustained_rises``: the rising-temperature alerts as one case per unbroken rise.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqflow.functions.columns import window_end_ms
from seqflow.operators.alerts import sustained_rise_alerts
from seqflow.operators.ordered import DEFAULT_BLOCKING, KEY, Blocking, Blocks, Prefix, fit_blocks, keys_to_cut, ordered_prefix
from seqflow.plans import inputs
from seqflow.plans.alerts import RISE_TIMER_MS, RISING_TEMPERATURE_ALERTS_SQL
from seqflow.plans.sql_common import VALID_READINGS, window_end
from seqflow.sources import tables as t

MINUTE_MS = 60_000
FREEZING_F, HOT_F = 32.0, 100.0
#: Fixed point, so that a state leaves the fleet's sum exactly as it came in.
EXACT = "decimal(24,10)"
#: Temperatures beyond this count as infinite in a mean.
LARGEST = 1e13


def _stretches(raw: DataFrame, goes_on: Callable[[Column, Column], Column], blocking: Blocking) -> DataFrame:
    """Valid readings with ``before``, the sensor's previous one, and ``first``, the
    one that began their stretch. ``goes_on`` says of the temperature before and the
    present one whether a stretch continues."""
    rows = t.valid_reading_rows(raw).select("seq", "sensor_id", "ts_ms", "recv_ms", "temperature")
    return _stretches_by_block(rows, goes_on, replace(blocking, fitted=fit_blocks(raw.select("seq"), "seq", blocking)))


def _stretches_by_block(rows: DataFrame, goes_on: Callable[[Column, Column], Column], blocking: Blocking) -> DataFrame:
    """As :func:`_stretches`, for valid readings whose blocks are fitted."""
    reading = F.struct("seq", "recv_ms", "temperature")
    rows = ordered_prefix(rows, "seq", [Prefix("before", "max", reading, inclusive=False)], ["sensor_id"],
                          dedup=True, keep_blocks=True, blocking=blocking)
    begins = F.col("before").isNull() | ~goes_on(F.col("before.temperature"), F.col("temperature"))
    return ordered_prefix(rows, "seq", [Prefix("first", "max", F.when(begins, reading))], ["sensor_id"], blocking=blocking)


def sensor_health_report(spark: SparkSession, root: str, blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    """Per sensor its ``readings``, how many were ``rejected``, how many repeat the time
    and temperature of an earlier one (``resent``), its longest silence and the longest
    time it stayed at one temperature, both by arrival."""
    raw = inputs.raw_readings(spark, root)
    rows = _stretches(raw, lambda before, now: before == now, blocking)
    # By time and temperature first: that finds what was resent and spreads a busy sensor.
    sent = rows.groupBy("sensor_id", "ts_ms", "temperature").agg(
        F.count(F.lit(1)).alias("readings"), F.lit(0).cast("long").alias("rejected"), (F.count(F.lit(1)) - 1).alias("resent"),
        F.max(F.col("recv_ms") - F.col("before.recv_ms")).alias("silence_ms"), F.max(F.col("recv_ms") - F.col("first.recv_ms")).alias("stuck_ms"))
    none, nothing = F.lit(0).cast("long"), F.lit(None).cast("long")
    rejected = (raw.filter(F.col("sensor_id").isNotNull() & ~t.reading_is_valid()).select("sensor_id", "seq").distinct()
                .groupBy("sensor_id").agg(F.count(F.lit(1)).alias("rejected"))
                .select("sensor_id", none.alias("readings"), "rejected", none.alias("resent"), nothing.alias("silence_ms"), nothing.alias("stuck_ms")))
    return (sent.drop("ts_ms", "temperature").unionByName(rejected).groupBy("sensor_id")
            .agg(*[F.sum(c).alias(c) for c in ("readings", "rejected", "resent")], *[F.max(c).alias(c) for c in ("silence_ms", "stuck_ms")]))


SENSOR_HEALTH_REPORT_SQL = f"""
WITH {VALID_READINGS},
p AS (SELECT *, lag(recv_ms) OVER w AS prev_ms, coalesce(temperature <> lag(temperature) OVER w, true) AS begins
      FROM valid WINDOW w AS (PARTITION BY sensor_id ORDER BY seq)),
r AS (SELECT *, sum(begins::INT) OVER (PARTITION BY sensor_id ORDER BY seq) AS run FROM p),
stuck AS (SELECT sensor_id, max(ms) AS stuck_ms FROM (
            SELECT sensor_id, arg_max(recv_ms, seq) - arg_min(recv_ms, seq) AS ms FROM r GROUP BY sensor_id, run) GROUP BY sensor_id),
ok AS (SELECT sensor_id, count(*) AS readings, count(*) - count(DISTINCT (ts_ms, temperature)) AS resent,
              max(recv_ms - prev_ms) AS silence_ms FROM p GROUP BY sensor_id),
seen AS (SELECT sensor_id, count(DISTINCT seq) AS n FROM sensor_readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id)
SELECT sensor_id, coalesce(readings, 0) AS readings, n - coalesce(readings, 0) AS rejected,
       coalesce(resent, 0) AS resent, silence_ms, stuck_ms
FROM seen LEFT JOIN ok USING (sensor_id) LEFT JOIN stuck USING (sensor_id)
"""


def fleet_overview_by_minute(spark: SparkSession, root: str, blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    """For every minute in which a reading arrived: how many sensors are known and how
    many of them reported in it, and over each sensor's latest reading the mean in °C and
    the numbers of freezing and hot ones.

    A sensor's state changes only in minutes in which it reports. The changes are summed
    over time, so silent sensors cost nothing.
    """
    readings = t.valid_reading_rows(inputs.raw_readings(spark, root))
    latest = readings.groupBy("sensor_id", window_end_ms("recv_ms", MINUTE_MS).alias("minute_end_ms")).agg(
        F.max(F.struct("seq", "temperature")).alias("latest"))
    by_time = Window.partitionBy("sensor_id").orderBy("minute_end_ms")
    states = latest.withColumn("now", F.max("latest").over(by_time)["temperature"])
    states = states.withColumn("before", F.lag("now").over(by_time))

    def change(measure: Callable[[Column], Column], kind: str = "long") -> Column:
        of = lambda state: F.coalesce(measure(F.col(state)).cast(kind), F.lit(0).cast(kind))
        return F.sum(of("now") - of("before"))

    changes = states.groupBy("minute_end_ms").agg(
        F.count(F.lit(1)).alias("reporting"), change(lambda f: f.isNotNull()).alias("d_sensors"),
        change(lambda f: F.when(F.abs(f) <= LARGEST, f), EXACT).alias("d_total"),
        change(lambda f: f > LARGEST).alias("d_above"), change(lambda f: f < -LARGEST).alias("d_below"),
        change(lambda f: f < FREEZING_F).alias("d_freezing"), change(lambda f: f > HOT_F).alias("d_hot"))
    sums = [Prefix(name, "sum", F.col(f"d_{name}")) for name in ("sensors", "total", "above", "below", "freezing", "hot")]
    minutes = ordered_prefix(changes, "minute_end_ms", sums, blocking=blocking)
    infinite = lambda n, value: F.when(F.col(n) > 0, F.lit(value)).otherwise(F.lit(0.0))
    mean = F.col("total").cast("double") / F.col("sensors") + infinite("above", float("inf")) + infinite("below", float("-inf"))
    return minutes.select("minute_end_ms", "sensors", "reporting", ((mean - 32) * 5 / 9).alias("avg_celsius"), "freezing", "hot")


FLEET_OVERVIEW_BY_MINUTE_SQL = f"""
WITH {VALID_READINGS},
minutes AS (SELECT DISTINCT {window_end('recv_ms', MINUTE_MS)} AS minute_end_ms FROM valid),
states AS (SELECT minute_end_ms, sensor_id, arg_max(temperature, seq) AS f, max(recv_ms) >= minute_end_ms - {MINUTE_MS} AS reports
           FROM minutes JOIN valid ON recv_ms < minute_end_ms GROUP BY minute_end_ms, sensor_id)
SELECT minute_end_ms, count(*) AS sensors, count(*) FILTER (WHERE reports) AS reporting, avg((f - 32) * 5 / 9) AS avg_celsius,
       count(*) FILTER (WHERE f < 32.0) AS freezing, count(*) FILTER (WHERE f > 100.0) AS hot
FROM states GROUP BY minute_end_ms
"""


def sustained_rises(spark: SparkSession, root: str, timer_ms: int = RISE_TIMER_MS,
                    blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    """One row per stretch of a sensor's readings without a drop that raised alerts:
    where it began and ended, its readings and its alerts. A stuck sensor shows as a long
    stretch that ends at the temperature with which it began."""
    raw = inputs.raw_readings(spark, root)
    readings = t.valid_reading_rows(raw).select("seq", "sensor_id", "temperature", "recv_ms")
    blocks = fit_blocks(raw.select("seq"), "seq", blocking)
    blocking = replace(blocking, fitted=blocks)
    busy = keys_to_cut(readings, ["sensor_id"], blocks, blocking) if blocking.hot_keys_only else None
    if busy is None and (blocking.hot_keys_only or not blocks.starts):
        blocking = replace(blocking, fitted=Blocks(blocks.rows))
    alerts = sustained_rise_alerts(readings, timer_ms=timer_ms, dedup=True, busy=busy, blocking=blocking)
    # A timer that fired was set at its time less the delay.
    alerts = alerts.select("sensor_id", (F.col("fire_ms") - timer_ms).alias("set_ms"))
    if not blocking.fitted.starts:
        return _rises_of_whole_sensors(readings, alerts)
    if busy is None:
        return _rises_by_block(readings, alerts, blocking)
    of = lambda rows, how: rows.withColumn(KEY, F.struct("sensor_id")).join(F.broadcast(busy), KEY, how).drop(KEY)
    return (_rises_by_block(of(readings, "left_semi"), of(alerts, "left_semi"), blocking)
            .unionByName(_rises_of_whole_sensors(of(readings, "left_anti"), of(alerts, "left_anti"))))


def _rises_of_whole_sensors(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """The rises of sensors whose readings one task can sort. The last reading of a rise
    tells all about it, so that no readings are grouped or joined."""
    # Ids often begin alike; by their hashes first, sorting seldom compares them.
    sensor = [F.xxhash64("sensor_id").alias("id_hash"), F.col("sensor_id")]
    by_sensor = Window.partitionBy("id_hash", "sensor_id")
    in_order = by_sensor.orderBy("seq")
    rows = readings.select(*sensor, "seq", "recv_ms", "temperature").withColumn("before", F.lag(F.struct("seq", "temperature")).over(in_order))
    rows = rows.filter(F.col("before").isNull() | (F.col("before.seq") != F.col("seq")))
    rows = rows.select("id_hash", "sensor_id", "seq", "recv_ms", "temperature",
                       F.coalesce(F.col("temperature") < F.col("before.temperature"), F.lit(True)).alias("begins"),
                       F.row_number().over(in_order).cast("long").alias("n"), F.lead(F.struct("recv_ms", "temperature")).over(in_order).alias("next"))
    first = F.when(F.col("begins"), F.struct("seq", "recv_ms", "temperature", "n", F.col("next.recv_ms").alias("rose_ms")))
    rows = rows.withColumn("first", F.last(first, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    ends = ~F.col("begins") & F.coalesce(F.col("next.temperature") < F.col("temperature"), F.lit(True))
    rises = rows.filter(ends).select(
        "id_hash", "sensor_id", F.col("first.rose_ms").alias("set_ms"), F.col("first.seq").alias("start_seq"), F.col("first.recv_ms").alias("start_ms"),
        F.col("recv_ms").alias("end_ms"), (F.col("n") - F.col("first.n") + 1).alias("readings"),
        F.col("first.temperature").alias("first_temperature"), F.col("temperature").alias("last_temperature"))
    # Latest first, a rise comes after its own alerts and those of all later rises.
    latest_first = by_sensor.orderBy(F.desc("set_ms"), F.desc_nulls_first("start_seq"))
    both = rises.unionByName(alerts.select(*sensor, "set_ms"), allowMissingColumns=True)
    since = F.count(F.when(F.col("start_seq").isNull(), 1)).over(latest_first.rowsBetween(Window.unboundedPreceding, 0))
    rises = both.withColumn("since", since).filter("start_seq IS NOT NULL")
    rises = rises.withColumn("alerts", F.col("since") - F.lag("since", 1, 0).over(latest_first))
    return rises.filter("alerts > 0").select("start_seq", "sensor_id", "start_ms", "end_ms", "readings", "alerts", "first_temperature", "last_temperature")


def _rises_by_block(readings: DataFrame, alerts: DataFrame, blocking: Blocking) -> DataFrame:
    """The rises of sensors with more readings than one task can sort."""
    rows = _stretches_by_block(readings, lambda before, now: now >= before, blocking)
    # Of several stretches with a reading at the time a timer was set, all but the last
    # had theirs cancelled by the drop that ended them.
    set_by = (rows.filter(F.col("seq") > F.col("first.seq")).groupBy("sensor_id", F.col("recv_ms").alias("set_ms"))
              .agg(F.max("first.seq").alias("start_seq")))
    raised = alerts.join(set_by, ["sensor_id", "set_ms"]).groupBy("start_seq").agg(F.count(F.lit(1)).alias("alerts"))
    rises = rows.groupBy("sensor_id", "first").agg(F.count(F.lit(1)).alias("readings"), F.max(F.struct("seq", "recv_ms", "temperature")).alias("last"))
    return rises.withColumn("start_seq", F.col("first.seq")).join(raised, "start_seq").select(
        "start_seq", "sensor_id", F.col("first.recv_ms").alias("start_ms"), F.col("last.recv_ms").alias("end_ms"), "readings", "alerts",
        F.col("first.temperature").alias("first_temperature"), F.col("last.temperature").alias("last_temperature"))


SUSTAINED_RISES_SQL = f"""
WITH {VALID_READINGS},
alerts AS ({RISING_TEMPERATURE_ALERTS_SQL}),
d AS (SELECT *, coalesce(temperature < lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq), true) AS begins FROM valid),
p AS (SELECT *, max(CASE WHEN begins THEN seq END) OVER (PARTITION BY sensor_id ORDER BY seq) AS start_seq FROM d),
a AS (SELECT start_seq, count(*) AS alerts FROM (
        SELECT a.sensor_id, fire_ms, max(start_seq) AS start_seq
        FROM alerts a JOIN p ON p.sensor_id = a.sensor_id AND p.recv_ms = fire_ms - 500 AND NOT begins GROUP BY a.sensor_id, fire_ms)
      GROUP BY start_seq)
SELECT start_seq, sensor_id, min(recv_ms) AS start_ms, max(recv_ms) AS end_ms, count(*) AS readings, any_value(alerts) AS alerts,
       arg_min(temperature, seq) AS first_temperature, arg_max(temperature, seq) AS last_temperature
FROM p JOIN a USING (start_seq) GROUP BY start_seq, sensor_id
"""
