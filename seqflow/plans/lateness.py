"""Late-data jobs over sensor readings, in batch.

Every job here sees the same bounded-disorder watermark: for each reading,
the highest event time among valid readings of any sensor that arrived
earlier (smaller seq), minus a delay. The classic strategies for late data
are offered side by side:

* the watermark tap (``late_reading_tap``): copy readings behind the
  watermark to a side output, keep every reading in the main output;
* windows without lateness (``window_counts_on_time`` with its side output
  ``window_late_rows``): count on-time readings, divert too-late ones;
* windows with allowed lateness (``window_count_revisions``): re-fire a
  window with its full count for each late reading, labelled first/update;
* reports (``late_row_classification``, ``lateness_summary_by_sensor``).

The ``jittered_*`` jobs first shift event times by a repeatable seq-derived
offset under 7 s (the shipped demonstration of disorder), then apply the
same rules with the watermark following the jittered times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqflow.functions.columns import fahrenheit_to_celsius, jitter_offset, late_reading_message, window_end_ms
from seqflow.operators.lateness import (ON_TIME, classify_lateness, late_tap, lateness_counts,
                                        on_time_counts, window_count_firings, with_watermark_ms)
from seqflow.operators.ordered import DEFAULT_BLOCKING, Blocking, Prefix, ordered_prefix
from seqflow.operators.upsert import merge_window_counts
from seqflow.plans import inputs
from seqflow.plans.sql_common import CELSIUS, VALID_READINGS, jitter, watermark, window_end
from seqflow.session import materialize
from seqflow.sources.sinks import UpsertTable, job_folder, write_outputs
from seqflow.sources import tables as t

SIZE_MS = 10000
DELAY_MS = 5000
LATENESS_MS = 5000
JITTER_BOUND_MS = 7000


def jitter_readings(readings: DataFrame, bound_ms: int = JITTER_BOUND_MS) -> DataFrame:
    """Shift ts_ms forward by (seq * 2654435761) mod bound; arrival order stays."""
    return readings.withColumn("ts_ms", F.col("ts_ms") + jitter_offset("seq", bound_ms))


def jittered_readings(spark: SparkSession, root: str, bound_ms: int = JITTER_BOUND_MS) -> DataFrame:
    r = inputs.clean_readings(spark, root)
    return jitter_readings(r, bound_ms).select("seq", "sensor_id", "ts_ms", "recv_ms", "temperature")


JITTERED_READINGS_SQL = f"""
WITH {VALID_READINGS}
SELECT seq, sensor_id, {jitter('ts_ms', 'seq', 7000)} AS ts_ms, recv_ms, temperature FROM valid
"""


def readings_with_watermark(spark: SparkSession, root: str, delay_ms: int = DELAY_MS, *,
                            jittered: bool = False,
                            blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    """Valid readings (copies collapsed) with their watermark ``wm_ms``."""
    raw = inputs.raw_readings(spark, root)
    rows = t.valid_reading_rows(raw).select("seq", "sensor_id", "ts_ms", "temperature")
    if jittered:
        rows = jitter_readings(rows)
    return with_watermark_ms(rows, delay_ms, stats=raw.select("seq"), dedup=True,
                             blocking=blocking)


def classified_readings(spark: SparkSession, root: str, *, size_ms: int = SIZE_MS,
                        delay_ms: int = DELAY_MS, lateness_ms: int = LATENESS_MS,
                        jittered: bool = False,
                        blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    wm = readings_with_watermark(spark, root, delay_ms, jittered=jittered, blocking=blocking)
    return classify_lateness(wm, size_ms, lateness_ms)


def _firings(spark, root, label_scope, jittered=False, blocking=DEFAULT_BLOCKING):
    # The classified rows feed the on-time counts, the late-row ranks and
    # their summaries; they are written once instead of re-derived per branch.
    cls = materialize(classified_readings(spark, root, jittered=jittered, blocking=blocking)
                      .select("seq", "sensor_id", "window_end_ms", "status"))
    stats = inputs.seq_stats(spark, root)
    return window_count_firings(cls, label_scope=label_scope, stats=stats, blocking=blocking)


# ------------------------------------------------------------- watermarks

def reading_watermarks(spark: SparkSession, root: str, delay_ms: int = DELAY_MS,
                       blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    return readings_with_watermark(spark, root, delay_ms, blocking=blocking) \
        .select("seq", "ts_ms", "wm_ms")


READING_WATERMARKS_SQL = f"""
WITH {VALID_READINGS}
SELECT seq, ts_ms, {watermark('ts_ms', 5000)} AS wm_ms FROM valid
"""


def late_reading_tap(spark: SparkSession, root: str, delay_ms: int = DELAY_MS, *,
                     jittered: bool = False, blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    """The watermark tap: every reading to the main table, readings with
    ts_ms < wm_ms also to the late table; returns the late table."""
    wm = readings_with_watermark(spark, root, delay_ms, jittered=jittered, blocking=blocking) \
        .select("seq", "sensor_id", "ts_ms", "temperature", "wm_ms")
    paths = write_outputs(late_tap(wm), job_folder(spark, "late_reading_tap"), shared=wm)
    return spark.read.parquet(paths["late"])


LATE_READING_TAP_SQL = f"""
WITH {VALID_READINGS},
w AS (SELECT seq, sensor_id, ts_ms, temperature, {watermark('ts_ms', 5000)} AS wm_ms FROM valid)
SELECT * FROM w WHERE wm_ms IS NOT NULL AND ts_ms < wm_ms
"""


def jittered_late_reading_tap(spark: SparkSession, root: str) -> DataFrame:
    return late_reading_tap(spark, root, jittered=True)


_JITTERED = f"""
{VALID_READINGS},
jv AS (SELECT seq, sensor_id, {jitter('ts_ms', 'seq', 7000)} AS ts_ms, temperature FROM valid)"""

JITTERED_LATE_READING_TAP_SQL = f"""
WITH {_JITTERED},
w AS (SELECT seq, sensor_id, ts_ms, temperature, {watermark('ts_ms', 5000)} AS wm_ms FROM jv)
SELECT * FROM w WHERE wm_ms IS NOT NULL AND ts_ms < wm_ms
"""


# ------------------------------------------------------ classification

def late_row_classification(spark: SparkSession, root: str,
                            blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    return classified_readings(spark, root, blocking=blocking).select(
        "seq", "sensor_id", "window_end_ms", "wm_ms", "status", "flagged")


def _classified_sql(source: str) -> str:
    end = window_end('ts_ms', SIZE_MS)
    return f"""
c0 AS (SELECT seq, sensor_id, ts_ms, {end} AS window_end_ms,
              {watermark('ts_ms', DELAY_MS)} AS wm_ms FROM {source}),
c AS (SELECT seq, sensor_id, window_end_ms, wm_ms,
             CASE WHEN wm_ms IS NULL OR wm_ms < window_end_ms - 1 THEN 'on_time'
                  WHEN wm_ms < window_end_ms - 1 + {LATENESS_MS} THEN 'late_accepted'
                  ELSE 'too_late' END AS status,
             (wm_ms IS NOT NULL AND ts_ms < wm_ms) AS flagged
      FROM c0)"""


LATE_ROW_CLASSIFICATION_SQL = f"""
WITH {VALID_READINGS}, {_classified_sql('valid')}
SELECT * FROM c
"""


def lateness_summary_by_sensor(spark: SparkSession, root: str) -> DataFrame:
    return lateness_counts(classified_readings(spark, root))


LATENESS_SUMMARY_BY_SENSOR_SQL = f"""
WITH {VALID_READINGS}, {_classified_sql('valid')}
SELECT sensor_id, count(*) AS readings,
       count(*) FILTER (WHERE status = 'on_time') AS on_time,
       count(*) FILTER (WHERE status = 'late_accepted') AS late_accepted,
       count(*) FILTER (WHERE status = 'too_late') AS too_late,
       count(*) FILTER (WHERE flagged) AS flagged
FROM c GROUP BY sensor_id
"""


# ------------------------------------------ windows without lateness

def window_count_routes(spark: SparkSession, root: str, *, jittered: bool = False,
                        blocking: Blocking = DEFAULT_BLOCKING, cls: DataFrame | None = None) -> dict:
    """Both outputs of the window count without lateness, from one
    classification: on-time counts, and a text line per too-late reading."""
    if cls is None:
        cls = classified_readings(spark, root, lateness_ms=0, jittered=jittered, blocking=blocking)
    return {
        "counts": on_time_counts(cls),
        "late": cls.filter(F.col("status") != F.lit(ON_TIME)).select(
            "seq", "sensor_id", "window_end_ms", late_reading_message("sensor_id").alias("message")),
    }


def _run_window_counts(spark, root, jittered, blocking) -> dict:
    cls = classified_readings(spark, root, lateness_ms=0, jittered=jittered, blocking=blocking) \
        .select("seq", "sensor_id", "window_end_ms", "status")
    outputs = window_count_routes(spark, root, cls=cls)
    return write_outputs(outputs, job_folder(spark, "window_counts"), shared=cls)


def window_counts_on_time(spark: SparkSession, root: str, *, jittered: bool = False,
                          blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    """Write the counts and the late side output; return the counts."""
    return spark.read.parquet(_run_window_counts(spark, root, jittered, blocking)["counts"])


def window_late_rows(spark: SparkSession, root: str, *, jittered: bool = False,
                     blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    """Write the counts and the late side output; return the late rows."""
    return spark.read.parquet(_run_window_counts(spark, root, jittered, blocking)["late"])


def jittered_window_counts_on_time(spark: SparkSession, root: str) -> DataFrame:
    return window_counts_on_time(spark, root, jittered=True)


def jittered_window_late_rows(spark: SparkSession, root: str) -> DataFrame:
    return window_late_rows(spark, root, jittered=True)


def _on_time_sql(source_cte: str, source: str) -> str:
    return f"""
WITH {source_cte},
w AS (SELECT seq, sensor_id, {window_end('ts_ms', SIZE_MS)} AS window_end_ms,
             {watermark('ts_ms', DELAY_MS)} AS wm_ms FROM {source})
SELECT sensor_id, window_end_ms, count(*) AS cnt FROM w
WHERE wm_ms IS NULL OR wm_ms < window_end_ms - 1
GROUP BY 1, 2
"""


def _late_rows_sql(source_cte: str, source: str) -> str:
    return f"""
WITH {source_cte},
w AS (SELECT seq, sensor_id, {window_end('ts_ms', SIZE_MS)} AS window_end_ms,
             {watermark('ts_ms', DELAY_MS)} AS wm_ms FROM {source})
SELECT seq, sensor_id, window_end_ms, '*** late reading ***' || sensor_id AS message FROM w
WHERE wm_ms >= window_end_ms - 1
"""


WINDOW_COUNTS_ON_TIME_SQL = _on_time_sql(VALID_READINGS, "valid")
WINDOW_LATE_ROWS_SQL = _late_rows_sql(VALID_READINGS, "valid")
JITTERED_WINDOW_COUNTS_ON_TIME_SQL = _on_time_sql(_JITTERED, "jv")
JITTERED_WINDOW_LATE_ROWS_SQL = _late_rows_sql(_JITTERED, "jv")


# --------------------------------------------- windows with lateness

def window_count_revisions(spark: SparkSession, root: str, *, label_scope: str = "key",
                           jittered: bool = False,
                           blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    return _firings(spark, root, label_scope, jittered, blocking)


def window_count_revisions_window_scope(spark: SparkSession, root: str) -> DataFrame:
    return window_count_revisions(spark, root, label_scope="window")


def jittered_window_count_revisions(spark: SparkSession, root: str) -> DataFrame:
    return window_count_revisions(spark, root, jittered=True)


def window_count_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert every firing into a table keyed by sensor and window end, one
    batch per label kind; return the table."""
    firings = _firings(spark, root, "key")
    table = UpsertTable(spark, job_folder(spark, "window_count_latest"), merge_window_counts)
    table.apply(firings.filter(F.col("kind") == "first"), 0)
    table.apply(firings.filter(F.col("kind") == "update"), 1)
    return table.read()


def _firings_sql(source_cte: str, source: str, scope: str) -> str:
    part = "sensor_id" if scope == "key" else "sensor_id, window_end_ms"
    return f"""
WITH {source_cte}, {_classified_sql(source)},
ontime AS (SELECT sensor_id, window_end_ms, count(*) AS on_cnt FROM c
           WHERE status = 'on_time' GROUP BY 1, 2),
late AS (SELECT sensor_id, window_end_ms,
                row_number() OVER (PARTITION BY sensor_id, window_end_ms ORDER BY seq) AS k
         FROM c WHERE status = 'late_accepted'),
f AS (SELECT sensor_id, window_end_ms, on_cnt AS cnt FROM ontime
      UNION ALL
      SELECT l.sensor_id, l.window_end_ms, coalesce(o.on_cnt, 0) + l.k AS cnt
      FROM late l LEFT JOIN ontime o USING (sensor_id, window_end_ms))
SELECT sensor_id, window_end_ms, cnt,
       CASE WHEN row_number() OVER (PARTITION BY {part} ORDER BY window_end_ms, cnt) = 1
            THEN 'first' ELSE 'update' END AS kind
FROM f
"""


WINDOW_COUNT_REVISIONS_SQL = _firings_sql(VALID_READINGS, "valid", "key")
WINDOW_COUNT_REVISIONS_WINDOW_SCOPE_SQL = _firings_sql(VALID_READINGS, "valid", "window")
JITTERED_WINDOW_COUNT_REVISIONS_SQL = _firings_sql(_JITTERED, "jv", "key")

WINDOW_COUNT_LATEST_UPSERT_SQL = f"""
WITH r AS ({WINDOW_COUNT_REVISIONS_SQL})
SELECT sensor_id, window_end_ms, max(cnt) AS cnt, count(*) AS revisions FROM r GROUP BY 1, 2
"""


# ---------------------------------------------------- choice of delay, backfill

def watermark_delay_curve(spark: SparkSession, root: str, size_ms: int = SIZE_MS,
                          blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    """How many readings a window count keeps at each watermark delay, in whole
    seconds; only delays that some reading needs are listed."""
    rows = readings_with_watermark(spark, root, 0, blocking=blocking)
    behind = F.col("wm_ms") - window_end_ms("ts_ms", size_ms) + 1
    needed = F.greatest(F.coalesce(F.floor(behind / 1000) + 1, F.lit(0)), F.lit(0)).cast("long")
    curve = materialize(rows.groupBy(needed.alias("delay_s")).agg(F.count(F.lit(1)).alias("readings")))
    kept = ordered_prefix(curve, "delay_s", [Prefix("kept", "sum", F.col("readings"))], blocking=blocking)
    return kept.select("delay_s", "readings", "kept", (F.col("kept") / curve.agg(F.sum("readings")).scalar()).alias("kept_share"))


WATERMARK_DELAY_CURVE_SQL = f"""
WITH {VALID_READINGS},
w AS (SELECT {watermark('ts_ms', 0)} - {window_end('ts_ms', SIZE_MS)} + 1 AS behind FROM valid),
d AS (SELECT CASE WHEN behind >= 0 THEN behind // 1000 + 1 ELSE 0 END AS delay_s, count(*) AS readings FROM w GROUP BY 1)
SELECT delay_s, readings, (sum(readings) OVER (ORDER BY delay_s))::BIGINT AS kept,
       sum(readings) OVER (ORDER BY delay_s) / sum(readings) OVER () AS kept_share FROM d
"""


def merge_corrections(published: DataFrame | None, new: DataFrame) -> DataFrame:
    """The published averages with corrected ones in their place."""
    if published is None:
        return new
    key = ["sensor_id", "window_end_ms"]
    return published.join(new, key, "left_anti").unionByName(new)


def window_avg_celsius_backfill(spark: SparkSession, root: str, size_ms: int = 1000, delay_ms: int = DELAY_MS,
                                blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    """Windows that lost readings to the watermark: the average as published, the
    one over all readings, and how many were dropped. The corrections are merged
    into the table of published averages, which ends complete."""
    cls = classified_readings(spark, root, size_ms=size_ms, delay_ms=delay_ms, lateness_ms=0, blocking=blocking)
    celsius, on_time = fahrenheit_to_celsius("temperature"), F.col("status") == ON_TIME
    windows = materialize(cls.groupBy("sensor_id", "window_end_ms").agg(
        F.avg(F.when(on_time, celsius)).alias("published_avg"), F.avg(celsius).alias("avg_celsius"),
        F.count_if(~on_time).alias("dropped")))
    corrections = windows.filter("dropped > 0")
    averages = UpsertTable(spark, f"{job_folder(spark, 'window_avg_celsius')}/averages", merge_corrections)
    key = ["sensor_id", "window_end_ms"]
    averages.apply(windows.filter(F.col("published_avg").isNotNull()).select(*key, F.col("published_avg").alias("avg_celsius")), 0)
    averages.apply(corrections.select(*key, "avg_celsius"), 1)
    return corrections


WINDOW_AVG_CELSIUS_BACKFILL_SQL = f"""
WITH {VALID_READINGS},
w AS (SELECT sensor_id, {CELSIUS} AS celsius, {window_end('ts_ms', 1000)} AS window_end_ms,
             {watermark('ts_ms', DELAY_MS)} AS wm_ms FROM valid),
d AS (SELECT *, coalesce(wm_ms >= window_end_ms - 1, false) AS late FROM w)
SELECT sensor_id, window_end_ms, avg(celsius) FILTER (WHERE NOT late) AS published_avg,
       avg(celsius) AS avg_celsius, count(*) FILTER (WHERE late) AS dropped
FROM d GROUP BY 1, 2 HAVING count(*) FILTER (WHERE late) > 0
"""
