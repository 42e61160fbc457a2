"""Structured Streaming forms of the jobs.

Each job is a function ``build_*`` that takes a streaming DataFrame and the
output folder and returns a ``DataStreamWriter`` (the caller picks the
trigger: ``processingTime`` for a live feed, ``availableNow`` to drain what
is there), plus a ``*_stream(spark, root)`` function that drains the feed in
``root`` and returns the result table.

Exactly-once output: sources are replayable files, state and offsets are
checkpointed under the output folder, and sinks are idempotent per batch id
(:mod:`seqflow.streaming.sinks`), so a stop and restart neither loses nor
repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqflow.functions.columns import (FIRE_ALERT_MESSAGE, array_text, fahrenheit_to_celsius, freezing_message,
                                      late_reading_message, rising_message)
from seqflow.operators.lateness import (LATE_ACCEPTED, ON_TIME, TOO_LATE, classify_lateness,
                                        lateness_counts, on_time_counts, with_watermark_ms)
from seqflow.operators.ordered import DEFAULT_BLOCKING, Blocking, Prefix
from seqflow.plans.sql_common import CELSIUS, VALID_READINGS, window_end
from seqflow.plans.transforms import id_token_rows
from seqflow.sources import tables as t
from seqflow.streaming import sinks, stateful
from seqflow.session import path_exists
from seqflow.streaming.levels import LevelHistory
from seqflow.streaming.merged import MergedState
from seqflow.streaming.open_windows import WINDOW, add_up, carried, emit_closed, is_closed, label_firings
from seqflow.streaming.replays import each_once
from seqflow.streaming.rolling import rolling_batches
from seqflow.streaming.watermarks import BatchWatermark

OPEN_AVERAGES = "sensor_id string, window_end_ms long, sum_c double, n long"
OPEN_COUNTS = "sensor_id string, window_end_ms long, cnt long"
BEST_READINGS = "sensor_id string, best struct<temperature: double, seq: long, ts_ms: long>"
SUMS = "key int, running_sum long, first struct<seq: long, vals: array<int>>"
ROLLING_MAX = "seq long, sensor_id string, best_seq long, best_ts_ms long, best_temperature double"
ROLLING_SUMS = "seq long, key int, running_sum long, out_vals array<long>, text string"
WAITING_READINGS = "seq long, sensor_id string, temperature double, ts_ms long"
LATENESS_REPORT = "sensor_id string, readings long, on_time long, late_accepted long, too_late long, flagged long"

# The shipped jobs checkpoint every 10 seconds; live runs trigger at that pace.
CHECKPOINT_INTERVAL = "10 seconds"


def stream_source(spark: SparkSession, root: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed in ``root`` as a stream. The brace pattern names the table's
    file or folder alone, so other tables in ``root`` are never picked up."""
    return t.read_table_stream(spark, f"{root.rstrip('/')}/{{{name}.parquet}}", name,
                               max_files_per_trigger)


# Jobs with keyed timers or callbacks need distinct rows before Spark's keyed state; all
# others use each_once. Here every seq ever seen is kept in RocksDB, which is exact however late a copy or a reading arrives. A feed known to be appended in
# order may name a horizon: state then holds recent append times only, and
# rows further behind than that are taken for copies.
REPLAY_HORIZON = None


def collapse_replays(raw: DataFrame, horizon: str | None = REPLAY_HORIZON) -> DataFrame:
    """One row per seq across micro-batches, whatever the order of arrival."""
    if horizon is None:
        stateful.use_rocksdb_state(raw.sparkSession)
        return raw.dropDuplicates(["seq"])
    return (raw.withColumn("_append_time", F.timestamp_millis("recv_ms"))
            .withWatermark("_append_time", horizon)
            .dropDuplicatesWithinWatermark(["seq"])
            .drop("_append_time"))


# ------------------------------------------------------------- ingest

def build_reading_ingest(raw: DataFrame, out: str):
    """Collapse replayed seqs across micro-batches, then append clean rows and
    rejected rows to their own tables."""
    judged = raw.withColumn("reason", t.reading_reject_reason())

    def routes(batch: DataFrame) -> dict:
        return {
            "clean": batch.filter(F.col("reason").isNull()).drop("reason"),
            "rejected": batch.filter(F.col("reason").isNotNull()),
        }

    tables = {"clean": f"{out}/clean", "rejected": f"{out}/rejected"}
    return (judged.writeStream
            .foreachBatch(each_once(sinks.route_batches(routes, tables), f"{out}/_seen"))
            .option("checkpointLocation", f"{out}/_checkpoint")), tables


def ingest_sensor_readings_stream(spark: SparkSession, root: str) -> DataFrame:
    out = sinks.run_folder(spark, "ingest_sensor_readings")
    writer, tables = build_reading_ingest(stream_source(spark, root, t.READINGS), out)
    sinks.run_until_drained(writer)
    return sinks.read_table(spark, tables["clean"], t.READINGS_SCHEMA)


# ------------------------------------------------------ stateless jobs

def build_sensor_id_tokens(raw: DataFrame, out: str):
    table = f"{out}/tokens"

    def run(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(id_token_rows(batch), table, batch_id)

    writer = (t.valid_reading_rows(raw).writeStream.foreachBatch(each_once(run, f"{out}/_seen"))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    return writer, table


def sensor_id_tokens_stream(spark: SparkSession, root: str) -> DataFrame:
    out = sinks.run_folder(spark, "sensor_id_tokens")
    writer, table = build_sensor_id_tokens(stream_source(spark, root, t.READINGS), out)
    sinks.run_until_drained(writer)
    return sinks.read_table(spark, table).select("seq", "pos", "token")


def build_freezing_monitor(raw: DataFrame, out: str, threshold_f: float = 32.0):
    """Both outputs of the freezing monitor, from one pass per micro-batch."""
    readings = t.valid_reading_rows(raw)

    def routes(batch: DataFrame) -> dict:
        return {
            "main": batch,
            "freezing": batch.filter(F.col("temperature") < F.lit(threshold_f)).select(
                "seq", "sensor_id", freezing_message("sensor_id").alias("message")),
        }

    tables = {"main": f"{out}/main", "freezing": f"{out}/freezing"}
    writer = (readings.writeStream.foreachBatch(each_once(sinks.route_batches(routes, tables), f"{out}/_seen"))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    return writer, tables


def freezing_alarms_stream(spark: SparkSession, root: str) -> DataFrame:
    out = sinks.run_folder(spark, "freezing_monitor")
    writer, tables = build_freezing_monitor(stream_source(spark, root, t.READINGS), out)
    sinks.run_live_until_drained(writer, CHECKPOINT_INTERVAL)
    return sinks.read_table(spark, tables["freezing"]).select("seq", "sensor_id", "message")


# ------------------------------------------------ event-time late data

def _with_batch_watermark(batch: DataFrame, batch_id: int, mark: BatchWatermark) -> DataFrame:
    return batch.withColumn("wm_ms", mark.before(batch.sparkSession, batch_id))


def build_window_avg_celsius(raw: DataFrame, out: str, size_ms: int = 1000, delay_ms: int = 5000):
    """Per-sensor °C means per window, each appended to ``closed`` once the
    watermark passes its end; readings too late for the watermark of the earlier
    micro-batches (:mod:`.watermarks`) are dropped."""
    readings = t.valid_reading_rows(raw).select("seq", "sensor_id", "ts_ms", "temperature")
    mark = BatchWatermark(f"{out}/_watermark", delay_ms)
    tables = {"closed": f"{out}/closed", "open": f"{out}/open"}

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        mark.record(batch, batch_id)
        counted = classify_lateness(_with_batch_watermark(batch, batch_id, mark), size_ms, 0) \
            .filter(F.col("status") == F.lit(ON_TIME))
        partial = counted.groupBy(*WINDOW).agg(
            F.sum(fahrenheit_to_celsius("temperature")).alias("sum_c"), F.count(F.lit(1)).alias("n"))
        emit_closed(carried(spark, tables["open"], batch_id - 1, OPEN_AVERAGES), partial, ["sum_c", "n"],
                    mark.after(spark, batch_id), tables["closed"], tables["open"], batch_id)

    writer = (readings.writeStream.foreachBatch(each_once(run, f"{out}/_seen"))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    return writer, tables


def read_drained_windows(spark: SparkSession, tables: dict, schema: str) -> DataFrame:
    """The windows emitted so far and, the feed being drained, those still open."""
    still_open = carried(spark, tables["open"], sinks.last_batch(spark, tables["open"]), schema)
    if sinks.last_batch(spark, tables["closed"]) < 0:
        return still_open
    return spark.read.schema(schema).parquet(tables["closed"]).drop(sinks.BATCH_COL).unionByName(still_open)


def read_window_averages(spark: SparkSession, tables: dict) -> DataFrame:
    return (read_drained_windows(spark, tables, OPEN_AVERAGES)
            .select(*WINDOW, (F.col("sum_c") / F.col("n")).alias("avg_celsius")))


def window_avg_celsius_stream(spark: SparkSession, root: str) -> DataFrame:
    out = sinks.run_folder(spark, "window_avg_celsius")
    writer, tables = build_window_avg_celsius(stream_source(spark, root, t.READINGS), out)
    sinks.run_until_drained(writer)
    return read_window_averages(spark, tables)


def build_window_counts_on_time(raw: DataFrame, out: str, size_ms: int = 10000,
                                delay_ms: int = 5000):
    """On-time counts per sensor and window, appended to ``closed`` when the
    window closes, with readings for closed windows diverted to a late side
    output; every reading lands in exactly one."""
    readings = t.valid_reading_rows(raw).select("seq", "sensor_id", "ts_ms")
    mark = BatchWatermark(f"{out}/_watermark", delay_ms)
    tables = {"closed": f"{out}/closed", "open": f"{out}/open", "late": f"{out}/late"}

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        mark.record(batch, batch_id)
        cls = classify_lateness(_with_batch_watermark(batch, batch_id, mark), size_ms, 0)
        emit_closed(carried(spark, tables["open"], batch_id - 1, OPEN_COUNTS), on_time_counts(cls), ["cnt"],
                    mark.after(spark, batch_id), tables["closed"], tables["open"], batch_id)
        sinks.write_batch(cls.filter(F.col("status") != F.lit(ON_TIME)).select(
            "seq", "sensor_id", "window_end_ms",
            late_reading_message("sensor_id").alias("message")), tables["late"], batch_id)

    writer = (readings.writeStream.foreachBatch(each_once(run, f"{out}/_seen"))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    return writer, tables


def window_counts_on_time_stream(spark: SparkSession, root: str) -> DataFrame:
    out = sinks.run_folder(spark, "window_counts_on_time")
    writer, tables = build_window_counts_on_time(stream_source(spark, root, t.READINGS), out)
    sinks.run_live_until_drained(writer, CHECKPOINT_INTERVAL)
    return read_drained_windows(spark, tables, OPEN_COUNTS)


def build_window_count_revisions(raw: DataFrame, out: str, size_ms: int = 10000,
                                 delay_ms: int = 5000, lateness_ms: int = 5000):
    """Window counts with allowed lateness, one appended row per firing.

    A window fires when the watermark passes its end, then once per late reading
    with the count so far, until it is ``lateness_ms`` behind. Its counts are
    carried until then, and so are the sensors that have fired, which decide
    between ``first`` and ``update``. Readings that come too late are reported
    in ``dropped``.
    """
    readings = t.valid_reading_rows(raw).select("seq", "sensor_id", "ts_ms")
    mark = BatchWatermark(f"{out}/_watermark", delay_ms)
    tables = {name: f"{out}/{name}" for name in ("firings", "open", "dropped")}
    fired_sensors = MergedState(f"{out}/fired_sensors", "sensor_id string", DataFrame.distinct)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        mark.record(batch, batch_id)
        before, after = mark.before(spark, batch_id), mark.after(spark, batch_id)
        cls = classify_lateness(_with_batch_watermark(batch, batch_id, mark), size_ms, lateness_ms)
        new = cls.filter(F.col("status") != F.lit(TOO_LATE)).groupBy(*WINDOW).agg(
            F.count_if(F.col("status") == F.lit(ON_TIME)).alias("cnt"),
            F.count_if(F.col("status") == F.lit(LATE_ACCEPTED)).alias("n_late"))
        earlier = carried(spark, tables["open"], batch_id - 1, OPEN_COUNTS).withColumn("n_late", F.lit(0).cast("long"))
        windows = add_up(earlier, new, ["cnt", "n_late"]).persist()
        # Late readings raise the count of a window that was closed before this batch, one firing each.
        high = F.col("cnt") + F.col("n_late")
        late = windows.filter("n_late > 0").select(*WINDOW, (F.col("cnt") + 1).alias("low"), high.alias("high"))
        closing = windows.filter((F.col("cnt") > 0) & is_closed(after) & ~is_closed(before)).select(
            *WINDOW, F.col("cnt").alias("low"), F.col("cnt").alias("high"))
        fired = late.unionByName(closing)
        known = fired_sensors.before(spark, batch_id)
        sinks.write_batch(label_firings(fired, known), tables["firings"], batch_id)
        fired_sensors.add(fired.select("sensor_id"), batch_id)
        sinks.write_batch(windows.filter(~is_closed(after, lateness_ms)).select(*WINDOW, high.alias("cnt")),
                          tables["open"], batch_id)
        sinks.write_batch(cls.filter(F.col("status") == F.lit(TOO_LATE))
                          .select("seq", "sensor_id", "ts_ms", "window_end_ms", "wm_ms"),
                          tables["dropped"], batch_id)
        windows.unpersist()

    writer = (readings.writeStream.foreachBatch(each_once(run, f"{out}/_seen"))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    return writer, tables | {"watermark": mark, "fired_sensors": fired_sensors}


def read_window_count_revisions(spark: SparkSession, tables: dict) -> DataFrame:
    """Every firing so far and, the feed being drained, those of the open windows."""
    last = sinks.last_batch(spark, tables["open"])
    known = tables["fired_sensors"].before(spark, last + 1)
    waiting = carried(spark, tables["open"], last, OPEN_COUNTS).filter(~is_closed(tables["watermark"].after(spark, last)))
    at_end = label_firings(waiting.select(*WINDOW, F.col("cnt").alias("low"), F.col("cnt").alias("high")), known)
    if last < 0:
        return at_end
    return spark.read.schema(f"{OPEN_COUNTS}, kind string").parquet(tables["firings"]).drop(sinks.BATCH_COL).unionByName(at_end)


def window_count_revisions_stream(spark: SparkSession, root: str) -> DataFrame:
    out = sinks.run_folder(spark, "window_count_revisions")
    writer, tables = build_window_count_revisions(stream_source(spark, root, t.READINGS), out)
    sinks.run_live_until_drained(writer, CHECKPOINT_INTERVAL)
    return read_window_count_revisions(spark, tables)


def build_lateness_summary(raw: DataFrame, out: str, size_ms: int = 10000, delay_ms: int = 5000,
                           lateness_ms: int = 5000):
    """A report with one row per sensor: how many of its readings were on time,
    late or behind the watermark. Every reading sees the watermark of all readings
    before it in the log, so the cut into micro-batches changes no count."""
    readings = t.valid_reading_rows(raw).select("seq", "sensor_id", "ts_ms")
    mark = BatchWatermark(f"{out}/_watermark", delay_ms)
    table = f"{out}/report"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = with_watermark_ms(batch, delay_ms).withColumn("wm_ms", F.greatest("wm_ms", mark.before(spark, batch_id)))
        new = lateness_counts(classify_lateness(rows, size_ms, lateness_ms))
        report = carried(spark, table, batch_id - 1, LATENESS_REPORT).unionByName(new)
        sinks.write_batch(report.groupBy("sensor_id").agg(*[F.sum(c).alias(c) for c in new.columns[1:]]), table, batch_id)
        mark.record(batch, batch_id)

    writer = (readings.writeStream.foreachBatch(each_once(run, f"{out}/_seen"))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    return writer, table


def read_lateness_summary(spark: SparkSession, table: str) -> DataFrame:
    return carried(spark, table, sinks.last_batch(spark, table), LATENESS_REPORT)


def lateness_summary_by_sensor_stream(spark: SparkSession, root: str) -> DataFrame:
    out = sinks.run_folder(spark, "lateness_summary_by_sensor")
    writer, table = build_lateness_summary(stream_source(spark, root, t.READINGS), out)
    sinks.run_until_drained(writer)
    return read_lateness_summary(spark, table)


def build_late_reading_tap(raw: DataFrame, out: str, delay_ms: int = 5000):
    """Every reading to the main output; readings behind the watermark of the
    earlier micro-batches also to the late output."""
    readings = t.valid_reading_rows(raw).select("seq", "sensor_id", "ts_ms", "temperature")
    mark = BatchWatermark(f"{out}/_watermark", delay_ms)
    tables = {"main": f"{out}/main", "late": f"{out}/late"}

    def run(batch: DataFrame, batch_id: int) -> None:
        wm = _with_batch_watermark(batch, batch_id, mark)
        sinks.write_batch(batch, tables["main"], batch_id)
        sinks.write_batch(wm.filter(F.col("wm_ms").isNotNull() & (F.col("ts_ms") < F.col("wm_ms"))),
                          tables["late"], batch_id)
        mark.record(batch, batch_id)

    writer = (readings.writeStream.foreachBatch(each_once(run, f"{out}/_seen"))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    return writer, tables


def late_reading_tap_stream(spark: SparkSession, root: str) -> DataFrame:
    out = sinks.run_folder(spark, "late_reading_tap")
    writer, tables = build_late_reading_tap(stream_source(spark, root, t.READINGS), out)
    sinks.run_until_drained(writer)
    return sinks.read_table(spark, tables["late"]).select("seq", "sensor_id", "ts_ms", "temperature", "wm_ms")


# ------------------------------------------------- rolling aggregates

def build_rolling_max(raw: DataFrame, out: str, blocking: Blocking = DEFAULT_BLOCKING):
    """One output per reading with the sensor's hottest reading so far, the
    newer one among equals."""
    readings = t.valid_reading_rows(raw).select("seq", "sensor_id", "ts_ms", "temperature")
    table = f"{out}/rolling_max"
    best = Prefix("best", "max", F.struct("temperature", "seq", "ts_ms"))

    def shape(rows: DataFrame) -> DataFrame:
        return rows.select("seq", "sensor_id", F.col("best.seq").alias("best_seq"), F.col("best.ts_ms").alias("best_ts_ms"),
                           F.col("best.temperature").alias("best_temperature"))

    run = rolling_batches("sensor_id", [best], BEST_READINGS, shape, table, f"{out}/best", blocking)
    writer = (readings.writeStream.foreachBatch(each_once(run, f"{out}/_seen"))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    return writer, table


def rolling_max_reading_stream(spark: SparkSession, root: str) -> DataFrame:
    out = sinks.run_folder(spark, "rolling_max_reading")
    writer, table = build_rolling_max(stream_source(spark, root, t.READINGS), out)
    sinks.run_until_drained(writer)
    return spark.read.schema(ROLLING_MAX).parquet(f"{table}/{sinks.BATCH_COL}=*")


def build_rolling_sum_triples(raw: DataFrame, out: str, blocking: Blocking = DEFAULT_BLOCKING):
    """Keyed 64-bit running sums of element 1, shown in the key's first array."""
    table = f"{out}/rolling_sum"
    prefixes = [Prefix("running_sum", "sum", F.get("vals", 1).cast("long")),
                Prefix("first", "min", F.struct("seq", "vals"))]

    def shape(rows: DataFrame) -> DataFrame:
        out_vals = F.transform("first.vals", lambda x, i: F.when(i == 1, F.col("running_sum")).otherwise(x.cast("long")))
        return (rows.withColumn("out_vals", out_vals)
                .select("seq", "key", "running_sum", "out_vals", array_text("out_vals").alias("text")))

    run = rolling_batches("key", prefixes, SUMS, shape, table, f"{out}/sums", blocking)
    writer = (t.usable_triples(raw).writeStream.foreachBatch(each_once(run, f"{out}/_seen"))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    return writer, table


def rolling_sum_triples_stream(spark: SparkSession, root: str) -> DataFrame:
    out = sinks.run_folder(spark, "rolling_sum_triples")
    writer, table = build_rolling_sum_triples(stream_source(spark, root, t.TRIPLES), out)
    sinks.run_until_drained(writer)
    return spark.read.schema(ROLLING_SUMS).parquet(f"{table}/{sinks.BATCH_COL}=*")


# ------------------------------------------------------ control stream

def build_smoke_levels_seen(raw_readings: DataFrame, raw_smoke: DataFrame, out: str, above_f: float | None = None):
    """Readings (only those above ``above_f``, if given) with the smoke level in
    force when they arrived, from two feeds of which either may run ahead.

    A reading waits until the smoke feed has passed its place in the log; then no
    later smoke row can change what it saw. Smoke rows are kept, waiting readings
    are carried from one micro-batch to the next.
    """
    readings = t.valid_reading_rows(raw_readings)
    if above_f is not None:
        readings = readings.filter(F.col("temperature") > above_f)
    feed = readings.select("seq", "sensor_id", "temperature", "ts_ms", F.lit(None).cast("string").alias("level")).unionByName(
        t.smoke_levels(raw_smoke).select("seq", "level"), allowMissingColumns=True)
    levels = LevelHistory(f"{out}/levels")
    tables = {"settled": f"{out}/settled", "waiting": f"{out}/waiting", "levels": levels}

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        levels.add(batch.filter(F.col("level").isNotNull()).select("seq", "level"), batch_id)
        waiting = carried(spark, tables["waiting"], batch_id - 1, WAITING_READINGS).unionByName(
            batch.filter(F.col("level").isNull()).drop("level"))
        passed = F.coalesce(F.col("seq") < F.lit(levels.last_seq(spark, batch_id)), F.lit(False))
        sinks.write_batch(waiting.filter(~passed), tables["waiting"], batch_id)
        sinks.write_batch(levels.seen_by(waiting.filter(passed), batch_id), tables["settled"], batch_id)

    writer = (feed.writeStream.foreachBatch(each_once(run, f"{out}/_seen"))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    return writer, tables


def read_smoke_levels_seen(spark: SparkSession, tables: dict) -> DataFrame:
    """The settled readings and, both feeds being drained, those still waiting."""
    last = sinks.last_batch(spark, tables["waiting"])
    waiting = carried(spark, tables["waiting"], last, WAITING_READINGS)
    if last < 0:
        return waiting.select("*", F.lit(None).cast("long").alias("level_seq"), F.lit("LOW").alias("level"))
    settled = spark.read.schema(f"{WAITING_READINGS}, level_seq long, level string").parquet(tables["settled"]).drop(sinks.BATCH_COL)
    return settled.unionByName(tables["levels"].seen_by(waiting, last))


def smoke_level_asof_stream(spark: SparkSession, root: str) -> DataFrame:
    out = sinks.run_folder(spark, "smoke_level_asof")
    writer, tables = build_smoke_levels_seen(stream_source(spark, root, t.READINGS), stream_source(spark, root, t.SMOKE), out)
    sinks.run_until_drained(writer)
    return read_smoke_levels_seen(spark, tables).select("seq", "sensor_id", "temperature", "level_seq", "level")


def build_fire_alerts(raw_readings: DataFrame, raw_smoke: DataFrame, out: str, threshold_f: float = 100.0):
    return build_smoke_levels_seen(raw_readings, raw_smoke, out, above_f=threshold_f)


def read_fire_alerts(spark: SparkSession, tables: dict) -> DataFrame:
    return (read_smoke_levels_seen(spark, tables).filter(F.col("level") == F.lit("HIGH"))
            .select("seq", F.lit(FIRE_ALERT_MESSAGE).alias("message"), "ts_ms"))


def fire_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    out = sinks.run_folder(spark, "fire_alerts")
    writer, tables = build_fire_alerts(stream_source(spark, root, t.READINGS), stream_source(spark, root, t.SMOKE), out)
    sinks.run_until_drained(writer)
    return read_fire_alerts(spark, tables)


# ------------------------------------------------------ keyed state jobs

def _stateful_sink(result: DataFrame, out: str, name: str):
    table = f"{out}/{name}"
    writer = (result.writeStream.outputMode("append")
              .foreachBatch(lambda b, i: sinks.write_batch(b, table, i))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    return writer, table


def _valid_distinct_readings(raw: DataFrame) -> DataFrame:
    return collapse_replays(t.valid_reading_rows(raw))


def build_rising_alerts(raw: DataFrame, out: str, timer_ms: int = 500):
    """Sustained-rise alerts with per-sensor state on the append clock."""
    readings = _valid_distinct_readings(raw).select("seq", "sensor_id", "temperature", "recv_ms")
    result = readings.groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=stateful.SustainedRise(timer_ms), outputStructType=stateful.RISE_OUT,
        outputMode="Append", timeMode="None")
    return _stateful_sink(result, out, "rise")


def read_rising_alerts(spark: SparkSession, table: str) -> DataFrame:
    """Fired alerts, plus the timers still pending at the end of the feed that
    are due by the highest append time seen."""
    rows = spark.read.parquet(table)
    horizon = rows.filter(F.col("kind") == "clock").agg(F.max("fire_ms")).scalar()
    pending = (rows.filter(F.col("kind") == "pending")
               .groupBy("sensor_id").agg(F.max_by("fire_ms", sinks.BATCH_COL).alias("fire_ms"))
               .filter(F.col("fire_ms") <= horizon)
               .select("sensor_id", "fire_ms", rising_message("sensor_id").alias("message")))
    fired = rows.filter(F.col("kind") == "alert").select("sensor_id", "fire_ms", "message")
    return fired.unionByName(pending)


def rising_temperature_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    stateful.use_rocksdb_state(spark)
    out = sinks.run_folder(spark, "rising_temperature_alerts")
    writer, table = build_rising_alerts(stream_source(spark, root, t.READINGS), out)
    sinks.run_until_drained(writer)
    return read_rising_alerts(spark, table)


def build_rising_alerts_live(raw: DataFrame, out: str, timer_ms: int = 500,
                            trigger_interval: str = "200 milliseconds"):
    """The sustained-rise job on wall-clock timers, as a live feed runs it.
    Returns a writer already set to a processing-time trigger."""
    readings = _valid_distinct_readings(raw).select("seq", "sensor_id", "temperature")
    result = readings.groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=stateful.LiveSustainedRise(timer_ms),
        outputStructType=stateful.LIVE_RISE_OUT, outputMode="Append", timeMode="ProcessingTime")
    writer, table = _stateful_sink(result, out, "live_rise")
    return writer.trigger(processingTime=trigger_interval), table


def rising_temperature_alerts_live(spark: SparkSession, root: str, linger_s: float = 3.0) -> DataFrame:
    """Run the live job until the feed is processed, give pending timers
    ``linger_s`` seconds of wall clock to fire, then stop it. (Processing-
    time timers keep a query busy, so it is stopped rather than drained.)"""
    import time

    stateful.use_rocksdb_state(spark)
    out = sinks.run_folder(spark, "rising_temperature_alerts_live")
    writer, table = build_rising_alerts_live(stream_source(spark, root, t.READINGS), out)
    query = writer.start()
    try:
        while query.isActive:
            rows = [p.get("numInputRows", 0) for p in query.recentProgress]
            status = query.status
            idle = not status.get("isDataAvailable") and not status.get("isTriggerActive")
            # Drained: a batch read no rows (the first, if the feed is empty), or
            # the query waits with no data available.
            if rows and (rows[-1] == 0 or idle):
                break
            time.sleep(0.5)
        time.sleep(linger_s)
        # Let the micro-batch that is running end; timers start new ones for ever.
        last = query.lastProgress["batchId"] if query.lastProgress else None
        while (query.isActive and query.status.get("isTriggerActive")
               and query.lastProgress and query.lastProgress["batchId"] == last):
            time.sleep(0.05)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    if not path_exists(spark, table):
        return spark.createDataFrame([], stateful.LIVE_RISE_OUT)
    return sinks.read_table(spark, table).select("sensor_id", "fire_ms", "message")


# SQL stating what these jobs return for a feed drained as one micro-batch (one file per
# table): no reading is behind the watermark, so nothing is dropped and every
# window fires once with its full count.
WINDOW_AVG_CELSIUS_STREAM_SQL = f"""
WITH {VALID_READINGS}
SELECT sensor_id, {window_end('ts_ms', 1000)} AS window_end_ms, avg({CELSIUS}) AS avg_celsius
FROM valid GROUP BY 1, 2
"""

WINDOW_COUNTS_ON_TIME_STREAM_SQL = f"""
WITH {VALID_READINGS}
SELECT sensor_id, {window_end('ts_ms', 10000)} AS window_end_ms, count(*) AS cnt
FROM valid GROUP BY 1, 2
"""

WINDOW_COUNT_REVISIONS_STREAM_SQL = f"""
WITH {VALID_READINGS},
c AS (SELECT sensor_id, {window_end('ts_ms', 10000)} AS window_end_ms, count(*) AS cnt
      FROM valid GROUP BY 1, 2)
SELECT sensor_id, window_end_ms, cnt,
       CASE WHEN row_number() OVER (PARTITION BY sensor_id ORDER BY window_end_ms, cnt) = 1
            THEN 'first' ELSE 'update' END AS kind
FROM c
"""


# ---------------------------------------------------- account alert sink

ACCOUNT_ALERT_SINK = "account_alerts"


ID_RANGE = 1_000_000
ALERT_SINK_SCHEMA = "txn_id long, id long, id_range long"


def build_account_alert_sink(raw: DataFrame, out: str):
    """The fraud job's entry point: one alert per distinct transaction with an
    account, written to the named alert table.

    A redelivery is a transaction that an earlier micro-batch has written. The
    table is partitioned by ranges of ids, so a batch reads back only the
    ranges it touches, and ids may come in any order.
    """
    rows = raw.filter(F.col("account_id").isNotNull()).select("txn_id", F.col("account_id").alias("id"))
    table = f"{out}/{ACCOUNT_ALERT_SINK}"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.dropDuplicates(["txn_id"]).withColumn("id_range", F.floor(F.col("txn_id") / ID_RANGE)).persist()
        try:
            low, high = batch.agg(F.min("id_range"), F.max("id_range")).first()
            fresh = batch
            if low is not None and path_exists(spark, table):
                earlier = (spark.read.schema(f"{ALERT_SINK_SCHEMA}, {sinks.BATCH_COL} long").parquet(table)
                           .filter(F.col("id_range").between(low, high) & (F.col(sinks.BATCH_COL) < batch_id)))
                fresh = batch.join(earlier.select("txn_id"), "txn_id", "left_anti")
            sinks.write_batch(fresh, table, batch_id, partition_by=["id_range"])
        finally:
            batch.unpersist()

    writer = (rows.writeStream.queryName(ACCOUNT_ALERT_SINK).foreachBatch(run)
              .option("checkpointLocation", f"{out}/_checkpoint"))
    return writer, table


def account_alert_sink(spark: SparkSession, root: str) -> DataFrame:
    out = sinks.run_folder(spark, "account_alert_sink")
    writer, table = build_account_alert_sink(stream_source(spark, root, t.TRANSACTIONS), out)
    sinks.run_until_drained(writer)
    return spark.read.schema(ALERT_SINK_SCHEMA).parquet(table).select("txn_id", "id")
