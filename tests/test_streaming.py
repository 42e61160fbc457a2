"""Streaming jobs replayed from files, one file per micro-batch, compared with
the batch jobs; and stopped mid-feed, restarted from the checkpoint, and
expected to end with the same tables."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from conftest import assert_same_rows, data_dir, duck, write_tables
from seqflow.plans import ingest, windows
from seqflow.sources import tables as t
from seqflow.streaming import jobs, sinks, traces


def split_feed(table: pa.Table, folder: str, parts: int) -> list:
    """Cut a table into ``parts`` files in seq order (oldest first)."""
    os.makedirs(folder, exist_ok=True)
    table = table.sort_by("seq")
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def drain(writer):
    return sinks.run_until_drained(writer, 300)


@pytest.fixture(scope="module")
def odd_readings():
    root = os.path.join(data_dir(), "odd")
    return pq.read_table(t.table_path(root, t.READINGS)), root


def test_ingest_stream_restart_equals_batch(spark, scratch, odd_readings):
    table, root = odd_readings
    feed = os.path.join(scratch, "feed_all")
    split_feed(table, feed, 6)
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    files = sorted(os.listdir(feed))
    out = os.path.join(scratch, "out")
    for f in files[:3]:
        shutil.copy2(os.path.join(feed, f), live)
    writer, tables = jobs.build_reading_ingest(t.read_table_stream(spark, live, t.READINGS, 1), out)
    drain(writer)
    for f in files[3:]:
        shutil.copy2(os.path.join(feed, f), live)
    # Restart: a new query on the same checkpoint picks up where it stopped.
    writer, tables = jobs.build_reading_ingest(t.read_table_stream(spark, live, t.READINGS, 1), out)
    drain(writer)
    clean = sinks.read_table(spark, tables["clean"], t.READINGS_SCHEMA)
    assert_same_rows(clean.toPandas(), ingest.ingest_sensor_readings(spark, root).toPandas())
    rejected = sinks.read_table(spark, tables["rejected"]).select(*ingest.CLEAN_COLUMNS, "reason")
    assert_same_rows(rejected.toPandas(), ingest.rejected_readings(spark, root).toPandas())


def test_window_stream_one_reading_per_batch_equals_batch(spark, scratch):
    appended = 1_772_438_400_000  # append times are wall-clock times of the log
    rows = [(0, "s", 10_000, appended, 32.0), (1, "s", 4_500, appended + 1, 212.0),
            (2, "s", 5_000, appended + 2, 50.0), (3, "t", 12_000, appended + 3, 68.0),
            (4, "s", 6_500, appended + 4, 41.0), (5, "s", 16_999, appended + 5, 50.0),
            (6, "s", 11_000, appended + 6, 59.0), (7, "t", 11_998, appended + 7, 32.0)]
    table = pa.Table.from_pylist([dict(zip(t.READINGS_SCHEMA.names, r)) for r in rows],
                                 schema=pa.schema([("seq", pa.int64()), ("sensor_id", pa.string()),
                                                   ("ts_ms", pa.int64()), ("recv_ms", pa.int64()),
                                                   ("temperature", pa.float64())]))
    feed = os.path.join(scratch, "feed")
    split_feed(table, feed, len(rows))
    batch_root = os.path.join(scratch, "batch")
    os.makedirs(batch_root)
    pq.write_table(table, t.table_path(batch_root, t.READINGS))
    writer, out = jobs.build_window_avg_celsius(t.read_table_stream(spark, feed, t.READINGS, 1),
                                                os.path.join(scratch, "w"), size_ms=1000, delay_ms=5000)
    drain(writer)
    streamed = jobs.read_window_averages(spark, out)
    assert_same_rows(streamed.select("sensor_id", "window_end_ms", "avg_celsius").toPandas(),
                     windows.window_avg_celsius(spark, batch_root).toPandas())


def test_account_alert_sink_takes_ids_in_any_order(spark, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    for i, ids in enumerate([(1, 4), (2, 3), (4, 5_000_000), (1,)]):
        rows = [(n, 7, 0, 1.0) for n in ids]
        pq.write_table(pa.table(dict(zip(["txn_id", "account_id", "ts_ms", "amount"], zip(*rows)))), os.path.join(feed, f"{i}.parquet"))
        os.utime(os.path.join(feed, f"{i}.parquet"), (1_000_000 + i, 1_000_000 + i))
    writer, out = jobs.build_account_alert_sink(t.read_table_stream(spark, feed, t.TRANSACTIONS, 1), os.path.join(scratch, "a"))
    drain(writer)
    assert sorted(r.txn_id for r in sinks.read_table(spark, out).collect()) == [1, 2, 3, 4, 5_000_000]


def test_late_data_streams_one_reading_per_batch_equal_batch(spark, scratch, odd_readings):
    from seqflow.plans import lateness
    table, root = odd_readings
    small = table.sort_by("seq").slice(0, 30)
    feed = os.path.join(scratch, "feed")
    split_feed(small, feed, 30)
    batch_root = os.path.join(scratch, "batch")
    os.makedirs(batch_root)
    pq.write_table(small, t.table_path(batch_root, t.READINGS))
    writer, tables = jobs.build_window_counts_on_time(
        t.read_table_stream(spark, feed, t.READINGS, 1), os.path.join(scratch, "c"))
    drain(writer)
    counts = jobs.read_drained_windows(spark, tables, jobs.OPEN_COUNTS)
    assert_same_rows(counts.toPandas(), lateness.window_counts_on_time(spark, batch_root).toPandas())
    late = sinks.read_table(spark, tables["late"])
    assert_same_rows(late.toPandas(), lateness.window_late_rows(spark, batch_root).toPandas())
    writer, rev = jobs.build_window_count_revisions(
        t.read_table_stream(spark, feed, t.READINGS, 1), os.path.join(scratch, "rev"))
    drain(writer)
    assert_same_rows(jobs.read_window_count_revisions(spark, rev).toPandas(),
                     lateness.window_count_revisions(spark, batch_root).toPandas())
    writer, tap = jobs.build_late_reading_tap(t.read_table_stream(spark, feed, t.READINGS, 1),
                                              os.path.join(scratch, "tap"))
    drain(writer)
    assert_same_rows(sinks.read_table(spark, tap["late"]).toPandas(),
                     lateness.late_reading_tap(spark, batch_root).toPandas())
    assert sinks.read_table(spark, tap["main"]).count() == \
        lateness.reading_watermarks(spark, batch_root).count()


def _feed_and_batch(scratch, table, parts, name):
    feed = os.path.join(scratch, f"feed_{name}")
    split_feed(table, feed, parts)
    batch_root = os.path.join(scratch, f"batch_{name}")
    os.makedirs(batch_root, exist_ok=True)
    pq.write_table(table, t.table_path(batch_root, name))
    return feed, batch_root


def _restart_run(spark, feed, out, build, name, first_files=2, **kw):
    """Drain part of a feed, stop, add the rest, restart on the same checkpoint."""
    live = os.path.join(out, "_live")
    os.makedirs(live, exist_ok=True)
    files = sorted(os.listdir(feed))
    for f in files[:first_files]:
        shutil.copy2(os.path.join(feed, f), live)
    writer, table = build(t.read_table_stream(spark, live, name, 1), out, **kw)
    drain(writer)
    for f in files[first_files:]:
        shutil.copy2(os.path.join(feed, f), live)
    writer, table = build(t.read_table_stream(spark, live, name, 1), out, **kw)
    drain(writer)
    return table


def test_live_timers_end_on_an_empty_feed(spark, scratch):
    root = write_tables(spark, scratch, sensor_readings=[])
    assert jobs.rising_temperature_alerts_live(spark, root, linger_s=0).count() == 0


def test_window_traces_restart_equals_sql(spark, scratch, odd_readings):
    """Traces, and what a caller's function makes of them, don't depend on the cut or a stop."""
    table, root = odd_readings
    feed = os.path.join(scratch, "feed_traces")
    split_feed(table, feed, 5)
    expected = duck(root, traces.WINDOW_TRACES_STREAM_SQL)
    tables = _restart_run(spark, feed, os.path.join(scratch, "traces"), traces.build_window_traces, t.READINGS)
    assert_same_rows(traces.read_window_traces(spark, tables).toPandas(), expected)
    late = sinks.read_table(spark, tables["late"]).count()
    assert late == ingest.ingest_sensor_readings(spark, root).count() - expected["times"].map(len).sum() > 0

    schema = StructType([StructField("sensor_id", StringType()), StructField("cnt", LongType()), StructField("last_f", DoubleType())])
    summary = lambda w: [{"sensor_id": w["sensor_id"], "cnt": len(w["times"]), "last_f": w["temperatures"][-1]}]
    tables = _restart_run(spark, feed, os.path.join(scratch, "calls"), traces.build_window_traces, t.READINGS, on_window=summary, schema=schema)
    expected = expected.assign(cnt=expected["times"].map(len), last_f=expected["temperatures"].map(lambda v: v[-1]))
    assert_same_rows(traces.read_window_traces(spark, tables, schema).toPandas(), expected[["sensor_id", "cnt", "last_f"]])


def test_rolling_sum_stream_restart_equals_batch(spark, scratch):
    from seqflow.plans import rolling
    from seqflow.streaming import stateful
    stateful.use_rocksdb_state(spark)
    root = os.path.join(data_dir(), "odd")
    table = pq.read_table(t.table_path(root, t.TRIPLES))
    feed, batch_root = _feed_and_batch(scratch, table, 4, t.TRIPLES)
    out = _restart_run(spark, feed, os.path.join(scratch, "rsum"), jobs.build_rolling_sum_triples,
                       t.TRIPLES)
    assert_same_rows(sinks.read_table(spark, out).toPandas(),
                     rolling.rolling_sum_triples(spark, batch_root).toPandas())


def test_lateness_report_does_not_depend_on_the_cut(spark, scratch, odd_readings):
    from seqflow.plans import lateness
    table, root = odd_readings
    feed, _ = _feed_and_batch(scratch, table, 4, t.READINGS)
    # A copy of old rows arrives once more at the end.
    pq.write_table(table.sort_by("seq").slice(0, 50), os.path.join(feed, "part-99999.parquet"))
    out = _restart_run(spark, feed, os.path.join(scratch, "report"), jobs.build_lateness_summary, t.READINGS)
    assert_same_rows(jobs.read_lateness_summary(spark, out).toPandas(), lateness.lateness_summary_by_sensor(spark, root).toPandas())


def test_closed_windows_are_emitted_once(spark, scratch):
    feed, _ = _feed_and_batch(scratch, disordered_feed(), 12, t.READINGS)
    for build, schema in ((jobs.build_window_avg_celsius, jobs.OPEN_AVERAGES), (jobs.build_window_counts_on_time, jobs.OPEN_COUNTS)):
        out = os.path.join(scratch, build.__name__)
        tables = _restart_run(spark, feed, out, build, t.READINGS, first_files=5)
        keys = jobs.read_drained_windows(spark, tables, schema).select("sensor_id", "window_end_ms")
        assert keys.count() == keys.distinct().count()
        assert 0 < sinks.read_table(spark, tables["closed"]).count() < keys.count()


def model_batched_revisions(batches, size=10000, delay=5000, lateness_ms=5000):
    """Row-by-row model: every reading of a micro-batch sees the highest event
    time of the earlier micro-batches minus the delay."""
    seen, on, late, fired, max_ts = set(), {}, {}, [], None
    for batch in batches:
        wm = None if max_ts is None else max_ts - delay
        for seq, sid, ts, _, temp in sorted(batch, key=lambda r: r[0]):
            if seq in seen or sid is None or ts is None or temp is None or temp != temp:
                continue
            seen.add(seq)
            end = (ts // size + 1) * size
            key = (sid, end)
            if wm is None or wm < end - 1:
                on[key] = on.get(key, 0) + 1
            elif wm < end - 1 + lateness_ms:
                late[key] = late.get(key, 0) + 1
                fired.append((sid, end, on.get(key, 0) + late[key]))
            max_ts = ts if max_ts is None else max(max_ts, ts)
    fired += [(sid, end, c) for (sid, end), c in on.items()]
    first = {}
    for sid, end, c in fired:
        first[sid] = min(first.get(sid, (end, c)), (end, c))
    return sorted((sid, end, c, "first" if first[sid] == (end, c) else "update") for sid, end, c in fired)


def disordered_feed(n=48, seed=5):
    """Made-up readings whose event times trail arrival by up to 15 s, so
    micro-batches hold on-time, late-accepted and too-late rows."""
    import numpy as np
    rng = np.random.default_rng(seed)
    appended = 1_772_438_400_000
    rows = []
    for i in range(n):
        ts = 1000 * i - int(rng.integers(0, 15000))
        rows.append({"seq": 10 * i, "sensor_id": ["hot", "hot", "a", "b"][int(rng.integers(0, 4))],
                     "ts_ms": ts, "recv_ms": appended + i, "temperature": 50.0})
    return pa.Table.from_pylist(rows, schema=pa.schema([
        ("seq", pa.int64()), ("sensor_id", pa.string()), ("ts_ms", pa.int64()),
        ("recv_ms", pa.int64()), ("temperature", pa.float64())]))


def test_window_revisions_stream_restart_matches_model(spark, scratch):
    feed, _ = _feed_and_batch(scratch, disordered_feed(), 12, t.READINGS)
    out = os.path.join(scratch, "rev")
    tables = _restart_run(spark, feed, out, jobs.build_window_count_revisions, t.READINGS, first_files=5)
    got = sorted(tuple(r) for r in jobs.read_window_count_revisions(spark, tables).collect())
    batches = [pq.read_table(os.path.join(feed, f)).to_pylist() for f in sorted(os.listdir(feed))]
    batches = [[(r["seq"], r["sensor_id"], r["ts_ms"], r["recv_ms"], r["temperature"]) for r in b]
               for b in batches]
    expected = model_batched_revisions(batches)
    assert len(expected) > len({(r[0], r[1]) for r in expected})  # some windows re-fire
    assert got == expected


def test_console_writer_prints_every_row(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/ids")
    rows = spark.readStream.schema("id long").parquet(f"{scratch}/ids")
    query = sinks.run_until_drained(sinks.console(rows))
    assert query.exception() is None
    progress = [p for p in query.recentProgress if p["numInputRows"]]
    assert sum(p["numInputRows"] for p in progress) == 3 and "Console" in progress[0]["sink"]["description"]
