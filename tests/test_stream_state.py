"""State kept over the life of a stream: merged tables, seen numbers, rolling summaries."""

import os
import random
from unittest.mock import Mock, call

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck
from seqflow.operators.ordered import Blocking
from seqflow.plans import rolling
from seqflow.sources import tables as t
from seqflow.streaming import jobs, sinks, spend
from seqflow.streaming.merged import MergedState, live_versions
from seqflow.streaming.replays import RANGE, SeenNumbers
from seqflow.streaming.stateful import LiveSustainedRise, in_order


def test_few_folders_hold_the_state_at_any_age():
    for batch_id in range(200):
        covered = [b for end in live_versions(batch_id) for b in range(end & (end + 1), end + 1)]
        assert sorted(covered) == list(range(batch_id))
    assert len(live_versions(1_000_000)) <= 20


def test_merged_state_survives_a_repeated_batch(spark, scratch):
    state = MergedState(scratch + "/sums", "k string, n long", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        state.add(spark.createDataFrame([("a", 1), (f"only {batch_id}", 1)], "k string, n long"), batch_id)
    got = {r.k: r.n for r in state.merge(state.before(spark, 5)).collect()}
    assert got == {"a": 5} | {f"only {b}": 1 for b in range(5)}


def test_seen_numbers_in_any_order_shrink_to_intervals(spark, scratch):
    rng = random.Random(3)
    numbers = list(range(-40, 40)) + list(range(RANGE - 30, RANGE + 30)) + [2**60, 2**60 + 1, -(2**60)]
    rng.shuffle(numbers)
    seen, known = SeenNumbers(scratch + "/seen"), set()
    for batch_id in range(6):
        part = numbers[batch_id::6]
        batch = part + part[:5] + rng.sample(sorted(known), min(len(known), 20))
        fresh = seen.fresh(spark.createDataFrame([(n, "x") for n in batch], "seq long, v string"), batch_id).persist()
        assert sorted(r.seq for r in fresh.collect()) == sorted(set(part))
        seen.add(fresh, batch_id)
        known |= set(part)
    intervals = seen.intervals.merge(seen.intervals.before(spark, 6)).select("low", "high").collect()
    assert sorted(map(tuple, intervals)) == [(-(2**60), -(2**60)), (-40, -1), (0, 39), (RANGE - 30, RANGE - 1),
                                             (RANGE, RANGE + 29), (2**60, 2**60 + 1)]


def test_rolling_streams_cut_a_hot_key_into_blocks(spark, scratch):
    """Made-up readings of one busy sensor with ties, resent in a later micro-batch."""
    rng = random.Random(4)
    rows = [{"seq": i, "sensor_id": "hot" if i % 5 else f"s{i % 3}", "ts_ms": i, "recv_ms": i,
             "temperature": float(rng.randrange(40, 60))} for i in range(120)]
    feed, root = os.path.join(scratch, "feed"), os.path.join(scratch, "batch")
    for folder in (feed, root):
        os.makedirs(folder)
    for i, part in enumerate((rows[:50], rows[50:90], rows[10:120])):
        path = os.path.join(feed, f"{i}.parquet")
        pq.write_table(pa.Table.from_pylist(part), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    pq.write_table(pa.Table.from_pylist(rows), t.table_path(root, t.READINGS))
    writer, table = jobs.build_rolling_max(t.read_table_stream(spark, feed, t.READINGS, 1), scratch + "/max", Blocking(rows_per_block=7))
    sinks.run_until_drained(writer, 300)
    assert_same_rows(sinks.read_table(spark, table).toPandas(), rolling.rolling_max_reading(spark, root).toPandas())


def test_spend_report_counts_late_and_resent_transactions_once(spark, scratch):
    root = os.path.join(data_dir(), "odd")
    table = pq.read_table(t.table_path(root, t.TRANSACTIONS))
    # Made-up transactions: before 1970, without time, without amount, a refund.
    extra = [(10**9, 5, -1, 2.0), (10**9 + 1, 5, None, 3.0), (10**9 + 2, 5, None, None), (10**9 + 3, 5, -1, -7.5)]
    extra = pa.table(dict(zip(table.column_names, zip(*extra)))).cast(table.schema)
    table = pa.concat_tables([table, extra])
    feed, batch = os.path.join(scratch, "feed"), os.path.join(scratch, "batch")
    for folder in (feed, batch):
        os.makedirs(folder)
    pq.write_table(table, t.table_path(batch, t.TRANSACTIONS))
    half = table.num_rows // 2
    for i, part in enumerate((table.slice(half), table.slice(0, half), table.slice(half - 20, 40))):
        pq.write_table(part, os.path.join(feed, f"{i}.parquet"))
        os.utime(os.path.join(feed, f"{i}.parquet"), (1_000_000 + i, 1_000_000 + i))
        # A new run on the same checkpoint takes up each file.
        writer, report = spend.build_spend_report(t.read_table_stream(spark, feed, t.TRANSACTIONS, 1), os.path.join(scratch, "out"))
        sinks.run_until_drained(writer, 300)
    got = spend.write_spend_report(spark, report, os.path.join(scratch, "report"))
    assert_same_rows(got.toPandas(), duck(batch, spend.SPEND_REPORT_SQL))
    assert {(r.hour_ms, r.transactions, r.charged, r.refunded) for r in got.filter("account_id = 5").collect()} >= {(-3_600_000, 2, 2.0, 7.5)}


def test_busy_keys_are_sorted_in_stretches():
    rows = [(f"row {i}", i * 7919 % 1000) for i in range(1000)]
    held = in_order(iter(rows), place=1, most=64)
    assert [n for _, n in held] == list(range(1000))
    assert list(in_order(iter(rows[:5]), place=1, most=64)) == sorted(rows[:5], key=lambda r: r[1])
    assert list(in_order(iter([]))) == []


def test_live_timer_is_set_once_for_a_micro_batch():
    # Temperatures made up for the test: they rise and fall many times, and rise at the end.
    rows = pd.DataFrame({"seq": range(100), "temperature": [float(i % 2) for i in range(100)]})
    clock, state = Mock(), Mock()
    clock.getCurrentProcessingTimeInMs.return_value = 1000
    state.exists.return_value, state.get.return_value = True, (5.0, 1200)
    rise = LiveSustainedRise(500)
    rise.handle, rise.state = Mock(), state
    assert list(rise.handleInputRows(("a",), iter([rows[50:], rows[:50]]), clock)) == []
    assert rise.handle.mock_calls == [call.deleteTimer(1200), call.registerTimer(1500)]
    state.update.assert_called_once_with((1.0, 1500))
