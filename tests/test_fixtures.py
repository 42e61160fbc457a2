"""Hand-built inputs for every boundary of the jobs' rules. Each test writes
its own tiny tables, including odd rows (replayed copies, nulls, NaN,
irregular ids), and checks the exact result."""

import math

import pytest

from conftest import write_tables
from seqflow.operators.ordered import Blocking
from seqflow.plans import  ingest, lateness, rolling, windows

TINY = Blocking(rows_per_block=2)


def reading(seq, sid, ts, temp, recv=None):
    return (seq, sid, ts, recv if recv is not None else seq, temp)


# ------------------------------------------------------------- late data

LATE = [
    reading(0, "a", 1000, 50.0), reading(10, "a", 9000, 50.0), reading(20, "a", 16000, 50.0),
    reading(20, "a", 16000, 50.0),                # replayed copy of seq 20
    reading(25, "z", 1_000_000, None),            # invalid: must not move the watermark
    reading(26, "z", 2_000_000, float("nan")),    # invalid: NaN
    reading(30, "a", 2000, 50.0), reading(40, "b", 8000, 50.0), reading(50, "a", 10500, 50.0),
    reading(60, "a", 21000, 50.0), reading(70, "a", 3000, 50.0),
]


@pytest.fixture(scope="module")
def late_root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("late")), sensor_readings=LATE)


@pytest.mark.parametrize("blocking", [Blocking(), TINY])
def test_watermarks(spark, late_root, blocking):
    got = {r.seq: r.wm_ms for r in lateness.reading_watermarks(spark, late_root, blocking=blocking).collect()}
    assert got == {0: None, 10: -4000, 20: 4000, 30: 11000, 40: 11000, 50: 11000, 60: 11000, 70: 16000}


def test_late_tap_flags(spark, late_root):
    assert sorted(r.seq for r in lateness.late_reading_tap(spark, late_root).collect()) == [30, 40, 50, 70]


@pytest.mark.parametrize("blocking", [Blocking(), TINY])
def test_window_counts_without_lateness(spark, late_root, blocking):
    counts = {(r.sensor_id, r.window_end_ms, r.cnt)
              for r in lateness.window_counts_on_time(spark, late_root, blocking=blocking).collect()}
    assert counts == {("a", 10000, 2), ("a", 20000, 2), ("a", 30000, 1)}
    late = lateness.window_late_rows(spark, late_root, blocking=blocking).collect()
    assert sorted((r.seq, r.message) for r in late) == [
        (30, "*** late reading ***a"), (40, "*** late reading ***b"), (70, "*** late reading ***a")]


@pytest.mark.parametrize("blocking", [Blocking(), TINY])
def test_window_count_revisions(spark, late_root, blocking):
    key = {(r.sensor_id, r.window_end_ms, r.cnt, r.kind)
           for r in lateness.window_count_revisions(spark, late_root, blocking=blocking).collect()}
    assert key == {("a", 10000, 2, "first"), ("a", 10000, 3, "update"), ("b", 10000, 1, "first"),
                   ("a", 20000, 2, "update"), ("a", 30000, 1, "update")}
    win = {(r.sensor_id, r.window_end_ms, r.cnt, r.kind)
           for r in lateness.window_count_revisions_window_scope(spark, late_root).collect()}
    assert win == {("a", 10000, 2, "first"), ("a", 10000, 3, "update"), ("b", 10000, 1, "first"),
                   ("a", 20000, 2, "first"), ("a", 30000, 1, "first")}


def test_latest_upsert_is_replay_safe(spark, late_root):
    table = {(r.sensor_id, r.window_end_ms, r.cnt, r.revisions)
             for r in lateness.window_count_latest_upsert(spark, late_root).collect()}
    assert table == {("a", 10000, 3, 2), ("b", 10000, 1, 1), ("a", 20000, 2, 1), ("a", 30000, 1, 1)}


def test_classification_and_summary(spark, late_root):
    status = {r.seq: (r.status, r.flagged) for r in lateness.late_row_classification(spark, late_root).collect()}
    assert status[30] == ("late_accepted", True)
    assert status[40] == ("late_accepted", True)
    assert status[70] == ("too_late", True)
    assert status[50] == ("on_time", True)
    summary = {r.sensor_id: (r.readings, r.on_time, r.late_accepted, r.too_late, r.flagged)
               for r in lateness.lateness_summary_by_sensor(spark, late_root).collect()}
    assert summary == {"a": (7, 5, 1, 1, 3), "b": (1, 0, 1, 0, 1)}


def test_jitter_is_exact_and_bounded(spark, tmp_path):
    big = 9_000_000_000_000_000  # seq * multiplier overflows 64 bits
    root = write_tables(spark, str(tmp_path), sensor_readings=[
        reading(big, "s", 100, 1.0), reading(5, "s", -7, 1.0)])
    got = {r.seq: r.ts_ms for r in lateness.jittered_readings(spark, root).collect()}
    assert got == {big: 100 + (big * 2654435761) % 7000, 5: -7 + (5 * 2654435761) % 7000}


# ------------------------------------------------------- sustained rise


# ------------------------------------------------------------ fire alerts


# --------------------------------------------------------------- rolling

def test_rolling_sum_triples(spark, tmp_path):
    vals = [[1, 2, 2], [2, 3, 1], [2, 2, 4], [1, 5, 3], [1, 2, 2], [2, 3, 1], [2, 2, 4], [1, 5, 3]]
    odd = [None, [], [1], [None, 5], [1, None], [3, 2147483647, None, 9], [3, 2147483647, 0]]
    rows = [(i, v) for i, v in enumerate(vals)] + [(100 + i, v) for i, v in enumerate(odd)]
    root = write_tables(spark, str(tmp_path), int_triples=rows)
    for blocking in (Blocking(), TINY):
        got = {r.seq: r.text for r in rolling.rolling_sum_triples(spark, root, blocking=blocking).collect()}
        assert got == {0: "[1, 2, 2]", 1: "[2, 3, 1]", 2: "[2, 5, 1]", 3: "[1, 7, 2]",
                       4: "[1, 9, 2]", 5: "[2, 8, 1]", 6: "[2, 10, 1]", 7: "[1, 14, 2]",
                       105: "[3, 2147483647, null, 9]", 106: "[3, 4294967294, null, 9]"}


def test_rolling_max_newer_wins_ties(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), sensor_readings=[
        reading(0, "s", 0, 70.0), reading(1, "s", 1, 75.0), reading(2, "s", 2, 75.0),
        reading(2, "s", 2, 75.0), reading(3, "s", 3, 60.0), reading(4, "S", 4, 1.0)])
    got = {r.seq: (r.best_ts_ms, r.best_temperature)
           for r in rolling.rolling_max_reading(spark, root, blocking=TINY).collect()}
    assert got == {0: (0, 70.0), 1: (1, 75.0), 2: (2, 75.0), 3: (2, 75.0), 4: (4, 1.0)}


def test_window_average_example(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), sensor_readings=[
        reading(0, "s", 0, 32.0), reading(1, "s", 999, 212.0), reading(2, "s", 1000, 50.0),
        reading(3, "s", 3500, 68.0)])
    got = sorted((r.window_end_ms, r.avg_celsius) for r in windows.window_avg_celsius(spark, root).collect())
    assert [e for e, _ in got] == [1000, 2000, 4000]
    assert all(math.isclose(a, b) for (_, a), b in zip(got, [50.0, 10.0, 20.0]))


def test_window_average_drops_too_late(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), sensor_readings=[
        reading(0, "s", 10_000, 32.0), reading(1, "s", 5_999, 212.0), reading(2, "s", 6_000, 212.0)])
    # wm = 5000 for rows 1 and 2: window end 6000 is closed (5000 >= 5999? no),
    # so row 1 counts; window end 7000 also counts.
    got = {r.window_end_ms for r in windows.window_avg_celsius(spark, root).collect()}
    assert got == {11000, 6000, 7000}
    # Boundary: wm = 9999 - 5000 = 4999 = end - 1 for the window ending at 5000.
    root2 = write_tables(spark, str(tmp_path / "b"), sensor_readings=[
        reading(0, "s", 9_999, 32.0), reading(1, "s", 4_500, 212.0), reading(2, "s", 5_000, 212.0)])
    assert {r.window_end_ms for r in windows.window_avg_celsius(spark, root2).collect()} == {10000, 6000}


# ------------------------------------------------------------ stateless


# ----------------------------------------------------------- transactions


# ----------------------------------------------------------------- ingest

def test_ingest_routes_every_seq_once(spark, tmp_path):
    raw = [reading(1, "ok", 0, 1.0), reading(1, "ok", 0, 1.0), reading(2, None, 0, 1.0),
           reading(3, "x", None, 1.0), reading(4, "x", 0, None), reading(5, "x", 0, float("nan")),
           reading(6, None, None, None), reading(7, "", -5, -1.0)]
    root = write_tables(spark, str(tmp_path), sensor_readings=raw)
    clean = sorted(r.seq for r in ingest.ingest_sensor_readings(spark, root).collect())
    rejected = {r.seq: r.reason for r in ingest.rejected_readings(spark, root).collect()}
    assert clean == [1, 7]
    assert rejected == {2: "null_sensor_id", 3: "null_ts", 4: "null_temperature",
                        5: "nan_temperature", 6: "null_sensor_id"}


def test_reject_outputs_of_the_other_feeds(spark, tmp_path):
    root = write_tables(
        spark, str(tmp_path),
        smoke_levels=[(1, None, 1, 0.81), (2, 5, 2, None), (3, None, 3, float("nan")), (4, 7, 4, 0.8)],
        card_transactions=[(1, 10, 0, 1.0), (1, 10, 0, 1.0), (2, None, 0, 5.0), (3, 11, None, None)],
        int_triples=[(1, [1, 2, 3]), (2, None), (3, []), (4, [1]), (5, [None, 1]), (6, [1, None]),
                     (7, [1, 2, None, 4])])
    smoke = ingest.smoke_level_routes(spark, root)
    assert sorted(tuple(r) for r in smoke["levels"].collect()) == [(1, None, 1, "HIGH"), (4, 7, 4, "LOW")]
    assert sorted((r.seq, r.reason) for r in smoke["rejected"].collect()) == [
        (2, "null_measurement"), (3, "nan_measurement")]
    txn = ingest.transaction_routes(spark, root)
    assert sorted(r.txn_id for r in txn["transactions"].collect()) == [1, 3]
    assert [(r.txn_id, r.reason) for r in txn["rejected"].collect()] == [(2, "null_account_id")]
    tri = ingest.triple_routes(spark, root)
    assert sorted((r.seq, r.key) for r in tri["usable"].collect()) == [(1, 1), (7, 1)]
    assert sorted((r.seq, r.reason) for r in tri["rejected"].collect()) == [
        (2, "null_vals"), (3, "too_short"), (4, "too_short"), (5, "null_key"), (6, "null_value")]
