"""Operator-level checks: results never depend on the block size, the
callback hooks reproduce the built-in jobs, and the plans keep the hot path
JVM-side with filters pushed to the scan."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from conftest import assert_same_rows, data_dir, write_tables
from seqflow.operators.custom import rolling_fold, two_input_process, window_apply
from seqflow.operators.ordered import Blocking, Prefix, fit_blocks, ordered_prefix
from seqflow.plans import  custom, ingest, lateness, rolling, windows
from seqflow.sources import tables as t
from seqflow.sources.sinks import UpsertTable


def odd_root():
    return os.path.join(data_dir(), "odd")


@pytest.mark.parametrize("rows_per_block,hot_only", [(1, True), (7, True), (7, False), (30, True),
                                                     (1000, True)])
def test_prefix_scan_matches_brute_force(spark, rows_per_block, hot_only):
    # Made-up keyed rows with a hot key, ties and nulls.
    rng = np.random.default_rng(rows_per_block)
    data = [(int(i), ["hot", "hot", "hot", "k1", "k2", None][int(rng.integers(0, 6))],
             None if rng.random() < 0.1 else float(rng.integers(-5, 5))) for i in range(200)]
    df = spark.createDataFrame(data, "seq long, k string, v double")
    got = ordered_prefix(df, "seq", [Prefix("s", "sum", F.col("v")),
                                     Prefix("m", "max", F.col("v"), inclusive=False),
                                     Prefix("n", "min", F.col("v"))],
                         keys=["k"], blocking=Blocking(rows_per_block=rows_per_block,
                                                       hot_keys_only=hot_only)).collect()
    by_seq = {r.seq: r for r in got}
    for seq, k, _ in data:
        earlier = [v for s, kk, v in data if kk == k and s < seq and v is not None]
        upto = earlier + ([v] if (v := dict((s, vv) for s, _, vv in data)[seq]) is not None else [])
        r = by_seq[seq]
        assert r.s == (sum(upto) if upto else None)
        assert r.m == (max(earlier) if earlier else None)
        assert r.n == (min(upto) if upto else None)


@pytest.mark.parametrize("job", [lateness.window_count_revisions, lateness.reading_watermarks,
                                 rolling.rolling_max_reading, rolling.account_running_spend,
                                 
                                 ])
def test_block_size_does_not_change_results(spark, job):
    root = odd_root()
    base = job(spark, root).toPandas()
    for blocking in (Blocking(rows_per_block=997), Blocking(rows_per_block=997, hot_keys_only=False)):
        assert_same_rows(job(spark, root, blocking=blocking).toPandas(), base)


def test_custom_fold_equals_builtin(spark):
    root = os.path.join(data_dir(), "sf0.001")
    expected = rolling.rolling_max_reading(spark, root).toPandas()
    for associative, blocking in [(True, Blocking(rows_per_block=97)), (False, Blocking())]:
        got = custom.custom_rolling_fold(spark, root, associative=associative, blocking=blocking)
        assert_same_rows(got.toPandas(), expected)


def test_folds_keep_large_integers(spark):
    """Whole numbers that no float can hold, in a key that spans blocks and in one with a single row."""
    big = 2 ** 53 + 1
    rows = [(i, "a", big + i % 3, None if i % 2 else 1) for i in range(40)] + [(100, None, big, None)]
    df = spark.createDataFrame(rows, "seq long, k string, v long, w long")
    top = lambda acc, row: acc if acc["v"] > row["v"] else row
    for blocking in (Blocking(), Blocking(rows_per_block=7)):
        found = rolling_fold(df, "k", "seq", top, associative=True, blocking=blocking)
        got = {r.emitted_after: (r.v, r.k) for r in found.collect()}
        assert got == {i: (big + min(i, 2), "a") for i in range(40)} | {100: (big, None)}


def test_readings_see_state_folded_over_control_rows(spark):
    """Each reading gets the number of HIGH rows that arrived before it."""
    control = spark.createDataFrame([(10 * i, int(i % 3 == 0)) for i in range(60)], "seq long, high long")
    readings = spark.createDataFrame([(10 * i + 5, f"r{i}") for i in range(-1, 60)], "seq long, name string")
    schema = StructType([StructField("name", StringType()), StructField("high", LongType())])
    for blocking in (Blocking(), Blocking(rows_per_block=11)):
        found = two_input_process(readings, control, ["high"], lambda r, s: [{"name": r["name"], "high": s and s["high"]}], schema,
                                  on_control=lambda state, row: row | {"high": state["high"] + row["high"]}, blocking=blocking)
        assert {r.name: r.high for r in found.collect()} == {"r-1": None} | {f"r{i}": i // 3 + 1 for i in range(60)}


def test_blocks_are_even_despite_an_outlying_value(spark):
    df = spark.range(10_000).selectExpr("IF(id = 0, -9000000000000, IF(id = 1, 9000000000000000, id)) AS seq")
    blocks = fit_blocks(df, "seq", Blocking(rows_per_block=500))
    sizes = [r["count"] for r in df.groupBy(blocks.of(F.col("seq"))).count().collect()]
    assert len(sizes) == 20 and max(sizes) < 600


def test_approximate_jobs_within_bounds(spark):
    root = os.path.join(data_dir(), "sf0.01")
    from seqflow.plans import inputs
    r = inputs.clean_readings(spark, root)
    exact = {row.window_end_ms: row.d for row in
             r.groupBy((F.col("ts_ms") - F.pmod("ts_ms", F.lit(60000)) + 60000).alias("window_end_ms"))
             .agg(F.countDistinct("sensor_id").alias("d")).collect()}
    for row in windows.distinct_sensors_per_window_approx(spark, root).collect():
        assert abs(row.approx_sensors - exact[row.window_end_ms]) <= 0.05 * exact[row.window_end_ms]
    temps = {}
    for row in r.select("sensor_id", "temperature").collect():
        temps.setdefault(row.sensor_id, []).append(row.temperature)
    for row in windows.temperature_quantiles_per_sensor_approx(spark, root).collect():
        vals = sorted(temps[row.sensor_id])
        n = len(vals)
        assert row.n == n and row.p50 <= row.p90 <= row.p99
        for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [windows.window_avg_celsius, lateness.late_row_classification,
                                 rolling.rolling_max_reading])
def test_row_level_windows_are_partitioned(spark, job):
    root = os.path.join(data_dir(), "sf0.001")
    plan = _plan(job(spark, root, blocking=Blocking(rows_per_block=500)))
    # Every window ordered by seq runs per block (and per key): none sorts the
    # whole log in one task. Only the per-block summaries are ordered globally.
    assert "windowspecdefinition(seq" not in plan and "windowspecdefinition(at" not in plan
    assert "windowspecdefinition(_block" in plan or "windowspecdefinition(_key" in plan


def test_two_sensors_are_counted_as_two(spark, scratch):
    rows = [(i, sensor, 1_000, 1_000, 70.0) for i, sensor in enumerate(["sensor_63", "sensor_319"])]
    found = windows.distinct_sensors_per_window_approx(spark, write_tables(spark, scratch, sensor_readings=rows)).collect()
    assert [round(r.approx_sensors) for r in found] == [2]


def test_upsert_refuses_to_merge_into_a_missing_version(spark, scratch):
    table = UpsertTable(spark, f"{scratch}/table", lambda current, batch: batch)
    with pytest.raises(FileNotFoundError):
        table.apply(spark.range(3), 4)


def test_ingest_writes_what_it_rejects(spark, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "job_folder", lambda spark, job: f"{scratch}/{job}")
    root = write_tables(spark, scratch, int_triples=[(1, [1, 2, 3]), (2, None), (3, [1])])
    assert [r.seq for r in ingest.ingest_int_triples(spark, root).collect()] == [1]
    assert {r.seq for r in spark.read.parquet(f"{scratch}/int_triples/rejected").collect()} == {2, 3}


def test_window_function_gets_a_window_whole_without_a_key(spark):
    rows = spark.range(40).selectExpr("if(id < 30, null, 'a') AS k", "id AS ts")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        seen = window_apply(rows, "k", "ts", 100, lambda key, start, end, found: {"n": len(found)},
                            StructType([StructField("n", LongType())])).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(r.n for r in seen) == [10, 30]


def test_blocked_fold_hands_each_row_to_python_twice(spark):
    rows = spark.range(50).selectExpr("id AS seq", "id % 2 AS k", "id AS n")
    add = lambda acc, row: row | {"n": acc["n"] + row["n"]}
    found = rolling_fold(rows, "k", "seq", add, associative=True, blocking=Blocking(rows_per_block=9))
    assert {r.emitted_after: r.n for r in found.collect()} == {i: sum(range(i % 2, i + 1, 2)) for i in range(50)}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 2


def test_copies_of_readings_are_collapsed_after_they_meet(spark):
    plan = t.valid_readings(t.read_table(spark, os.path.join(data_dir(), "sf0.001"), t.READINGS))._jdf.queryExecution().sparkPlan().toString()
    collapsed, dealt_out, scanned = plan.partition("Exchange")
    assert "Aggregate" in collapsed and dealt_out and "Aggregate" not in scanned
