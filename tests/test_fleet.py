"""The fleet reports on small invented logs, whole and cut into blocks."""

import random
from collections import Counter

import pytest

from conftest import assert_same_rows, duck, write_tables
from seqflow.operators.ordered import DEFAULT_BLOCKING, Blocking
from seqflow.plans import fleet

BLOCKED = Blocking(rows_per_block=3, hot_keys_only=True)


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    """One sensor that rises and falls, one stuck, one mostly unusable, one silent after its first reading."""
    a = [(0, 60.0), (100, 61.0), (700, 61.0), (1300, 62.0), (1400, 50.0), (1400, 51.0), (1400, 40.0), (1400, 41.0), (2000, 42.0)]
    rows = [("a", ms, ms, f) for ms, f in a] + [("b", 5, 2000 + 40_000 * i, 120.0) for i in range(5)]
    rows += [("c", None, 170_000, 1.0), ("c", 7, 170_000, float("nan")), ("", 1, 170_100, 20.0), (None, 1, 170_200, 20.0), ("d", 1, 200_000, float("inf"))]
    rows = [(i, *row) for i, row in enumerate(rows)]
    rows += [rows[2], rows[9], rows[14]]  # replayed
    by_name = [{"seq": seq, "sensor_id": sensor, "ts_ms": ts, "recv_ms": recv, "temperature": f} for seq, sensor, ts, recv, f in rows]
    return write_tables(spark, str(tmp_path_factory.mktemp("log")), sensor_readings=by_name)


@pytest.mark.parametrize("blocking", [DEFAULT_BLOCKING, BLOCKED], ids=["whole", "blocked"])
def test_reports_of_a_small_log(spark, log, blocking):
    health = {r.sensor_id: tuple(r)[1:] for r in fleet.sensor_health_report(spark, log, blocking).collect()}
    assert health == {"a": (9, 0, 0, 600, 600), "b": (5, 0, 4, 40_000, 160_000), "c": (0, 2, 0, None, None), "": (1, 0, 0, None, 0), "d": (1, 0, 0, None, 0)}
    rises = fleet.sustained_rises(spark, log, blocking=blocking)
    assert_same_rows(rises.toPandas(), duck(log, fleet.SUSTAINED_RISES_SQL))
    assert tuple(rises.filter("start_seq = 0").first()) == (0, "a", 0, 1300, 4, 2, 60.0, 62.0)
    minutes = [tuple(r) for r in fleet.fleet_overview_by_minute(spark, log, blocking).orderBy("minute_end_ms").collect()]
    both = (42 + 120 - 64) / 2 * 5 / 9
    assert [m[:3] + m[4:] for m in minutes] == [(60_000, 2, 2, 0, 1), (120_000, 2, 1, 0, 1), (180_000, 3, 2, 1, 1), (240_000, 4, 1, 1, 2)]
    assert [m[3] for m in minutes] == pytest.approx([both, both, (42 + 120 + 20 - 96) / 3 * 5 / 9, float("inf")])


@pytest.mark.parametrize("rows_per_block", [10_000, 300, 100, 10])
def test_rises_of_sensors_that_fit_a_block_take_no_join(spark, tmp_path, rows_per_block):
    """Made-up sensors of 20 to 220 readings with equal times, equal temperatures and copies."""
    rng, ms, rows = random.Random(4), 0, []
    for seq in range(600):
        ms += rng.choice([0, 0, 50, 120, 300])
        rows.append({"seq": seq, "sensor_id": rng.choice("aaaaaabbbccd"), "ts_ms": ms, "recv_ms": ms, "temperature": float(rng.randint(60, 64) + seq // 100)})
    root = write_tables(spark, str(tmp_path), sensor_readings=rows + rows[::9])
    rises = fleet.sustained_rises(spark, root, blocking=Blocking(rows_per_block=rows_per_block))
    assert_same_rows(rises.toPandas(), duck(root, fleet.SUSTAINED_RISES_SQL))
    busiest = max(Counter(r["sensor_id"] for r in rows + rows[::9]).values())
    assert ("Join" in rises._jdf.queryExecution().optimizedPlan().toString()) == (busiest > rows_per_block)


def test_reports_of_an_empty_log(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([], "seq long, sensor_id string, ts_ms long, recv_ms long, temperature double").write.parquet(f"{root}/sensor_readings.parquet")
    for report in (fleet.sensor_health_report, fleet.fleet_overview_by_minute, fleet.sustained_rises):
        assert report(spark, root).isEmpty()
