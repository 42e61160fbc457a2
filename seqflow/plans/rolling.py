"""Rolling keyed jobs: one output per input, in arrival order.

* ``rolling_max_reading``: each reading with its sensor's hottest reading so
  far (the newer one wins ties).
* ``rolling_sum_triples``: integer arrays keyed by element 0, with the key's
  64-bit running sum of element 1, printed like ``[1, 9, 2]``.
* ``account_running_spend``: each transaction with its account's running
  total in delivery order.
* ``latest_reading_per_sensor``: each sensor's most recently arrived reading,
  kept by an idempotent upsert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqflow.operators.ordered import DEFAULT_BLOCKING, Blocking
from seqflow.operators.rolling import rolling_argmax, rolling_sum, rolling_sum_arrays
from seqflow.operators.upsert import merge_latest_by
from seqflow.plans import inputs
from seqflow.plans.sql_common import VALID_READINGS
from seqflow.sources import tables as t
from seqflow.sources.sinks import UpsertTable, job_folder


def rolling_max_reading(spark: SparkSession, root: str,
                        blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    raw = inputs.raw_readings(spark, root)
    rows = t.valid_reading_rows(raw).select("seq", "sensor_id", "ts_ms", "temperature")
    d = rolling_argmax(rows, "sensor_id", "seq", "temperature", carry=["ts_ms"],
                       stats=raw.select("seq"), dedup=True, blocking=blocking)
    return d.select("seq", "sensor_id", F.col("best.seq").alias("best_seq"),
                    F.col("best.ts_ms").alias("best_ts_ms"),
                    F.col("best.temperature").alias("best_temperature"))


ROLLING_MAX_READING_SQL = f"""
WITH {VALID_READINGS},
b AS (SELECT seq, sensor_id,
             max({{'t': temperature, 's': seq, 'ts': ts_ms}}) OVER (
               PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS best
      FROM valid)
SELECT seq, sensor_id, best.s AS best_seq, best.ts AS best_ts_ms, best.t AS best_temperature FROM b
"""


def rolling_sum_triples(spark: SparkSession, root: str,
                        blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    raw = t.read_table(spark, root, t.TRIPLES)
    return rolling_sum_arrays(t.usable_triples(raw), stats=raw.select("seq"), blocking=blocking)


ROLLING_SUM_TRIPLES_SQL = """
WITH u AS (
  SELECT seq, vals[1] AS key, vals FROM int_triples
  WHERE vals IS NOT NULL AND len(vals) >= 2 AND vals[1] IS NOT NULL AND vals[2] IS NOT NULL
),
r AS (
  SELECT seq, key,
         CAST(sum(CAST(vals[2] AS BIGINT)) OVER w AS BIGINT) AS running_sum,
         first(vals) OVER w AS fv
  FROM u WINDOW w AS (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING)
),
o AS (
  SELECT seq, key, running_sum,
         list_transform(generate_series(1, len(fv)),
                        lambda i: CASE WHEN i = 2 THEN running_sum ELSE CAST(fv[i] AS BIGINT) END) AS out_vals
  FROM r
)
SELECT seq, key, running_sum, out_vals,
       '[' || array_to_string(list_transform(out_vals, lambda x: coalesce(CAST(x AS VARCHAR), 'null')), ', ')
           || ']' AS text
FROM o
"""


def account_running_spend(spark: SparkSession, root: str,
                          blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    raw = t.read_table(spark, root, t.TRANSACTIONS)
    rows = raw.filter(F.col("account_id").isNotNull() & F.col("amount").isNotNull()) \
        .select("txn_id", "account_id", "amount")
    d = rolling_sum(rows, "account_id", "txn_id", "amount", "running_amount",
                    stats=raw.select("txn_id"), dedup=True, blocking=blocking)
    return d.select("txn_id", "account_id", "amount", "running_amount")


ACCOUNT_RUNNING_SPEND_SQL = """
WITH x AS (SELECT DISTINCT txn_id, account_id, amount FROM card_transactions
           WHERE account_id IS NOT NULL AND amount IS NOT NULL)
SELECT txn_id, account_id, amount,
       sum(amount) OVER (PARTITION BY account_id ORDER BY txn_id ROWS UNBOUNDED PRECEDING) AS running_amount
FROM x
"""


def latest_readings(readings: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Upsert: merge readings into a table of each sensor's latest arrival."""
    batch = readings.select("sensor_id", "seq", "ts_ms", "recv_ms", "temperature")
    return merge_latest_by(current, batch, "sensor_id", "seq")


def latest_reading_per_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the readings into a table keyed by sensor_id, the earlier half of
    the log first and the later half into the table that this made."""
    rows = t.valid_reading_rows(inputs.raw_readings(spark, root))
    table = UpsertTable(spark, job_folder(spark, "latest_reading"), latest_readings_merge)
    middle = rows.agg((F.min("seq") / 2 + F.max("seq") / 2).cast("long")).first()[0] or 0
    table.apply(rows.filter(F.col("seq") <= middle), 0)
    table.apply(rows.filter(F.col("seq") > middle), 1)
    return table.read().select("sensor_id", "seq", "ts_ms", "recv_ms", "temperature")


def latest_readings_merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    return latest_readings(batch, current)


LATEST_READING_PER_SENSOR_SQL = f"""
WITH {VALID_READINGS}
SELECT sensor_id, arg_max(seq, seq) AS seq, arg_max(ts_ms, seq) AS ts_ms,
       arg_max(recv_ms, seq) AS recv_ms, arg_max(temperature, seq) AS temperature
FROM valid GROUP BY sensor_id
"""
