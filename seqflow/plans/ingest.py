"""Ingest jobs: read each raw feed with its declared schema, collapse replayed
copies, quarantine rows that cannot enter the jobs, and write the clean
table every other job starts from.

Law of the reading ingest: every distinct seq of the input lands in exactly
one of the clean table and the quarantine table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqflow.plans import inputs
from seqflow.sources import tables as t
from seqflow.sources.sinks import job_folder, write_outputs

CLEAN_COLUMNS = ["seq", "sensor_id", "ts_ms", "recv_ms", "temperature"]


def split_reading_log(raw: DataFrame) -> DataFrame:
    """One row per distinct seq with ``reason`` (null when valid)."""
    return raw.dropDuplicates(["seq"]).withColumn("reason", t.reading_reject_reason())


def write_reading_ingest(raw: DataFrame, clean_path: str, reject_path: str) -> None:
    """Write the clean table and the quarantine table. Copies are collapsed
    once; the collapsed log is kept (memory, then disk) for both writes and is
    recomputed from its lineage if an executor holding it is lost."""
    split = split_reading_log(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        split.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS) \
            .write.mode("errorifexists").parquet(clean_path)
        split.filter(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(reject_path)
    finally:
        split.unpersist()


def run_reading_ingest(spark: SparkSession, root: str) -> dict:
    """Ingest the reading log into a clean table and a quarantine table under
    the shared folder; return their paths."""
    out = job_folder(spark, "reading_ingest")
    paths = {"clean": f"{out}/clean", "rejected": f"{out}/rejected"}
    write_reading_ingest(inputs.raw_readings(spark, root), paths["clean"], paths["rejected"])
    return paths


def ingest_sensor_readings(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest and return the clean table."""
    paths = run_reading_ingest(spark, root)
    return spark.read.schema(t.READINGS_SCHEMA).parquet(paths["clean"])


INGEST_SENSOR_READINGS_SQL = """
SELECT DISTINCT seq, sensor_id, ts_ms, recv_ms, temperature FROM sensor_readings
WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
"""


def rejected_readings(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest and return the quarantine table."""
    paths = run_reading_ingest(spark, root)
    return spark.read.parquet(paths["rejected"]).select(*CLEAN_COLUMNS, "reason")


REJECTED_READINGS_SQL = """
SELECT DISTINCT seq, sensor_id, ts_ms, recv_ms, temperature,
       CASE WHEN sensor_id IS NULL THEN 'null_sensor_id'
            WHEN ts_ms IS NULL THEN 'null_ts'
            WHEN temperature IS NULL THEN 'null_temperature'
            ELSE 'nan_temperature' END AS reason
FROM sensor_readings
WHERE sensor_id IS NULL OR ts_ms IS NULL OR temperature IS NULL OR isnan(temperature)
"""


def _write_routes(spark: SparkSession, job: str, routes: dict, main: str) -> DataFrame:
    """Write the accepted and the rejected rows, each to its own table, and
    return the accepted ones as written."""
    return spark.read.parquet(write_outputs(routes, job_folder(spark, job))[main])


def ingest_smoke_levels(spark: SparkSession, root: str) -> DataFrame:
    return _write_routes(spark, "smoke_levels", smoke_level_routes(spark, root), "levels")


def smoke_level_routes(spark: SparkSession, root: str) -> dict:
    raw = t.read_table(spark, root, t.SMOKE)
    return {"levels": t.smoke_levels(raw), "rejected": t.rejected_smoke_levels(raw)}


INGEST_SMOKE_LEVELS_SQL = """
SELECT seq, ts_ms, recv_ms, CASE WHEN measurement > 0.8 THEN 'HIGH' ELSE 'LOW' END AS level
FROM smoke_levels WHERE measurement IS NOT NULL AND NOT isnan(measurement)
"""


def ingest_card_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _write_routes(spark, "card_transactions", transaction_routes(spark, root), "transactions")


def transaction_routes(spark: SparkSession, root: str) -> dict:
    raw = t.read_table(spark, root, t.TRANSACTIONS)
    return {"transactions": t.transactions(raw), "rejected": t.rejected_transactions(raw)}


INGEST_CARD_TRANSACTIONS_SQL = """
SELECT DISTINCT txn_id, account_id, ts_ms, amount FROM card_transactions WHERE account_id IS NOT NULL
"""


def ingest_int_triples(spark: SparkSession, root: str) -> DataFrame:
    return _write_routes(spark, "int_triples", triple_routes(spark, root), "usable")


def triple_routes(spark: SparkSession, root: str) -> dict:
    raw = t.read_table(spark, root, t.TRIPLES)
    return {"usable": t.usable_triples(raw), "rejected": t.rejected_triples(raw)}


INGEST_INT_TRIPLES_SQL = """
SELECT seq, vals[1] AS key, vals FROM int_triples
WHERE vals IS NOT NULL AND len(vals) >= 2 AND vals[1] IS NOT NULL AND vals[2] IS NOT NULL
"""


def rejected_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write what the smoke, transaction and triple ingests turn away to one
    quarantine table, with feed, id and reason, for repair and replay."""
    feeds = [(t.SMOKE, "seq", t.rejected_smoke_levels), (t.TRANSACTIONS, "txn_id", t.rejected_transactions),
             (t.TRIPLES, "seq", t.rejected_triples)]
    rejected = None
    for feed, key, reject in feeds:
        rows = reject(t.read_table(spark, root, feed)).withColumnsRenamed({key: "ref_id"}).withColumn("feed", F.lit(feed))
        rejected = rows if rejected is None else rejected.unionByName(rows, allowMissingColumns=True)
    columns = ["feed", "ref_id", "reason", "ts_ms", "recv_ms", "amount", "vals"]
    path = write_outputs({"rejected": rejected.select(*columns)}, job_folder(spark, "feeds"))["rejected"]
    return spark.read.parquet(path)


REJECTED_FEED_ROWS_SQL = """
SELECT 'smoke_levels' AS feed, seq AS ref_id,
       CASE WHEN measurement IS NULL THEN 'null_measurement' ELSE 'nan_measurement' END AS reason,
       ts_ms, recv_ms, NULL::DOUBLE AS amount, NULL::INT[] AS vals
FROM smoke_levels WHERE measurement IS NULL OR isnan(measurement)
UNION ALL
SELECT DISTINCT 'card_transactions', txn_id, 'null_account_id', ts_ms, NULL, amount, NULL
FROM card_transactions WHERE account_id IS NULL
UNION ALL
SELECT 'int_triples', seq,
       CASE WHEN vals IS NULL THEN 'null_vals' WHEN len(vals) < 2 THEN 'too_short'
            WHEN vals[1] IS NULL THEN 'null_key' ELSE 'null_value' END,
       NULL, NULL, NULL, vals
FROM int_triples WHERE vals IS NULL OR len(vals) < 2 OR vals[1] IS NULL OR vals[2] IS NULL
"""
