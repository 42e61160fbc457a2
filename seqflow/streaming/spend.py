"""What each account was charged and refunded in every hour, kept current while
transactions arrive late or twice.

A micro-batch adds its sums to the state (:mod:`.merged`); hours never close, so no
transaction is left out however late it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqflow.plans.sql_common import window_end
from seqflow.sources import tables as t
from seqflow.streaming import sinks
from seqflow.streaming.jobs import stream_source
from seqflow.streaming.merged import MergedState
from seqflow.streaming.replays import each_once

HOUR_MS = 3_600_000
SPEND = "account_id long, hour_ms long, transactions long, charged double, refunded double"


def _add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("account_id", "hour_ms").agg(*[F.sum(c).alias(c) for c in ("transactions", "charged", "refunded")])


def hourly_spend(transactions: DataFrame) -> DataFrame:
    """Sums by account and hour (UTC) of distinct transactions. A null or NaN amount
    counts as a transaction of 0; transactions without a time share a null hour."""
    amount = F.coalesce(F.nanvl("amount", F.lit(0.0)), F.lit(0.0))
    return _add_up(transactions.select(
        F.col("account_id").cast("long").alias("account_id"), (F.col("ts_ms") - F.pmod("ts_ms", F.lit(HOUR_MS))).alias("hour_ms"),
        F.lit(1).cast("long").alias("transactions"), F.greatest(amount, F.lit(0.0)).alias("charged"),
        F.greatest(-amount, F.lit(0.0)).alias("refunded")))


def build_spend_report(raw: DataFrame, out: str):
    report = MergedState(f"{out}/sums", SPEND, _add_up)

    def run(batch: DataFrame, batch_id: int) -> None:
        report.add(hourly_spend(batch), batch_id)

    writer = (raw.filter(F.col("account_id").isNotNull()).writeStream.foreachBatch(each_once(run, f"{out}/_seen", "txn_id"))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    return writer, report


def write_spend_report(spark: SparkSession, report: MergedState, table: str) -> DataFrame:
    """Write the report as it stands, one row for each account and hour."""
    last = sinks.last_batch(spark, report.path)
    sinks.write_batch(_add_up(report.before(spark, last + 1)), table, last)
    return spark.read.schema(SPEND).parquet(f"{table}/{sinks.BATCH_COL}={last}")


def spend_report(spark: SparkSession, root: str) -> DataFrame:
    out = sinks.run_folder(spark, "spend_report")
    writer, report = build_spend_report(stream_source(spark, root, t.TRANSACTIONS), out)
    sinks.run_until_drained(writer)
    return write_spend_report(spark, report, f"{out}/report")


SPEND_REPORT_SQL = f"""
WITH txn AS (SELECT DISTINCT ON (txn_id) txn_id, account_id, ts_ms,
                    CASE WHEN amount IS NULL OR isnan(amount) THEN 0 ELSE amount END AS amount
             FROM card_transactions WHERE account_id IS NOT NULL)
SELECT account_id, {window_end('ts_ms', HOUR_MS)} - {HOUR_MS} AS hour_ms, count(*) AS transactions,
       sum(greatest(amount, 0)) AS charged, sum(greatest(-amount, 0)) AS refunded
FROM txn GROUP BY 1, 2
"""
