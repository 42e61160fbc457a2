"""Idempotent micro-batch sinks and stream runners.

Each micro-batch is written to its own folder named after the batch id, in
overwrite mode. A batch replayed after a restart (same id, same rows, since
the sources are replayable and the state is checkpointed) overwrites its
folder instead of adding rows, so the tables hold each row exactly once.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seqflow.session import shared_dir

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, table_path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch of a table, replacing an earlier attempt of it."""
    df.write.mode("overwrite").parquet(f"{table_path}/{BATCH_COL}={batch_id}", partitionBy=partition_by)


def route_batches(routes: Callable[[DataFrame], dict], tables: dict) -> Callable:
    """A ``foreachBatch`` function writing each named route of a batch to its table."""
    def run(batch: DataFrame, batch_id: int) -> None:
        for name, out in routes(batch).items():
            write_batch(out, tables[name], batch_id)
    return run


def read_table(spark: SparkSession, table_path: str, schema=None) -> DataFrame:
    """All batches of an append table (the batch column dropped)."""
    reader = spark.read
    if schema is not None:
        from pyspark.sql.types import LongType, StructField, StructType
        reader = reader.schema(StructType(list(schema.fields) + [StructField(BATCH_COL, LongType())]))
    return reader.parquet(table_path).drop(BATCH_COL)


def last_batch(spark: SparkSession, table_path: str) -> int:
    """The latest micro-batch written to a table, also if it had no rows; -1 before any."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
    return max((int(n.partition("=")[2]) for n in names if n.startswith(f"{BATCH_COL}=")), default=-1)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a stream job under the shared folder."""
    return f"{shared_dir(spark)}/streams/{name}/{uuid.uuid4().hex}"


def run_until_drained(writer, timeout_s: float | None = None) -> StreamingQuery:
    """Start a stream that processes everything available and stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_live(writer, interval: str = "10 seconds") -> StreamingQuery:
    """Start a stream on a live feed: one micro-batch, and so one state
    checkpoint, every ``interval``."""
    return writer.trigger(processingTime=interval).start()


def run_live_until_drained(writer, interval: str) -> StreamingQuery:
    """Run a stream at its live pace until it has processed what is there now."""
    query = run_live(writer, interval)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def console(df: DataFrame, output_mode: str = "append"):
    """A writer that prints every result row of a stream (for watching a live
    job); pick the trigger and start it like any other writer."""
    return df.writeStream.format("console").outputMode(output_mode).option("truncate", False)
