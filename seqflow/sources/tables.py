"""Typed readers and ingest for the four raw feeds.

Each feed is read with its declared schema (nothing is inferred), replayed
copies are collapsed on the feed's offset column, and rows that cannot enter
the jobs are routed to a reject output with a reason instead of failing the
job. Validity checks are plain ``IS NOT NULL`` predicates where possible so
that Parquet row-group statistics can skip data at the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType)

READINGS = "sensor_readings"
SMOKE = "smoke_levels"
TRANSACTIONS = "card_transactions"
TRIPLES = "int_triples"

READINGS_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("sensor_id", StringType()),
    StructField("ts_ms", LongType()),
    StructField("recv_ms", LongType()),
    StructField("temperature", DoubleType()),
])

SMOKE_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("ts_ms", LongType()),
    StructField("recv_ms", LongType()),
    StructField("measurement", DoubleType()),
])

TRANSACTIONS_SCHEMA = StructType([
    StructField("txn_id", LongType()),
    StructField("account_id", LongType()),
    StructField("ts_ms", LongType()),
    StructField("amount", DoubleType()),
])

TRIPLES_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("vals", ArrayType(IntegerType())),
])

SCHEMAS = {
    READINGS: READINGS_SCHEMA,
    SMOKE: SMOKE_SCHEMA,
    TRANSACTIONS: TRANSACTIONS_SCHEMA,
    TRIPLES: TRIPLES_SCHEMA,
}

# Smoke measurements strictly above this are HIGH, everything else LOW.
SMOKE_HIGH_THRESHOLD = 0.8


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one feed with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one feed (a folder or glob of Parquet files)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


# ---------------------------------------------------------------- readings

def reading_is_valid() -> Column:
    """A reading can enter the jobs when its key, time and value are present
    and the value is a number. Ids and times are never trimmed or range-checked."""
    return (F.col("sensor_id").isNotNull() & F.col("ts_ms").isNotNull()
            & F.col("temperature").isNotNull() & ~F.isnan("temperature"))


def reading_reject_reason() -> Column:
    """The first failing check, or null for a valid reading."""
    return (F.when(F.col("sensor_id").isNull(), F.lit("null_sensor_id"))
            .when(F.col("ts_ms").isNull(), F.lit("null_ts"))
            .when(F.col("temperature").isNull(), F.lit("null_temperature"))
            .when(F.isnan("temperature"), F.lit("nan_temperature")))


def valid_reading_rows(raw: DataFrame) -> DataFrame:
    """Valid rows, replayed copies still present (for jobs that collapse
    copies inside their own ordered shuffle)."""
    return raw.filter(reading_is_valid())


def valid_readings(raw: DataFrame) -> DataFrame:
    """One row per valid distinct seq, columns unchanged.

    Copies are few, so rows are dealt out by seq first: collapsing them within each input
    split as well would sort every split whole."""
    return valid_reading_rows(raw).repartition("seq").dropDuplicates(["seq"])


def rejected_readings(raw: DataFrame) -> DataFrame:
    """One row per rejected distinct seq with its raw columns and the reason."""
    return (raw.filter(~F.coalesce(reading_is_valid(), F.lit(False)))
            .dropDuplicates(["seq"])
            .withColumn("reason", reading_reject_reason()))


# ------------------------------------------------------------- smoke levels

def smoke_level(measurement: Column | str = "measurement",
                threshold: float = SMOKE_HIGH_THRESHOLD) -> Column:
    m = F.col(measurement) if isinstance(measurement, str) else measurement
    return F.when(m > F.lit(threshold), F.lit("HIGH")).otherwise(F.lit("LOW"))


def smoke_is_valid() -> Column:
    return F.col("measurement").isNotNull() & ~F.isnan("measurement")


def smoke_levels(raw: DataFrame, threshold: float = SMOKE_HIGH_THRESHOLD) -> DataFrame:
    """Valid smoke rows turned into the control level: seq, ts_ms, recv_ms, level."""
    return (raw.filter(smoke_is_valid())
            .select("seq", "ts_ms", "recv_ms", smoke_level("measurement", threshold).alias("level")))


def rejected_smoke_levels(raw: DataFrame) -> DataFrame:
    return (raw.filter(~F.coalesce(smoke_is_valid(), F.lit(False)))
            .withColumn("reason", F.when(F.col("measurement").isNull(), F.lit("null_measurement"))
                        .otherwise(F.lit("nan_measurement"))))


# ------------------------------------------------------------ transactions

def transactions(raw: DataFrame) -> DataFrame:
    """One row per distinct txn_id that names an account; other columns pass
    through, nulls included."""
    return raw.filter(F.col("account_id").isNotNull()).dropDuplicates(["txn_id"])


def rejected_transactions(raw: DataFrame) -> DataFrame:
    return (raw.filter(F.col("account_id").isNull()).dropDuplicates(["txn_id"])
            .withColumn("reason", F.lit("null_account_id")))


# ------------------------------------------------------------ int triples

def triple_is_usable() -> Column:
    """Usable by a keyed running sum: at least a key and a value, both present."""
    v = F.col("vals")
    return (v.isNotNull() & (F.size(v) >= 2)
            & F.get(v, 0).isNotNull() & F.get(v, 1).isNotNull())


def usable_triples(raw: DataFrame) -> DataFrame:
    """seq, key = vals[0], vals unchanged, for usable rows."""
    return (raw.filter(triple_is_usable())
            .select("seq", F.get("vals", 0).alias("key"), "vals"))


def rejected_triples(raw: DataFrame) -> DataFrame:
    v = F.col("vals")
    reason = (F.when(v.isNull(), F.lit("null_vals"))
              .when(F.size(v) < 2, F.lit("too_short"))
              .when(F.get(v, 0).isNull(), F.lit("null_key"))
              .otherwise(F.lit("null_value")))
    return raw.filter(~F.coalesce(triple_is_usable(), F.lit(False))).withColumn("reason", reason)
