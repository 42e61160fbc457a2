"""The history of a control stream, for readings that may arrive long after it.

A reading sees the control row just before it in the log, however late it arrives, so
every row is kept. A micro-batch still reads little of them: rows are looked up by ranges
of ``seq``, and of the ranges before its first reading only the last row counts, which a
summary of one row for each range holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqflow.operators.asof import latest_control
from seqflow.streaming.merged import MergedState
from seqflow.streaming.replays import range_of


def _last_of_ranges(rows: DataFrame) -> DataFrame:
    return rows.groupBy("range").agg(F.max_by("level", "seq").alias("level"), F.max("seq").alias("seq"))


class LevelHistory:
    """Levels by ``seq``; ``batch_id`` names the last micro-batch that counts."""

    def __init__(self, path: str, default: str = "LOW"):
        self.default = default
        self.rows = MergedState(f"{path}/rows", "seq long, level string", lambda rows: rows.sort("seq"))
        self.last = MergedState(f"{path}/last", "range long, seq long, level string", _last_of_ranges)

    def add(self, levels: DataFrame, batch_id: int) -> None:
        self.rows.add(levels, batch_id)
        self.last.add(levels.withColumn("range", range_of(F.col("seq"))), batch_id)

    def last_seq(self, spark: SparkSession, batch_id: int) -> int | None:
        return self.last.before(spark, batch_id + 1).agg(F.max("seq")).first()[0]

    def seen_by(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """Readings with ``level_seq`` and ``level`` of the row before each; the
        default level before any."""
        spark = readings.sparkSession
        begin = readings.agg(range_of(F.min("seq"))).first()[0]
        levels = self.rows.before(spark, batch_id + 1).filter(F.col("seq") >= F.lit(begin).cast("long"))
        before = (self.last.before(spark, batch_id + 1).filter(F.col("range") < F.lit(begin).cast("long"))
                  .agg(F.max(F.struct("seq", "level")).alias("last")).select("last.*").filter(F.col("seq").isNotNull()))
        seen = latest_control(readings, levels.unionByName(before), ["level"])
        return seen.select(*readings.columns, F.col("_ctl.seq").alias("level_seq"), F.coalesce("_ctl.level", F.lit(self.default)).alias("level"))
