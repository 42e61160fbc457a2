"""Each row of a replayed feed once, with a memory that shrinks as gaps close.

The numbers (``seq``) already seen are kept as merged intervals: a feed without gaps
leaves one interval for each million numbers, whatever its age, and a number that is
still missing splits one. The answer is exact in any order of arrival. Intervals end at
range bounds, so a range is looked up and merged in one task of bounded size, and a
micro-batch reads only the ranges that it touches.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqflow.streaming.merged import MergedState

RANGE = 1_000_000
INTERVALS = "range long, low long, high long"


def range_of(number: Column) -> Column:
    """The first number of the range that holds a number."""
    return number - F.pmod(number, F.lit(RANGE))


def merge_intervals(rows: DataFrame) -> DataFrame:
    """Join intervals of one range that overlap or touch."""
    earlier = Window.partitionBy("range").orderBy("low", "high")
    before = F.max("high").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("begins", F.when(before.isNull() | (F.col("low") > before + 1), 1).otherwise(0))
            .withColumn("island", F.sum("begins").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("range", "island").agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .select("range", "low", "high").sortWithinPartitions("low"))


class SeenNumbers:
    """The numbers of all earlier micro-batches. They are never null."""

    def __init__(self, path: str, column: str = "seq"):
        self.column = column
        self.intervals = MergedState(path, INTERVALS, merge_intervals)

    def fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """One row for each number that no earlier batch had."""
        rows = batch.dropDuplicates([self.column])
        low, high = batch.agg(F.min(self.column), F.max(self.column)).first()
        if low is None or batch_id == 0:
            return rows
        seen = self.intervals.before(batch.sparkSession, batch_id).filter(F.col("low").between(low - low % RANGE, high))
        tagged = rows.withColumn("_range", range_of(F.col(self.column))).unionByName(
            seen.select(F.col("range").alias("_range"), F.col("low").alias(self.column), F.col("high").alias("_high")),
            allowMissingColumns=True)
        # An interval comes before a row with the number it begins with.
        reach = F.max("_high").over(Window.partitionBy("_range").orderBy(F.col(self.column), F.col("_high").desc_nulls_last())
                                    .rowsBetween(Window.unboundedPreceding, 0))
        return (tagged.withColumn("_reach", reach)
                .filter(F.col("_high").isNull() & (F.col("_reach").isNull() | (F.col("_reach") < F.col(self.column))))
                .select(*batch.columns))

    def add(self, fresh: DataFrame, batch_id: int) -> None:
        number = F.col(self.column)
        self.intervals.add(fresh.select(range_of(number).alias("range"), number.alias("low"), number.alias("high")), batch_id)


def each_once(run: Callable[[DataFrame, int], None], path: str, column: str = "seq") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that hands ``run`` each row once, whatever was
    replayed. The rows are kept in memory or on disk while ``run`` works on them."""
    seen = SeenNumbers(path, column)

    def once(batch: DataFrame, batch_id: int) -> None:
        fresh = seen.fresh(batch, batch_id).persist()
        try:
            seen.add(fresh, batch_id)
            run(fresh, batch_id)
        finally:
            fresh.unpersist()
    return once
