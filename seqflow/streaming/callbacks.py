"""Caller-supplied functions with a value and timers for each key, run on Spark's own
keyed state: values and timers live in the checkpointed state store, so they survive
micro-batches and restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from seqflow.streaming.stateful import in_order, use_rocksdb_state

Rows = list[dict]


class KeyedFunction:
    """What to do with the rows of one key. ``value`` is the key's stored value, a tuple of
    the fields in ``value_schema``, or ``None`` while there is none. ``timers`` is the set
    of times at which :meth:`on_timer` is due: add to it or take from it. Both methods
    return the value to store and the rows to emit."""

    value_schema: StructType | str

    def process(self, row: dict, value: tuple | None, timers: set[int]) -> tuple[tuple | None, Rows]:
        raise NotImplementedError

    def on_timer(self, key: Any, at: int, value: tuple | None, timers: set[int]) -> tuple[tuple | None, Rows]:
        return value, []


class KeyedProcessor(StatefulProcessor):
    """Runs a :class:`KeyedFunction` on the state and timers of ``transformWithState``. A
    timer that is due by a row's clock fires before that row; the others are fired by
    Spark when the watermark reaches them."""

    def __init__(self, function: KeyedFunction, order_col: str, clock_col: str, names: list[str]):
        self.function, self.order_col, self.clock_col = function, order_col, clock_col
        self.emitted = Row(*names)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.value = handle.getValueState("value", self.function.value_schema)

    def _run(self, events: Callable[[tuple | None, set[int]], Iterator[tuple[tuple | None, Rows]]]) -> Iterator[Row]:
        """Read the key's state once, run the function, and write back what it changed."""
        value = tuple(self.value.get()) if self.value.exists() else None
        before = set(self.handle.listTimers())
        timers = set(before)
        for value, rows in events(value, timers):
            for row in rows:
                yield self.emitted(*[row.get(name) for name in self.emitted])
        for at in before - timers:
            self.handle.deleteTimer(at)
        for at in timers - before:
            self.handle.registerTimer(at)
        if value is None:
            self.value.clear()
        else:
            self.value.update(value)

    def _in_order(self, rows: Iterator[Row]) -> Iterator[dict]:
        first = next(rows, None)
        if first is not None:
            names = first.__fields__
            for row in in_order(map(tuple, chain([first], rows)), names.index(self.order_col)):
                yield dict(zip(names, row))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        def events(value, timers):
            for row in self._in_order(rows):
                while timers and min(timers) <= row[self.clock_col]:
                    at = min(timers)
                    timers.remove(at)
                    value, out = self.function.on_timer(key[0], at, value, timers)
                    yield value, out
                value, out = self.function.process(row, value, timers)
                yield value, out

        yield from self._run(events)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        at = expiredTimerInfo.getExpiryTimeInMs()

        def events(value, timers):
            timers.discard(at)
            yield self.function.on_timer(key[0], at, value, timers)

        yield from self._run(events)

    def close(self) -> None:
        pass


def keyed_process(rows: DataFrame, key: str, order_col: str, clock_col: str, function: KeyedFunction,
                  schema: StructType) -> DataFrame:
    """Run ``function`` for each row of a stream, per key in ``order_col`` order, and for
    each timer on the clock ``clock_col`` (milliseconds).

    The clock must not decrease from one micro-batch to the next: rows behind the highest
    clock of earlier micro-batches are dropped by Spark. A timer fires once the clock of
    any key has reached it.
    """
    use_rocksdb_state(rows.sparkSession)
    # One millisecond ahead and one behind: rows as old as the watermark would be dropped.
    timed = rows.withColumn("_clock", F.timestamp_millis(F.col(clock_col) + 1)).withWatermark("_clock", "1 millisecond")
    return timed.groupBy(key).transformWithState(
        statefulProcessor=KeyedProcessor(function, order_col, clock_col, schema.names), outputStructType=schema,
        outputMode="Append", timeMode="EventTime")
