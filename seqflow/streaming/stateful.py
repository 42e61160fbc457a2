"""Keyed state for the streaming jobs, with ``transformWithStateInPandas``.

Each processor keeps one small value per key in Spark's checkpointed state
store, so pending timers survive micro-batch boundaries and restarts. Within a micro-batch a key's rows are
sorted by ``seq`` (arrival order) before they are folded.

Replayed copies are collapsed before the rows get here. A row that arrives in a
later micro-batch than its successors is folded when it arrives; none is skipped.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import islice
from operator import itemgetter
from tempfile import TemporaryFile
from typing import BinaryIO

import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from seqflow.functions.columns import RISING_ALERT_TEMPLATE

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# Rows of one key that are sorted in memory, and those read back from a file at a time.
MOST_ROWS, PIECE = 200_000, 500


def use_rocksdb_state(spark) -> None:
    """State for transformWithState lives in RocksDB (spills to local disk,
    snapshots to the checkpoint)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def in_order(rows: Iterable[tuple], place: int = 0, most: int = MOST_ROWS) -> Iterator[tuple]:
    """Rows sorted by their value at ``place``. Spark hands a key's rows over in any order,
    and a busy key may have any number of them: beyond ``most``, sorted stretches wait in
    temporary files and are merged, so memory doesn't grow with the key."""
    by = itemgetter(place)
    rows, files = iter(rows), []
    stretch = sorted(islice(rows, most), key=by)
    if len(stretch) < most:
        yield from stretch
        return
    with ExitStack() as opened:
        while stretch:
            file = opened.enter_context(TemporaryFile())
            for i in range(0, len(stretch), PIECE):
                pickle.dump(stretch[i:i + PIECE], file, pickle.HIGHEST_PROTOCOL)
            files.append(file)
            stretch = sorted(islice(rows, most), key=by)
        yield from heapq.merge(*map(_read_back, files), key=by)


def _read_back(file: BinaryIO) -> Iterator[tuple]:
    end = file.tell()
    file.seek(0)
    while file.tell() < end:
        yield from pickle.load(file)


def _sorted(rows: Iterator[pd.DataFrame], *columns: str) -> Iterator[tuple]:
    """The given columns of a key's rows, by ``seq``."""
    for _, *values in in_order(row for pdf in rows for row in zip(*[pdf[c].tolist() for c in ("seq", *columns)])):
        yield tuple(values)


def _frame(rows: list, schema: StructType) -> Iterator[pd.DataFrame]:
    if rows:
        yield pd.DataFrame.from_records(rows, columns=[f.name for f in schema.fields])


# ------------------------------------------------------- sustained rise

RISE_OUT = StructType([
    StructField("kind", StringType()), StructField("sensor_id", StringType()),
    StructField("fire_ms", LongType()), StructField("message", StringType()),
])


class SustainedRise(StatefulProcessor):
    """Per sensor: the previous temperature and a pending timer on the append
    clock. Timers fire when a later reading's clock reaches them; the timer
    still pending after each batch is emitted as a ``pending`` row, and fires
    at the end of the feed if due by then."""

    def __init__(self, timer_ms: int = 500):
        self.timer_ms = timer_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("rise", StructType([
            StructField("prev", DoubleType()), StructField("due", LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        sid = key[0]
        head, tail = RISING_ALERT_TEMPLATE
        state = self.state.get() if self.state.exists() else None
        prev, due = (None, None) if state is None else state
        out, latest = [], None
        for temp, clock in _sorted(rows, "temperature", "recv_ms"):
            latest = clock if latest is None else max(latest, clock)
            if due is not None and due <= clock:
                out.append(("alert", sid, due, head + sid + tail))
                due = None
            if prev is not None:
                if temp < prev and due is not None:
                    due = None
                elif temp >= prev and due is None:
                    due = clock + self.timer_ms
            prev = temp
            if len(out) >= PIECE:
                yield from _frame(out, RISE_OUT)
                out = []
        if latest is None:
            return
        self.state.update((prev, due))
        yield from _frame([*out, ("pending", sid, due, None), ("clock", sid, latest, None)], RISE_OUT)

    def close(self) -> None:
        pass




# ------------------------------------------- sustained rise, wall clock

LIVE_RISE_OUT = StructType([
    StructField("sensor_id", StringType()), StructField("fire_ms", LongType()),
    StructField("message", StringType()),
])


class LiveSustainedRise(StatefulProcessor):
    """The sustained-rise detector on processing time: a non-falling reading
    sets a timer ``timer_ms`` after the micro-batch's clock, a falling one
    cancels it, and Spark fires due timers between micro-batches. Results
    depend on when batches run, as with any wall-clock timer."""

    def __init__(self, timer_ms: int = 500):
        self.timer_ms = timer_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("live_rise", StructType([
            StructField("prev", DoubleType()), StructField("due", LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs()
        state = self.state.get() if self.state.exists() else None
        prev, due = (None, None) if state is None else state
        if due is not None and due <= now:
            # New rows are handed over before expired timers. This one was due
            # before them, so nothing in them can cancel it.
            self.handle.deleteTimer(due)
            yield self._alert(key[0], due)
            due = None
        # The clock stands still within a micro-batch, so only the last state of the timer
        # counts. Telling Spark of each change would cost a call for every other reading.
        pending = due
        for temp, in _sorted(rows, "temperature"):
            if prev is not None:
                if temp < prev:
                    due = None
                elif due is None:
                    due = now + self.timer_ms
            prev = temp
        if due != pending:
            if pending is not None:
                self.handle.deleteTimer(pending)
            if due is not None:
                self.handle.registerTimer(due)
        self.state.update((prev, due))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.state.exists():
            prev, _ = self.state.get()
            self.state.update((prev, None))
        yield self._alert(key[0], expiredTimerInfo.getExpiryTimeInMs())

    @staticmethod
    def _alert(sensor_id: str, at: int) -> pd.DataFrame:
        head, tail = RISING_ALERT_TEMPLATE
        return pd.DataFrame({"sensor_id": [sensor_id], "fire_ms": [at], "message": [head + sensor_id + tail]})

    def close(self) -> None:
        pass
