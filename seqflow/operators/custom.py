"""Operators that run caller-supplied Python logic.

Prefer Column expressions and the built-in operators; these hooks exist for
logic that columns cannot express. Every hook keeps Spark in charge of the
data movement (shuffles, sorting, grouping) and hands Python only Arrow
batches of the rows a callback needs.

* :func:`map_rows`, :func:`flat_map`: one row to one row, or to any number
  of rows, for logic columns cannot express.
* :func:`rolling_fold`: a two-row reduce per key in arrival order, emitting
  the folded row after every input.
* :func:`window_apply`: a whole-window function per key and tumbling window.
* :func:`two_input_process`: callbacks for readings and for a keyless control
  stream that share state and the order of arrival.

Callbacks with a value and timers for each key run on streams: see
:mod:`seqflow.streaming.callbacks`.
"""

from __future__ import annotations

from typing import Any, Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from seqflow.functions.columns import window_end_ms
from seqflow.operators.asof import latest_control
from seqflow.operators.ordered import BLOCK, DEFAULT_BLOCKING, Blocking, fit_blocks

Row = dict


def _batch(rows: list[Row], schema: StructType) -> pa.RecordBatch:
    """Rows as Arrow in the declared types, so that whole numbers stay exact beside nulls."""
    return pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))


def _rows(batch: pa.RecordBatch) -> list[Row]:
    """The rows of an Arrow batch, as ``to_pylist`` gives them. Texts, and numbers without
    nulls, are turned over a column at a time, which takes a fraction of the time."""
    def values(column: pa.Array) -> list:
        if column.null_count == len(column):
            return [None] * len(column)
        number = pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
        if pa.types.is_string(column.type) or (number and not column.null_count):
            return column.to_numpy(zero_copy_only=False).tolist()
        return column.to_pylist()

    names = batch.schema.names
    return [dict(zip(names, row)) for row in zip(*map(values, batch.columns))]


def _sorted_batches(df: DataFrame, keys: Sequence[str], *order: Column | str) -> DataFrame:
    """Co-locate each key and sort it by arrival order inside its partition."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


# ------------------------------------------------------- map, flat map

def map_rows(df: DataFrame, fn: Callable[[Row], Row], schema: StructType) -> DataFrame:
    """Apply ``fn`` to every row (a dict) and emit the row it returns. Rows
    move to Python in Arrow batches; prefer Column expressions when they can
    say the same."""
    return flat_map(df, lambda row: [fn(row)], schema)


def flat_map(df: DataFrame, fn: Callable[[Row], list], schema: StructType) -> DataFrame:
    """Apply ``fn`` to every row and emit each row of the list it returns
    (none, one or many)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([r for row in _rows(batch) for r in (fn(row) or [])], schema)

    return df.mapInArrow(run, schema)


# ----------------------------------------------------------- rolling fold

def rolling_fold(df: DataFrame, key: str, order_col: str,
                 reduce: Callable[[Row, Row], Row], *, associative: bool = False,
                 stats: DataFrame | None = None,
                 blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    """Fold each key's rows in ``order_col`` order with ``reduce(acc, row)``
    and emit the accumulated row after every input: the columns of ``df``
    as the fold returns them, plus ``emitted_after``, the ``order_col``
    value of the input row that produced the output.

    With ``associative=True`` (``reduce(reduce(a, b), c) == reduce(a,
    reduce(b, c))``) a key is folded in parallel seq blocks: each block is
    folded to its total, totals are folded per key (a table of one row per
    block), and then each block is folded row by row from the total of those
    before it. Otherwise each key is folded in one sorted pass.
    """
    schema = StructType(df.schema.fields + [StructField("emitted_after", df.schema[order_col].dataType)])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, acc = None, None
        for batch in batches:
            out = []
            for row in _rows(batch):
                of, carried = (row[key], row.pop(BLOCK)), row.pop("_carry", None)
                if carried is not None:
                    part, acc = of, carried
                    continue
                acc = reduce(acc, row) if of == part else row
                part = of
                out.append(acc | {"emitted_after": row[order_col]})
            yield _batch(out, schema)

    blocks = fit_blocks(stats if stats is not None else df, order_col, blocking) if associative else None
    if not associative or not blocks.starts:
        return _sorted_batches(df.withColumn(BLOCK, F.lit(0).cast("long")), [key], order_col).mapInArrow(fold, schema)

    rows = df.withColumn(BLOCK, blocks.of(F.col(order_col)))
    carry_schema = StructType([df.schema[key], rows.schema[BLOCK], StructField("_carry", df.schema)])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, acc = None, None
        for batch in batches:
            out = []
            for row in _rows(batch):
                of = row[key], row.pop(BLOCK)
                if part is not None and of != part:
                    out.append({key: part[0], BLOCK: part[1], "_carry": acc})
                acc = reduce(acc, row) if of == part else row
                part = of
            yield _batch(out, carry_schema)
        if part is not None:
            yield _batch([{key: part[0], BLOCK: part[1], "_carry": acc}], carry_schema)

    def carry_on(blocks_of_key: pa.Table) -> pa.Table:
        out, acc = [], None
        for row in sorted(blocks_of_key.to_pylist(), key=lambda r: r[BLOCK]):
            out.append(row | {"_carry": acc})
            acc = row["_carry"] if acc is None else reduce(acc, row["_carry"])
        return pa.Table.from_batches([_batch(out, carry_schema)])

    totals = _sorted_batches(rows, [key, BLOCK], order_col).mapInArrow(total, carry_schema)
    carry = totals.groupBy(key).applyInArrow(carry_on, carry_schema).filter("_carry IS NOT NULL")
    started = rows.unionByName(carry, allowMissingColumns=True)
    return _sorted_batches(started, [key, BLOCK], F.col("_carry").isNull(), order_col).mapInArrow(fold, schema)


# ---------------------------------------------------------- window apply

def window_apply(df: DataFrame, key: str, ts_col: str, size_ms: int,
                 fn: Callable[[Any, int, int, pd.DataFrame], Any],
                 schema: StructType) -> DataFrame:
    """Call ``fn(key, window_start_ms, window_end_ms, rows)`` once per key and
    epoch-aligned tumbling window holding rows, and emit what it returns: a
    row as a dict, a list of dicts, or a pandas DataFrame.

    Spark co-locates and sorts each (key, window); every partition then
    streams through Python in Arrow batches, grouped within a batch, with a
    window cut by a batch boundary carried into the next batch. The function
    sees every row of its window, so a window's rows must fit one task's
    memory; when the result is an aggregate that built-in functions can
    express, use ``groupBy`` instead.
    """
    names = [f.name for f in schema.fields]
    end_col = "_window_end_ms"

    def call(of: Any, end: int, rows: pd.DataFrame) -> list:
        out = fn(of, end - size_ms, end, rows)
        if isinstance(out, dict):
            return [out]
        if isinstance(out, pd.DataFrame):
            return out[names].to_dict("records")
        return list(out or [])

    def windows(pdf: pd.DataFrame) -> list[int]:
        """The positions at which windows begin in sorted rows."""
        of, ends = pd.factorize(pdf[key], use_na_sentinel=False)[0], pdf[end_col].to_numpy()
        return [0, *(np.flatnonzero((of[1:] != of[:-1]) | (ends[1:] != ends[:-1])) + 1).tolist()]

    def called(pdf: pd.DataFrame, bounds: list[int]) -> Iterator[pd.DataFrame]:
        of, ends, rows = pdf[key], pdf[end_col], pdf.drop(columns=[end_col])
        out = [r for a, b in zip(bounds, bounds[1:]) for r in call(of.iloc[a], int(ends.iloc[a]), rows.iloc[a:b])]
        if out:
            yield pd.DataFrame.from_records(out, columns=names)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for pdf in batches:
            if pending is not None:
                pdf = pd.concat([pending, pdf], ignore_index=True)
            if not len(pdf):
                continue
            bounds = windows(pdf)
            pending = pdf.iloc[bounds[-1]:]
            yield from called(pdf, bounds)
        if pending is not None:
            yield from called(pending, [0, len(pending)])

    keyed = df.withColumn(end_col, window_end_ms(ts_col, size_ms))
    return _sorted_batches(keyed, [key, end_col], end_col).mapInPandas(run, schema)


# ------------------------------------------------------ two-input process

def two_input_process(readings: DataFrame, control: DataFrame, control_cols: Sequence[str],
                      on_reading: Callable[[Row, Row | None], list[Row]],
                      schema: StructType, *, on_control: Callable[[Row, Row], Row] | None = None,
                      order_col: str = "seq", stats: DataFrame | None = None, dedup_readings: bool = False,
                      blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    """Run callbacks over readings and control rows in their common order of arrival.

    Control rows set a state that all readings share; only readings emit rows, those
    that ``on_reading(reading, state)`` returns. The state is a row of ``order_col`` and
    ``control_cols``, or ``None`` before the first control row. It is the latest control
    row, or what ``on_control(state, control row)`` makes of it: counts, sums, extremes
    or other folds for which ``f(f(a, b), c) == f(a, f(b, c))``.

    Control rows are folded in parallel blocks, each of which starts from the folded
    state of those before it; readings then look up their state by the blocked as-of
    join, and the callbacks run in parallel with no ordering between readings.
    """
    if on_control is not None:
        control = control.select(order_col, *control_cols, F.lit(0).alias("_all"))
        folded = rolling_fold(control, "_all", order_col, on_control, associative=True, blocking=blocking)
        control = folded.drop(order_col).withColumnRenamed("emitted_after", order_col)
    joined = latest_control(readings, control, control_cols, order_col=order_col,
                            stats=stats, dedup_readings=dedup_readings, blocking=blocking)
    return flat_map(joined, lambda row: on_reading(row, row.pop("_ctl")), schema)
