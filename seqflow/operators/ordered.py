"""Prefix scans in arrival order that never put a whole key, or the whole log,
into one task.

Many jobs need "the aggregate of every earlier row" in arrival (``seq``)
order: a watermark is the highest event time of all earlier rows, a rolling
sum is the running total of a key, a latest-value join needs the last control
row before each reading. A plain window ``partitionBy(key).orderBy(seq)``
sorts a key's whole history in one task, and a window with no key sorts the
whole log in one task; both break on a hot key or a large log.

The scans here cut the order axis into **blocks** of about equal row counts: a
sample of the order column gives the quantiles at which blocks begin
(:func:`fit_blocks`), so gaps and outlying values leave the blocks even. A log
that fits one block is scanned by a plain window. Otherwise:

1. each ``(key, block)`` is scanned by a window, in parallel;
2. each ``(key, block)`` is summarised to one row (map-side partial
   aggregation, no row-level shuffle);
3. a window over the small summary gives each block the aggregate of all
   earlier blocks of its key (the carry-in);
4. the carry-in is joined back on ``(key, block)`` and combined.

A key is therefore spread over as many tasks as it has blocks. The number of
blocks is ``ceil(rows / rows_per_block)`` clamped to ``[min_blocks,
max_blocks]``, so a keyless carry table has at most ``max_blocks`` rows and
may be broadcast. In keyed scans only hot keys are cut (see ``Blocking``);
the rest keep one block, so the keyed carry table holds rows of hot keys
only; it is joined normally and adaptive execution broadcasts it when its
measured size is small.

Aggregates must be associative: ``sum``, ``max`` and ``min`` (``max`` and
``min`` also over structs, which gives "last row before" and arg-max).
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seqflow.session import materialize

BLOCK = "_block"
KEY = "_key"
HOT = "_hot_key"


# Sampled order values for each block when its bounds are looked for.
SAMPLE_PER_BLOCK = 1000


@dataclass(frozen=True)
class Blocks:
    """Blocks of one table: its number of rows, and the order values with which
    the second and later blocks begin. One block has none."""

    rows: int
    starts: tuple[int, ...] = ()

    def of(self, position: Column) -> Column:
        """Number of the block that holds a row, by binary search."""
        if not self.starts:
            return F.lit(0).cast("long")
        starts = F.split(F.lit(",".join(map(str, self.starts))), ",").cast("array<long>")
        steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(self.starts).bit_length()))])
        return F.aggregate(steps, F.lit(0), lambda found, step: F.when(
            F.get(starts, found + step - 1) <= position, found + step).otherwise(found)).cast("long")


@dataclass(frozen=True)
class Blocking:
    """How finely the order axis is cut. Results never depend on it.

    With ``hot_keys_only`` a keyed scan cuts only keys holding more than
    ``max(rows_per_block, rows / max_blocks)`` rows; every other key stays
    in one block and needs no carry, so the summary and carry tables grow
    with the hot keys, not with the number of keys. Jobs that scan one table
    several times set ``fitted``, so that its blocks are looked for once.
    """

    rows_per_block: int = 2_000_000
    min_blocks: int = 1
    max_blocks: int = 65_536
    hot_keys_only: bool = True
    fitted: Blocks | None = None


DEFAULT_BLOCKING = Blocking()


@dataclass(frozen=True)
class Prefix:
    """One prefix aggregate: ``kind`` of ``expr`` over the earlier rows of the
    key (and the current row when ``inclusive``)."""

    name: str
    kind: str  # "sum" | "max" | "min" | "count"
    expr: Column
    inclusive: bool = True


_AGG = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}
_MERGE = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.sum}


def _combine(kind: str, local: Column, carry: Column) -> Column:
    if kind in ("sum", "count"):
        return (F.when(local.isNull() & carry.isNull(), F.lit(None))
                .otherwise(F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))))
    if kind == "max":
        return F.greatest(local, carry)
    if kind == "min":
        return F.least(local, carry)
    raise ValueError(f"unsupported prefix kind {kind!r}")


def fit_blocks(stats: DataFrame, order_col: str, blocking: Blocking = DEFAULT_BLOCKING) -> Blocks:
    """Blocks of about equal row counts over the whole numbers in ``order_col``.

    ``stats`` is any DataFrame with that column covering the rows (normally the
    raw scan projected to it). It is read at once, for its count and, if there
    is more than one block, for the quantiles of a sample.
    """
    if blocking.fitted is not None:
        return blocking.fitted
    rows = stats.agg(F.count(order_col)).first()[0]
    blocks = min(blocking.max_blocks, max(blocking.min_blocks, ceil(rows / blocking.rows_per_block)))
    if blocks <= 1 or not rows:
        return Blocks(rows)
    fraction = SAMPLE_PER_BLOCK * blocks / rows
    sample = stats.select(order_col)
    if fraction < 1:
        sample = sample.sample(fraction, seed=0)
    shares = [i / blocks for i in range(1, blocks)]
    starts = sample.agg(F.percentile_approx(order_col, shares, max(10_000, 20 * blocks))).first()[0]
    return Blocks(rows, tuple(sorted(set(starts or []))))


def hot_keys(df: DataFrame, keys: Sequence[str], blocks: Blocks, blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame:
    """Keys holding more than ``max(rows_per_block, rows / max_blocks)`` rows.
    At most ``max_blocks`` keys can pass that bar, so the result may be
    broadcast. Counts are partially aggregated before the shuffle. Jobs that
    scan the same keys several times compute this once and pass it on."""
    bar = max(blocking.rows_per_block, blocks.rows / blocking.max_blocks)
    return (df.groupBy(F.struct(*[F.col(k) for k in keys]).alias(KEY))
            .agg(F.count(F.lit(1)).alias("_rows"))
            .filter(F.col("_rows") > bar).select(KEY, F.lit(True).alias("_hot")))


def keys_to_cut(df: DataFrame, keys: Sequence[str], blocks: Blocks, blocking: Blocking = DEFAULT_BLOCKING) -> DataFrame | None:
    """The :func:`hot_keys`, counted at once; None if every key fits a block."""
    if not blocks.starts:
        return None
    found = materialize(hot_keys(df, keys, blocks, blocking))
    return None if found.isEmpty() else found


def block_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """What tells the blocks of a scan apart, if it kept them, else its keys. Whether a
    key is hot is one of them, so that Spark can leave out all other keys where only
    cut ones count."""
    found = [c for c in (KEY, HOT, BLOCK) if c in df.columns]
    return found if BLOCK in found else list(keys)


def _frame(w: WindowSpec, prefix: Prefix) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow if prefix.inclusive else -1)


def _collapse_copies(df: DataFrame, order_col: str, w: WindowSpec) -> DataFrame:
    """Keep the first of neighbours that share an order value."""
    prev = "_prev_order"
    return (df.withColumn(prev, F.lag(order_col).over(w))
            .filter(F.col(prev).isNull() | (F.col(prev) != F.col(order_col)))
            .drop(prev))


def ordered_prefix(df: DataFrame, order_col: str, prefixes: Sequence[Prefix],
                   keys: Sequence[str] = (), *, stats: DataFrame | None = None,
                   dedup: bool = False, descending: bool = False,
                   blocking: Blocking = DEFAULT_BLOCKING,
                   hot: DataFrame | None = None, keep_blocks: bool = False,
                   position: str | None = None) -> DataFrame:
    """Add one column per ``Prefix``: its aggregate over the key's rows before
    (or up to) each row in ``order_col`` order (reverse order when
    ``descending``).

    ``order_col`` must be unique within a key once copies are collapsed. With
    ``dedup=True`` rows repeating an ``order_col`` value are treated as copies
    and collapsed to one inside the same shuffle the scan needs anyway.

    Rows may also be ordered by several values, such as time and then log
    offset: ``order_col`` is then a struct of them, and ``position`` names the
    column of the first, by which blocks are cut.

    With ``keep_blocks`` the block columns stay on the output, and a later
    scan over the same keys and order reuses them: its rows are already
    partitioned by ``(key, block)``, so it needs no row-level shuffle.
    """
    keys = list(keys)
    position = position or order_col
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    blocks = fit_blocks(stats if stats is not None else df, position, blocking)
    if not blocks.starts and BLOCK not in df.columns:
        w = Window.partitionBy(*keys).orderBy(order)
        d = _collapse_copies(df, order_col, w) if dedup else df
        return d.select("*", *[_AGG[p.kind](p.expr).over(_frame(w, p)).alias(p.name) for p in prefixes])
    reuse = BLOCK in df.columns and (KEY in df.columns) == bool(keys)
    blk = blocks.of(F.col(position))
    # The keys travel as one struct: struct equality matches null fields, so a
    # null key keeps its carry under a plain equi-join, and the window, the
    # summary and the join all use the same hash partitioning.
    split_hot = bool(keys) and blocking.hot_keys_only
    if reuse:
        d = df
        split_hot = split_hot and HOT in df.columns
    elif keys:
        d = df.withColumn(KEY, F.struct(*[F.col(k) for k in keys]))
        if split_hot:
            if hot is None:
                hot = hot_keys(df, keys, blocks, blocking)
            d = (d.join(F.broadcast(hot), on=[KEY], how="left")
                 .withColumn(HOT, F.coalesce(F.col("_hot"), F.lit(False))).drop("_hot")
                 .withColumn(BLOCK, F.when(F.col(HOT), blk).otherwise(F.lit(0).cast("long"))))
        else:
            d = d.withColumn(BLOCK, blk)
    else:
        d = df.withColumn(BLOCK, blk)
    key_cols = [KEY] if keys else []
    part = block_columns(d, keys) if keys else [BLOCK]
    blocked = d
    w = Window.partitionBy(*part).orderBy(order)
    if dedup:
        d = _collapse_copies(d, order_col, w)

    # Copies cannot change a max or min, so those summaries aggregate the
    # rows before the collapse: partial aggregation then shrinks each map
    # task's output to one row per (key, block) and no second row-level
    # shuffle is needed. Sums and counts must see collapsed rows.
    idempotent = all(p.kind in ("max", "min") for p in prefixes)
    summary_src = blocked if idempotent else d
    if split_hot:
        # Only cut keys have earlier blocks to carry from.
        summary_src = summary_src.filter(F.col(HOT))
    summary = summary_src.groupBy(*part).agg(
        *[_AGG[p.kind](p.expr).alias(f"_b{i}") for i, p in enumerate(prefixes)])
    block_order = F.col(BLOCK).desc() if descending else F.col(BLOCK).asc()
    wb = (Window.partitionBy(*key_cols) if keys else Window).orderBy(block_order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *part, *[_MERGE[p.kind](F.col(f"_b{i}")).over(wb).alias(f"_c{i}")
                 for i, p in enumerate(prefixes)])

    for i, p in enumerate(prefixes):
        d = d.withColumn(f"_l{i}", _AGG[p.kind](p.expr).over(_frame(w, p)))

    if keys:
        joined = d.join(carry, on=part, how="left")
    else:
        # At most max_blocks rows: a proven bound, so broadcasting is safe.
        joined = d.join(F.broadcast(carry), on=[BLOCK], how="left")

    out = joined
    for i, p in enumerate(prefixes):
        out = out.withColumn(p.name, _combine(p.kind, F.col(f"_l{i}"), F.col(f"_c{i}")))
    drop = [f"_l{i}" for i in range(len(prefixes))] + [f"_c{i}" for i in range(len(prefixes))]
    if not keep_blocks:
        drop += [BLOCK, KEY, HOT]
    return out.drop(*drop)


def prior_max(df: DataFrame, value: Column | str, out: str, order_col: str = "seq",
              keys: Sequence[str] = (), **kw) -> DataFrame:
    """Highest ``value`` among rows with a smaller ``order_col`` (null if none)."""
    v = F.col(value) if isinstance(value, str) else value
    return ordered_prefix(df, order_col, [Prefix(out, "max", v, inclusive=False)], keys, **kw)
