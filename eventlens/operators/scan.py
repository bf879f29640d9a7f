"""Ordered scans (running max, running sum, last value so far) that never put
one key's whole history into one task.

A plain ``Window.partitionBy(key).orderBy(order)`` sorts every row of a key in
a single task; with a key holding a third of the data that task holds a third
of the data. Here each key's sequence is cut into blocks by a column that
grows with the order (for example ``seq >> 16`` or ``ts div 60``). Each block
is scanned on its own; a small per-block summary is scanned by key to give
every block the value of all blocks before it, and the two are combined. The
summary has one row per key and block, so it is scanned the same way once more
when it could itself be large (``levels``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX, SUM, LAST = "max", "sum", "last"


def _window_fn(kind: str, c: Column) -> Column:
    if kind == MAX:
        return F.max(c)
    if kind == SUM:
        return F.sum(c)
    if kind == LAST:
        return F.last(c, ignorenulls=True)
    raise ValueError(kind)


def _combine(kind: str, before: Column, local: Column) -> Column:
    if kind == MAX:
        return F.greatest(before, local)
    if kind == SUM:
        return F.coalesce(before, F.lit(0)) + F.coalesce(local, F.lit(0))
    return F.coalesce(local, before)


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    aggs: Sequence[tuple[str, str, Column]],
    inclusive: bool = False,
    levels: int = 1,
) -> DataFrame:
    """Add one column per ``(name, kind, value)`` in ``aggs``: the running
    ``max``, ``sum`` or ``last`` non-null ``value`` over the rows of the same
    ``keys`` that come before each row in ``order`` (and the row itself when
    ``inclusive``).

    ``keys`` must not be NULL. ``order`` columns must be numeric, ascending,
    and unique within a key. ``block`` must never decrease along ``order``. A
    ``max`` or ``last`` with no earlier row is NULL; a ``sum`` is 0.

    With ``levels=1`` the block summary is scanned with one window per key,
    which holds one row per block of that key (a key's time span divided by
    the block width). A scan without keys has a single summary partition, so
    it uses more levels: each level divides the rows per partition by 65536.
    """
    keys, order = list(keys), list(order)
    blk = f"_scan_blk{levels}"
    # A non-nullable block keeps the optimizer from adding a not-null filter
    # to one branch only, so both branches share the same input shuffle.
    d = df.withColumn(blk, F.coalesce(block.cast("long"), F.lit(0).cast("long")))
    end = Window.currentRow if inclusive else -1
    local_w = (Window.partitionBy(*keys, blk).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, end))
    for name, kind, value in aggs:
        d = d.withColumn(f"_loc_{name}", _window_fn(kind, value).over(local_w))

    # One summary row per key and block: its max, total, or last non-null value.
    summary_aggs = []
    for name, kind, value in aggs:
        if kind == LAST:
            s = F.max_by(value, F.when(value.isNotNull(), F.struct(*order)))
        elif kind == MAX:
            s = F.max(value)
        else:
            s = F.sum(value)
        summary_aggs.append(s.alias(f"_sum_{name}"))
    summary = d.groupBy(*keys, blk).agg(*summary_aggs)

    # Value of all earlier blocks of the key.
    before_aggs = [(f"_bef_{name}", kind, F.col(f"_sum_{name}")) for name, kind, _ in aggs]
    if levels > 1:
        before = ordered_scan(summary, keys, [blk], F.floor(F.col(blk) / F.lit(1 << 16)),
                              before_aggs, inclusive=False, levels=levels - 1)
    else:
        w = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
        before = summary
        for name, kind, value in before_aggs:
            before = before.withColumn(name, _window_fn(kind, value).over(w))
    before = before.select(*[F.col(k).alias(f"_key_{k}") for k in keys],
                           F.col(blk).alias(f"_key_{blk}"),
                           *[F.col(f"_bef_{name}") for name, _, _ in aggs])

    # Plain equality on the same columns the local window is partitioned by,
    # so the join can keep that partitioning instead of shuffling the rows.
    cond = ([F.col(k) == F.col(f"_key_{k}") for k in keys]
            + [F.col(blk) == F.col(f"_key_{blk}")])
    out = d.join(before, cond, "inner")
    for name, kind, _ in aggs:
        out = out.withColumn(name, _combine(kind, F.col(f"_bef_{name}"), F.col(f"_loc_{name}")))
    drop = [blk, f"_key_{blk}", *[f"_key_{k}" for k in keys]]
    for name, _, _ in aggs:
        drop += [f"_loc_{name}", f"_bef_{name}"]
    return out.drop(*drop)


def seq_block(order_col: str = "seq", shift: int = 16) -> Column:
    """Blocks of ``2**shift`` consecutive arrival numbers."""
    return F.shiftright(F.col(order_col), shift)


def time_block(ts_col: str = "ts", width: int = 60) -> Column:
    """Blocks of ``width`` seconds of event time."""
    return F.floor(F.col(ts_col) / F.lit(width))


def prior_max(df: DataFrame, value: str, order: str = "seq", name: str = "prior_max",
              shift: int = 16) -> DataFrame:
    """For each row, the greatest ``value`` among all rows with a lower ``order``
    (NULL for the first row).

    This is the high-water mark a streaming job has seen when a row arrives in
    ``order``; a row is late when it falls behind it. The scan is global but
    blocked, so no task holds more than one block of rows; two summary levels
    keep every partition under 65536 rows up to about 2.8e14 input rows.
    """
    return ordered_scan(df, [], [order], seq_block(order, shift),
                        [(name, MAX, F.col(value))], inclusive=False, levels=2)


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column,
                 columns: Sequence[str], prefix: str = "prev_", levels: int = 1) -> DataFrame:
    """Add ``prev_<c>`` for each of ``columns``: the value on the directly
    preceding row of the same ``keys`` in ``order`` (NULL on the first row).
    Use ``levels=2`` when one key may span a very large number of blocks."""
    packed = F.struct(*[F.col(c) for c in columns])
    out = ordered_scan(df, keys, order, block, [("_prev", LAST, packed)], inclusive=False,
                       levels=levels)
    return out.select("*", *[F.col("_prev").getField(c).alias(prefix + c) for c in columns]) \
              .drop("_prev")
