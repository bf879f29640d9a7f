"""Event-time window counting.

Sliding windows are counted from pane counts, not by copying every event into
each window it belongs to. Every event falls in one pane of width ``slide``;
its windows are the ``size / slide`` ones whose end lies in
``(t, t + size]``. A group of events with the same key and the same first and
last window end adds its count at the first end and removes it after the
last. A running sum over those change points, per key and in end order, gives
the count of every window, and each stretch of equal counts is expanded into
its window rows. Work is proportional to the output, whatever the
size-to-slide ratio (720 windows per event for one hour sliding by 5 s).
The running sums are taken per key and per bucket of window ends, so a key
with a long history, or a count without keys, is still split over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_div
from eventlens.session import spread, tasks_for


def _bucket_size(size: int, slide: int, ends_per_bucket: int | None) -> int:
    return max(2 * (size // slide), ends_per_bucket or 4096)


def _change_points(df: DataFrame, keys: list[str], time_col: str, size: int, slide: int,
                   counted_after: Column | None, ends_per_bucket: int | None,
                   weight: str | None = None, rows: int = 0) -> DataFrame:
    """``keys``, ``_bucket``, window end ``_e`` and by how much (``_d``) the
    count of that window differs from the one before it in the bucket."""
    if size <= 0 or slide <= 0 or size % slide:
        raise ValueError("size must be a positive multiple of slide")
    k = size // slide
    # Window ends are cut into buckets of ``bucket`` slides; every scan below
    # runs per key and bucket, so no partition grows with the time span.
    bucket = _bucket_size(size, slide, ends_per_bucket)
    pane = floor_div(time_col, slide)
    first = pane + F.lit(1)
    if counted_after is not None:
        first = F.greatest(first, floor_div(counted_after, slide) + F.lit(1))
    last = pane + F.lit(k)
    weights = [F.col(weight).alias("_weight")] if weight else []
    counted = (df.select(*keys, *weights, first.alias("_first"), last.alias("_last"))
               .where(F.col("_first") <= F.col("_last")))
    spans = (spread(counted, rows, *keys, "_first", "_last")
             .groupBy(*keys, "_first", "_last")
             .agg((F.sum("_weight") if weight else F.count("*")).alias("count")))
    # A span covers fewer than ``bucket`` ends, so it touches one or two buckets.
    pieces = (spans.select(*keys, "_first", "_last", "count",
                           F.explode(F.sequence(floor_div("_first", bucket),
                                                floor_div("_last", bucket))).alias("_bucket"))
              .select(*keys, "_bucket", "count",
                      F.greatest(F.col("_first"), F.col("_bucket") * bucket).alias("_first"),
                      F.least(F.col("_last"), F.col("_bucket") * bucket + (bucket - 1))
                      .alias("_last")))
    # One shuffle of the (already aggregated) pieces by key and bucket serves
    # both the change-point aggregate and the running sum below.
    # A task's windows may all be sorted later; twelve times as many as rows are usual.
    pieces = pieces.repartition(*tasks_for(df.sparkSession, rows * k // 12), *keys, "_bucket")
    # Each piece adds its count at its first end and removes it after its last.
    change = F.explode(F.array(
        F.struct(F.col("_first").alias("_e"), F.col("count").alias("_d")),
        F.struct((F.col("_last") + 1).alias("_e"), (-F.col("count")).alias("_d"))))
    return (pieces.select(*keys, "_bucket", change.alias("_c"))
            .groupBy(*keys, "_bucket", F.col("_c._e").alias("_e"))
            .agg(F.sum("_c._d").alias("_d")))


def sliding_counts(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size: int,
    slide: int,
    counted_after: Column | None = None,
    count_col: str = "cnt",
    ends_per_bucket: int | None = None,
    weight: str | None = None,
    rows: int = 0,
) -> DataFrame:
    """Count rows per key and window ``[end - size, end)``, ``end`` a multiple
    of ``slide``, on the integer event time ``time_col`` (any unit; ``size``
    and ``slide`` in the same unit).

    ``counted_after``, when given, is a per-row bound: the row counts only in
    windows whose end is greater than it (a watermark a streaming job had
    already passed when the row arrived). NULL means no bound.

    Returns ``keys``, ``end_idx`` (window end divided by ``slide``) and the
    count; windows with no counted row give no row. ``ends_per_bucket``
    (at least twice ``size / slide``; default 4096 or that) bounds how many
    window ends one scan partition covers. Each row counts once, or as often
    as its column ``weight`` says. ``rows``, about how many rows ``df`` has,
    sets the number of tasks of a large count, so that none outgrows its memory.
    """
    keys = list(keys)
    points = _change_points(df, keys, time_col, size, slide, counted_after, ends_per_bucket, weight, rows)
    w = Window.partitionBy(*keys, "_bucket").orderBy("_e")
    runs = points.select(
        *keys, "_e",
        F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_n"),
        F.lead("_e").over(w).alias("_next"),
    ).where(F.col("_n") > 0)
    return runs.select(
        *keys,
        F.explode(F.sequence(F.col("_e"), F.col("_next") - 1)).alias("end_idx"),
        F.col("_n").alias(count_col),
    )


def counts_in_windows(df: DataFrame, windows: DataFrame, keys: Sequence[str], time_col: str,
                      size: int, slide: int, counted_after: Column | None = None,
                      count_col: str = "cnt", ends_per_bucket: int | None = None) -> DataFrame:
    """The rows of ``windows`` (``keys``, ``end_idx`` and any other columns)
    with the count that ``sliding_counts`` gives their window, 0 if none.

    The running sum is read at the asked windows only. No other window is
    made, so this costs one row per change of a count however many windows
    overlap, and nothing is joined.
    """
    keys = list(keys)
    points = _change_points(df, keys, time_col, size, slide, counted_after, ends_per_bucket)
    bucket = floor_div("end_idx", _bucket_size(size, slide, ends_per_bucket))
    asked = windows.select("*", bucket.alias("_bucket"), F.col("end_idx").alias("_e"), F.lit(True).alias("_asked"))
    # By range, so that a window's own change counts wherever it is sorted.
    w = (Window.partitionBy(*keys, "_bucket").orderBy("_e")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (asked.unionByName(points, allowMissingColumns=True)
            .withColumn(count_col, F.coalesce(F.sum("_d").over(w), F.lit(0)))
            .where("_asked").select(*windows.columns, count_col))


def tumbling_index(time_col: str | Column, size: int) -> Column:
    """Index of the tumbling window ``[i * size, (i + 1) * size)`` of a time."""
    return floor_div(time_col, size)
