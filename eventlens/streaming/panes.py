"""Live sliding windows from panes.

An hour sliding by five seconds has 720 windows over every event. Here each event is counted
once, in the pane of one slide that it falls into, and a window's count is the sum of its panes
when it closes. The panes of open windows go from one micro-batch to the next as a small table,
one row per key and pane; a retried batch starts from the same panes and writes the same rows.

A window closes when an event at or after its end, or a given delay later, has been seen. Events that come late still
count in every window that is open when their micro-batch begins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_div
from eventlens.operators.windows import sliding_counts
from eventlens.streaming.io import batch_folder, write_batch


def once_while_open(rows: DataFrame, size: int, delay: int = 0, identity: Sequence[str] = ("seq",)) -> DataFrame:
    """Stream ``rows`` with an ``event_time``, without copies (equal ``identity``). An event is
    too late once all its sliding windows of ``size`` seconds have closed, which they do ``delay``
    seconds after their end. The state holds one row per event until then."""
    # Of the two long windows over an event, the later one outlasts its sliding windows.
    later = F.unix_micros("window.start") > F.unix_micros("event_time") - size * 1_000_000
    return (rows.withWatermark("event_time", f"{1000 * delay + 1} milliseconds")
            .withColumn("window", F.window("event_time", f"{2 * size} seconds", f"{size} seconds"))
            .where(later).dropDuplicates(["window", *identity]).drop("event_time", "window"))


def closed_windows(batch: DataFrame, batch_id: int, panes: str, keys: Sequence[str], time: str, size: int, slide: int,
                   counts: Column, delay: int = 0) -> DataFrame:
    """The windows that micro-batch ``batch`` closes, with ``keys``, ``end_idx`` (the end divided
    by ``slide``) and ``cnt``, the rows that meet ``counts``. All rows move the clock, which is
    ``delay`` behind the latest of them. ``panes`` is the folder that keeps what open windows need."""
    spark = batch.sparkSession
    new = batch.where(counts).groupBy(*keys, (floor_div(time, slide) * slide).alias("pane")).agg(F.count("*").alias("n"))
    before, old = None, new.limit(0)
    if batch_id:
        kept = spark.read.schema(new.schema).parquet(batch_folder(panes, batch_id - 1))
        # The row without a count holds the clock.
        before, old = kept.where("n is null").agg(F.max("pane")).first()[0], kept.where("n is not null")
    now = max((t for t in (before, batch.agg(F.max(time) - delay).first()[0]) if t is not None), default=None)
    every = old.unionByName(new).groupBy(*keys, "pane").agg(F.sum("n").alias("n"))
    clock = spark.range(1).select(F.lit(now).cast("long").alias("pane"))
    write_batch(every.where(F.col("pane") + size > F.lit(now)).unionByName(clock, allowMissingColumns=True), panes, batch_id)
    bound = None if before is None else F.lit(before)
    return sliding_counts(every, keys, "pane", size, slide, bound, weight="n").where(F.col("end_idx") * slide <= F.lit(now))
