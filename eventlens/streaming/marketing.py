"""Streaming app-marketing counts over ``marketing_log`` files.

One hour sliding by 10 s puts every event in 360 windows. Redelivered events
are dropped per window and ``seq``: a late event still counts in every window
that is open when it arrives. The price is 360 small state rows per event,
each of which goes when its window closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.columns import to_ts
from eventlens.plans.marketing import TOTAL_BEHAVIOR, TOTAL_CHANNEL, UNINSTALL
from eventlens.streaming.io import event_time, read_log_stream, start, write_batch
from eventlens.streaming.panes import closed_windows, once_while_open


SIZE, SLIDE = 3600, 10  # seconds


def _start(spark: SparkSession, source: str, out: str, checkpoint: str, keys: list[str], labels: list, max_files: int | None,
           trigger: dict | None, name: str) -> StreamingQuery:
    rows = once_while_open(event_time(read_log_stream(spark, source, "marketing_log", max_files), unit="ms"), SIZE)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        closed = closed_windows(batch, batch_id, out.rstrip("/") + "_panes", keys, "ts", SIZE * 1000, SLIDE * 1000,
                                F.col("behavior") != UNINSTALL)
        end = F.col("end_idx") * SLIDE
        write_batch(closed.select(to_ts(end - SIZE).alias("window_start"), to_ts(end).alias("window_end"), *labels, "cnt"), out, batch_id)
        batch.unpersist()

    return start(rows, checkpoint, publish, "append", trigger, name)


def start_marketing_by_channel_job(spark: SparkSession, source: str, out: str, checkpoint: str,
                                   max_files: int | None = None,
                                   trigger: dict | None = None) -> StreamingQuery:
    """Append closed hour windows of non-uninstall events per channel and behaviour."""
    keys = ["channel", "behavior"]
    return _start(spark, source, out, checkpoint, keys, keys, max_files, trigger, "marketing_by_channel")


def start_marketing_total_job(spark: SparkSession, source: str, out: str, checkpoint: str,
                              max_files: int | None = None,
                              trigger: dict | None = None) -> StreamingQuery:
    """Append closed hour windows of all non-uninstall events."""
    labels = [F.lit(TOTAL_CHANNEL).alias("channel"), F.lit(TOTAL_BEHAVIOR).alias("behavior")]
    return _start(spark, source, out, checkpoint, [], labels, max_files, trigger, "marketing_total")
