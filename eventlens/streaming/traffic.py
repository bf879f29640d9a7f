"""Streaming traffic jobs over ``behavior_log`` files.

Every row, whatever its behaviour, advances the event-time watermark (the
ascending watermark of an ordered log: the latest time seen, 1 ms delay).
Page views are therefore counted with a conditional aggregate instead of a
filter, which Spark would push below the watermark. Redelivered rows are
dropped per window and ``seq``: a late row still counts in every window that is
open when it arrives, and the state of a window goes when it closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.columns import is_page_view, visitor_slot
from eventlens.operators.ranking import top_n
from eventlens.operators.scan import SUM, ordered_scan, seq_block
from eventlens.sources.sinks import upsert_partitions
from eventlens.streaming.io import batch_folder, event_time, read_log_stream, start, write_batch

ASCENDING = "1 millisecond"


def behaviour_stream(spark: SparkSession, source: str, max_files: int | None = None,
                     size: str = "1 hour", slide: str | None = None) -> DataFrame:
    """Distinct behaviour rows of each ``window``, with the watermark set."""
    rows = event_time(read_log_stream(spark, source, "behavior_log", max_files))
    return (rows.withWatermark("event_time", ASCENDING)
            .withColumn("window", F.window("event_time", size, slide))
            .dropDuplicates(["window", "seq"]))


def start_hot_items_job(spark: SparkSession, source: str, out: str, checkpoint: str, n: int = 3,
                        size: str = "1 hour", slide: str = "5 minutes",
                        max_files: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Write the top ``n`` items of each sliding window once it closes.

    Append mode emits every item count of a window in the micro-batch that
    closes it, so ranking inside the batch sees the whole window.
    """
    rows = behaviour_stream(spark, source, max_files, size, slide)
    counts = (rows.groupBy("window", "item_id")
              .agg(F.count(F.when(is_page_view("behavior"), 1)).alias("cnt")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        views = batch.where(F.col("cnt") > 0).select(F.col("window.end").alias("window_end"),
                                                    "item_id", "cnt")
        ranked = top_n(views, ["window_end"], [F.col("cnt").desc(), F.col("item_id").asc()], n)
        write_batch(ranked.select("window_end", F.col("rank").cast("int"), "item_id", "cnt"),
                    out, batch_id)

    return start(counts, checkpoint, publish, "append", trigger, "hot_items")


def start_page_view_job(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append each closed hour's page views."""
    rows = behaviour_stream(spark, source, max_files)
    hourly = (rows.groupBy("window")
              .agg(F.count(F.when(is_page_view("behavior"), 1)).alias("pv")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("pv") > 0).select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            "pv"), out, batch_id)

    return start(hourly, checkpoint, publish, "append", trigger, "page_views")


def start_unique_visitor_job(spark: SparkSession, source: str, out: str, checkpoint: str,
                             max_files: int | None = None,
                             trigger: dict | None = None) -> StreamingQuery:
    """Append each closed hour's distinct viewers.

    Two chained aggregates: one row per hour and user, then a count per
    hour. The state is one entry per user and open hour, never a user list.
    """
    rows = behaviour_stream(spark, source, max_files)
    per_user = (rows.groupBy("window", "user_id")
                .agg(F.count(F.when(is_page_view("behavior"), 1)).alias("views")))
    hourly = (per_user.groupBy("window")
              .agg(F.count(F.when(F.col("views") > 0, 1)).alias("uv")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("uv") > 0).select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            "uv"), out, batch_id)

    return start(hourly, checkpoint, publish, "append", trigger, "unique_visitors")


def start_bitmap_visitor_job(spark: SparkSession, source: str, out: str, checkpoint: str,
                             max_files: int | None = None,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keep the latest count of distinct visitor slots per hour in a table.

    Each slot is kept once per hour (state: one entry per hour and slot, the
    bitmap's content), and the running count is emitted in update mode. Each
    micro-batch replaces the partitions of the hours it changed, so the table
    holds the latest count and a retried batch writes the same rows again.
    """
    rows = behaviour_stream(spark, source, max_files)
    slots = (rows.select("window",
                         F.when(is_page_view("behavior"), visitor_slot("user_id")).alias("slot"))
             .dropDuplicates(["window", "slot"]))
    counts = slots.groupBy("window").agg(F.count("slot").alias("uv"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        latest = batch.where(F.col("uv") > 0).select(
            F.unix_seconds(F.col("window.end")).alias("window_end_s"),
            F.col("window.end").alias("window_end"), "uv")
        upsert_partitions(latest, out, "window_end_s")

    return start(counts, checkpoint, publish, "update", trigger, "bitmap_visitors")


def start_live_visitor_count_job(spark: SparkSession, source: str, out: str, hourly_out: str, checkpoint: str,
                                 max_files: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Write the hour's visitor count anew for every page view, in arrival order.

    The state knows each visitor slot of the open hours, so every micro-batch learns which
    slots are new in it. Their first views are added up in arrival order on top of the count
    that the batch before left. ``hourly_out`` holds the latest count of each hour; the counts
    of open hours also go from batch to batch beside ``out``, so a retried batch starts from
    the same numbers.
    """
    rows = behaviour_stream(spark, source, max_files).select(
        "seq", "window", F.when(is_page_view("behavior"), visitor_slot("user_id")).alias("slot"))
    new = rows.dropDuplicates(["window", "slot"]).select(F.lit(None).cast("long").alias("seq"), "window", "slot")
    carried = out.rstrip("/") + "_open_hours"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = (batch.where(F.col("slot").isNotNull())
                 .select("seq", F.unix_seconds("window.end").alias("hour"), "slot").persist())
        views = batch.where(F.col("seq").isNotNull())
        first = (views.join(batch.where(F.col("seq").isNull()).select("hour", "slot"), ["hour", "slot"])
                 .groupBy("hour", "slot").agg(F.min("seq").alias("seq")).select("seq", F.lit(1).alias("first")))
        counted = ordered_scan(views.join(first, "seq", "left"), ["hour"], ["seq"], seq_block("seq"),
                               [("added", SUM, F.coalesce("first", F.lit(0)))], inclusive=True)
        before = batch.sparkSession.createDataFrame([], "hour long, uv long")
        if batch_id:
            before = batch.sparkSession.read.schema(before.schema).parquet(batch_folder(carried, batch_id - 1))
        totals = counted.join(before, "hour", "left").withColumn("uv", F.col("added") + F.coalesce("uv", F.lit(0)))
        write_batch(totals.select("seq", F.timestamp_seconds("hour").alias("window_end"), "uv"), out, batch_id)
        latest = (batch.sparkSession.read.parquet(batch_folder(out, batch_id))
                  .groupBy(F.unix_seconds("window_end").alias("hour")).agg(F.max("uv").alias("uv")))
        upsert_partitions(latest.select(F.col("hour").alias("window_end_s"), F.timestamp_seconds("hour").alias("window_end"), "uv"),
                          hourly_out, "window_end_s")
        hours = before.unionByName(latest).groupBy("hour").agg(F.max("uv").alias("uv"))
        newest = hours.agg(F.max("hour")).first()[0]
        # An hour closes when the next one has begun; one more is kept.
        write_batch(hours.where(F.col("hour") >= F.lit(newest) - 7200), carried, batch_id)
        batch.unpersist()

    return start(rows.unionByName(new), checkpoint, publish, "append", trigger, "live_visitors")
