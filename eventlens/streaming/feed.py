"""Streaming ingestion of the raw message feed.

``start_feed_ingest_job`` splits each micro-batch by topic, writes every
topic's accepted events to its own typed table and the rejected messages to
the quarantine table. Redelivered messages (same topic, partition and
offset) are dropped for a day after the first arrived. No message is late: one
ingested long ago is written like any other.

``start_hot_items_from_feed_job`` ranks the most viewed items per sliding
hour straight from the ``user_behavior`` topic; run ``start_feed_quarantine_job``
beside it to keep the messages that it can't parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.plans.traffic import FIVE_MIN, HOUR, rank_window_counts
from eventlens.session import join_path
from eventlens.sources import feed as feed_parser
from eventlens.streaming.io import event_time, read_log_stream, start, write_batch
from eventlens.streaming.panes import closed_windows, once_while_open

IDENTITY = ["topic", "kafka_partition", "kafka_offset"]


def feed_stream(spark: SparkSession, source: str, redelivery_window: str = "1 day",
                max_files: int | None = None) -> DataFrame:
    """Distinct feed messages as a stream.

    The watermark runs on the time of the micro-batch, which no message can be
    behind; on ``ingest_ts`` it would drop those of a backlog.
    """
    msgs = read_log_stream(spark, source, "feed_messages", max_files)
    return (msgs.withColumn("_arrived", F.current_timestamp())
            .withWatermark("_arrived", redelivery_window)
            .dropDuplicatesWithinWatermark(IDENTITY).drop("_arrived"))


def start_feed_ingest_job(spark: SparkSession, source: str, out: str, checkpoint: str,
                          max_files: int | None = None,
                          trigger: dict | None = None) -> StreamingQuery:
    """Write ``out/<topic>`` typed tables and ``out/quarantine`` from feed
    files landing in ``source``."""
    return ingest_feed_stream(feed_stream(spark, source, max_files=max_files), out, checkpoint,
                              trigger)


def ingest_feed_stream(msgs: DataFrame, out: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Split a stream of feed messages (from files, or from the bus through
    ``sources.bus.read_feed``) into typed topic tables and the quarantine."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for topic in feed_parser.TOPICS:
            write_batch(feed_parser.accepted(batch, topic), join_path(out, topic), batch_id)
        write_batch(feed_parser.rejected(batch), join_path(out, "quarantine"), batch_id)
        batch.unpersist()

    return start(msgs, checkpoint, publish, "append", trigger, "feed_ingest")


def start_feed_quarantine_job(spark: SparkSession, source: str, out: str, checkpoint: str,
                              max_files: int | None = None,
                              trigger: dict | None = None) -> StreamingQuery:
    """Write only the messages that their topic's parser rejects, raw, with the reason."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(feed_parser.rejected(batch), out, batch_id)

    return start(feed_stream(spark, source, max_files=max_files), checkpoint, publish, "append",
                 trigger, "feed_quarantine")


def start_hot_items_from_feed_job(spark: SparkSession, source: str, out: str, checkpoint: str,
                                  n: int = 3, delay: int = 3600, max_files: int | None = None,
                                  trigger: dict | None = None) -> StreamingQuery:
    """Rank the top ``n`` items of each closed sliding hour from feed files."""
    msgs = read_log_stream(spark, source, "feed_messages", max_files)
    return hot_items_from_feed_stream(msgs, out, checkpoint, n, delay, trigger)


def hot_items_from_feed_stream(msgs: DataFrame, out: str, checkpoint: str, n: int = 3, delay: int = 3600,
                               trigger: dict | None = None) -> StreamingQuery:
    """Rank the top ``n`` items per sliding hour from a stream of feed messages. A window's
    ranking waits ``delay`` seconds for late views, and a view counts in every window that is
    still waiting, however late it is. Offsets (of files or of the bus) are committed in the
    checkpoint."""
    views_topic = msgs.where(F.col("topic") == "user_behavior")
    parsed = feed_parser.parse_topic(views_topic, "user_behavior").where(F.col("reason").isNull())
    views = once_while_open(event_time(parsed), HOUR, delay, ("kafka_partition", "kafka_offset"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("item_id", "behavior", "ts").persist()
        closed = closed_windows(batch, batch_id, out.rstrip("/") + "_panes", ["item_id"], "ts", HOUR, FIVE_MIN,
                                F.col("behavior") == "pv", delay)
        write_batch(rank_window_counts(closed, "item_id", n, FIVE_MIN), out, batch_id)
        batch.unpersist()

    return start(views, checkpoint, publish, "append", trigger, "hot_items_from_feed")
