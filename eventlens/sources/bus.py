"""Message-bus adapters: the feed's topics as a stream, and exporting rows as
comma-separated messages.

Both use Spark's Kafka connector, which must be on the classpath
(``spark-sql-kafka``). The record shaping is plain DataFrame code, so it can
be tested without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_feed_messages(records: DataFrame) -> DataFrame:
    """Kafka records (``topic, partition, offset, timestamp, value``) in the
    shape of ``feed_messages``, so the feed parsers apply unchanged."""
    return records.select("topic", F.col("partition").alias("kafka_partition"),
                          F.col("offset").alias("kafka_offset"),
                          F.col("timestamp").alias("ingest_ts"),
                          F.col("value").cast("string").alias("value"))


def read_feed(spark: SparkSession, servers: str, topics: list[str],
              starting_offsets: str = "latest") -> DataFrame:
    """Stream the given topics; offsets are tracked in the query checkpoint,
    so a restarted query resumes after the last committed batch."""
    records = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
               .option("subscribe", ",".join(topics))
               .option("startingOffsets", starting_offsets).load())
    return as_feed_messages(records)


def as_messages(values: DataFrame, value_col: str = "value") -> DataFrame:
    """Unkeyed message records: a NULL key and the text value."""
    return values.select(F.lit(None).cast("binary").alias("key"),
                         F.col(value_col).cast("string").alias("value"))


def publish(values: DataFrame, servers: str, topic: str) -> None:
    """Send every row of ``values`` as an unkeyed message to ``topic``.

    The Kafka sink delivers at least once: a retried task may send a message
    again but never drops one, and the consumers' redelivery handling
    (de-duplication by identity) absorbs the repeats.
    """
    (as_messages(values).write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
