"""Raw text log files, one record per line.

Web-server logs and exported CSV logs land as text files; each line keeps
the name of the file it came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path``: ``file_name, line``."""
    return spark.read.text(path).select(F.input_file_name().alias("file_name"),
                                        F.col("value").alias("line"))


def read_log_files_stream(spark: SparkSession, path: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files landing under ``path`` as a stream of lines."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(F.input_file_name().alias("file_name"),
                                    F.col("value").alias("line"))


def as_messages(lines: DataFrame, topic: str) -> DataFrame:
    """Lines of a CSV log as feed messages of ``topic``, so the feed parsers
    and their quarantine apply to files as well as to the message bus.

    Files are not redelivered, so the message identity only has to be unique
    within one read: the task's partition and a per-row id.
    """
    return lines.select(F.lit(topic).alias("topic"),
                        F.spark_partition_id().alias("kafka_partition"),
                        F.monotonically_increasing_id().alias("kafka_offset"),
                        F.current_timestamp().alias("ingest_ts"), F.col("line").alias("value"))
