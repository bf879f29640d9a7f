"""Streaming sources and retry-safe sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.session import join_path
from eventlens.sources.tables import SCHEMAS


def read_log_stream(spark: SparkSession, source: str, name: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of log ``name`` landing in folder ``source``,
    with the log's declared schema (streams never infer one)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def batch_folder(path: str, batch_id: int) -> str:
    return join_path(path, f"batch={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one micro-batch's rows as their own folder. A retried batch
    rewrites the same folder, so a retry never doubles rows."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def start(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
          output_mode: str = "append", trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` handler and a checkpoint."""
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def event_time(df: DataFrame, unit: str = "s") -> DataFrame:
    """Add ``event_time`` from epoch ``ts`` (seconds, or milliseconds)."""
    t = F.timestamp_millis("ts") if unit == "ms" else F.timestamp_seconds("ts")
    return df.withColumn("event_time", t)
