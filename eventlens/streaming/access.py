"""Streaming URL rankings from raw access-log files.

Lines are parsed with the declared layout; unparsable lines go, raw, to a
quarantine table (``start_access_log_quarantine_job``). Valid requests are
counted per URL in 10-minute windows sliding by 5 s with a watermark of
10 s delay plus 60 s allowed lateness, in update mode: a late line within
the lateness updates its windows' counts, and each update re-ranks the
windows it touched.

Counts and rankings are append-only version tables; the current ranking of a
window is its latest version. The count versions are the stream of revisions.
They lie by the hour of their window and by micro-batch, so re-ranking reads
the hours that a batch touched, however long the job has run. Once an hour has
many versions, their latest counts are also stored together, in the folder of
the counts with ``_merged`` after its name, and re-ranking reads only those and
what came later. The versions stay; those of merged batches may be deleted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.ranking import top_n
from eventlens.session import folders_in, join_path
from eventlens.sources.access_log import parse_lines
from eventlens.sources.sinks import upsert_partitions
from eventlens.streaming.io import read_log_stream, start, write_batch


def start_access_log_quarantine_job(spark: SparkSession, source: str, out: str, checkpoint: str,
                                    max_files: int | None = None,
                                    trigger: dict | None = None) -> StreamingQuery:
    """Append every unparsable line, unchanged, with its reason."""
    parsed = parse_lines(read_log_stream(spark, source, "access_log_lines", max_files))
    bad = parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line", "reason")
    return start(bad, checkpoint, lambda b, i: write_batch(b.dropDuplicates(["line_id"]), out, i),
                 "append", trigger, "access_log_quarantine")


def latest_versions(versions: DataFrame, keys: list[str]) -> DataFrame:
    """The newest version of each ``keys`` in rows of a version table."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return versions.withColumn("_v", F.row_number().over(w)).where("_v = 1").drop("_v")


class CountVersions:
    """The version table of URL counts in ``path``, with its merged counts beside it.

    A batch trusts only what earlier batches wrote, which is complete since
    they have finished. Whatever an interrupted batch left is written again when
    the batch is retried.
    """

    def __init__(self, spark: SparkSession, path: str, merge_after: int):
        self.spark, self.path, self.merge_after = spark, path, merge_after
        self.merged = path.rstrip("/") + "_merged"

    def _batches(self, path: str, hour: int) -> list[int]:
        names = folders_in(self.spark, join_path(path, f"hour={hour}"))
        return [int(n.removeprefix("batch=")) for n in names if n.startswith("batch=")]

    def parts(self, hour: int, batch_id: int) -> tuple[list[int], list[int]]:
        """The newest merged batch before ``batch_id``, if any, and the batches since then."""
        base = max((b for b in self._batches(self.merged, hour) if b < batch_id), default=-1)
        return [base] * (base >= 0), sorted(b for b in self._batches(self.path, hour) if base < b <= batch_id)

    def add(self, updates: DataFrame, hours: list[int], batch_id: int) -> DataFrame:
        """Store the counts of a batch; gives the current counts of the ``hours`` it touched."""
        upsert_partitions(updates, self.path, "hour", "batch")
        read: dict[str, list[str]] = {self.path: [], self.merged: []}
        full = []
        for hour in hours:
            base, later = self.parts(hour, batch_id)
            for path, batches in ((self.merged, base), (self.path, later)):
                read[path] += [join_path(path, f"hour={hour}", f"batch={b}") for b in batches]
            # What a first try of this batch merged is replaced too, whatever the limit was then.
            if len(later) >= self.merge_after or batch_id in self._batches(self.merged, hour):
                full.append(hour)
        versions = reduce(DataFrame.unionByName, (
            self.spark.read.schema(updates.schema).option("basePath", path).parquet(*paths) for path, paths in read.items() if paths))
        current = latest_versions(versions, ["window_end_s", "url"])
        if full:
            upsert_partitions(current.where(F.col("hour").isin(full)).withColumn("batch", F.lit(batch_id)), self.merged, "hour", "batch")
        return current


def start_hot_urls_job(spark: SparkSession, source: str, counts_out: str, rankings_out: str,
                       checkpoint: str, n: int = 5, delay: int = 10, lateness: int = 60,
                       max_files: int | None = None, trigger: dict | None = None,
                       merge_after: int = 50) -> StreamingQuery:
    """Count requests per URL and window, and keep each window's top ``n``
    up to date as counts change, late lines included. Counts of an hour are
    merged after ``merge_after`` batches."""
    table = CountVersions(spark, counts_out, merge_after)
    parsed = parse_lines(read_log_stream(spark, source, "access_log_lines", max_files))
    valid = (parsed.where(F.col("reason").isNull())
             .withColumn("event_time", F.timestamp_seconds("t"))
             .withWatermark("event_time", f"{delay + lateness} seconds")
             .withColumn("window", F.window("event_time", "10 minutes", "5 seconds"))
             # Per window: a late line still counts in those of its windows that are open.
             .dropDuplicates(["window", "line_id"]))
    counts = valid.groupBy("window", "url").count()

    def publish(batch: DataFrame, batch_id: int) -> None:
        end = F.unix_seconds(F.col("window.end"))
        updates = batch.select(end.alias("window_end_s"), "url", F.col("count").alias("cnt"),
                               F.floor(end / 3600).alias("hour"), F.lit(batch_id).alias("batch")).persist()
        hours = [r.hour for r in updates.select("hour").distinct().collect()]
        if hours:
            rank(table.add(updates, hours, batch_id), updates.select("window_end_s").distinct(), batch_id)
        updates.unpersist()

    def rank(current: DataFrame, touched: DataFrame, batch_id: int) -> None:
        ranked = top_n(current.join(touched, "window_end_s"), ["window_end_s"], [F.col("cnt").desc(), F.col("url").asc()], n)
        write_batch(ranked.select(F.timestamp_seconds("window_end_s").alias("window_end"),
                                  F.col("rank").cast("int"), "url", "cnt"), rankings_out, batch_id)

    return start(counts, checkpoint, publish, "update", trigger, "hot_urls")


def final_rankings(spark: SparkSession, rankings_out: str) -> DataFrame:
    """The latest ranking of every window from the rankings version table."""
    versions = spark.read.parquet(rankings_out)
    newest = versions.groupBy("window_end").agg(F.max("batch").alias("batch"))
    return versions.join(newest, ["window_end", "batch"]).drop("batch")
