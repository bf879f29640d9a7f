"""Clean tables for backfills: each log once, split by the UTC day of its events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_div, utc_day
from eventlens.session import join_path
from eventlens.sources.sinks import upsert_partitions
from eventlens.sources.tables import load, read_log

# The reports of this module, each a function of (spark, root).
REPORTS = ("log_archive_job",)

LOGS = ("behavior_log", "ad_click_log", "login_log", "order_log", "receipt_log", "marketing_log")
IN_MILLIS = ("marketing_log",)


def event_day(name: str) -> Column:
    """The UTC day of an event of log ``name``, whenever it arrived."""
    return utc_day(floor_div("ts", 1000) if name in IN_MILLIS else "ts")


def write_log_archive(spark: SparkSession, root: str, out: str, logs: tuple[str, ...] = LOGS) -> None:
    """Write each log to its own table under ``out``, every event once under its day with all
    its columns. Running it again replaces the days that the logs hold."""
    for name in logs:
        upsert_partitions(load(spark, root, name).withColumn("day", event_day(name)).repartition("day", F.floor(F.col("seq") / 1_000_000)),
                          join_path(out, name), "day")


def log_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """The archive's inventory: per log and day, its events, the copies left out and the range
    of arrival numbers."""
    def days(name: str) -> DataFrame:
        events = read_log(spark, root, name).groupBy(event_day(name).alias("day"), "seq").agg(F.count("*").alias("n"))
        return events.groupBy(F.lit(name).alias("table_name"), "day").agg(
            F.count("*").alias("events"), (F.sum("n") - F.count("*")).alias("repeats"),
            F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))

    return reduce(DataFrame.unionByName, map(days, LOGS))


LOG_ARCHIVE_JOB_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, CAST(make_timestamp(ts * {1000 if name in IN_MILLIS else 1000000}) AS DATE) AS day,
       count(DISTINCT seq) AS events, count(*) - count(DISTINCT seq) AS repeats, min(seq) AS first_seq, max(seq) AS last_seq
FROM {name} GROUP BY 2
""" for name in LOGS)
