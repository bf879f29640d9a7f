"""Data-quality reports about the logs themselves."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.scan import MAX, ordered_scan, seq_block
from eventlens.sources.tables import distinct_rows, read_log

# The reports of this module, each a function of (spark, root).
REPORTS = (
    "late_row_report",
)


# Watermark delay of the job reading each log, in seconds; the marketing log
# is stamped in milliseconds.
WATERMARK_DELAY = {
    "behavior_log": 0.0,
    "ad_click_log": 0.0,
    "login_log": 5.0,
    "order_log": 0.0,
    "receipt_log": 0.0,
    "marketing_log": 0.0,
}
MILLISECOND_LOGS = {"marketing_log"}


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event log, how many rows arrive behind their job's watermark and
    by how much in seconds (0 when no row is behind); arrival order is ``seq``.
    All logs go through one scan, keyed by log. An empty log has a row too."""
    def per_log(value: Callable[[str], float]) -> Column:
        pairs = [F.lit(x) for name in WATERMARK_DELAY for x in (name, float(value(name)))]
        return F.create_map(*pairs)[F.col("table_name")]

    rows = reduce(DataFrame.unionByName, (
        distinct_rows(read_log(spark, root, name), name, "ts").select(F.lit(name).alias("table_name"), "seq", "ts")
        for name in WATERMARK_DELAY))
    scanned = ordered_scan(rows, ["table_name"], ["seq"], seq_block(), [("prior_max", MAX, F.col("ts"))], levels=2)
    # Whole units are subtracted before they become seconds, which keeps the result exact.
    lateness = (F.col("prior_max") - F.col("ts")) / per_log(lambda name: 1000 if name in MILLISECOND_LOGS else 1)
    counts = scanned.groupBy("table_name").agg(
        F.count("*").alias("rows"),
        F.count(F.when(lateness > per_log(WATERMARK_DELAY.get), 1)).alias("late_rows"),
        F.max(F.when(lateness > 0, lateness)).alias("max_late_s"))
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, WATERMARK_DELAY))).alias("table_name"))
    return names.join(counts, "table_name", "left").na.fill(0)


LATE_ROW_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS rows, count(*) FILTER (WHERE (m - t) / {unit} > {delay})
      AS late_rows, coalesce(max(m - t) FILTER (WHERE m - t > 0), 0) / {unit} AS max_late_s
    FROM (SELECT t, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
          FROM (SELECT DISTINCT seq, ts AS t FROM {name}))"""
    for name, delay in WATERMARK_DELAY.items()
    for unit in ("1000::DOUBLE" if name in MILLISECOND_LOGS else "1::DOUBLE",))
