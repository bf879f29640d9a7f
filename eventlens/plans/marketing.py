"""App-promotion events: counts per channel and behaviour over sliding hours,
totals, and each channel's share of an hour.

Uninstalls (``behavior`` exactly ``UNINSTALL``) are left out; other
spellings such as ``click`` are kept as behaviours of their own, and a
missing channel is a group of its own. Times are epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_div, to_ts_millis
from eventlens.operators.scan import LAST, ordered_scan, prior_max, time_block
from eventlens.operators.windows import sliding_counts
from eventlens.sources.tables import distinct_rows, read_log

# The reports of this module, each a function of (spark, root).
REPORTS = (
    "marketing_by_channel_job",
    "marketing_total_job",
    "marketing_channel_share",
    "install_attribution",
)


HOUR_MS = 3_600_000
SLIDE_MS = 10_000
UNINSTALL, INSTALL, CLICK = "UNINSTALL", "INSTALL", "CLICK"
TOTAL_CHANNEL, TOTAL_BEHAVIOR = "app marketing", "total"


def _watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events with the latest event time seen before each one; the
    uninstalls stay in until this point because they advance the clock."""
    rows = distinct_rows(read_log(spark, root, "marketing_log"), "marketing_log",
                         "behavior", "channel", "ts")
    return prior_max(rows, "ts").where(F.col("behavior") != UNINSTALL)


def _windows(counts: DataFrame, *cols) -> DataFrame:
    end = F.col("end_idx") * SLIDE_MS
    return counts.select(to_ts_millis(end - HOUR_MS).alias("window_start"),
                         to_ts_millis(end).alias("window_end"), *cols)


def marketing_by_channel_job(spark: SparkSession, root: str) -> DataFrame:
    """Events per channel and behaviour for every hour sliding by 10 s, as the
    streaming job appends them (an event counts only in windows ending after
    the latest event time seen before it)."""
    counts = sliding_counts(_watermarked(spark, root), ["channel", "behavior"], "ts", HOUR_MS,
                            SLIDE_MS, counted_after=F.col("prior_max"))
    return _windows(counts, "channel", "behavior", "cnt")


def marketing_total_job(spark: SparkSession, root: str) -> DataFrame:
    """All non-uninstall events for every hour sliding by 10 s, labelled
    channel ``app marketing`` and behaviour ``total``."""
    counts = sliding_counts(_watermarked(spark, root), [], "ts", HOUR_MS, SLIDE_MS,
                            counted_after=F.col("prior_max"))
    return _windows(counts, F.lit(TOTAL_CHANNEL).alias("channel"),
                    F.lit(TOTAL_BEHAVIOR).alias("behavior"), "cnt")


def marketing_channel_share(spark: SparkSession, root: str) -> DataFrame:
    """Per hour and channel, kept events and their share of the hour.

    The hour total is a window over the per-channel counts, which hold one
    row per channel, so the window partition stays tiny.
    """
    rows = distinct_rows(read_log(spark, root, "marketing_log").where(
        F.col("behavior") != UNINSTALL), "marketing_log", "channel", "ts")
    start = floor_div("ts", HOUR_MS) * HOUR_MS
    counts = rows.groupBy(start.alias("_start"), "channel").agg(F.count("*").alias("cnt"))
    total = F.sum("cnt").over(Window.partitionBy("_start"))
    return counts.select(to_ts_millis("_start").alias("window_start"), "channel", "cnt",
                         total.alias("total"), (F.col("cnt") / total).alias("share"))


def install_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Every app install with the same device's last promotion click before
    it, however long ago; installs without one keep empty click columns.

    The last click is found by a blocked scan, so a device id that many
    installs share is split by time.
    """
    log = read_log(spark, root, "marketing_log").where(F.col("behavior").isin(INSTALL, CLICK))
    rows = distinct_rows(log, "marketing_log", "user_id", "behavior", "channel", "ts")
    click = F.when(F.col("behavior") == CLICK, F.struct("seq", "ts", "channel"))
    found = ordered_scan(rows, ["user_id"], ["ts", "seq"], time_block("ts", 60_000),
                         [("_click", LAST, click)])
    return found.where(F.col("behavior") == INSTALL).select(
        "seq", "user_id", to_ts_millis("ts").alias("install_ts"),
        F.col("_click.seq").alias("click_seq"), to_ts_millis("_click.ts").alias("click_ts"),
        F.col("_click.channel").alias("click_channel"))



_MKT = """(SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
   AS m FROM (SELECT DISTINCT * FROM marketing_log))"""
_MKT_WINDOWS = f"""(SELECT channel, behavior, ts // 10000 + g.i AS e FROM {_MKT}
   CROSS JOIN range(1, 361) g(i) WHERE behavior <> 'UNINSTALL'
   AND (m IS NULL OR (ts // 10000 + g.i) * 10000 > m))"""

MARKETING_BY_CHANNEL_JOB_SQL = f"""
SELECT make_timestamp((e * 10000 - 3600000) * 1000) AS window_start,
       make_timestamp(e * 10000 * 1000) AS window_end, channel, behavior, count(*) AS cnt
FROM {_MKT_WINDOWS} GROUP BY ALL
"""

MARKETING_TOTAL_JOB_SQL = f"""
SELECT make_timestamp((e * 10000 - 3600000) * 1000) AS window_start,
       make_timestamp(e * 10000 * 1000) AS window_end, 'app marketing' AS channel,
       'total' AS behavior, count(*) AS cnt
FROM {_MKT_WINDOWS} GROUP BY e
"""

MARKETING_CHANNEL_SHARE_SQL = """
WITH c AS (SELECT ts // 3600000 AS h, channel, count(*) AS cnt
           FROM (SELECT DISTINCT * FROM marketing_log) WHERE behavior <> 'UNINSTALL' GROUP BY ALL)
SELECT make_timestamp(h * 3600000 * 1000) AS window_start, channel, cnt,
       sum(cnt) OVER (PARTITION BY h) AS total, cnt / sum(cnt) OVER (PARTITION BY h) AS share
FROM c
"""

INSTALL_ATTRIBUTION_SQL = """
WITH e AS (SELECT DISTINCT * FROM marketing_log WHERE behavior IN ('INSTALL', 'CLICK')),
c AS (SELECT *, last_value(CASE WHEN behavior = 'CLICK' THEN {'seq': seq, 'ts': ts, 'channel': channel} END
                           IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY ts, seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS k FROM e)
SELECT seq, user_id, make_timestamp(ts * 1000) AS install_ts, k.seq AS click_seq,
       make_timestamp(k.ts * 1000) AS click_ts, k.channel AS click_channel
FROM c WHERE behavior = 'INSTALL'
"""
