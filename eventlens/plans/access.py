"""Web traffic from raw access-log lines: typed requests, the quarantine of
unparsable lines, request counts per URL over sliding windows and the most
requested URLs.

A line counts whatever its method, static files too; the URL keeps its case
and query string and URLs are ordered in binary order on ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_div, to_ts, utc_text
from eventlens.operators.ranking import ranking_report
from eventlens.operators.scan import prior_max
from eventlens.operators.windows import counts_in_windows, sliding_counts
from eventlens.plans.traffic import rank_window_counts
from eventlens.session import reuse
from eventlens.sources.access_log import rejected_lines, requests
from eventlens.sources.tables import log_rows, read_log

# The reports of this module, each a function of (spark, root).
REPORTS = (
    "ingest_access_log",
    "access_log_quarantine",
    "url_view_counts",
    "hot_urls",
    "hot_urls_report",
    "hot_urls_job",
    "hot_urls_late_revisions",
    "site_traffic_job",
)


SIZE = 600
SLIDE = 5
TOP = 5
DELAY = 10
LATENESS = 60


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, root, "access_log_lines")


def ingest_access_log(spark: SparkSession, root: str) -> DataFrame:
    """One typed request per accepted line."""
    req = requests(_lines(spark, root))
    return req.select("line_id", "ip", "user_id", to_ts("t").alias("ts"), "method", "url")


def site_traffic_job(spark: SparkSession, root: str, log_zone: str = "UTC",
                     report_zone: str = "Asia/Shanghai") -> DataFrame:
    """Requests, clients, logged-in users and URLs per calendar day of
    ``report_zone``. Times in the log are read in ``log_zone``. Lines that
    cannot be parsed are the report ``access_log_quarantine``."""
    req = requests(_lines(spark, root), ("ip", "user_id", "t", "url"), tz=log_zone)
    day = F.date_from_unix_date(floor_div(F.unix_seconds(F.from_utc_timestamp(to_ts("t"), report_zone)), 86400).cast("int"))
    return (req.groupBy(day.alias("day"))
            .agg(F.count("*").alias("requests"), F.count_distinct("ip").alias("clients"),
                 F.count_distinct(F.when(F.col("user_id") != "-", F.col("user_id"))).alias("users"),
                 F.count_distinct("url").alias("urls")))


def access_log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every line that cannot be parsed, unchanged, with the reason."""
    return rejected_lines(_lines(spark, root))


def url_view_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per URL in every 10-minute window sliding by 5 seconds."""
    counts = sliding_counts(requests(_lines(spark, root), ("t", "url")), ["url"], "t", SIZE, SLIDE,
                            rows=log_rows(spark, root, "access_log_lines"))
    end = F.col("end_idx") * SLIDE
    return counts.select(to_ts(end - SIZE).alias("window_start"), to_ts(end).alias("window_end"),
                         "url", "cnt")


def hot_urls(spark: SparkSession, root: str) -> DataFrame:
    """Backfill: the five most requested URLs per 10-minute window sliding by 5 s."""
    counts = sliding_counts(requests(_lines(spark, root), ("t", "url")), ["url"], "t", SIZE, SLIDE,
                            rows=log_rows(spark, root, "access_log_lines"))
    return rank_window_counts(counts, "url", TOP, SLIDE)


def hot_urls_report(spark: SparkSession, root: str) -> DataFrame:
    """The top five URLs of each window as one printable text block."""
    ranked = hot_urls(spark, root)
    line = F.concat(F.lit("Num"), F.col("rank").cast("string"), F.lit(":"), F.lit("URL = "),
                    F.col("url"), F.lit("访问量 = "), F.col("cnt").cast("string"))
    header = F.concat(F.lit("时间："), utc_text(F.unix_seconds("window_end")))
    return ranking_report(ranked, "window_end", "rank", header, line, "=" * 29)


def _watermarked_requests(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests with ``prior_max``: the latest request time among
    valid lines that arrived before (lower ``line_id``)."""
    return prior_max(requests(_lines(spark, root), ("t", "url")), "t", order="line_id")


def hot_urls_job(spark: SparkSession, root: str) -> DataFrame:
    """Final rankings of the streaming URL job over the log in arrival
    order: a line counts in a window while the window's end is later than the
    watermark (latest earlier time minus 10 s) minus the 60 s lateness."""
    req = _watermarked_requests(spark, root)
    counts = sliding_counts(req, ["url"], "t", SIZE, SLIDE,
                            counted_after=F.col("prior_max") - (DELAY + LATENESS),
                            rows=log_rows(spark, root, "access_log_lines"))
    return rank_window_counts(counts, "url", TOP, SLIDE)


def hot_urls_late_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The revised counts late lines cause: one row per late line and window
    it reopens, with the window's new count for that URL.

    A window is emitted once the watermark (latest earlier time minus 10 s)
    passes its end; a line arriving after that but while the window's end is
    still later than the watermark minus the 60 s lateness revises it. Once a
    window has been emitted every further line for it is such a revision, so
    the n-th revision carries the count at emission plus n. Only late lines
    expand into windows (at most 12 each), and only these windows are counted,
    from pane spans. The watermarked requests feed both branches, so they are
    materialised once.
    """
    req = reuse(_watermarked_requests(spark, root))
    wm = F.col("prior_max") - DELAY
    pane = floor_div("t", SLIDE)
    first_late = F.greatest(pane + 1, floor_div(wm - LATENESS, SLIDE) + 1)
    last_late = F.least(pane + SIZE // SLIDE, floor_div(wm, SLIDE))
    # Keep lines with a non-empty range first: sequence() counts down otherwise.
    spans = (req.where(F.col("prior_max").isNotNull())
             .select("line_id", "url", first_late.alias("_f"), last_late.alias("_l"))
             .where(F.col("_f") <= F.col("_l")))
    late = spans.select("line_id", "url",
                        F.explode(F.sequence(F.col("_f"), F.col("_l"))).alias("end_idx"))
    final = counts_in_windows(req, late, ["url"], "t", SIZE, SLIDE,
                              counted_after=F.col("prior_max") - (DELAY + LATENESS))
    # Revisions still to come are in the final count, but not in this one.
    to_come = F.row_number().over(Window.partitionBy("url", "end_idx").orderBy(F.desc("line_id"))) - 1
    return final.select(to_ts(F.col("end_idx") * SLIDE).alias("window_end"), "url",
                        F.col("line_id").alias("revised_by"), (F.col("cnt") - to_come).alias("cnt"))


_REQ = """(SELECT line_id, string_split(line, ' ') AS tok FROM (SELECT DISTINCT * FROM access_log_lines))"""


def _tok(i: int) -> str:
    return f"regexp_replace(tok[{i + 1}], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


_TIME = (f"CASE WHEN regexp_full_match({_tok(3)}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
         f"THEN epoch(try_strptime({_tok(3)}, '%d/%m/%Y:%H:%M:%S'))::BIGINT END")
_VALID = f"""(SELECT line_id, {_tok(0)} AS ip, {_tok(1)} AS user_id, {_TIME} AS t,
   {_tok(5)} AS method, {_tok(6)} AS url FROM {_REQ} WHERE len(tok) >= 7 AND {_TIME} IS NOT NULL)"""

INGEST_ACCESS_LOG_SQL = f"""
SELECT line_id, ip, user_id, make_timestamp((t) * 1000000) AS ts, method, url FROM {_VALID}
"""

ACCESS_LOG_QUARANTINE_SQL = f"""
SELECT line_id, file_name, line, CASE WHEN len(tok) < 7 THEN 'too_few_tokens' ELSE 'bad_time' END
       AS reason
FROM (SELECT *, string_split(line, ' ') AS tok FROM (SELECT DISTINCT * FROM access_log_lines))
WHERE len(tok) < 7 OR {_TIME} IS NULL
"""

URL_VIEW_COUNTS_SQL = f"""
WITH w AS (SELECT url, t // 5 + g.i AS e FROM {_VALID} CROSS JOIN range(1, 121) g(i))
SELECT make_timestamp((e * 5 - 600) * 1000000) AS window_start,
       make_timestamp(e * 5 * 1000000) AS window_end, url, count(*) AS cnt
FROM w GROUP BY ALL
"""

HOT_URLS_SQL = f"""
WITH w AS (SELECT url, t // 5 + g.i AS e FROM {_VALID} CROSS JOIN range(1, 121) g(i)),
c AS (SELECT e, url, count(*) AS cnt FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, url COLLATE "binary")
      AS rk FROM c)
SELECT make_timestamp(e * 5 * 1000000) AS window_end, rk AS rank, url, cnt FROM r WHERE rk <= 5
"""

HOT_URLS_REPORT_SQL = f"""
WITH r AS ({HOT_URLS_SQL})
SELECT window_end,
       '时间：' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10) ||
       string_agg('Num' || rank || ':' || 'URL = ' || url || '访问量 = ' || cnt, chr(10)
                  ORDER BY rank) || chr(10) || repeat('=', 29) AS report
FROM r GROUP BY window_end
"""

HOT_URLS_JOB_SQL = f"""
WITH v AS (SELECT *, max(t) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING
           AND 1 PRECEDING) AS m FROM {_VALID}),
w AS (SELECT url, t // 5 + g.i AS e FROM v CROSS JOIN range(1, 121) g(i)
      WHERE m IS NULL OR (t // 5 + g.i) * 5 > m - 70),
c AS (SELECT e, url, count(*) AS cnt FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, url COLLATE "binary")
      AS rk FROM c)
SELECT make_timestamp(e * 5 * 1000000) AS window_end, rk AS rank, url, cnt FROM r WHERE rk <= 5
"""

SITE_TRAFFIC_JOB_SQL = f"""
SELECT CAST(make_timestamp((t + 8 * 3600) * 1000000) AS DATE) AS day, count(*) AS requests, count(DISTINCT ip) AS clients,
       count(DISTINCT user_id) FILTER (WHERE user_id <> '-') AS users, count(DISTINCT url) AS urls
FROM {_VALID} GROUP BY 1
"""
