"""Shop traffic: trending items, page views and unique visitors.

All reports read ``behavior_log``. A page view is a row whose behaviour is
``pv`` once leading and trailing blanks are removed (``PV`` is not one).
Backfills treat no row as late; the ``*_job`` reports reproduce what the
streaming jobs emit, where a row only counts in windows that were still open
when it arrived (see ``eventlens.operators.scan.prior_max``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import (floor_div, is_page_view, to_ts, utc_day, utc_text,
                                         visitor_slot)
from eventlens.operators.ranking import ranking_report, top_n
from eventlens.operators.scan import SUM, ordered_scan, prior_max, seq_block
from eventlens.operators.windows import sliding_counts
from eventlens.session import materialised, reuse, tasks_for
from eventlens.sources.sinks import upsert_partitions
from eventlens.sources.tables import distinct_rows, log_rows, read_log

# The reports of this module, each a function of (spark, root).
REPORTS = (
    "hot_items",
    "hot_items_job",
    "hot_items_report",
    "item_view_counts",
    "daily_hot_items",
    "hot_categories",
    "mean_event_time",
    "daily_unique_visitors",
    "hourly_traffic_summary",
    "approx_unique_visitors",
    "user_hash_slots",
    "running_unique_visitors",
    "page_view_job",
    "unique_visitor_job",
    "bitmap_visitor_job",
    "live_visitor_count_job",
    "rolling_visitors_job",
    "feed_publish_job",
)


HOUR = 3600
DAY = 86400
FIVE_MIN = 300


def page_views(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Distinct page-view rows of ``behavior_log`` with the given columns.

    The page-view filter runs before de-duplication: copies are identical,
    so this is exact and shrinks the shuffle to page views only.
    """
    raw = read_log(spark, root, "behavior_log")
    return distinct_rows(raw.where(is_page_view("behavior")), "behavior_log", *columns)


def with_arrival_watermark(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """All distinct behaviour rows with ``prior_max``: the latest event time
    among rows that arrived earlier (lower ``seq``)."""
    rows = distinct_rows(read_log(spark, root, "behavior_log"), "behavior_log",
                         "ts", "behavior", *columns)
    return prior_max(rows, "ts")


# ---------------------------------------------------------------- top items

def rank_window_counts(counts: DataFrame, key: str, n: int, slide: int) -> DataFrame:
    """Top ``n`` keys per window end by count, ties by key ascending."""
    ranked = top_n(counts, ["end_idx"], [F.col("cnt").desc(), F.col(key).asc()], n)
    return ranked.select(to_ts(F.col("end_idx") * slide).alias("window_end"),
                         F.col("rank").cast("int").alias("rank"), key, "cnt")


def top_items(views: DataFrame, n: int = 3, size: int = HOUR, slide: int = FIVE_MIN,
              counted_after=None, rows: int = 0) -> DataFrame:
    """Most viewed items per sliding window: ``window_end, rank, item_id, cnt``."""
    counts = sliding_counts(views, ["item_id"], "ts", size, slide, counted_after, rows=rows)
    return rank_window_counts(counts, "item_id", n, slide)


def hot_items(spark: SparkSession, root: str) -> DataFrame:
    """The three most viewed items of every hour sliding by five minutes."""
    return top_items(page_views(spark, root, "item_id", "ts"), rows=log_rows(spark, root, "behavior_log"))


def hot_items_job(spark: SparkSession, root: str) -> DataFrame:
    """What the streaming hot-items job publishes when the log is replayed in
    arrival order: a view counts only in windows that end after the latest
    event time seen before it (the ascending watermark)."""
    rows = with_arrival_watermark(spark, root, "item_id")
    views = rows.where(is_page_view("behavior"))
    return top_items(views, counted_after=F.col("prior_max"), rows=log_rows(spark, root, "behavior_log"))


def hot_items_report(spark: SparkSession, root: str) -> DataFrame:
    """The hourly top three of each five-minute step as one text block."""
    ranked = hot_items(spark, root)
    end_s = F.unix_seconds("window_end")
    line = F.concat(F.lit("Num:"), F.col("rank").cast("string"), F.lit(":"),
                    F.lit("商品ID="), F.col("item_id").cast("string"),
                    F.lit("浏览量"), F.col("cnt").cast("string"))
    header = F.concat(F.lit("时间："), utc_text(end_s))
    return ranking_report(ranked, "window_end", "rank", header, line, "=" * 34)


def item_view_counts(spark: SparkSession, root: str) -> DataFrame:
    """Page views per item in every hour window sliding by five minutes."""
    counts = sliding_counts(page_views(spark, root, "item_id", "ts"), ["item_id"], "ts",
                            HOUR, FIVE_MIN, rows=log_rows(spark, root, "behavior_log"))
    end = F.col("end_idx") * FIVE_MIN
    return counts.select(to_ts(end - HOUR).alias("window_start"), to_ts(end).alias("window_end"),
                         "item_id", "cnt")


def daily_hot_items(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten most viewed items of each UTC day."""
    views = page_views(spark, root, "item_id", "ts")
    counts = views.groupBy(utc_day("ts").alias("day"), "item_id").agg(F.count("*").alias("cnt"))
    ranked = top_n(counts, ["day"], [F.col("cnt").desc(), F.col("item_id").asc()], n)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "item_id", "cnt")


def hot_categories(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The three most viewed categories of every hour sliding by five minutes."""
    views = page_views(spark, root, "category_id", "ts").where(F.col("category_id").isNotNull())
    counts = sliding_counts(views, ["category_id"], "ts", HOUR, FIVE_MIN, rows=log_rows(spark, root, "behavior_log"))
    return rank_window_counts(counts, "category_id", n, FIVE_MIN)


def mean_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Per item and hour, the mean view time in epoch seconds, truncated to a
    whole second before widening to double.

    Offsets from the hour start are summed instead of raw epoch seconds, so
    the sum cannot overflow however many views an hour holds.
    """
    views = page_views(spark, root, "item_id", "ts")
    start = floor_div("ts", HOUR) * HOUR
    agg = (views.select("item_id", start.alias("_start"), (F.col("ts") - start).alias("_off"))
           .groupBy("_start", "item_id")
           .agg(F.sum("_off").alias("_sum"), F.count("*").alias("_n")))
    mean_off = ((F.col("_sum") - F.pmod(F.col("_sum"), F.col("_n"))) / F.col("_n")).cast("long")
    return agg.select(to_ts("_start").alias("window_start"),
                      to_ts(F.col("_start") + HOUR).alias("window_end"), "item_id",
                      (F.col("_start") + mean_off).cast("double").alias("mean_ts"))


# ------------------------------------------------------- views and visitors

def daily_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Page views and exact distinct viewers per UTC day."""
    views = page_views(spark, root, "user_id", "ts")
    return (views.groupBy(utc_day("ts").alias("day"))
            .agg(F.count("*").alias("pv"), F.count_distinct("user_id").alias("uv")))


def hourly_traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per hour: page views, exact visitors, bitmap visitors and the bitmap's
    undercount (hash collisions merge visitors, never split them).

    Views are dealt out once by hour and slot: all views of a visitor, and all
    visitors of a slot, are then in one place."""
    views = page_views(spark, root, "user_id", "ts").select(
        (floor_div("ts", HOUR) * HOUR).alias("_start"), visitor_slot("user_id").alias("_slot"), "user_id")
    tasks = tasks_for(spark, log_rows(spark, root, "behavior_log"))
    visitors = (views.repartition(*tasks, "_start", "_slot").groupBy("_start", "_slot", "user_id")
                .agg(F.count("*").alias("pv")))
    slots = visitors.groupBy("_start", "_slot").agg(F.sum("pv").alias("pv"), F.count("user_id").alias("uv"))
    hourly = slots.groupBy("_start").agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv"),
                                         F.count("_slot").alias("uv_bitmap"))
    return hourly.select(to_ts("_start").alias("window_start"), "pv", "uv", "uv_bitmap",
                         (F.col("uv") - F.col("uv_bitmap")).alias("undercount"))


def approx_unique_visitors(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct viewers per hour from a HyperLogLog sketch of fixed size.

    Repeated rows do not change a distinct count, so no de-duplication
    shuffle is needed: the sketches merge map-side.
    """
    raw = read_log(spark, root, "behavior_log").where(is_page_view("behavior"))
    start = floor_div("ts", HOUR) * HOUR
    return (raw.groupBy(start.alias("_start"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("_uv"))
            .select(to_ts("_start").alias("window_start"),
                    to_ts(F.col("_start") + HOUR).alias("window_end"),
                    F.col("_uv").cast("double").alias("uv")))


def user_hash_slots(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct shopper id with its visitor-bitmap slot."""
    users = read_log(spark, root, "behavior_log").select("user_id").distinct()
    return users.select("user_id", visitor_slot("user_id").alias("slot"))


def running_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """For every page view in arrival order, the distinct bitmap slots seen so
    far in its hour (one row per view, repeating when unchanged).

    A view is a slot's first in the hour when it has the hour's lowest
    ``seq`` for that slot (a grouped minimum, safe for a hot user). The
    running count of first views per hour is a blocked scan, so an hour with
    a huge number of views is still split across tasks.
    """
    return running_slots(page_views(spark, root, "user_id", "ts"))


def visitor_sets(views: DataFrame) -> DataFrame:
    """The visitor set of each hour: one row per ``hour`` (epoch hours) and visitor ``slot``.
    Sets merge by union, so those of late views are simply added."""
    return views.select(floor_div("ts", HOUR).alias("hour"), visitor_slot("user_id").alias("slot")).distinct()


def store_visitor_sets(views: DataFrame, path: str) -> None:
    """Add the views' visitors to the sets stored under ``path``, one folder per hour. Only the
    hours that the views touch are written, and adding the same views again changes nothing."""
    spark, new = views.sparkSession, reuse(visitor_sets(views))
    try:
        stored = spark.read.schema("slot long, hour long").parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = new.limit(0)
    # The folders that are replaced are read first, so the merged sets are made before.
    touched = stored.join(new.select("hour").distinct(), "hour", "left_semi")
    upsert_partitions(materialised(touched.unionByName(new).distinct()), path, "hour")


def visitors_over(sets: DataFrame, hours: int = 24) -> DataFrame:
    """Visitors of the last hour and of the last ``hours`` hours at each full hour, from the
    visitor sets alone.

    A slot counts at all full hours up to ``hours`` after each hour it was seen in. What a later
    sighting adds to that is a single range, so the counts follow from the ranges' ends, and no
    set is merged more than once.
    """
    seen = Window.partitionBy("slot").orderBy("hour")
    ranges = sets.select((F.greatest(F.col("hour") + 1, F.lag("hour").over(seen) + hours + 1)).alias("from"),
                         (F.col("hour") + hours + 1).alias("until"))
    changes = ranges.select(F.explode(F.array(F.struct(F.col("from").alias("end"), F.lit(1).alias("d")),
                                              F.struct(F.col("until").alias("end"), F.lit(-1).alias("d")))).alias("c")).select("c.*")
    by_hour = sets.groupBy("hour").agg(F.count("*").alias("uv_hour"))
    # Every full hour with a visitor in the time before it, also where nothing changes.
    ends = by_hour.select(F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + hours)).alias("end"), F.lit(0).alias("d"))
    deltas = changes.unionByName(ends).groupBy("end").agg(F.sum("d").alias("d"))
    totals = ordered_scan(deltas, [], ["end"], F.floor(F.col("end") / 4096), [("uv_day", SUM, F.col("d"))], inclusive=True)
    return (totals.where("uv_day > 0").join(by_hour.withColumn("end", F.col("hour") + 1), "end", "left")
            .select(to_ts(F.col("end") * HOUR).alias("window_end"), F.coalesce("uv_hour", F.lit(0)).alias("uv_hour"), "uv_day"))


def rolling_visitors_job(spark: SparkSession, root: str) -> DataFrame:
    """Every full hour, the visitors of the last hour and of the last 24."""
    return visitors_over(visitor_sets(page_views(spark, root, "user_id", "ts")))


def running_slots(views: DataFrame) -> DataFrame:
    """For each of the page ``views``, its hour's distinct slots up to it."""
    hour = floor_div("ts", HOUR)
    keyed = views.select("seq", hour.alias("hour"), visitor_slot("user_id").alias("slot"))
    firsts = keyed.groupBy("hour", "slot").agg(F.min("seq").alias("seq")) \
                  .select("seq", F.lit(1).alias("_first"))
    flagged = keyed.join(firsts, "seq", "left").select(
        "seq", "hour", F.coalesce("_first", F.lit(0)).alias("_first"))
    scanned = ordered_scan(flagged, ["hour"], ["seq"], seq_block("seq"),
                           [("uv", SUM, F.col("_first"))], inclusive=True)
    return scanned.select("seq", to_ts((F.col("hour") + 1) * HOUR).alias("window_end"),
                          F.col("uv").cast("long").alias("uv"))


def page_view_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly page views as the streaming job appends them: a view counts
    only if its hour had not closed when it arrived."""
    rows = with_arrival_watermark(spark, root)
    start = floor_div("ts", HOUR) * HOUR
    counted = rows.where(is_page_view("behavior")).where(
        F.col("prior_max").isNull() | ((start + HOUR) > F.col("prior_max")))
    return (counted.groupBy(start.alias("_start")).agg(F.count("*").alias("pv"))
            .select(to_ts("_start").alias("window_start"),
                    to_ts(F.col("_start") + HOUR).alias("window_end"), "pv"))


def live_visitor_count_job(spark: SparkSession, root: str) -> DataFrame:
    """The visitor count a live dashboard shows after every page view: as
    ``running_unique_visitors``, without views whose hour had closed when they
    arrived. An hour's last count is the one ``bitmap_visitor_job`` keeps."""
    rows = with_arrival_watermark(spark, root, "user_id")
    hour_end = (floor_div("ts", HOUR) + 1) * HOUR
    counted = rows.where(is_page_view("behavior")).where(
        F.col("prior_max").isNull() | (hour_end > F.col("prior_max")))
    return running_slots(counted.select("seq", "user_id", "ts"))


def _counted_hourly_views(spark: SparkSession, root: str) -> DataFrame:
    rows = with_arrival_watermark(spark, root, "user_id")
    start = floor_div("ts", HOUR) * HOUR
    return (rows.where(is_page_view("behavior"))
            .where(F.col("prior_max").isNull() | ((start + HOUR) > F.col("prior_max")))
            .select("user_id", start.alias("_start")))


def unique_visitor_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly distinct viewers as the streaming job appends them."""
    counted = _counted_hourly_views(spark, root)
    return (counted.groupBy("_start").agg(F.count_distinct("user_id").alias("uv"))
            .select(to_ts("_start").alias("window_start"),
                    to_ts(F.col("_start") + HOUR).alias("window_end"), "uv"))


def bitmap_visitor_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly distinct bitmap slots: the final content of the job's result
    table, which keeps the latest count per window end."""
    counted = _counted_hourly_views(spark, root)
    return (counted.groupBy("_start")
            .agg(F.count_distinct(visitor_slot("user_id")).alias("uv"))
            .select(to_ts(F.col("_start") + HOUR).alias("window_end"), "uv"))


# ------------------------------------------------------------------ export

def behavior_lines(rows: DataFrame) -> DataFrame:
    """Behaviour rows as comma-separated message values
    ``user,item,category,behavior,ts`` (a missing category is an empty field)."""
    return rows.select(F.concat_ws(
        ",", F.col("user_id").cast("string"), F.col("item_id").cast("string"),
        F.coalesce(F.col("category_id").cast("string"), F.lit("")),
        F.col("behavior"), F.col("ts").cast("string")).alias("value"))


def feed_publish_job(spark: SparkSession, root: str) -> DataFrame:
    """The message values exported for each distinct behaviour row; publish
    them with ``eventlens.sources.bus.publish``."""
    return behavior_lines(distinct_rows(read_log(spark, root, "behavior_log"), "behavior_log"))


# DuckDB statements of the same reports over the raw logs as views, used by
# the tests as an independent check.

HOT_ITEMS_SQL = """
WITH pv AS (SELECT DISTINCT seq, item_id, ts FROM behavior_log WHERE trim(behavior) = 'pv'),
w AS (SELECT item_id, ts // 300 + g.i AS e FROM pv CROSS JOIN range(1, 13) g(i)),
c AS (SELECT e, item_id, count(*) AS cnt FROM w GROUP BY ALL),
r AS (SELECT e, item_id, cnt,
             row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS rk FROM c)
SELECT make_timestamp(e * 300 * 1000000) AS window_end, rk AS rank, item_id, cnt
FROM r WHERE rk <= 3
"""

_PV = "(SELECT DISTINCT * FROM behavior_log WHERE trim(behavior) = 'pv')"
_SLOT = ("list_reduce(str_split(CAST(user_id AS VARCHAR), ''), "
         "lambda h, ch: (h * 61 + ascii(ch)) % 536870912, 0::BIGINT)")
_PRIOR_MAX = ("max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")

ITEM_VIEW_COUNTS_SQL = f"""
WITH w AS (SELECT item_id, ts // 300 + g.i AS e FROM {_PV} CROSS JOIN range(1, 13) g(i))
SELECT make_timestamp((e * 300 - 3600) * 1000000) AS window_start,
       make_timestamp(e * 300 * 1000000) AS window_end, item_id, count(*) AS cnt
FROM w GROUP BY ALL
"""

DAILY_HOT_ITEMS_SQL = f"""
WITH c AS (SELECT CAST(make_timestamp((ts) * 1000000) AS DATE) AS day, item_id, count(*) AS cnt
           FROM {_PV} GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY cnt DESC, item_id) AS rk FROM c)
SELECT day, rk AS rank, item_id, cnt FROM r WHERE rk <= 10
"""

DAILY_UNIQUE_VISITORS_SQL = f"""
SELECT CAST(make_timestamp((ts) * 1000000) AS DATE) AS day, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM {_PV} GROUP BY ALL
"""

HOURLY_TRAFFIC_SUMMARY_SQL = f"""
SELECT make_timestamp(ts // 3600 * 3600 * 1000000) AS window_start, count(*) AS pv,
       count(DISTINCT user_id) AS uv, count(DISTINCT {_SLOT}) AS uv_bitmap,
       count(DISTINCT user_id) - count(DISTINCT {_SLOT}) AS undercount
FROM {_PV} GROUP BY ALL
"""

HOT_CATEGORIES_SQL = f"""
WITH w AS (SELECT category_id, ts // 300 + g.i AS e
           FROM {_PV} CROSS JOIN range(1, 13) g(i) WHERE category_id IS NOT NULL),
c AS (SELECT e, category_id, count(*) AS cnt FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, category_id) AS rk FROM c)
SELECT make_timestamp(e * 300 * 1000000) AS window_end, rk AS rank, category_id, cnt
FROM r WHERE rk <= 3
"""

MEAN_EVENT_TIME_SQL = f"""
SELECT make_timestamp(ts // 3600 * 3600 * 1000000) AS window_start,
       make_timestamp((ts // 3600 + 1) * 3600 * 1000000) AS window_end, item_id,
       CAST(sum(CAST(ts AS HUGEINT)) // count(*) AS DOUBLE) AS mean_ts
FROM {_PV} GROUP BY ALL
"""

USER_HASH_SLOTS_SQL = f"""
SELECT DISTINCT user_id, {_SLOT} AS slot FROM behavior_log
"""

RUNNING_UNIQUE_VISITORS_SQL = f"""
SELECT seq, make_timestamp((ts // 3600 + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT {_SLOT}) OVER (PARTITION BY ts // 3600 ORDER BY seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS uv
FROM {_PV}
"""

HOT_ITEMS_REPORT_SQL = f"""
WITH r AS ({HOT_ITEMS_SQL})
SELECT window_end,
       '时间：' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10) ||
       string_agg('Num:' || rank || ':' || '商品ID=' || item_id || '浏览量' || cnt, chr(10)
                  ORDER BY rank) || chr(10) || repeat('=', 34) AS report
FROM r GROUP BY window_end
"""

_WATERMARKED = f"(SELECT *, {_PRIOR_MAX} AS m FROM (SELECT DISTINCT * FROM behavior_log))"

HOT_ITEMS_JOB_SQL = f"""
WITH w AS (SELECT item_id, ts // 300 + g.i AS e
           FROM {_WATERMARKED} CROSS JOIN range(1, 13) g(i)
           WHERE trim(behavior) = 'pv' AND (m IS NULL OR (ts // 300 + g.i) * 300 > m)),
c AS (SELECT e, item_id, count(*) AS cnt FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS rk FROM c)
SELECT make_timestamp(e * 300 * 1000000) AS window_end, rk AS rank, item_id, cnt
FROM r WHERE rk <= 3
"""

_COUNTED_HOURS = (f"(SELECT *, ts // 3600 AS h FROM {_WATERMARKED} WHERE trim(behavior) = 'pv' "
                  "AND (m IS NULL OR (ts // 3600 + 1) * 3600 > m))")

PAGE_VIEW_JOB_SQL = f"""
SELECT make_timestamp(h * 3600 * 1000000) AS window_start,
       make_timestamp((h + 1) * 3600 * 1000000) AS window_end, count(*) AS pv
FROM {_COUNTED_HOURS} GROUP BY h
"""

UNIQUE_VISITOR_JOB_SQL = f"""
SELECT make_timestamp(h * 3600 * 1000000) AS window_start,
       make_timestamp((h + 1) * 3600 * 1000000) AS window_end, count(DISTINCT user_id) AS uv
FROM {_COUNTED_HOURS} GROUP BY h
"""

BITMAP_VISITOR_JOB_SQL = f"""
SELECT make_timestamp((h + 1) * 3600 * 1000000) AS window_end, count(DISTINCT {_SLOT}) AS uv
FROM {_COUNTED_HOURS} GROUP BY h
"""

LIVE_VISITOR_COUNT_JOB_SQL = f"""
WITH r AS (SELECT *, {_PRIOR_MAX} AS m FROM (SELECT DISTINCT * FROM behavior_log))
SELECT seq, make_timestamp((ts // 3600 + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT {_SLOT}) OVER (PARTITION BY ts // 3600 ORDER BY seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS uv
FROM r WHERE trim(behavior) = 'pv' AND (m IS NULL OR (ts // 3600 + 1) * 3600 > m)
"""

FEED_PUBLISH_JOB_SQL = """
SELECT concat_ws(',', user_id, item_id, coalesce(CAST(category_id AS VARCHAR), ''), behavior, ts)
       AS value
FROM (SELECT DISTINCT * FROM behavior_log)
"""

ROLLING_VISITORS_JOB_SQL = f"""
WITH s AS (SELECT DISTINCT ts // 3600 AS h, {_SLOT} AS slot FROM behavior_log WHERE trim(behavior) = 'pv'),
e AS (SELECT DISTINCT h + g.i AS e FROM s CROSS JOIN range(1, 25) g(i))
SELECT make_timestamp(e * 3600 * 1000000) AS window_end, count(DISTINCT slot) FILTER (WHERE h = e - 1) AS uv_hour,
       count(DISTINCT slot) AS uv_day
FROM e JOIN s ON s.h >= e - 24 AND s.h < e GROUP BY e
"""
