"""Ad clicks: the per-user click cap that filters click fraud, its blacklist
warnings, and click counts per province.

A group is one user, one ad and one UTC day. In arrival order (``seq``) the
group's first ``max_clicks`` clicks pass; the next one raises one blacklist
warning and it and all later clicks of the group are dropped. Other ads of
the same user are unaffected, and a new day starts a new count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import to_ts, utc_day
from eventlens.operators.scan import SUM, ordered_scan, prior_max, seq_block
from eventlens.operators.windows import sliding_counts
from eventlens.sources.tables import distinct_rows, read_log

# The reports of this module, each a function of (spark, root).
REPORTS = (
    "capped_ad_clicks",
    "click_blacklist",
    "ad_clicks_by_province",
    "ad_province_job",
    "province_daily_ranking",
    "fraud_daily_summary",
    "ad_cap_wall_clock_reset",
    "ad_cap_by_arrival_job",
    "ad_history_replay",
    "ad_history_blacklist",
)


MAX_CLICKS = 100
HOUR = 3600
SLIDE = 5
BLACKLIST_MESSAGE = "Click over100time today "  # the alert text, spelt as deployed


def clicks(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Distinct ad clicks with the given columns."""
    return distinct_rows(read_log(spark, root, "ad_click_log"), "ad_click_log", *columns)


def rank_in_group(df: DataFrame, day: str = "day") -> DataFrame:
    """Number each click within its (user, ad, day) group in arrival order.

    A blocked running count, not one window per group: a bot clicking one ad
    all day forms one huge group, and that group is still split into blocks
    of arrival numbers.
    """
    return ordered_scan(df, ["user_id", "ad_id", day], ["seq"], seq_block("seq"),
                        [("click_no", SUM, F.lit(1))], inclusive=True)


def ranked_clicks(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    rows = clicks(spark, root, "user_id", "ad_id", "ts", *columns)
    return rank_in_group(rows.withColumn("day", utc_day("ts")))


def cap_clicks(ranked: DataFrame, max_clicks: int = MAX_CLICKS) -> DataFrame:
    return ranked.where(F.col("click_no") <= max_clicks)


def blacklist_warnings(ranked: DataFrame, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """One warning per group, on its first click over the cap."""
    return ranked.where(F.col("click_no") == max_clicks + 1).select(
        "user_id", "ad_id", "day", "seq", to_ts("ts").alias("ts"),
        F.lit(BLACKLIST_MESSAGE).alias("message"))


def capped_ad_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Clicks that pass the cap, columns unchanged."""
    ranked = ranked_clicks(spark, root, "province", "city")
    return cap_clicks(ranked).select("seq", "user_id", "ad_id", "province", "city", "ts")


def click_blacklist(spark: SparkSession, root: str) -> DataFrame:
    """One warning per user, ad and day with more than 100 clicks."""
    return blacklist_warnings(ranked_clicks(spark, root))


def province_window_counts(passed: DataFrame, size: int = HOUR, slide: int = SLIDE,
                           counted_after=None) -> DataFrame:
    counts = sliding_counts(passed, ["province"], "ts", size, slide, counted_after)
    end = F.col("end_idx") * slide
    return counts.select(to_ts(end - size).alias("window_start"), to_ts(end).alias("window_end"),
                         "province", "cnt")


def ad_clicks_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Backfill: passed clicks per province for every hour sliding by 5 s."""
    return province_window_counts(cap_clicks(ranked_clicks(spark, root, "province")))


def ad_province_job(spark: SparkSession, root: str) -> DataFrame:
    """What the streaming province job appends when the log is replayed in
    arrival order: passed clicks count only in windows that end after the
    latest click time (dropped clicks too) seen before them."""
    rows = prior_max(clicks(spark, root, "user_id", "ad_id", "ts", "province"), "ts")
    passed = cap_clicks(rank_in_group(rows.withColumn("day", utc_day("ts"))))
    return province_window_counts(passed, counted_after=F.col("prior_max"))


def province_daily_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Provinces ranked per day by passed clicks, with dropped clicks."""
    ranked = ranked_clicks(spark, root, "province")
    passed = (F.col("click_no") <= MAX_CLICKS).cast("long")
    daily = ranked.groupBy("day", "province").agg(
        F.sum(passed).alias("passed"), F.sum(1 - passed).alias("dropped"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("passed").desc(), "province"))
    return daily.select("day", "province", "passed", "dropped", rank.alias("rank"))


def fraud_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day: all clicks, dropped clicks, capped groups and capped users."""
    ranked = ranked_clicks(spark, root)
    groups = ranked.groupBy("day", "user_id", "ad_id").agg(F.max("click_no").alias("n"))
    return groups.groupBy("day").agg(
        F.sum("n").alias("clicks"),
        F.sum(F.greatest(F.col("n") - MAX_CLICKS, F.lit(0))).alias("dropped"),
        F.count(F.when(F.col("n") > MAX_CLICKS, 1)).alias("capped_groups"),
        F.count_distinct(F.when(F.col("n") > MAX_CLICKS, F.col("user_id"))).alias("capped_users"),
    )


def ad_cap_wall_clock_reset(spark: SparkSession, root: str) -> DataFrame:
    """The cap as a live deployment applies it, with counters cleared at each
    real UTC midnight rather than per event-time day.

    Replayed from the log, the wall clock when a click arrives is taken to be
    the latest click time seen so far (including this click). Counters are
    keyed by the UTC day of that clock, so a late click stamped yesterday
    still counts against today's counter. Returns the passed clicks with the
    day whose counter they used (``counter_day``).
    """
    rows = prior_max(clicks(spark, root, "user_id", "ad_id", "ts", "province", "city"), "ts")
    clock = F.greatest(F.col("prior_max"), F.col("ts"))
    ranked = rank_in_group(rows.withColumn("counter_day", utc_day(clock)), day="counter_day")
    return cap_clicks(ranked).select("seq", "user_id", "ad_id", "province", "city", "ts",
                                     "counter_day")


def ad_cap_by_arrival_job(spark: SparkSession, root: str) -> DataFrame:
    """What the live cap made of clicks whose real arrival times a collector
    recorded: passed clicks and warnings in one table, told apart by ``kind``
    (``pass`` or ``warn``).

    Counters are cleared at each UTC midnight of the arrival clock. A click
    held back on a device until the next day counts against that day, and a
    bot that clicks through midnight gets a second warning. ``held_back`` marks
    clicks counted on a later day than the one they were made on.
    """
    rows = distinct_rows(read_log(spark, root, "live_ad_clicks"), "live_ad_clicks",
                         "arrived_at", "user_id", "ad_id", "province", "city", "ts")
    day = utc_day(F.unix_seconds("arrived_at"))
    ranked = rank_in_group(rows.withColumn("counter_day", day), day="counter_day")
    return ranked.where(F.col("click_no") <= MAX_CLICKS + 1).select(
        "seq", F.when(F.col("click_no") <= MAX_CLICKS, "pass").otherwise("warn").alias("kind"),
        "user_id", "ad_id", "province", "city", to_ts("ts").alias("ts"), "arrived_at", "counter_day",
        (F.col("counter_day") > utc_day("ts")).alias("held_back"))


def ad_history_replay(spark: SparkSession, root: str) -> DataFrame:
    """Billable clicks of each ad when the whole history runs through the cap
    at once and counters never reset. How many clicks pass depends only on
    their number per user and ad, so nothing needs to be ordered."""
    groups = (clicks(spark, root, "user_id", "ad_id").groupBy("ad_id", "user_id")
              .agg(F.count("*").alias("n")))
    return groups.groupBy("ad_id").agg(
        F.sum("n").alias("clicks"),
        F.sum(F.least(F.col("n"), F.lit(MAX_CLICKS))).alias("billable"),
        F.sum(F.greatest(F.col("n") - MAX_CLICKS, F.lit(0))).alias("dropped"),
        F.count(F.when(F.col("n") > MAX_CLICKS, 1)).alias("capped_users"))


def ad_history_blacklist(spark: SparkSession, root: str) -> DataFrame:
    """The warnings of that replay: one per user and ad, on the first click
    over the cap."""
    numbered = ordered_scan(clicks(spark, root, "user_id", "ad_id", "ts"), ["user_id", "ad_id"],
                            ["seq"], seq_block("seq"), [("click_no", SUM, F.lit(1))], inclusive=True)
    return blacklist_warnings(numbered.withColumn("day", utc_day("ts"))).drop("day")


_CLICKS = ("(SELECT *, CAST(make_timestamp((ts) * 1000000) AS DATE) AS day, row_number() OVER "
           "(PARTITION BY user_id, ad_id, CAST(make_timestamp((ts) * 1000000) AS DATE) ORDER BY seq) AS n "
           "FROM (SELECT DISTINCT * FROM ad_click_log))")

CAPPED_AD_CLICKS_SQL = f"""
SELECT seq, user_id, ad_id, province, city, ts FROM {_CLICKS} WHERE n <= 100
"""

CLICK_BLACKLIST_SQL = f"""
SELECT user_id, ad_id, day, seq, make_timestamp((ts) * 1000000) AS ts, 'Click over100time today ' AS message
FROM {_CLICKS} WHERE n = 101
"""

AD_CLICKS_BY_PROVINCE_SQL = f"""
WITH w AS (SELECT province, ts // 5 + g.i AS e FROM {_CLICKS} CROSS JOIN range(1, 721) g(i)
           WHERE n <= 100)
SELECT make_timestamp((e * 5 - 3600) * 1000000) AS window_start,
       make_timestamp(e * 5 * 1000000) AS window_end, province, count(*) AS cnt
FROM w GROUP BY ALL
"""

AD_PROVINCE_JOB_SQL = f"""
WITH c AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS m FROM {_CLICKS}),
w AS (SELECT province, ts // 5 + g.i AS e FROM c CROSS JOIN range(1, 721) g(i)
      WHERE n <= 100 AND (m IS NULL OR (ts // 5 + g.i) * 5 > m))
SELECT make_timestamp((e * 5 - 3600) * 1000000) AS window_start,
       make_timestamp(e * 5 * 1000000) AS window_end, province, count(*) AS cnt
FROM w GROUP BY ALL
"""

PROVINCE_DAILY_RANKING_SQL = f"""
WITH d AS (SELECT day, province, count(*) FILTER (WHERE n <= 100) AS passed,
                  count(*) FILTER (WHERE n > 100) AS dropped FROM {_CLICKS} GROUP BY ALL)
SELECT day, province, passed, dropped,
       row_number() OVER (PARTITION BY day ORDER BY passed DESC, province) AS rank
FROM d
"""

FRAUD_DAILY_SUMMARY_SQL = f"""
WITH g AS (SELECT day, user_id, ad_id, count(*) AS n FROM {_CLICKS} GROUP BY ALL)
SELECT day, sum(n) AS clicks, sum(greatest(n - 100, 0)) AS dropped,
       count(*) FILTER (WHERE n > 100) AS capped_groups,
       count(DISTINCT user_id) FILTER (WHERE n > 100) AS capped_users
FROM g GROUP BY day
"""

AD_CAP_BY_ARRIVAL_JOB_SQL = """
WITH c AS (SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at) FROM live_ad_clicks),
     d AS (SELECT *, CAST(arrived_at AS DATE) AS counter_day FROM c),
     r AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, counter_day ORDER BY seq) AS n FROM d)
SELECT seq, CASE WHEN n <= 100 THEN 'pass' ELSE 'warn' END AS kind, user_id, ad_id, province, city,
       make_timestamp(ts * 1000000) AS ts, arrived_at, counter_day,
       counter_day > CAST(make_timestamp(ts * 1000000) AS DATE) AS held_back
FROM r WHERE n <= 101
"""

AD_HISTORY_REPLAY_SQL = """
WITH g AS (SELECT ad_id, user_id, count(*) AS n FROM (SELECT DISTINCT * FROM ad_click_log) GROUP BY ALL)
SELECT ad_id, sum(n) AS clicks, sum(least(n, 100)) AS billable, sum(greatest(n - 100, 0)) AS dropped,
       count(*) FILTER (WHERE n > 100) AS capped_users
FROM g GROUP BY ad_id
"""

AD_HISTORY_BLACKLIST_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id ORDER BY seq) AS n
           FROM (SELECT DISTINCT * FROM ad_click_log))
SELECT user_id, ad_id, seq, make_timestamp(ts * 1000000) AS ts, 'Click over100time today ' AS message
FROM c WHERE n = 101
"""
