"""What shoppers do over time, from the behaviour log: their visits, whether
they come back, and which items the same shoppers buy.

Behaviours are compared after removing leading and trailing blanks, with
case kept (``PV`` is not a page view); copies of a row count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_div, is_page_view, to_ts, utc_day
from eventlens.operators.patterns import match_followed_by
from eventlens.operators.ranking import top_n
from eventlens.session import spread
from eventlens.sources.sinks import upsert_partitions
from eventlens.sources.tables import distinct_rows, log_rows, read_log

# The reports of this module, each a function of (spark, root).
REPORTS = (
    "shopper_visits",
    "also_bought_items",
    "visitor_retention",
    "abandoned_carts_job",
)


VISIT_GAP = 1800  # seconds without an event that end a visit
REMIND_AFTER = 86400  # seconds in which an item in the cart may still be bought


def abandoned_carts_job(spark: SparkSession, root: str, within: int = REMIND_AFTER) -> DataFrame:
    """Each item put in a cart with what became of it: ``bought`` within a day, ``abandoned``,
    or still ``open`` because the log ends before its day is over."""
    log = read_log(spark, root, "behavior_log")
    kind = F.trim("behavior")
    events = (distinct_rows(log.where(kind.isin("cart", "buy")), "behavior_log", "user_id", "item_id", "behavior", "ts")
              .withColumn("behavior", kind))
    carts = match_followed_by(events, ["user_id", "item_id"], ["behavior = 'cart'", "behavior = 'buy'"], within)
    now = log.agg(F.max("ts")).scalar()
    result = F.when(F.col("next").isNotNull(), "bought").when(F.col("ts") + within <= now, "abandoned").otherwise("open")
    return carts.select("seq", "user_id", "item_id", to_ts("ts").alias("cart_ts"), result.alias("result"),
                        to_ts(F.get("next", F.lit(0))["ts"]).alias("buy_ts"))


def write_cart_reminders(carts: DataFrame, path: str) -> None:
    """Write the abandoned ones of ``carts`` to the reminder table, one folder per UTC day of the
    cart. Running it again replaces the days it covers."""
    left = carts.where("result = 'abandoned'").withColumn("day", utc_day(F.unix_seconds("cart_ts")))
    upsert_partitions(left.select("seq", "user_id", "item_id", "cart_ts", "day"), path, "day")


def visits(rows: DataFrame, gap: int = VISIT_GAP, n_rows: int = 0) -> DataFrame:
    """Visits of each ``user_id``: an event ``gap`` seconds or more after the
    user's previous one starts a new visit.

    Two events in one ``gap`` wide slot of time always belong to one visit, so
    events are first summed per user and slot. The window over a user's slots
    then holds one row per active half hour, however busy the user is.
    ``n_rows``, about how many events there are, sets the number of tasks.
    """
    slotted = spread(rows.withColumn("_slot", floor_div("ts", gap)), n_rows, "user_id", "_slot")
    slots = slotted.groupBy("user_id", "_slot").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count("*").alias("_events"),
        F.count(F.when(is_page_view("behavior"), 1)).alias("_views"),
        F.count(F.when(F.trim("behavior") == "buy", 1)).alias("_buys"))
    slots = spread(slots, n_rows, "user_id")
    by_time = Window.partitionBy("user_id").orderBy("_slot")
    quiet = F.col("_first") - F.lag("_last").over(by_time)
    started = slots.withColumn("_starts", F.when(quiet < gap, 0).otherwise(1))
    numbered = started.withColumn("_visit", F.sum("_starts").over(by_time))
    return numbered.groupBy("user_id", "_visit").agg(
        to_ts(F.min("_first")).alias("visit_start"), to_ts(F.max("_last")).alias("visit_end"),
        F.sum("_events").alias("events"), F.sum("_views").alias("page_views"),
        F.sum("_buys").alias("buys")).drop("_visit")


def shopper_visits(spark: SparkSession, root: str) -> DataFrame:
    """Each shopper's visits, parted by 30 minutes without an event."""
    return visits(distinct_rows(read_log(spark, root, "behavior_log"), "behavior_log",
                                "user_id", "behavior", "ts"), n_rows=log_rows(spark, root, "behavior_log"))


def also_bought_items(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """For every item bought, the ``n`` other items that most of its buyers
    bought too.

    Each pair of a shopper's items is counted once, lower id first, and
    mirrored after the counts are summed. A popular item costs no more than its
    buyers' baskets; adaptive execution splits the join on a shopper with a
    very large basket.
    """
    bought = (read_log(spark, root, "behavior_log").where(F.trim("behavior") == "buy")
              .select("user_id", "item_id").distinct())
    other = bought.select("user_id", F.col("item_id").alias("other_item_id"))
    pairs = (bought.join(other, "user_id").where(F.col("item_id") < F.col("other_item_id"))
             .groupBy("item_id", "other_item_id").agg(F.count("*").alias("shoppers")))
    both = F.array(F.struct("item_id", "other_item_id"),
                   F.struct(F.col("other_item_id").alias("item_id"),
                            F.col("item_id").alias("other_item_id")))
    mirrored = pairs.select(F.explode(both).alias("_pair"), "shoppers").select("_pair.*", "shoppers")
    ranked = top_n(mirrored, ["item_id"], [F.col("shoppers").desc(), F.col("other_item_id").asc()], n)
    return ranked.select("item_id", F.col("rank").cast("int"), "other_item_id", "shoppers")


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the visitors first seen on each UTC day, how many view a page on
    each later day. A visitor costs one row per active day."""
    views = read_log(spark, root, "behavior_log").where(is_page_view("behavior"))
    active = views.select("user_id", utc_day("ts").alias("day")).distinct()
    first_day = F.min("day").over(Window.partitionBy("user_id"))
    seen = active.select(first_day.alias("first_day"), "day")
    counts = (seen.groupBy("first_day", F.datediff("day", "first_day").alias("day_offset"))
              .agg(F.count("*").alias("visitors")))
    # Everyone is present on their own first day.
    cohort = F.max(F.when(F.col("day_offset") == 0, F.col("visitors"))).over(
        Window.partitionBy("first_day"))
    return (counts.withColumn("cohort", cohort)
            .withColumn("retention", F.col("visitors") / F.col("cohort")))


SHOPPER_VISITS_SQL = """
WITH e AS (SELECT DISTINCT * FROM behavior_log),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER w < 1800 THEN 0 ELSE 1 END AS starts
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
v AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit FROM g)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS visit_start,
       make_timestamp(max(ts) * 1000000) AS visit_end, count(*) AS events,
       count(*) FILTER (WHERE trim(behavior) = 'pv') AS page_views,
       count(*) FILTER (WHERE trim(behavior) = 'buy') AS buys
FROM v GROUP BY user_id, visit
"""

ALSO_BOUGHT_ITEMS_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM behavior_log WHERE trim(behavior) = 'buy'),
c AS (SELECT x.item_id, y.item_id AS other_item_id, count(*) AS shoppers
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY shoppers DESC, other_item_id) AS rank FROM c)
SELECT item_id, rank, other_item_id, shoppers FROM r WHERE rank <= 10
"""

VISITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day
           FROM behavior_log WHERE trim(behavior) = 'pv'),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY ALL),
c AS (SELECT first_day, count(*) AS cohort FROM f GROUP BY ALL)
SELECT first_day, day - first_day AS day_offset, count(*) AS visitors, any_value(cohort) AS cohort,
       count(*) / any_value(cohort) AS retention
FROM d JOIN f USING (user_id) JOIN c USING (first_day) GROUP BY ALL
"""

ABANDONED_CARTS_JOB_SQL = """
WITH e AS (SELECT DISTINCT seq, user_id, item_id, trim(behavior) AS b, ts FROM behavior_log),
m AS (SELECT *, min(CASE WHEN b = 'buy' THEN (ts, seq) END) OVER (PARTITION BY user_id, item_id ORDER BY ts, seq
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS n FROM e WHERE b IN ('cart', 'buy')),
c AS (SELECT *, CASE WHEN n[1] - ts < 86400 THEN n[1] END AS bought FROM m WHERE b = 'cart')
SELECT seq, user_id, item_id, make_timestamp(ts * 1000000) AS cart_ts,
       CASE WHEN bought IS NOT NULL THEN 'bought' WHEN ts + 86400 <= (SELECT max(ts) FROM e) THEN 'abandoned' ELSE 'open' END AS result,
       make_timestamp(bought * 1000000) AS buy_ts
FROM c
"""
