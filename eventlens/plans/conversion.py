"""Shopping conversion from the behaviour log: how many shoppers get from
viewing to buying, per day and per item.

Behaviours are compared after removing leading and trailing blanks, with
case kept (``PV`` is not a page view); copies of a row count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import utc_day
from eventlens.session import spread
from eventlens.sources.tables import distinct_rows, log_rows, read_log

# The reports of this module, each a function of (spark, root).
REPORTS = (
    "behavior_funnel_daily",
    "item_conversion_daily",
)


STEPS = ("pv", "cart", "fav", "buy")  # the shop's behaviour codes, in funnel order


def _behaviour_rows(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    raw = read_log(spark, root, "behavior_log").where(F.trim("behavior").isin(*STEPS))
    return distinct_rows(raw, "behavior_log", "behavior", "ts", *columns)


def behavior_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: distinct users who viewed, carted, favourited and bought,
    and the share of viewers who bought (``view_to_buy``, NULL without views).

    Distinct users per step are counted on (day, step, user) after a grouped
    de-duplication, so a very active user costs one row per day and step.
    """
    rows = _behaviour_rows(spark, root, "user_id")
    steps = (rows.select(utc_day("ts").alias("day"), F.trim("behavior").alias("step"), "user_id")
             .distinct())
    funnel = steps.groupBy("day").agg(
        *[F.count(F.when(F.col("step") == s, 1)).alias(name)
          for s, name in zip(STEPS, ("viewers", "carters", "favers", "buyers"))])
    return funnel.select("*", F.when(F.col("viewers") > 0,
                                     F.col("buyers") / F.col("viewers")).alias("view_to_buy"))


def item_conversion_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and item with at least one page view: page views, buys and
    buys per page view."""
    rows = _behaviour_rows(spark, root, "item_id").withColumn("day", utc_day("ts"))
    step = F.trim("behavior")
    rows = spread(rows, log_rows(spark, root, "behavior_log"), "day", "item_id")
    per_item = rows.groupBy("day", "item_id").agg(
        F.count(F.when(step == "pv", 1)).alias("views"),
        F.count(F.when(step == "buy", 1)).alias("buys"))
    return (per_item.where(F.col("views") > 0)
            .select("*", (F.col("buys") / F.col("views")).alias("conversion")))


BEHAVIOR_FUNNEL_DAILY_SQL = """
WITH s AS (SELECT DISTINCT CAST(make_timestamp((ts) * 1000000) AS DATE) AS day, trim(behavior) AS step, user_id
           FROM (SELECT DISTINCT * FROM behavior_log)
           WHERE trim(behavior) IN ('pv', 'cart', 'fav', 'buy'))
SELECT day, count(*) FILTER (WHERE step = 'pv') AS viewers,
       count(*) FILTER (WHERE step = 'cart') AS carters,
       count(*) FILTER (WHERE step = 'fav') AS favers,
       count(*) FILTER (WHERE step = 'buy') AS buyers,
       CASE WHEN count(*) FILTER (WHERE step = 'pv') > 0
            THEN count(*) FILTER (WHERE step = 'buy') / count(*) FILTER (WHERE step = 'pv') END
         AS view_to_buy
FROM s GROUP BY day
"""

ITEM_CONVERSION_DAILY_SQL = """
WITH c AS (SELECT CAST(make_timestamp((ts) * 1000000) AS DATE) AS day, item_id,
                  count(*) FILTER (WHERE trim(behavior) = 'pv') AS views,
                  count(*) FILTER (WHERE trim(behavior) = 'buy') AS buys
           FROM (SELECT DISTINCT * FROM behavior_log) GROUP BY ALL)
SELECT *, buys / views AS conversion FROM c WHERE views > 0
"""
