"""One labelled feed of every alert the jobs raise."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import to_ts
from eventlens.plans import ads, logins, orders, payments

# The reports of this module, each a function of (spark, root).
REPORTS = (
    "alert_feed",
)


TOLERANCE = payments.TOLERANCE


def alert_feed(spark: SparkSession, root: str) -> DataFrame:
    """``label, ref, at`` for: click blacklist warnings (``user-ad``, time of
    the first click over the cap), arrival-order login failures (user, time
    of the failure), orders never paid (order, first create + 15 min) and
    payments without a receipt (transaction, payment time + 5 s)."""
    black = ads.blacklist_warnings(ads.ranked_clicks(spark, root)).select(
        F.lit("blacklist").alias("label"),
        F.concat_ws("-", F.col("user_id").cast("string"), F.col("ad_id").cast("string")).alias("ref"),
        F.col("ts").alias("at"))
    fails = logins.arrival_order_failures(logins.logins(spark, root)).select(
        F.lit("login_fail").alias("label"), F.col("user_id").cast("string").alias("ref"),
        to_ts("ts").alias("at"))
    timeouts = (orders.order_outcomes(orders.order_events(spark, root))
                .where(F.col("status") == "timeout")
                .select(F.lit("order_timeout").alias("label"),
                        F.col("order_id").cast("string").alias("ref"),
                        to_ts(F.col("c") + orders.WITHIN).alias("at")))
    rec = payments.reconcile(payments.payments(spark, root), payments.receipts(spark, root))
    unpaid = rec.where(F.col("status") == "unmatched_pay").select(
        F.lit("unmatched_pay").alias("label"), F.col("tx_id").alias("ref"),
        to_ts(F.col("pay_ts") + TOLERANCE).alias("at"))
    return reduce(DataFrame.unionByName, [black, fails, timeouts, unpaid])


def write_alert_feed(spark: SparkSession, root: str, out: str) -> None:
    """Write all alerts to one table, partitioned by label."""
    alert_feed(spark, root).write.mode("overwrite").partitionBy("label").parquet(out)


ALERT_FEED_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, CAST(make_timestamp((ts) * 1000000) AS DATE)
           ORDER BY seq) AS n FROM (SELECT DISTINCT * FROM ad_click_log)),
l AS (SELECT * FROM (SELECT *, lag(event_type) OVER w AS pe, lag(ts) OVER w AS pt
      FROM (SELECT DISTINCT * FROM login_log) WINDOW w AS (PARTITION BY user_id ORDER BY seq))
      WHERE event_type = 'fail' AND pe = 'fail' AND ts < pt + 2),
o AS (SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS c,
             min(ts) FILTER (WHERE event_type = 'pay') AS p
      FROM (SELECT DISTINCT * FROM order_log) GROUP BY order_id),
pay AS (SELECT DISTINCT * FROM order_log WHERE tx_id <> ''),
r AS (SELECT DISTINCT * FROM receipt_log)
SELECT 'blacklist' AS label, user_id || '-' || ad_id AS ref, make_timestamp((ts) * 1000000) AS at FROM c WHERE n = 101
UNION ALL SELECT 'login_fail', CAST(user_id AS VARCHAR), make_timestamp((ts) * 1000000) FROM l
UNION ALL SELECT 'order_timeout', CAST(order_id AS VARCHAR), make_timestamp((c + 900) * 1000000) FROM o
  WHERE c IS NOT NULL AND p IS NULL
UNION ALL SELECT 'unmatched_pay', tx_id, make_timestamp((ts + 5) * 1000000) FROM pay
  WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.tx_id = pay.tx_id AND abs(r.ts - pay.ts) <= 5)
"""
