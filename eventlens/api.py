"""DataFrame-level API: every job as a function of typed event DataFrames,
with its parameters.

Inputs have the raw logs' columns (``seq`` for arrival order, ``ts`` in epoch
seconds; marketing in epoch milliseconds) and hold one row per event: read
them with ``eventlens.sources.tables.load`` or pass parsed streams' batches.
Durations are in seconds. The reports in ``eventlens.plans`` are these
functions applied to the logs under a folder, with the defaults below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import (SLOT_BITS, SLOT_SEED, floor_div, is_page_view, to_ts,
                                         utc_day, visitor_slot)
from eventlens.operators.ranking import ranking_report
from eventlens.operators.scan import SUM, ordered_scan, seq_block
from eventlens.operators.windows import sliding_counts
from eventlens.plans import ads, logins, orders, payments
from eventlens.plans.marketing import TOTAL_BEHAVIOR, TOTAL_CHANNEL, UNINSTALL
from eventlens.plans.traffic import rank_window_counts

__all__ = [
    "filter_page_views", "exclude_uninstalls", "filter_payments", "windowed_count",
    "item_view_counts", "url_view_counts", "page_views", "unique_visitors",
    "unique_visitors_bitmap", "approx_unique_visitors", "running_unique_visitors",
    "marketing_by_channel", "marketing_total", "ad_clicks_by_province", "mean_event_time",
    "hot_items", "hot_urls", "ranking_report", "cap_ad_clicks", "click_blacklist",
    "consecutive_login_failures", "login_failure_pattern", "login_failure_burst",
    "orders_paid_in_time", "orders_timed_out", "order_payment_status", "order_deadline_check",
    "payment_interval_join", "reconcile_payments", "unmatched_payments", "unmatched_receipts",
]


# ------------------------------------------------------------------ filters

def filter_page_views(df: DataFrame) -> DataFrame:
    """Rows whose behaviour is ``pv`` once blanks are trimmed (case kept)."""
    return df.where(is_page_view("behavior"))


def exclude_uninstalls(df: DataFrame) -> DataFrame:
    """Marketing events other than ``UNINSTALL`` (exact text)."""
    return df.where(F.col("behavior") != UNINSTALL)


def filter_payments(df: DataFrame) -> DataFrame:
    """Order events carrying a transaction id, whatever their type."""
    return df.where(F.col("tx_id") != "")


# ------------------------------------------------------------------ windows

def windowed_count(df: DataFrame, keys: list[str], size: int, slide: int | None = None,
                   time_col: str = "ts", counted_after: Column | None = None) -> DataFrame:
    """Rows per key and window ``[start, end)`` (tumbling when ``slide`` is
    None): ``window_start, window_end, *keys, cnt``; times in ``time_col``'s
    unit (seconds)."""
    slide = slide or size
    counts = sliding_counts(df, keys, time_col, size, slide, counted_after)
    end = F.col("end_idx") * slide
    return counts.select(to_ts(end - size).alias("window_start"), to_ts(end).alias("window_end"),
                         *keys, "cnt")


def item_view_counts(df: DataFrame, size: int = 3600, slide: int = 300) -> DataFrame:
    return windowed_count(filter_page_views(df), ["item_id"], size, slide)


def url_view_counts(requests: DataFrame, size: int = 600, slide: int = 5) -> DataFrame:
    """Requests per URL (``requests`` from ``sources.access_log.requests``)."""
    return windowed_count(requests, ["url"], size, slide, time_col="t")


def page_views(df: DataFrame, size: int = 3600) -> DataFrame:
    """Page views per tumbling window: ``window_start, window_end, pv``."""
    start = floor_div("ts", size) * size
    return (filter_page_views(df).groupBy(start.alias("_s")).agg(F.count("*").alias("pv"))
            .select(to_ts("_s").alias("window_start"), to_ts(F.col("_s") + size).alias("window_end"),
                    "pv"))


def unique_visitors(df: DataFrame, size: int = 3600) -> DataFrame:
    """Exact distinct page-viewing users per tumbling window."""
    start = floor_div("ts", size) * size
    return (filter_page_views(df).groupBy(start.alias("_s"))
            .agg(F.count_distinct("user_id").alias("uv"))
            .select(to_ts("_s").alias("window_start"), to_ts(F.col("_s") + size).alias("window_end"),
                    "uv"))


def unique_visitors_bitmap(df: DataFrame, size: int = 3600, bits: int = SLOT_BITS,
                           seed: int = SLOT_SEED) -> DataFrame:
    """Distinct bitmap slots of page-viewing users per tumbling window; it
    can only undercount ``unique_visitors``."""
    start = floor_div("ts", size) * size
    return (filter_page_views(df).groupBy(start.alias("_s"))
            .agg(F.count_distinct(visitor_slot("user_id", seed, bits)).alias("uv"))
            .select(to_ts("_s").alias("window_start"), to_ts(F.col("_s") + size).alias("window_end"),
                    "uv"))


def approx_unique_visitors(df: DataFrame, size: int = 3600, rsd: float = 0.01) -> DataFrame:
    """Distinct page-viewing users per window from a fixed-size sketch."""
    start = floor_div("ts", size) * size
    return (filter_page_views(df).groupBy(start.alias("_s"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("uv"))
            .select(to_ts("_s").alias("window_start"), to_ts(F.col("_s") + size).alias("window_end"),
                    "uv"))


def running_unique_visitors(df: DataFrame, size: int = 3600, bits: int = SLOT_BITS,
                            seed: int = SLOT_SEED) -> DataFrame:
    """Per page view in arrival order, the distinct slots seen so far in its
    window: ``seq, window_end, uv``."""
    views = filter_page_views(df)
    keyed = views.select("seq", floor_div("ts", size).alias("w"),
                         visitor_slot("user_id", seed, bits).alias("slot"))
    firsts = keyed.groupBy("w", "slot").agg(F.min("seq").alias("seq")).select(
        "seq", F.lit(1).alias("_first"))
    flagged = keyed.join(firsts, "seq", "left").select(
        "seq", "w", F.coalesce("_first", F.lit(0)).alias("_first"))
    out = ordered_scan(flagged, ["w"], ["seq"], seq_block("seq"), [("uv", SUM, F.col("_first"))],
                       inclusive=True)
    return out.select("seq", to_ts((F.col("w") + 1) * size).alias("window_end"),
                      F.col("uv").cast("long").alias("uv"))


def marketing_by_channel(df: DataFrame, size: int = 3600, slide: int = 10) -> DataFrame:
    """Non-uninstall events per channel and behaviour (``ts`` in ms)."""
    counts = sliding_counts(exclude_uninstalls(df), ["channel", "behavior"], "ts", size * 1000,
                            slide * 1000)
    end = F.col("end_idx") * (slide * 1000)
    return counts.select(F.timestamp_millis(end - size * 1000).alias("window_start"),
                         F.timestamp_millis(end).alias("window_end"), "channel", "behavior", "cnt")


def marketing_total(df: DataFrame, size: int = 3600, slide: int = 10) -> DataFrame:
    """All non-uninstall events per window, labelled as the total."""
    counts = sliding_counts(exclude_uninstalls(df), [], "ts", size * 1000, slide * 1000)
    end = F.col("end_idx") * (slide * 1000)
    return counts.select(F.timestamp_millis(end - size * 1000).alias("window_start"),
                         F.timestamp_millis(end).alias("window_end"),
                         F.lit(TOTAL_CHANNEL).alias("channel"),
                         F.lit(TOTAL_BEHAVIOR).alias("behavior"), "cnt")


def mean_event_time(df: DataFrame, keys: list[str], size: int = 3600) -> DataFrame:
    """Mean event time in epoch seconds per key and window, truncated to a
    whole second before widening to double."""
    start = floor_div("ts", size) * size
    agg = (df.select(*keys, start.alias("_s"), (F.col("ts") - start).alias("_o"))
           .groupBy("_s", *keys).agg(F.sum("_o").alias("_sum"), F.count("*").alias("_n")))
    mean = ((F.col("_sum") - F.pmod(F.col("_sum"), F.col("_n"))) / F.col("_n")).cast("long")
    return agg.select(to_ts("_s").alias("window_start"), to_ts(F.col("_s") + size).alias("window_end"),
                      *keys, (F.col("_s") + mean).cast("double").alias("mean_ts"))


# ------------------------------------------------------------------ top-N

def hot_items(df: DataFrame, n: int = 3, size: int = 3600, slide: int = 300) -> DataFrame:
    """The ``n`` most viewed items per sliding window, ties by item id."""
    counts = sliding_counts(filter_page_views(df), ["item_id"], "ts", size, slide)
    return rank_window_counts(counts, "item_id", n, slide)


def hot_urls(requests: DataFrame, n: int = 5, size: int = 600, slide: int = 5) -> DataFrame:
    """The ``n`` most requested URLs per sliding window, ties by URL."""
    counts = sliding_counts(requests, ["url"], "t", size, slide)
    return rank_window_counts(counts, "url", n, slide)


# ------------------------------------------------------------------ ad clicks

def _ranked_clicks(df: DataFrame) -> DataFrame:
    return ads.rank_in_group(df.withColumn("day", utc_day("ts")))


def cap_ad_clicks(df: DataFrame, max_clicks: int = ads.MAX_CLICKS) -> DataFrame:
    """Clicks passing the per user, ad and UTC day cap, in arrival order."""
    return ads.cap_clicks(_ranked_clicks(df), max_clicks).drop("day", "click_no")


def click_blacklist(df: DataFrame, max_clicks: int = ads.MAX_CLICKS) -> DataFrame:
    """One warning per user, ad and day, on the first click over the cap."""
    return ads.blacklist_warnings(_ranked_clicks(df), max_clicks)


def ad_clicks_by_province(df: DataFrame, size: int = 3600, slide: int = 5,
                          max_clicks: int = ads.MAX_CLICKS) -> DataFrame:
    """Passed clicks per province and sliding window."""
    return ads.province_window_counts(ads.cap_clicks(_ranked_clicks(df), max_clicks), size, slide)


# ------------------------------------------------------------------ logins

def consecutive_login_failures(df: DataFrame, within: int = logins.ARRIVAL_WITHIN) -> DataFrame:
    """Arrival-order rule: ``user_id, first_fail_ts, last_fail_ts``."""
    hits = logins.arrival_order_failures(df, within)
    return hits.select("user_id", to_ts("prev_ts").alias("first_fail_ts"),
                       to_ts("ts").alias("last_fail_ts"))


def login_failure_pattern(df: DataFrame, within: int = logins.PATTERN_WITHIN) -> DataFrame:
    """Event-time rule: adjacent failures less than ``within`` apart."""
    hits = logins.event_time_failure_pairs(df, within)
    return hits.select("user_id", F.col("prev_seq").alias("first_seq"),
                       F.col("seq").alias("last_seq"), to_ts("prev_ts").alias("first_fail_ts"),
                       to_ts("ts").alias("last_fail_ts"))


def login_failure_burst(df: DataFrame, min_failures: int = 2, within: int = 2) -> DataFrame:
    """``min_failures`` adjacent failures spanning less than ``within``."""
    hits = logins.failure_bursts(df, min_failures, within)
    return hits.select("user_id", to_ts("first_ts").alias("first_fail_ts"),
                       to_ts("ts").alias("last_fail_ts"))


# ------------------------------------------------------------------ orders

def orders_paid_in_time(df: DataFrame, within: int = orders.WITHIN) -> DataFrame:
    m = orders.match_creates(df, within).where("matched")
    return m.select("order_id", "create_seq", to_ts("create_ts_s").alias("create_ts"), "pay_seq",
                    to_ts("pay_ts_s").alias("pay_ts"))


def orders_timed_out(df: DataFrame, within: int = orders.WITHIN) -> DataFrame:
    m = orders.match_creates(df, within).where(~F.col("matched"))
    return m.select("order_id", "create_seq", to_ts("create_ts_s").alias("create_ts"),
                    to_ts(F.col("create_ts_s") + within).alias("deadline"))


def order_payment_status(df: DataFrame, within: int = orders.WITHIN) -> DataFrame:
    """One status per order: paid, paid_late, timeout, pay_without_create."""
    return orders.order_outcomes(df, within).select("order_id", "status")


def order_deadline_check(df: DataFrame, within: int = orders.WITHIN) -> DataFrame:
    """Verdict at the deadline for orders created before any pay."""
    first = (df.groupBy("order_id")
             .agg(F.min(F.when(F.col("event_type") == orders.CREATE, F.struct("ts", "seq"))).alias("c"),
                  F.min(F.when(F.col("event_type") == orders.PAY, F.struct("ts", "seq"))).alias("p"))
             .where(F.col("c").isNotNull() & (F.col("p").isNull() | (F.col("c") < F.col("p")))))
    paid = F.col("p").isNotNull() & (F.col("p.ts") - F.col("c.ts") <= within)
    return first.select("order_id", F.when(paid, "paid").otherwise("timeout").alias("status"),
                        to_ts(F.col("c.ts") + within).alias("deadline"))


# ------------------------------------------------------------------ payments

def payment_interval_join(pays: DataFrame, receipts: DataFrame, lower: int = -5,
                          upper: int = 5) -> DataFrame:
    """Every pair with equal ``tx_id`` and receipt minus payment time in
    ``[lower, upper]``."""
    return payments.payment_receipt_pairs(pays, receipts, lower, upper)


def reconcile_payments(pays: DataFrame, receipts: DataFrame, tolerance: int | None = 5,
                       one_to_one: bool = False) -> DataFrame:
    """Matched pairs and leftovers with a ``status``. ``tolerance=None``
    matches on the transaction id alone; ``one_to_one`` keeps one waiting
    record per side, a newer one replacing an older one."""
    if one_to_one:
        return payments.reconcile_latest(pays, receipts, tolerance if tolerance is not None else 5)
    if tolerance is None:
        return payments.reconcile_on_id(pays, receipts)
    return payments.reconcile(pays, receipts, tolerance)


def unmatched_payments(pays: DataFrame, receipts: DataFrame, tolerance: int = 5) -> DataFrame:
    rec = payments.reconcile(pays, receipts, tolerance)
    return rec.where(F.col("status") == "unmatched_pay").select(
        F.col("pay_seq").alias("seq"), "order_id", "tx_id", to_ts("pay_ts").alias("ts"))


def unmatched_receipts(pays: DataFrame, receipts: DataFrame, tolerance: int = 5) -> DataFrame:
    rec = payments.reconcile(pays, receipts, tolerance)
    return rec.where(F.col("status") == "unmatched_receipt").select(
        F.col("receipt_seq").alias("seq"), "tx_id", "pay_channel", to_ts("receipt_ts").alias("ts"))
