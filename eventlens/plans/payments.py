"""Payment reconciliation: payments from ``order_log`` (rows with a
non-empty ``tx_id``, whatever their event type) against provider receipts
from ``receipt_log``.

A payment and a receipt match when their ``tx_id`` is equal (exact) and their
times are at most ``tolerance`` seconds apart. The join is an equi-join on
``tx_id`` and a time bucket: each receipt sits in one bucket of width
``2 * tolerance`` and each payment probes the (at most two) buckets its range
touches, so every pair is found once and a transaction id carrying a large
share of the rows is still spread over tasks by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_div, to_ts, utc_day
from eventlens.operators.scan import LAST, SUM, ordered_scan, prior_max, time_block
from eventlens.session import reuse
from eventlens.sources.tables import distinct_rows, read_log

# The reports of this module, each a function of (spark, root).
REPORTS = (
    "payment_receipt_join_job",
    "payment_reconcile_job",
    "unmatched_payments",
    "unmatched_receipts",
    "reconciliation_daily_summary",
    "payment_offset_distribution",
    "reconcile_payments_any_time",
    "reconcile_payments_latest",
    "live_payment_match_job",
)


TOLERANCE = 5


def payments(spark: SparkSession, root: str) -> DataFrame:
    """Distinct payments: ``seq, order_id, tx_id, ts``."""
    raw = read_log(spark, root, "order_log").where(F.col("tx_id") != "")
    return distinct_rows(raw, "order_log", "order_id", "tx_id", "ts")


def receipts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct receipts: ``seq, tx_id, pay_channel, ts``."""
    return distinct_rows(read_log(spark, root, "receipt_log"), "receipt_log",
                         "tx_id", "pay_channel", "ts")


def payment_receipt_pairs(pays: DataFrame, rcpts: DataFrame, lower: int = -TOLERANCE,
                          upper: int = TOLERANCE) -> DataFrame:
    """Every payment/receipt pair with equal ``tx_id`` and
    ``receipt ts - payment ts`` in ``[lower, upper]`` (both ends included).

    Columns: ``tx_id, order_id, pay_seq, pay_ts, receipt_seq, receipt_ts,
    pay_channel`` with times in epoch seconds.
    """
    width = max(1, upper - lower)
    p = pays.select("tx_id", "order_id", F.col("seq").alias("pay_seq"),
                    F.col("ts").alias("pay_ts"),
                    F.explode(F.sequence(floor_div(F.col("ts") + lower, width),
                                         floor_div(F.col("ts") + upper, width))).alias("_b"))
    r = rcpts.select(F.col("tx_id").alias("_rtx"), F.col("seq").alias("receipt_seq"),
                     F.col("ts").alias("receipt_ts"), "pay_channel",
                     floor_div("ts", width).alias("_rb"))
    cond = ((F.col("tx_id") == F.col("_rtx")) & (F.col("_b") == F.col("_rb"))
            & (F.col("receipt_ts") - F.col("pay_ts")).between(lower, upper))
    return p.join(r, cond, "inner").select("tx_id", "order_id", "pay_seq", "pay_ts",
                                           "receipt_seq", "receipt_ts", "pay_channel")


def _times(df: DataFrame) -> DataFrame:
    return df.withColumn("pay_ts", to_ts("pay_ts")).withColumn("receipt_ts", to_ts("receipt_ts"))


def payment_receipt_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Each payment with every receipt of its transaction within 5 s."""
    return _times(payment_receipt_pairs(payments(spark, root), receipts(spark, root)))


def unmatched_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments with no receipt of the transaction within 5 s."""
    rec = reconcile(payments(spark, root), receipts(spark, root))
    return rec.where(F.col("status") == "unmatched_pay").select(
        F.col("pay_seq").alias("seq"), "order_id", "tx_id", to_ts("pay_ts").alias("ts"))


def unmatched_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Receipts with no payment of the transaction within 5 s."""
    rec = reconcile(payments(spark, root), receipts(spark, root))
    return rec.where(F.col("status") == "unmatched_receipt").select(
        F.col("receipt_seq").alias("seq"), "tx_id", "pay_channel",
        to_ts("receipt_ts").alias("ts"))


def reconcile(pays: DataFrame, rcpts: DataFrame, tolerance: int = TOLERANCE) -> DataFrame:
    """Matched pairs and the leftovers of both sides in one frame with a
    ``status`` of ``matched``, ``unmatched_pay`` or ``unmatched_receipt``.

    One full outer join on transaction id and time bucket reads each side
    once. A receipt sits in a single bucket that every payment able to match
    it probes, so a receipt row without a payment is unmatched. A payment
    probes up to two buckets; a window per payment (its own rows only)
    keeps one row of a payment that matched nothing.
    """
    lower, upper = -tolerance, tolerance
    width = max(1, upper - lower)
    p = pays.select("tx_id", "order_id", F.col("seq").alias("pay_seq"),
                    F.col("ts").alias("pay_ts"),
                    F.explode(F.sequence(floor_div(F.col("ts") + lower, width),
                                         floor_div(F.col("ts") + upper, width))).alias("_b"))
    r = rcpts.select(F.col("tx_id").alias("_rtx"), F.col("seq").alias("receipt_seq"),
                     F.col("ts").alias("receipt_ts"), "pay_channel",
                     floor_div("ts", width).alias("_rb"))
    cond = ((F.col("tx_id") == F.col("_rtx")) & (F.col("_b") == F.col("_rb"))
            & (F.col("receipt_ts") - F.col("pay_ts")).between(lower, upper))
    joined = p.join(r, cond, "full_outer")
    # One partition per payment; receipt-only rows each get their own.
    owner = F.struct(F.col("pay_seq"), F.when(F.col("pay_seq").isNull(), F.col("receipt_seq")))
    w = Window.partitionBy(owner)
    hits = F.sum(F.col("receipt_seq").isNotNull().cast("int")).over(w)
    first_row = F.row_number().over(w.orderBy(F.col("_b").asc_nulls_last()))
    status = (F.when(F.col("pay_seq").isNull(), "unmatched_receipt")
              .when(F.col("receipt_seq").isNotNull(), "matched").otherwise("unmatched_pay"))
    rows = joined.select(status.alias("status"), F.coalesce("tx_id", "_rtx").alias("tx_id"),
                         "order_id", "pay_seq", "pay_ts", "receipt_seq", "receipt_ts",
                         "pay_channel", hits.alias("_hits"), first_row.alias("_first"))
    keep = ((F.col("status") != "unmatched_pay")
            | ((F.col("_hits") == 0) & (F.col("_first") == 1)))
    return rows.where(keep).drop("_hits", "_first")


def payment_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    """Matched pairs, payments without receipt and receipts without payment."""
    return _times(reconcile(payments(spark, root), receipts(spark, root)))


def reconciliation_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: matched pairs (by payment day), unmatched payments and
    unmatched receipts (each by its own day)."""
    rec = reconcile(payments(spark, root), receipts(spark, root))
    day = utc_day(F.coalesce(F.col("pay_ts"), F.col("receipt_ts")))
    return rec.groupBy(day.alias("day")).agg(
        F.count(F.when(F.col("status") == "matched", 1)).alias("matched"),
        F.count(F.when(F.col("status") == "unmatched_pay", 1)).alias("unmatched_pays"),
        F.count(F.when(F.col("status") == "unmatched_receipt", 1)).alias("unmatched_receipts"))


def payment_offset_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Matched pairs per whole-second offset, receipt minus payment."""
    pairs = payment_receipt_pairs(payments(spark, root), receipts(spark, root))
    return (pairs.groupBy((F.col("receipt_ts") - F.col("pay_ts")).cast("int").alias("offset_s"))
            .agg(F.count("*").alias("pairs")))


def reconcile_on_id(pays: DataFrame, rcpts: DataFrame) -> DataFrame:
    """Reconcile on ``tx_id`` alone: every payment/receipt pair of a
    transaction (``gap_s`` = receipt minus payment time), plus payments and
    receipts whose id the other side lacks.

    Written as an inner join and two anti-joins rather than one full outer
    join, so adaptive execution can split a transaction id holding a large
    share of the rows (its skew handling covers inner and anti-joins).
    """
    p = pays.select("tx_id", F.col("seq").alias("pay_seq"), F.col("ts").alias("pay_ts"))
    r = rcpts.select("tx_id", F.col("seq").alias("receipt_seq"), F.col("ts").alias("receipt_ts"))
    null_l = F.lit(None).cast("long")
    matched = p.join(r, "tx_id").select(
        F.lit("matched").alias("status"), "tx_id", "pay_seq", "receipt_seq",
        (F.col("receipt_ts") - F.col("pay_ts")).alias("gap_s"))
    lone_pays = p.join(r.select("tx_id"), "tx_id", "left_anti").select(
        F.lit("unmatched_pay").alias("status"), "tx_id", "pay_seq",
        null_l.alias("receipt_seq"), null_l.alias("gap_s"))
    lone_receipts = r.join(p.select("tx_id"), "tx_id", "left_anti").select(
        F.lit("unmatched_receipt").alias("status"), "tx_id", null_l.alias("pay_seq"),
        "receipt_seq", null_l.alias("gap_s"))
    return matched.unionByName(lone_pays).unionByName(lone_receipts)


def reconcile_payments_any_time(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile payments and receipts on the transaction id, whatever their times."""
    return reconcile_on_id(payments(spark, root), receipts(spark, root))


def reconcile_latest(pays: DataFrame, rcpts: DataFrame, tolerance: int = TOLERANCE,
                     clock: str = "ts") -> DataFrame:
    """Reconcile holding at most one waiting record per side and transaction.

    Per ``tx_id``, records are walked by time (payments first on ties, then
    ``seq``). A waiting record more than ``tolerance`` seconds older than the
    current one expires; a record finding a waiting record of the other side
    pairs with it; otherwise it waits, replacing a waiting record of its own
    side. At most one record is ever waiting, so a record pairs exactly when
    the previous record is of the other side, within ``tolerance``, and did
    not itself pair with the one before. Along a chain of such links records
    pair off from the start, so the state machine reduces to the parity of
    the position within the chain: two blocked scans, no per-key loop.

    ``clock`` names the column that orders the records and against which
    waiting ones expire, if that isn't their own time.
    """
    now = F.col(clock).alias("clock")
    recs = (pays.select("tx_id", F.lit(0).alias("side"), "seq", "ts", now)
            .unionByName(rcpts.select("tx_id", F.lit(1).alias("side"), "seq", "ts", now)))
    order = ["clock", "side", "seq"]
    # First pass: the previous record and each record's position.
    prev_rec = F.struct(F.col("side"), F.col("seq"), F.col("ts"))
    first = ordered_scan(recs, ["tx_id"], order, time_block("clock"),
                         [("_prev", LAST, prev_rec), ("_pos", SUM, F.lit(1))])
    link = (F.col("_prev").isNotNull() & (F.col("_prev.side") != F.col("side"))
            & (F.col("clock") - F.col("_prev.ts") <= tolerance))
    linked = first.select("tx_id", "side", "seq", "clock", (F.col("_pos") + 1).alias("_pos"),
                          F.col("_prev.side").alias("prev_side"),
                          F.col("_prev.seq").alias("prev_seq"),
                          F.coalesce(link, F.lit(False)).alias("_link"))
    # Second pass: position of the latest chain start at or before each record.
    starts = reuse(ordered_scan(linked, ["tx_id"], order, time_block("clock"),
                                [("_start_pos", LAST, F.when(~F.col("_link"), F.col("_pos")))],
                                inclusive=True))
    second = starts.where(F.col("_link") & (F.pmod(F.col("_pos") - F.col("_start_pos"), 2) == 1))
    matched = second.select(
        F.lit("matched").alias("status"), "tx_id",
        F.when(F.col("side") == 0, F.col("seq")).otherwise(F.col("prev_seq")).alias("pay_seq"),
        F.when(F.col("side") == 1, F.col("seq")).otherwise(F.col("prev_seq")).alias("receipt_seq"))
    paired = (second.select("side", "seq")
              .unionByName(second.select(F.col("prev_side").alias("side"),
                                         F.col("prev_seq").alias("seq"))))
    alone = recs.join(paired, ["side", "seq"], "left_anti")
    null_l = F.lit(None).cast("long")
    left = alone.select(
        F.when(F.col("side") == 0, "unmatched_pay").otherwise("unmatched_receipt").alias("status"),
        "tx_id", F.when(F.col("side") == 0, F.col("seq")).otherwise(null_l).alias("pay_seq"),
        F.when(F.col("side") == 1, F.col("seq")).otherwise(null_l).alias("receipt_seq"))
    return matched.unionByName(left)


def reconcile_payments_latest(spark: SparkSession, root: str) -> DataFrame:
    """Reconciliation where a newer waiting record replaces an older one."""
    return reconcile_latest(payments(spark, root), receipts(spark, root))


def live_payment_match_job(spark: SparkSession, root: str) -> DataFrame:
    """The same as the logs arrive: each side's clock is the latest time it has
    seen, and records meet in the order of those clocks, late ones included."""
    def arriving(rows: DataFrame) -> DataFrame:
        seen = prior_max(rows.select("tx_id", "seq", "ts"), "ts")
        return seen.withColumn("clock", F.greatest("prior_max", "ts"))

    return reconcile_latest(arriving(payments(spark, root)), arriving(receipts(spark, root)), clock="clock")


_PAY = "(SELECT DISTINCT seq, order_id, tx_id, ts FROM order_log WHERE tx_id <> '')"
_RCPT = "(SELECT DISTINCT seq, tx_id, pay_channel, ts FROM receipt_log)"
_PAIRS = f"""(SELECT p.tx_id, p.order_id, p.seq AS pay_seq, p.ts AS pay_ts, r.seq AS receipt_seq,
   r.ts AS receipt_ts, r.pay_channel FROM {_PAY} p JOIN {_RCPT} r
   ON p.tx_id = r.tx_id AND r.ts - p.ts BETWEEN -5 AND 5)"""
_RECONCILE = f"""(SELECT 'matched' AS status, * FROM {_PAIRS}
 UNION ALL SELECT 'unmatched_pay', tx_id, order_id, seq, ts, NULL, NULL, NULL FROM {_PAY}
   WHERE seq NOT IN (SELECT pay_seq FROM {_PAIRS})
 UNION ALL SELECT 'unmatched_receipt', tx_id, NULL, NULL, NULL, seq, ts, pay_channel FROM {_RCPT}
   WHERE seq NOT IN (SELECT receipt_seq FROM {_PAIRS}))"""

PAYMENT_RECEIPT_JOIN_JOB_SQL = f"""
SELECT tx_id, order_id, pay_seq, make_timestamp((pay_ts) * 1000000) AS pay_ts, receipt_seq,
       make_timestamp((receipt_ts) * 1000000) AS receipt_ts, pay_channel FROM {_PAIRS}
"""

PAYMENT_RECONCILE_JOB_SQL = f"""
SELECT status, tx_id, order_id, pay_seq, make_timestamp((pay_ts) * 1000000) AS pay_ts, receipt_seq,
       make_timestamp((receipt_ts) * 1000000) AS receipt_ts, pay_channel FROM {_RECONCILE}
"""

UNMATCHED_PAYMENTS_SQL = f"""
SELECT seq, order_id, tx_id, make_timestamp((ts) * 1000000) AS ts FROM {_PAY}
WHERE seq NOT IN (SELECT pay_seq FROM {_PAIRS})
"""

UNMATCHED_RECEIPTS_SQL = f"""
SELECT seq, tx_id, pay_channel, make_timestamp((ts) * 1000000) AS ts FROM {_RCPT}
WHERE seq NOT IN (SELECT receipt_seq FROM {_PAIRS})
"""

RECONCILIATION_DAILY_SUMMARY_SQL = f"""
SELECT CAST(make_timestamp((coalesce(pay_ts, receipt_ts)) * 1000000) AS DATE) AS day,
       count(*) FILTER (WHERE status = 'matched') AS matched,
       count(*) FILTER (WHERE status = 'unmatched_pay') AS unmatched_pays,
       count(*) FILTER (WHERE status = 'unmatched_receipt') AS unmatched_receipts
FROM {_RECONCILE} GROUP BY 1
"""

PAYMENT_OFFSET_DISTRIBUTION_SQL = f"""
SELECT CAST(receipt_ts - pay_ts AS INTEGER) AS offset_s, count(*) AS pairs FROM {_PAIRS} GROUP BY 1
"""

RECONCILE_PAYMENTS_ANY_TIME_SQL = f"""
SELECT CASE WHEN p.seq IS NULL THEN 'unmatched_receipt' WHEN r.seq IS NULL THEN 'unmatched_pay'
            ELSE 'matched' END AS status, coalesce(p.tx_id, r.tx_id) AS tx_id,
       p.seq AS pay_seq, r.seq AS receipt_seq, r.ts - p.ts AS gap_s
FROM {_PAY} p FULL OUTER JOIN {_RCPT} r ON p.tx_id = r.tx_id
"""
