"""Order payment timeouts and statuses.

Two views of one rule, "an order must be paid within 15 minutes of its
creation". The pattern view matches each ``create`` with the first later
``pay`` of the order in event-time order (``ts``, then ``seq``). The status
view gives every order one outcome from its earliest create time ``c`` and
earliest pay time ``p``:

============================  =============================================
``paid``                      ``p - c < 900 s`` (a pay stamped before the
                              create counts as paid)
``paid_late``                 ``p - c >= 900 s``
``timeout``                   no pay
``pay_without_create``        no create
============================  =============================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_div, to_ts
from eventlens.operators.patterns import match_followed_by
from eventlens.operators.scan import prior_max
from eventlens.plans.payments import payments, receipts, reconcile
from eventlens.sources.tables import distinct_rows, read_log

# The reports of this module, each a function of (spark, root).
REPORTS = (
    "orders_paid_in_time",
    "orders_timed_out",
    "order_timeout_job",
    "order_status_job",
    "order_status_stream",
    "order_deadline_check",
    "order_deadline_job",
    "order_hourly_kpis",
    "order_settlement",
)


WITHIN = 900
CREATE, PAY = "create", "pay"
STATUS_MESSAGES = {
    # status: the alert text each outcome is reported with, spelt as deployed
    "paid": "payed successfully",
    "paid_late": "payed but already timeout",
    "timeout": "order timeout",
    "pay_without_create": "already payed but not found create log",
}
PAID_RESULT, TIMEOUT_RESULT = "payed successfully", "timeout"
DEADLINE_MESSAGES = {"paid": "order payed sucessfully", "timeout": "order timeout"}


def order_events(spark: SparkSession, root: str) -> DataFrame:
    return distinct_rows(read_log(spark, root, "order_log"), "order_log",
                         "order_id", "event_type", "tx_id", "ts")


# ------------------------------------------------------------- pattern view

def match_creates(events: DataFrame, within: int = WITHIN) -> DataFrame:
    """Every ``create`` with the next ``pay`` of its order after it in
    (ts, seq) order, if that came less than ``within`` seconds later:
    ``matched``, ``pay_seq`` and ``pay_ts_s``."""
    found = match_followed_by(events, ["order_id"], [f"event_type = '{CREATE}'", f"event_type = '{PAY}'"], within)
    return found.select(
        "order_id", F.col("seq").alias("create_seq"), F.col("ts").alias("create_ts_s"),
        F.get("next", F.lit(0))["seq"].alias("pay_seq"), F.get("next", F.lit(0))["ts"].alias("pay_ts_s"),
        F.col("next").isNotNull().alias("matched"))


def orders_paid_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Creates matched by the next payment of the order within 15 minutes."""
    m = match_creates(order_events(spark, root)).where("matched")
    return m.select("order_id", "create_seq", to_ts("create_ts_s").alias("create_ts"), "pay_seq",
                    to_ts("pay_ts_s").alias("pay_ts"))


def orders_timed_out(spark: SparkSession, root: str) -> DataFrame:
    """Creates with no payment of the order within the next 15 minutes."""
    m = match_creates(order_events(spark, root)).where(~F.col("matched"))
    return m.select("order_id", "create_seq", to_ts("create_ts_s").alias("create_ts"),
                    to_ts(F.col("create_ts_s") + WITHIN).alias("deadline"))


def order_timeout_job(spark: SparkSession, root: str) -> DataFrame:
    """The streaming pattern job's output over the log in arrival order: an
    event stamped before the latest earlier event time is late and ignored;
    each remaining create is reported paid or timed out."""
    events = prior_max(order_events(spark, root), "ts")
    on_time = events.where(F.col("prior_max").isNull() | (F.col("ts") >= F.col("prior_max")))
    m = match_creates(on_time.drop("prior_max"))
    return m.select("order_id", "create_seq", to_ts("create_ts_s").alias("create_ts"),
                    F.when(F.col("matched"), F.lit(PAID_RESULT)).otherwise(F.lit(TIMEOUT_RESULT))
                    .alias("result"))


# -------------------------------------------------------------- status view

def order_outcomes(events: DataFrame, within: int = WITHIN) -> DataFrame:
    """One row per order with a create or pay: ``c``, ``p`` (earliest create
    and pay times, epoch seconds) and ``status``. A grouped aggregate with
    map-side partial aggregation, so a hot order costs nothing extra."""
    per_order = (events.where(F.col("event_type").isin(CREATE, PAY))
                 .groupBy("order_id")
                 .agg(F.min(F.when(F.col("event_type") == CREATE, F.col("ts"))).alias("c"),
                      F.min(F.when(F.col("event_type") == PAY, F.col("ts"))).alias("p")))
    status = (F.when(F.col("c").isNull(), "pay_without_create")
              .when(F.col("p").isNull(), "timeout")
              .when(F.col("p") - F.col("c") < within, "paid")
              .otherwise("paid_late"))
    return per_order.withColumn("status", status)


def _message(status: F.Column) -> F.Column:
    expr = None
    for s, msg in STATUS_MESSAGES.items():
        expr = (F.when(status == s, msg) if expr is None else expr.when(status == s, msg))
    return expr


def order_status_job(spark: SparkSession, root: str) -> DataFrame:
    """One final status and its message per order."""
    out = order_outcomes(order_events(spark, root))
    return out.select("order_id", "status", _message(F.col("status")).alias("message"))


def order_hourly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Orders per hour of their first create or pay, split by outcome."""
    out = order_outcomes(order_events(spark, root))
    hour = floor_div(F.least("c", "p"), 3600) * 3600
    counts = out.groupBy(hour.alias("_h")).agg(
        F.count("*").alias("orders"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(s)
          for s in ("paid", "paid_late", "timeout", "pay_without_create")])
    return counts.select(to_ts("_h").alias("window_start"), "orders", "paid", "paid_late",
                         "timeout", "pay_without_create")


def order_deadline_check(spark: SparkSession, root: str, within: int = WITHIN) -> DataFrame:
    """For orders whose first create precedes any pay, the verdict at the
    15-minute deadline: paid if the pay came at most 900 s after."""
    ev = order_events(spark, root)
    first = (ev.groupBy("order_id")
             .agg(F.min(F.when(F.col("event_type") == CREATE, F.struct("ts", "seq"))).alias("c"),
                  F.min(F.when(F.col("event_type") == PAY, F.struct("ts", "seq"))).alias("p"))
             .where(F.col("c").isNotNull() & (F.col("p").isNull() | (F.col("c") < F.col("p")))))
    paid = F.col("p").isNotNull() & (F.col("p.ts") - F.col("c.ts") <= within)
    status = F.when(paid, "paid").otherwise("timeout")
    return first.select("order_id", status.alias("status"),
                        F.when(paid, DEADLINE_MESSAGES["paid"])
                        .otherwise(DEADLINE_MESSAGES["timeout"]).alias("message"),
                        to_ts(F.col("c.ts") + within).alias("deadline"))


def order_deadline_job(spark: SparkSession, root: str, within: int = WITHIN) -> DataFrame:
    """The verdict that a live job gives at each created order's deadline: a
    pay counts if it is stamped in time and also arrives before the log's
    clock, the latest time seen so far, has passed the deadline. Orders whose
    first pay arrives before their first create are left out.

    A pay is in time when the later of its own time and the clock before it is
    within the deadline, so its order only has to keep the least of these: one
    aggregate without a join, whatever the number of events of an order.
    """
    events = prior_max(order_events(spark, root), "ts").where(F.col("event_type").isin(CREATE, PAY))
    is_pay = F.col("event_type") == PAY
    per_order = events.groupBy("order_id").agg(
        F.min(F.when(~is_pay, F.struct("seq", "ts"))).alias("c"), F.min(F.when(is_pay, F.col("seq"))).alias("first_pay"),
        F.min(F.when(is_pay, F.greatest("ts", "prior_max"))).alias("known"))
    created = per_order.where(F.col("c").isNotNull() & (F.col("first_pay").isNull() | (F.col("first_pay") > F.col("c.seq"))))
    deadline = F.col("c.ts") + within
    status = F.when(F.col("known") <= deadline, "paid").otherwise("timeout")
    return created.select("order_id", status.alias("status"), deadline_message(status).alias("message"),
                          to_ts(deadline).alias("deadline"))


def deadline_message(status: F.Column) -> F.Column:
    return F.when(status == "paid", DEADLINE_MESSAGES["paid"]).otherwise(DEADLINE_MESSAGES["timeout"])


def order_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Each order's status and whether a provider receipt confirmed its payment."""
    out = order_outcomes(order_events(spark, root))
    rec = reconcile(payments(spark, root), receipts(spark, root))
    per_order = (rec.where(F.col("order_id").isNotNull()).groupBy("order_id")
                 .agg(F.max((F.col("status") == "matched").cast("int")).alias("_r")))
    joined = out.join(per_order, "order_id", "left")
    receipt_status = (F.when(F.col("_r") == 1, "receipted").when(F.col("_r") == 0, "no_receipt")
                      .otherwise("no_payment"))
    return joined.select("order_id", "status", receipt_status.alias("receipt_status"))


def order_status_stream(spark: SparkSession, root: str, within: int = WITHIN) -> DataFrame:
    """Each order's status with the event time at which a streaming job with
    per-order event-time deadlines can emit it: ``paid`` once both events
    are seen, ``paid_late`` when the late pay arrives, ``timeout`` at the
    create's deadline, ``pay_without_create`` at the pay's deadline."""
    out = order_outcomes(order_events(spark, root), within)
    known = (F.when(F.col("status") == "paid", F.greatest("c", "p"))
             .when(F.col("status") == "paid_late", F.col("p"))
             .when(F.col("status") == "timeout", F.col("c") + within)
             .otherwise(F.col("p") + within))
    return out.select("order_id", "status", _message(F.col("status")).alias("message"),
                      to_ts(known).alias("emitted_at"))


_ORDERS = "(SELECT DISTINCT seq, order_id, event_type, tx_id, ts FROM order_log)"
_MATCH = f"""(SELECT c.order_id, c.seq AS create_seq, c.ts AS cts,
       (SELECT min((p.ts, p.seq)) FROM {_ORDERS} p WHERE p.order_id = c.order_id
        AND p.event_type = 'pay' AND (p.ts, p.seq) > (c.ts, c.seq)) AS np
  FROM {_ORDERS} c WHERE c.event_type = 'create')"""

ORDERS_PAID_IN_TIME_SQL = f"""
SELECT order_id, create_seq, make_timestamp((cts) * 1000000) AS create_ts, np[2] AS pay_seq,
       make_timestamp((np[1]) * 1000000) AS pay_ts FROM {_MATCH} WHERE np[1] - cts < 900
"""

ORDERS_TIMED_OUT_SQL = f"""
SELECT order_id, create_seq, make_timestamp((cts) * 1000000) AS create_ts, make_timestamp((cts + 900) * 1000000) AS deadline
FROM {_MATCH} WHERE np IS NULL OR np[1] - cts >= 900
"""

_OUTCOMES = f"""(SELECT order_id, c, p, CASE WHEN c IS NULL THEN 'pay_without_create'
    WHEN p IS NULL THEN 'timeout' WHEN p - c < 900 THEN 'paid' ELSE 'paid_late' END AS status
  FROM (SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS c,
               min(ts) FILTER (WHERE event_type = 'pay') AS p
        FROM {_ORDERS} WHERE event_type IN ('create', 'pay') GROUP BY order_id))"""

ORDER_STATUS_JOB_SQL = f"""
SELECT order_id, status, CASE status WHEN 'paid' THEN 'payed successfully'
  WHEN 'paid_late' THEN 'payed but already timeout' WHEN 'timeout' THEN 'order timeout'
  ELSE 'already payed but not found create log' END AS message FROM {_OUTCOMES}
"""

ORDER_HOURLY_KPIS_SQL = f"""
SELECT make_timestamp(least(c, p) // 3600 * 3600 * 1000000) AS window_start, count(*) AS orders,
       count(*) FILTER (WHERE status = 'paid') AS paid,
       count(*) FILTER (WHERE status = 'paid_late') AS paid_late,
       count(*) FILTER (WHERE status = 'timeout') AS timeout,
       count(*) FILTER (WHERE status = 'pay_without_create') AS pay_without_create
FROM {_OUTCOMES} GROUP BY 1
"""

ORDER_DEADLINE_CHECK_SQL = f"""
WITH f AS (SELECT order_id, min((ts, seq)) FILTER (WHERE event_type = 'create') AS c,
                  min((ts, seq)) FILTER (WHERE event_type = 'pay') AS p
           FROM {_ORDERS} GROUP BY order_id)
SELECT order_id, CASE WHEN p IS NOT NULL AND p[1] - c[1] <= 900 THEN 'paid' ELSE 'timeout' END
         AS status,
       CASE WHEN p IS NOT NULL AND p[1] - c[1] <= 900 THEN 'order payed sucessfully'
            ELSE 'order timeout' END AS message,
       make_timestamp((c[1] + 900) * 1000000) AS deadline
FROM f WHERE c IS NOT NULL AND (p IS NULL OR c < p)
"""

ORDER_TIMEOUT_JOB_SQL = f"""
WITH e AS (SELECT * FROM (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
           AND 1 PRECEDING) AS m FROM {_ORDERS}) WHERE m IS NULL OR ts >= m),
mt AS (SELECT c.order_id, c.seq AS create_seq, c.ts AS cts,
         (SELECT min((p.ts, p.seq)) FROM e p WHERE p.order_id = c.order_id
          AND p.event_type = 'pay' AND (p.ts, p.seq) > (c.ts, c.seq)) AS np
       FROM e c WHERE c.event_type = 'create')
SELECT order_id, create_seq, make_timestamp((cts) * 1000000) AS create_ts,
       CASE WHEN np[1] - cts < 900 THEN 'payed successfully' ELSE 'timeout' END AS result
FROM mt
"""

ORDER_SETTLEMENT_SQL = f"""
WITH pay AS (SELECT * FROM {_ORDERS} WHERE tx_id <> ''),
r AS (SELECT DISTINCT seq, tx_id, ts FROM receipt_log),
ok AS (SELECT DISTINCT pay.order_id FROM pay JOIN r ON pay.tx_id = r.tx_id
       AND abs(r.ts - pay.ts) <= 5)
SELECT o.order_id, o.status,
       CASE WHEN o.order_id IN (SELECT order_id FROM ok) THEN 'receipted'
            WHEN o.order_id IN (SELECT order_id FROM pay) THEN 'no_receipt'
            ELSE 'no_payment' END AS receipt_status
FROM {_OUTCOMES} o
"""

ORDER_DEADLINE_JOB_SQL = f"""
WITH e AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock FROM {_ORDERS}),
c AS (SELECT order_id, min(seq) AS seq, arg_min(ts, seq) + 900 AS deadline FROM e WHERE event_type = 'create' GROUP BY order_id)
SELECT order_id, CASE WHEN paid THEN 'paid' ELSE 'timeout' END AS status,
       CASE WHEN paid THEN 'order payed sucessfully' ELSE 'order timeout' END AS message,
       make_timestamp(deadline * 1000000) AS deadline
FROM (SELECT *, EXISTS (SELECT 1 FROM e WHERE e.order_id = c.order_id AND e.event_type = 'pay' AND e.ts <= c.deadline
                        AND (e.clock IS NULL OR e.clock <= c.deadline)) AS paid
      FROM c WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.order_id = c.order_id AND e.event_type = 'pay' AND e.seq < c.seq))
"""
