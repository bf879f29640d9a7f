"""Login-failure alerts.

Two rules look at the same log differently. In arrival order (``seq``), a
failure warns when the user's directly preceding event is a failure stamped
less than 2 s before it; the gap is signed, so a failure stamped earlier than
the previous one always warns. In event-time order (``ts``, then ``seq``), two
directly adjacent failures less than 3 s apart warn, overlapping pairs
included. Any other event between two failures breaks the pair.

The first rule finds the previous event of the user by a blocked scan; the
others are sequence patterns (``eventlens.operators.patterns``). Either way an
account under a brute-force attack (one huge key) is processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import to_ts
from eventlens.operators.patterns import match_adjacent, match_series
from eventlens.operators.scan import SUM, ordered_scan, previous_row, prior_max, seq_block, time_block
from eventlens.sources.tables import distinct_rows, read_log

# The reports of this module, each a function of (spark, root).
REPORTS = (
    "login_fail_job",
    "login_failure_pattern",
    "login_fail_pattern_job",
    "login_failure_burst",
    "login_alert_comparison",
    "login_breach_job",
    "login_burst_job",
)


FAIL = "fail"
ARRIVAL_WITHIN = 2
PATTERN_WITHIN = 3
LATE_DELAY = 5
ARRIVAL_MESSAGE = "login fail in 2 seconds "
PATTERN_MESSAGE = "login fail !"
IS_FAILURE, IS_SUCCESS = f"event_type = '{FAIL}'", "event_type = 'success'"
BREACH_FAILURES, BREACH_WITHIN = 3, 60
BURST_GAP = 2


def logins(spark: SparkSession, root: str) -> DataFrame:
    return distinct_rows(read_log(spark, root, "login_log"), "login_log",
                         "user_id", "event_type", "ts")


def arrival_order_failures(events: DataFrame, within: int = ARRIVAL_WITHIN) -> DataFrame:
    """Failures following a failure of the same user in arrival order,
    less than ``within`` seconds after it (signed gap)."""
    # Arrival numbers of one busy account can span every block of the log,
    # so the per-block summary is itself scanned in blocks.
    prev = previous_row(events, ["user_id"], ["seq"], seq_block("seq"), ["event_type", "ts"],
                        levels=2)
    return prev.where((F.col("event_type") == FAIL) & (F.col("prev_event_type") == FAIL)
                      & (F.col("ts") < F.col("prev_ts") + within))


def event_time_failure_pairs(events: DataFrame, within: int = PATTERN_WITHIN) -> DataFrame:
    """Adjacent failures of a user in event-time order less than ``within``
    seconds apart; ``prev_seq``/``prev_ts`` describe the earlier one."""
    pairs = match_adjacent(events, ["user_id"], [IS_FAILURE, IS_FAILURE], within)
    return pairs.select(*events.columns, F.col("first.seq").alias("prev_seq"), F.col("first.ts").alias("prev_ts"))


def login_fail_job(spark: SparkSession, root: str) -> DataFrame:
    """Arrival-order warnings, as the streaming job writes them."""
    hits = arrival_order_failures(logins(spark, root))
    return hits.select("user_id", to_ts("prev_ts").alias("first_fail_ts"),
                       to_ts("ts").alias("last_fail_ts"), F.lit(ARRIVAL_MESSAGE).alias("message"))


def login_failure_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Backfill of event-time failure pairs, with the sequence numbers of both."""
    hits = event_time_failure_pairs(logins(spark, root))
    return hits.select("user_id", F.col("prev_seq").alias("first_seq"),
                       F.col("seq").alias("last_seq"), to_ts("prev_ts").alias("first_fail_ts"),
                       to_ts("ts").alias("last_fail_ts"), F.lit(PATTERN_MESSAGE).alias("message"))


def on_time(events: DataFrame, delay: int = LATE_DELAY) -> DataFrame:
    """Events that are not late: stamped after the latest earlier time minus ``delay`` seconds."""
    seen = prior_max(events, "ts")
    return seen.where(F.col("prior_max").isNull() | (F.col("ts") > F.col("prior_max") - delay)).drop("prior_max")


def login_fail_pattern_job(spark: SparkSession, root: str) -> DataFrame:
    """Event-time failure pairs as the streaming job finds them: an event at
    or below the watermark (latest earlier time minus 5 s) is dropped first."""
    hits = event_time_failure_pairs(on_time(logins(spark, root)))
    return hits.select("user_id", to_ts("prev_ts").alias("first_fail_ts"),
                       to_ts("ts").alias("last_fail_ts"), F.lit(PATTERN_MESSAGE).alias("message"))


def login_breach_job(spark: SparkSession, root: str, min_failures: int = BREACH_FAILURES,
                     within: int = BREACH_WITHIN) -> DataFrame:
    """Logins that succeed right after ``min_failures`` failures within
    ``within`` seconds: someone may have guessed the password. Late events are
    dropped as the streaming job does."""
    events = distinct_rows(read_log(spark, root, "login_log"), "login_log", "user_id", "ip", "event_type", "ts")
    hits = match_series(on_time(events), ["user_id"], IS_FAILURE, IS_SUCCESS, min_failures, within)
    return hits.select("seq", "user_id", "ip", F.col("series_count").alias("fail_count"),
                       to_ts("series_start").alias("first_fail_ts"), to_ts("ts").alias("success_ts"))


def login_burst_job(spark: SparkSession, root: str, min_failures: int = 2, gap: int = BURST_GAP) -> DataFrame:
    """One row per burst of failures: directly adjacent ones, each less than
    ``gap`` seconds after the one before, however long the burst lasts."""
    events = on_time(logins(spark, root))
    goes_on = event_time_failure_pairs(events, gap).select("seq", F.lit(0).alias("begins"))
    fails = events.where(IS_FAILURE).join(goes_on, "seq", "left")
    numbered = ordered_scan(fails, ["user_id"], ["ts", "seq"], time_block("ts"),
                            [("burst", SUM, F.coalesce("begins", F.lit(1)))], inclusive=True)
    bursts = (numbered.groupBy("user_id", "burst").agg(F.min("ts").alias("a"), F.max("ts").alias("b"), F.count("*").alias("n"))
              .where(F.col("n") >= min_failures))
    return bursts.select("user_id", to_ts("a").alias("first_fail_ts"), to_ts("b").alias("last_fail_ts"),
                         F.col("n").alias("fail_count"), burst_message(F.col("n"), gap).alias("message"))


def burst_message(count: F.Column, gap: int) -> F.Column:
    return F.concat(F.lit(f"login fail in {gap} seconds for "), count.cast("string"), F.lit("times"))


def failure_bursts(events: DataFrame, min_failures: int = 2, within: int = 2) -> DataFrame:
    """Failures that complete ``min_failures`` adjacent failures (no other
    event between) spanning less than ``within`` seconds, in event-time order.
    ``first_ts`` is the time of the first of them."""
    if min_failures < 2:
        raise ValueError("min_failures must be at least 2")
    hits = match_adjacent(events, ["user_id"], [IS_FAILURE] * min_failures, within)
    return hits.select(*events.columns, F.col("first.ts").alias("first_ts"))


def login_failure_burst(spark: SparkSession, root: str, min_failures: int = 2,
                        within: int = 2) -> DataFrame:
    """Warn when ``min_failures`` failures follow each other with no success
    between, within less than ``within`` seconds in event-time order."""
    hits = failure_bursts(logins(spark, root), min_failures, within)
    message = f"login fail in {within} seconds for {min_failures}times"
    return hits.select("user_id", to_ts("first_ts").alias("first_fail_ts"),
                       to_ts("ts").alias("last_fail_ts"),
                       F.lit(min_failures).cast("int").alias("fail_count"),
                       F.lit(message).alias("message"))


def login_alert_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per user, warnings of the arrival-order rule next to those of the
    event-time rule."""
    events = logins(spark, root)
    arrival = arrival_order_failures(events).groupBy("user_id").agg(
        F.count("*").alias("arrival_warnings"))
    pattern = event_time_failure_pairs(events).groupBy("user_id").agg(
        F.count("*").alias("pattern_warnings"))
    both = arrival.join(pattern, "user_id", "full_outer")
    return both.select("user_id", F.coalesce("arrival_warnings", F.lit(0)).alias("arrival_warnings"),
                       F.coalesce("pattern_warnings", F.lit(0)).alias("pattern_warnings"))


_LOGINS = "(SELECT DISTINCT seq, user_id, event_type, ts FROM login_log)"
_ARRIVAL = f"""(SELECT * FROM (SELECT *, lag(event_type) OVER w AS pe, lag(ts) OVER w AS pt
   FROM {_LOGINS} WINDOW w AS (PARTITION BY user_id ORDER BY seq))
   WHERE event_type = 'fail' AND pe = 'fail' AND ts < pt + 2)"""
_PAIRS_OF = """(SELECT * FROM (SELECT *, lag(event_type) OVER w AS pe, lag(ts) OVER w AS pt,
   lag(seq) OVER w AS ps FROM {src} WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
   WHERE event_type = 'fail' AND pe = 'fail' AND ts - pt < 3)"""

LOGIN_FAIL_JOB_SQL = f"""
SELECT user_id, make_timestamp((pt) * 1000000) AS first_fail_ts, make_timestamp((ts) * 1000000) AS last_fail_ts,
       'login fail in 2 seconds ' AS message FROM {_ARRIVAL}
"""

LOGIN_FAILURE_PATTERN_SQL = f"""
SELECT user_id, ps AS first_seq, seq AS last_seq, make_timestamp((pt) * 1000000) AS first_fail_ts,
       make_timestamp((ts) * 1000000) AS last_fail_ts, 'login fail !' AS message
FROM {_PAIRS_OF.format(src=_LOGINS)}
"""

LOGIN_FAIL_PATTERN_JOB_SQL = f"""
SELECT user_id, make_timestamp((pt) * 1000000) AS first_fail_ts, make_timestamp((ts) * 1000000) AS last_fail_ts,
       'login fail !' AS message
FROM {_PAIRS_OF.format(src='''(SELECT * FROM (SELECT *, max(ts) OVER (ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM ''' + _LOGINS + ''')
      WHERE m IS NULL OR ts > m - 5)''')}
"""

LOGIN_FAILURE_BURST_SQL = f"""
SELECT user_id, make_timestamp((pt) * 1000000) AS first_fail_ts, make_timestamp((ts) * 1000000) AS last_fail_ts,
       2 AS fail_count, 'login fail in 2 seconds for 2times' AS message
FROM (SELECT * FROM (SELECT *, lag(event_type) OVER w AS pe, lag(ts) OVER w AS pt
      FROM {_LOGINS} WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
      WHERE event_type = 'fail' AND pe = 'fail' AND ts - pt < 2)
"""

LOGIN_ALERT_COMPARISON_SQL = f"""
WITH a AS (SELECT user_id, count(*) AS n FROM {_ARRIVAL} GROUP BY user_id),
p AS (SELECT user_id, count(*) AS n FROM {_PAIRS_OF.format(src=_LOGINS)} GROUP BY user_id)
SELECT coalesce(a.user_id, p.user_id) AS user_id, coalesce(a.n, 0) AS arrival_warnings,
       coalesce(p.n, 0) AS pattern_warnings
FROM a FULL OUTER JOIN p ON a.user_id = p.user_id
"""

_ON_TIME = """(SELECT * FROM (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
   FROM (SELECT DISTINCT seq, user_id, ip, event_type, ts FROM login_log)) WHERE m IS NULL OR ts > m - 5)"""

LOGIN_BREACH_JOB_SQL = f"""
WITH e AS (SELECT *, coalesce(sum(CASE WHEN event_type = 'fail' THEN 0 ELSE 1 END) OVER (PARTITION BY user_id
             ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run FROM {_ON_TIME})
SELECT s.seq, s.user_id, s.ip, count(*) AS fail_count, make_timestamp(min(f.ts) * 1000000) AS first_fail_ts,
       make_timestamp(s.ts * 1000000) AS success_ts
FROM e s JOIN e f ON s.user_id = f.user_id AND s.run = f.run AND f.event_type = 'fail' AND s.ts - f.ts < 60
WHERE s.event_type = 'success' GROUP BY s.seq, s.user_id, s.ip, s.ts HAVING count(*) >= 3
"""

LOGIN_BURST_JOB_SQL = f"""
WITH e AS (SELECT *, lag(event_type) OVER w AS pe, lag(ts) OVER w AS pt FROM {_ON_TIME}
           WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
b AS (SELECT *, sum(CASE WHEN pe = 'fail' AND ts - pt < 2 THEN 0 ELSE 1 END) OVER (PARTITION BY user_id
        ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS burst FROM e WHERE event_type = 'fail')
SELECT user_id, make_timestamp(min(ts) * 1000000) AS first_fail_ts, make_timestamp(max(ts) * 1000000) AS last_fail_ts,
       count(*) AS fail_count, 'login fail in 2 seconds for ' || count(*) || 'times' AS message
FROM b GROUP BY user_id, burst HAVING count(*) >= 2
"""
