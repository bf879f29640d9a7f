"""Jobs over the raw message feed: typed ingestion per topic, the quarantine
of rejected messages, and trending items computed straight from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import join_path
from eventlens.sources import feed as feed_parser
from eventlens.sources.tables import log_rows, read_log
from eventlens.plans.traffic import top_items

# The reports of this module, each a function of (spark, root).
REPORTS = (
    "ingest_user_behavior",
    "ingest_ad_clicks",
    "ingest_logins",
    "ingest_orders",
    "ingest_receipts",
    "feed_quarantine",
    "feed_ingest_job",
    "hot_items_from_feed",
)



def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, root, "feed_messages")


def ingest_user_behavior(spark: SparkSession, root: str) -> DataFrame:
    """Accepted ``user_behavior`` messages as typed behaviour events."""
    return feed_parser.accepted(_feed(spark, root), "user_behavior")


def ingest_ad_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Accepted ``ad_clicks`` messages as typed click events."""
    return feed_parser.accepted(_feed(spark, root), "ad_clicks")


def ingest_logins(spark: SparkSession, root: str) -> DataFrame:
    """Accepted ``logins`` messages as typed login events."""
    return feed_parser.accepted(_feed(spark, root), "logins")


def ingest_orders(spark: SparkSession, root: str) -> DataFrame:
    """Accepted ``orders`` messages; an empty transaction id stays empty."""
    return feed_parser.accepted(_feed(spark, root), "orders")


def ingest_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted ``receipts`` messages as typed receipt events."""
    return feed_parser.accepted(_feed(spark, root), "receipts")


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every message its topic's parser rejects, with the raw value and reason."""
    return feed_parser.rejected(_feed(spark, root))


def feed_ingest_summary(feed: DataFrame) -> DataFrame:
    """Per topic: distinct messages, accepted and rejected, in one pass."""
    return feed_parser.judged(feed).groupBy("topic").agg(
        F.count("*").alias("messages"), F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        F.count("reason").alias("rejected"))


def feed_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Split the feed by topic and parse each topic; returns the per-topic
    counts of messages, accepted and rejected ones. ``write_feed_tables``
    writes the typed tables and the quarantine."""
    return feed_ingest_summary(_feed(spark, root))


def write_feed_tables(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write one typed Parquet table per topic and the quarantine under
    ``out``; overwriting makes a retried run safe. Returns the paths."""
    feed = _feed(spark, root)
    paths = {}
    for topic in feed_parser.TOPICS:
        paths[topic] = join_path(out, topic)
        feed_parser.accepted(feed, topic).write.mode("overwrite").parquet(paths[topic])
    paths["quarantine"] = join_path(out, "quarantine")
    feed_parser.rejected(feed).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def hot_items_from_feed(spark: SparkSession, root: str) -> DataFrame:
    """Top three viewed items per hour sliding by five minutes, from the
    ``user_behavior`` topic of the feed (rejected messages ignored)."""
    parsed = feed_parser.parse_topic(feed_parser.topic_messages(_feed(spark, root), "user_behavior"),
                                     "user_behavior")
    views = parsed.where(F.col("reason").isNull() & (F.col("behavior") == "pv"))
    return top_items(views.select("item_id", "ts"), rows=log_rows(spark, root, "feed_messages"))


_FIELDS = """(SELECT DISTINCT topic, kafka_partition, kafka_offset, value,
   string_split(value, ',') AS f FROM feed_messages)"""


def _strip(i: int) -> str:
    return f"regexp_replace(f[{i + 1}], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _num(i: int, t: str = "BIGINT", lo: int | None = None, hi: int | None = None) -> str:
    s = _strip(i)
    v = f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS {t}) END"
    if lo is not None:
        v = f"CASE WHEN ({v}) BETWEEN {lo} AND {hi} THEN ({v}) END"
    return v


def _ts(i: int) -> str:
    return _num(i, "BIGINT", 0, 253402300799)


_REASONS = {
    "user_behavior": (5, [_num(0), _num(1), _num(2, "INTEGER"), _ts(4)]),
    "ad_clicks": (5, [_num(0), _num(1), _ts(4)]),
    "logins": (4, [_num(0), _ts(3)]),
    "orders": (4, [_num(0), _ts(3)]),
    "receipts": (3, [_ts(2)]),
}


def _reason(topic: str) -> str:
    n, nums = _REASONS[topic]
    bad = " OR ".join(f"({x}) IS NULL" for x in nums)
    return f"CASE WHEN len(f) < {n} THEN 'too_few_fields' WHEN {bad} THEN 'bad_number' END"


def _ingest_sql(topic: str, cols: str) -> str:
    return (f"SELECT kafka_partition, kafka_offset, {cols} FROM {_FIELDS} "
            f"WHERE topic = '{topic}' AND ({_reason(topic)}) IS NULL")


INGEST_USER_BEHAVIOR_SQL = _ingest_sql(
    "user_behavior", f"{_num(0)} AS user_id, {_num(1)} AS item_id, "
    f"{_num(2, 'INTEGER')} AS category_id, {_strip(3)} AS behavior, make_timestamp(({_ts(4)}) * 1000000) AS ts")
INGEST_AD_CLICKS_SQL = _ingest_sql(
    "ad_clicks", f"{_num(0)} AS user_id, {_num(1)} AS ad_id, {_strip(2)} AS province, "
    f"{_strip(3)} AS city, make_timestamp(({_ts(4)}) * 1000000) AS ts")
INGEST_LOGINS_SQL = _ingest_sql(
    "logins", f"{_num(0)} AS user_id, {_strip(1)} AS ip, {_strip(2)} AS event_type, "
    f"make_timestamp(({_ts(3)}) * 1000000) AS ts")
INGEST_ORDERS_SQL = _ingest_sql(
    "orders", f"{_num(0)} AS order_id, {_strip(1)} AS event_type, {_strip(2)} AS tx_id, "
    f"make_timestamp(({_ts(3)}) * 1000000) AS ts")
INGEST_RECEIPTS_SQL = _ingest_sql(
    "receipts", f"{_strip(0)} AS tx_id, {_strip(1)} AS pay_channel, make_timestamp(({_ts(2)}) * 1000000) AS ts")

FEED_QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT topic, kafka_partition, kafka_offset, value, {_reason(t)} AS reason "
    f"FROM {_FIELDS} WHERE topic = '{t}') WHERE reason IS NOT NULL" for t in _REASONS)

HOT_ITEMS_FROM_FEED_SQL = f"""
WITH v AS (SELECT {_num(1)} AS item_id, {_ts(4)} AS ts FROM {_FIELDS}
           WHERE topic = 'user_behavior' AND ({_reason('user_behavior')}) IS NULL
             AND {_strip(3)} = 'pv'),
w AS (SELECT item_id, ts // 300 + g.i AS e FROM v CROSS JOIN range(1, 13) g(i)),
c AS (SELECT e, item_id, count(*) AS cnt FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS rk FROM c)
SELECT make_timestamp(e * 300 * 1000000) AS window_end, rk AS rank, item_id, cnt
FROM r WHERE rk <= 3
"""
