"""Parsing the raw message feed into typed events.

Each topic carries comma-separated lines in the column order of its log (no
``seq``). A value is split on every ``,``; each field is stripped of leading
and trailing characters up to U+0020 (blanks, tabs). Number fields must be a
plain, optionally signed decimal integer within their type, and times are
epoch seconds from 0 to 253402300799. A message with too few fields or a bad
number is rejected with a reason and kept, raw, in a quarantine table.
Extra trailing fields are ignored. Nothing is inferred: every topic has a
declared layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import MAX_EPOCH_SECOND, plain_integer, strip_controls, to_ts
from eventlens.sources.tables import distinct_rows

LONG, INT, TEXT, TIME = "bigint", "int", "text", "time"

# Field layout of each topic, in message order.
TOPICS: dict[str, list[tuple[str, str]]] = {
    "user_behavior": [("user_id", LONG), ("item_id", LONG), ("category_id", INT),
                      ("behavior", TEXT), ("ts", TIME)],
    "ad_clicks": [("user_id", LONG), ("ad_id", LONG), ("province", TEXT), ("city", TEXT),
                  ("ts", TIME)],
    "logins": [("user_id", LONG), ("ip", TEXT), ("event_type", TEXT), ("ts", TIME)],
    "orders": [("order_id", LONG), ("event_type", TEXT), ("tx_id", TEXT), ("ts", TIME)],
    "receipts": [("tx_id", TEXT), ("pay_channel", TEXT), ("ts", TIME)],
}

TOO_FEW_FIELDS, BAD_NUMBER = "too_few_fields", "bad_number"


def _field(fields: Column, i: int) -> Column:
    return strip_controls(F.get(fields, i))


def _typed(fields: Column, i: int, kind: str) -> Column:
    raw = _field(fields, i)
    if kind == LONG:
        return plain_integer(raw, "bigint")
    if kind == INT:
        return plain_integer(raw, "int")
    if kind == TIME:
        return plain_integer(raw, "bigint", 0, MAX_EPOCH_SECOND)
    return raw


def parse_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Typed columns of ``topic`` plus ``reason`` (NULL when accepted).

    ``ts`` stays in epoch seconds here; callers convert it.
    """
    layout = TOPICS[topic]
    fields = F.split(F.col("value"), ",", -1)
    n = F.size(fields)
    typed = {name: _typed(fields, i, kind) for i, (name, kind) in enumerate(layout)}
    bad_number = F.lit(False)
    for name, kind in layout:
        if kind != TEXT:
            bad_number = bad_number | typed[name].isNull()
    reason = (F.when(n < len(layout), F.lit(TOO_FEW_FIELDS))
              .when(bad_number, F.lit(BAD_NUMBER)))
    return messages.select("*", *[c.alias(name) for name, c in typed.items()],
                           reason.alias("reason"))


def topic_messages(feed: DataFrame, topic: str) -> DataFrame:
    """Distinct messages of one topic (a redelivery repeats the whole row)."""
    return distinct_rows(feed.where(F.col("topic") == topic), "feed_messages")


class RejectedInput(ValueError):
    """Raised in strict mode when some input could not be parsed."""


def fail_on_rejects(rejects: DataFrame, what: str) -> None:
    """Strict mode: raise with a sample of reasons if ``rejects`` has rows.
    Runs one bounded job (at most five rows reach the driver)."""
    sample = rejects.select("reason").limit(5).collect()
    if sample:
        reasons = sorted({r.reason for r in sample})
        raise RejectedInput(f"{what}: unparsable input, for example {', '.join(reasons)}")


def accepted(feed: DataFrame, topic: str, on_error: str = "quarantine") -> DataFrame:
    """Accepted events of ``topic``: partition, offset and the typed fields,
    ``ts`` as a timestamp.

    ``on_error="quarantine"`` skips rejected messages (collect them with
    ``rejected``); ``"fail"`` raises ``RejectedInput`` if there are any.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    parsed = parse_topic(topic_messages(feed, topic), topic)
    if on_error == "fail":
        fail_on_rejects(parsed.where(F.col("reason").isNotNull()), f"topic {topic}")
    parsed = parsed.where(F.col("reason").isNull())
    cols = [name for name, _ in TOPICS[topic]]
    return parsed.select("kafka_partition", "kafka_offset",
                         *[to_ts("ts").alias("ts") if c == "ts" else F.col(c) for c in cols])


def judged(feed: DataFrame) -> DataFrame:
    """Every distinct message of a known topic, raw, with the ``reason`` why its
    topic's parser rejects it, or null.

    One pass over the feed: the reason is chosen by topic inside a single
    projection instead of scanning once per topic.
    """
    msgs = distinct_rows(feed.where(F.col("topic").isin(*TOPICS)), "feed_messages")
    fields = F.split(F.col("value"), ",", -1)
    n = F.size(fields)
    reason = None
    for topic, layout in TOPICS.items():
        bad = F.lit(False)
        for i, (_, kind) in enumerate(layout):
            if kind != TEXT:
                bad = bad | _typed(fields, i, kind).isNull()
        r = F.when(n < len(layout), F.lit(TOO_FEW_FIELDS)).when(bad, F.lit(BAD_NUMBER))
        reason = (F.when(F.col("topic") == topic, r) if reason is None
                  else reason.when(F.col("topic") == topic, r))
    return msgs.select("topic", "kafka_partition", "kafka_offset", "value", reason.alias("reason"))


def rejected(feed: DataFrame) -> DataFrame:
    """Every distinct message its topic's parser rejects, raw, with the reason."""
    return judged(feed).where(F.col("reason").isNotNull())
