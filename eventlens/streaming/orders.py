"""Streaming order jobs over ``order_log`` files, with per-order event-time
deadlines kept in the state store.

``start_order_status_job`` gives each order one status as soon as it is
known: paid or paid late once both a create and a pay were seen; timed out,
or paid without a create, when the watermark passes the first event's time
plus 15 minutes. The watermark trails the latest event by ``grace``, the wait for
late events; Spark drops what comes later still. Paid
orders go to the main table, the other statuses to a side table. An order whose
second event comes later still gets its final status then, as long as ``memory``
lasts; ``latest_statuses`` gives each order's last one.

``start_order_timeout_job`` is the pattern form: events are released in
``(ts, seq)`` order once the watermark passes them; each create waits for
the next pay of its order and is reported paid or timed out.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlens.plans.orders import CREATE, PAID_RESULT, PAY, STATUS_MESSAGES, TIMEOUT_RESULT, WITHIN
from eventlens.streaming.io import event_time, read_log_stream, start, write_batch

STATUS = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("status", T.StringType()),
                       T.StructField("known_at", T.LongType())])
STATUS_STATE = T.StructType([T.StructField("c", T.LongType()), T.StructField("p", T.LongType()),
                             T.StructField("said", T.StringType())])


def _status_handler(within: int, memory: int):
    def handle(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        c, p, said = state.get if state.exists else (None, None, None)
        if not state.hasTimedOut:
            for events in batches:
                for kind, t in events.groupby("event_type")["ts"].min().items():
                    if kind == CREATE:
                        c = int(t) if c is None else min(c, int(t))
                    elif kind == PAY:
                        p = int(t) if p is None else min(p, int(t))
        if c is None and p is None:
            return
        watermark = state.getCurrentWatermarkMs()
        first = min(x for x in (c, p) if x is not None)
        deadline = first + within
        status, known = said, deadline
        if c is not None and p is not None:
            status, known = ("paid" if p - c < within else "paid_late"), max(c, p)
        elif deadline * 1000 <= watermark:
            status = "timeout" if p is None else "pay_without_create"
        # A deadline that has passed is settled above; waking at it again is not allowed.
        wake = deadline * 1000 if deadline * 1000 > watermark else (deadline + memory) * 1000
        if wake > watermark:
            state.update((c, p, status))
            state.setTimeoutTimestamp(wake)
        elif state.exists:
            state.remove()
        if status != said:
            yield pd.DataFrame({"order_id": [int(key[0])], "status": [status], "known_at": [known]})
    return handle


def order_status_stream(spark: SparkSession, source: str, within: int = WITHIN, grace: int = 7200,
                        max_files: int | None = None, memory: int = 30 * 86400) -> DataFrame:
    """The stream of order statuses (``order_id, status, known_at``). Redelivered
    rows need no care: only an order's earliest create and pay count."""
    rows = event_time(read_log_stream(spark, source, "order_log", max_files))
    rows = rows.withWatermark("event_time", f"{grace} seconds").select("order_id", "event_type", "ts", "event_time")
    return rows.groupBy("order_id").applyInPandasWithState(
        _status_handler(within, memory), STATUS, STATUS_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)


def latest_statuses(spark: SparkSession, *tables: str) -> DataFrame:
    """The last status written for each order over the job's output tables."""
    written = spark.read.parquet(tables[0])
    for table in tables[1:]:
        written = written.unionByName(spark.read.parquet(table))
    return (written.groupBy("order_id").agg(F.max_by(F.struct("status", "message", "known_at"), "batch").alias("last"))
            .select("order_id", "last.*"))


def _with_message(df: DataFrame) -> DataFrame:
    msg = None
    for s, text in STATUS_MESSAGES.items():
        msg = F.when(F.col("status") == s, text) if msg is None else msg.when(F.col("status") == s, text)
    return df.select("order_id", "status", msg.alias("message"),
                     F.timestamp_seconds("known_at").alias("known_at"))


def start_order_status_job(spark: SparkSession, source: str, paid_out: str, other_out: str,
                           checkpoint: str, within: int = WITHIN, grace: int = 7200,
                           max_files: int | None = None,
                           trigger: dict | None = None) -> StreamingQuery:
    """Write paid orders to the main table and other outcomes to a side table."""
    statuses = order_status_stream(spark, source, within, grace, max_files)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = _with_message(batch).persist()
        write_batch(batch.where(F.col("status") == "paid"), paid_out, batch_id)
        write_batch(batch.where(F.col("status") != "paid"), other_out, batch_id)
        batch.unpersist()

    return start(statuses, checkpoint, publish, "append", trigger, "order_status")


MATCH = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("create_seq", T.LongType()),
                      T.StructField("create_ts", T.LongType()), T.StructField("result", T.StringType())])
PATTERN_STATE = T.StructType([
    T.StructField("ts", T.ArrayType(T.LongType())), T.StructField("seq", T.ArrayType(T.LongType())),
    T.StructField("kind", T.ArrayType(T.StringType())),
    T.StructField("open_ts", T.ArrayType(T.LongType())),
    T.StructField("open_seq", T.ArrayType(T.LongType())),
])


def _pattern_handler(within: int):
    def handle(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        order = int(key[0])
        b_ts, b_seq, b_kind, o_ts, o_seq = state.get if state.exists else ([], [], [], [], [])
        parts = [pd.DataFrame({"ts": pd.Series(b_ts or [], dtype="int64"),
                               "seq": pd.Series(b_seq or [], dtype="int64"),
                               "event_type": pd.Series(b_kind or [], dtype="object")})]
        if not state.hasTimedOut:
            parts += [p[["ts", "seq", "event_type"]] for p in batches]
        pending = (pd.concat(parts).astype({"ts": "int64", "seq": "int64"})
                   .drop_duplicates("seq").sort_values(["ts", "seq"]))
        watermark = state.getCurrentWatermarkMs() // 1000
        open_creates = list(zip(o_ts or [], o_seq or []))
        rows = []
        for ts, seq, kind in pending[pending["ts"] <= watermark].itertuples(index=False):
            if kind == CREATE:
                open_creates.append((ts, seq))
            elif kind == PAY and open_creates:
                for cts, cseq in open_creates:
                    rows.append((order, cseq, cts, PAID_RESULT if ts - cts < within else TIMEOUT_RESULT))
                open_creates = []
        # A create whose window closed below the watermark can no longer match.
        still_open = []
        for cts, cseq in open_creates:
            if cts + within - 1 <= watermark:
                rows.append((order, cseq, cts, TIMEOUT_RESULT))
            else:
                still_open.append((cts, cseq))
        rest = pending[pending["ts"] > watermark]
        if len(rest) or still_open:
            state.update((rest["ts"].tolist(), rest["seq"].tolist(), rest["event_type"].tolist(),
                          [t for t, _ in still_open], [s for _, s in still_open]))
            wake = [int(rest["ts"].min())] if len(rest) else []
            wake += [t + within - 1 for t, _ in still_open]
            state.setTimeoutTimestamp(min(wake) * 1000 + 1)
        else:
            state.remove()
        if rows:
            yield pd.DataFrame(rows, columns=[f.name for f in MATCH.fields])
    return handle


def start_order_timeout_job(spark: SparkSession, source: str, paid_out: str, timeout_out: str,
                            checkpoint: str, within: int = WITHIN, max_files: int | None = None,
                            trigger: dict | None = None) -> StreamingQuery:
    """Report each create as paid (main table) or timed out (side table)."""
    rows = event_time(read_log_stream(spark, source, "order_log", max_files))
    rows = (rows.withWatermark("event_time", "1 millisecond").dropDuplicates(["seq", "event_time"])
            .select("order_id", "seq", "event_type", "ts", "event_time"))
    matched = rows.groupBy("order_id").applyInPandasWithState(
        _pattern_handler(within), MATCH, PATTERN_STATE, "append", GroupStateTimeout.EventTimeTimeout)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("create_ts", F.timestamp_seconds("create_ts")).persist()
        write_batch(batch.where(F.col("result") == PAID_RESULT), paid_out, batch_id)
        write_batch(batch.where(F.col("result") != PAID_RESULT), timeout_out, batch_id)
        batch.unpersist()

    return start(matched, checkpoint, publish, "append", trigger, "order_timeout")
