"""Stateful steps on keyed events that need their order or a deadline.

They keep their state in RocksDB, which holds more keys than memory does, and wake by
event-time timers. Both survive a restart from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from eventlens.plans.logins import (BREACH_FAILURES, BREACH_WITHIN, BURST_GAP, FAIL, LATE_DELAY, burst_message)
from eventlens.plans.orders import CREATE, PAY, WITHIN, deadline_message
from eventlens.streaming.io import event_time, read_log_stream, start, write_batch

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LOGIN = "ts long, seq long, event_type string, ip string"


def start_stateful(df: DataFrame, *args, **options) -> StreamingQuery:
    """``start`` with the state store that timers need. A query keeps the settings it was
    started with, so the session's own setting is put back at once."""
    conf = df.sparkSession.conf
    before = conf.get(PROVIDER, None)
    conf.set(PROVIDER, ROCKSDB)
    try:
        return start(df, *args, **options)
    finally:
        conf.unset(PROVIDER) if before is None else conf.set(PROVIDER, before)


class InOrder(StatefulProcessor):
    """Holds a user's logins until the watermark has passed them and then hands them on by
    time and arrival number, each once. Subclasses say what to remember in between."""

    memory: str  # the fields of what is remembered

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", LOGIN)
        self.remembered = handle.getValueState("remembered", self.memory)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        events = [(r.ts, r.seq, r.event_type, r.ip) for r in rows]
        self.waiting.appendList(events)
        self.handle.registerTimer(1000 * min(e[0] for e in events))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        watermark = timerValues.getCurrentWatermarkInMs()
        events = {e[1]: tuple(e) for e in self.waiting.get()} if self.waiting.exists() else {}
        rest = [e for e in events.values() if 1000 * e[0] > watermark]
        if rest:
            self.waiting.put(rest)
            self.handle.registerTimer(1000 * min(e[0] for e in rest))
        else:
            self.waiting.clear()
        passed = sorted(e for e in events.values() if 1000 * e[0] <= watermark)
        memory, alerts, until = self.follow(key[0], self.remembered.get() if self.remembered.exists() else None, passed, watermark // 1000)
        if memory:
            self.remembered.update(memory)
            self.handle.registerTimer(1000 * until)
        elif self.remembered.exists():
            self.remembered.clear()
        return iter(alerts)

    def follow(self, user: int, memory: tuple | None, events: list[tuple], now: int) -> tuple[tuple | None, list[Row], int]:
        """What to remember after ``events``, the alerts they raise, and the second at which
        this must be looked at again. No event up to the second ``now`` is still to come."""
        raise NotImplementedError


class Bursts(InOrder):
    """One alert for each burst of failures, once nothing can join it any more."""

    memory = "first_ts long, last_ts long, n long"

    def __init__(self, min_failures: int, gap: int):
        self.min_failures, self.gap = min_failures, gap

    def follow(self, user, memory, events, now):
        alerts = []

        def close(burst: tuple | None) -> None:
            if burst and burst[2] >= self.min_failures:
                alerts.append(Row(user_id=user, first_fail_ts=burst[0], last_fail_ts=burst[1], fail_count=burst[2]))

        for ts, _, kind, _ in events:
            if memory and kind == FAIL and ts - memory[1] < self.gap:
                memory = (memory[0], ts, memory[2] + 1)
            else:
                close(memory)
                memory = (ts, ts, 1) if kind == FAIL else None
        if memory and now >= memory[1] + self.gap - 1:
            close(memory)
            memory = None
        return memory, alerts, memory[1] + self.gap - 1 if memory else 0


class Breaches(InOrder):
    """An alert for each success right after enough recent failures."""

    memory = "fails array<long>"

    def __init__(self, min_failures: int, within: int):
        self.min_failures, self.within = min_failures, within

    def follow(self, user, memory, events, now):
        alerts, fails = [], list(memory[0]) if memory else []
        for ts, seq, kind, ip in events:
            fails = [t for t in fails if ts - t < self.within]
            if kind == "success" and len(fails) >= self.min_failures:
                alerts.append(Row(seq=seq, user_id=user, ip=ip, fail_count=len(fails), first_fail_ts=fails[0], success_ts=ts))
            fails = [*fails, ts] if kind == FAIL else []
        fails = [t for t in fails if now - t < self.within]
        return (fails,) if fails else None, alerts, fails[-1] + self.within if fails else 0


def _logins(spark: SparkSession, source: str, delay: int, max_files: int | None):
    rows = event_time(read_log_stream(spark, source, "login_log", max_files))
    return rows.withWatermark("event_time", f"{delay} seconds").groupBy("user_id")


def start_login_burst_job(spark: SparkSession, source: str, out: str, checkpoint: str, min_failures: int = 2,
                          gap: int = BURST_GAP, delay: int = LATE_DELAY, max_files: int | None = None,
                          trigger: dict | None = None) -> StreamingQuery:
    """Warn once per burst of failed logins, as soon as it can no longer grow. Logins later
    than ``delay`` seconds are ignored."""
    bursts = _logins(spark, source, delay, max_files).transformWithState(
        Bursts(min_failures, gap), "user_id long, first_fail_ts long, last_fail_ts long, fail_count long", "Append", "EventTime")

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("user_id", F.timestamp_seconds("first_fail_ts").alias("first_fail_ts"),
                                 F.timestamp_seconds("last_fail_ts").alias("last_fail_ts"), "fail_count",
                                 burst_message(F.col("fail_count"), gap).alias("message")), out, batch_id)

    return start_stateful(bursts, checkpoint, publish, "append", trigger, "login_burst")


def start_login_breach_job(spark: SparkSession, source: str, out: str, checkpoint: str,
                           min_failures: int = BREACH_FAILURES, within: int = BREACH_WITHIN, delay: int = LATE_DELAY,
                           max_files: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Write a warning to the alert table when a login succeeds right after ``min_failures``
    failures within ``within`` seconds."""
    breaches = _logins(spark, source, delay, max_files).transformWithState(
        Breaches(min_failures, within),
        "seq long, user_id long, ip string, fail_count long, first_fail_ts long, success_ts long", "Append", "EventTime")

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("first_fail_ts", F.timestamp_seconds("first_fail_ts"))
                    .withColumn("success_ts", F.timestamp_seconds("success_ts")), out, batch_id)

    return start_stateful(breaches, checkpoint, publish, "append", trigger, "login_breach")


class Deadlines(StatefulProcessor):
    """Reports each created order once, when the clock passes its deadline."""

    def __init__(self, within: int, memory: int):
        self.within, self.memory = within, memory

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # An order that is settled, or paid before it was created, is remembered as not open.
        self.order = handle.getValueState("order", "deadline long, paid boolean, open boolean")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        clock = timerValues.getCurrentWatermarkInMs()
        before = order = tuple(self.order.get()) if self.order.exists() else None
        for r in sorted(rows, key=lambda r: r.seq):
            if order is None and r.event_type == CREATE:
                order = (r.ts + self.within, False, True)
                self.handle.registerTimer(1000 * order[0])
            elif order is None and r.event_type == PAY:
                order = (r.ts, False, False)
                self.handle.registerTimer(1000 * (r.ts + self.memory))
            elif order and order[2] and r.event_type == PAY and r.ts <= order[0] and clock < 1000 * order[0]:
                order = (order[0], True, True)
        if order != before:
            self.order.update(order)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        deadline, paid, open_ = self.order.get()
        if not open_:
            self.order.clear()
            return iter(())
        self.order.update((deadline, paid, False))
        self.handle.registerTimer(1000 * (deadline + self.memory))
        return iter([Row(order_id=key[0], status="paid" if paid else "timeout", deadline=deadline)])


def start_order_deadline_job(spark: SparkSession, source: str, out: str, checkpoint: str, within: int = WITHIN,
                             memory: int = 7 * 86400, max_files: int | None = None,
                             trigger: dict | None = None) -> StreamingQuery:
    """Report every created order at its deadline: paid by then or timed out.

    Late events count too, as long as the order's deadline has not passed. The clock moves
    between micro-batches. A reported order is remembered for ``memory`` seconds, so that
    nothing that is delivered again reports it twice.
    """
    rows = event_time(read_log_stream(spark, source, "order_log", max_files))
    # Without their own time, late events are not dropped.
    rows = rows.withWatermark("event_time", "1 millisecond").select("order_id", "seq", "event_type", "ts")
    reports = rows.groupBy("order_id").transformWithState(
        Deadlines(within, memory), "order_id long, status string, deadline long", "Append", "EventTime")

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("order_id", "status", deadline_message(F.col("status")).alias("message"),
                                 F.timestamp_seconds("deadline").alias("deadline")), out, batch_id)

    return start_stateful(reports, checkpoint, publish, "append", trigger, "order_deadline")
