"""Streaming login-failure alerts over ``login_log`` files.

The arrival-order rule keeps each user's last event in the state store and
needs no event time. The event-time rule buffers a user's events until the
watermark (latest time minus 5 s) passes them, then releases them in
``(ts, seq)`` order; events arriving behind the watermark are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlens.plans.logins import (ARRIVAL_MESSAGE, ARRIVAL_WITHIN, FAIL, LATE_DELAY,
                                    PATTERN_MESSAGE, PATTERN_WITHIN)
from eventlens.streaming.io import event_time, read_log_stream, start, write_batch

WARNING = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("first_fail_ts", T.LongType()),
    T.StructField("last_fail_ts", T.LongType()), T.StructField("message", T.StringType()),
])
LAST_EVENT = T.StructType([T.StructField("event_type", T.StringType()),
                           T.StructField("ts", T.LongType()), T.StructField("seq", T.LongType())])
BUFFER = T.StructType([
    T.StructField("ts", T.ArrayType(T.LongType())), T.StructField("seq", T.ArrayType(T.LongType())),
    T.StructField("event_type", T.ArrayType(T.StringType())),
    T.StructField("last_type", T.StringType()), T.StructField("last_ts", T.LongType()),
])


def _pairs(user: int, events: pd.DataFrame, last_type, last_ts, within: int, strict_gap,
           message: str) -> tuple[pd.DataFrame, object, object]:
    """Warnings for consecutive failures in ``events`` (already ordered),
    continuing from the previous event ``(last_type, last_ts)``."""
    prev_type = events["event_type"].shift(1)
    prev_ts = events["ts"].shift(1)
    if len(events):
        prev_type.iloc[0], prev_ts.iloc[0] = last_type, last_ts
    hit = (events["event_type"] == FAIL) & (prev_type == FAIL) & strict_gap(events["ts"], prev_ts, within)
    out = pd.DataFrame({"user_id": user, "first_fail_ts": prev_ts[hit].astype("int64"),
                        "last_fail_ts": events["ts"][hit].astype("int64"), "message": message})
    if len(events):
        last_type, last_ts = events["event_type"].iloc[-1], int(events["ts"].iloc[-1])
    return out, last_type, last_ts


def _arrival_handler(within: int):
    def handle(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last_type, last_ts, last_seq = state.get if state.exists else (None, None, None)
        events = pd.concat(list(batches)).drop_duplicates("seq").sort_values("seq")
        if last_seq is not None:  # redelivered rows are not new attempts
            events = events[events["seq"] > last_seq]
        events = events.reset_index(drop=True)
        if not len(events):
            return
        out, last_type, last_ts = _pairs(int(key[0]), events, last_type, last_ts, within,
                                         lambda t, p, w: t < p + w, ARRIVAL_MESSAGE)
        state.update((last_type, last_ts, int(events["seq"].iloc[-1])))
        if len(out):
            yield out
    return handle


def _timestamps(df: DataFrame) -> DataFrame:
    return df.select("user_id", F.timestamp_seconds("first_fail_ts").alias("first_fail_ts"),
                     F.timestamp_seconds("last_fail_ts").alias("last_fail_ts"), "message")


def start_login_fail_job(spark: SparkSession, source: str, out: str, checkpoint: str,
                         within: int = ARRIVAL_WITHIN, max_files: int | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Warn on a failure directly following a failure of the user in arrival
    order less than ``within`` seconds later; the state keeps each user's
    last event across restarts."""
    rows = read_log_stream(spark, source, "login_log", max_files).select(
        "seq", "user_id", "event_type", "ts")
    warned = rows.groupBy("user_id").applyInPandasWithState(
        _arrival_handler(within), WARNING, LAST_EVENT, "append", GroupStateTimeout.NoTimeout)
    return start(warned, checkpoint, lambda b, i: write_batch(_timestamps(b), out, i), "append",
                 trigger, "login_fail")


def _pattern_handler(within: int):
    def handle(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            b_ts, b_seq, b_type, last_type, last_ts = state.get
        else:
            b_ts, b_seq, b_type, last_type, last_ts = [], [], [], None, None
        parts = [pd.DataFrame({"ts": pd.Series(b_ts or [], dtype="int64"),
                               "seq": pd.Series(b_seq or [], dtype="int64"),
                               "event_type": pd.Series(b_type or [], dtype="object")})]
        if not state.hasTimedOut:
            parts += [p[["ts", "seq", "event_type"]] for p in batches]
        pending = (pd.concat(parts).astype({"ts": "int64", "seq": "int64"})
                   .drop_duplicates("seq").sort_values(["ts", "seq"]))
        watermark = state.getCurrentWatermarkMs() // 1000
        ready = pending[pending["ts"] <= watermark].reset_index(drop=True)
        rest = pending[pending["ts"] > watermark]
        out, last_type, last_ts = _pairs(int(key[0]), ready, last_type, last_ts, within,
                                         lambda t, p, w: t - p < w, PATTERN_MESSAGE)
        # A last event that nothing can follow closely enough any more is forgotten.
        wake = [int(rest["ts"].min())] if len(rest) else []
        if last_ts is not None and last_ts + within > watermark:
            wake.append(last_ts + within)
        if wake:
            state.update((rest["ts"].tolist(), rest["seq"].tolist(), rest["event_type"].tolist(),
                          last_type, last_ts))
            state.setTimeoutTimestamp(max(min(wake) * 1000, state.getCurrentWatermarkMs()) + 1)
        elif state.exists:
            state.remove()
        if len(out):
            yield out
    return handle


def start_login_fail_pattern_job(spark: SparkSession, source: str, out: str, checkpoint: str,
                                 within: int = PATTERN_WITHIN, delay: int = LATE_DELAY,
                                 max_files: int | None = None,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Warn on adjacent failures in event-time order less than ``within``
    seconds apart; events later than the ``delay``-second watermark are
    dropped, and buffered events survive restarts in the state store."""
    rows = event_time(read_log_stream(spark, source, "login_log", max_files))
    rows = rows.withWatermark("event_time", f"{delay} seconds").select(
        "seq", "user_id", "event_type", "ts", "event_time")
    warned = rows.groupBy("user_id").applyInPandasWithState(
        _pattern_handler(within), WARNING, BUFFER, "append", GroupStateTimeout.EventTimeTimeout)
    return start(warned, checkpoint, lambda b, i: write_batch(_timestamps(b), out, i), "append",
                 trigger, "login_fail_pattern")
