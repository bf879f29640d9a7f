"""Streaming click-fraud cap and province counts over ``ad_click_log`` files.

The cap keeps one counter per user, ad and day in the state store
(``applyInPandasWithState``). Clicks within the cap go to the passed-clicks
table; the first click over it goes to the blacklist table. A counter is
dropped once the watermark passes the end of its day (event-time days), or
at the next real UTC midnight when ``reset="processing"`` (a live
deployment, where replayed history would otherwise never reset). Redelivered
clicks are dropped per day and ``seq``, so late clicks of an open day count.

The same query counts passed clicks per province in one hour windows sliding
by 5 s. Dropped clicks move its clock like any other, and a late click counts
in every window that is open when it arrives.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlens.functions.columns import to_ts
from eventlens.plans.ads import BLACKLIST_MESSAGE, MAX_CLICKS
from eventlens.sources.tables import SCHEMAS
from eventlens.streaming.io import event_time, read_log_stream, start, write_batch
from eventlens.streaming.panes import closed_windows

DAY_MS = 86_400_000
SIZE, SLIDE = 3600, 5  # seconds of a province window and between two of them

CAP_OUTPUT = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()), T.StructField("ad_id", T.LongType()),
    T.StructField("province", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("ts", T.LongType()), T.StructField("day", T.LongType()),
])
CAP_STATE = T.StructType([T.StructField("clicks", T.LongType())])


def _cap_handler(max_clicks: int, reset: str):
    def handle(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(batches)).sort_values("seq")
        before = state.get[0] if state.exists else 0
        number = before + pd.RangeIndex(1, len(rows) + 1).to_numpy()
        state.update((before + len(rows),))
        day = int(key[2])
        if reset == "processing":
            now = state.getCurrentProcessingTimeMs()
            state.setTimeoutDuration(max(1, (now // DAY_MS + 1) * DAY_MS - now))
        else:
            # A late click can arrive in the batch that closes its day.
            state.setTimeoutTimestamp(max((day + 1) * DAY_MS, state.getCurrentWatermarkMs() + 1))
        out = rows.assign(day=day, kind="drop")
        out.loc[number <= max_clicks, "kind"] = "pass"
        out.loc[number == max_clicks + 1, "kind"] = "warn"
        yield out[[f.name for f in CAP_OUTPUT.fields]]
    return handle


def start_ad_cap_job(spark: SparkSession, source: str, passed_out: str, blacklist_out: str,
                     checkpoint: str, max_clicks: int = MAX_CLICKS, reset: str = "event",
                     max_files: int | None = None, trigger: dict | None = None,
                     provinces_out: str | None = None) -> StreamingQuery:
    """Cap clicks per user, ad and day; write passed clicks and warnings, and with
    ``provinces_out`` also each closed window's passed clicks per province.

    With ``reset="processing"`` counters wait for the next real midnight, so
    run the query continuously (a processing-time trigger); an
    ``availableNow`` run would keep checking those deadlines and not end.
    """
    rows = event_time(read_log_stream(spark, source, "ad_click_log", max_files))
    # Without the click's own time, only the end of its day decides whether it is too late.
    rows = (rows.withWatermark("event_time", "1 millisecond")
            .withColumn("window", F.window("event_time", "1 day")).drop("event_time")
            .dropDuplicates(["window", "seq"]))
    if reset == "processing":
        day = F.floor(F.unix_millis(F.current_timestamp()) / DAY_MS)
        timeout = GroupStateTimeout.ProcessingTimeTimeout
    else:
        day = F.floor(F.col("ts") / 86400)
        timeout = GroupStateTimeout.EventTimeTimeout
    keyed = rows.withColumn("day", day.cast("long"))
    capped = (keyed.groupBy("user_id", "ad_id", "day")
              .applyInPandasWithState(_cap_handler(max_clicks, reset), CAP_OUTPUT, CAP_STATE,
                                      "append", timeout))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        cols = [f.name for f in SCHEMAS["ad_click_log"].fields]
        write_batch(batch.where(F.col("kind") == "pass").select(*cols), passed_out, batch_id)
        write_batch(batch.where(F.col("kind") == "warn").select(
            "user_id", "ad_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
            "seq", F.timestamp_seconds("ts").alias("ts"),
            F.lit(BLACKLIST_MESSAGE).alias("message")), blacklist_out, batch_id)
        if provinces_out:
            closed = closed_windows(batch, batch_id, provinces_out.rstrip("/") + "_panes", ["province"], "ts", SIZE, SLIDE,
                                    F.col("kind") == "pass")
            end = F.col("end_idx") * SLIDE
            write_batch(closed.select(to_ts(end - SIZE).alias("window_start"), to_ts(end).alias("window_end"), "province", "cnt"),
                        provinces_out, batch_id)
        batch.unpersist()

    return start(capped, checkpoint, publish, "append", trigger, "ad_cap")
