"""Streaming payment reconciliation: payments from ``order_log`` files and
receipts from ``receipt_log`` files, joined as two streams.

Both sides carry a watermark (``delay`` behind their latest time), so the
join keeps only the rows that can still find a partner within
``tolerance``. Unmatched rows of the outer join are emitted once the
watermark passes their time plus the tolerance.

``start_latest_match_job`` instead keeps one waiting record per transaction,
as ``plans.payments.reconcile_latest`` does over whole logs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlens.plans.payments import TOLERANCE
from eventlens.streaming.io import event_time, read_log_stream, start, write_batch

MATCH = T.StructType([T.StructField("status", T.StringType()), T.StructField("tx_id", T.StringType()),
                      T.StructField("pay_seq", T.LongType()), T.StructField("receipt_seq", T.LongType())])
# Records as (time, side, seq), laid end to end: the one that waits for a partner, and those to come.
MATCH_STATE = T.StructType([T.StructField("waiting", T.ArrayType(T.LongType())),
                            T.StructField("ahead", T.ArrayType(T.LongType()))])
PAYMENT, RECEIPT = 0, 1


def _sides(spark: SparkSession, pays_source: str, receipts_source: str, delay: str,
           max_files: int | None) -> tuple[DataFrame, DataFrame]:
    pays = event_time(read_log_stream(spark, pays_source, "order_log", max_files))
    pays = (pays.where(F.col("tx_id") != "").withWatermark("event_time", delay)
            .dropDuplicates(["seq", "event_time"])
            .select("tx_id", "order_id", F.col("seq").alias("pay_seq"),
                    F.col("event_time").alias("pay_time")))
    rcpts = event_time(read_log_stream(spark, receipts_source, "receipt_log", max_files))
    rcpts = (rcpts.withWatermark("event_time", delay).dropDuplicates(["seq", "event_time"])
             .select(F.col("tx_id").alias("r_tx_id"), F.col("seq").alias("receipt_seq"),
                     F.col("event_time").alias("receipt_time"), "pay_channel"))
    return pays, rcpts


def _condition(tolerance: int):
    return ((F.col("tx_id") == F.col("r_tx_id"))
            & (F.col("receipt_time") >= F.col("pay_time") - F.expr(f"INTERVAL {tolerance} SECONDS"))
            & (F.col("receipt_time") <= F.col("pay_time") + F.expr(f"INTERVAL {tolerance} SECONDS")))


def _columns(df: DataFrame) -> DataFrame:
    return df.select(F.coalesce("tx_id", "r_tx_id").alias("tx_id"), "order_id", "pay_seq",
                     F.col("pay_time").alias("pay_ts"), "receipt_seq",
                     F.col("receipt_time").alias("receipt_ts"), "pay_channel")


def start_payment_receipt_join_job(spark: SparkSession, pays_source: str, receipts_source: str,
                                   out: str, checkpoint: str, tolerance: int = TOLERANCE,
                                   delay: str = "2 hours", max_files: int | None = None,
                                   trigger: dict | None = None) -> StreamingQuery:
    """Write every payment/receipt pair of a transaction within ``tolerance``."""
    pays, rcpts = _sides(spark, pays_source, receipts_source, delay, max_files)
    pairs = _columns(pays.join(rcpts, _condition(tolerance), "inner"))
    return start(pairs, checkpoint, lambda b, i: write_batch(b, out, i), "append", trigger,
                 "payment_receipt_join")


def start_payment_reconcile_job(spark: SparkSession, pays_source: str, receipts_source: str,
                                matched_out: str, pays_out: str, receipts_out: str,
                                checkpoint: str, tolerance: int = TOLERANCE,
                                delay: str = "2 hours", max_files: int | None = None,
                                trigger: dict | None = None) -> StreamingQuery:
    """Matched pairs to the main table; payments and receipts left waiting
    when their time is up go to two side tables."""
    pays, rcpts = _sides(spark, pays_source, receipts_source, delay, max_files)
    joined = _columns(pays.join(rcpts, _condition(tolerance), "full_outer"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.where(F.col("pay_seq").isNotNull() & F.col("receipt_seq").isNotNull()),
                    matched_out, batch_id)
        write_batch(batch.where(F.col("receipt_seq").isNull()).select(
            F.col("pay_seq").alias("seq"), "order_id", "tx_id", F.col("pay_ts").alias("ts")),
            pays_out, batch_id)
        write_batch(batch.where(F.col("pay_seq").isNull()).select(
            F.col("receipt_seq").alias("seq"), "tx_id", "pay_channel",
            F.col("receipt_ts").alias("ts")), receipts_out, batch_id)
        batch.unpersist()

    return start(joined, checkpoint, publish, "append", trigger, "payment_reconcile")


def _latest_handler(tolerance: int):
    def handle(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept, ahead = state.get if state.exists else ([], [])
        waiting = tuple(kept) or None
        records = list(zip(ahead[::3], ahead[1::3], ahead[2::3]))
        if not state.hasTimedOut:
            for rows in batches:
                records += zip(rows["ts"].tolist(), rows["side"].tolist(), rows["seq"].tolist())
        records.sort()
        watermark = state.getCurrentWatermarkMs()
        done = []

        def alone(record: tuple) -> tuple:
            _, side, seq = record
            return ("unmatched_pay", key[0], seq, None) if side == PAYMENT else ("unmatched_receipt", key[0], None, seq)

        # Nothing older than the watermark can still arrive, so up to there the order is final.
        ready = [r for r in records if r[0] * 1000 <= watermark]
        for record in ready:
            if waiting and waiting[1] != record[1] and waiting[0] + tolerance >= record[0]:
                pay, receipt = sorted((waiting, record), key=lambda r: r[1])
                done.append(("matched", key[0], pay[2], receipt[2]))
                waiting = None
            else:
                if waiting:
                    done.append(alone(waiting))
                waiting = record
        if waiting and (waiting[0] + tolerance) * 1000 <= watermark:
            done.append(alone(waiting))
            waiting = None
        records = records[len(ready):]
        if waiting or records:
            state.update((list(waiting or ()), [x for r in records for x in r]))
            state.setTimeoutTimestamp(1000 * min([r[0] for r in records[:1]] + [w + tolerance for w in (waiting or ())[:1]]))
        elif state.exists:
            state.remove()
        if done:
            found = pd.DataFrame(done, columns=MATCH.names)
            yield found.astype({"pay_seq": "Int64", "receipt_seq": "Int64"})
    return handle


def start_latest_match_job(spark: SparkSession, pays_source: str, receipts_source: str,
                           matched_out: str, pays_out: str, receipts_out: str, checkpoint: str,
                           tolerance: int = TOLERANCE, delay: str = "2 hours", max_files: int | None = None,
                           trigger: dict | None = None) -> StreamingQuery:
    """Match payments and receipts with one waiting record per transaction, a newer one
    replacing an older one of its side.

    Records are taken in time order once the watermark (``delay`` behind the slower log) has
    passed them, so the result doesn't depend on how the two logs are cut into micro-batches.
    Matched pairs and the unmatched records of each side go to a table each.
    """
    pays, rcpts = _sides(spark, pays_source, receipts_source, delay, max_files)
    both = (pays.select("tx_id", F.col("pay_seq").alias("seq"), F.col("pay_time").alias("at"), F.lit(PAYMENT).alias("side"))
            .unionByName(rcpts.select(F.col("r_tx_id").alias("tx_id"), F.col("receipt_seq").alias("seq"),
                                      F.col("receipt_time").alias("at"), F.lit(RECEIPT).alias("side"))))
    found = (both.withColumn("ts", F.unix_seconds("at")).groupBy("tx_id")
             .applyInPandasWithState(_latest_handler(tolerance), MATCH, MATCH_STATE, "append",
                                     GroupStateTimeout.EventTimeTimeout))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for status, out in (("matched", matched_out), ("unmatched_pay", pays_out), ("unmatched_receipt", receipts_out)):
            write_batch(batch.where(F.col("status") == status), out, batch_id)
        batch.unpersist()

    return start(found, checkpoint, publish, "append", trigger, "latest_match")
