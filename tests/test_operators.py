"""Operators against naive versions of the same computation."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from eventlens.functions.columns import utc_text, visitor_slot
from eventlens.operators.ranking import top_n
from eventlens.operators.scan import LAST, MAX, SUM, ordered_scan, prior_max
from eventlens.operators.windows import counts_in_windows, sliding_counts
from tests.helpers import rows, write_logs


@pytest.mark.parametrize("size,slide,ends_per_bucket",
                         [(60, 10, None), (60, 10, 12), (30, 30, None), (50, 5, 20)])
def test_sliding_counts_equal_naive_windows(spark, size, slide, ends_per_bucket):
    rnd = random.Random(7)
    data = []
    for _ in range(400):
        t = rnd.randrange(0, 1000)
        bound = rnd.choice([None, t + rnd.randrange(-80, 80)])
        data.append((rnd.choice(["a", "b", None]), t, bound))
    df = spark.createDataFrame(data, "k string, t long, bound long")
    got = sliding_counts(df, ["k"], "t", size, slide, counted_after=F.col("bound"),
                         ends_per_bucket=ends_per_bucket)
    expected = defaultdict(int)
    for k, t, bound in data:
        for e in range((t // slide + 1) * slide, t + size + 1, slide):
            if bound is None or e > bound:
                expected[(k, e // slide)] += 1
    assert sorted((r.k or "", r.end_idx, r.cnt) for r in got.collect()) == \
        sorted((k or "", e, n) for (k, e), n in expected.items())


@pytest.mark.parametrize("ends_per_bucket", [None, 12])
def test_counts_in_asked_windows_equal_sliding_counts(spark, ends_per_bucket):
    rnd = random.Random(8)
    data = [(rnd.choice("ab"), t := rnd.randrange(0, 1000), rnd.choice([None, t + rnd.randrange(-80, 80)])) for _ in range(300)]
    df = spark.createDataFrame(data, "k string, t long, bound long")
    every = {(r.k, r.end_idx): r.cnt for r in sliding_counts(df, ["k"], "t", 60, 10, F.col("bound")).collect()}
    asked = [(i, rnd.choice("abc"), rnd.randrange(-5, 120)) for i in range(200)]
    got = counts_in_windows(df, spark.createDataFrame(asked, "id int, k string, end_idx long"), ["k"], "t", 60, 10,
                            F.col("bound"), ends_per_bucket=ends_per_bucket)
    assert rows(got) == sorted((i, k, e, every.get((k, e), 0)) for i, k, e in asked)


def test_ordered_scan_equals_naive_running_values(spark):
    rnd = random.Random(11)
    data = [(rnd.choice([1, 2, 3]), s, rnd.randrange(-50, 50), rnd.choice([None, rnd.randrange(9)]))
            for s in rnd.sample(range(10_000), 300)]
    df = spark.createDataFrame(data, "k long, seq long, v long, x long")
    for inclusive in (False, True):
        out = ordered_scan(df, ["k"], ["seq"], F.shiftright("seq", 4),
                           [("mx", MAX, F.col("v")), ("sm", SUM, F.col("v")),
                            ("ls", LAST, F.col("x"))], inclusive=inclusive)
        got = {(r.k, r.seq): (r.mx, r.sm, r.ls) for r in out.collect()}
        for k in (1, 2, 3):
            part = sorted((s, v, x) for kk, s, v, x in data if kk == k)
            mx, sm, ls = None, 0, None
            for s, v, x in part:
                if inclusive:
                    mx = v if mx is None else max(mx, v)
                    sm += v
                    ls = x if x is not None else ls
                assert got[(k, s)] == (mx, sm, ls)
                if not inclusive:
                    mx = v if mx is None else max(mx, v)
                    sm += v
                    ls = x if x is not None else ls


def test_prior_max_spans_many_blocks(spark):
    rnd = random.Random(3)
    data = [(s, rnd.randrange(1000)) for s in range(2000)]
    df = spark.createDataFrame(data, "seq long, t long")
    got = {r.seq: r.prior_max for r in prior_max(df, "t", shift=3).collect()}
    best = None
    for s, t in data:
        assert got[s] == best
        best = t if best is None else max(best, t)


def test_visitor_slot_examples(spark):
    df = spark.createDataFrame([(0,), (1035,), (543462,), (1234567890123,), (1386072,), (3000800,)],
                               "u long")
    got = [r.s for r in df.select(visitor_slot("u").alias("s")).collect()]
    assert got == [48, 11303841, 398203944, 134946931, 506989027, 506989027]


def test_top_n_breaks_ties_by_key_and_does_not_pad(spark):
    df = spark.createDataFrame([(1, "b", 5), (1, "a", 5), (1, "c", 4), (2, "z", 1)],
                               "g long, key string, cnt long")
    out = top_n(df, ["g"], [F.col("cnt").desc(), F.col("key").asc()], 2)
    assert sorted((r.g, r.rank, r.key) for r in out.collect()) == [(1, 1, "a"), (1, 2, "b"),
                                                                     (2, 1, "z")]


def test_utc_text(spark):
    df = spark.createDataFrame([(1772359500,)], "e long")
    assert df.select(utc_text("e").alias("s")).first().s == "2026-03-01 10:05:00.0"


def _simulate_latest(pays, rcpts, tol):
    """Walk each transaction's records in order, holding at most one
    waiting record per side, as the latest-record reconciliation defines."""
    recs = sorted([(tx, clock, 0, seq, ts) for seq, tx, ts, clock in pays] +
                  [(tx, clock, 1, seq, ts) for seq, tx, ts, clock in rcpts])
    out, waiting, current = [], {}, None

    def leave(side, seq):
        out.append(("unmatched_pay", seq, None) if side == 0 else ("unmatched_receipt", None, seq))

    for tx, clock, side, seq, ts in recs:
        if tx != current:
            for s, (_, wseq) in waiting.items():
                leave(s, wseq)
            waiting, current = {}, tx
        for s in list(waiting):
            if clock - waiting[s][0] > tol:
                leave(s, waiting.pop(s)[1])
        if 1 - side in waiting:
            other = waiting.pop(1 - side)[1]
            out.append(("matched", seq if side == 0 else other, seq if side == 1 else other))
        else:
            if side in waiting:
                leave(side, waiting[side][1])
            waiting[side] = (ts, seq)
    for s, (_, wseq) in waiting.items():
        leave(s, wseq)
    return sorted(out, key=str)


def test_latest_reconciliation_equals_simulation(spark):
    from eventlens.plans.payments import reconcile_latest

    rnd = random.Random(5)
    pays = [(i, f"t{rnd.randrange(6)}", rnd.randrange(0, 60)) for i in range(150)]
    rcpts = [(i, f"t{rnd.randrange(6)}", rnd.randrange(0, 60)) for i in range(150)]
    p = spark.createDataFrame(pays, "seq long, tx_id string, ts long")
    r = spark.createDataFrame(rcpts, "seq long, tx_id string, ts long")
    got = sorted(((row.status, row.pay_seq, row.receipt_seq)
                  for row in reconcile_latest(p, r, 5).collect()), key=str)
    assert got == _simulate_latest([(*x, x[2]) for x in pays], [(*x, x[2]) for x in rcpts], 5)


def test_live_reconciliation_equals_simulation(spark, tmp_path):
    from eventlens.plans.payments import live_payment_match_job, reconcile_payments_latest

    def clocked(side):
        return [(seq, tx, ts, max(t for _, _, t in side[:seq + 1])) for seq, tx, ts in side]

    def found(job, pays, rcpts, name):
        root = write_logs(spark, f"{tmp_path}/{name}", {
            "order_log": [(seq, seq, "pay", tx, ts) for seq, tx, ts in pays + pays[:9]] + [(999, 1, "create", "", 900)],
            "receipt_log": [(seq, tx, "wechat", ts) for seq, tx, ts in rcpts]})
        return sorted(((r.status, r.pay_seq, r.receipt_seq) for r in job(spark, root).collect()), key=str)

    rnd = random.Random(6)
    # Records arrive up to 8 s out of order.
    pays, rcpts = ([(i, f"t{rnd.randrange(4)}", i // 2 + rnd.randrange(8)) for i in range(150)] for _ in "pr")
    assert found(live_payment_match_job, pays, rcpts, "late") == _simulate_latest(clocked(pays), clocked(rcpts), 5)
    pays, rcpts = ([(i, tx, i // 2) for i, tx, _ in side] for side in (pays, rcpts))
    assert found(live_payment_match_job, pays, rcpts, "live") == found(reconcile_payments_latest, pays, rcpts, "latest")


def test_reuse_checkpoints_into_the_session_folder(spark):
    import os

    from eventlens.session import checkpoint_root, reuse

    root = checkpoint_root(spark)
    assert root
    before = set(os.listdir(root.replace("file:", "")))
    df = spark.range(10).withColumn("sq", F.col("id") * F.col("id"))
    kept = reuse(df)
    assert rows(kept) == rows(df)
    assert set(os.listdir(root.replace("file:", ""))) - before
