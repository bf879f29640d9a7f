"""Live jobs on late and redelivered rows, replayed in arrival order, one file per batch."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import shutil

import pandas as pd

from eventlens.plans.payments import reconcile_latest
from eventlens.sources.tables import SCHEMAS
from eventlens.streaming import ads, feed, logins, marketing, orders, payments, traffic

ONCE = {"availableNow": True}
START = 1_772_323_200  # a full hour
FAR = 4_102_444_800


def arrive(spark, tmp_path, name, batches):
    """A folder with one file for each of ``batches``, in order."""
    folder = tmp_path / "in"
    folder.mkdir(exist_ok=True)
    columns = [f.name for f in SCHEMAS[name].fields]
    for rows in batches:
        k = len(os.listdir(folder))
        spark.createDataFrame(pd.DataFrame(rows, columns=columns), SCHEMAS[name]).coalesce(1).write.parquet(f"{tmp_path}/part{k}")
        shutil.copy(glob.glob(f"{tmp_path}/part{k}/part-*.parquet")[0], folder / f"{k:03d}.parquet")
        os.utime(folder / f"{k:03d}.parquet", (1_700_000_000 + k, 1_700_000_000 + k))
    return str(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_late_views_count_while_their_hour_is_open(spark, tmp_path):
    def view(seq, t, user=1):
        return seq, user, 7, 1, "pv", START + t

    source = arrive(spark, tmp_path, "behavior_log", [
        [view(1, 100), view(2, 130)], [view(3, 110, 2), view(2, 130)], [view(4, FAR - START)]])
    for job, column, expected in ((traffic.start_page_view_job, "pv", 3), (traffic.start_unique_visitor_job, "uv", 2)):
        out = f"{tmp_path}/{column}"
        run(job(spark, source, out, f"{out}-state", max_files=1, trigger=ONCE))
        hour = spark.read.parquet(out).where(f"unix_seconds(window_start) = {START}")
        assert [r[column] for r in hour.collect()] == [expected]


def counts_by_start(spark, path):
    found = spark.read.parquet(path).selectExpr(f"unix_seconds(window_start) - {START} as start", "cnt").collect()
    return {r.start: r.cnt for r in found if r.start < 100_000}


def test_late_clicks_are_capped_and_counted_while_their_windows_are_open(spark, tmp_path):
    def click(seq, t):
        return seq, 5, 9, "north", None, START + t

    source = arrive(spark, tmp_path, "ad_click_log", [
        [click(1, 100), click(2, 130)], [click(3, 110), click(2, 130)], [click(4, 105)], [click(5, 90_000)],
        [click(6, 120)], [click(7, FAR - START)]])
    passed, black, out = (f"{tmp_path}/{x}" for x in ("passed", "black", "counts"))
    run(ads.start_ad_cap_job(spark, source, passed, black, f"{tmp_path}/state", max_clicks=2, max_files=1, trigger=ONCE))
    assert sorted(r.seq for r in spark.read.parquet(passed).collect()) == [1, 2, 5, 7]
    assert [r.seq for r in spark.read.parquet(black).collect()] == [3]

    late = tmp_path / "late"
    late.mkdir()
    source = arrive(spark, late, "ad_click_log", [[click(1, 100), click(2, 130)], [click(8, 180)], [click(3, 110)], [click(7, FAR - START)]])
    run(ads.start_ad_cap_job(spark, source, f"{late}/passed", f"{late}/black", f"{late}/state", max_files=1, trigger=ONCE,
                             provinces_out=out))
    assert counts_by_start(spark, out)[0] == 4


def test_dropped_clicks_close_province_windows(spark, tmp_path):
    def click(seq, t, province="north"):
        return seq, 5, 9, province, None, START + t

    # The third click is dropped, but it shows that the first hour is over.
    source = arrive(spark, tmp_path, "ad_click_log", [[click(1, 100), click(2, 200)], [click(3, 9000)]])
    paths = [f"{tmp_path}/{x}" for x in ("passed", "black", "state")]
    run(ads.start_ad_cap_job(spark, source, *paths, max_clicks=2, max_files=1, trigger=ONCE, provinces_out=f"{tmp_path}/counts"))
    assert counts_by_start(spark, f"{tmp_path}/counts")[0] == 2
    assert max(counts_by_start(spark, f"{tmp_path}/counts")) == 200


def test_late_marketing_events_count_while_their_windows_are_open(spark, tmp_path):
    columns = [f.name for f in SCHEMAS["marketing_log"].fields]

    def event(seq, t):
        known = {"seq": seq, "ts": (START + t) * 1000, "behavior": "CLICK", "channel": "web", "user_id": "u"}
        return tuple(known[c] for c in columns)

    source = arrive(spark, tmp_path, "marketing_log", [
        [event(1, 100), event(2, 130)], [event(4, 180)], [event(3, 110), event(2, 130)], [event(5, FAR - START)]])
    for job in (marketing.start_marketing_by_channel_job, marketing.start_marketing_total_job):
        out = f"{tmp_path}/{job.__name__}"
        run(job(spark, source, out, f"{out}-state", max_files=1, trigger=ONCE))
        assert counts_by_start(spark, out)[0] == 4


def test_orders_end_with_one_status_also_after_their_deadline(spark, tmp_path):
    def event(seq, order, kind, t):
        return seq, order, kind, "tx" if kind == "pay" else "", START + t

    source = arrive(spark, tmp_path, "order_log", [
        [event(1, 1, "create", 0), event(2, 2, "create", 0), event(3, 3, "create", 10), event(4, 5, "pay", 0)],
        [event(5, 9, "create", 20_000)],
        [event(6, 1, "pay", 1000), event(7, 2, "pay", 899), event(8, 4, "create", 5), event(8, 4, "create", 5)],
        [event(9, 9, "pay", 20_001)], [event(10, 99, "create", 40_000)]])
    paths = f"{tmp_path}/paid", f"{tmp_path}/other"
    run(orders.start_order_status_job(spark, source, *paths, f"{tmp_path}/state", max_files=1, trigger=ONCE))
    found = orders.latest_statuses(spark, *paths).collect()
    assert sorted((r.order_id, r.status) for r in found) == [
        (1, "paid_late"), (2, "paid"), (3, "timeout"), (4, "timeout"), (5, "pay_without_create"), (9, "paid")]


def test_a_redelivered_failure_is_no_second_failure(spark, tmp_path):
    def fail(seq, user, t):
        return seq, user, "192.0.2.1", "fail", START + t

    out = f"{tmp_path}/warned"
    source = arrive(spark, tmp_path, "login_log", [[fail(1, 1, 0), fail(1, 1, 0), fail(2, 2, 0)]])
    run(logins.start_login_fail_job(spark, source, out, f"{tmp_path}/state", trigger=ONCE))
    arrive(spark, tmp_path, "login_log", [[fail(1, 1, 0), fail(3, 2, 1)]])
    run(logins.start_login_fail_job(spark, source, out, f"{tmp_path}/state", trigger=ONCE))
    warned = spark.read.parquet(out).collect()
    assert [(r.user_id, r.last_fail_ts.replace(tzinfo=dt.timezone.utc).timestamp()) for r in warned] == [(2, START + 1)]


def test_every_feed_message_is_written_once_however_old(spark, tmp_path):
    def message(offset, value, hours):
        return "logins", 0, offset, pd.Timestamp("2026-03-01", tz="UTC") + pd.Timedelta(hours=hours), value

    good, bad = "1,192.0.2.1,fail,1772323200", "1,192.0.2.1,fail"
    source = arrive(spark, tmp_path, "feed_messages", [
        [message(1, good, 50), message(2, bad, 50)], [message(3, good, 0), message(4, bad, 1), message(1, good, 50)]])
    out, rejects = f"{tmp_path}/typed", f"{tmp_path}/rejects"

    def offsets(path):
        return sorted(r.kafka_offset for r in spark.read.parquet(path).collect())

    def ingest():
        run(feed.start_feed_ingest_job(spark, source, out, f"{tmp_path}/state", max_files=1, trigger=ONCE))
        run(feed.start_feed_quarantine_job(spark, source, rejects, f"{tmp_path}/state2", max_files=1, trigger=ONCE))

    ingest()
    assert (offsets(f"{out}/logins"), offsets(f"{out}/quarantine"), offsets(rejects)) == ([1, 3], [2, 4], [2, 4])
    # After a restart, copies of earlier messages are still known.
    arrive(spark, tmp_path, "feed_messages", [[message(3, good, 0), message(4, bad, 1), message(5, good, 2)]])
    ingest()
    assert (offsets(f"{out}/logins"), offsets(f"{out}/quarantine"), offsets(rejects)) == ([1, 3, 5], [2, 4], [2, 4])


def test_one_waiting_record_per_transaction_also_after_a_restart(spark, tmp_path):
    rng = random.Random(5)
    pays = [(i, i, "pay", f"t{rng.randrange(4)}", START + 2 * i + rng.randrange(2)) for i in range(60)]
    receipts = [(i, f"t{rng.randrange(4)}", "card", START + 2 * i + rng.randrange(2)) for i in range(60)]
    folders = tmp_path / "pays", tmp_path / "receipts"
    for folder in folders:
        folder.mkdir()
    outs = [f"{tmp_path}/{x}" for x in ("matched", "pay", "receipt")]
    end = [(900, 900, "pay", "end", FAR)], [(900, "end", "card", FAR)]
    # The logs are cut at different times, and the job starts anew for the second half.
    for a, b in (([pays[:20], pays[15:30]], [receipts[:10], receipts[10:35]]), ([pays[30:], end[0]], [receipts[35:], end[1]])):
        sources = arrive(spark, folders[0], "order_log", a), arrive(spark, folders[1], "receipt_log", b)
        run(payments.start_latest_match_job(spark, *sources, *outs, f"{tmp_path}/state", delay="1 second",
                                            max_files=1, trigger=ONCE))
    found = [tuple(r) for out in outs for r in spark.read.parquet(out).select("status", "tx_id", "pay_seq", "receipt_seq").collect()]
    expected = reconcile_latest(
        spark.createDataFrame([(s, o, x, t) for s, o, _, x, t in pays], "seq long, order_id long, tx_id string, ts long"),
        spark.createDataFrame(receipts, "seq long, tx_id string, pay_channel string, ts long"))
    assert sorted(found, key=str) == sorted((tuple(r) for r in expected.select("status", "tx_id", "pay_seq", "receipt_seq").collect()), key=str)


def test_late_feed_views_count_in_the_windows_that_still_wait(spark, tmp_path):
    def view(offset, t, item=7):
        return "user_behavior", 0, offset, pd.Timestamp("2026-03-01", tz="UTC"), f"1,{item},1,pv,{START + t}"

    # The last view of item 7 comes 70 minutes late; its hour waits for another 50 minutes.
    source = arrive(spark, tmp_path, "feed_messages", [
        [view(1, 0), view(2, 4200, 8)], [view(3, 5, 9)], [view(4, 0), view(4, 0)], [view(5, FAR - START)]])
    out = f"{tmp_path}/hot"
    run(feed.start_hot_items_from_feed_job(spark, source, out, f"{tmp_path}/state", max_files=1, trigger=ONCE))
    ends = {}
    for r in spark.read.parquet(out).collect():
        ends.setdefault(int(r.window_end.timestamp()) - START, []).append((r.rank, r.item_id, r.cnt))
    assert sorted(ends[3600]) == [(1, 7, 2), (2, 9, 1)]
    assert 300 not in ends or sorted(ends[300]) == [(1, 7, 1)]
