"""Streaming jobs against the batch reports.

Each log of the small scale factor is put in time order (arrival order then
equals time order, so no row is late), split into several files that the
stream reads one per micro-batch, and closed with one far-future row that
moves the watermark past every real window. The batch reports over the same
rows give the expected output.
"""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from eventlens.plans import ads, logins, orders, payments, traffic
from eventlens.sources.tables import SCHEMAS, read_log, table_path
from eventlens.streaming import ads as s_ads
from eventlens.streaming import access as s_access
from eventlens.streaming import feed as s_feed
from eventlens.streaming import logins as s_logins
from eventlens.streaming import marketing as s_marketing
from eventlens.streaming import orders as s_orders
from eventlens.streaming import payments as s_payments
from eventlens.streaming import traffic as s_traffic
from eventlens.sources.bus import as_feed_messages, as_messages
from eventlens.plans import access, feed, marketing
from tests.helpers import rows

ONCE = {"availableNow": True}
FAR = 4102444800  # 2100-01-01, an end-of-input marker row's time
PARTS = 3


def in_time_order(spark, data_dir, name, time_col="ts"):
    """The log's distinct rows sorted by time with ``seq`` renumbered."""
    df = read_log(spark, os.path.join(data_dir, "sf0.001"), name).dropDuplicates(["seq"])
    pdf = df.toPandas().sort_values([time_col, "seq"]).reset_index(drop=True)
    pdf["seq"] = range(1, len(pdf) + 1)
    return pdf


def write_files(spark, folder, name, pdf, first=0, tmp=None):
    """Write ``pdf`` as Parquet files directly in ``folder``, one per part."""
    os.makedirs(folder, exist_ok=True)
    step = -(-len(pdf) // PARTS)
    for i in range(0, len(pdf), step):
        part = os.path.join(tempfile.mkdtemp(dir=tmp), "part")
        spark.createDataFrame(pdf.iloc[i:i + step], SCHEMAS[name]).coalesce(1).write.parquet(part)
        shutil.copy(glob.glob(os.path.join(part, "part-*.parquet"))[0],
                    os.path.join(folder, f"{first:03d}-{i:08d}.parquet"))


def as_table(spark, root, name, pdf):
    spark.createDataFrame(pdf, SCHEMAS[name]).write.mode("overwrite").parquet(table_path(root, name))


def marker(pdf, **values):
    row = {c: None for c in pdf.columns}
    row.update(values)
    row["seq"] = int(pdf["seq"].max()) + 1
    return pdf.__class__([row], columns=pdf.columns)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)


def test_traffic_streams_match_batch_and_survive_a_restart(spark, data_dir, work):
    pdf = in_time_order(spark, data_dir, "behavior_log")
    as_table(spark, work, "behavior_log", pdf)
    end = marker(pdf, user_id=0, item_id=0, behavior="end", ts=FAR)
    src = os.path.join(work, "src")
    half = len(pdf) // 2
    write_files(spark, src, "behavior_log", pdf.iloc[:half], 0, work)
    out = {k: os.path.join(work, k) for k in ("hot", "pv", "uv", "bm")}
    ck = {k: os.path.join(work, "ck_" + k) for k in out}
    jobs = {"hot": s_traffic.start_hot_items_job, "pv": s_traffic.start_page_view_job,
            "uv": s_traffic.start_unique_visitor_job, "bm": s_traffic.start_bitmap_visitor_job}
    for k, job in jobs.items():
        run(job(spark, src, out[k], ck[k], max_files=1, trigger=ONCE))
    # Restart from the checkpoints with the rest of the log.
    write_files(spark, src, "behavior_log", pdf.iloc[half:], 1, work)
    write_files(spark, src, "behavior_log", end, 2, work)
    for k, job in jobs.items():
        run(job(spark, src, out[k], ck[k], max_files=1, trigger=ONCE))
    expected = {"hot": traffic.hot_items_job, "pv": traffic.page_view_job,
                "uv": traffic.unique_visitor_job, "bm": traffic.bitmap_visitor_job}
    for k, fn in expected.items():
        exp = fn(spark, work)
        got = spark.read.parquet(out[k]).select(*exp.columns)
        assert rows(got) == rows(exp), k


def test_marketing_streams_match_batch(spark, data_dir, work):
    pdf = in_time_order(spark, data_dir, "marketing_log")
    as_table(spark, work, "marketing_log", pdf)
    src = os.path.join(work, "src")
    write_files(spark, src, "marketing_log", pdf, 0, work)
    write_files(spark, src, "marketing_log", marker(pdf, user_id="-", behavior="END",
                                                    ts=FAR * 1000), 1, work)
    run(s_marketing.start_marketing_by_channel_job(spark, src, work + "/ch", work + "/ck1",
                                                   max_files=1, trigger=ONCE))
    run(s_marketing.start_marketing_total_job(spark, src, work + "/tot", work + "/ck2",
                                              max_files=1, trigger=ONCE))
    for path, fn in ((work + "/ch", marketing.marketing_by_channel_job),
                     (work + "/tot", marketing.marketing_total_job)):
        exp = fn(spark, work)
        got = spark.read.parquet(path).select(*exp.columns)
        got = got.where(F.col("channel").isNotNull() | F.lit(True))
        assert rows(got.fillna("~")) == rows(exp.fillna("~"))


def test_ad_cap_stream_counts_and_warns(spark, work):
    day = 1772323200
    clicks = [(i, 5, 9, "north", None, day + i) for i in range(1, 103)]
    clicks += [(200, 6, 9, "south", "port", day + 150), (300, 5, 9, "north", None, day + 86401)]
    pdf = spark.createDataFrame(clicks, SCHEMAS["ad_click_log"]).toPandas().sort_values("ts")
    as_table(spark, work, "ad_click_log", pdf)
    src = os.path.join(work, "src")
    write_files(spark, src, "ad_click_log", pdf, 0, work)
    write_files(spark, src, "ad_click_log", marker(pdf, user_id=0, ad_id=0, province="-", ts=FAR),
                1, work)
    run(s_ads.start_ad_cap_job(spark, src, work + "/passed", work + "/black", work + "/ck",
                               max_files=1, trigger=ONCE, provinces_out=work + "/prov"))
    passed = spark.read.parquet(work + "/passed").where(F.col("ts") < FAR)
    assert rows(passed.select("seq")) == rows(ads.capped_ad_clicks(spark, work).select("seq"))
    assert rows(spark.read.parquet(work + "/black").select("seq", "message")) == \
        [(101, "Click over100time today ")]
    got = spark.read.parquet(work + "/prov").select("window_start", "province", "cnt")
    exp = ads.ad_clicks_by_province(spark, work).select("window_start", "province", "cnt")
    assert rows(got) == rows(exp)


def test_login_streams_match_batch(spark, data_dir, work):
    raw = read_log(spark, os.path.join(data_dir, "sf0.001"), "login_log").dropDuplicates(["seq"])
    arrival = raw.toPandas().sort_values("seq")
    as_table(spark, work, "login_log", arrival)
    src = os.path.join(work, "src")
    write_files(spark, src, "login_log", arrival, 0, work)
    run(s_logins.start_login_fail_job(spark, src, work + "/a", work + "/cka", max_files=1,
                                      trigger=ONCE))
    exp = logins.login_fail_job(spark, work)
    assert rows(spark.read.parquet(work + "/a").select(*exp.columns)) == rows(exp)

    timed = in_time_order(spark, data_dir, "login_log")
    root2 = os.path.join(work, "timed")
    as_table(spark, root2, "login_log", timed)
    src2 = os.path.join(work, "src2")
    write_files(spark, src2, "login_log", timed, 0, work)
    write_files(spark, src2, "login_log", marker(timed, user_id=-1, event_type="end", ts=FAR), 1,
                work)
    run(s_logins.start_login_fail_pattern_job(spark, src2, work + "/p", work + "/ckp",
                                              max_files=1, trigger=ONCE))
    exp = logins.login_fail_pattern_job(spark, root2)
    assert rows(spark.read.parquet(work + "/p").select(*exp.columns)) == rows(exp)


def test_order_streams_match_batch(spark, data_dir, work):
    pdf = in_time_order(spark, data_dir, "order_log")
    as_table(spark, work, "order_log", pdf)
    src = os.path.join(work, "src")
    write_files(spark, src, "order_log", pdf, 0, work)
    write_files(spark, src, "order_log", marker(pdf, order_id=-1, event_type="end", tx_id="",
                                                ts=FAR), 1, work)
    run(s_orders.start_order_status_job(spark, src, work + "/paid", work + "/other", work + "/ck",
                                        grace=7 * 86400, max_files=1, trigger=ONCE))
    got = spark.read.parquet(work + "/paid").unionByName(spark.read.parquet(work + "/other"))
    exp = orders.order_status_job(spark, work)
    assert rows(got.select(*exp.columns)) == rows(exp)
    run(s_orders.start_order_timeout_job(spark, src, work + "/ok", work + "/late", work + "/ck2",
                                         max_files=1, trigger=ONCE))
    got = spark.read.parquet(work + "/ok").unionByName(spark.read.parquet(work + "/late"))
    exp = orders.order_timeout_job(spark, work)
    assert rows(got.select(*exp.columns)) == rows(exp)


def test_payment_streams_match_batch(spark, data_dir, work):
    srcs = {}
    for name in ("order_log", "receipt_log"):
        pdf = in_time_order(spark, data_dir, name)
        as_table(spark, work, name, pdf)
        srcs[name] = os.path.join(work, name + "_src")
        write_files(spark, srcs[name], name, pdf, 0, work)
        end = (marker(pdf, order_id=-1, event_type="end", tx_id="end", ts=FAR) if name == "order_log"
               else marker(pdf, tx_id="end", ts=FAR))
        write_files(spark, srcs[name], name, end, 1, work)
    run(s_payments.start_payment_receipt_join_job(spark, srcs["order_log"], srcs["receipt_log"],
                                                  work + "/pairs", work + "/ck1", trigger=ONCE))
    exp = payments.payment_receipt_join_job(spark, work)
    got = spark.read.parquet(work + "/pairs").where(F.col("tx_id") != "end")
    assert rows(got.select(*exp.columns)) == rows(exp)
    run(s_payments.start_payment_reconcile_job(spark, srcs["order_log"], srcs["receipt_log"],
                                               work + "/m", work + "/up", work + "/ur",
                                               work + "/ck2", trigger=ONCE))
    matched = spark.read.parquet(work + "/m").where(F.col("tx_id") != "end")
    assert rows(matched.select(*exp.columns)) == rows(exp)
    exp_up = payments.unmatched_payments(spark, work)
    got_up = spark.read.parquet(work + "/up").where(F.col("tx_id") != "end")
    assert rows(got_up.select(*exp_up.columns)) == rows(exp_up)


def test_url_and_feed_streams(spark, data_dir, work):
    root = os.path.join(data_dir, "sf0.001")
    lines = read_log(spark, root, "access_log_lines").dropDuplicates(["line_id"]).toPandas()
    parsed = access.requests(read_log(spark, root, "access_log_lines")).select("line_id", "t")
    order = parsed.toPandas().set_index("line_id")["t"]
    lines = lines[lines["line_id"].isin(order.index)]
    lines = lines.assign(_t=lines["line_id"].map(order)).sort_values(["_t", "line_id"])
    lines = lines.drop(columns="_t").reset_index(drop=True)
    lines["line_id"] = range(1, len(lines) + 1)
    as_table(spark, work, "access_log_lines", lines)
    src = os.path.join(work, "src")
    write_files(spark, src, "access_log_lines", lines, 0, work)
    run(s_access.start_hot_urls_job(spark, src, work + "/counts", work + "/ranks", work + "/ck",
                                    max_files=1, trigger=ONCE))
    exp = access.hot_urls(spark, work)
    got = s_access.final_rankings(spark, work + "/ranks")
    assert rows(got.select(*exp.columns)) == rows(exp)

    fsrc = os.path.join(work, "feed")
    os.makedirs(fsrc)
    shutil.copy(table_path(root, "feed_messages"), os.path.join(fsrc, "part-0.parquet"))
    run(s_feed.start_feed_ingest_job(spark, fsrc, work + "/ingest", work + "/ck2", trigger=ONCE))
    exp = feed.ingest_orders(spark, root)
    assert rows(spark.read.parquet(work + "/ingest/orders").select(*exp.columns)) == rows(exp)
    exp = feed.feed_quarantine(spark, root)
    assert rows(spark.read.parquet(work + "/ingest/quarantine").select(*exp.columns)) == rows(exp)


def test_bus_record_shapes(spark):
    # Made-up Kafka records for the test.
    records = spark.createDataFrame(
        [("orders", 0, 7, None, bytearray(b"5,create,,1772323202"))],
        "topic string, partition int, offset long, timestamp timestamp, value binary")
    msgs = as_feed_messages(records)
    assert msgs.columns == ["topic", "kafka_partition", "kafka_offset", "ingest_ts", "value"]
    assert rows(feed.feed_parser.accepted(msgs, "orders").select("order_id", "tx_id")) == [(5, "")]
    out = as_messages(spark.createDataFrame([("a,b",)], "value string"))
    assert [tuple(r) for r in out.collect()] == [(None, "a,b")]


def test_late_lines_count_in_windows_that_are_open(spark, work):
    # Made-up access-log lines for the test.
    def line(i, t, url):
        stamp = {0: "01/03/2026:00:10:00", 1: "01/03/2026:00:20:00", 41: "01/03/2026:00:19:19",
                 80: "01/03/2026:00:18:40"}[t]
        return (i, "web-00/a.log", f"10.0.0.1 - - {stamp} +0000 GET {url}")
    src = os.path.join(work, "src")
    batches = [[line(1, 0, "/a")], [line(2, 1, "/b")], [line(3, 41, "/a")], [line(4, 80, "/a")]]
    for n, batch in enumerate(batches):
        pdf = spark.createDataFrame(batch, SCHEMAS["access_log_lines"]).toPandas()
        write_files(spark, src, "access_log_lines", pdf, n, work)
    run(s_access.start_hot_urls_job(spark, src, work + "/counts", work + "/ranks", work + "/ck",
                                    max_files=1, trigger=ONCE))
    counts = spark.read.parquet(work + "/counts").where(F.col("url") == "/a")
    base = 1772323200  # 2026-03-01 00:00:00 UTC
    ends = {b: {r.window_end_s - base for r in counts.where(F.col("batch") == b).collect()}
            for b in (2, 3)}
    # Newest time 00:20:00, so the watermark is 00:18:50 (10 s delay plus 60 s
    # lateness). The line 41 s behind revises a window already emitted
    # (ending 00:19:20, before 00:19:50). The line 80 s behind is older than
    # the watermark and counts only in its windows that end after it.
    assert 1160 in ends[2]
    assert ends[3] == set(range(1135, 1721, 5))


def test_hot_items_from_feed_stream(spark, data_dir, work):
    root = os.path.join(data_dir, "sf0.001")
    fsrc = os.path.join(work, "feed")
    os.makedirs(fsrc)
    shutil.copy(table_path(root, "feed_messages"), os.path.join(fsrc, "part-0.parquet"))
    # One made-up message far in the future closes every real window.
    end = spark.createDataFrame([("user_behavior", 99, 0, None, f"0,0,0,end,{FAR}")],
                                SCHEMAS["feed_messages"]).toPandas()
    write_files(spark, fsrc, "feed_messages", end, 1, work)
    run(s_feed.start_hot_items_from_feed_job(spark, fsrc, work + "/hot", work + "/ck",
                                             max_files=1, trigger=ONCE))
    exp = feed.hot_items_from_feed(spark, root)
    got = spark.read.parquet(work + "/hot").select(*exp.columns)
    assert rows(got) == rows(exp)


def test_ad_cap_with_wall_clock_reset_ignores_event_days(spark, work):
    day = 1772323200
    # 102 clicks of one user on one ad, half of them stamped on the next day.
    clicks = [(i, 5, 9, "north", None, day + 86400 - 51 + i) for i in range(1, 103)]
    pdf = spark.createDataFrame(clicks, SCHEMAS["ad_click_log"]).toPandas()
    src = os.path.join(work, "src")
    write_files(spark, src, "ad_click_log", pdf, 0, work)
    # Counters waiting for a real midnight keep a live query busy, so this
    # form runs on a processing-time trigger until the input is consumed.
    query = s_ads.start_ad_cap_job(spark, src, work + "/passed", work + "/black", work + "/ck",
                                   reset="processing", trigger={"processingTime": "1 second"})
    try:
        query.awaitTermination(20)
    finally:
        query.stop()
    assert spark.read.parquet(work + "/passed").count() == 100
    assert rows(spark.read.parquet(work + "/black").select("seq")) == [(101,)]
