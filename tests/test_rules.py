"""Boundary cases of each rule, on small logs written by the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlens.plans import access, ads, logins, orders, payments, traffic
from tests.helpers import rows, write_logs

DAY1 = 1772323200  # 2026-03-01 00:00:00 UTC


@pytest.fixture()
def root(tmp_path):
    return str(tmp_path)


def test_event_on_a_window_end_belongs_to_the_next_window(spark, root):
    write_logs(spark, root, {"behavior_log": [(1, 7, 42, 1, "pv", DAY1 + 3600)]})
    out = traffic.item_view_counts(spark, root).collect()
    starts = sorted(int(r.window_start.timestamp()) for r in out)
    assert starts[0] == DAY1 + 300 and starts[-1] == DAY1 + 3600 and len(starts) == 12


def test_page_view_filter_trims_blanks_but_keeps_case(spark, root):
    data = [(1, 7, 42, 1, " pv", DAY1), (2, 7, 42, 1, "PV", DAY1), (3, 7, 42, 1, "pv ", DAY1),
            (3, 7, 42, 1, "pv ", DAY1)]  # the last row is a redelivered copy
    write_logs(spark, root, {"behavior_log": data})
    assert rows(traffic.daily_unique_visitors(spark, root).select("pv", "uv")) == [(2, 1)]


def test_hash_collision_merges_visitors(spark, root):
    data = [(1, 1386072, 1, 1, "pv", DAY1), (2, 3000800, 1, 1, "pv", DAY1 + 5)]
    write_logs(spark, root, {"behavior_log": data})
    out = traffic.hourly_traffic_summary(spark, root).first()
    assert (out.pv, out.uv, out.uv_bitmap, out.undercount) == (2, 2, 1, 1)


def test_running_visitors_repeat_when_unchanged(spark, root):
    data = [(1, 1, 1, 1, "pv", DAY1), (2, 2, 1, 1, "pv", DAY1 + 1), (3, 1, 1, 1, "pv", DAY1 + 2)]
    write_logs(spark, root, {"behavior_log": data})
    assert [r.uv for r in traffic.running_unique_visitors(spark, root).orderBy("seq").collect()] \
        == [1, 2, 2]


def test_mean_time_truncates_before_widening(spark, root):
    data = [(1, 1, 9, 1, "pv", DAY1 + 1), (2, 1, 9, 1, "pv", DAY1 + 2)]
    write_logs(spark, root, {"behavior_log": data})
    assert traffic.mean_event_time(spark, root).first().mean_ts == float(DAY1 + 1)


def test_click_cap_passes_100_warns_once_and_resets_next_day(spark, root):
    clicks = [(i, 5, 9, "north", None, DAY1 + i) for i in range(1, 103)]
    clicks += [(200, 5, 10, "north", "port", DAY1 + 50)]  # another ad of the same user
    clicks += [(300, 5, 9, "north", "port", DAY1 + 86400 + 1)]  # after midnight
    write_logs(spark, root, {"ad_click_log": clicks})
    passed = ads.capped_ad_clicks(spark, root)
    assert passed.where("ad_id = 9 AND ts < %d" % (DAY1 + 86400)).count() == 100
    assert passed.where("seq IN (200, 300)").count() == 2
    warn = ads.click_blacklist(spark, root).collect()
    assert [(w.seq, w.message) for w in warn] == [(101, "Click over100time today ")]
    summary = {r.day.day: (r.clicks, r.dropped, r.capped_groups, r.capped_users)
               for r in ads.fraud_daily_summary(spark, root).collect()}
    assert summary == {1: (103, 2, 1, 1), 2: (1, 0, 0, 0)}


def test_arrival_order_rule_uses_a_signed_gap(spark, root):
    events = [(1, 7, "ip", "fail", DAY1 + 100), (2, 7, "ip", "fail", DAY1 + 101),   # 1 s: warn
              (3, 7, "ip", "fail", DAY1 + 103),                                     # 2 s: none
              (4, 7, "ip", "fail", DAY1 + 93),                                      # -10 s: warn
              (5, 7, "ip", "success", DAY1 + 94), (6, 7, "ip", "fail", DAY1 + 94)]  # reset
    write_logs(spark, root, {"login_log": events})
    out = sorted(int(r.last_fail_ts.timestamp()) - DAY1 for r in
                 logins.login_fail_job(spark, root).collect())
    assert out == [93, 101]


def test_event_time_pairs_overlap_and_break_on_success(spark, root):
    events = [(1, 7, None, "fail", DAY1), (2, 7, None, "fail", DAY1 + 2),           # 2 s: warn
              (3, 7, None, "fail", DAY1 + 5),                                      # 3 s: none
              (4, 7, None, "fail", DAY1 + 6),                                      # 1 s: warn
              (5, 7, None, "success", DAY1 + 7), (6, 7, None, "fail", DAY1 + 8)]
    write_logs(spark, root, {"login_log": events})
    out = rows(logins.login_failure_pattern(spark, root).select("first_seq", "last_seq"))
    assert out == [(1, 2), (3, 4)]


def test_failure_burst_of_three(spark, root):
    events = [(1, 7, None, "fail", DAY1), (2, 7, None, "fail", DAY1),
              (3, 7, None, "fail", DAY1 + 1), (4, 7, None, "fail", DAY1 + 5)]
    write_logs(spark, root, {"login_log": events})
    out = logins.login_failure_burst(spark, root, min_failures=3, within=2).collect()
    assert [(int(r.first_fail_ts.timestamp()) - DAY1, int(r.last_fail_ts.timestamp()) - DAY1,
             r.fail_count) for r in out] == [(0, 1, 3)]


def _orders(*events):
    return {"order_log": [(i + 1, *e) for i, e in enumerate(events)]}


def test_pay_at_899_and_900_seconds(spark, root):
    write_logs(spark, root, _orders((1, "create", "", DAY1), (1, "pay", "t1", DAY1 + 899),
                                    (2, "create", "", DAY1), (2, "pay", "t2", DAY1 + 900)))
    assert rows(orders.orders_paid_in_time(spark, root).select("order_id")) == [(1,)]
    assert rows(orders.orders_timed_out(spark, root).select("order_id")) == [(2,)]
    assert rows(orders.order_status_job(spark, root).select("order_id", "status")) == \
        [(1, "paid"), (2, "paid_late")]
    assert rows(orders.order_deadline_check(spark, root).select("order_id", "status")) == \
        [(1, "paid"), (2, "paid")]


def test_pay_before_create(spark, root):
    write_logs(spark, root, _orders((1, "pay", "t1", DAY1), (1, "create", "", DAY1 + 10)))
    assert rows(orders.orders_timed_out(spark, root).select("order_id")) == [(1,)]
    assert rows(orders.order_status_job(spark, root).select("status")) == [("paid",)]
    assert orders.order_deadline_check(spark, root).count() == 0


def test_two_creates_match_one_pay(spark, root):
    write_logs(spark, root, _orders((1, "create", "", DAY1), (1, "create", "", DAY1 + 5),
                                    (1, "pay", "t1", DAY1 + 60)))
    assert orders.orders_paid_in_time(spark, root).count() == 2


def _pay_receipt(pay_ts: list[int], receipt_ts: list[int]):
    pays = [(i + 1, 100 + i, "pay", "tx", t) for i, t in enumerate(pay_ts)]
    rcpts = [(i + 1, "tx", "card", t) for i, t in enumerate(receipt_ts)]
    return {"order_log": pays, "receipt_log": rcpts}


@pytest.mark.parametrize("offset,matched", [(5, True), (-5, True), (6, False), (-6, False)])
def test_receipt_tolerance_is_inclusive(spark, root, offset, matched):
    write_logs(spark, root, _pay_receipt([DAY1], [DAY1 + offset]))
    assert payments.payment_receipt_join_job(spark, root).count() == int(matched)
    statuses = rows(payments.payment_reconcile_job(spark, root).select("status"))
    assert statuses == ([("matched",)] if matched else [("unmatched_pay",), ("unmatched_receipt",)])


def test_two_payments_then_one_receipt(spark, root):
    write_logs(spark, root, _pay_receipt([DAY1, DAY1 + 1], [DAY1 + 2]))
    assert payments.payment_receipt_join_job(spark, root).count() == 2
    latest = rows(payments.reconcile_payments_latest(spark, root))
    assert latest == [("matched", "tx", 2, 1), ("unmatched_pay", "tx", 1, None)]


def test_late_lines_revise_the_windows_that_were_out(spark, tmp_path):
    """Against a replay line by line of a made-up access log."""
    rnd = random.Random(5)
    times = [1_772_323_200 + 3 * i - rnd.choice([0, 0, 0, rnd.randrange(90)]) for i in range(300)]
    requests = [(i, rnd.choice(["/a", "/b"]), t) for i, t in enumerate(times)]
    lines = [(i, "f", f"10.0.0.1 - - {dt.datetime.fromtimestamp(t, dt.UTC):%d/%m/%Y:%H:%M:%S} +0000 GET {url}") for i, url, t in requests]
    expected, counts, latest = [], Counter(), None
    for i, url, t in requests:
        for end in range((t // 5 + 1) * 5, t + 601, 5):
            if latest is None or end > latest - 70:
                counts[url, end] += 1
                if latest is not None and end <= latest - 10:
                    expected.append((end, url, i, counts[url, end]))
        latest = max(t, latest or t)
    found = access.hot_urls_late_revisions(spark, write_logs(spark, str(tmp_path), {"access_log_lines": lines}))
    assert expected and rows(found.select(F.unix_seconds("window_end"), "url", "revised_by", "cnt")) == sorted(expected)
    # All windows of all URLs are too many to be sent to every task.
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
