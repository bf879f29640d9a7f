"""Visits, recommendations, retention and attribution on small logs with expected rows."""

from __future__ import annotations

import datetime as dt

from eventlens.plans import ads, marketing, shoppers
from tests.helpers import rows, write_logs

MIDNIGHT = 1_772_323_200
DAY = dt.datetime(2026, 3, 1)


def at(seconds, day=DAY):
    return day + dt.timedelta(seconds=seconds)


def test_a_visit_ends_after_exactly_half_an_hour(spark, tmp_path):
    times = [(1, -100, "pv"), (2, 1699, " buy "), (3, 3499, "PV"), (4, 3499, "pv"), (4, 3499, "pv")]
    root = write_logs(spark, str(tmp_path), {"behavior_log": [
        (seq, 1, 5, None, what, MIDNIGHT + t) for seq, t, what in times] + [(9, 2, 5, 1, "fav", MIDNIGHT)]})
    found = [(r[0], r[1].replace(tzinfo=None), r[2].replace(tzinfo=None), *r[3:])
             for r in rows(shoppers.shopper_visits(spark, root).selectExpr(
                 "user_id", "visit_start", "visit_end", "events", "page_views", "buys"))]
    assert found == [(1, at(-100), at(1699), 2, 1, 1), (1, at(3499), at(3499), 2, 1, 0), (2, DAY, DAY, 1, 0, 0)]


def test_also_bought_counts_shoppers_and_breaks_ties_by_item(spark, tmp_path):
    bought = [(1, 10), (1, 11), (1, 12), (1, 12), (2, 10), (2, 12), (3, 13)]
    root = write_logs(spark, str(tmp_path), {"behavior_log": [
        (k, user, item, 1, "buy", MIDNIGHT + k) for k, (user, item) in enumerate(bought)]})
    assert rows(shoppers.also_bought_items(spark, root)) == [
        (10, 1, 12, 2), (10, 2, 11, 1), (11, 1, 10, 1), (11, 2, 12, 1), (12, 1, 10, 2), (12, 2, 11, 1)]


def test_retention_by_first_day(spark, tmp_path):
    seen = [(1, 0), (1, 0), (1, 2), (2, 0), (3, 2)]
    root = write_logs(spark, str(tmp_path), {"behavior_log": [
        (k, user, 5, 1, "pv", MIDNIGHT + day * 86400) for k, (user, day) in enumerate(seen)]})
    first, third = DAY.date(), at(2 * 86400).date()
    assert rows(shoppers.visitor_retention(spark, root)) == [
        (first, 0, 2, 2, 1.0), (first, 2, 1, 2, 0.5), (third, 0, 1, 1, 1.0)]


def test_installs_go_to_the_last_click_before_them(spark, tmp_path):
    log = [(1, "a", "CLICK", "x", 5), (2, "a", "CLICK", None, 5), (3, "a", "INSTALL", "y", 5),
           (4, "a", "click", "z", 6), (5, "a", "INSTALL", "y", 9_000_000), (6, "b", "INSTALL", "y", 7)]
    root = write_logs(spark, str(tmp_path), {"marketing_log": log + log[:3]})
    found = rows(marketing.install_attribution(spark, root).select("seq", "click_seq", "click_channel"))
    assert found == [(3, 2, None), (5, 2, None), (6, None, None)]


def test_replayed_history_never_resets_the_cap(spark, tmp_path):
    log = [(k, 1, 7, "p", "c", MIDNIGHT + k * 3600) for k in range(130)] + [(200, 2, 7, "p", "c", MIDNIGHT)]
    root = write_logs(spark, str(tmp_path), {"ad_click_log": log + log[:20]})
    assert rows(ads.ad_history_replay(spark, root)) == [(7, 131, 101, 30, 1)]
    assert [r.seq for r in ads.ad_history_blacklist(spark, root).collect()] == [100]
