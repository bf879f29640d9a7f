"""Tables that reports write for others: running again replaces, late rows are added."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from eventlens.plans import access, archive, shoppers, traffic
from eventlens.sources.tables import load
from tests.helpers import rows, write_logs

DAY = 1772323200  # 2026-03-01


def test_late_views_join_the_stored_visitor_sets(spark, tmp_path):
    out = str(tmp_path / "sets")
    views = spark.createDataFrame([(u, DAY + 3600 * h + u) for u in range(40) for h in range(0, 60, 7) if u % (h + 1) < 3],
                                  "user_id long, ts long")
    late = views.where("user_id % 3 = 0")
    traffic.store_visitor_sets(views.subtract(late), out)
    traffic.store_visitor_sets(late, out)
    traffic.store_visitor_sets(late, out)
    stored = spark.read.parquet(out).select(F.col("hour").cast("long").alias("hour"), "slot")
    assert rows(stored) == rows(traffic.visitor_sets(views))
    found = {r.window_end.timestamp(): r for r in traffic.visitors_over(stored, 5).collect()}
    seen = {((r.ts // 3600), r.user_id) for r in views.collect()}
    for end in range(DAY // 3600, DAY // 3600 + 80):
        day = {u for h, u in seen if end - 5 <= h < end}
        hour = {u for h, u in seen if h == end - 1}
        assert (end * 3600 in found) == bool(day)
        assert not day or (found[end * 3600].uv_hour, found[end * 3600].uv_day) == (len(hour), len(day))


def test_archive_holds_each_event_once_under_its_day(spark, tmp_path):
    root, out = str(tmp_path / "logs"), str(tmp_path / "archive")
    logins = [(1, 7, None, "fail", DAY), (1, 7, None, "fail", DAY), (2, 7, "a", " fail", DAY - 1), (3, 8, "b", "success", DAY + 86400)]
    write_logs(spark, root, {"login_log": logins, "marketing_log": [(1, "d", "CLICK", None, DAY * 1000 - 1)]})
    for _ in range(2):
        archive.write_log_archive(spark, root, out)
    kept = spark.read.parquet(f"{out}/login_log")
    assert rows(kept.drop("day").select("seq", "event_type", "ts")) == rows(load(spark, root, "login_log", "event_type", "ts"))
    assert {(r.seq, r.day) for r in kept.collect()} == {(1, date(2026, 3, 1)), (2, date(2026, 2, 28)), (3, date(2026, 3, 2))}
    assert spark.read.parquet(f"{out}/marketing_log").first().day == date(2026, 2, 28)


def test_only_abandoned_carts_are_reminded(spark, tmp_path):
    root, out = str(tmp_path / "logs"), str(tmp_path / "reminders")
    log = [(1, 5, 9, 1, "cart", DAY), (2, 5, 9, 1, " buy", DAY + 86399), (3, 5, 8, 1, "cart ", DAY), (4, 5, 8, 1, "buy", DAY + 86400),
           (5, 5, 7, 1, "cart", DAY + 10), (6, 6, 9, 1, "BUY", DAY + 86400)]
    write_logs(spark, root, {"behavior_log": log})
    carts = shoppers.abandoned_carts_job(spark, root)
    assert {r.seq: r.result for r in carts.collect()} == {1: "bought", 3: "abandoned", 5: "open"}
    for _ in range(2):
        shoppers.write_cart_reminders(carts, out)
    assert [r.seq for r in spark.read.parquet(out).collect()] == [3]


@pytest.mark.parametrize("log_zone, report_zone, day", [
    ("UTC", "Asia/Shanghai", date(2026, 3, 2)), ("Asia/Shanghai", "UTC", date(2026, 3, 1)), ("UTC", "UTC", date(2026, 3, 1)),
    ("America/New_York", "Asia/Tokyo", date(2026, 3, 2))])
def test_days_follow_both_time_zones(spark, tmp_path, log_zone, report_zone, day):
    line = "10.0.0.1 - - 01/03/2026:16:00:00 +0000 GET /a"
    root = write_logs(spark, str(tmp_path), {"access_log_lines": [(1, "f", line), (2, "f", line + " 200"), (3, "f", "cut")]})
    found = access.site_traffic_job(spark, root, log_zone, report_zone).collect()
    assert [tuple(r) for r in found] == [(day, 2, 1, 0, 1)]
