"""Ingesting the feed: written tables and the summary, on messages written by hand."""

from __future__ import annotations

import datetime as dt

from eventlens.plans.feed import feed_ingest_job, write_feed_tables
from tests.helpers import rows, write_logs

NOW = dt.datetime(2024, 1, 1)
# Made up for the test; the second order is delivered twice, two messages are deliberately broken.
MESSAGES = [("orders", 0, 1, "34729,create,,1558430842"), ("orders", 0, 2, "34729,pay,sd76f87d6,1558430844"),
            ("orders", 0, 2, "34729,pay,sd76f87d6,1558430844"), ("orders", 1, 1, "34730,create"),
            ("receipts", 0, 1, "sd76f87d6,wechat,1558430847"), ("receipts", 0, 2, "sd76f87d6,wechat,soon"),
            ("elsewhere", 0, 1, "1,2,3")]


def test_feed_tables_and_summary_agree(spark, tmp_path):
    root = write_logs(spark, str(tmp_path), {"feed_messages": [(t, p, o, NOW, v) for t, p, o, v in MESSAGES]})
    assert rows(feed_ingest_job(spark, root)) == [("orders", 3, 2, 1), ("receipts", 2, 1, 1)]
    for _ in range(2):  # a second run replaces the first
        paths = write_feed_tables(spark, root, f"{tmp_path}/out")
        found = {name: spark.read.parquet(path) for name, path in paths.items()}
        assert {name: df.count() for name, df in found.items()} == {
            "user_behavior": 0, "ad_clicks": 0, "logins": 0, "orders": 2, "receipts": 1, "quarantine": 2}
    assert rows(found["orders"].select("order_id", "event_type", "tx_id")) == [(34729, "create", ""), (34729, "pay", "sd76f87d6")]
    assert {r.value for r in found["quarantine"].collect()} == {"34730,create", "sd76f87d6,wechat,soon"}
