"""Properties that tie reports to each other and to Spark's own operators."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventlens.operators.windows import sliding_counts
from eventlens.plans import marketing, payments, traffic
from tests.helpers import rows


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_pane_counts_equal_native_windows(spark, root):
    views = traffic.page_views(spark, root, "item_id", "ts")
    panes = sliding_counts(views, ["item_id"], "ts", 3600, 300).select(
        F.timestamp_seconds(F.col("end_idx") * 300).alias("end"), "item_id", "cnt")
    native = (views.groupBy(F.window(F.timestamp_seconds("ts"), "1 hour", "5 minutes"), "item_id")
              .count().select(F.col("window.end").alias("end"), "item_id",
                              F.col("count").alias("cnt")))
    assert rows(panes) == rows(native)


def test_bitmap_never_exceeds_exact_visitors(spark, root):
    summary = traffic.hourly_traffic_summary(spark, root)
    assert summary.where((F.col("uv_bitmap") > F.col("uv")) | (F.col("undercount") < 0)).count() == 0


def test_channel_counts_sum_to_totals(spark, root):
    by_channel = marketing.marketing_by_channel_job(spark, root).groupBy("window_start").agg(
        F.sum("cnt").alias("cnt"))
    total = marketing.marketing_total_job(spark, root).select("window_start", "cnt")
    assert rows(by_channel) == rows(total)


def test_reconciliation_accounts_for_every_row(spark, root):
    rec = payments.payment_reconcile_job(spark, root)
    pays = payments.payments(spark, root).select("seq")
    rcpts = payments.receipts(spark, root).select("seq")
    assert rows(rec.where("pay_seq IS NOT NULL").select("pay_seq").distinct()) == rows(pays)
    assert rows(rec.where("receipt_seq IS NOT NULL").select("receipt_seq").distinct()) == rows(rcpts)
    latest = payments.reconcile_payments_latest(spark, root)
    # In the one-waiting-record form every row appears exactly once.
    assert latest.where("pay_seq IS NOT NULL").count() == pays.count()
    assert latest.where("receipt_seq IS NOT NULL").count() == rcpts.count()


def test_results_do_not_depend_on_partitioning(spark, root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows(traffic.running_unique_visitors(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = rows(traffic.running_unique_visitors(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven
