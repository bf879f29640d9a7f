"""The DataFrame-level API gives the reports' results with default
parameters, and honours other parameters."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventlens import api
from eventlens.plans import access, ads, logins, orders, payments, traffic
from eventlens.sources.access_log import requests
from eventlens.sources.tables import load, read_log
from tests.helpers import rows


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_defaults_equal_reports(spark, root):
    behavior = load(spark, root, "behavior_log")
    assert rows(api.hot_items(behavior)) == rows(traffic.hot_items(spark, root))
    assert rows(api.item_view_counts(behavior)) == rows(traffic.item_view_counts(spark, root))
    assert rows(api.running_unique_visitors(behavior)) == \
        rows(traffic.running_unique_visitors(spark, root))
    req = requests(read_log(spark, root, "access_log_lines"))
    assert rows(api.hot_urls(req)) == rows(access.hot_urls(spark, root))
    clicks = load(spark, root, "ad_click_log")
    assert rows(api.cap_ad_clicks(clicks)) == rows(ads.capped_ad_clicks(spark, root))
    assert rows(api.click_blacklist(clicks)) == rows(ads.click_blacklist(spark, root))
    ev = load(spark, root, "login_log")
    assert rows(api.login_failure_pattern(ev)) == \
        rows(logins.login_failure_pattern(spark, root).drop("message"))
    od = load(spark, root, "order_log")
    assert rows(api.orders_paid_in_time(od)) == rows(orders.orders_paid_in_time(spark, root))
    pays, rcpts = payments.payments(spark, root), payments.receipts(spark, root)
    assert rows(api.unmatched_payments(pays, rcpts)) == rows(payments.unmatched_payments(spark, root))
    any_time = api.reconcile_payments(pays, rcpts, tolerance=None)
    assert rows(any_time) == rows(payments.reconcile_payments_any_time(spark, root))


def test_parameters_change_results(spark, root):
    behavior = load(spark, root, "behavior_log")
    top1 = api.hot_items(behavior, n=1)
    assert top1.agg(F.max("rank")).first()[0] == 1
    small_bitmap = api.unique_visitors_bitmap(behavior, bits=64)
    exact = api.unique_visitors(behavior)
    joined = small_bitmap.join(exact.withColumnRenamed("uv", "exact"), ["window_start", "window_end"])
    assert joined.where(F.col("uv") > F.col("exact")).count() == 0
    assert joined.where(F.col("uv") < F.col("exact")).count() > 0
    clicks = load(spark, root, "ad_click_log")
    assert api.cap_ad_clicks(clicks, max_clicks=1).count() < api.cap_ad_clicks(clicks).count()


def test_command_line_lists_and_runs_reports(spark, root, tmp_path, capsys):
    from eventlens.__main__ import main, reports

    names = reports()
    assert {"hot_items", "order_status_job", "reconcile_payments_latest"} <= set(names)
    assert not any(n.startswith("write_") for n in names)
    main(["--list"])
    assert "hot_items" in capsys.readouterr().out
    out = str(tmp_path / "daily")
    main(["daily_unique_visitors", root, out, "--master", "local[2]", "--partitions", "4"])
    assert spark.read.parquet(out).count() == traffic.daily_unique_visitors(spark, root).count()
