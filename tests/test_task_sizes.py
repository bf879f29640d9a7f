"""Reports on logs of many rows deal them out to so many tasks that none outgrows its memory."""

from __future__ import annotations

import random

import pytest

from eventlens import session
from eventlens.__main__ import reports
from eventlens.plans import conversion, shoppers, traffic
from tests.helpers import assert_same, duck, write_logs

STATEMENTS = {
    "item_view_counts": traffic.ITEM_VIEW_COUNTS_SQL,
    "hot_items": traffic.HOT_ITEMS_SQL,
    "hot_items_report": traffic.HOT_ITEMS_REPORT_SQL,
    "hourly_traffic_summary": traffic.HOURLY_TRAFFIC_SUMMARY_SQL,
    "shopper_visits": shoppers.SHOPPER_VISITS_SQL,
    "item_conversion_daily": conversion.ITEM_CONVERSION_DAILY_SQL,
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    rnd = random.Random(3)
    log = [(i, rnd.randrange(20), rnd.randrange(9), 1, rnd.choice(["pv", " pv", "buy"]), 1_772_323_200 + rnd.randrange(90_000)) for i in range(500)]
    folder = str(tmp_path_factory.mktemp("logs"))
    return write_logs(spark, folder, {"behavior_log": log + log[:30]})


@pytest.mark.parametrize("name", STATEMENTS)
def test_tasks_grow_in_number_with_the_log(spark, root, monkeypatch, name):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    found = reports()[name](spark, root)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") >= 2
    assert_same(found, duck(root, STATEMENTS[name]))
