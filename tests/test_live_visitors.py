"""The visitor count after every page view, live against the batch report."""

from __future__ import annotations

import os

from eventlens.plans import traffic
from eventlens.streaming.traffic import start_live_visitor_count_job
from tests.helpers import rows
from tests.test_streaming import ONCE, as_table, in_time_order, run, write_files


def test_live_visitor_counts_equal_the_report_after_a_restart(spark, data_dir, tmp_path):
    work = str(tmp_path)
    pdf = in_time_order(spark, data_dir, "behavior_log")
    as_table(spark, work, "behavior_log", pdf)
    src, out, hourly, checkpoint = (os.path.join(work, x) for x in ("src", "out", "hourly", "checkpoint"))
    half = len(pdf) // 2 + 7
    write_files(spark, src, "behavior_log", pdf.iloc[:half], 0, work)
    run(start_live_visitor_count_job(spark, src, out, hourly, checkpoint, max_files=1, trigger=ONCE))
    write_files(spark, src, "behavior_log", pdf.iloc[half:], 1, work)
    run(start_live_visitor_count_job(spark, src, out, hourly, checkpoint, max_files=1, trigger=ONCE))
    expected = traffic.live_visitor_count_job(spark, work)
    assert rows(spark.read.parquet(out).select(*expected.columns)) == rows(expected)
    last = traffic.bitmap_visitor_job(spark, work)
    assert rows(spark.read.parquet(hourly).select(*last.columns)) == rows(last)
