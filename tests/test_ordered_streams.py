"""Live alerts and deadlines against the batch reports, with a restart half way."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from eventlens.plans import logins, orders
from eventlens.streaming import ordered
from tests.helpers import rows
from tests.test_streaming import FAR, ONCE, as_table, in_time_order, marker, run, write_files

JOBS = {
    "login_burst_job": (ordered.start_login_burst_job, logins, "login_log", {"user_id": 0, "event_type": "end"}),
    "login_breach_job": (ordered.start_login_breach_job, logins, "login_log", {"user_id": 0, "event_type": "end"}),
    "order_deadline_job": (ordered.start_order_deadline_job, orders, "order_log", {"order_id": 0, "event_type": "end", "tx_id": ""}),
}


@pytest.mark.parametrize("name", JOBS)
def test_live_job_equals_its_report(spark, data_dir, tmp_path, name):
    start, module, log, last = JOBS[name]
    work = str(tmp_path)
    pdf = in_time_order(spark, data_dir, log)
    if log == "login_log":
        # Made up for the test: guessed passwords all through the log.
        tries = [(0, 900 + i, None, kind, int(t) + k) for i, t in enumerate(np.linspace(pdf["ts"].min(), pdf["ts"].max(), 12))
                 for k, kind in enumerate(["fail", "fail", "fail", "success"])]
        pdf = pd.concat([pdf, pd.DataFrame(tries, columns=pdf.columns)], ignore_index=True)
        # Up to 4 s late: arrival differs from time order, but nothing is dropped
        pdf = pdf.iloc[np.argsort(pdf["ts"] + np.random.default_rng(3).integers(0, 5, len(pdf)), kind="stable")].reset_index(drop=True)
        pdf["seq"] = range(1, len(pdf) + 1)
    as_table(spark, work, log, pdf)
    src, out, checkpoint = (os.path.join(work, x) for x in ("src", "out", "checkpoint"))
    half = len(pdf) // 2
    write_files(spark, src, log, pdf.iloc[:half], 0, work)
    run(start(spark, src, out, checkpoint, max_files=1, trigger=ONCE))
    early = spark.read.parquet(out).count()
    write_files(spark, src, log, pdf.iloc[half - 20:], 1, work)  # some rows are delivered again
    write_files(spark, src, log, marker(pdf, ts=FAR, **last), 2, work)
    run(start(spark, src, out, checkpoint, max_files=1, trigger=ONCE))
    expected = getattr(module, name)(spark, work)
    found = spark.read.parquet(out).select(*expected.columns)
    assert rows(found) == rows(expected)
    assert 0 < early < found.count()
