"""Reports without an exact answer, checked against exact counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventlens.plans import traffic


def test_approx_visitors_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    approx = traffic.approx_unique_visitors(spark, root)
    exact = traffic.page_views(spark, root, "user_id", "ts").groupBy(
        F.timestamp_seconds(F.floor(F.col("ts") / 3600) * 3600).alias("window_start")).agg(
        F.count_distinct("user_id").alias("exact"))
    joined = approx.join(exact, "window_start", "full_outer").collect()
    assert joined and all(r.uv is not None and r.exact is not None for r in joined)
    assert all(abs(r.uv - r.exact) <= 0.05 * r.exact for r in joined)
