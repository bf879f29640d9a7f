"""Stored URL counts: what is read stays bounded, and interrupted merges lose nothing."""

from __future__ import annotations

import random

from eventlens.streaming.access import CountVersions

SCHEMA = "window_end_s long, url string, cnt long, hour long, batch int"


def test_merged_counts_equal_the_latest_versions(spark, tmp_path):
    rng = random.Random(4)
    table = CountVersions(spark, f"{tmp_path}/counts", merge_after=3)
    latest = {}
    for batch in range(12):
        hours = rng.sample([0, 1, 2], rng.randint(1, 2))
        rows = {(h * 3600 + rng.randrange(3), rng.choice("abc")): h for h in hours for _ in range(3)}
        updates = [(end, url, batch * 10 + rng.randrange(10), h, batch) for (end, url), h in rows.items()]
        latest |= {(end, url): cnt for end, url, cnt, _, _ in updates}
        if batch in (5, 8):
            # A first try that stopped after it had stored wrong counts and merged them.
            broken = [(end, url, -1, h, batch) for end, url, _, h, _ in updates]
            CountVersions(spark, table.path, 1).add(spark.createDataFrame(broken, SCHEMA), hours, batch)
        current = table.add(spark.createDataFrame(updates, SCHEMA), hours, batch).collect()
        assert {(r.window_end_s, r.url): r.cnt for r in current} == {k: n for k, n in latest.items() if k[0] // 3600 in hours}
        for hour in hours:
            base, later = table.parts(hour, batch + 1)
            assert len(base) <= 1 and len(later) < 3
    assert table.parts(0, 12)[0] and table.parts(7, 12) == ([], [])
