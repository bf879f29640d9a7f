"""Sequence patterns against a walk over each key's events."""

from __future__ import annotations

import random

import pytest

from eventlens.operators.patterns import match_adjacent, match_followed_by, match_series


@pytest.fixture(scope="module")
def events():
    rng = random.Random(11)
    # Many events share a second, and some lie at the edges of the spans.
    return [(seq, rng.randint(1, 3), rng.choice("aabbc"), rng.choice([rng.randint(0, 3000), rng.randint(590, 610)]))
            for seq in range(900)]


def by_key(events):
    for key in (1, 2, 3):
        yield sorted((t, seq, kind) for seq, k, kind, t in events if k == key)


def frame(spark, events):
    return spark.createDataFrame(events, "seq long, k long, kind string, ts long").repartition(3)


@pytest.mark.parametrize("steps", ["aa", "abc", "b"])
def test_adjacent_steps(spark, events, steps):
    expected = set()
    for own in by_key(events):
        for i in range(len(own) - len(steps) + 1):
            run = own[i:i + len(steps)]
            if "".join(e[2] for e in run) == steps and run[-1][0] - run[0][0] < 20:
                expected.add((run[0][1], run[-1][1]))
    found = match_adjacent(frame(spark, events), ["k"], [f"kind = '{s}'" for s in steps], 20)
    assert sorted((r.first.seq, r.seq) for r in found.collect()) == sorted(expected) and expected


@pytest.mark.parametrize("steps", ["ab", "cab"])
def test_steps_with_others_between(spark, events, steps):
    expected = {}
    for own in by_key(events):
        for i, (t, seq, kind) in enumerate(own):
            if kind == steps[0]:
                at, found = i, []
                for step in steps[1:]:
                    at = next((j for j in range(at + 1, len(own)) if own[j][2] == step), len(own))
                    found.append(own[at] if at < len(own) else None)
                expected[seq] = [e[1] for e in found] if found[-1] and found[-1][0] - t < 15 else None
    found = match_followed_by(frame(spark, events), ["k"], [f"kind = '{s}'" for s in steps], 15)
    assert {r.seq: r.next and [e.seq for e in r.next] for r in found.collect()} == expected


def test_series_before_an_event(spark, events):
    expected = set()
    for own in by_key(events):
        series = []
        for t, seq, kind in own:
            near = [x for x in series if t - x < 30]
            if kind == "b" and len(near) >= 2:
                expected.add((seq, len(near), near[0]))
            series = series + [t] if kind == "a" else []
    found = match_series(frame(spark, events), ["k"], "kind = 'a'", "kind = 'b'", 2, 30)
    assert {(r.seq, r.series_count, r.series_start) for r in found.collect()} == expected and expected
