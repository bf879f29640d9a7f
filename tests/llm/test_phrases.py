"""Collocations against counts of all word sequences of the same texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from eventlens.llm.phrases import Summary, collocations
from tests.llm.helpers import ODD, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, longest, threshold, contained, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    phrases = {p: f for p, f in counts.items() if f >= threshold and len(p) > 2}
    inside = Counter()
    for (lang, *words), f in phrases.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = (lang, *words[i:i + size])
                inside[part] = max(inside[part], f)
    found = []
    for (lang, *words), a in phrases.items():
        if 100 * inside[(lang, *words)] < contained * a:
            parts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * total[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            found.append((lang, -score, -a, " ".join(words).encode(), l, r, total[lang]))
    found.sort()
    place, out = Counter(), []
    for lang, score, a, phrase, l, r, n in found:
        place[lang] += 1
        if place[lang] <= top:
            out.append((lang, place[lang], phrase.decode(), -a, l, r, n, -score))
    return out


@pytest.mark.parametrize("contained, capacity", [(100, 1 << 20), (80, 300)])
def test_collocations_equal_a_plain_count(spark, contained, capacity):
    rng = random.Random(8)
    rows = [(rng.choice(["en", "fr", None]), t) for t in ODD * 3]
    for _ in range(300):
        text = prose(rng, rng.randint(1, 60)) + rng.choice([" New  York\tCity", ", b a\x00 b", " so ti so ti so ti", "!new york", ""])
        rows.append((rng.choice(["en", "en", "und", "fr", None]), text))
    rows += [("en", "one very common line of text\n")] * 200 + [("de", "zu kurz")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, f int").repartition(4)
    found = collocations(table, 5, 4, contained, 40, capacity).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 5, 4, contained, 40)
    assert len(found) > 60


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(6)
    keys = np.minimum(rng.zipf(1.3, 40_000), 1 << 30).astype(np.uint32)
    true = Counter(keys.tolist())
    summary = Summary(threshold=50, capacity=40_000 // 50 + 1)
    for part in np.array_split(keys, 37):
        summary.add(*np.unique(part, return_counts=True))
        summary.merge()
        assert len(summary.keys) <= summary.capacity
    kept = set(summary.frequent().tolist())
    assert {k for k, f in true.items() if f >= 50} <= kept and 0 < summary.lost < 50
    small = Summary(threshold=50, capacity=20)  # too small: it grows, but loses nothing
    for part in np.array_split(keys, 37):
        small.add(*np.unique(part, return_counts=True))
    assert {k for k, f in true.items() if f >= 50} <= set(small.frequent().tolist())
