"""Near duplicates, repeated passages and repeated lines against plain versions."""

from __future__ import annotations

import re

import pytest

from eventlens.llm import near_duplicates, repeated_lines, repeated_passages
from eventlens.llm.graphs import components
from tests.llm.helpers import WORD, corpus, frame


def sets_of(rows, size):
    found = {}
    for key, text in rows:
        words = WORD.findall((text or "").lower()) if (text or "").isascii() else WORD.findall(
            re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        found[key] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    return found


def groups_of(sets, percent):
    first = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and first[a] < first[b]:
                    first[b], changed = first[a], True
    return first


@pytest.mark.parametrize("seed, size, percent", [(1, 3, 90), (2, 5, 80), (3, 3, 50)])
def test_groups_equal_those_of_all_pairs(spark, seed, size, percent):
    rows = corpus(seed)
    sets = sets_of(rows, size)
    expected = {(k, len(sets[k]), g) for k, g in groups_of(sets, percent).items()}
    found = near_duplicates.near_duplicate_groups(frame(spark, rows), size, percent)
    assert {tuple(r) for r in found.collect()} == expected


def test_inverted_lists_and_pairs_find_the_same_groups(spark, monkeypatch):
    rows = corpus(4)
    expected = groups_of(sets_of(rows, 3), 80)
    for limit in (0, 40, 10_000):
        monkeypatch.setattr(near_duplicates, "boundary", lambda *_, n=limit: n)
        found = near_duplicates.near_duplicate_groups(frame(spark, rows), 3, 80).collect()
        assert {r.doc_id: r.component_id for r in found} == expected


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(base[:i] + [f"own{i}"] + base[i + 1:])) for i in range(40)]
    found = near_duplicates.near_duplicate_groups(frame(spark, rows), 3, 80).collect()
    assert {r.component_id for r in found} == {0}


@pytest.mark.parametrize("percent", [20, 33, 50])
def test_tiny_sets_link_by_one_shingle(spark, percent):
    texts = ["a b c", "a b c d", "a b c d e", "x y z", "w x y z", "x y z v w", "p q r s", "q r s t", "one two"]
    rows = list(enumerate(texts))
    found = near_duplicates.near_duplicate_groups(frame(spark, rows), 3, percent)
    assert {r.doc_id: r.component_id for r in found.collect()} == groups_of(sets_of(rows, 3), percent)


def test_first_of_each_group_stays_with_its_columns(spark):
    rows = [(1, "a b c d e f g", "x"), (2, "A b c d e f g", "y"), (3, None, "z"), (4, None, "z"), (None, "a b c d e f g", "x")]
    docs = frame(spark, rows, "doc_id long, text string, component_id string")
    kept = near_duplicates.without_near_duplicates(docs)
    assert {tuple(r) for r in kept.collect()} == {rows[0], *rows[2:]}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(50)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in range(51)} | {100: 100, 101: 100}


def test_no_rows(spark):
    none = frame(spark, [])
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert repeated_passages.without_repeated_passages(none).count() == 0
    assert repeated_lines.without_repeated_lines(none).count() == 0


def sentences(text):
    """A sentence with the white space after it, from a text's first word on."""
    parts, words = [], list(WORD.finditer(text))
    start = 0
    for i, m in enumerate(words):
        gap = text[m.end():words[i + 1].start()] if i + 1 < len(words) else ""
        if i + 1 == len(words) or m[0][-1] in ".!?" or "\n" in gap:
            stop = words[i + 1].start() if i + 1 < len(words) else len(text)
            parts.append((words[start].start(), stop, WORD.findall(text[words[start].start():m.end()])))
            start = i + 1
    return parts


def without_runs(rows, pieces, long_enough, join):
    """Removes every piece in a run that is long enough and occurs earlier, trying all runs."""
    seen, left = {}, {}
    for key, text in rows:
        parts, gone = pieces(text or ""), set()
        for a in range(len(parts)):
            for b in range(a + 1, len(parts) + 1):
                run = tuple(map(str, (p[2] for p in parts[a:b])))
                if long_enough(parts[a:b]) and seen.setdefault(run, (key, a)) != (key, a):
                    gone.update(range(a, b))
        left[key] = join(text, parts, gone)
    return left


@pytest.mark.parametrize("seed, least", [(1, 25), (2, 25), (3, 25), (4, 12), (5, 12)])
def test_passages_equal_those_of_all_runs(spark, seed, least):
    def join(text, parts, gone):
        cut = [(parts[i][0], parts[i][1]) for i in gone]
        return text if not cut else "".join(c for i, c in enumerate(text) if not any(a <= i < b for a, b in cut))

    rows = corpus(seed)
    expected = without_runs(rows, sentences, lambda run: sum(len(p[2]) for p in run) >= least, join)
    found = repeated_passages.without_repeated_passages(frame(spark, rows), least).collect()
    assert {r.doc_id: r.text for r in found} == expected
    assert all(r.removed_chars == len(dict(rows)[r.doc_id] or "") - len(r.text or "") for r in found)


@pytest.mark.parametrize("seed, least", [(1, 150), (2, 40), (3, 400), (4, 10), (5, 10)])
def test_lines_equal_those_of_all_runs(spark, seed, least):
    def lines(text):
        return [(0, 0, line) for line in text.split("\n")]

    def join(text, parts, gone):
        return text if not gone else "\n".join(p[2] for i, p in enumerate(parts) if i not in gone)

    rows = corpus(seed)
    expected = without_runs([r for r in rows if r[1] is not None], lines,
                            lambda run: sum(len(p[2]) + 1 for p in run) >= least, join)
    found = repeated_lines.without_repeated_lines(frame(spark, rows), least).collect()
    assert {r.doc_id: r.text for r in found} == {k: None for k, t in rows if t is None} | expected


def test_single_template_lines_stay_only_once(spark):
    rows = [(1, "one\nRead more\n\nAll rights reserved."), (2, "two\n\nRead more\nyes"), (3, "All rights reserved.\n\nyes")]
    found = {r.doc_id: r.text for r in repeated_lines.without_repeated_lines(frame(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: "two\n\nyes", 3: "\nyes"}


def test_a_passage_goes_also_if_edits_cut_its_first_and_last_sentence(spark):
    long = " ".join(f"word{i}" for i in range(20))
    whole = "This sentence stands in both of the texts. So does this other one. "
    rows = [(1, f"First {long}. {whole}Then {long} ends."), (2, f"Second {long}. {whole}Then {long} stops."),
            (3, "So does this other one. It shares a short sentence only.")]
    found = {r.doc_id: r.text for r in repeated_passages.without_repeated_passages(frame(spark, rows)).collect()}
    assert found == dict(rows) | {2: f"Second {long}. Then {long} stops."}
