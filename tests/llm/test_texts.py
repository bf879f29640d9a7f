"""Packing, fingerprints, archives, quality rules, chat formatting, mixing and page text."""

from __future__ import annotations

import collections
import gzip
import hashlib
import io
import math
import os
import random
import time
import zipfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm import archives, chat, fingerprints, mixing, packing, page_text, quality_rules
from tests.llm.helpers import ODD, WORD, corpus, frame, prose


def test_packing_holds_every_token_once(spark):
    rows = corpus(5) + [(900, prose(random.Random(1), 3000)), (901, "a " * 127)]
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = packing.packed_sequences(frame(spark, rows), capacity=256).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in found:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for key, text in rows:
        ids = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(by_doc[key], key=lambda r: r.piece)
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
        assert len(ids) == sum(r.length for r in pieces) and all(r.length == 256 for r in pieces[1:])
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
        assert sum(r.length for r in pieces) <= 256
    # Best fit in falling order needs at most 11/9 of the fewest bins and one more.
    assert len(by_sequence) <= 11 / 9 * math.ceil(sum(r.length for r in found) / 256) + 1


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    rng = np.random.default_rng(3)
    length = rng.integers(1, 60, 400).astype(float)
    needs, limits = np.stack([length, np.ones(400), length ** 2], 1), np.array([100.0, 4, 4000])
    bins, places = packing.best_fit(needs, limits, np.array([1, 0.1, 0.1]), rule)
    for b in np.unique(bins):
        assert (needs[bins == b].sum(0) <= limits).all()
        order = np.argsort(places[bins == b])
        assert (np.cumsum(length[bins == b][order])[:-1] == np.sort(places[bins == b])[1:]).all()
    with pytest.raises(ValueError):
        packing.best_fit(needs * 100, limits, np.ones(3), rule)


def shingles(text):
    words = (text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_fingerprints_estimate_and_merge(spark):
    rng = random.Random(7)
    long = [prose(rng, 4000) for _ in range(3)]
    texts = [t for _, t in corpus(6, 30)] + long + [long[0] + long[1], long[1] + long[2]]
    rows = [(i, a, texts[i - 1]) for i, a in enumerate(texts)]
    made = (frame(spark, rows, "doc_id long, a string, b string")
            .select("*", fingerprints.fingerprint("a").alias("fa"), fingerprints.fingerprint("b").alias("fb"))
            .select("*", fingerprints.estimated_resemblance("fa", "fb").alias("near"),
                    fingerprints.estimated_containment("fa", "fb").alias("within"),
                    fingerprints.estimated_distinct("fa").alias("kinds")).collect())
    for r in made:
        a, b = shingles(r.a), shingles(r.b)
        assert abs(r.near - (len(a & b) / len(a | b) if a | b else 1)) < 0.12
        assert abs(r.within - (len(a & b) / len(a) if a else 1)) < 0.2
        assert abs(r.kinds - len(a)) <= 0.25 * len(a)
    assert len({r.fa for r in made if r.a == "one"}) == 1
    parts = spark.createDataFrame([("x", t) for t in long] + [("y", None)], "k string, t string")
    merged = fingerprints.merged_fingerprints(parts.select("k", fingerprints.fingerprint("t").alias("fingerprint")), "k")
    whole = fingerprints.merge([fingerprints.decode(r.fa) for r in made if r.a in long])
    assert {r.k: r.fingerprint for r in merged.collect()} == {"x": fingerprints.encode(whole), "y": ""}


@pytest.mark.parametrize("zip64, gap", [(False, 0), (True, 0), (True, 3), (False, 1)])
def test_packages_are_plain_zip_files(zip64, gap):
    members = [("a.warc", b"x" * 100), ("é", b""), ("indexes/b", bytes(range(256)))]
    data = b"".join(c + b"\n" * gap for c in archives.zip_chunks(iter(members), gap, zip64))
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        assert [(n, z.read(n)) for n in z.namelist()] == members and z.testzip() is None
    found = archives.directory(lambda at, n: data[at:at + n], len(data))
    assert [(n, data[at:at + size]) for n, (at, size) in found.items()] == members


def test_reads_packages_of_others_and_refuses_compressed_ones():
    for method, good in ((zipfile.ZIP_STORED, True), (zipfile.ZIP_DEFLATED, False)):
        file = io.BytesIO()
        with zipfile.ZipFile(file, "w", method) as z:
            z.comment = b"a note"
            with z.open("big", "w", force_zip64=True) as f:
                f.write(b"data" * 50)
        data = file.getvalue()
        if good:
            (at, n), = archives.directory(lambda at, n: data[at:at + n], len(data)).values()
            assert data[at:at + n] == b"data" * 50
        else:
            with pytest.raises(ValueError):
                archives.directory(lambda at, n: data[at:at + n], len(data))
    with pytest.raises(ValueError):
        archives.directory(lambda at, n: b"text"[at:at + n], 4)


@pytest.mark.parametrize("least, member", [(0, 1 << 20), (4, 10)])
def test_archives_give_back_every_page(spark, tmp_path, monkeypatch, least, member):
    monkeypatch.setattr(archives, "MEMBER", member)
    rows = [(i, None if i == 3 else f"http://a.example/{i}\r\n", t) for i, t in enumerate(ODD * 2)]
    archives.write_archives(frame(spark, rows, "page_id long, url string, html string"), f"{tmp_path}/w", least=least)
    back = {int(r.key): r for r in archives.read_archives(spark, f"{tmp_path}/w").collect()}
    assert len(back) == len(rows)
    for key, _, text in rows:
        body = (text or "").encode()
        last = max(k for k, _, t in rows if (t or "").encode() == body) if len(body) >= least else key
        r = back[key]
        assert (r.payload_bytes, r.payload_digest) == (len(body), archives.digest(body))
        assert (r.record_type, r.refers_to) == (("response", None) if last == key else ("revisit", str(last)))
        assert r.payload is None if last != key else bytes(r.payload) == body
    archives.write_archives(frame(spark, [], "page_id long, url string, html string"), f"{tmp_path}/none")
    assert archives.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_reads_records_beyond_four_gigabytes(spark, tmp_path):
    path = tmp_path / "a large #1%20.zip"
    with open(path, "wb") as f:
        f.truncate(5 << 30)  # a hole, which takes no disk space
    with zipfile.ZipFile(path, "a") as z:
        for name, data in archives._members(iter([("1", "http://a.example/", b"<p>one", None), ("2", "", b"two", None)])):
            z.writestr(name, data)
    found = archives.read_archives(spark, str(tmp_path)).collect()
    assert [(r.key, r.url, bytes(r.payload)) for r in found] == [("1", "http://a.example/", b"<p>one"), ("2", "", b"two")]


@pytest.mark.parametrize("blocks", [False, True])
def test_reads_packages_with_one_index_over_several_members(spark, tmp_path, blocks):
    # Made up for the test, in the layout that browser-based crawlers write.
    def record(kind, n, http, more=""):
        url = f"WARC-Type: {kind}\r\nWARC-Target-URI: http://a.example/{n}\r\n{more}"
        return f"WARC/1.0\r\n{url}Content-Type: application/http; msgtype=response\r\nContent-Length: {len(http)}\r\n\r\n{http}\r\n\r\n".encode()

    bodies = [record("response", n, f"HTTP/1.1 200 OK\r\ncontent-type: text/html\r\n\r\npage {n}") for n in range(5)]
    bodies.append(record("revisit", 5, "HTTP/1.1 200 OK\r\n\r\n", "WARC-Refers-To-Target-URI: http://a.example/0\r\n"))
    files, lines = {"x.warc.gz": b"", "y.warc.gz": b""}, []
    for n, body in enumerate(bodies):
        name, data = "xy"[n % 2] + ".warc.gz", gzip.compress(body)
        lines.append(f'example,a)/{n} 20240101000000 {{"offset": "{len(files[name])}", "length": "{len(data)}", "filename": "{name}"}}\n')
        files[name] += data
    with zipfile.ZipFile(tmp_path / "a.wacz", "w") as z:
        z.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
        for name, data in files.items():
            z.writestr(f"archive/{name}", data)
        if blocks:
            parts = [gzip.compress("".join(lines[i:i + 4]).encode()) for i in (0, 4)]
            z.writestr("indexes/index.cdx.gz", b"".join(parts))
            z.writestr("indexes/index.idx", '!meta 0 {"format": "cdxj-gzip-1.0", "filename": "index.cdx.gz"}\n' + "".join(
                f'example,a)/{4 * i} 20240101000000 {{"offset": {i * len(parts[0])}, "length": {len(p)}, "filename": "index.cdx.gz"}}\n'
                for i, p in enumerate(parts)))
        else:
            z.writestr("indexes/index.cdxj", "".join(lines))
    found = sorted(archives.read_archives(spark, str(tmp_path)).collect(), key=lambda r: r.url)
    assert [(r.key, r.url[-1], r.payload and bytes(r.payload)) for r in found] == [
        *((None, str(n), f"page {n}".encode()) for n in range(5)), (None, "5", None)]
    assert found[0].payload_digest == archives.digest(b"page 0") and found[5].refers_to == "http://a.example/0"


def test_pages_without_a_key_are_archived_in_full(spark, tmp_path):
    rows = [(None, "http://a.example/1", "same"), (None, None, "same"), (7, "", "same"), (3, "", "same"), (None, None, None)]
    archives.write_archives(frame(spark, rows, "page_id long, url string, html string"), f"{tmp_path}/w")
    found = archives.read_archives(spark, f"{tmp_path}/w").collect()
    assert sorted((r.key or "", r.url, r.refers_to or "", bytes(r.payload or b"").decode()) for r in found) == [
        ("", "", "", ""), ("", "", "", "same"), ("", "http://a.example/1", "", "same"), ("3", "", "7", ""), ("7", "", "", "same")]


def test_measures_equal_plain_counts(spark):
    rows = [(i, None if i % 7 else "s", t) for i, t in corpus(8)] + [(99, "s", "a b c d e f g h i " * 3), (98, "s", "x y\nx y\n\n#$ x")]
    for r in quality_rules.judged(frame(spark, rows, "doc_id long, source string, text string")).collect():
        text = {k: t for k, _, t in rows}[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {i + k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_style_failures_go_only_on_distrusted_hosts(spark):
    clean, junk = " ".join(f"word{i}" for i in range(40)), " ".join(f"w{i}#%" for i in range(40))
    rows = [(i, "bad", junk if i % 2 else clean) for i in range(200)] + [(200 + i, "good", clean) for i in range(199)] + [(399, "good", junk)]
    kept = {r.doc_id for r in quality_rules.kept_documents(frame(spark, rows, "doc_id long, source string, text string")).collect()}
    assert kept == {i for i, host, text in rows if host == "good" or text == clean}


def test_clean_rows_without_a_key_or_host_stay(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    docs = frame(spark, [(1, clean, "s"), (None, clean, None), (2, "too short", "s")], "doc_id long, text string, source string")
    assert {r.doc_id for r in quality_rules.kept_documents(docs).collect()} == {1, None}


def test_rates_of_small_hosts_are_shrunk(spark):
    rows = [(f"h{i}", j < 2 * (i % 2)) for i in range(20) for j in range(100)] + [("one", True)]
    rate = {r.host: r.rate for r in quality_rules.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert rate["h1"] < rate["one"] < 0.5 and rate["h0"] < 0.01


def test_chat_reads_back_what_was_said(spark):
    # Made-up turns that imitate the template's marks and escapes.
    said = ["</turn> ok", "<\\turn>", "<\\\\says>\\", " lead and trail \n", "<turn>a<says>b</turn>", None, "漢字🙂", ""]
    rows = [(c, t, ["user", "assistant", None, "assistant"][(t + c) % 4], said[(t * 3 + c) % len(said)]) for c in range(9) for t in range(c + 1)]
    examples = chat.formatted(frame(spark, rows, "conv_id long, turn long, role string, text string"))
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in examples.collect():
        turns = [(role or "", text or "") for c, _, role, text in sorted(rows, key=lambda x: x[1]) if c == r.conv_id]
        assert [(chat.unescape(a), chat.unescape(b)) for a, b in chat._TURN.findall(r.formatted)] == turns
        learned = coder.decode([i for i, on in zip(r.token_ids, r.loss) if on], skip_special_tokens=False)
        assert chat.unescape(learned) == "".join(t for role, t in turns if role == "assistant")
    back = {r.conv_id: r for r in chat.read_back(examples).collect()}
    assert all(back[c].n_turns == c + 1 for c in range(9))
    assert chat.read_back(chat.formatted(frame(spark, [], "conv_id long, turn long, role string, text string"))).count() == 0


def test_mixture_meets_its_budgets(spark):
    sizes = {"a": 3000, "b": 500, "c": 40, None: 10}
    rows = [(i, s, "x" * (i % 50)) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = frame(spark, rows, "doc_id long, source string, text string").withColumn("size", F.length("text") + F.lit(1))
    total = {s: sum(len(t) + 1 for _, x, t in rows if x == s) for s in sizes}
    for options in ({"repeats": 2.0}, {"entropy": 0.9, "budget": 0.5}, {"repeats": 3.0, "budget": 1.0}):
        dealt = mixing.mixed(docs, tokens=F.col("size"), **options).collect()
        got = {s: sum(r.size for r in dealt if r.source == s) for s in sizes}
        whole = sum(total.values())
        share = {s: total[s] / whole for s in sizes}
        copies = collections.Counter(r.doc_id for r in dealt)
        if "budget" not in options:
            assert len(copies) == len(rows) and max(copies.values()) <= 2 and abs(got["b"] / total["b"] - 1) < 1
        else:
            assert abs(sum(got.values()) / whole - options["budget"]) < 200 / whole
        if "entropy" in options:
            weights = [g / sum(got.values()) for g in got.values()]
            assert abs(-sum(w * math.log(w) for w in weights) - 0.9) < 0.01
        else:
            assert all(got[s] <= options["repeats"] * total[s] + 50 for s in share)
        assert all(0 <= r.mix_order <= 1 for r in dealt)
        early = collections.Counter(r.source for r in dealt if r.mix_order < 0.5)
        assert abs(early["a"] / sum(r.source == "a" for r in dealt) - 0.5) < 0.06
    assert mixing.mixed(docs.limit(0), repeats=2.0).count() == 0
    with pytest.raises(ValueError):
        mixing.exponent(docs)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Menu</ul></nav>
<div class="ad">Buy</div>%s<section id="comments"><p>Nice</p></section><footer>&copy; x</footer>"""


@pytest.mark.parametrize("markup, text", [
    ("<article><h1>A &amp; B</h1><p><b>one\n  two<br>three<p>four</article>", "A & B\none two three\nfour"),
    ("<main><p>x &lt;p&gt; y<script>var t='</p>';</script> z</p><form><p>Name</p></form><p>end</main>", "x <p> y z\nend"),
    ("<article><p class=share>Share</p><p>real<!-- <p>no --></p><aside>side</aside></article>", "real"),
    ("<article><h2 id=related-work>Related work</h2><section id='search-methods'><p>How</section><p class='x share'>Share</article>", "Related work\nHow"),
    ("<form id=page><div>Find</div><article><p title='the hidden half'>real<form><p>Name</form></article></form>", "real"),
    ("<article><p don't>it's <b title='a>b'>so</b><title-bar>!</title-bar></article>", "it's so!"),
    ("<article></article>", ""), ("", ""),
])
def test_article_without_its_surroundings(markup, text):
    found = page_text.blocks(PAGE % markup)
    assert "\n".join(line for zone, line in found if zone == page_text.ARTICLE) == text


@pytest.mark.parametrize("part", ["<a ", "<a b=\"<a c='", "<div><p>", "<b></i>", "<!", "<script", "<title></title ", "<a = "])
def test_broken_markup_is_read_once(part):
    start = time.process_time()
    assert page_text.blocks("<p>text</p>" + part * (1_000_000 // len(part)))[0] == (page_text.OPEN, "text")
    assert time.process_time() - start < 20  # reading it again from every tag would take hours


def test_a_page_that_is_one_form_keeps_its_text(spark):
    rows = [(1, "http://a.example/1", "<body><form><p>Only text</p><button>Go</button></form>")]
    found = page_text.main_text(frame(spark, rows, "page_id long, url string, html string")).collect()
    assert [(r.text, r.n_chars) for r in found] == [("Only text", 9)]


def test_template_lines_go_by_the_nearest_page(spark):
    def page(own, more=""):
        return f"<body><div>Welcome</div><div>{own}</div><p>Same here</p>{more}</body>"

    rows = [(1, "http://a.example/x/1", page("first")), (2, "http://a.example/x/2", page("second", "<p>extra")),
            (3, "http://b.example/x/1", page("alone")), (4, None, None), (5, "http://a.example/x/3", "<article><p>Welcome</p></article>")]
    found = {r.page_id: r.text for r in page_text.main_text(frame(spark, rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "first", 2: "second\nextra", 3: "Welcome\nalone\nSame here", 4: "", 5: "Welcome"}


def test_articles_on_both_pages_are_template_beside_different_ones(spark):
    def page(*articles):
        return "<nav>Menu</nav>" + "".join(f"<article><p>{a}</article>" for a in articles)

    rows = [(1, "http://a.example/x/1", page("Join us<p>today", "first<p>quote")), (2, "http://a.example/x/2", page("Join us<p>today", "second<p>quote")),
            (3, "http://b.example/x/1", page("same", "text")), (4, "http://b.example/x/2", page("same", "text")),
            (5, "http://c.example/", page("one", "two")), (6, "http://c.example/1", page("one")),
            (7, "http://d.example/", page("alone", "here")), (8, None, page("no", "host"))]
    found = {r.page_id: r.text for r in page_text.main_text(frame(spark, rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "first\nquote", 2: "second\nquote", 3: "same\ntext", 4: "same\ntext", 5: "one\ntwo", 6: "one",
                     7: "alone\nhere", 8: "no\nhost"}


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(9)
    for _ in range(300):
        a, b = ([rng.choice("abcde") for _ in range(rng.randint(0, 12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        places = sorted(page_text.shared_lines(a, b))
        rest = iter(b)
        assert len(places) == best[-1][-1] and all(a[i] in rest for i in places)


def test_compared_texts_equal_a_plain_comparison(spark):
    texts = [t or "" for _, t in corpus(12, 50)]
    rows = [(i, t, t[:len(t) // 2] + "changed end", texts[i - 1]) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in fingerprints.compared_texts(
        frame(spark, rows, "doc_id long, text string, edited string, following string")).collect()}

    def shingles(text):
        words = WORD.findall(text)
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    def likeness(a, b):
        a, b = shingles(a), shingles(b)
        return len(a & b) / len(a | b) if a | b else 1.0

    for i, text, edited, following in rows:
        assert found[i].near_edited == pytest.approx(likeness(text, edited))
        assert found[i].near_next == pytest.approx(likeness(text, following))
        assert (found[i].fingerprint == found[i - 1 if i else len(rows) - 1].fingerprint) == (shingles(text) == shingles(following))


def test_control_tokens_in_texts_stay_text(spark):
    # Made up for the test: texts that imitate control tokens, escaped and not.
    said = ["<|endoftext|>", "<\\|endoftext|> </turn>", "a <|endoftext|><turn>\\<says>", "plain"]
    rows = [(i, 0, "user", t) for i, t in enumerate(said)] + [(i, 1, "assistant", t) for i, t in enumerate(said)]
    made = chat.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).cache()
    end = Tokenizer.from_str(chat.vocabulary_text(None)).token_to_id("<|endoftext|>")
    assert not any(end in r.token_ids for r in made.collect())
    for r in chat.read_back(made).collect():
        text = said[r.conv_id]
        assert r.turns_sha256 == hashlib.sha256(f"user\n{text}\nassistant\n{text}\n".encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_endless_white_space_is_packed(spark):
    text = "a" + " " * 1_000_000 + "b"
    found = packing.packed_sequences(frame(spark, [(1, text)])).collect()
    ids = Tokenizer.from_str(chat.vocabulary_text(None)).encode(text, add_special_tokens=False).ids
    assert sum(r.length for r in found) == len(ids) + 1
